"""Entry point for ``python -m puddlecast`` and for spark-submit."""

from puddlecast.cli import main

if __name__ == "__main__":
    main()
