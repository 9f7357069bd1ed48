"""Split a CSV file held in a single string into records and cells.

Spark's CSV reader applies one column order to all files in a scan, and ``from_csv`` needs the schema in advance.
Archived files each have their own header, so they are split here and their columns are looked up by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A cell may start with a quoted section, in which commas, line breaks and doubled quotes are literal text.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?!\z)(?:\A\uFEFF)?({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
)


def split_csv_records(text: Column) -> Column:
    """Split a file with LF or CRLF line endings into records, keeping the header and dropping blank lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def split_csv_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
