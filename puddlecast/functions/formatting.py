"""Text formatting for reports and pages."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, replace

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def format_fixed_point(amount: Column, decimals: int = 1) -> Column:
    """Format without a thousands separator, rounding the exact binary value: 0.25 is ``0.2`` and 0.35 is ``0.3``."""
    return call_function("format_number", amount, lit(f"{0:.{decimals}f}"))


def millimetres(amount: Column, decimals: int = 1) -> Column:
    """Format an amount in millimetres, e.g. ``12.4 mm``. Nulls are preserved."""
    return concat(format_fixed_point(amount, decimals), lit(" mm"))


def escape_html(text: Column) -> Column:
    """Escape ``text`` for use in an HTML element or a quoted attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
