"""Strict string parsers that return null on invalid input instead of failing.

Spark's casts tolerate whitespace, suffixes and missing components. Here a regex validates the format first, and the
cast only checks that the value is valid. Timestamps are not converted, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, substring, when

# Accepted formats: service dates and timestamps, month-first form timestamps, and decimal numbers.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9][0-9]-[0-9][0-9]"
_SERVICE_TIME_PATTERN = _DATE_PATTERN + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
_FORM_TIME_PATTERN = (
    "([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR_PATTERN + ") ([0-9]{1,2}:[0-9]{2}:[0-9]{2})"
)
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# The most common gauge value. Checking for it first lets most rows skip the regex and the cast.
_ZERO_RAINFALL = "0.0"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def iso_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, or return null if it is invalid."""
    return when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def is_service_time(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in exactly ``yyyy-MM-ddTHH:mm:ssZ`` format. Never null."""
    return parse_service_date(text).isNotNull() & _is_full_match(
        text, _SERVICE_TIME_PATTERN
    )


def parse_service_date(text: Column) -> Column:
    """Parse the date from a string already validated by :func:`is_service_time`."""
    return text.try_cast("date")


def written_time(text: Column) -> Column:
    """Parse a string already validated by :func:`is_service_time` as a ``timestamp_ntz``."""
    return substring(text, 1, 19).try_cast("timestamp_ntz")


def form_time(text: Column) -> Column:
    """Parse a ``M/d/yyyy H:mm:ss`` timestamp with optional leading zeros, or return null if it is invalid."""
    year_first = regexp_replace(text, _FORM_TIME_PATTERN, "$3-$1-$2 $4")
    return when(
        _is_full_match(text, _FORM_TIME_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def _is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(_is_finite(number), number)


def is_finite_decimal(text: Column) -> Column:
    """Check whether ``text`` is a decimal that fits a double. Allows a sign and exponent, not whitespace. Never null."""
    well_formed = _is_full_match(text, _DECIMAL_PATTERN) & _is_finite(
        text.try_cast("double")
    )
    return text.isNotNull() & ((text == _ZERO_RAINFALL) | well_formed)


def parse_decimal(text: Column) -> Column:
    """Parse a string already validated by :func:`is_finite_decimal` as a double."""
    return when(text == _ZERO_RAINFALL, 0.0).otherwise(text.try_cast("double"))


def finite_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not a finite decimal."""
    return when(is_finite_decimal(text), parse_decimal(text))
