"""Arithmetic on rainfall amounts, where null means unknown rather than zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

COMPARISON_DECIMALS = 6


def round_for_comparison(amount: Column) -> Column:
    """Round ``amount`` to six decimals so that floating-point summation order cannot affect a comparison."""
    return F.round(amount, COMPARISON_DECIMALS)


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two amounts, ignoring nulls. The result is null only if both are null."""
    return coalesce(left + right, left, right)
