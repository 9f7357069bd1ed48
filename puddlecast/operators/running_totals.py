"""Running totals and row numbers that stay parallel on skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from puddlecast.session import materialise


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[Column | str], bucket_column: str
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add each row's partition ID as ``bucket_column``.

    Range boundaries are sampled, so the result is materialised to keep them stable across reuse and task retries.
    """
    bucketed = materialise(
        df.repartitionByRange(*order_by).withColumn(
            bucket_column, spark_partition_id()
        ),
        "ranges",
    )
    # A join on the bucket column would infer this filter on only one side, preventing the sides from sharing a scan.
    return bucketed.filter(col(bucket_column).isNotNull())


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of each of ``totals`` per ``by`` key, excluding the current row. Null is a valid key.

    A plain window would send all of a key's rows to one task. Instead, rows are split into even range buckets that are
    summed independently, and the per-key window sees only one subtotal per bucket. Ties in ``order_by`` are ordered
    arbitrarily.
    """
    keyed = df.withColumns(
        {"_key": struct(lit(0), *by), "_origin": spark_partition_id()}
    )
    bucketed = assign_range_buckets(keyed, [*by, *order_by, "_origin"], "_range").drop(
        "_origin"
    )

    def sum_preceding(
        value: Column,
        partition_columns: Sequence[str],
        sort_columns: Sequence[Column | str],
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    bucket_key = ["_key", "_range"]
    subtotals = bucketed.groupBy(*bucket_key).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets = subtotals.withColumns(
        {name: sum_preceding(col(name), ["_key"], ["_range"]) for name in totals}
    )
    running_totals = {
        name: col(name) + sum_preceding(value, bucket_key, order_by)
        for name, value in totals.items()
    }
    return (
        bucketed.join(offsets, bucket_key).withColumns(running_totals).drop(*bucket_key)
    )
