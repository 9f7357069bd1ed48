"""Helpers that tune Spark's query plan where the defaults would be slow. None of them changes query results."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from puddlecast.sources.tables import create_small_dataframe

ROWS_PER_TASK = 1_000_000
# A task buffers its rows once per sort or hash operator, so it gets fewer rows than a task that only streams them.
HELD_ROWS_PER_TASK = 250_000
BYTES_PER_TASK = 128 * 2**20
# Sampling this many rows per task estimates its size to within a few percent.
_COUNTED_PER_TASK = 1_000
# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than 1/100,000 of the rows.
_SALTED_KEYS = 100_000
_EVEN_PIECES = 2**4
BROADCAST_ROWS = 500_000


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    With ``withColumns``, Catalyst inlines a column's expression into every later filter on it, so a field can be parsed
    several times. A single-row generator acts as an optimisation barrier and stays within whole-stage codegen.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but CPU-intensive scan, such as compressed documents, across all cores.

    Spark sizes tasks by bytes and would use only one or two. A scan with more splits than cores is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() <= cores else df


def repartition_by_size(
    df: DataFrame, keys: list[str], rows: float = 0, text_bytes: int = 0
) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from ``rows`` or ``text_bytes``.

    Spark sizes tasks by cores and compressed bytes, so the data each task sorts or hashes would grow with the table.
    A DataFrame that fits in one task is returned unchanged.
    """
    num_partitions = ceil(max(rows / HELD_ROWS_PER_TASK, text_bytes / BYTES_PER_TASK))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(ceil(num_partitions / cores) * cores, *keys)
        if num_partitions > 1
        else df
    )


def aggregate_after_shuffle(
    rows: DataFrame, keys: list[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate_fn(rows)``, for an aggregation that groups by at least ``keys`` into mostly single-row groups.

    Map-side aggregation of such rows saves nothing and holds a whole input split in memory, so they are shuffled first.
    Only hot keys too large for one task (at most one per ``ROWS_PER_TASK`` rows) are still pre-aggregated. A sampling
    pass estimates the key sizes; it affects only where a row is aggregated, never the result.
    """
    fraction = min(1.0, _COUNTED_PER_TASK / ROWS_PER_TASK)
    key_sizes_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("size"))
    )
    hot_key = when(col("size") > ROWS_PER_TASK, struct(*keys))
    estimated_rows, hot_keys = key_sizes_df.agg(
        coalesce(F.sum("size"), lit(0.0)), collect_list(hot_key)
    ).first()
    if not hot_keys:
        return aggregate_fn(repartition_by_size(rows, keys, estimated_rows))
    hot_keys_df = broadcast(
        create_small_dataframe(
            rows.sparkSession, hot_keys, rows.select(*keys).schema.toDDL()
        )
    )
    non_skewed_df = repartition_by_size(
        rows.join(hot_keys_df, keys, "left_anti"), keys, estimated_rows
    )
    return aggregate_fn(non_skewed_df).unionByName(
        aggregate_fn(rows.join(hot_keys_df, keys, "left_semi"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a ``lookup`` with one row per key.

    Key frequencies are counted first. Each key too large for one task is salted across several, and only the lookup
    rows of those keys are replicated. Adaptive query execution alone is not enough: it detects skew by compressed
    size, so it misses large numbers of duplicate rows. ``how`` is ``inner``, ``left`` or ``left_semi``.
    If a column of ``lookup`` already holds each key's row count, pass its name as ``counted_in`` to skip the count.
    """
    counts_df = (
        lookup.select(*keys, col(counted_in).alias("count"))
        if counted_in
        else rows.groupBy(*keys).count()
    )
    hot_keys_df = counts_df.filter(col("count") > ROWS_PER_TASK).orderBy(
        desc("count"), *keys
    )
    salt_counts_df = broadcast(
        hot_keys_df.limit(_SALTED_KEYS).select(
            *keys, F.ceil(col("count") / ROWS_PER_TASK).alias("pieces")
        )
    )
    num_salts = coalesce("pieces", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts_df, keys, "left").select(
            *df.columns, salt.alias("salt")
        )

    # A row's salt depends only on its source partition, so a retried task assigns the same salts.
    salted_df = with_salt(rows, spark_partition_id() % num_salts)
    replicated_df = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def uniform_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    dealt_by: str | None = None,
) -> DataFrame:
    """Like :func:`salted_join`, but every key gets the same number of salts, so ``rows`` is scanned only once.

    All of ``lookup`` is replicated once per salt, so it should be far smaller than ``rows``. If a column is unique
    within each key, pass its name as ``dealt_by`` to salt by its hash: Catalyst can then still push down filters.
    """
    salted_df, replicated_df = _evenly_salted(
        rows, lookup, F.hash(dealt_by) if dealt_by else spark_partition_id()
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def bounded_hash_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Hash join ``rows``, without sorting, to a ``lookup`` that has one narrow row per key and is cheap to count.

    Each task holds at most about ``BROADCAST_ROWS`` lookup rows: a small lookup is broadcast, and a large one is salted
    as in :func:`uniform_salted_join`. Spark would estimate its size from its files and broadcast it with all replicas.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_count = lookup.count()
    if lookup_count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), keys, how)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, ceil(lookup_count * _EVEN_PIECES / BROADCAST_ROWS)
    )
    salted_keys = [*keys, "salt"]
    # Repartition before replicating, or the few tasks that scan the lookup would each hold all of their replicas.
    partitioned_lookup_df = repartition_by_size(
        lookup, keys, lookup_count * _EVEN_PIECES
    )
    join_sides = _evenly_salted(rows, partitioned_lookup_df, spark_partition_id())
    salted_df, replicated_df = (
        df.repartition(num_partitions, *salted_keys) for df in join_sides
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), salted_keys, how).drop(
        "salt"
    )


def _evenly_salted(
    rows: DataFrame, lookup: DataFrame, origin: Column
) -> tuple[DataFrame, DataFrame]:
    # Unlike modulo, a bitmask is not nullable, so the join infers no IsNotNull filter that would prevent scan reuse.
    salted_df = rows.withColumn("salt", origin.bitwiseAND(_EVEN_PIECES - 1))
    return salted_df, lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_EVEN_PIECES - 1)))
    )
