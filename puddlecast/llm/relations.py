"""Size-aware join and sampling helpers that limit how much data is broadcast or sent to a single task."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, lit, min_by, pmod, to_json, xxhash64

from puddlecast.operators.frames import BROADCAST_ROWS, salted_join


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by a consecutive integer id, distributing groups evenly across tasks to avoid hash partitioning skew."""
    return df.repartitionById(get_shuffle_partitions(df), group_id_col).groupBy(
        group_id_col
    )


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table with at most ``BROADCAST_ROWS`` rows; leave others to a shuffle join."""
    return broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with one row per key. Broadcast it if small; otherwise salt hot keys."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], how)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one ``row`` struct per ``key``. Duplicates share their ``text``, so hash the other fields to break ties."""
    non_text_json = to_json(col("row").dropFields("text"))
    return df.groupBy(key).agg(min_by("row", xxhash64(non_text_json)).alias("row"))


def uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1), derived from a hash of ``columns``."""
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def sample_by_hash(df: DataFrame, key: Column | str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes, prefiltering to about twice that many before sorting."""
    key_hash = uniform(key)
    return (
        df.filter(key_hash < (2 * limit + 100) / max(df.count(), 1))
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )
