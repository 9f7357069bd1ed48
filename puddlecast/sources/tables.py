"""Read input tables with explicit schemas. Each table is a ``<name>.parquet`` file or folder in the data directory."""

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from puddlecast.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 1_000
MAX_SPLIT_BYTES = 8 * 2**20
SHUFFLE_PARTITION_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_in_small_splits(
    spark: SparkSession, paths: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read Parquet files in splits of at most ``MAX_SPLIT_BYTES``, or one row group if that is larger.

    Intended for rows that are shuffled without map-side aggregation. They take about 20x their on-disk size in memory,
    and a task feeding a wide shuffle must buffer or spill its whole split. Split size comes from the session that
    created the scan, so a separate session opens the files. The result is bound to ``spark``, whose configuration is
    unchanged.
    """
    reader = _get_session_with_size_limit(
        spark, _MAX_PARTITION_BYTES_KEY, MAX_SPLIT_BYTES
    ).read
    scan_df = (reader.schema(schema) if schema else reader).parquet(*paths)
    return empty_table(spark, scan_df.schema.toDDL()).union(scan_df)


def with_small_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session whose AQE advisory partition size is at most ``SHUFFLE_PARTITION_BYTES``.

    The limit is in compressed bytes, and sorting narrow rows takes over 10x as much memory. The original session's
    configuration is unchanged.
    """
    session = _get_session_with_size_limit(
        df.sparkSession, _ADVISORY_PARTITION_SIZE_KEY, SHUFFLE_PARTITION_BYTES
    )
    return empty_table(session, df.schema.toDDL()).union(df)


def _get_session_with_size_limit(
    spark: SparkSession, config_key: str, max_bytes: int
) -> SparkSession:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(config_key).lower()
    ).groups()
    size_bytes = min(max_bytes, int(number) * 1024 ** "bkmgtp".index(unit or "b"))
    return _get_session_with_settings(
        spark, frozenset((spark.conf.getAll | {config_key: str(size_bytes)}).items())
    )


@lru_cache(maxsize=8)
def _get_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - set(session.conf.getAll.items()):
        session.conf.set(key, value)
    return session


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files at ``path`` with the schema of ``table_name``, oldest first, in bounded micro-batches."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    # The file source rejects a single-file path, but accepts a glob that matches either a file or a folder.
    return stream_files(
        spark, table_path(data_dir, f"{{{table_name}}}"), table_name, files_per_batch
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can eliminate from joins and unions."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, via Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_station_dataframe(
    spark: SparkSession, station_ids: Iterable[str]
) -> DataFrame:
    """Create a DataFrame of the given station IDs, deduplicated."""
    return create_small_dataframe(
        spark,
        [[station_id] for station_id in sorted(set(station_ids))],
        "station_id string",
    )
