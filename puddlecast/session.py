"""Spark session configuration, checkpointing and helpers for jobs that run multiple actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from puddlecast.sources.folders import Folder

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column makes building a query plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INTERMEDIATE_TABLES: ContextVar[list[str]] = ContextVar("intermediate_tables")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with adaptive skew join handling. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("puddlecast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="puddlecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise(frame: DataFrame, name: str) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but use Parquet for compression, column pruning and counts without a scan."""
    path = unique_run_dir(frame.sparkSession, name)
    frame.write.option("parquet.block.size", 16 * 2**20).parquet(path)
    _INTERMEDIATE_TABLES.get([]).append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialise_and_clean_up(build_fn: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialise the result of ``build_fn``, then delete the intermediate tables it materialised."""
    intermediate_paths = []
    token = _INTERMEDIATE_TABLES.set(intermediate_paths)
    try:
        frame = build_fn()
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    result_df = materialise(frame, name)
    for path in intermediate_paths:
        Folder(frame.sparkSession, path).remove()
    return result_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
