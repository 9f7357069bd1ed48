"""Publish outputs to a fixed directory of current files only, for consumers such as web servers and spreadsheets."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from puddlecast.sources.folders import Folder

_PUBLISHED_MARKER = "_PUBLISHED"


def is_published(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).holds(_PUBLISHED_MARKER)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], object]) -> None:
    """Call ``write_fn`` on a new staging directory, then swap that directory into ``path``.

    The previous output is untouched until the write completes, and is then archived in ``<path>.versions``, so nothing
    is deleted. Raise ``FileExistsError`` if ``path`` contains anything other than previously published output.
    """
    target_dir = Folder(spark, path)
    if target_dir.names() and not is_published(spark, path):
        raise FileExistsError(
            f"{path} holds files that were not published there; choose an empty folder"
        )
    version_prefix = f"{target_dir.location()}.versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging_dir = Folder(spark, f"{version_prefix}-draft")
    backup_dir = Folder(spark, f"{version_prefix}-replaced")
    write_fn(staging_dir.location())
    staging_dir.create_text(_PUBLISHED_MARKER, "")
    try:
        if target_dir.exists():
            target_dir.rename_to(backup_dir)
        staging_dir.rename_to(target_dir)
    finally:
        if backup_dir.exists() and not target_dir.exists():
            backup_dir.rename_to(target_dir)


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as JSON Lines with explicit null fields, and return the rows read back from ``path``."""
    publish(df.sparkSession, path, df.write.option("ignoreNullFields", "false").json)
    return df.sparkSession.read.schema(df.schema).json(path)
