"""Tests for atomic writes to versioned stores."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error

from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.sources import store as stores
from puddlecast.sources.history import open_daily_store
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import SERIES_SCHEMA, day, rows

STORED_ROWS = [("a", day(1, 2), 1.0), ("a", day(1), 2.0), ("b", day(1), 3.0)]


@pytest.fixture
def store(spark, tmp_path):
    daily_store = open_daily_store(spark, str(tmp_path / "new folder" / "store"))
    daily_store.replace(create_small_dataframe(spark, STORED_ROWS, SERIES_SCHEMA))
    return daily_store


def test_missing_store_raises_on_read_but_not_on_read_or_empty(spark, tmp_path):
    missing_store = Store(spark, str(tmp_path / "missing"))
    assert missing_store.read_or_empty(SERIES_SCHEMA).collect() == []
    with pytest.raises(FileNotFoundError):
        missing_store.read()


def test_upsert_rewrites_only_affected_partitions(spark, store):
    february_folder, march_folder = sorted(store.folders())
    store.upsert(
        create_small_dataframe(spark, [("a", day(1), 0.5)], SERIES_SCHEMA),
        STATION_DAY_KEY,
    )
    assert rows(store.read()) == [STORED_ROWS[0], ("a", day(1), 0.5), STORED_ROWS[2]]
    assert february_folder in store.folders()
    assert store.superseded() == [march_folder]


def test_upsert_into_unpartitioned_store_does_not_duplicate_rows(spark, store):
    Store(spark, store.path).replace(store.read())
    store.upsert(
        create_small_dataframe(spark, STORED_ROWS[:1], SERIES_SCHEMA), STATION_DAY_KEY
    )
    assert rows(store.read()) == STORED_ROWS


def test_failed_write_leaves_store_unchanged(store):
    failing_df = store.read().withColumn(
        "rainfall_mm", raise_error("stopped").cast("double")
    )
    with pytest.raises(PySparkException):
        store.replace(failing_df)
    assert rows(store.read()) == STORED_ROWS


def test_uncommitted_folder_is_ignored_and_later_superseded(store):
    def write_then_fail(folder):
        store.read().write.parquet(folder)
        raise InterruptedError(folder)

    with pytest.raises(InterruptedError) as exc_info:
        store.replace_files(write_then_fail)
    assert rows(store.read()) == STORED_ROWS
    assert store.superseded() == []
    store.append(store.read().limit(1))
    assert store.superseded() == list(exc_info.value.args)


def test_reads_are_snapshot_isolated(store):
    snapshot_df = store.read()
    assert rows(store.replace(snapshot_df.limit(0))) == []
    assert store.read().columns == snapshot_df.columns
    assert rows(snapshot_df) == STORED_ROWS


def test_append_with_repeated_tag_is_idempotent(spark, store):
    for tag in ("first", "first", "second", "second", "third", "fourth"):
        store.append(
            create_small_dataframe(spark, [(tag, day(2), 1.0)], SERIES_SCHEMA), tag
        )
    assert store.read_commit().version == 5
    assert store.read().count() == len(STORED_ROWS) + 4


def test_write_conflict_fails_the_later_commit(store):
    def transform_with_concurrent_write(current_df):
        store.replace(store.read().filter("station_id = 'b'"))
        return current_df

    with pytest.raises(FileExistsError):
        store.rewrite(transform_with_concurrent_write, SERIES_SCHEMA)
    assert rows(store.read()) == STORED_ROWS[2:]


def test_unversioned_parquet_is_readable_but_rejects_upserts(spark, tmp_path):
    df = create_small_dataframe(spark, STORED_ROWS, SERIES_SCHEMA)
    df.write.parquet(str(tmp_path / "plain"))
    store = open_daily_store(spark, str(tmp_path / "plain"))
    assert rows(store.read()) == STORED_ROWS
    with pytest.raises(ValueError, match="plain files"):
        store.upsert(df.limit(1), STATION_DAY_KEY)


def test_old_versions_are_retained_by_default(store):
    paths_before = set(Path(store.path).rglob("*"))
    store.replace(store.read().limit(1))
    assert paths_before < set(Path(store.path).rglob("*"))


def test_single_day_upsert_splits_bulk_partition_once_then_rewrites_only_that_day(
    spark, store
):
    store.upsert(
        create_small_dataframe(spark, [("a", day(2), 4.0)], SERIES_SCHEMA),
        STATION_DAY_KEY,
    )
    folders_before = set(store.folders())
    store.upsert(
        create_small_dataframe(spark, [("b", day(2), 5.0)], SERIES_SCHEMA),
        STATION_DAY_KEY,
    )
    (new_folder,) = set(store.folders()) - folders_before
    assert rows(spark.read.parquet(new_folder)) == [
        ("a", day(2), 4.0),
        ("b", day(2), 5.0),
    ]
    assert len(folders_before) == len(store.folders()) == 3

    bulk_rows = [
        ("c", day(day_of_month, month), 1.0)
        for month in (3, 4)
        for day_of_month in range(2, 30)
    ]
    store.upsert(
        create_small_dataframe(spark, bulk_rows, SERIES_SCHEMA), STATION_DAY_KEY
    )
    assert len(store.folders()) == 4
    assert rows(store.read()) == sorted(
        [*STORED_ROWS, ("a", day(2), 4.0), ("b", day(2), 5.0), *bulk_rows]
    )


def test_retention_deletes_only_folders_written_by_same_instance(spark, store):
    existing_folders, retention_store, new_folders = (
        store.folders(),
        open_daily_store(spark, store.path, keep_versions=1),
        [],
    )
    for rainfall_mm in (1.0, 2.0, 3.0):
        retention_store.upsert(
            create_small_dataframe(spark, [("a", day(1), rainfall_mm)], SERIES_SCHEMA),
            STATION_DAY_KEY,
        )
        new_folders += set(retention_store.folders()) - set(existing_folders)
    assert [Path(folder).exists() for folder in existing_folders + new_folders] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert rows(retention_store.read()) == [
        STORED_ROWS[0],
        ("a", day(1), 3.0),
        STORED_ROWS[2],
    ]


def test_repeated_appends_to_same_day_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MOST_APPENDS", 2)
    for station in "cde":
        store.append(
            create_small_dataframe(spark, [(station, day(2), 1.0)], SERIES_SCHEMA)
        )
    assert len(store.folders()) == 3
    assert rows(store.read()) == STORED_ROWS + [
        (station, day(2), 1.0) for station in "cde"
    ]


def test_large_partition_is_sorted_and_written_by_multiple_tasks(spark, tmp_path):
    original_conf = spark.conf.getAll
    large_df = spark.range(0, 1_200_000, 1, 16).select(
        md5(col("id").cast("string")).alias("station_id"),
        lit(day(1)).alias("rain_date"),
        lit(0.5).alias("rainfall_mm"),
    )
    stored_df = open_daily_store(spark, str(tmp_path)).replace(large_df)
    assert rows(stored_df.groupBy("rain_date", "rainfall_mm").count()) == [
        (day(1), 0.5, 1_200_000)
    ]
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 600_000
    )
    assert stored_df.sparkSession is spark and spark.conf.getAll == original_conf
