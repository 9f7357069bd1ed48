"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are durable. A store instead writes each change
to a new folder and then adds a small commit file that lists the active folders::

    <path>/_data/<version>-<id>/[part=<day>/]part-*.parquet
    <path>/_commits/<version>.json

A job that fails before committing leaves the table unchanged, and readers get snapshot isolation. Concurrent writers
are not supported. Data from earlier runs is never deleted; :meth:`Store.superseded` lists the folders that
can be cleaned up.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, unix_date

from puddlecast.session import cached
from puddlecast.sources.folders import Folder
from puddlecast.sources.tables import (
    MAX_SPLIT_BYTES,
    empty_table,
    with_small_shuffle_partitions,
    read_in_small_splits,
)

log = logging.getLogger(__name__)

# Days per partition for full loads and for changes to more days than this. Smaller changes use daily partitions.
BULK_DAYS = 32
# Appended folders that cover the same day range are compacted once there are this many.
MOST_APPENDS = 32

_PART = "part"

# Maps each folder to its inclusive (first, last) day range, or to None if it is unpartitioned.
FolderDayRanges = dict[str, tuple[int, int] | None]


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a store. Version 0 means that nothing has been committed."""

    version: int = 0
    folders: FolderDayRanges = field(default_factory=dict)
    schema: str | None = None
    tag: str | None = None


@dataclass(frozen=True, eq=False)
class Store:
    """A versioned table at ``path``, optionally partitioned by ``date``. Days are epoch days, as in ``unix_date``.

    Writes accept an optional ``tag`` as an idempotency key. A write whose tag matches the latest commit is skipped,
    so replaying a micro-batch or an interrupted run is safe.

    If ``keep_versions`` is set, folders written by this instance are deleted that many versions after being
    superseded. Disabling ``rebalance`` avoids a shuffle on partitioned writes but produces more files.
    """

    spark: SparkSession
    path: str
    date: Column | None = None
    sort_by: Sequence[str] = ()
    keep_versions: int | None = None
    rebalance: bool = True
    _own_folders: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def is_written(self) -> bool:
        return self._commits().holds(_commit_file_name(1))

    def read_commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version``, defaulting to the latest."""
        commits_dir = self._commits()
        version = _find_latest_version(commits_dir) if version is None else version
        metadata = (
            json.loads(commits_dir.read_text(_commit_file_name(version)))
            if version
            else asdict(Commit())
        )
        day_ranges = {
            name: tuple(day_range) if isinstance(day_range, list) else None
            for name, day_range in metadata["folders"].items()
        }
        return Commit(**metadata | {"folders": day_ranges})

    def folders(self) -> list[str]:
        """Return the paths of the active folders, for non-Spark readers."""
        return [f"{self.path}/{folder}" for folder in self.read_commit().folders]

    def superseded(self) -> list[str]:
        """Return folders from earlier versions and aborted writes that the latest version does not reference."""
        latest_commit = self.read_commit()
        roots = [
            f"_data/{name}" for name in Folder(self.spark, f"{self.path}/_data").names()
        ]
        finished_roots = [
            root for root in roots if root < _data_prefix(latest_commit.version + 1)
        ]
        written_folders = [
            folder
            for root in finished_roots
            for folder in self._parts_of(root) or [root]
        ]
        return sorted(
            f"{self.path}/{folder}"
            for folder in written_folders
            if folder not in latest_commit.folders
        )

    def read(self) -> DataFrame:
        """Read the latest version, falling back to plain Parquet files. Raise if the path has no data."""
        latest_commit = self.read_commit()
        if latest_commit.version:
            return self._scan(latest_commit.folders, latest_commit.schema)
        if not Folder(self.spark, self.path).holds_data():
            raise FileNotFoundError(f"Nothing is stored at {self.path}")
        return read_in_small_splits(self.spark, [self.path])

    def read_or_empty(
        self,
        schema: str,
        days: Collection[int] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the partitions that cover ``days`` (default: all) using ``schema``.

        The result may include rows from other days. It is empty if the store has no commits.
        """
        commit = self.read_commit(version)
        self._refuse_plain_files(commit)
        return self._scan(_prune_folders(commit, days), schema)

    def days_of(self, df: DataFrame) -> set[int] | None:
        """Collect the distinct days in ``df`` (low cardinality), or return None if the store is unpartitioned."""
        if self.date is None:
            return None
        return {day for (day,) in df.select(unix_date(self.date)).distinct().collect()}

    def days_from(self, first_day: int) -> set[int]:
        """Return the last day of each partition that may contain rows on or after ``first_day``."""
        return {
            day_range[1]
            for day_range in self.read_commit().folders.values()
            if day_range and day_range[1] >= first_day
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        commit = self._write(self.read_commit(), df, BULK_DAYS, kept={}, tag=None)
        return self._scan(commit.folders, commit.schema)

    def replace_files(self, write_fn: Callable[[str], object]) -> str:
        """Overwrite the table with the files that ``write_fn`` writes to a new folder, and return its path."""
        version = self.read_commit().version + 1
        root = _unique_data_root(version)
        write_fn(f"{self.path}/{root}")
        self._record(Commit(version, {root: None}))
        return f"{self.path}/{root}"

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, compacting any day range that has reached ``MOST_APPENDS`` folders."""
        base_commit = self.read_commit()
        self._refuse_plain_files(base_commit)
        if tag is None or tag != base_commit.tag:
            folder_counts = Counter(base_commit.folders.values())
            kept = {
                folder: day_range
                for folder, day_range in base_commit.folders.items()
                if folder_counts[day_range] < MOST_APPENDS
            }
            compaction_df = self._scan(
                base_commit.folders.keys() - kept.keys(), df.schema.toNullable().toDDL()
            )
            self._write(
                base_commit,
                df.unionByName(compaction_df),
                1 if base_commit.folders else BULK_DAYS,
                kept,
                tag,
            )

    def rewrite(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        schema: str,
        days: Collection[int] | None = None,
        tag: str | None = None,
    ) -> None:
        """Rewrite the partitions that cover ``days`` with ``transform_fn``. Others are neither read nor written."""
        base_commit = self.read_commit()
        self._refuse_plain_files(base_commit)
        if tag is None or tag != base_commit.tag:
            width = (
                1
                if base_commit.folders and days is not None and len(days) <= BULK_DAYS
                else BULK_DAYS
            )
            affected_folders = _prune_folders(base_commit, days, width)
            kept = {
                folder: day_range
                for folder, day_range in base_commit.folders.items()
                if folder not in affected_folders
            }
            self._write(
                base_commit,
                transform_fn(self._scan(affected_folders, schema)),
                width,
                kept,
                tag,
            )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        schema: str | None = None,
        tag: str | None = None,
    ) -> None:
        """Replace the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        schema = schema or df.schema.toDDL()
        if self.read_commit().folders:
            with cached(df):
                self.rewrite(
                    lambda existing_df: merge_fn(existing_df, df),
                    schema,
                    self.days_of(df),
                    tag,
                )
        else:
            self.rewrite(lambda empty_df: merge_fn(empty_df, df), schema, tag=tag)

    def upsert(self, df: DataFrame, key: list[str], tag: str | None = None) -> None:
        """Upsert ``df`` by ``key``. The key must determine the partition date."""
        self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, key, "left_anti"
            ).unionByName(new_df),
            tag=tag,
        )

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _refuse_plain_files(self, commit: Commit) -> None:
        if not commit.version and Folder(self.spark, self.path).holds_data():
            raise ValueError(
                f"{self.path} holds plain files; load them into a store before changing them"
            )

    def _scan(self, folders: Collection[str], schema: str) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        return read_in_small_splits(
            self.spark, [f"{self.path}/{folder}" for folder in sorted(folders)], schema
        )

    def _write(
        self,
        base_commit: Commit,
        df: DataFrame,
        width: int,
        kept: FolderDayRanges,
        tag: str | None,
    ) -> Commit:
        root = _unique_data_root(base_commit.version + 1)
        if self.date is None:
            _build_writer(
                df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            ).parquet(f"{self.path}/{root}")
            new_folders = {root: None}
        else:
            day = unix_date(self.date)
            keyed_df = df.withColumn(_PART, day - pmod(day, lit(width)))
            # Rebalancing avoids small files while still splitting a skewed partition across many tasks.
            balanced_df = (
                with_small_shuffle_partitions(keyed_df).hint("rebalance", _PART)
                if self.rebalance
                else keyed_df
            )
            sorted_df = (
                balanced_df.sortWithinPartitions(_PART, *self.sort_by)
                if self.sort_by
                else balanced_df
            )
            _build_writer(sorted_df).partitionBy(_PART).parquet(f"{self.path}/{root}")
            new_folders = {
                folder: (first_day, first_day + width - 1)
                for folder, first_day in self._parts_of(root).items()
            }
        commit = self._record(
            Commit(base_commit.version + 1, kept | new_folders, df.schema.toDDL(), tag)
        )
        if self.keep_versions is not None:
            self._expire(commit, new_folders)
        return commit

    def _expire(self, commit: Commit, new_folders: FolderDayRanges) -> None:
        """Track the last version referencing each folder this instance wrote, and delete folders past retention."""
        active_folders = [
            folder
            for folder in [*self._own_folders, *new_folders]
            if folder in commit.folders
        ]
        self._own_folders.update(dict.fromkeys(active_folders, commit.version))
        for folder, version in list(self._own_folders.items()):
            if commit.version - version > self.keep_versions:
                Folder(self.spark, f"{self.path}/{folder}").remove()
                del self._own_folders[folder]

    def _parts_of(self, root: str) -> dict[str, int]:
        names = [
            name
            for name in Folder(self.spark, f"{self.path}/{root}").names()
            if name.startswith(f"{_PART}=")
        ]
        return {f"{root}/{name}": int(name.removeprefix(f"{_PART}=")) for name in names}

    def _record(self, commit: Commit) -> Commit:
        self._commits().create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        log.info("Committed version %d of %s", commit.version, self.path)
        return commit


def _build_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that caps row groups at ``MAX_SPLIT_BYTES``, since readers cannot split a row group."""
    return df.write.option("parquet.block.size", MAX_SPLIT_BYTES)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _data_prefix(version: int) -> str:
    return f"_data/{version:010d}"


def _unique_data_root(version: int) -> str:
    return f"{_data_prefix(version)}-{uuid.uuid4().hex[:12]}"


def _prune_folders(
    commit: Commit, days: Collection[int] | None, width: int = 1
) -> FolderDayRanges:
    """Return the folders that may overlap the ``width``-day buckets containing ``days``."""
    if days is None:
        return commit.folders
    buckets = {day // width for day in days}

    def overlaps_buckets(first_day: int, last_day: int) -> bool:
        return not buckets.isdisjoint(range(first_day // width, last_day // width + 1))

    return {
        folder: day_range
        for folder, day_range in commit.folders.items()
        if day_range is None or overlaps_buckets(*day_range)
    }


def _find_latest_version(commits_dir: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so this takes O(log n) file checks."""

    def is_missing(version: int) -> bool:
        return not commits_dir.holds(_commit_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
