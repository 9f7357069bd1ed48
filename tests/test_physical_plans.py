"""Tests for physical plan properties that affect scalability, such as pushdown, shuffles and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from puddlecast.operators import frames
from puddlecast.operators.fetches import build_total_versions
from puddlecast.operators.neighbours import with_neighbour_stats
from puddlecast.operators.observations import join_reports_to_features
from puddlecast.operators.readings import extract_reading_dates
from puddlecast.operators.refresh_windows import (
    get_accepted_windows,
    scan_readings_for_windows,
    compute_window_coverage,
)
from puddlecast.operators.stations import with_area
from puddlecast.operators.trailing import with_point_in_time_rainfall
from puddlecast.plans.catalogue import discover_queries
from puddlecast.plans.inputs import Inputs
from puddlecast.session import checkpoint_dataframe
from puddlecast.sources.service import ArchiveService
from tests.helpers import at, day, rows, table


@pytest.fixture
def executed(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def plan_of(spark, awkward_dir, executed):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: executed(discover_queries()[name](session, awkward_dir))


def test_date_range_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("readings_range_scan")
    assert (
        "GreaterThanOrEqual(date_time,2024-03-01), LessThan(date_time,2024-03-32)"
        in plan
    )
    assert "received_at" not in plan


@pytest.mark.parametrize("name", ["readings_range_scan"])
def test_readings_are_scanned_once_before_adaptive_execution(
    spark, awkward_dir, capsys, name
):
    discover_queries()[name](spark, awkward_dir).explain("formatted")
    assert capsys.readouterr().out.count("gauge_readings.parquet") == 1


def test_refresh_scan_pushes_down_dates_and_filters_stations_before_parsing(
    spark, awkward_dir, capsys
):
    requests_df = table(
        spark, "refresh_requests", [(1, "busy", at("03-09 06:00"), None, 2, None, None)]
    )
    readings_df = Inputs(spark, awkward_dir).table("gauge_readings")
    scan_readings_for_windows(readings_df, get_accepted_windows(requests_df)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(date_time,2024-03-07), LessThan(date_time,2024-03-10)"
        in plan
    )
    assert plan.index("Join type: LeftSemi") < plan.index("RLIKE(value_text")


def test_corrections_are_resolved_without_sorting(plan_of):
    assert "Sort" not in plan_of("corrected_daily_totals")


def test_daily_totals_evaluate_each_regex_once_and_shuffle_once(plan_of):
    plan = plan_of("daily_totals").split("FileScan")[0]
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (2, 1)


def test_all_features_share_one_window(plan_of):
    assert plan_of("rolling_features").count("Window [") == 1


def test_prediction_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 7, Partial", plan_of("predict_current_condition")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda inputs, add_skew: join_reports_to_features(
            inputs.series(), add_skew(inputs.reports())
        ),
        lambda inputs, add_skew: with_point_in_time_rainfall(
            inputs.readings(), add_skew(inputs.reports())
        ),
        lambda inputs, add_skew: with_area(
            add_skew(inputs.readings()), inputs.table("stations"), skewed=True
        ),
        lambda inputs, add_skew: ArchiveService(
            add_skew(inputs.table("gauge_readings"))
        ).readings(inputs.measures(), day(1, 1), day(31, 12)),
        lambda inputs, add_skew: compute_window_coverage(
            add_skew(get_accepted_windows(inputs.table("refresh_requests"))),
            extract_reading_dates(inputs.table("gauge_readings")),
        ),
    ],
    ids=["training set", "rain before reports", "areas", "range scan", "coverage"],
)
def test_row_level_joins_split_hot_key_across_partitions(
    spark, awkward_dir, monkeypatch, join
):
    def add_skew(df):
        most_frequent_df = (
            df.groupBy(*df.columns)
            .count()
            .orderBy(desc("count"))
            .limit(1)
            .drop("count")
        )
        duplicates_df = most_frequent_df.withColumn(
            "copy", explode(expr("sequence(1, 30000)"))
        )
        return checkpoint_dataframe(df.union(duplicates_df.drop("copy")).repartition(8))

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16")

    def max_partition_share() -> float:
        partition_sizes = Counter(
            rows(
                join(Inputs(session, awkward_dir), add_skew).select(
                    spark_partition_id()
                )
            )
        )
        assert partition_sizes.total() > 30_000
        return max(partition_sizes.values()) / 30_000

    assert max_partition_share() < 0.5
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1_000)
    assert max_partition_share() < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    join_key = (
        when(col("id") % 3 == 0, 1)
        .when(col("id") % 5 == 0, 99)
        .when(col("id") % 7 > 0, col("id") % 50)
    )
    facts_df = spark.range(0, 600, 1, 6).withColumn("key", join_key)
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    assert rows(frames.salted_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.fixture
def static_plans(spark):
    """Return a session with auto-broadcast joins and adaptive execution disabled, so neither can mask key skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def max_partition_size(df) -> int:
    return max(Counter(rows(df.select(spark_partition_id()))).values())


def test_salted_join_splits_hot_key_using_precomputed_counts(static_plans, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    facts_df = static_plans.range(0, 1000, 1, 10).select(
        least("id", lit(50)).alias("key")
    )
    key_counts_df = facts_df.groupBy("key").agg(count("*").alias("size"))
    joined_df = frames.salted_join(facts_df, key_counts_df, ["key"], counted_in="size")
    assert rows(joined_df) == [(key, 1) for key in range(50)] + [(50, 950)] * 950
    assert max_partition_size(joined_df) < 500


def test_single_area_and_date_is_split_across_partitions(static_plans):
    stations_df = static_plans.range(1000).select(
        col("id").alias("station_id"), lit("north").alias("area")
    )
    series_df = stations_df.select(
        "station_id", lit(day(1, 3)).alias("rain_date"), lit(2.0).alias("rainfall_mm")
    )
    neighbour_stats_df = with_neighbour_stats(
        checkpoint_dataframe(series_df), checkpoint_dataframe(stations_df)
    )
    assert (
        rows(neighbour_stats_df, "neighbours", "neighbours_mm") == [(999, 2.0)] * 1000
    )
    assert max_partition_size(neighbour_stats_df) < 500


@pytest.mark.parametrize("repeats", [3, 100])
def test_fetches_with_same_station_and_timestamp_are_split_across_partitions(
    static_plans, repeats
):
    fetched_at = at("03-02 06:00")
    rain_date = day(1, 3)
    daily_total = struct(
        lit(rain_date).alias("rain_date"),
        floor(col("id") / repeats).cast("double").alias("rainfall_mm"),
    )
    validated_fetches_df = static_plans.range(900).select(
        lit("busy").alias("station_id"),
        lit(fetched_at.isoformat()).cast("timestamp_ntz").alias("fetched_at"),
        col("id").alias("fetch_id"),
        lit(0).alias("part_no"),
        lit(None).cast("string").alias("reason"),
        array(daily_total).alias("totals"),
    )
    versions_df = checkpoint_dataframe(build_total_versions(validated_fetches_df))
    version_count = 900 // repeats
    end_times = [fetched_at] * (version_count - 1) + [None]
    assert rows(versions_df) == [
        ("busy", rain_date, n + 1, n, n * repeats, fetched_at, end_time)
        for n, end_time in enumerate(end_times)
    ]
    assert max_partition_size(versions_df) < version_count / 2
