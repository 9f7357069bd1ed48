"""Parse runners' track condition reports and build labelled datasets from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    get,
    greatest,
    lit,
    size,
    struct,
    when,
)

from puddlecast.functions.labels import DRY, encode_label
from puddlecast.functions.parsing import form_time
from puddlecast.functions.times import SECONDS_PER_HOUR, seconds_between
from puddlecast.operators.features import FEATURES, with_features
from puddlecast.operators.frames import salted_join, with_computed
from puddlecast.schemas import STATION_DAY_KEY

# Columns holding the daily report count for each class, ordered by class code.
VOTE_COLUMNS = ("dry_votes", "some_votes", "lots_votes")


def parse_reports(observations: DataFrame) -> DataFrame:
    """Add ``observed_at``, the class as ``target``, and a ``status``. Imported reports already have the first two."""
    if "observed_at" not in observations.columns:
        observations = with_computed(
            observations,
            observed_at=form_time(col("observed_text")),
            target=encode_label(col("track_state")),
        )
    status = (
        when(col("observed_at").isNull(), "bad_time")
        .when(col("target").isNull(), "unknown_label")
        .otherwise("ok")
    )
    return observations.withColumn("status", status)


def filter_valid_reports(observations: DataFrame) -> DataFrame:
    """Return the reports with a valid timestamp and a known label, keeping duplicates."""
    valid_reports = parse_reports(observations).filter(col("status") == "ok")
    return valid_reports.select(
        "station_id",
        "observed_at",
        col("observed_at").cast("date").alias("rain_date"),
        "target",
    )


def filter_invalid_reports(observations: DataFrame) -> DataFrame:
    """Return the original rows that :func:`filter_valid_reports` rejects, with a ``reason`` column."""
    invalid_reports = parse_reports(observations).filter(col("status") != "ok")
    return invalid_reports.select(*observations.columns, col("status").alias("reason"))


def vote_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count reports by class."""
    return [
        count_if(col("target") == code).alias(name)
        for code, name in enumerate(VOTE_COLUMNS)
    ]


def total_votes() -> Column:
    """Return the day's report count across all classes."""
    return sum(map(col, VOTE_COLUMNS[1:]), col(VOTE_COLUMNS[0]))


def votes_for_class(class_code: Column) -> Column:
    """Return the day's vote count for a class, or 0 for a code that runners cannot report."""
    return coalesce(get(array(*VOTE_COLUMNS), class_code), lit(0))


def count_daily_votes(reports: DataFrame) -> DataFrame:
    """Count reports by class for each station and day."""
    return reports.groupBy(*STATION_DAY_KEY).agg(*vote_count_aggregates())


def labelled_days(series: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per observed station and day with complete features, and its vote count for each class.

    All reports for a day have the same features, so this is the training set with duplicates aggregated into weights,
    and popular tracks cause no skew. Votes are joined to the series before the feature window, while both sides are
    still partitioned by station and day.
    """
    daily_features = with_features(
        series.join(count_daily_votes(reports), STATION_DAY_KEY, "left")
    )
    return daily_features.select(*STATION_DAY_KEY, *FEATURES, *VOTE_COLUMNS).dropna()


def join_reports_to_features(series: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each report to the features for its station and day."""
    labelled = salted_join(reports, with_features(series), STATION_DAY_KEY)
    return labelled.select(
        "station_id", "observed_at", "rain_date", *FEATURES, "target"
    )


def count_report_matches(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Count each station's reports that are usable for training, and the rest by exclusion reason."""
    report_counts = (
        parse_reports(observations)
        .groupBy(
            "station_id",
            col("observed_at").cast("date").alias("rain_date"),
            "target",
            "status",
        )
        .count()
    )
    outcome = (
        when(col("status") != "ok", col("status"))
        .when(col("stored").isNull(), "no_rainfall")
        .when(col("rainfall_mm").isNull(), "null_rainfall")
        .otherwise("usable")
    )
    outcome_names = (
        "bad_time",
        "unknown_label",
        "no_rainfall",
        "null_rainfall",
        "usable",
    )
    usable_classes = collect_set(when(col("fate") == "usable", col("target")))
    return (
        report_counts.join(
            series.withColumn("stored", lit(True)), STATION_DAY_KEY, "left"
        )
        .withColumn("fate", outcome)
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("observations"),
            *[
                F.sum(when(col("fate") == name, col("count")).otherwise(0)).alias(name)
                for name in outcome_names
            ],
            size(usable_classes).alias("usable_classes"),
        )
    )


def compute_daily_consensus(reports: DataFrame) -> DataFrame:
    """Return the most frequent and the latest reported class per station and day. Ties go to the wetter class."""
    # One max timestamp per class keeps the aggregation buffer fixed-width, which hash aggregation requires.
    latest_times = [
        F.max(when(col("target") == code, col("observed_at"))).alias(f"last_{name}")
        for code, name in enumerate(VOTE_COLUMNS)
    ]

    def argmax_class(columns: list[str]) -> Column:
        candidates = [
            struct(col(name).alias("by"), lit(code).alias("code"))
            for code, name in enumerate(columns)
        ]
        return greatest(*candidates)["code"]

    return (
        reports.groupBy(*STATION_DAY_KEY)
        .agg(*vote_count_aggregates(), *latest_times)
        .select(
            *STATION_DAY_KEY,
            *VOTE_COLUMNS,
            argmax_class(list(VOTE_COLUMNS)).alias("consensus"),
            (greatest(*VOTE_COLUMNS) / total_votes()).alias("agreement"),
            argmax_class([f"last_{name}" for name in VOTE_COLUMNS]).alias("last_class"),
        )
    )


def find_wet_episodes(reports: DataFrame) -> DataFrame:
    """Return one row per run of wet reports, ended by the next dry report. Timestamp ties use the wettest class.

    Reports are sorted only within each day and split into segments that end at a dry report. Only a day's first and
    last segments can cross midnight, so the station-wide window partition holds at most two rows per day.
    """
    day_window = Window.partitionBy(*STATION_DAY_KEY)
    rest_of_day_window = day_window.orderBy(desc("observed_at"))
    wet_at = when(col("target") != DRY, col("observed_at"))
    segments = (
        reports.groupBy(*STATION_DAY_KEY, "observed_at")
        .agg(F.max("target").alias("target"))
        .withColumn(
            "dry_at",
            F.min(when(col("target") == DRY, col("observed_at"))).over(
                rest_of_day_window
            ),
        )
        .groupBy(*STATION_DAY_KEY, "dry_at")
        .agg(
            F.min(wet_at).alias("wet_from"),
            F.max(wet_at).alias("last_wet_at"),
            F.max("target").alias("worst_class"),
        )
        .withColumn(
            "enclosing_day",
            when(col("dry_at") > F.min("dry_at").over(day_window), col("rain_date")),
        )
    )
    lookahead_window = Window.partitionBy("station_id", "enclosing_day").orderBy(
        coalesce("dry_at", "last_wet_at").desc()
    )
    hours_to_dry = seconds_between(col("wet_from"), col("dry_at")) / SECONDS_PER_HOUR
    return (
        segments.withColumn("dry_at", F.min("dry_at").over(lookahead_window))
        .filter(col("worst_class") != DRY)
        .groupBy("station_id", "enclosing_day", "dry_at")
        .agg(
            F.min("wet_from").alias("wet_from"),
            F.max("last_wet_at").alias("last_wet_at"),
            F.max("worst_class").alias("worst_class"),
        )
        .select(
            "station_id",
            "wet_from",
            "last_wet_at",
            "worst_class",
            "dry_at",
            hours_to_dry.alias("hours_to_dry"),
        )
    )
