"""Monitor feature drift and training-serving skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    log,
    percentile_approx,
    posexplode,
    when,
)

from puddlecast.functions.amounts import COMPARISON_DECIMALS, add_ignoring_nulls
from puddlecast.functions.times import (
    SECONDS_PER_HOUR,
    to_month_key,
    format_month_key,
    second_of_day,
)
from puddlecast.ml.linear_model import LinearModel
from puddlecast.operators.features import FEATURES, WINDOWS, feature_name, with_features
from puddlecast.operators.series import station_date_window
from puddlecast.schemas import STATION_DAY_KEY

# Inclusive upper edges of the rainfall bins, in millimetres. Larger values fall into a final overflow bin.
DRIFT_BIN_EDGES = (0, 1, 5, 10, 25)

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def compute_quantiles_by_class(labelled_reports: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of each feature per class of labelled reports."""
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        labelled_reports.dropna(subset=list(FEATURES))
        .unpivot("target", list(FEATURES), "feature", "value")
        .groupBy("target", "feature")
        .agg(
            F.count("*").alias("observations"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def compute_monthly_drift(series: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month, with the labelled reports as the baseline.

    Both histograms are built in one pass: each day counts once for its month, and once per report for the baseline.
    """
    bins = range(len(DRIFT_BIN_EDGES) + 1)
    # A value only exceeds a bin edge if it still does after rounding to six decimals.
    tolerance = 0.5 * 10**-COMPARISON_DECIMALS

    def assign_bin(feature: str) -> Column:
        return sum(
            (col(feature) >= edge + tolerance).cast("int") for edge in DRIFT_BIN_EDGES
        )

    def build_histogram(prefix: str, weight: Column) -> list[Column]:
        return [
            F.sum(when(col("bin") == n, weight).otherwise(0)).alias(f"{prefix}_{n}")
            for n in bins
        ]

    def smooth_and_normalise(counts: list[Column]) -> list[Column]:
        total = sum(counts) + len(bins)
        return [(count + 1) / total for count in counts]

    has_all_features = sum(map(col, FEATURES)).isNotNull()
    monthly_counts = [col(f"days_{n}") for n in bins]
    baseline_counts = [col(f"reports_{n}") for n in bins]
    psi = sum(
        (p - q) * log(p / q)
        for p, q in zip(
            smooth_and_normalise(monthly_counts),
            smooth_and_normalise(baseline_counts),
            strict=True,
        )
    )
    return (
        with_features(
            series.join(
                reports.groupBy(*STATION_DAY_KEY).count(), STATION_DAY_KEY, "left"
            )
        )
        .select(
            to_month_key(col("rain_date")).alias("month"),
            coalesce(when(has_all_features, col("count")), lit(0)).alias("reports"),
            *FEATURES,
        )
        .select(
            "month",
            "reports",
            posexplode(array(*map(assign_bin, FEATURES))).alias("index", "bin"),
        )
        .dropna(subset="bin")
        .groupBy("index", "month")
        .agg(
            *build_histogram("days", lit(1)),
            *build_histogram("reports", col("reports")),
        )
        .withColumns(
            {
                f"reports_{n}": F.sum(f"reports_{n}").over(Window.partitionBy("index"))
                for n in bins
            }
        )
        .select(
            get(lit(list(FEATURES)), "index").alias("feature"),
            format_month_key(col("month")).alias("rain_month"),
            sum(monthly_counts).alias("station_days"),
            psi.alias("drift"),
        )
    )


def compare_partial_day_predictions(
    series: DataFrame,
    valid_readings: DataFrame,
    model: LinearModel,
    cutoff_hour: int = 6,
) -> DataFrame:
    """Cross-tabulate station-days by the prediction from readings up to ``cutoff_hour`` and from the full day.

    Only the current day's total is recomputed from the readings. Preceding rows use their stored totals.
    """
    is_within_cutoff = (
        second_of_day(col("reading_at")) <= cutoff_hour * SECONDS_PER_HOUR
    )
    daily_totals = valid_readings.groupBy(*STATION_DAY_KEY).agg(
        F.sum(when(is_within_cutoff, col("rainfall_mm")).otherwise(0.0)).alias(
            "morning_mm"
        ),
        F.sum("rainfall_mm").alias("full_mm"),
    )

    def sum_preceding_rainfall(window_size: int) -> Column:
        return (
            F.sum("rainfall_mm").over(
                station_date_window().rowsBetween(1 - window_size, -1)
            )
            if window_size > 1
            else lit(0.0)
        )

    days = (
        series.join(daily_totals, STATION_DAY_KEY, "left")
        .withColumns(
            {
                f"before_{window_size}": sum_preceding_rainfall(window_size)
                for window_size in WINDOWS
            }
        )
        .filter(col("full_mm").isNotNull())
    )
    for period in ("morning", "full"):
        features = {
            feature_name(window_size): add_ignoring_nulls(
                col(f"before_{window_size}"), col(f"{period}_mm")
            )
            for window_size in WINDOWS
        }
        days = days.withColumns(features).withColumn(
            f"{period}_prediction", model.prediction()
        )
    return days.groupBy("morning_prediction", "full_prediction").agg(
        F.count("*").alias("station_days")
    )
