"""DuckDB reference SQL for the queries in :mod:`puddlecast.plans.monitoring`."""

from itertools import pairwise

from puddlecast.plans.inputs_sql import (
    WINDOW_DAYS,
    FEATURE_LIST,
    FEATURES,
    LABELLED,
    READINGS,
    SCORE,
    predict_sql,
)

MODEL_CONFUSION_MATRIX = f"""WITH {LABELLED},
cells AS (SELECT (cell // 3)::INT AS target, (cell % 3)::INT AS prediction FROM range(9) AS grid(cell)),
pairs AS (SELECT station_id, target, prediction FROM labelled JOIN {predict_sql("features")} USING (station_id, rain_date))
SELECT target, prediction, count(station_id) AS observations,
    observations / nullif(sum(observations) OVER (PARTITION BY target), 0) AS target_share
FROM cells LEFT JOIN pairs USING (target, prediction) GROUP BY target, prediction
"""

MODEL_VERSION_COMPARISON = f"""WITH {LABELLED},
predicted AS (
    SELECT station_id, rain_date, model_name, first(class_code ORDER BY {SCORE} DESC, class_code) AS prediction
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_weights)) AS model_name FROM labelled)
    JOIN model_weights USING (model_name) GROUP BY ALL),
live AS (SELECT station_id, rain_date, prediction AS live_prediction FROM predicted WHERE model_name = 'live')
SELECT model_name, rain_month, count(*) AS observations, count(*) FILTER (prediction = target) AS correct,
    correct / observations AS accuracy, count(*) FILTER (prediction <> live_prediction) AS differs_from_live
FROM labelled JOIN predicted USING (station_id, rain_date) JOIN live USING (station_id, rain_date)
GROUP BY model_name, rain_month
"""

PROBABILITY_CALIBRATION = f"""WITH {LABELLED},
odds AS (
    SELECT report, target, class_code, exp({SCORE} - max({SCORE}) OVER (PARTITION BY report)) AS own
    FROM (SELECT *, row_number() OVER () AS report FROM labelled) JOIN model_weights ON model_name = 'live'),
chances AS (SELECT *, own / sum(own) OVER (PARTITION BY report) AS probability FROM odds)
SELECT class_code, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS observations,
    avg(probability) AS mean_probability, avg((target = class_code)::INT) AS observed_share
FROM chances GROUP BY ALL
"""

_SMOOTHED_SHARES = ", ".join(
    f"(count(*) FILTER (round(value, 6) > {low} AND round(value, 6) <= {high}) + 1) / (count(*) + 6)"
    for low, high in pairwise(("'-inf'::DOUBLE", 0, 1, 5, 10, 25, "'inf'::DOUBLE"))
)

FEATURE_DRIFT = f"""WITH {LABELLED},
monthly AS (
    SELECT feature, strftime(rain_date, '%Y-%m') AS rain_month, count(*) AS station_days, [{_SMOOTHED_SHARES}] AS a
    FROM features UNPIVOT (value FOR feature IN ({FEATURE_LIST})) GROUP BY ALL),
baseline AS (
    SELECT feature, [{_SMOOTHED_SHARES}] AS b
    FROM labelled UNPIVOT (value FOR feature IN ({FEATURE_LIST})) GROUP BY ALL)
SELECT feature, rain_month, station_days,
    list_sum([(a[n] - coalesce(b[n], 1 / 6)) * ln(a[n] / coalesce(b[n], 1 / 6)) FOR n IN range(1, 7)]) AS drift
FROM monthly LEFT JOIN baseline USING (feature)
"""


def _predict_with_total_sql(total_col: str) -> str:
    feature_exprs = ", ".join(
        f"coalesce(rain_{n}d, 0) - coalesce(rainfall_mm, 0) + {total_col} AS rain_{n}d"
        for n in WINDOW_DAYS
    )
    from_clause = "features JOIN measured USING (station_id, rain_date)"
    return predict_sql(
        f"(SELECT station_id, rain_date, {feature_exprs} FROM {from_clause})"
    )


MORNING_PREDICTION_SKEW = f"""WITH {FEATURES}, {READINGS},
measured AS (
    SELECT station_id, rain_date, sum(rainfall_mm) AS full_mm,
        coalesce(sum(rainfall_mm) FILTER (reading_at::TIME <= TIME '06:00:00'), 0) AS morning_mm
    FROM valid GROUP BY ALL)
SELECT early.prediction AS morning_prediction, late.prediction AS full_prediction, count(*) AS station_days
FROM {_predict_with_total_sql("morning_mm")} early JOIN {_predict_with_total_sql("full_mm")} late USING (station_id, rain_date)
GROUP BY ALL
"""

# Exact bounds used to test the approximate quantiles.
FEATURE_QUANTILE_BOUNDS = f"""WITH {LABELLED}
SELECT target, feature, count(*) AS observations, quantile_disc(value, [0.09, 0.49, 0.89]) AS lowest,
    quantile_disc(value, [0.11, 0.51, 0.91]) AS highest
FROM labelled UNPIVOT (value FOR feature IN ({FEATURE_LIST})) GROUP BY ALL
"""
