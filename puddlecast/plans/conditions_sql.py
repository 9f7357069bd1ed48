"""DuckDB reference queries for :mod:`puddlecast.plans.conditions`."""

from puddlecast.plans.inputs_sql import (
    FEATURE_LIST,
    FEATURES,
    FETCHES,
    SCORE,
    SERIES,
    rolling_features_sql,
    latest_rows_sql,
    predict_sql,
)

_CURRENT_PREDICTIONS = predict_sql(latest_rows_sql("features"))

PREDICT_CURRENT_CONDITION = f"""WITH {FEATURES}
SELECT station_id, rain_date, {FEATURE_LIST}, prediction, prediction_label FROM {_CURRENT_PREDICTIONS}
"""

SCORE_HISTORY = f"WITH {FEATURES} SELECT station_id, rain_date, prediction, prediction_label FROM {predict_sql('features')}"

RECENT_RAINFALL_BARS = f"""WITH {SERIES},
bars AS (SELECT *, max(rainfall_mm) OVER (PARTITION BY station_id) AS wettest FROM {latest_rows_sql("series", 7)})
SELECT station_id, recency AS bar_no, rain_date::TEXT AS date_text, rainfall_mm,
    CASE WHEN wettest > 0 THEN rainfall_mm / wettest * 100 WHEN wettest = 0 THEN rainfall_mm * 100
        ELSE abs(rainfall_mm) * 0 END AS width_pct,
    printf('%.1f mm', rainfall_mm) AS amount_text
FROM bars
"""

PUBLISH_STATUS_REPORT = f"""WITH {FEATURES},
lengths AS (SELECT station_id, least(count(*), 7)::INT AS recent_rows FROM series GROUP BY ALL)
SELECT station_id, rain_date, prediction_label, coalesce(colour, '#6b7280') AS colour,
    coalesce(description, '') AS description, rain_1d, rain_3d, rain_7d, recent_rows,
    '2024-04-02 06:00 UTC' AS updated_text
FROM {_CURRENT_PREDICTIONS} JOIN lengths USING (station_id) LEFT JOIN condition_styles ON condition_label = prediction_label
"""

SITE_ENTRIES = f"""WITH {FEATURES}
SELECT station_id, area, coalesce(station_name, station_id) AS title,
    row_number() OVER (PARTITION BY area ORDER BY title, station_id) AS list_no, rain_date, prediction_label
FROM {_CURRENT_PREDICTIONS} LEFT JOIN stations USING (station_id)
"""

DAILY_UPDATE_RUN = f"""WITH {FEATURES}, {FETCHES},
updated AS (
    SELECT station_id, rain_date, coalesce(newest_totals.rainfall_mm, series.rainfall_mm) AS rainfall_mm
    FROM series FULL JOIN newest_totals USING (station_id, rain_date)),
old AS {_CURRENT_PREDICTIONS},
new AS {predict_sql(latest_rows_sql(rolling_features_sql("updated")))}
SELECT station_id, new.rain_date, new.rain_7d, new.prediction, old.prediction AS previous_prediction
FROM new LEFT JOIN old USING (station_id)
"""

CONDITION_SPELLS = f"""WITH {FEATURES},
runs AS (
    SELECT *, rain_date - (row_number() OVER (PARTITION BY station_id, prediction ORDER BY rain_date))::INT AS run
    FROM {predict_sql("features")} WHERE prediction IS NOT NULL)
SELECT station_id, min(rain_date) AS spell_start, max(rain_date) AS spell_end, prediction, count(*)::INT AS spell_days,
    sum(rainfall_mm) AS rainfall_mm
FROM runs GROUP BY station_id, prediction, run
"""

DRY_WEATHER_OUTLOOK = f"""WITH {FEATURES},
now AS {_CURRENT_PREDICTIONS},
continued AS (FROM series UNION ALL SELECT station_id, rain_date + unnest(range(1, 8))::INT, 0 FROM now),
dry AS (SELECT station_id, rain_date AS dry_on FROM {predict_sql(rolling_features_sql("continued"))} WHERE prediction = 0)
SELECT station_id, rain_date, prediction, (min(dry_on - rain_date) FILTER (dry_on >= rain_date))::INT AS days_until_dry
FROM now LEFT JOIN dry USING (station_id) GROUP BY ALL
"""

MONTHLY_AREA_SUMMARY = f"""WITH {FEATURES},
days AS (
    SELECT *, coalesce(area, 'unknown') AS place, strftime(rain_date, '%Y-%m') AS period
    FROM {predict_sql("features")} LEFT JOIN stations USING (station_id) WHERE rainfall_mm IS NOT NULL)
SELECT ['area_month', 'area', 'month', 'network'][grouping(place, period) + 1] AS grain,
    coalesce(place, 'all') AS area, coalesce(period, 'all') AS rain_month, count(DISTINCT station_id) AS stations,
    count(*) AS station_days, avg(rainfall_mm) AS mean_mm, max(rainfall_mm) AS max_mm,
    count(*) FILTER (prediction = 0) AS dry_days, count(*) FILTER (prediction = 1) AS some_days,
    count(*) FILTER (prediction = 2) AS lots_days
FROM days GROUP BY CUBE (place, period) HAVING count(*) > 0
"""

WETTEST_WEEKS = f"""WITH {FEATURES},
peaks AS (
    SELECT coalesce(area, 'unknown') AS place, station_id, rain_date, round(rain_7d, 6) AS peak
    FROM features LEFT JOIN stations USING (station_id) WHERE rain_7d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY peak DESC, rain_date) = 1)
SELECT place AS area, (row_number() OVER (PARTITION BY place ORDER BY peak DESC, station_id))::INT AS area_rank,
    station_id, rain_date, peak AS rain_7d
FROM peaks QUALIFY area_rank <= 10
"""

# Acceptable predictions for a float32 export of the live model: any class within 0.001 of the top score.
NEAR_BEST_CLASSES = f"""WITH {FEATURES},
near AS (
    SELECT *, {SCORE} AS score FROM features JOIN model_weights ON model_name = 'live'
    QUALIFY score IS NULL OR score >= max(score) OVER (PARTITION BY station_id, rain_date) - 0.001)
SELECT station_id, rain_date, rain_7d, list(if(score IS NULL, NULL, class_code)) AS classes FROM near GROUP BY ALL
"""
