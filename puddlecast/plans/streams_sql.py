"""DuckDB reference SQL for the output of :mod:`puddlecast.plans.streams` once all input has been processed."""

from puddlecast.plans.inputs_sql import (
    FEATURE_LIST,
    FETCHES,
    LABELLED,
    READINGS,
    REPORTS,
    SERIES,
    rolling_features_sql,
    latest_rows_sql,
    predict_sql,
)

STREAM_REFRESH_HISTORY = f"""WITH {SERIES}, {FETCHES}
SELECT station_id, rain_date, coalesce(newest_totals.rainfall_mm, series.rainfall_mm) AS rainfall_mm, fetch_id
FROM series FULL JOIN newest_totals USING (station_id, rain_date)
"""

STREAM_DAILY_TOTALS = f"""WITH {READINGS}
SELECT station_id, rain_date, sum(rainfall_mm) AS rainfall_mm, count(*) AS readings
FROM valid WHERE days_late <= 7 GROUP BY ALL
"""

STREAM_CORRECTED_TOTALS = f"""WITH {READINGS},
counted AS (
    SELECT * FROM valid WHERE days_late <= 7
    QUALIFY row_number() OVER (
        PARTITION BY station_id, measure_id, reading_at ORDER BY received_at DESC, rainfall_mm DESC) = 1)
SELECT station_id, rain_date, round(sum(rainfall_mm), 6) AS rainfall_mm, count(*) AS readings FROM counted GROUP BY ALL
"""

STREAM_CURRENT_CONDITION = f"""WITH {READINGS}
SELECT station_id, rain_date, {FEATURE_LIST}, prediction FROM {predict_sql(latest_rows_sql(rolling_features_sql("totals")))}
"""

STREAM_RAIN_EVENTS = f"""WITH {READINGS},
wet AS (
    SELECT *, epoch(reading_at - lag(reading_at) OVER (PARTITION BY station_id ORDER BY reading_at)) AS pause
    FROM valid WHERE days_late <= 7 AND rainfall_mm > 0),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6 * 3600) OVER (PARTITION BY station_id ORDER BY reading_at) AS event FROM wet)
SELECT station_id, min(reading_at) AS first_at, max(reading_at) AS last_at, count(*) AS readings,
    sum(rainfall_mm) AS rainfall_mm
FROM numbered GROUP BY station_id, event
"""

STREAM_SILENT_STATIONS = """
SELECT station_id, received_at AS last_heard_at,
    lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
FROM gauge_readings
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 36 HOUR
"""

STREAM_OBSERVATION_ACCURACY = f"""WITH {LABELLED}
SELECT rain_date, count(*) AS observations, count(*) FILTER (prediction = target) AS correct,
    correct / observations AS accuracy
FROM labelled JOIN {predict_sql("features")} USING (station_id, rain_date) GROUP BY rain_date
"""

STREAM_LABELLED_DAYS = f"""WITH {READINGS}, {REPORTS}
SELECT station_id, rain_date, target, count(*) AS observations, rainfall_mm
FROM reports JOIN totals USING (station_id, rain_date) GROUP BY ALL
"""
