"""DuckDB reference queries for :mod:`puddlecast.plans.features`."""

from puddlecast.plans.inputs_sql import (
    CALENDAR,
    WINDOW_DAYS,
    FEATURE_LIST,
    FEATURES,
    READINGS,
    REPORTS,
    SERIES,
    rolling_features_sql,
)

ROLLING_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

INCREMENTAL_FEATURE_REFRESH = f"""WITH {SERIES}, {READINGS},
batch AS (SELECT * FROM totals WHERE rain_date BETWEEN DATE '2024-03-26' AND DATE '2024-04-02'),
updated AS (
    SELECT station_id, rain_date, coalesce(batch.rainfall_mm, series.rainfall_mm) AS rainfall_mm,
        batch.rain_date IS NOT NULL AS in_batch
    FROM series FULL JOIN batch USING (station_id, rain_date))
SELECT station_id, rain_date, {FEATURE_LIST}, in_batch FROM {rolling_features_sql("updated")}
QUALIFY bool_or(in_batch) OVER (PARTITION BY station_id ORDER BY rain_date ROWS 6 PRECEDING)
"""

_CALENDAR_SUMS = ", ".join(
    f"sum(rainfall_mm) OVER (days ROWS {n - 1} PRECEDING) AS calendar_{n}d"
    for n in WINDOW_DAYS[1:]
)

CALENDAR_ROLLING_FEATURES = f"""WITH {CALENDAR}
SELECT *, {_CALENDAR_SUMS}, (count(rainfall_mm) OVER (days ROWS 6 PRECEDING))::INT AS known_days
FROM calendar LEFT JOIN series USING (station_id, rain_date) WINDOW days AS (PARTITION BY station_id ORDER BY rain_date)
"""

WETNESS_INDEX = f"""WITH RECURSIVE {SERIES},
numbered AS MATERIALIZED (
    SELECT *, greatest(rainfall_mm, 0) AS rain, row_number() OVER (PARTITION BY station_id ORDER BY rain_date) AS n
    FROM series),
carried AS (
    SELECT station_id, rain_date, n, rain AS wetness FROM numbered WHERE n = 1
    UNION ALL
    SELECT d.station_id, d.rain_date, d.n, d.rain + c.wetness * pow(0.8, d.rain_date - c.rain_date)
    FROM carried c JOIN numbered d ON d.station_id = c.station_id AND d.n = c.n + 1)
SELECT station_id, rain_date, wetness FROM carried
"""

TRAILING_24H_RAINFALL = f"""WITH {READINGS},
sums AS (
    SELECT *, sum(rainfall_mm) OVER (PARTITION BY station_id ORDER BY epoch(reading_at) RANGE 86399 PRECEDING) AS mm
    FROM valid)
SELECT station_id, rain_date, round(max(mm), 6) AS peak_24h_mm, round(arg_max(mm, reading_at), 6) AS closing_24h_mm,
    max(reading_at) AS last_reading_at
FROM sums GROUP BY ALL
"""

PARSE_OBSERVATIONS = f"""WITH {REPORTS}
SELECT *, CASE WHEN observed_at IS NULL THEN 'bad_time' WHEN target IS NULL THEN 'unknown_label' ELSE 'ok' END AS status
FROM parsed
"""

TRAINING_SET = f"""WITH {FEATURES}, {REPORTS}
SELECT station_id, observed_at, rain_date, {FEATURE_LIST}, target
FROM reports JOIN features USING (station_id, rain_date)
"""

_SPAN_SUMS = ", ".join(
    f"round(sum(rainfall_mm) OVER (clock RANGE {n * 86400 - 1} PRECEDING), 6) AS rain_{n * 24}h"
    for n in WINDOW_DAYS
)

POINT_IN_TIME_TRAINING_SET = f"""WITH {READINGS}, {REPORTS},
timeline AS (SELECT station_id, reading_at AS observed_at, rainfall_mm FROM valid UNION ALL BY NAME FROM reports)
SELECT station_id, observed_at, target, {_SPAN_SUMS}
FROM timeline WINDOW clock AS (PARTITION BY station_id ORDER BY epoch(observed_at)) QUALIFY target IS NOT NULL
"""

OBSERVATION_MATCH_REPORT = f"""WITH {SERIES}, {REPORTS}
SELECT parsed.station_id, count(*) AS observations, count(*) - count(observed_at) AS bad_time,
    count(observed_at) FILTER (target IS NULL) AS unknown_label,
    count(observed_at) FILTER (target IS NOT NULL AND rain_date IS NULL) AS no_rainfall,
    count(rain_date) FILTER (target IS NOT NULL AND rainfall_mm IS NULL) AS null_rainfall,
    count(target) FILTER (rainfall_mm IS NOT NULL) AS usable,
    (count(DISTINCT target) FILTER (rainfall_mm IS NOT NULL))::INT AS usable_classes
FROM parsed LEFT JOIN series ON series.station_id = parsed.station_id AND rain_date = observed_at::DATE GROUP BY ALL
"""

OBSERVATION_CONSENSUS = f"""WITH {REPORTS}
SELECT station_id, rain_date, count(*) FILTER (target = 0) AS dry_votes, count(*) FILTER (target = 1) AS some_votes,
    count(*) FILTER (target = 2) AS lots_votes,
    CASE greatest(dry_votes, some_votes, lots_votes) WHEN lots_votes THEN 2 WHEN some_votes THEN 1 ELSE 0 END
        AS consensus,
    greatest(dry_votes, some_votes, lots_votes) / count(*) AS agreement,
    last(target ORDER BY observed_at, target) AS last_class
FROM reports GROUP BY station_id, rain_date
"""

DRYING_TIME = f"""WITH {REPORTS},
moments AS (SELECT station_id, observed_at, max(target) AS target FROM reports GROUP BY ALL),
ended AS (
    SELECT *, min(observed_at) FILTER (target = 0) OVER (PARTITION BY station_id ORDER BY observed_at DESC) AS dry_at
    FROM moments)
SELECT station_id, min(observed_at) AS wet_from, max(observed_at) AS last_wet_at, max(target) AS worst_class, dry_at,
    epoch(dry_at - wet_from) / 3600 AS hours_to_dry
FROM ended WHERE target > 0 GROUP BY station_id, dry_at
"""
