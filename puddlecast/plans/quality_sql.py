"""DuckDB reference SQL for the queries in :mod:`puddlecast.plans.quality`."""

from puddlecast.plans.inputs_sql import (
    CALENDAR,
    FETCHES,
    MEASURES,
    READINGS,
    SERIES,
    WINDOWS,
)

AVAILABLE_DATE_RANGE = f"""WITH {READINGS}, {MEASURES}
SELECT station_id, measure_id, min(rain_date) AS earliest_date, max(rain_date) AS latest_date,
    count(rain_date) AS readings
FROM measures LEFT JOIN typed USING (station_id, measure_id) GROUP BY ALL
"""

COVERAGE_CHECK = f"""WITH {READINGS}, {WINDOWS},
days AS (SELECT station_id, rain_date, count(*) AS n FROM typed WHERE rain_date IS NOT NULL GROUP BY ALL)
SELECT request_id, station_id,
    coalesce(sum(n) FILTER (rain_date BETWEEN start_date AND end_date), 0)::BIGINT AS readings,
    min(rain_date) AS earliest_date, max(rain_date) AS latest_date,
    coalesce(readings = 0 AND start_date < earliest_date, false) AS starts_before,
    coalesce(readings = 0 AND end_date > latest_date, false) AS ends_after
FROM windows LEFT JOIN days USING (station_id) GROUP BY request_id, station_id, start_date, end_date
"""

FETCH_HEALTH = f"""WITH {FETCHES},
times AS (SELECT fetch_id, response_no, bool_or(bad_time) AS bad_time FROM items GROUP BY ALL)
SELECT fetch_id, response_no, station_id, measure_id,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
        WHEN items IS NULL THEN 'bad_json' WHEN bad_time THEN 'bad_time' WHEN len(items) = 0 THEN 'empty'
        WHEN len(items) >= 10000 THEN 'capped' ELSE 'ok' END AS outcome,
    len(items)::INT AS item_count
FROM answers LEFT JOIN times USING (fetch_id, response_no)
"""

READING_QUALITY_REPORT = f"""WITH {READINGS}
SELECT station_id, measure_id, count(*) AS readings, count(*) - count(date_time) AS missing_times,
    count(date_time) - count(reading_at) AS bad_times, count(reading_at) FILTER (rainfall_mm IS NULL) AS bad_values,
    count(reading_at) FILTER (rainfall_mm IS NOT NULL) AS valid_readings,
    count(reading_at) FILTER (rainfall_mm < 0) AS negative_values,
    valid_readings - count(DISTINCT reading_at) FILTER (rainfall_mm IS NOT NULL) AS repeated_times
FROM typed GROUP BY station_id, measure_id
"""

READING_OUTAGES = f"""WITH {READINGS}, {MEASURES},
steps AS (
    SELECT station_id, measure_id,
        lag(reading_at) OVER (PARTITION BY station_id, measure_id ORDER BY reading_at) AS last_before,
        reading_at AS first_after
    FROM valid)
SELECT steps.*, ceil(epoch(first_after - last_before) / positive_period)::BIGINT - 1 AS missed_readings
FROM steps JOIN measures USING (station_id, measure_id) WHERE epoch(first_after - last_before) > positive_period
"""

LOOKBACK_COVERAGE = f"""WITH {READINGS}
SELECT days::INT AS lookback_days, count(days_late) AS missed_readings, coalesce(sum(rainfall_mm), 0) AS missed_mm,
    count(DISTINCT (station_id, rain_date)) FILTER (days_late IS NOT NULL) AS affected_days,
    missed_readings / (SELECT greatest(count(*), 1) FROM valid) AS missed_share
FROM range(31) AS lookbacks(days) LEFT JOIN valid ON days_late > days GROUP BY days
"""

MEASURE_DISAGREEMENT = f"""WITH {READINGS}
SELECT station_id, rain_date, count(*) AS measures, round(sum(mm), 6) AS summed_mm, round(min(mm), 6) AS lowest_mm,
    round(max(mm), 6) AS highest_mm, round(sum(mm) - max(mm), 6) AS excess_mm
FROM (SELECT station_id, rain_date, measure_id, sum(rainfall_mm) AS mm FROM valid GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""

HISTORY_GAPS = f"""WITH {CALENDAR}, {READINGS},
missing AS (
    SELECT station_id, rain_date, readings,
        rain_date - (row_number() OVER (PARTITION BY station_id ORDER BY rain_date))::INT AS run
    FROM calendar LEFT JOIN series USING (station_id, rain_date) LEFT JOIN totals USING (station_id, rain_date)
    WHERE series.rainfall_mm IS NULL)
SELECT station_id, min(rain_date) AS gap_start, max(rain_date) AS gap_end, count(*)::INT AS gap_days,
    count(readings)::INT AS repairable_days
FROM missing GROUP BY station_id, run
"""

STALE_STATIONS = """
SELECT station_id, stations.station_id IS NOT NULL AS registered, last_date,
    (DATE '2024-04-02' - last_date)::INT AS age_days,
    CASE WHEN last_date IS NULL THEN 'no_history' WHEN age_days <= 1 THEN 'current' WHEN age_days <= 7 THEN 'behind'
        ELSE 'needs_backfill' END AS status
FROM stations
FULL JOIN (SELECT station_id, max(rain_date) AS last_date FROM rainfall_history GROUP BY ALL) USING (station_id)
"""

HISTORY_RECONCILIATION = f"""WITH {SERIES}, {READINGS}
SELECT station_id, rain_date,
    CASE WHEN series.rain_date IS NULL THEN 'not_stored' WHEN series.rainfall_mm IS NULL THEN 'stored_null'
        ELSE 'differs' END AS finding,
    series.rainfall_mm AS stored_mm, totals.rainfall_mm AS recomputed_mm,
    round(recomputed_mm - stored_mm, 6) AS difference_mm
FROM totals LEFT JOIN series USING (station_id, rain_date) WHERE difference_mm IS DISTINCT FROM 0
"""

BLOCKED_GAUGE_CHECK = f"""WITH {SERIES},
area_wet AS (
    SELECT station_id, rain_date, rainfall_mm = 0 AS zero, count(*) OVER area_day - 1 AS neighbours,
        count(*) FILTER (rainfall_mm >= 1) OVER area_day - (rainfall_mm >= 1)::INT AS wet_neighbours
    FROM series JOIN stations USING (station_id) WHERE area IS NOT NULL AND rainfall_mm IS NOT NULL
    WINDOW area_day AS (PARTITION BY area, rain_date) QUALIFY neighbours >= 2 AND wet_neighbours > neighbours / 2),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY rain_date)
        - row_number() OVER (PARTITION BY station_id, zero ORDER BY rain_date) AS run
    FROM area_wet)
SELECT station_id, min(rain_date) AS first_date, max(rain_date) AS last_date, count(*)::INT AS zero_days
FROM runs WHERE zero GROUP BY station_id, run HAVING count(*) >= 3
"""

_NEIGHBOUR_COMPARISON = f"""{CALENDAR},
placed AS (SELECT * FROM calendar LEFT JOIN series USING (station_id, rain_date) JOIN stations USING (station_id)),
compared AS (
    SELECT own.station_id, rain_date, own.rainfall_mm AS own_mm, count(*) AS neighbours,
        avg(other.rainfall_mm) AS their_mm
    FROM placed own JOIN placed other USING (area, rain_date)
    WHERE own.station_id <> other.station_id AND other.rainfall_mm IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
"""

GAUGE_CATCH_RATIO = f"""WITH {_NEIGHBOUR_COMPARISON}
SELECT station_id, strftime(rain_date, '%Y-%m') AS rain_month, count(*) AS compared_days, sum(own_mm) AS rainfall_mm,
    sum(their_mm) AS neighbours_mm, if(round(neighbours_mm, 6) >= 1, rainfall_mm / neighbours_mm, NULL) AS catch_ratio
FROM compared WHERE own_mm IS NOT NULL GROUP BY station_id, rain_month
"""

ESTIMATE_MISSING_TOTALS = f"""WITH {_NEIGHBOUR_COMPARISON},
ratios AS (
    SELECT station_id, sum(own_mm) / sum(their_mm) AS ratio FROM compared WHERE own_mm IS NOT NULL
    GROUP BY ALL HAVING round(sum(their_mm), 6) >= 1)
SELECT station_id, rain_date, neighbours, coalesce(ratio, 1) AS catch_ratio,
    greatest(their_mm * catch_ratio, 0) AS estimated_mm
FROM compared LEFT JOIN ratios USING (station_id) WHERE own_mm IS NULL
"""

# Exact values used to test the two approximate queries.
ARRIVAL_DELAY_BOUNDS = f"""WITH {READINGS}
SELECT coalesce(area, 'unknown') AS area, count(*) AS readings,
    quantile_disc(epoch(received_at - reading_at), [0.499, 0.949, 0.989]) AS lowest,
    quantile_disc(epoch(received_at - reading_at), [0.501, 0.951, 0.991]) AS highest
FROM valid LEFT JOIN stations USING (station_id) GROUP BY ALL
"""

EXACT_DISTINCT_READINGS = f"""WITH {READINGS}
SELECT period_text, count(*) AS readings, count(DISTINCT (station_id, measure_id, reading_at)) AS distinct_readings,
    count(DISTINCT station_id) AS reporting_stations
FROM (SELECT *, unnest([rain_date::TEXT, strftime(rain_date, '%Y-%m'), 'all']) AS period_text FROM valid) GROUP BY ALL
"""
