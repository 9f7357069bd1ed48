"""DuckDB reference SQL for the queries in :mod:`puddlecast.plans.ingestion`."""

from puddlecast.plans.inputs_sql import FETCHES, MEASURES, READINGS, parse_date_sql

MEASURE_DISCOVERY = f"""WITH {MEASURES}
SELECT station_id, measure_id, period_seconds, count(*) OVER (PARTITION BY station_id) AS station_measures FROM measures
"""

READINGS_RANGE_SCAN = f"""WITH {MEASURES}
SELECT station_id, measure_id, date_time, value_text FROM gauge_readings JOIN measures USING (station_id, measure_id)
WHERE {parse_date_sql("left(date_time, 10)")} BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

UNPACK_FETCH_RESPONSES = f"""WITH {FETCHES}
SELECT fetch_id, response_no, item_no, station_id, measure_id, date_time, rainfall_mm FROM items
"""

CLEAN_READINGS = f"""WITH {READINGS}
SELECT station_id, measure_id, reading_at, rain_date, rainfall_mm, received_at FROM valid
"""

DAILY_TOTALS = f"WITH {READINGS} SELECT * FROM totals"

CORRECTED_DAILY_TOTALS = f"""WITH {READINGS},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, measure_id, reading_at ORDER BY received_at DESC, rainfall_mm DESC) AS age
    FROM valid)
SELECT station_id, rain_date, sum(rainfall_mm) FILTER (age = 1) AS rainfall_mm, sum(rainfall_mm) AS plain_mm,
    count(*) FILTER (age > 1) AS superseded
FROM ranked GROUP BY ALL
"""
