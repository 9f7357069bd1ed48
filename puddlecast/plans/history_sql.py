"""DuckDB reference queries for :mod:`puddlecast.plans.history`."""

from puddlecast.plans.inputs_sql import (
    FETCHES,
    MEASURES,
    READINGS,
    SERIES,
    WINDOWS,
    parse_date_sql,
    latest_rows_sql,
)


def _batch_since_sql(start_date: str) -> str:
    return f"""{READINGS}, {MEASURES},
fetched AS (
    SELECT * FROM typed JOIN measures USING (station_id, measure_id)
    WHERE {parse_date_sql("left(date_time, 10)")} BETWEEN DATE '{start_date}' AND DATE '2024-04-02'),
failed AS (SELECT station_id FROM fetched WHERE reading_at IS NULL),
batch AS (
    SELECT station_id, rain_date, sum(rainfall_mm) AS rainfall_mm FROM fetched ANTI JOIN failed USING (station_id)
    WHERE rainfall_mm IS NOT NULL GROUP BY ALL)
"""


_UPSERT_SELECT = """
SELECT station_id, rain_date, coalesce(batch.rainfall_mm, series.rainfall_mm) AS rainfall_mm,
    CASE WHEN batch.rain_date IS NULL THEN 'kept' WHEN series.rain_date IS NULL THEN 'added'
        ELSE 'updated' END AS origin
FROM series FULL JOIN batch USING (station_id, rain_date)
"""

REFRESH_LATEST = f"WITH {SERIES}, {_batch_since_sql('2024-03-26')} {_UPSERT_SELECT}"

BACKFILL_HISTORICAL = f"WITH {_batch_since_sql('2024-01-03')} SELECT * FROM batch"

RESOLVE_REFRESH_WINDOWS = f"""WITH {WINDOWS}
SELECT request_id, station_id, status, start_date, end_date,
    if(end_date < start_date, 0, end_date - start_date + 1)::INT AS window_days
FROM asked LEFT JOIN windows USING (request_id, station_id)
"""

REFRESH_REQUESTED_WINDOWS = f"""WITH {SERIES}, {READINGS}, {WINDOWS},
batch AS (
    SELECT * FROM totals
    SEMI JOIN windows ON windows.station_id = totals.station_id AND rain_date BETWEEN start_date AND end_date)
{_UPSERT_SELECT}"""

MERGE_LANDED_FETCHES = f"""WITH {SERIES}, {FETCHES}
SELECT station_id, rain_date, newest_totals.rainfall_mm, fetch_id, series.rainfall_mm AS previous_mm,
    if(series.rain_date IS NULL, 'added', 'updated') AS origin
FROM newest_totals LEFT JOIN series USING (station_id, rain_date)
"""

REFRESH_AUDIT = f"""WITH {SERIES}, {_batch_since_sql("2024-03-26")},
overlap AS (SELECT station_id FROM batch JOIN series USING (station_id, rain_date)),
counted AS (
    SELECT station_id,
        (SELECT count(*) FROM measures WHERE station_id = s.station_id) AS measures,
        (SELECT count(*) FROM fetched WHERE station_id = s.station_id) AS readings,
        (SELECT count(*) FROM batch WHERE station_id = s.station_id) AS fetched_days,
        (SELECT count(*) FROM series WHERE station_id = s.station_id) AS existing_days,
        (SELECT count(*) FROM overlap WHERE station_id = s.station_id) AS updated_days
    FROM stations s)
SELECT station_id,
    CASE WHEN measures = 0 THEN 'no_measures' WHEN station_id IN (FROM failed) THEN 'bad_time' ELSE 'ok' END AS status,
    * EXCLUDE (station_id), fetched_days - updated_days AS added_days, existing_days + added_days AS saved_days
FROM counted
"""

COMPACT_HISTORY = f"""WITH {SERIES},
lines AS (
    SELECT station_id, rain_date, max(line_id) AS line_id, count(*) AS versions FROM rainfall_history GROUP BY ALL)
SELECT * FROM series JOIN lines USING (station_id, rain_date)
"""

EXPORT_HISTORY_CSV = f"""WITH {SERIES}
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY rain_date) AS line_no FROM series
"""

RECENT_HISTORY_TAIL = f"""WITH {SERIES}
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY rain_date))::INT AS row_no,
    rain_date, rainfall_mm
FROM {latest_rows_sql("series", 10)}
"""

DAILY_TOTAL_VERSIONS = f"""WITH {FETCHES},
changes AS (
    SELECT * FROM (SELECT * REPLACE (round(rainfall_mm, 6) AS rainfall_mm) FROM fetch_totals)
    QUALIFY rainfall_mm IS DISTINCT FROM
        lag(rainfall_mm) OVER (PARTITION BY station_id, rain_date ORDER BY fetched_at, fetch_id))
SELECT station_id, rain_date, (row_number() OVER in_order)::INT AS version_no, rainfall_mm, fetch_id,
    fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY station_id, rain_date ORDER BY fetched_at, fetch_id)
"""
