"""DuckDB reference SQL for the queries in :mod:`puddlecast.plans.service`."""

from puddlecast.plans.inputs_sql import (
    SERIES,
    WINDOWS,
    parse_number_sql,
    parse_timestamp_sql,
)


def _fetch_results_sql(windows_query: str) -> str:
    """Build CTEs for the responses and per-station status from fetching the date ranges in ``windows_query``."""
    return f"""
wanted(station_id, start_date, end_date) AS ({windows_query}),
tried AS (
    SELECT url, reading_date, page_offset, http_status,
        CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{{]')
        THEN json_extract(body, '$.items[*]') END AS items
    FROM service_answers
    QUALIFY row_number() OVER (PARTITION BY url, reading_date, page_offset ORDER BY answer_id DESC) = 1),
reached AS (
    SELECT * FROM tried page WHERE page_offset = 10000 * (
        SELECT count(*) FROM tried WHERE url = page.url AND reading_date IS NOT DISTINCT FROM page.reading_date
            AND page_offset < page.page_offset AND len(items) = 10000)),
catalogues AS (
    SELECT station_id, http_status, items FROM (SELECT DISTINCT station_id FROM wanted)
    JOIN reached ON url = 'https://gauges.example/api/id/stations/' || station_id || '/measures'
    WHERE reading_date IS NULL),
listed AS (
    SELECT DISTINCT station_id, item ->> '@id' AS measure_id
    FROM (SELECT station_id, unnest(items) AS item FROM catalogues) WHERE measure_id IS NOT NULL),
held AS (
    SELECT station_id, reading_date, http_status, items FROM listed JOIN reached ON url = measure_id || '/readings'),
pages AS (
    SELECT * FROM held SEMI JOIN wanted
    ON wanted.station_id = held.station_id AND reading_date BETWEEN start_date AND end_date),
received AS (
    SELECT station_id, item ->> 'dateTime' AS date_time, ({parse_timestamp_sql("date_time")})::DATE AS rain_date,
        {parse_number_sql("(item ->> 'value')")} AS rainfall_mm
    FROM (SELECT station_id, unnest(items) AS item FROM pages)),
answered AS (SELECT * FROM catalogues UNION ALL BY NAME SELECT * FROM pages),
outcomes AS (
    SELECT DISTINCT station_id, CASE
        WHEN station_id IN (SELECT station_id FROM answered WHERE http_status IS DISTINCT FROM 200) THEN 'http_error'
        WHEN station_id IN (SELECT station_id FROM answered WHERE items IS NULL) THEN 'bad_json'
        WHEN station_id NOT IN (SELECT station_id FROM listed) THEN 'no_measures'
        WHEN station_id IN (SELECT station_id FROM received WHERE date_time IS NOT NULL AND rain_date IS NULL)
            THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM wanted)
"""


_LAST_WEEK_WINDOWS = (
    "SELECT station_id, DATE '2024-03-26', DATE '2024-04-02' FROM stations"
)
_REQUESTED_WINDOWS = (
    "SELECT station_id, start_date, least(end_date, DATE '2024-04-02') FROM windows"
)

FETCH_LIVE_SERVICE = f"""WITH {WINDOWS}, {_fetch_results_sql(f"{_LAST_WEEK_WINDOWS} UNION ALL {_REQUESTED_WINDOWS}")}
SELECT station_id, status, (SELECT count(*) FROM listed WHERE station_id = outcomes.station_id)::INT AS measures,
    (SELECT count(*) FROM received WHERE station_id = outcomes.station_id AND status = 'ok') AS readings
FROM outcomes
"""

REFRESH_FROM_SERVICE = f"""WITH {SERIES}, {_fetch_results_sql(_LAST_WEEK_WINDOWS)},
totals AS (
    SELECT station_id, rain_date, sum(rainfall_mm) AS new_mm FROM received JOIN outcomes USING (station_id)
    WHERE status = 'ok' AND rain_date IS NOT NULL AND rainfall_mm IS NOT NULL GROUP BY ALL),
days AS (SELECT *, series.rain_date IS NOT NULL AS stored FROM series FULL JOIN totals USING (station_id, rain_date))
SELECT station_id, status, count(new_mm) FILTER (NOT stored) AS added_days,
    count(new_mm) FILTER (stored) AS updated_days, count(rain_date) AS saved_days,
    coalesce(sum(coalesce(new_mm, rainfall_mm)), 0) AS saved_mm
FROM outcomes LEFT JOIN days USING (station_id) GROUP BY ALL
"""

EMPTY_FETCH_HINTS = f"""WITH {_fetch_results_sql("SELECT station_id, DATE '2024-03-08', DATE '2024-03-14' FROM stations")},
probes AS (SELECT * FROM held WHERE reading_date IS NULL),
failed AS (SELECT station_id FROM probes WHERE items IS NULL),
times AS (SELECT station_id, unnest(items) ->> 'dateTime' AS date_time FROM probes ANTI JOIN failed USING (station_id)),
spans AS (
    SELECT station_id, min({parse_timestamp_sql("date_time")})::DATE AS earliest_date,
        max({parse_timestamp_sql("date_time")})::DATE AS latest_date
    FROM times GROUP BY ALL)
SELECT station_id,
    CASE WHEN station_id IN (FROM failed) THEN 'probe_failed' WHEN earliest_date IS NULL THEN 'no_data'
        ELSE 'available' END AS hint,
    earliest_date, latest_date, DATE '2024-03-08' < earliest_date AS starts_before,
    DATE '2024-03-14' > latest_date AS ends_after
FROM outcomes ANTI JOIN received USING (station_id) LEFT JOIN spans USING (station_id) WHERE status = 'ok'
"""
