"""DuckDB common table expressions (CTEs) for the cleaned inputs. Each constant includes the CTEs it depends on."""

WINDOW_DAYS = (1, 2, 3, 5, 7)
FEATURE_LIST = ", ".join(f"rain_{n}d" for n in WINDOW_DAYS)
LABEL_LIST = "['Dry', 'Some puddles', 'Lots puddles']"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"


def parse_date_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def parse_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def rolling_features_sql(relation: str) -> str:
    window_spec = "PARTITION BY station_id ORDER BY rain_date ROWS"
    rolling_sums = ", ".join(
        f"sum(rainfall_mm) OVER ({window_spec} {n - 1} PRECEDING) AS rain_{n}d"
        for n in WINDOW_DAYS
    )
    return f"(SELECT *, {rolling_sums} FROM {relation})"


def latest_rows_sql(relation: str, rows_per_station: int = 1) -> str:
    return f"""(SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY rain_date DESC))::INT AS recency
        FROM {relation} QUALIFY recency <= {rows_per_station})"""


SCORE = "intercept + " + " + ".join(
    f"if('rain_{n}d' IN feature_cols, weights[list_position(feature_cols, 'rain_{n}d')] * rain_{n}d, 0)"
    for n in WINDOW_DAYS
)


def predict_sql(features_relation: str) -> str:
    return f"""(SELECT f.*, CASE WHEN {SCORE} IS NOT NULL THEN class_code END AS prediction,
            {LABEL_LIST}[prediction + 1] AS prediction_label
        FROM {features_relation} f JOIN model_weights ON model_name = 'live'
        QUALIFY row_number() OVER (PARTITION BY station_id, rain_date ORDER BY {SCORE} DESC, class_code) = 1)"""


READINGS = f"""
typed AS (
    SELECT *, {parse_timestamp_sql("date_time")} AS reading_at, reading_at::DATE AS rain_date,
        {parse_number_sql("value_text")} AS rainfall_mm, received_at::DATE - rain_date AS days_late
    FROM gauge_readings),
valid AS (SELECT * FROM typed WHERE reading_at IS NOT NULL AND rainfall_mm IS NOT NULL),
totals AS (SELECT station_id, rain_date, sum(rainfall_mm) AS rainfall_mm, count(*) AS readings FROM valid GROUP BY ALL)
"""

MEASURES = """
listed AS (
    SELECT station_id, unnest(json_extract(if(json_valid(catalogue_json), catalogue_json, NULL), '$.items[*]')) AS item
    FROM stations),
measures AS (
    SELECT station_id, item ->> '@id' AS measure_id, min((item ->> 'period')::BIGINT) AS period_seconds,
        min((item ->> 'period')::BIGINT) FILTER ((item ->> 'period')::BIGINT > 0) AS positive_period
    FROM listed WHERE (item ->> 'parameter') = 'rainfall' AND (item ->> '@id') IS NOT NULL GROUP BY ALL)
"""

SERIES = """
series AS (
    SELECT station_id, rain_date, if(isfinite(rainfall_mm), rainfall_mm, NULL) AS rainfall_mm FROM rainfall_history
    QUALIFY row_number() OVER (PARTITION BY station_id, rain_date ORDER BY line_id DESC) = 1)
"""

CALENDAR = f"""{SERIES},
calendar AS (
    SELECT station_id, unnest(generate_series(min(rain_date), max(rain_date), INTERVAL 1 DAY))::DATE AS rain_date
    FROM series GROUP BY station_id)
"""

FEATURES = f"{SERIES}, features AS {rolling_features_sql('series')}"

_FORM_TIMESTAMP_PATTERN = r"\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"

REPORTS = f"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(observed_text, '{_FORM_TIMESTAMP_PATTERN}')
            THEN try_strptime(observed_text, '%m/%d/%Y %H:%M:%S') END AS observed_at,
        list_position({LABEL_LIST}, track_state) - 1 AS target
    FROM track_observations),
reports AS (
    SELECT station_id, observed_at, observed_at::DATE AS rain_date, target FROM parsed
    WHERE observed_at IS NOT NULL AND target IS NOT NULL)
"""

LABELLED = f"""{FEATURES}, {REPORTS},
labelled AS (
    SELECT *, strftime(rain_date, '%Y-%m') AS rain_month
    FROM reports JOIN features USING (station_id, rain_date) WHERE rain_1d IS NOT NULL)
"""

WINDOWS = f"""
asked AS (
    SELECT request_id, station_id, coalesce(fetch_mode, 'latest') AS mode, requested_at::DATE AS today,
        CASE WHEN mode = 'latest' THEN today - coalesce(lookback_days, 7)
            WHEN start_text <> '' THEN {parse_date_sql("start_text")} ELSE today - 90 END AS first_day,
        CASE WHEN end_text <> '' THEN {parse_date_sql("end_text")} ELSE today END AS last_day,
        CASE WHEN mode NOT IN ('latest', 'historical') THEN 'bad_mode'
            WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date' ELSE 'accepted' END AS status
    FROM refresh_requests),
windows AS (
    SELECT request_id, station_id, first_day AS start_date, last_day AS end_date FROM asked WHERE status = 'accepted')
"""

FETCHES = f"""
responses AS (
    SELECT fetch_id, station_id, fetched_at, generate_subscripts(responses, 1)::INT AS response_no,
        unnest(responses, recursive := true)
    FROM (SELECT DISTINCT ON (fetch_id) * FROM landed_fetches)),
answers AS (
    SELECT * EXCLUDE (body), CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{{]')
        THEN json_extract(body, '$.items[*]') END AS items
    FROM responses),
items AS (
    SELECT *, item ->> 'dateTime' AS date_time, {parse_timestamp_sql("date_time")} AS reading_at,
        {parse_number_sql("(item ->> 'value')")} AS rainfall_mm, date_time IS NOT NULL AND reading_at IS NULL AS bad_time
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM answers)),
fetch_totals AS (
    SELECT station_id, reading_at::DATE AS rain_date, fetched_at, fetch_id, sum(rainfall_mm) AS rainfall_mm FROM items
    WHERE reading_at IS NOT NULL AND rainfall_mm IS NOT NULL
        AND fetch_id NOT IN (SELECT fetch_id FROM answers WHERE items IS NULL)
        AND fetch_id NOT IN (SELECT fetch_id FROM items WHERE bad_time)
    GROUP BY ALL),
newest_totals AS (
    SELECT * FROM fetch_totals
    QUALIFY row_number() OVER (PARTITION BY station_id, rain_date ORDER BY fetched_at DESC, fetch_id DESC) = 1)
"""
