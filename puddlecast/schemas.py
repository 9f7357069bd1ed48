"""Input table schemas and the key columns shared by most operators."""

STATION_DAY_KEY = ["station_id", "rain_date"]
STATION_MEASURE_KEY = ["station_id", "measure_id"]
STATION_WINDOW_KEY = ["station_id", "start_date", "end_date"]
SERIES_COLUMNS = [*STATION_DAY_KEY, "rainfall_mm"]

TABLE_SCHEMAS = {
    "stations": "station_id string, station_name string, area string, catalogue_json string",
    "gauge_readings": (
        "station_id string, measure_id string, date_time string, value_text string, received_at timestamp_ntz"
    ),
    "landed_fetches": (
        "fetch_id bigint, station_id string, fetched_at timestamp_ntz, start_date date, end_date date, "
        "responses array<struct<measure_id string, http_status int, body string>>, part_no int"
    ),
    "rainfall_history": "line_id bigint, station_id string, rain_date date, rainfall_mm double",
    "track_observations": "station_id string, observed_text string, track_state string",
    "refresh_requests": (
        "request_id bigint, station_id string, requested_at timestamp_ntz, "
        "fetch_mode string, lookback_days int, start_text string, end_text string"
    ),
    "history_files": "file_path string, station_id string, csv_text string",
    "observation_files": "file_path string, station_id string, csv_text string",
    "service_answers": "answer_id bigint, url string, reading_date date, page_offset int, http_status int, body string",
    "model_weights": (
        "model_name string, class_code int, intercept double, feature_cols array<string>, weights array<double>"
    ),
    "model_files": "model_name string, onnx_bytes binary",
    "condition_styles": "condition_label string, colour string, description string",
}
