"""DDL schemas for all input tables. Timestamps are in UTC and stored without a time zone."""

SCHEMAS = {
    "archive_samples": (
        "file_id bigint, sensor_id bigint, sample_time timestamp_ntz, xrsa double, xrsb double, quality_flag int"
    ),
    "archive_files": (
        "file_id bigint, sensor_id bigint, file_name string, file_day date, cadence_s int, readable boolean,"
        " published_at timestamp_ntz"
    ),
    "feed_records": (
        "download_id bigint, sensor_id bigint, fetched_at timestamp_ntz, time_tag string, energy string, flux double"
    ),
    "feed_payloads": "payload_id bigint, sensor_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "minute_rows": "sensor_id bigint, ts string, long_flux string, short_flux string, goes_class string",
    "forecast_runs": "run_id bigint, sensor_id bigint, model_name string, issued_at timestamp_ntz",
    "forecast_rows": "run_id bigint, ts timestamp_ntz, long_flux_pred double, goes_class_pred string",
    "collect_requests": (
        "request_id bigint, sensor_id bigint, dataset string, start_time timestamp_ntz, end_time timestamp_ntz,"
        " run_at timestamp_ntz"
    ),
    "report_requests": "request_id bigint, sensor_id bigint, date_iso string, requested_at timestamp_ntz",
    "model_scalers": "scaler string, means array<double>, scales array<double>",
    "model_trees": (
        "tree_id bigint,"
        " nodes array<struct<feature:int, threshold:double, left_node:int, right_node:int, leaf_value:double>>"
    ),
    "model_weights": "layer string, row_no int, bias double, weights array<double>",
}
