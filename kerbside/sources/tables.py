"""Definitions of all tables that the jobs write.

Bronze holds raw API replies, silver holds cleaned facts and dimensions, and gold holds one
precomputed serving row per key. Tables that grow over time are partitioned by date.
"""

from kerbside.functions.times import utc_date, utc_text
from kerbside.sources.lakehouse import Partition, Table
from kerbside.sources.landing import HISTORY_DDL


def _clamp_partition_date(date_expr: str) -> str:
    """Clamp out-of-range and null dates to the boundary partitions so they cannot fail a run."""
    return f"least(greatest({date_expr}, DATE '1970-01-01'), DATE '9999-12-31')"


def _partition_by_day(column: str, ts_col: str) -> Partition:
    return Partition(column, _clamp_partition_date(utc_date(ts_col)), ts_col)


def _partition_by_hour(column: str, ts_col: str) -> Partition:
    """Partition by UTC hour, for tables whose latest rows are overwritten every minute."""
    min_ts = "TIMESTAMP '1970-01-01 00:00:00Z'"
    max_ts = "TIMESTAMP '9999-12-31 23:00:00Z'"
    hour_expr = (
        f"left({utc_text(f'least(greatest({ts_col}, {min_ts}), {max_ts})')}, 13)"
    )
    return Partition(column, hour_expr, ts_col, "STRING")


_BY_INGEST_DATE = _partition_by_day("ingested_date", "ingested_at")
_BY_POLL_DATE = _partition_by_day("poll_date", "datetime_polling")
_STOP_LINE_DIRECTION = ("stop_id", "line_id", "direction_id")

# Bronze

BRONZE_POLLS = Table(
    "bronze_raw",
    """ingest_id STRING, ingested_at TIMESTAMP, endpoint STRING, request_stop_id BIGINT,
    api_code STRING, api_description STRING, payload_json STRING""",
    key=("ingest_id",),
    partition=_BY_INGEST_DATE,
    append_only=True,
)
FAILED_CALLS = Table(
    "bronze_failed_calls",
    """ingest_id STRING, ingested_at TIMESTAMP, requested_stop STRING, http_status INT,
    api_code STRING, api_description STRING""",
    key=("ingest_id",),
    partition=_BY_INGEST_DATE,
    append_only=True,
)
BRONZE_REPLIES = Table(
    "bronze_replies",
    """ingest_id STRING, ingested_at TIMESTAMP, source_system STRING, resource_kind STRING,
    resource_key STRING, http_status INT, api_code STRING, api_description STRING,
    payload STRING, content_sha256 STRING, timezone_note STRING""",
    key=("ingest_id", "resource_kind", "resource_key"),
    partition=_BY_INGEST_DATE,
    append_only=True,
    sorted_by=("resource_kind",),
)

# Catalogue

STOPS = Table(
    "silver_stops_dim",
    """stop_id BIGINT, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE,
    direction_text STRING, in_scope BOOLEAN, catalog_loaded_at DATE""",
    key=("stop_id",),
)
LINES = Table(
    "silver_lines_dim",
    """line_id STRING, line_label STRING, name_a STRING, name_b STRING, in_scope BOOLEAN,
    catalog_loaded_at DATE""",
    key=("line_id",),
)
STOP_LINES = Table(
    "silver_stop_lines",
    """stop_id BIGINT, line_id STRING, line_label STRING, is_terminus BOOLEAN,
    direction_id INT, catalog_loaded_at DATE""",
    key=_STOP_LINE_DIRECTION,
)
SERVED_STOPS = Table(
    "silver_served_stops",
    """stop_id STRING, line_id STRING, direction_id INT, line_label STRING, stop_name STRING,
    stop_lat DOUBLE, stop_lon DOUBLE, direction_text STRING, name_a STRING, name_b STRING,
    is_terminus BOOLEAN, catalog_loaded_at DATE""",
    key=_STOP_LINE_DIRECTION,
)
SERVICE_CALENDAR = Table(
    "silver_service_calendar",
    "service_date DATE, day_type STRING, source STRING",
    key=("service_date",),
)
SHAPE_POINTS = Table(
    "silver_shape_points",
    "shape_id STRING, position INT, point_sequence BIGINT, lon DOUBLE, lat DOUBLE",
    key=("shape_id", "position"),
)

# Next bus per stop and line

OBSERVATIONS = Table(
    "silver_arrival_observations",
    """_rk STRING, stop_id BIGINT, line_id STRING, line_label STRING, bus_id STRING,
    destination STRING, eta_seconds INT, datetime_polling TIMESTAMP, ingested_at TIMESTAMP""",
    key=("_rk",),
    partition=_BY_POLL_DATE,
    append_only=True,
)
QUARANTINE = Table(
    "silver_quarantine",
    """ingest_id STRING, position INT, request_stop_id BIGINT, reason STRING,
    line_label STRING, bus_id STRING, ingested_at TIMESTAMP""",
    key=("ingest_id", "position"),
    partition=_BY_INGEST_DATE,
    append_only=True,
)
LATEST_POLLS = Table("silver_newest_polls", BRONZE_POLLS.ddl, key=("request_stop_id",))
NEXT_BUS = Table(
    "gold_stop_line_eta_latest",
    """stop_id BIGINT, line_id STRING, line_label STRING, destination STRING, eta_seconds INT,
    has_upcoming_bus BOOLEAN, origin_stop_notice BOOLEAN, is_stale BOOLEAN,
    updated_at TIMESTAMP""",
    key=("stop_id", "line_id"),
)
NEXT_BUS_BY_RUN = Table(
    "gold_stop_line_eta_by_run", f"{NEXT_BUS.ddl}, written_by_run INT", key=NEXT_BUS.key
)

# Service per stop, line and direction

POLL_FACTS = Table(
    "silver_arrives",
    """_rk STRING, stop_id STRING, line_id STRING, line_label STRING, direction_id INT,
    bus_id STRING, destination STRING, eta_seconds INT, datetime_polling TIMESTAMP,
    ingested_at TIMESTAMP, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE,
    direction_text STRING, name_a STRING, name_b STRING, is_terminus BOOLEAN,
    catalog_loaded_at DATE, day_type STRING, map_ok BOOLEAN""",
    key=("_rk",),
    partition=_BY_POLL_DATE,
    append_only=True,
)
BUS_FACTS = Table(
    "silver_bus_arrivals",
    """_rk STRING, stop_id STRING, line_id STRING, direction_id INT, bus_id STRING,
    datetime_polling TIMESTAMP, map_ok BOOLEAN, line_label STRING, eta_seconds INT,
    ingested_at TIMESTAMP""",
    key=("_rk",),
    partition=_BY_POLL_DATE,
    append_only=True,
)
LEADING_FACTS = Table(
    "silver_leading_arrivals",
    """stop_id STRING, line_id STRING, direction_id INT, datetime_polling TIMESTAMP,
    bus_id STRING, destination STRING, eta_seconds INT""",
    key=(*_STOP_LINE_DIRECTION, "datetime_polling", "bus_id"),
)
STOP_LINE_SERVICE = Table(
    "gold_stop_line",
    """stop_id STRING, line_id STRING, direction_id INT, line_label STRING, stop_name STRING,
    direction_text STRING, name_a STRING, name_b STRING, destination STRING,
    eta_seconds_1 INT, bus_id_1 STRING, eta_seconds_2 INT, bus_id_2 STRING,
    has_upcoming_bus BOOLEAN, is_stale BOOLEAN, origin_stop_notice BOOLEAN,
    is_terminus BOOLEAN, catalog_loaded_at DATE, day_type STRING, updated_at TIMESTAMP,
    freq_observed_weekday_min DOUBLE, freq_observed_weekend_min DOUBLE,
    freq_sample_size_weekday BIGINT, freq_sample_size_weekend BIGINT,
    alert_active BOOLEAN, alert_header STRING, alert_cause STRING, alert_effect STRING,
    alert_url STRING""",
    key=_STOP_LINE_DIRECTION,
)

# Alerts

ALERT_SNAPSHOTS = Table(
    "silver_alert_snapshots",
    """feed_key STRING, snapshot_at TIMESTAMP, ingested_at TIMESTAMP, ingest_id STRING,
    payload STRING""",
    key=("feed_key",),
)
ALERTS = Table(
    "silver_alerts",
    """_rk STRING, feed_key STRING, alert_id STRING, line_id STRING, alert_header STRING,
    alert_cause STRING, alert_effect STRING, alert_url STRING, active_period_start TIMESTAMP,
    active_period_end TIMESTAMP, snapshot_at TIMESTAMP, ingested_at TIMESTAMP, map_ok BOOLEAN""",
    key=("feed_key", "_rk"),
)
LINE_ALERTS = Table(
    "gold_line_alerts",
    """line_id STRING, listed_alerts BIGINT, active_alerts BIGINT, alert_active BOOLEAN,
    alert_header STRING, alert_cause STRING, alert_effect STRING, alert_url STRING""",
    key=("line_id",),
)

# Observed frequency

POLL_HISTORY = Table(
    "silver_arrival_history", HISTORY_DDL, partition=_BY_POLL_DATE, append_only=True
)
BUS_SAMPLES = Table(
    "silver_bus_samples",
    "line_id STRING, day_window STRING, bus_id STRING, observed_at TIMESTAMP",
    key=("line_id", "day_window", "bus_id", "observed_at"),
    partition=_partition_by_day("sample_date", "observed_at"),
    append_only=True,
)
DAILY_GAPS = Table(
    "silver_daily_gaps",
    """line_id STRING, day_window STRING, day DATE, gap_micros BIGINT, events BIGINT,
    last_at TIMESTAMP""",
    key=("line_id", "day_window", "day", "gap_micros"),
    partition=Partition("sample_date", _clamp_partition_date("day")),
)
LINE_FREQUENCIES = Table(
    "gold_line_frequencies",
    """line_id STRING, freq_observed_weekday_min DOUBLE, freq_observed_weekend_min DOUBLE,
    freq_sample_size_weekday BIGINT, freq_sample_size_weekend BIGINT""",
    key=("line_id",),
)
PASSAGE_HEADWAYS = Table(
    "gold_passage_headways",
    "line_id STRING, day_window STRING, gaps BIGINT, stops BIGINT, headway_min DOUBLE",
    key=("line_id", "day_window"),
)

# Monitoring

POLL_SIZES = Table(
    "silver_poll_sizes",
    "ingest_id STRING, stop_id BIGINT, window_start TIMESTAMP, arrivals INT",
    key=("ingest_id",),
    partition=_partition_by_day("poll_date", "window_start"),
    append_only=True,
)
MINUTE_COUNTS = Table(
    "gold_arrivals_per_minute",
    "stop_id BIGINT, window_start TIMESTAMP, polls BIGINT, arrivals BIGINT, empty_polls BIGINT",
    key=("stop_id", "window_start"),
    partition=_partition_by_hour("poll_hour", "window_start"),
)
STOP_FRESHNESS = Table(
    "gold_stop_freshness",
    """stop_id BIGINT, in_scope BOOLEAN, last_poll_at TIMESTAMP, age_seconds BIGINT,
    is_stale BOOLEAN""",
    key=("stop_id",),
)

# Feedback

VOTES = Table(
    "silver_feedback",
    """entry_id BIGINT, status STRING, message_id STRING, feedback_type STRING, question STRING,
    answer_text STRING, backend STRING, voted_at TIMESTAMP, channel STRING,
    received_at TIMESTAMP""",
    key=("entry_id",),
    partition=_partition_by_day("vote_date", "voted_at"),
    append_only=True,
)
REJECTED_VOTES = Table(
    "silver_feedback_rejects",
    "entry_id BIGINT, status STRING, channel STRING, entry_json STRING, received_at TIMESTAMP",
    key=("entry_id",),
    partition=_partition_by_day("received_date", "received_at"),
    append_only=True,
)
HOURLY_VOTES = Table(
    "gold_feedback_per_hour",
    "channel STRING, window_start TIMESTAMP, likes BIGINT, dislikes BIGINT, rejected BIGINT",
    key=("channel", "window_start"),
)

# Exports for the poller, the map and other teams

POLL_LIST = Table("export_poll_list", "stop_ids STRING", format="text")
STOP_MARKERS = Table("export_stop_markers", "feature STRING", format="text")
ROUTE_SHAPES = Table(
    "export_route_shapes",
    """shape_key STRING, line_label STRING, direction_id INT, shape_id STRING, point_count INT,
    points ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>""",
    key=("shape_key",),
)
REDACTED_PAYLOADS = Table(
    "export_redacted_payloads",
    "source_table STRING, ingest_id STRING, redacted_values INT, payload STRING",
    key=("source_table", "ingest_id"),
)

# Model scores

ETA_PREDICTIONS = Table(
    "gold_eta_predictions",
    """stop_id STRING, line_id STRING, bus_id STRING, first_seen_at TIMESTAMP,
    first_eta_seconds INT, actual_seconds BIGINT, predicted_seconds DOUBLE""",
    key=("stop_id", "line_id", "bus_id", "first_seen_at"),
)
FAILURE_SCORES = Table(
    "gold_answer_failure_scores",
    "message_id STRING, failed BOOLEAN, failure_score DOUBLE",
    key=("message_id",),
)

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
