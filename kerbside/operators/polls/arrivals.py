"""Parse arrivals from poll payloads and resolve their line and direction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.numbers import integer, listed_number
from kerbside.functions.text import folded, is_not_blank, non_blank, trim_whitespace
from kerbside.functions.times import poll_time
from kerbside.operators.common.json_objects import flatten_arrays, with_json_body
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.network.catalog import Catalog

HAS_POLL_TIME = "datetime_polling IS NOT NULL"
HAS_KEYS = "(line_label IS NOT NULL AND bus_id IS NOT NULL)"
# Sort order for deduplicating arrivals by row key; the first row is stored.
FIRST_REPORTED_ORDER = "ingested_at, eta_seconds NULLS LAST, ingest_id, position"

# isHead, deviation and positionTypeBus hold no usable information, so the schema omits them.
_ARRIVAL_FIELDS = (
    "line STRING, stop STRING, bus STRING, destination STRING, estimateArrive STRING"
)
_GEOMETRY_FIELD = "geometry STRUCT<coordinates ARRAY<STRING>>"
LABEL_FIELDS = "label STRING, line STRING"
# Minimal schema needed to count arrivals.
COUNTING_FIELDS = "line STRING"


def parse_polls(
    polls: DataFrame, arrival_fields: str = "", entry_fields: str = ""
) -> DataFrame:
    """Replace ``payload_json`` with ``readable``, ``datetime_polling`` and the requested arrays.

    JSON parsing dominates the cost of most jobs, so only the requested fields are parsed:
    ``arrival_fields`` for ``arrivals``, and ``entry_fields`` for ``entries`` (the stop's lines).
    """
    data_fields, array_columns = [], []
    if arrival_fields:
        data_fields.append(f"Arrive ARRAY<STRUCT<{arrival_fields}>>")
        array_columns.append(f"{flatten_arrays('body.data.Arrive')} AS arrivals")
    if entry_fields:
        data_fields.append(
            f"StopInfo ARRAY<STRUCT<lines ARRAY<STRUCT<{entry_fields}>>>>"
        )
        array_columns.append(
            f"{flatten_arrays(flatten_arrays('body.data.StopInfo') + '.lines')} AS entries"
        )
    schema = "datetime STRING" + (
        f", data ARRAY<STRUCT<{', '.join(data_fields)}>>" if data_fields else ""
    )
    base_columns = [
        "body IS NOT NULL AS readable",
        f"{poll_time('body.datetime')} AS datetime_polling",
    ]
    return with_json_body(
        polls, "payload_json", schema, *base_columns, *array_columns
    ).drop("payload_json")


def poll_times(polls: DataFrame) -> DataFrame:
    """Return the ``stop_id`` and time of every poll with a timestamp, including duplicates."""
    return (
        parse_polls(polls)
        .filter(HAS_POLL_TIME)
        .selectExpr("request_stop_id AS stop_id", "datetime_polling")
    )


def explode_polls(polls: DataFrame, with_positions: bool = False) -> DataFrame:
    """Explode each poll into a poll-level row (position 0) and one row per arrival (from 1).

    ``reported_line_id`` is the line ID that the same payload maps the arrival's label to. If a
    label has several entries, the last is used. The lookup runs within the row to avoid a join.
    """
    fields, bus_position_columns = _ARRIVAL_FIELDS, []
    if with_positions:
        fields = f"{fields}, {_GEOMETRY_FIELD}"
        bus_position_columns = [f"{_parse_bus_position()} AS bus_position"]
    entries_with_line_id = f"reverse(filter(entries, e -> {is_not_blank('e.line')}))"
    label = non_blank("arrival.line")
    return (
        parse_polls(polls, fields, LABEL_FIELDS)
        .selectExpr(
            "*",
            f"{entries_with_line_id} AS named",
            f"transform(named.label, label -> {trim_whitespace('label')}) AS labels",
        )
        .selectExpr(
            "*", "posexplode(concat(array(NULL), arrivals)) AS (position, arrival)"
        )
        .selectExpr(
            "ingest_id",
            "ingested_at",
            "request_stop_id",
            "readable",
            "datetime_polling",
            "size(arrivals) AS arrival_count",
            "position",
            f"coalesce({integer('arrival.stop', 'BIGINT')}, request_stop_id) AS stop_id",
            f"{label} AS line_label",
            f"{non_blank('arrival.bus')} AS bus_id",
            f"{non_blank('arrival.destination')} AS destination",
            f"{integer('arrival.estimateArrive')} AS eta_seconds",
            trim_whitespace("get(named, array_position(labels, line_label) - 1).line")
            + " AS reported_line_id",
            *bus_position_columns,
        )
    )


def _parse_bus_position() -> str:
    """Return a (lon, lat) struct expression, null unless coordinates are exactly two numbers."""
    coordinates = "arrival.geometry.coordinates"
    lon = listed_number(f"get({coordinates}, 0)")
    lat = listed_number(f"get({coordinates}, 1)")
    is_valid = f"array_size({coordinates}) = 2 AND {lon} + {lat} IS NOT NULL"
    return f"if({is_valid}, struct({lon} AS lon, {lat} AS lat), NULL)"


def get_valid_arrivals(polls: DataFrame) -> DataFrame:
    """Return the arrivals that have a poll time, line label and bus ID."""
    return explode_polls(polls).filter(f"{HAS_POLL_TIME} AND {HAS_KEYS}")


def resolve_lines(arrivals: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``line_id`` (null for unknown labels) and the ``line_source`` it was resolved from.

    The line ID reported in the payload takes precedence, followed by a catalog match on stop and
    label, then a match on label alone.
    """
    stop_label_lookup = catalog.stop_lines.groupBy("stop_id", "line_label").agg(
        expr("min(line_id) AS stop_line_id")
    )
    label_lookup = catalog.lines.groupBy("line_label").agg(
        expr("min(line_id) AS any_line_id")
    )
    joined = join_lookup(
        join_lookup(arrivals, label_lookup, ["line_label"]),
        stop_label_lookup,
        ["stop_id", "line_label"],
    )
    return joined.selectExpr(
        "* EXCEPT (reported_line_id, stop_line_id, any_line_id)",
        "coalesce(reported_line_id, stop_line_id, any_line_id) AS line_id",
        """CASE WHEN reported_line_id IS NOT NULL THEN 'stop_info'
                WHEN stop_line_id IS NOT NULL THEN 'stop_line'
                WHEN any_line_id IS NOT NULL THEN 'line'
                ELSE 'unresolved' END AS line_source""",
    )


def resolve_directions(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``direction_id`` by matching destination to headsign; null if neither or both match."""
    headsigns = lines.selectExpr(
        "line_id",
        f"{folded('name_a')} AS sign_0",
        f"{folded('name_b')} AS sign_1",
        "array(name_a, upper(name_a)) AS spellings_0",
        "array(name_b, upper(name_b)) AS spellings_1",
    )
    # Normalization is slow; skip it if the destination equals a headsign, as is or upper-cased.
    normalized_destination = f"""CASE WHEN array_contains(spellings_0, destination) THEN sign_0
                    WHEN array_contains(spellings_1, destination) THEN sign_1
                    ELSE {folded("destination")} END"""
    joined = join_lookup(arrivals, headsigns, ["line_id"]).selectExpr(
        "*", f"{normalized_destination} AS sign"
    )
    return joined.selectExpr(
        "* EXCEPT (sign, sign_0, sign_1, spellings_0, spellings_1)",
        """CASE WHEN sign_0 = sign_1 THEN NULL
                WHEN sign = sign_0 THEN 0
                WHEN sign = sign_1 THEN 1 END AS direction_id""",
    )


def resolve_arrivals(polls: DataFrame, catalog: Catalog) -> DataFrame:
    """Return distinct valid arrivals, with line and direction resolved where possible."""
    resolved = resolve_directions(
        resolve_lines(get_valid_arrivals(polls), catalog), catalog.lines
    )
    return resolved.selectExpr(
        "ingest_id",
        "position",
        "stop_id",
        "line_label",
        "bus_id",
        "destination",
        "eta_seconds",
        "datetime_polling",
        "ingested_at",
        "line_id",
        "direction_id",
    ).distinct()
