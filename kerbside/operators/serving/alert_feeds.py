"""Decode binary GTFS-Realtime alert snapshots into JSON for the alert job.

Spark's ``from_protobuf`` requires a JAR that is not bundled with Spark, so messages are decoded
in Arrow batches with the ``protobuf`` package. Only this module depends on that package.
"""

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

# The subset of the public GTFS-Realtime schema used by alerts. Each field is (number, name, type),
# and a [] suffix marks a repeated field.
PROTO_MESSAGES = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "FeedEntity[]")],
    "FeedHeader": [(1, "gtfs_realtime_version", "string"), (3, "timestamp", "uint64")],
    "FeedEntity": [
        (1, "id", "string"),
        (2, "is_deleted", "bool"),
        (5, "alert", "Alert"),
    ],
    "Alert": [
        (1, "active_period", "TimeRange[]"),
        (5, "informed_entity", "EntitySelector[]"),
        (6, "cause", "Cause"),
        (7, "effect", "Effect"),
        (8, "url", "TranslatedString"),
        (10, "header_text", "TranslatedString"),
        (11, "description_text", "TranslatedString"),
    ],
    "TimeRange": [(1, "start", "uint64"), (2, "end", "uint64")],
    "EntitySelector": [
        (1, "agency_id", "string"),
        (2, "route_id", "string"),
        (3, "route_type", "int32"),
        (5, "stop_id", "string"),
        (6, "direction_id", "uint32"),
    ],
    "TranslatedString": [(1, "translation", "Translation[]")],
    "Translation": [(1, "text", "string"), (2, "language", "string")],
}
# GTFS-Realtime enum values, numbered from 1.
PROTO_ENUMS = {
    "Cause": """UNKNOWN_CAUSE OTHER_CAUSE TECHNICAL_PROBLEM STRIKE DEMONSTRATION ACCIDENT HOLIDAY
        WEATHER MAINTENANCE CONSTRUCTION POLICE_ACTIVITY MEDICAL_EMERGENCY""",
    "Effect": """NO_SERVICE REDUCED_SERVICE SIGNIFICANT_DELAYS DETOUR ADDITIONAL_SERVICE
        MODIFIED_SERVICE OTHER_EFFECT UNKNOWN_EFFECT STOP_MOVED NO_EFFECT ACCESSIBILITY_ISSUE""",
}

# Pickle this module by value so executors can run the UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def feed_message_class() -> type:
    """Build the protobuf ``FeedMessage`` class, which represents a full snapshot."""
    try:
        from google.protobuf import descriptor_pb2, message_factory
    except ImportError as exc:
        raise ImportError("decoding alert feeds needs the protobuf package") from exc

    schema = descriptor_pb2.FileDescriptorProto(name="alerts.proto", package="alerts")
    for name, values in PROTO_ENUMS.items():
        enum = schema.enum_type.add(name=name)
        for number, value in enumerate(values.split(), start=1):
            enum.value.add(name=value, number=number)
    for name, fields in PROTO_MESSAGES.items():
        message = schema.message_type.add(name=name)
        for number, field_name, field_type in fields:
            label = "LABEL_REPEATED" if field_type.endswith("[]") else "LABEL_OPTIONAL"
            message.field.add(
                name=field_name,
                number=number,
                label=label,
                **_resolve_field_type(field_type),
            )
    return message_factory.GetMessages([schema])["alerts.FeedMessage"]


def _resolve_field_type(field_type: str) -> dict[str, str]:
    type_name = field_type.removesuffix("[]")
    if type_name in PROTO_MESSAGES:
        return {"type": "TYPE_MESSAGE", "type_name": f".alerts.{type_name}"}
    if type_name in PROTO_ENUMS:
        return {"type": "TYPE_ENUM", "type_name": f".alerts.{type_name}"}
    return {"type": f"TYPE_{type_name.upper()}"}


def _decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    message_class = feed_message_class()
    from google.protobuf.json_format import MessageToDict
    from google.protobuf.message import DecodeError

    def decode(content: bytes | None) -> tuple[str, int | None, str | None]:
        if not content:
            return "empty", None, None
        try:
            feed = message_class.FromString(content)
        except DecodeError:
            return "corrupt", None, None
        # Arbitrary bytes can parse as an empty snapshot, which would clear all of the feed's alerts.
        if not feed.HasField("header"):
            return "corrupt", None, None
        feed_dict = {
            "entity": [],
            **MessageToDict(feed, preserving_proto_field_name=True),
        }
        return "ok", len(feed.entity), json.dumps(feed_dict, ensure_ascii=False)

    for batch in batches:
        yield pd.DataFrame(
            map(decode, batch), columns=["status", "entities", "payload"]
        )


def decode_snapshots(binary_replies: DataFrame) -> DataFrame:
    """Replace the binary ``content`` with a JSON ``payload`` and an ``entities`` count.

    ``status`` is 'ok', 'empty' or 'corrupt'. Only 'ok' rows have a payload, so a bad download
    neither fails the job nor counts as a snapshot.
    """
    decode_udf = pandas_udf(
        _decode_batches, "status STRING, entities INT, payload STRING"
    )
    return binary_replies.withColumn("decoded", decode_udf("content")).selectExpr(
        "* EXCEPT (content, decoded)", "decoded.*"
    )
