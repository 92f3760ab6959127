"""Builders for small test inputs. All API responses, messages and credentials are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NOW = datetime(2026, 10, 26, 9, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def ago(seconds: float) -> datetime:
    return NOW - timedelta(seconds=seconds)


def table(rows: list[dict] | list[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark: SparkSession, rows: list[dict] | list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(table(rows, ddl))


def reply(
    kind: str,
    key: object,
    payload: dict | str | None,
    landed: datetime = NOW,
    **overrides,
):
    return {
        "ingest_id": f"call-{next(_id_counter):06d}",
        "ingested_at": landed,
        "resource_kind": kind,
        "resource_key": str(key),
        "http_status": 200,
        "api_code": None if kind == "servicealerts" else "00",
        "api_description": "made up",
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **overrides,
    }


def arrival(
    line: object, bus: object, eta: object, destination: str | None = None, **overrides
):
    return {
        "line": line,
        "bus": bus,
        "estimateArrive": eta,
        "destination": destination,
        **overrides,
    }


def make_poll(
    stop: object,
    polled_at: datetime,
    *arrivals: dict,
    landed: datetime | None = None,
    **overrides,
):
    payload = {"datetime": polled_at.isoformat(), "data": [{"Arrive": list(arrivals)}]}
    return reply("arrives", stop, payload, landed or polled_at, **overrides)


def alert(alert_id: str | None, *routes: str | None, periods: list[dict] | None = None):
    return {
        "id": alert_id,
        "alert": {
            "informed_entity": [{"route_id": route} for route in routes],
            "active_period": periods,
            "effect": "DETOUR",
            "header_text": {
                "translation": [{"text": f"Aviso {alert_id}"}, {"text": "Notice"}]
            },
        },
    }


def make_snapshot(
    feed: str, snapshot_at: datetime, *alerts: dict, landed: datetime | None = None
):
    payload = {
        "header": {"timestamp": int(snapshot_at.timestamp())},
        "entity": list(alerts),
    }
    return reply("servicealerts", feed, payload, landed or snapshot_at)


def make_message(speaker: str, text: str | None, sent_at: datetime = NOW, **overrides):
    seq_num = next(_id_counter)
    return {
        "message_id": f"message-{seq_num:06d}",
        "conv_id": seq_num // 4,
        "turn": seq_num % 4,
        "speaker": speaker,
        "message_text": text,
        "lang": "es",
        "sent_at": sent_at,
        **overrides,
    }
