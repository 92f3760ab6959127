"""Test alert snapshot decoding with hand-encoded protobuf messages."""

import json

import pytest

from kerbside.jobs.ingest import ingest_replies
from kerbside.jobs.stop_line import store_alerts
from kerbside.operators.serving.alert_feeds import decode_snapshots
from kerbside.sources import tables
from kerbside.sources.landing import read_alert_downloads
from tests.builders import NOW, make_df
from tests.comparison import to_sorted_tuples

pytest.importorskip("google.protobuf")

NOW_EPOCH_SECONDS = int(NOW.timestamp())


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, *content: int | str | bytes) -> bytes:
    if content and isinstance(content[0], int):
        return encode_varint(field_number << 3) + encode_varint(content[0])
    payload = b"".join(
        part.encode() if isinstance(part, str) else part for part in content
    )
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


HEADER = field(1, field(1, "2.0"), field(3, NOW_EPOCH_SECONDS))
ALERT = field(
    5,
    field(1, field(1, NOW_EPOCH_SECONDS)),
    field(5, field(2, "12"), field(5, "101")),
    field(5),
    field(6, 10),
    field(7, 4),
    field(10, field(1, field(1, "Desvío 🚧"), field(2, "es"))),
    field(1001, "an extension that is not ours"),
)
SNAPSHOT = HEADER + field(2, field(1, "works"), ALERT)


def test_decodes_valid_snapshots_and_flags_invalid_downloads(spark):
    # The last five are deliberately corrupted or empty.
    contents = [SNAPSHOT, HEADER, SNAPSHOT[:-4], b"<html>", field(9, 1), b"", None]
    downloads_df = make_df(spark, [*enumerate(contents)], "n INT, content BINARY")
    decoded = to_sorted_tuples(decode_snapshots(downloads_df))

    statuses = [status for _, status, _, _ in decoded]
    assert statuses == ["ok", "ok", "corrupt", "corrupt", "corrupt", "empty", "empty"]
    expected_header = {
        "gtfs_realtime_version": "2.0",
        "timestamp": str(NOW_EPOCH_SECONDS),
    }
    expected_alert = {
        "active_period": [{"start": str(NOW_EPOCH_SECONDS)}],
        "informed_entity": [{"route_id": "12", "stop_id": "101"}, {}],
        "cause": "CONSTRUCTION",
        "effect": "DETOUR",
        "header_text": {"translation": [{"text": "Desvío 🚧", "language": "es"}]},
    }
    assert [(count, text and json.loads(text)) for _, _, count, text in decoded] == [
        (
            1,
            {
                "header": expected_header,
                "entity": [{"id": "works", "alert": expected_alert}],
            },
        ),
        (0, {"header": expected_header, "entity": []}),
        *[(None, None)] * 5,
    ]


def test_ingests_downloads_into_alerts_table(spark, lake, tmp_path):
    folder = tmp_path / "downloads" / "city"
    folder.mkdir(parents=True)
    (folder / "first.pb").write_bytes(SNAPSHOT)
    (folder / "second.pb").write_bytes(SNAPSHOT[:-4])
    ingest_replies(
        lake, decode_snapshots(read_alert_downloads(spark, str(folder.parent)))
    )
    store_alerts(
        lake,
        lake.read(tables.BRONZE_REPLIES),
        make_df(spark, [("12",)], "line_id STRING"),
    )

    stored = to_sorted_tuples(
        lake.read(tables.ALERTS), "feed_key", "line_id", "active_period_start"
    )
    assert stored == [("city", None, NOW), ("city", "12", NOW)]
