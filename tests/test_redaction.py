"""Check redaction against a reference implementation on parsed JSON. All credentials are fake."""

import json

import pytest

from kerbside.operators.polls.redaction import PLACEHOLDER, SECRET_KEYS, redact_payloads
from kerbside.plans.polls.queries import payload_secret_redaction
from tests.builders import make_df
from tests.comparison import run_sql, to_sorted_tuples

PAYLOADS = [
    '{"accessToken": "made-up", "data": [{"X-ApiKey" : 12}, [{"PASSKEY":null}]]}',
    '{"passKey": {"accessToken": "inner }", "parts": [1, {"a": "]"}]}, "after": 1.50}',
    '{"note": "send \\"accessToken\\": first", "passKeyHint": "blue", "kind": "passkey"}',
    '{"\\u0061ccessToken": "made-up \\\\", "pass\\u212Aey": true, "é": "🚌"}',
    '{"nothing": "secret"}',
    '{"accessToken": "cut',
    '["accessToken"]',
    None,
]


def compute_expected_redaction(payload: str | None) -> tuple[int | None, dict | None]:
    redacted_keys = []

    def redact(value):
        if isinstance(value, list):
            return [redact(item) for item in value]
        if not isinstance(value, dict):
            return value
        matched_keys = [key for key in value if key.lower() in SECRET_KEYS]
        redacted_keys.extend(matched_keys)
        return {
            key: PLACEHOLDER if key in matched_keys else redact(item)
            for key, item in value.items()
        }

    try:
        redacted = redact(json.loads(payload))
    except (TypeError, ValueError):
        return None, None
    return (
        (len(redacted_keys), redacted) if isinstance(redacted, dict) else (None, None)
    )


def assert_redacted(result_df, input_rows: list[tuple]) -> None:
    actual = [
        (*key, count, text and json.loads(text))
        for *key, count, text in to_sorted_tuples(result_df)
    ]
    assert actual == [
        (*key, *compute_expected_redaction(text)) for *key, text in input_rows
    ]


def test_redacts_secrets_at_any_depth_and_preserves_other_values(spark):
    input_rows = [("replies", str(index), text) for index, text in enumerate(PAYLOADS)]
    ddl = "source_table STRING, ingest_id STRING, payload STRING"
    redacted_df = redact_payloads(make_df(spark, input_rows * 2, ddl))
    assert_redacted(redacted_df, input_rows)
    assert to_sorted_tuples(redact_payloads(redacted_df)) == to_sorted_tuples(
        redacted_df
    )


@pytest.mark.parametrize("extract", ["sample_folder", "odd_folder"])
def test_redacts_full_extracts(spark, request, extract):
    folder = request.getfixturevalue(extract)
    input_table = run_sql(
        folder,
        """SELECT 'raw_arrivals' AS source, ingest_id, payload FROM raw_arrivals
        UNION SELECT 'raw_feeds', ingest_id, payload FROM raw_feeds""",
    )
    assert_redacted(
        payload_secret_redaction(spark, folder), to_sorted_tuples(input_table)
    )
