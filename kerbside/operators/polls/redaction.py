"""Redact credentials from payloads before they are shared."""

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from kerbside.functions.text import matches
from kerbside.operators.common.json_objects import with_json_body

# Lowercase JSON keys whose values are redacted, and the replacement value.
SECRET_KEYS = ("accesstoken", "passkey", "x-apikey")
PLACEHOLDER = "***redacted***"

# Matches a literal secret key, or a Unicode escape that could encode one of its characters.
_SECRET_PREFILTER_PATTERN = rf'"(?iu:{"|".join(SECRET_KEYS)})"|\\u(?:00[2-7]|212[aA])'
_STRING_AND_COLON_PATTERN = re.compile(r'("(?:[^"\\]|\\.)*+")\s*(:\s*)?')

# Pickle this module by value so executors can run the UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def redact(payload: str) -> tuple[int, str]:
    """Redact secret values in well-formed JSON, leaving all other text unchanged.

    Return the number of redacted values and the redacted payload.
    """
    decoder = json.JSONDecoder(parse_int=str)
    segments, segment_start, position = [], 0, 0
    while token := _STRING_AND_COLON_PATTERN.search(payload, position):
        position = token.end()
        if token[2] and json.loads(token[1]).lower() in SECRET_KEYS:
            segments.append(payload[segment_start:position])
            position = segment_start = decoder.raw_decode(payload, position)[1]
    return len(segments), f'"{PLACEHOLDER}"'.join([*segments, payload[segment_start:]])


def _redact_batch(payloads: pd.Series) -> pd.DataFrame:
    results = [
        (0, None) if payload is None else redact(payload) for payload in payloads
    ]
    return pd.DataFrame(results, columns=["values", "payload"])


def redact_payloads(replies: DataFrame) -> DataFrame:
    """Deduplicate replies within each ``source_table`` and redact their credentials.

    Unparseable payloads cannot be redacted, so they are set to null. Only the few payloads that
    may contain a secret are passed to the pandas UDF.
    """
    deduplicated = replies.selectExpr(
        "source_table", "ingest_id", "payload"
    ).dropDuplicates(["ingest_id", "source_table"])
    candidate_payload_expr = f"if(body IS NOT NULL AND {matches('payload', _SECRET_PREFILTER_PATTERN)}, payload, NULL)"
    redact_udf = pandas_udf(_redact_batch, "values INT, payload STRING")
    return (
        with_json_body(deduplicated, "payload", "code STRING")
        .withColumn("clean", redact_udf(expr(candidate_payload_expr)))
        .selectExpr(
            "source_table",
            "ingest_id",
            "if(body IS NULL, NULL, clean.values) AS redacted_values",
            "if(body IS NULL, NULL, coalesce(clean.payload, payload)) AS payload",
        )
    )
