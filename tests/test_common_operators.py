"""Tests for the common operators against brute-force reference implementations."""

import json
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from kerbside.operators.common import timeline
from kerbside.operators.common.json_objects import with_json_body
from kerbside.operators.common.keyed import join_lookup, merge_columns
from kerbside.operators.common.substrings import find_substrings
from tests.builders import ago, make_df
from tests.comparison import to_sorted_tuples


def is_whole_object(text: str | None) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except (TypeError, ValueError):
        return False


def test_json_parses_only_single_complete_objects(spark):
    # Corrupt a synthetic document in several ways at every position.
    valid_json = (
        '{"a": 1, "list": [{"x": "é\\n"}, null, {"x": 2.5}], "skip": {"deep": [true]}}'
    )
    texts = {
        valid_json,
        f" {valid_json}\n",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "{}",
        "",
        None,
    }
    texts |= {
        '{"a": NaN}',
        "{'a': 1}",
        '{"list": 7}',
        '{"list": [7]}',
        "null",
        '"{}"',
        '{"a": 01}',
    }
    for pos in range(len(valid_json) + 1):
        texts |= {
            valid_json[:pos],
            valid_json[pos:],
            valid_json[:pos] + valid_json[pos + 1 :],
        }
        texts |= {valid_json[:pos] + char + valid_json[pos:] for char in '{}[],:"x\\\t'}
    df = make_df(spark, [(text,) for text in texts], "text STRING")
    parsed_df = with_json_body(df, "text", "a STRING, list ARRAY<STRUCT<x STRING>>")
    parsed_texts = {
        text for text, body in to_sorted_tuples(parsed_df) if body is not None
    }
    assert parsed_texts == set(filter(is_whole_object, texts))


def test_field_type_mismatch_nulls_only_that_field(spark):
    df = make_df(spark, [('{"list": "none", "a": 1}',)], "text STRING")
    parsed_df = with_json_body(df, "text", "a STRING, list ARRAY<STRING>")
    assert to_sorted_tuples(parsed_df, "body") == [({"a": "1", "list": None},)]


def test_array_element_type_mismatch_preserves_other_positions(spark):
    arrays = [[{"x": 1}, invalid, {"x": "2"}] for invalid in ("junk", 7.5, [{}], True)]
    texts = [json.dumps({"list": elements}) for elements in arrays]
    df = make_df(spark, [(text,) for text in texts], "text STRING")
    parsed_df = with_json_body(
        df, "text", "list ARRAY<STRUCT<x STRING>>", "body.list.x AS xs"
    )
    assert to_sorted_tuples(parsed_df, "xs") == [(["1", None, "2"],)] * 4


@pytest.mark.parametrize("flaw", ["", ', "list": [7]'])
def test_json_numbers_preserve_original_formatting(spark, flaw):
    literals = ["1e3", "1.50", "-0.0001", "12345678.0", "12", r'"x\": 1.50"']
    texts = [f'{{"a" : {literal}{flaw}}}' for literal in literals]
    df = make_df(spark, list(enumerate(texts)), "n INT, text STRING")
    parsed_df = with_json_body(
        df, "text", "a STRING, list ARRAY<STRUCT<x STRING>>", "body.a AS a"
    )
    assert to_sorted_tuples(parsed_df, "n", "a") == list(
        enumerate([*literals[:-1], 'x": 1.50'])
    )


@pytest.mark.parametrize("min_chars", [1, 4])
def test_find_substrings_matches_brute_force(spark, min_chars):
    rng = Random(min_chars)
    texts = [
        "".join(rng.choices("ab🚌\n", k=size))
        for size in (0, 1, 5, 63, 64, 65, 96, 400)
    ]
    texts.append("a" * 150)
    needles = {"", "%", "a" * 40, "a" * 151, texts[7][:70] + "z" + texts[7][71:120]}
    for size in (1, 2, 4, 5, 31, 32, 33, 64, 65, 130) * 3:
        start = rng.randrange(400 - size)
        needles |= {texts[7][start : start + size], texts[6][-size:]}
    rows = [*enumerate(texts), (7, texts[7]), (99, None)]

    matches_df = find_substrings(
        make_df(spark, rows, "text_id INT, text STRING"),
        make_df(spark, [(needle,) for needle in [*needles, None]], "needle STRING"),
        min_chars,
    )
    assert to_sorted_tuples(matches_df) == sorted(
        (text_id, needle, start + 1)
        for text_id, text in enumerate(texts)
        for needle in needles
        for start in range(len(text))
        if len(needle) >= min_chars and text.startswith(needle, start)
    )


@pytest.fixture
def events() -> dict[str, list]:
    rng = Random(3)
    hot_key_timestamps = [
        ago(rng.choice([600, 3_600, 86_400]) * rng.randrange(30)) for _ in range(300)
    ]
    return {
        "hot": sorted(hot_key_timestamps),
        "sparse": [ago(900_000), ago(0.5)],
        "single": [ago(7)],
    }


@pytest.fixture
def event_rows(spark, events):
    rows = [
        (key, ts, tiebreaker)
        for key, timestamps in events.items()
        for tiebreaker, ts in enumerate(timestamps)
    ]
    return make_df(spark, rows[::-1], "key STRING, at TIMESTAMP, tie INT")


def test_previous_time_spans_time_buckets_and_respects_tiebreaker(events, event_rows):
    result_df = timeline.with_previous_time(event_rows, ["key"], "at", ["tie"])
    assert to_sorted_tuples(result_df, "key", "tie", "previous_at") == sorted(
        (key, tiebreaker, ts)
        for key, timestamps in events.items()
        for tiebreaker, ts in enumerate([None, *timestamps[:-1]])
    )


def test_next_time_spans_time_buckets(events, event_rows):
    result_df = timeline.with_next_time(event_rows, ["key"], "at")
    assert Counter(to_sorted_tuples(result_df, "key", "at", "next_at")) == Counter(
        (key, *pair)
        for key, timestamps in events.items()
        for pair in pairwise([*timestamps, None])
    )


def test_daily_and_cross_day_gap_counts_cover_all_gaps(events, event_rows):
    gap_counts_df = timeline.fill_cross_day_gaps(
        timeline.count_daily_gaps(event_rows, ["key"], "at"), ["key"]
    )
    actual = Counter(
        (key, gap)
        for key, gap, count in to_sorted_tuples(gap_counts_df)
        for _ in range(count)
    )
    expected = Counter((key, None) for key in events)
    for key, timestamps in events.items():
        expected.update(
            (key, (b - a).total_seconds() * 1e6) for a, b in pairwise(timestamps)
        )
    assert actual == expected


def test_join_lookup_does_not_match_null_keys(spark):
    df = make_df(spark, [(1,), (None,)], "key INT")
    lookup_df = make_df(spark, [(1, "one"), (None, "none")], "key INT, name STRING")
    assert to_sorted_tuples(join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]


@pytest.mark.parametrize("insert", [False, True])
@pytest.mark.parametrize("delete", [False, True])
def test_merge_updates_only_specified_columns(spark, insert, delete):
    ddl = "key INT, mine STRING, theirs STRING"
    target_df = make_df(spark, [(1, "old", "kept"), (2, "old", None)], ddl)
    source_df = make_df(spark, [(2, None, "ignored"), (3, "new", "initial")], ddl)
    merged_df = merge_columns(
        target_df, source_df, ["key"], ["mine"], insert=insert, delete=delete
    )
    assert to_sorted_tuples(merged_df) == (
        [(1, "old", "kept")] * (not delete)
        + [(2, None, None)]
        + [(3, "new", "initial")] * insert
    )
