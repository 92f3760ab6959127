"""Boundary tests for both sides of each threshold, with hand-computed expected results."""

import pytest

from kerbside.operators.history import headways, passages
from kerbside.operators.network import shapes
from kerbside.operators.polls import monitoring
from kerbside.operators.serving import alerts
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.settings import Zone
from kerbside.sources import tables
from kerbside.sources.landing import HISTORY_DDL, REPLIES_DDL
from tests.builders import NOW, ago, make_df, make_poll
from tests.comparison import to_sorted_tuples
from tests.odd_extract import DDL_BY_TABLE


def make_fact(
    line_id: str,
    bus_id: str | None,
    seconds_ago: int,
    day_type: str = "LA",
    eta: int = 300,
):
    return {
        "stop_id": "1",
        "line_id": line_id,
        "bus_id": bus_id,
        "eta_seconds": eta,
        "datetime_polling": ago(seconds_ago),
        "day_type": day_type,
        "map_ok": True,
    }


def test_observed_frequency_requires_twenty_samples(spark):
    def make_ten_minute_series(line_id: str, *day_types: str) -> list[dict]:
        return [
            make_fact(line_id, "a", 600 * n, day_types[n % len(day_types)])
            for n in range(19)
        ]

    facts = [
        *make_ten_minute_series("same bus again", "LA"),
        make_fact("same bus again", "a", -59),
        make_fact("same bus again", None, 30),
        *make_ten_minute_series("second bus", "LA"),
        make_fact("second bus", "b", -59),
        *make_ten_minute_series("weekend", "SA", "FE"),
        make_fact("weekend", "a", -60, "FE"),
    ]
    sightings_df = headways.sightings(make_df(spark, facts, HISTORY_DDL))
    assert to_sorted_tuples(
        headways.compute_observed_frequencies(sightings_df, REPLAY_SETTINGS)
    ) == [
        ("same bus again", None, None, 19, 0),
        ("second bus", 10.0, None, 20, 0),
        ("weekend", None, 10.0, 0, 20),
    ]


def test_passage_session_spans_midnight_and_splits_above_max_gap(spark):
    seconds_since_midnight = 9 * 3_600
    facts = [
        *(
            make_fact("12", "steady", seconds_since_midnight + 90 - gap, eta=60)
            for gap in (0, 180)
        ),
        *(
            make_fact("12", "interrupted", seconds_since_midnight + 90 - gap, eta=60)
            for gap in (0, 181)
        ),
        make_fact("12", "never arrived", 0, eta=61),
    ]
    passages_df = passages.detect_passages(make_df(spark, facts, HISTORY_DDL))
    assert to_sorted_tuples(passages_df, "bus_id", "sightings", "passed_at") == [
        ("interrupted", 1, ago(seconds_since_midnight + 30)),
        ("interrupted", 1, ago(seconds_since_midnight - 151)),
        ("steady", 2, ago(seconds_since_midnight - 150)),
    ]


def test_alert_active_period_includes_start_and_excludes_end(spark):
    periods = {
        "starts now": (NOW, None),
        "ends now": (None, NOW),
        "open": (None, None),
        "future": (ago(-1), None),
    }
    rows = [
        {
            "line_id": line_id,
            "active_period_start": start,
            "active_period_end": end,
            "map_ok": True,
        }
        for line_id, (start, end) in periods.items()
    ]
    alerts_df = make_df(spark, rows, tables.ALERTS.ddl)
    result_df = alerts.with_alerts(
        alerts_df.select("line_id"), alerts_df, REPLAY_SETTINGS
    )
    assert to_sorted_tuples(result_df.filter("alert_active"), "line_id") == [
        ("open",),
        ("starts now",),
    ]


@pytest.mark.parametrize(("stops", "warns"), [(138, False), (139, True)])
def test_quota_warning_triggers_above_200000_projected_calls(spark, stops, warns):
    calls_df = make_df(
        spark, [make_poll(stop, NOW) for stop in range(stops)], REPLIES_DDL
    )
    usage_df = monitoring.compute_quota_usage(
        calls_df, make_df(spark, [], REPLIES_DDL), REPLAY_SETTINGS
    )
    assert to_sorted_tuples(usage_df, "projected_calls", "quota_warning") == [
        (stops * 1_440, warns)
    ]


def test_clip_shapes_keeps_first_in_zone_segment_and_exit_point(spark):
    # Along the centre's meridian, the map zone boundary is 0.0108 degrees from the centre.
    routes = {
        "twice": [-0.02, -0.01, 0.0107, 0.0109, 0.0],
        "last only": [0.02, 0.0],
        "far": [1.0],
    }
    rows = [
        (shape_id, str(lat), "0", str(sequence))
        for shape_id, route in routes.items()
        for sequence, lat in enumerate(route)
    ]
    clipped_df = shapes.clip_shapes(
        shapes.build_polylines(make_df(spark, rows, DDL_BY_TABLE["gtfs_shapes"])),
        Zone(0, 0),
    )
    actual = {
        s.shape_id: ([p.lat for p in s.points], s.used_full_shape)
        for s in clipped_df.collect()
    }
    assert actual == {
        "twice": ([-0.01, 0.0107, 0.0109], False),
        "last only": ([0.02, 0.0], True),
        "far": ([1.0], True),
    }
