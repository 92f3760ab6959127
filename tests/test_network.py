"""Tests for graph traversal and shape simplification against brute-force implementations."""

from collections import Counter
from random import Random

import pytest

from kerbside.operators.network import connectivity, shapes
from tests.builders import make_df
from tests.comparison import to_sorted_tuples
from tests.odd_extract import DDL_BY_TABLE

STOP_LINE_DDL = "stop_id BIGINT, line_id STRING"


@pytest.fixture(scope="module")
def pairs() -> set[tuple[int, str]]:
    """Return stop-line pairs for a hub with a long chain, a random subgraph and isolated lines."""
    rng = Random(5)
    chain = [0, *rng.sample(range(100, 200), 14)]
    return (
        {(0, f"spoke {n}") for n in range(9)}
        | {(stop, f"chain {n}") for n in range(14) for stop in chain[n : n + 2]}
        | {(rng.randrange(300, 360), f"tangle {rng.randrange(30)}") for _ in range(70)}
        | {(-5, "alone"), (2**40, "shuttle"), (900, "shuttle")}
    )


def count_rides_from(origin: int, pairs: set) -> dict[int, int]:
    rides_by_stop, frontier = {}, {origin}
    while frontier:
        rides_by_stop |= dict.fromkeys(
            frontier, max(rides_by_stop.values(), default=-1) + 1
        )
        lines = {line for stop, line in pairs if stop in frontier}
        frontier = {
            stop for stop, line in pairs if line in lines
        } - rides_by_stop.keys()
    return rides_by_stop


def test_connected_components_span_paths_of_any_length(spark, pairs):
    expected = []
    for stop in {stop for stop, _ in pairs}:
        component = count_rides_from(stop, pairs)
        lines = {line for other_stop, line in pairs if other_stop in component}
        expected.append((stop, min(component), len(component), len(lines)))
    assert to_sorted_tuples(
        connectivity.find_connected_components(
            make_df(spark, [*pairs] * 2, STOP_LINE_DDL)
        )
    ) == sorted(expected)


def test_ride_count_has_no_depth_limit(spark, pairs):
    line_counts = Counter(stop for stop, _ in pairs)
    rides_by_stop = count_rides_from(0, pairs)
    assert max(rides_by_stop.values()) > 3 * connectivity.STEPS_PER_JOB
    rides_df = connectivity.count_rides_from_busiest_stop(
        make_df(spark, [*pairs] * 2, STOP_LINE_DDL)
    )
    assert to_sorted_tuples(rides_df) == [
        (stop, 0, rides_by_stop.get(stop)) for stop in sorted(line_counts)
    ]


def test_handles_disconnected_and_empty_networks(spark):
    disconnected_df = make_df(spark, [(2, "a"), (3, "a"), (4, "b")], STOP_LINE_DDL)
    empty_df = make_df(spark, [], STOP_LINE_DDL)
    assert to_sorted_tuples(
        connectivity.find_connected_components(disconnected_df)
    ) == [(2, 2, 2, 1), (3, 2, 2, 1), (4, 4, 1, 1)]
    assert to_sorted_tuples(
        connectivity.count_rides_from_busiest_stop(disconnected_df), "rides"
    ) == [(None,), (0,), (1,)]
    assert connectivity.find_connected_components(empty_df).isEmpty()
    assert connectivity.count_rides_from_busiest_stop(empty_df).isEmpty()


def test_simplification_carries_last_retained_point_across_blocks(spark):
    rng = Random(2)
    routes = {"standing": [1.0] * 400}
    for size in (1, 2, 3, 127, 128, 129, 1_000):
        routes[f"{size} points"] = [
            round(rng.random() * 0.00012, 7) for _ in range(size)
        ]
    rows = [
        (shape_id, f"{lat:.7f}", "0", str(sequence))
        for shape_id, route in routes.items()
        for sequence, lat in enumerate(route)
    ]

    def simplify_route(route: list[float]) -> list[float]:
        retained = route[:1]
        for lat in route:
            retained += [lat] * (
                abs(lat - retained[-1]) > shapes.SIMPLIFY_TOLERANCE_DEGREES
            )
        return (
            route
            if len(route) <= 2
            else retained + route[-1:] * (retained[-1] != route[-1])
        )

    simplified_df = shapes.simplify_shapes(
        shapes.build_polylines(make_df(spark, rows, DDL_BY_TABLE["gtfs_shapes"]))
    )
    latitudes = {
        shape.shape_id: [p.lat for p in shape.points]
        for shape in simplified_df.collect()
    }
    assert latitudes == {
        shape_id: simplify_route(route) for shape_id, route in routes.items()
    }
