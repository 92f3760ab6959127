"""End-to-end tests of rider requests in a synthetic town, with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from kerbside.plans.serving import queries
from tests.builders import NOW, ago, arrival, make_poll, reply, table
from tests.comparison import to_sorted_tuples
from tests.odd_extract import DDL_BY_TABLE

LINES = {
    "601": ("M1", [4045, 4035]),
    "027": ("27", [5200, 4035]),
    "150": ("150", [4035, 5200]),
}
REQUESTS = [
    {"intent": "eta", "stop_id": "4035", "line_ref": "m1"},
    {"intent": "eta", "stop_id": "4045", "line_ref": "601"},
    {"intent": "eta", "stop_id": "4035", "line_ref": "150"},
    {"intent": "eta", "stop_id": "4035", "line_ref": "999"},
    {"intent": "board", "stop_id": "4035"},
    {"intent": "search", "stop_text": "mercado de la estacion"},
]


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    rows_by_table = {
        "gtfs_stops": [
            ("4035", "Mercado de la Estación", "40.4170", "-3.7030"),
            ("4045", "Plaza Nueva", "40.4150", "-3.7050"),
            ("5200", "Afueras", "40.4300", "-3.7030"),
        ],
        "gtfs_routes": [(line, label) for line, (label, _) in LINES.items()],
        "gtfs_trips": [
            (f"trip {line}", line, "0", f"Final {line}", None) for line in LINES
        ],
        "gtfs_stop_times": [
            (f"trip {line}", str(stop), str(sequence))
            for line, (_, stops) in LINES.items()
            for sequence, stop in enumerate(stops, start=1)
        ],
        "raw_feeds": [
            reply(
                "line_stops",
                f"{line}:1",
                {"data": [{"stops": [{"stop": s} for s in stops]}]},
            )
            for line, (_, stops) in LINES.items()
        ],
        "raw_arrivals": [
            make_poll(4035, ago(90), arrival("150", 7, 20, "FINAL 150")),
            make_poll(
                4035,
                ago(30),
                arrival("M1", 1, 184, "FINAL 601"),
                arrival("27", 2, 420, "Sur"),
            ),
            make_poll(4045, ago(200), arrival("M1", 1, 92, "FINAL 601")),
        ],
        "rider_requests": [
            {"request_id": request_id, "asked_at": NOW, **fields}
            for request_id, fields in enumerate(REQUESTS)
        ],
    }
    folder = tmp_path_factory.mktemp("town")
    for name, rows in rows_by_table.items():
        pq.write_table(table(rows, DDL_BY_TABLE[name]), folder / f"{name}.parquet")
    return str(folder)


def test_line_eta_returns_status_minutes_and_staleness(spark, town):
    eta_df = queries.request_line_eta(spark, town)
    assert to_sorted_tuples(
        eta_df, "request_id", "status", "minutes_1", "is_stale"
    ) == [
        (0, "coming", 3, False),
        (1, "coming", 1, True),
        (2, "no_bus", None, False),
        (3, "not_served", None, None),
    ]


def test_stop_board_lists_each_line_with_destination_and_eta(spark, town):
    board_df = queries.request_stop_board(spark, town)
    columns = (
        "position",
        "line_label",
        "destination",
        "eta_minutes",
        "origin_stop_notice",
    )
    assert to_sorted_tuples(board_df, *columns) == [
        (1, "150", "Final 150", None, True),
        (2, "27", "Sur", 7, False),
        (3, "M1", "FINAL 601", 3, False),
    ]


def test_stop_name_search_returns_lines_serving_the_stop(spark, town):
    lines_df = queries.request_lines_by_name(spark, town)
    assert to_sorted_tuples(lines_df, "status", "line_labels") == [
        ("answered", ["150", "27", "M1"])
    ]
