"""Check tie, null and boundary cases against hand-computed rows. Chats and votes are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from kerbside.operators.chat import extraction, feedback, intents, places, stop_phrases
from kerbside.operators.network.service_calendar import build_service_calendar
from kerbside.operators.polls import monitoring
from kerbside.operators.polls.replies import filter_accepted_polls
from kerbside.operators.serving import lookups, measures
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.sources import landing, tables
from tests.builders import NOW, ago, make_df, make_message, make_poll, reply
from tests.comparison import to_sorted_tuples
from tests.odd_extract import DDL_BY_TABLE


@pytest.fixture
def stops(spark):
    rows = [
        (101, " Plaza Álamo ", 1.0, 2.0, True),
        (102, "PLAZA ÁLAMO", 3.0, 4.0, True),
        (103, "Mercado", 5.0, 6.0, True),
        (104, "Sol", 7.0, 8.0, True),
        (105, " ", 9.0, 9.0, True),
        (200, "Lejos", 0.0, 0.0, False),
    ]
    ddl = "stop_id BIGINT, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE, in_scope BOOLEAN"
    return make_df(spark, rows, ddl)


def make_messages_df(spark, speaker: str, texts, *extra_messages: dict, **fields):
    rows = [
        make_message(speaker, text, message_id=f"{n:02}", **fields)
        for n, text in enumerate(texts)
    ]
    return make_df(spark, [*rows, rows[0], *extra_messages], landing.MESSAGES_DDL)


def number_expected_rows(cases: dict) -> list[tuple]:
    return [
        (f"{n:02}", *expected) for n, expected in enumerate(cases.values()) if expected
    ]


def polls(spark, *replies: dict):
    return filter_accepted_polls(make_df(spark, list(replies), landing.REPLIES_DDL))


def make_requests_df(spark, intent: str, *requests: dict):
    rows = [
        {"request_id": n, "intent": intent, **fields}
        for n, fields in enumerate(requests)
    ]
    return make_df(spark, rows, landing.REQUESTS_DDL)


def test_builds_bus_cards_from_agent_messages(spark, stops):
    cases = {
        "Siguiente bus: 9 min. La LÍNEA n1 hacia Río Sur, parada 101, tarda 2 min": (
            ("n1", "101", "Plaza Álamo", "Río Sur", 2, 9)
        ),
        "Líneas 12b, parada 200, segundo en 5 min": (
            "12b",
            "200",
            "Parada 200",
            "",
            0,
            5,
        ),
        "línea 3 en la parada 105 en 1 min": ("3", "105", "Parada 105", "", 1, None),
        "línea 3, estación de Sol - Álamo": ("3", None, "Sol - Álamo", "", 0, None),
        "línea 3, parada 12": ("3", None, "", "", 0, None),
        "linea 3 en 4 min": None,
        "Un problema técnico me impide ver la línea 3": None,
        None: None,
    }
    assert to_sorted_tuples(
        extraction.build_bus_cards(make_messages_df(spark, "agent", cases), stops)
    ) == number_expected_rows(cases)


def test_extracts_answer_tags(spark):
    cases = {
        "Ya\n- STOP_ID = 1\nstop_id: 2 \n\n\n\nFin": (
            "2",
            None,
            None,
            None,
            "Ya\n\nFin",
        ),
        "* stop_name:\n  Sol\nwait_time: 2 min": (None, "Sol", None, "2 min", ""),
        "su line_number: 5\n\n\nsigue ": (
            None,
            None,
            None,
            None,
            "su line_number: 5\n\nsigue",
        ),
        None: (None, None, None, None, ""),
    }
    assert to_sorted_tuples(
        extraction.extract_answer_tags(make_messages_df(spark, "agent", cases))
    ) == number_expected_rows(cases)


def test_resolves_map_targets(spark, stops):
    cases = {
        "línea 5, parada 0101.\nstop_id: 103\nline_number: 7": (
            "0101",
            "5",
            "id",
            1.0,
            2.0,
        ),
        "stop_id: 200\nstop_name: mercado\nline_number: N1": (
            "200",
            "N1",
            "name",
            5.0,
            6.0,
        ),
        "stop_id: x": ("x", None, "none", None, None),
        None: ("104", None, "id", 7.0, 8.0),
    }
    question = make_message("user", "PARADA 104", message_id="q")
    messages_df = make_messages_df(spark, "agent", cases, question, reply_to="q")
    assert to_sorted_tuples(
        places.resolve_map_targets(messages_df, stops)
    ) == number_expected_rows(cases)


def test_enriches_questions_with_stop_name_or_id(spark, stops):
    cases = {
        "Parada 0101 o parada 103": (
            "name_added",
            101,
            "Parada 0101 (Plaza Álamo) o parada 103",
        ),
        "parada 103 (MERCADO)": ("unchanged", None, "parada 103 (MERCADO)"),
        "parada 200 o Mercado": ("unchanged", None, "parada 200 o Mercado"),
        "en plaza alamo": ("id_added", 101, "en plaza alamo (parada 101)"),
        "de plaza alamo a mercado": (
            "id_added",
            103,
            "de plaza alamo a mercado (parada 103)",
        ),
        "en Sol": ("unchanged", None, "en Sol"),
        None: ("unchanged", None, None),
    }
    assert to_sorted_tuples(
        places.enrich_questions(make_messages_df(spark, "user", cases), stops)
    ) == number_expected_rows(cases)


def questions(spark, texts, lang: str | None = None):
    rows = [(f"{n:02}", text, lang) for n, text in enumerate(texts)]
    return make_df(
        spark, rows, "question_key STRING, question_text STRING, lang STRING"
    )


def test_classifies_intents(spark):
    cases = {
        "¿Por qué hay desvíos en la n1?": ("unsupported", None, "N1", None, "es"),
        "Any alerts on weekdays or WEEKENDS?": ("alert", None, None, "weekend", "en"),
        "¿Quién ganó el 2010 entre semana?": (
            "off_topic",
            None,
            "2010",
            "weekday",
            "es",
        ),
        "07 정류장 5번, stop 8": ("eta", "07", "5", None, "ko"),
        "líneas de la parada\t12": ("lines", "12", None, None, "es"),
        "parada 12x, el 5ab": ("board", None, None, None, "es"),
        None: ("off_topic", None, None, None, "es"),
    }
    assert to_sorted_tuples(
        intents.classify_intents(questions(spark, cases, "ES")).drop("text")
    ) == number_expected_rows(cases)


def test_resolves_stops_from_questions(spark):
    served_stops = [
        ("9", "Gran Vía - Correos", "a"),
        ("10", "Correos", "a"),
        ("11", "Gran Ronda", "a"),
        ("11", "Zona de San Blas", "b"),
    ]
    cases = {
        "bus a correos": ("resolved", "CORREOS", 2, ["10", "9"]),
        "por la gran vía, correos y más": ("resolved", "GRAN VIA CORREOS", 1, ["9"]),
        "un gran bus a correos": ("ambiguous", "GRAN", 2, []),
        "parada 011 o correos": ("resolved", None, 1, ["11"]),
        "parada 12 o correos": ("unknown_stop", None, 0, []),
        "de San Blas": ("no_stop", None, 0, []),
    }
    resolved_df = stop_phrases.resolve_stops(
        intents.classify_intents(questions(spark, cases)),
        make_df(
            spark, served_stops, "stop_id STRING, stop_name STRING, line_id STRING"
        ),
    )
    assert to_sorted_tuples(resolved_df) == number_expected_rows(cases)


def test_validates_feedback(spark):
    epoch = datetime.fromtimestamp(0, UTC)
    base_entry = {"message_id": "m"}
    cases = [
        (
            "app",
            base_entry | {"feedback_type": " Like ", "timestamp": 0},
            "ok",
            "like",
            epoch,
        ),
        (
            "app",
            base_entry | {"feedback_type": "dislike", "timestamp": -1},
            "ok",
            "dislike",
            NOW,
        ),
        ("app", {"message_id": " ", "feedback_type": "up"}, "missing_id", None, None),
        ("kiosk", base_entry | {"feedback_type": "up"}, "bad_type", None, None),
        (
            "demo",
            {"feedback": "DOWN", "ts": "2026-10-26T09:59:00+01:00"},
            "ok",
            "dislike",
            ago(60),
        ),
        ("demo", {"feedback": "up", "ts": "2026-10-25T10:00:00"}, "ok", "like", NOW),
        ("demo", {"feedback": "like"}, "bad_type", None, None),
        ("demo", [{"feedback": "up"}], "bad_json", None, None),
    ]
    log_rows = [
        (n, NOW, channel, json.dumps(entry))
        for n, (channel, entry, *_) in enumerate(cases)
    ]
    validated_df = feedback.validate_feedback(
        make_df(spark, log_rows, landing.VOTE_LOG_DDL)
    )
    assert to_sorted_tuples(
        validated_df, "entry_id", "status", "feedback_type", "voted_at", "question"
    ) == [
        (n, *case[2:], "" if case[2] == "ok" else None) for n, case in enumerate(cases)
    ]


def test_service_calendar_resolves_day_types(spark):
    def make_calendar_payload(*entries: tuple) -> dict:
        return {
            "data": [
                7,
                *({"date": day, "dayType": day_type} for day, day_type in entries),
            ]
        }

    replies = [
        reply(
            "calendar",
            1,
            make_calendar_payload(("23/10/2026", "FE"), ("24/10/2026", "FE")),
            ago(60),
        ),
        reply(
            "calendar",
            1,
            make_calendar_payload(("23/10/2026", "LA"), ("23/10/2026", "SA")),
        ),
        reply(
            "calendar",
            1,
            make_calendar_payload(
                ("24/10/2026", "la"), ("31/11/2026", "LA"), ("1/10/2026", "LA")
            ),
        ),
    ]
    gtfs_calendar_rows = [
        ("LA", *"1011111", "20261024", "20261027"),
        ("FE", *"0000001", "20261025", "20261025"),
        ("SA", *"0000001", "20261025", "20261025"),
    ]
    calendar_df = build_service_calendar(
        make_df(spark, replies, landing.REPLIES_DDL),
        make_df(spark, gtfs_calendar_rows, DDL_BY_TABLE["gtfs_calendar"]),
    )
    assert to_sorted_tuples(calendar_df) == [
        (date(2026, 10, 23), "SA", "operator"),
        (date(2026, 10, 24), "FE", "operator"),
        (date(2026, 10, 25), "FE", "gtfs"),
        (date(2026, 10, 26), "LA", "gtfs"),
    ]


def test_outages_start_after_180_seconds(spark):
    stop_1_polls = [make_poll(1, ago(seconds)) for seconds in (541, 541, 361, 180)]
    stop_2_polls = [
        make_poll(2, ago(200)),
        make_poll(2, ago(10), api_code="80"),
        make_poll(2, ago(-1)),
    ]
    assert to_sorted_tuples(
        monitoring.detect_outages(
            polls(spark, *stop_1_polls, *stop_2_polls), REPLAY_SETTINGS
        )
    ) == [
        (1, ago(361), ago(181), ago(180), 1),
        (2, ago(200), ago(20), None, 20),
    ]


def test_coverage_uses_inclusive_180_second_freshness_window(spark, stops):
    poll_ages = [(101, 180), (101, 180), (102, 181), (200, 0)]
    polls_df = polls(
        spark, *(make_poll(stop, ago(seconds)) for stop, seconds in poll_ages)
    )
    assert to_sorted_tuples(
        monitoring.compute_coverage(polls_df, stops, REPLAY_SETTINGS)
    ) == [
        *((ago(seconds), 2, 5, 0.4) for seconds in (180, 120, 60)),
        (NOW, 1, 5, 0.2),
    ]


def make_service_df(spark, *rows: dict):
    defaults = {"freq_observed_weekday_min": 7.5, "freq_sample_size_weekday": 30}
    defaults |= {"freq_sample_size_weekend": 3, "day_type": "LA"}
    return make_df(
        spark, [defaults | row for row in rows], tables.STOP_LINE_SERVICE.ddl
    )


def test_business_view_computes_board_measures(spark):
    flags = ["alert_active", "is_stale", "origin_stop_notice", "has_upcoming_bus"]
    etas = [29, 30, -59, 119, None]
    day_types = ["LA", "SA", "FE", None, "LA"]
    rows = [
        {"stop_id": str(n), "eta_seconds_1": etas[n], "day_type": day_types[n]}
        | {flag: flag_index >= n for flag_index, flag in enumerate(flags)}
        for n in range(5)
    ]
    columns = (
        "minutes_first_bus",
        "arriving_now",
        "current_frequency_min",
        "service_status",
    )
    assert to_sorted_tuples(
        measures.build_business_view(make_service_df(spark, *rows)), "stop_id", *columns
    ) == [
        ("0", 0, True, 7.5, "alert"),
        ("1", 0, False, None, "stale"),
        ("2", 0, True, None, "terminus"),
        ("3", 1, False, None, "coming"),
        ("4", None, False, 7.5, "no_bus"),
    ]


def test_looks_up_line_frequencies(spark):
    service_df = make_service_df(
        spark,
        {"line_id": "1", "line_label": "N1"},
        {"line_id": "2", "line_label": "1"},
        {"line_id": "3", "line_label": "C", "day_type": None},
    )
    requests = [{"line_ref": ref} for ref in (" n1 ", "1", "c", " ")]
    requests.append({"line_ref": "N1", "day_window": " WEEKEND"})
    assert to_sorted_tuples(
        lookups.line_frequencies(
            make_requests_df(spark, "frequency", *requests), service_df
        )
    ) == [
        (0, "answered", "1", "weekday", 7.5, 30),
        (1, "ask_back", None, None, None, None),
        (2, "not_enough_data", "3", None, None, None),
        (3, "unknown_line", None, None, None, None),
        (4, "not_enough_data", "1", "weekend", None, 3),
    ]


def test_looks_up_route_polylines(spark):
    shapes = [
        ("A_0", "A", 0, 2, "a0"),
        ("A_1", "A", 1, 1, "a1"),
        ("B_1", "B", 1, 2, "b1"),
    ]
    ddl = "shape_key STRING, line_label STRING, direction_id INT, point_count INT, points STRING"
    lookup_keys = [
        (" A", None),
        ("A", 1),
        ("A", 2),
        ("B", 0),
        ("B", 2),
        ("a", 0),
        (None, 0),
    ]
    requests_df = make_requests_df(
        spark,
        "shape",
        *(
            {"line_ref": ref, "direction_id": direction}
            for ref, direction in lookup_keys
        ),
    )
    assert to_sorted_tuples(
        lookups.route_polylines(requests_df, make_df(spark, shapes, ddl))
    ) == [
        (0, "found", "A_0", "a0"),
        (1, "other_direction", "A_0", "a0"),
        (2, "other_direction", "A_0", "a0"),
        (3, "other_direction", "B_1", "b1"),
        *((n, "none", None, None) for n in (4, 5, 6)),
    ]
