"""Tests for scalar expressions, with and without ANSI mode."""

from datetime import UTC, date, datetime

import pytest

from kerbside.functions import geo, numbers, phrases, text, times
from kerbside.functions.literals import literal
from kerbside.settings import Settings, Zone
from tests.builders import NOW, ago, make_df
from tests.comparison import to_sorted_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expr_results(build_expr, cases: dict, data_type: str = "STRING") -> None:
        input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert (
            dict(
                to_sorted_tuples(
                    input_df.selectExpr("value", f"{build_expr('value')} AS result")
                )
            )
            == cases
        )

    return assert_expr_results


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@pytest.mark.parametrize(
    "value", ["it's", "a\\d\n", "${spark.app.name}", "한🚌", 5e-05, -3, True, NOW]
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert to_sorted_tuples(spark.sql(f"SELECT {literal(value)} AS value")) == [
        (value,)
    ]


def test_only_ascii_whitespace_is_blank(check):
    check(
        text.non_blank,
        {" \t\x0ba b\r\n": "a b", "\u00a0": "\u00a0", "\f": None, None: None},
    )


def test_folding_normalizes_case_accents_and_unicode_composition(check):
    cases = {
        " Cañada ": "CANADA",
        "Ri\u0301o": "RIO",
        "Łódź": "ŁODZ",
        "straße": "STRASSE",
    }
    check(text.folded, cases | {"한": "\u1112\u1161\u11ab", "\u0301 ": "", None: None})


def test_integer_parses_only_plain_decimals_and_truncates_toward_zero(check):
    valid_cases = {"12.7": 12, " -0.9\t": 0, "+007": 7, "2147483647.9": 2147483647}
    invalid_inputs = [
        "2147483648",
        "1e3",
        "1.",
        ".5",
        "1,5",
        "٣",
        "7\u2028",
        "NaN",
        "",
        None,
    ]
    check(numbers.integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_number_rejects_java_specific_formats_and_infinite_values(check):
    invalid_inputs = ["1d", "0x1p3", "Infinity", "9" * 400]
    check(numbers.number, {" -3.70\n": -3.7} | dict.fromkeys(invalid_inputs))


def test_json_numbers_parse_after_reserialization(check):
    check(
        numbers.listed_number, {"1.0E-4": 0.0001, "1.7929E12": 1.7929e12, "1.0E3": None}
    )


def test_stop_number_parsing(check):
    cases = {"st_1_86": 86, " 086 ": 86, "-7": -7, "a-7": 7, "-1a2": 2}
    check(numbers.stop_number, cases | dict.fromkeys(["86a", "9" * 20, "", None]))


def test_minutes_are_truncated_for_metrics_and_rounded_for_boards(check):
    check(numbers.whole_minutes, {184: 3, 92: 1, -90: -1, None: None}, "INT")
    check(numbers.nearest_minutes, {89: 1, 90: 2, -90: -1, 2**31 - 1: 35791394}, "INT")


def test_poll_times_default_to_local_time_zone(check):
    valid_cases = {
        "2026-07-13T10:19:32.9999999": utc(2026, 7, 13, 8, 19, 32),
        " 2026-07-13 10:19:32Z\n": utc(2026, 7, 13, 10, 19, 32),
        "2026-07-13T10:19:32-03:30": utc(2026, 7, 13, 13, 49, 32),
        "2026-03-29T02:30:00": utc(2026, 3, 29, 1, 30),
        "2026-10-25T02:30:00": utc(2026, 10, 25, 0, 30),
    }
    invalid_inputs = [
        "2026-02-29T10:00:00",
        "2026-07-13T24:00:00",
        "2026-07-13",
        "2026-07-13T10:19:32+02",
    ]
    check(times.poll_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_vote_times_require_utc_offset(check):
    valid_cases = {
        "2026-07-13T10:19:32.25+02:00": utc(2026, 7, 13, 8, 19, 32, 250_000),
        "2026-07-13T10:19+0200": utc(2026, 7, 13, 8, 19),
    }
    check(
        times.offset_time,
        valid_cases | dict.fromkeys(["2026-07-13T10:19", "1969-07-13T10:19Z"]),
    )


def test_date_parts_ignore_session_time_zone(check):
    late_evening = utc(2026, 10, 22, 22, 30)
    date_cases = {
        late_evening: date(2026, 10, 22),
        utc(1969, 12, 31, 1): date(1969, 12, 31),
    }
    check(times.utc_date, date_cases, "TIMESTAMP")
    check(times.local_date, {late_evening: date(2026, 10, 23)}, "TIMESTAMP")
    check(times.local_hour, {late_evening: 0}, "TIMESTAMP")
    check(
        times.utc_text,
        {utc(2026, 3, 8, 2, 30, 0, 5): "2026-03-08T02:30:00"},
        "TIMESTAMP",
    )


def test_data_is_stale_only_above_age_threshold(check):
    cases = {ago(180): False, ago(181): True, ago(-5): False, None: True}
    check(lambda ts: times.is_stale(ts, Settings(NOW)), cases, "TIMESTAMP")


def test_one_degree_of_latitude_is_111_kilometres(check):
    def build_distance_expr(lat: str) -> str:
        return f"round({geo.metres_from_centre(lat, '10', Zone(lat=50.0, lon=10.0))})"

    check(build_distance_expr, {50.0: 0, 51.0: 111_195}, "DOUBLE")


def test_incident_is_detected_unless_negated_in_same_clause(check):
    # Synthetic answers.
    cases = {
        "Llega enseguida y no hay incidencias activas.": False,
        "Llega en 3 minutos.": False,
        "No tarda. Además, hay una incidencia activa.": True,
        "AVERÍA en el túnel; no hay más cortes": True,
        "El turno nocturno tiene desvios": True,
        "Ningún corte": True,
        "Ninguna\navería": False,
        None: False,
    }
    check(phrases.reports_incident, cases)


def test_settings_require_timezone_aware_as_of():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime(2026, 1, 1))
