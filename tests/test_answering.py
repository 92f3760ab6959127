"""Test free-text question answering on a hand-built serving table. All chat turns are synthetic."""

from itertools import groupby

import pytest

from kerbside.operators.chat.answering import answer_questions
from kerbside.operators.chat.intents import select_chat_questions
from kerbside.plans.chat.queries import question_batch_answering
from kerbside.sources import tables
from kerbside.sources.landing import MESSAGES_DDL
from tests.builders import make_df, make_message
from tests.comparison import get_expected_result, records, to_sorted_tuples

STOPS = {
    101: "Plaza Álamo",
    102: "Plaza Álamo - Mercado",
    103: "Río",
    104: "Río",
    105: "Para",
}
STOPS |= dict.fromkeys(range(110, 115), "Gran Ronda")
STOPS |= dict.fromkeys(range(120, 126), "Calle Larga - Correos")
DEFAULT_FLAGS = dict.fromkeys(["is_stale", "origin_stop_notice", "alert_active"], False)
LINES = {
    "5": {"line_id": "005", "freq_observed_weekday_min": 0.2},
    "N1": {"line_id": "501", "alert_active": True, "alert_header": "Obras en el puente"}
    | {"alert_cause": "POLICE_ACTIVITY", "alert_effect": "DETOUR"},
}
STOP_LINE_ROWS = [
    (101, "5", {"eta_seconds_1": 184, "eta_seconds_2": 599}),
    (101, "N1", {"origin_stop_notice": True}),
    (102, "5", {"eta_seconds_1": 29, "is_stale": True}),
    (103, "5", {"eta_seconds_1": 45}),
    (104, "5", {}),
    (105, "N1", {"eta_seconds_1": 45}),
    (110, "N1", {}),
    *((stop, "5", {}) for stop in [*range(110, 115), *range(120, 126)]),
]
# Question and language, followed by the expected intent, status, stop IDs and answer substring.
CASES = [
    (
        "¿Cuándo pasa la línea 5 por la parada 101?",
        "es",
        "eta",
        "answered",
        "101",
        "3 min (sig",
    ),
    ("PARADA 0101 linea 005", None, "eta", "answered", "101", "Línea 5 → Norte: 3 min"),
    (
        "cuanto falta al 5 en plaza alamo - mercado",
        "es",
        "eta",
        "answered",
        "102",
        "ahora [dato",
    ),
    (
        "Voy de Plaza Álamo a Río con el 5 🚌",
        "es",
        "eta",
        "answered",
        "101",
        "Parada 101",
    ),
    (
        "Estoy en Para esperando el n1",
        "es",
        "eta",
        "answered",
        "105",
        "menos de 1 min [con aviso]",
    ),
    (
        "el N1 en Plaza Álamo",
        "es",
        "eta",
        "no_bus",
        "101",
        "no viene ningún bus [cabecera",
    ),
    (
        "el 5 en la parada 105",
        "es",
        "eta",
        "not_served",
        None,
        "La línea 5 no para en Para.",
    ),
    (
        "el 5 en Río",
        "es",
        "eta",
        "answered no_bus",
        "103 104",
        "menos de 1 min\nParada 104 (Río)",
    ),
    (
        "el 5 en Gran Ronda",
        "es",
        "eta",
        "ask_back",
        None,
        "Hay 5 paradas llamadas Gran Ronda",
    ),
    ("el N1 en Gran Ronda", "es", "eta", "no_bus", "110", "Parada 110"),
    (
        "que lineas paran en gran ronda",
        "es",
        "lines",
        "ask_back",
        None,
        "Hay 5 paradas",
    ),
    ("el 5 en Campo Lejano", "es", "eta", "unknown_stop", None, "solo cubro el centro"),
    ("¿viene ya el mío?", "es", "eta", "ask_back", None, "¿En qué parada estás?"),
    (
        "Ponme el panel de la parada 101",
        "es",
        "board",
        "answered",
        "101",
        "9 min)\nLínea N1",
    ),
    (
        "que lineas paran en rio",
        "es",
        "lines",
        "answered",
        "103 104",
        "estas líneas: 5.",
    ),
    (
        "¿Hay desvíos en la línea N1?",
        "es",
        "alert",
        "answered",
        None,
        "Obras en el puente",
    ),
    ("el 5 va normal por Río?", "es", "alert", "answered", None, "no tiene avisos"),
    ("¿Hay desvíos en la línea 99?", "es", "alert", "unknown_line", None, "línea 99"),
    (
        "¿Cada cuánto pasa el 5?",
        "es",
        "frequency",
        "answered",
        None,
        "7.5 min entre semana",
    ),
    (
        "frecuencia del 5 los domingos",
        "es",
        "frequency",
        "not_enough_data",
        None,
        "Aún faltan",
    ),
    (
        "¿Con qué frecuencia pasa el bus?",
        "es",
        "frequency",
        "ask_back",
        None,
        "¿A qué línea",
    ),
    ("¿Por qué va tan lento el 5?", "es", "unsupported", "refused", None, "causas"),
    (
        "¿Me recomiendas una sopa para cenar?",
        "es",
        "off_topic",
        "refused",
        None,
        "Solo puedo",
    ),
    ("¿Cuánto es 17 por 23?", "fr", "off_topic", "refused", None, "Solo puedo"),
    (None, "es", "off_topic", "refused", None, "Solo puedo"),
    (
        "How long until line 5 reaches stop 101?",
        "en",
        "eta",
        "answered",
        "101",
        "(next: 9 min)",
    ),
    ("Any bus near Para?", "en", "board", "answered", "105", "under 1 min"),
    ("101 정류장에 5번은 언제 와요?", "ko", "eta", "answered", "101", "3분 후"),
    (
        "¿Cuánto tarda la N1 hasta la parada 105?",
        "es",
        "eta",
        "answered",
        "105",
        "Línea N1",
    ),
    (
        "¿Cuánto tarda la 99 hasta la parada 101?",
        "es",
        "eta",
        "not_served",
        None,
        "línea 99 no",
    ),
    (
        "¿Qué autobuses vienen a la parada 102?",
        "es",
        "board",
        "answered",
        "102",
        "Línea 5",
    ),
    (
        "¿Cada cuánto viene la 5?",
        "es",
        "frequency",
        "answered",
        None,
        "pasa cada 7.5 min",
    ),
    (
        "¿Qué líneas paran por Mercado?",
        "es",
        "lines",
        "answered",
        "102",
        "Álamo - Mercado) paran",
    ),
    (
        "¿Viene el 5 a Correos?",
        "es",
        "eta",
        "no_bus",
        "120 121 122 123 124 125",
        "Parada 125",
    ),
    (
        "¿Llega algún bus a la plaza?",
        "es",
        "board",
        "ask_back",
        None,
        "2 paradas llamadas Plaza.",
    ),
    (
        "Voy de Mercado a Gran Ronda en el 5",
        "es",
        "eta",
        "answered",
        "102",
        "Parada 102",
    ),
    (
        "¿Hay incidencias en la N1?",
        None,
        "alert",
        "answered",
        None,
        "activity) (efecto: desvío)",
    ),
    ("¿Qué billete vale en el bus?", "es", "unsupported", "refused", None, "tarifas"),
    (
        "¿Viene lleno el 5 a la parada 101?",
        "es",
        "unsupported",
        "refused",
        None,
        "ocupación",
    ),
    (
        "Dame una receta para cenar en Plaza Álamo",
        "es",
        "off_topic",
        "refused",
        None,
        "Solo puedo",
    ),
    ("¿Quién ganó la copa del 1998?", "es", "off_topic", "refused", None, "Solo puedo"),
    ("When is line 5 due at stop 103?", None, "eta", "answered", "103", "under 1 min"),
    ("103 정류장 노선 알려 주세요", "", "lines", "answered", "103", "정차 노선: 5."),
    ("bla " * 3_000 + "el 5 en Plaza Álamo", "es", "eta", "answered", "101", "3 min"),
]


@pytest.fixture(scope="module")
def replies(spark) -> list[list[dict]]:
    service_rows = [
        {
            "stop_id": str(stop),
            "stop_name": STOPS[stop],
            "line_label": label,
            "direction_id": 0,
        }
        | {
            "name_b": "Norte",
            "day_type": "LA",
            "has_upcoming_bus": "eta_seconds_1" in overrides,
        }
        | DEFAULT_FLAGS
        | LINES[label]
        | overrides
        for stop, label, overrides in STOP_LINE_ROWS
    ]
    questions = [make_message("user", text, lang=lang) for text, lang, *_ in CASES]
    answers_df = answer_questions(
        select_chat_questions(
            make_df(
                spark,
                [*questions, questions[3], make_message("agent", "bus")],
                MESSAGES_DDL,
            )
        ),
        make_df(spark, service_rows, tables.STOP_LINE_SERVICE.ddl),
        make_df(
            spark,
            [*STOPS.items(), (7, "Campo Lejano"), (8, None)],
            "id INT, stop_name STRING",
        ),
        make_df(spark, [("005", "weekday", 30, 2, 7.5)], tables.PASSAGE_HEADWAYS.ddl),
    )
    rows = sorted(
        records(answers_df), key=lambda row: (row["question_key"], row["stop_id"])
    )
    return [list(group) for _, group in groupby(rows, lambda row: row["question_key"])]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_question_gets_expected_reply(replies, case):
    def concat_distinct_values(column: str) -> str | None:
        return " ".join(sorted({row[column] or "" for row in replies[case]})) or None

    _, _, intent, status, stop_ids, expected_substring = CASES[case]
    assert len(replies) == len(CASES)
    assert (
        concat_distinct_values("intent"),
        concat_distinct_values("status"),
        concat_distinct_values("stop_id"),
    ) == (intent, status, stop_ids)
    assert expected_substring in "\n".join(row["answer_text"] for row in replies[case])
    assert all(
        row["stop_name"] == STOPS.get(int(row["stop_id"] or 0)) for row in replies[case]
    )


def test_answers_all_sample_questions_with_stored_etas(spark, sample_folder):
    replies = records(question_batch_answering(spark, sample_folder))
    messages = to_sorted_tuples(
        get_expected_result("distinct_messages", sample_folder), "message_id", "speaker"
    )
    assert sorted({r["message_id"] for r in replies}) == [
        message_id for message_id, speaker in messages if speaker == "user"
    ]
    assert len({(r["message_id"], r["stop_id"]) for r in replies}) == len(replies)
    assert all(r["answer_text"] and "null" not in r["answer_text"] for r in replies)

    eta_answer_pairs = [
        (f": {row['eta_seconds_1'] // 60}", reply["answer_text"])
        for row in records(get_expected_result("gold_stop_line_build", sample_folder))
        for reply in replies
        if (reply["stop_id"], reply["line_label"])
        == (row["stop_id"], row["line_label"])
        and (row["eta_seconds_1"] or 0) >= 60
    ]
    assert len(eta_answer_pairs) > 100
    assert all(minutes in text for minutes, text in eta_answer_pairs)
