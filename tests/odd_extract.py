"""Generate a small extract in which nearly every row is an edge case.

All data is synthetic: the network, the chat turns, the votes, the credentials and the
deliberately corrupted payloads. Values are drawn from short lists so that keys collide often.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from kerbside.plans.extract import SCHEMAS
from kerbside.settings import SERVICE_TIME_ZONE
from kerbside.sources.gtfs import COLUMNS
from tests.builders import (
    NOW,
    ago,
    alert,
    arrival,
    make_message,
    reply,
    make_snapshot,
    table,
)

DDL_BY_TABLE = SCHEMAS | {
    f"gtfs_{name}": ", ".join(f"{column} STRING" for column in columns)
    for name, columns in COLUMNS.items()
}
DAY = 86_400
LONG_NAME = "Glorieta del Puente Viejo - Avenida de los Tilos Altos - Mercado Central"

STOPS = [
    ("1", "Plaza Álamo", "40.4167", "-3.7033"),
    ("st_9_1", "Same number, later id", "41", "-3"),
    ("012", " plaza álamo\t", "40.4170", " -3.7030 "),
    ("101", "Plaza A\u0301lamo", "+40.4160", "-3.7040"),
    ("101", "Plaza A\u0301lamo", "+40.4160", "-3.7040"),
    (" 102 ", "Para", "40.4150", "-3.7020"),
    ("103", "", "40.4180", "-3.7050"),
    ("104", LONG_NAME, "40.4185", "-3.7011"),
    ("105", "100% Río (Sur)", "40.4149", "-3.7044"),
    ("9000000001", "Sol", "40.4166", "-3.7034"),
    ("-7", "Álamo", "40.4168", "-3.7031"),
    ("200", "Lejos", "40.50", "-3.60"),
    ("201", "Coma", "40,4167", "-3.7033"),
    ("202", None, "", "-3.7033"),
    ("99999999999999999999", "Too large", "40.4167", "-3.7033"),
    ("depot", "No number", "40.4167", "-3.7033"),
    (None, None, None, None),
]
ROUTES = [
    *[
        ("12", " 12 "),
        ("12", "Z"),
        ("12B", "12b"),
        ("23", "N1"),
        ("3", "N1"),
        ("007", ""),
    ],
    *[("40", "3"), ("idle", None), (" ", "blank"), (None, "none")],
]
HEADSIGNS = {
    "0": ["Norte", " Norte", "NORTE", "", None],
    "1": ["Río Sur", "Río Sur", "Norte"],
}
CALENDAR = [
    ("LA", *"1111100", "20261019", "20261101"),
    ("SA", *"0000011", "20261019", "20261101"),
    ("FE", *"0000001", "20261019", "20261025"),
    ("FE", *"1111111", "20261101", "20261030"),
    ("LA", *"1111111", "20260230", "20260305"),
    ("XX", *"1111111", "20261001", "20261003"),
    ("SA", *"1111111", "20261201", None),
]
PATHS = [
    "12:1",
    "12:2",
    "12B:1",
    "23:1",
    "3:1",
    "3:2",
    "007:2",
    "new:line:1",
    " :1",
    "12",
]
POLLED_STOP_IDS = [
    "1",
    "1",
    "12",
    " 101",
    "102",
    "103.0",
    "9000000001",
    "-7",
    "200",
    "555",
    "x",
]
LABELS = ["12", "12", " 12b\t", "N1", "N1", "007", "3", "n1", "ZZ", "", None]
LINE_IDS = ["12", "12B", " 23 ", "3", "007", "404", "", None]
BUSES = ["B3", "3", 3, 10, 9, " 9 ", "", None]
ETAS = [
    0,
    29,
    30,
    59,
    90,
    90,
    -4,
    -90,
    "65",
    " 12.7 ",
    238.5,
    999999,
    "n/d",
    "3000000000",
    None,
]
DESTINATIONS = ["Norte", "norte ", "RIO SUR", "Ri\u0301o Sur", "Cocheras", " ", None]
BAD_TIMES = [
    "2026-02-30T10:00:00",
    "2026-10-26T25:00:00",
    "26/10/2026 08:56",
    "",
    None,
    20261026,
]
DST_TRANSITION_TIMES = [
    "2026-03-29T02:30:00",
    "2026-10-25T02:30:00",
    "2026-10-25T02:30:00+01:00",
]
MALFORMED_ENTRIES = [None, "junk", 7, [8]]
BAD_PAYLOADS = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"datetime": "2026-10-26T09:59:00"} tail',
    "{}",
]
INTENTS = ["eta", "eta", "board", "search", "alert", "frequency", "shape", "ETA", None]
SEARCHES = [
    "ALAMO",
    " plaza  álamo",
    "a",
    "%",
    "0% ri",
    ".*",
    "sol",
    "lejos",
    LONG_NAME[3:],
]
VOTE_MILLIS = [
    1793005199123,
    "1792900000000",
    1792900000000.5,
    -1,
    10**16,
    "ayer",
    None,
]
VOTE_TIMES = [
    "2026-10-26T00:30:00.123456+02:00",
    "2026-10-25T10:00:00",
    "1969-01-01T00:00:00Z",
]
QUESTIONS = [
    "🚌 ¿cuándo pasa la línea 12 por la PARADA  101 y la parada 102?",
    "parada 0102 (PARA), gracias",
    "estoy en plaza alamo, cerca de Sol",
    f"voy a {LONG_NAME.lower()} para cenar",
    f"voy a {LONG_NAME[:-3]}",
    "parada 555 o Plaza Álamo",
    "parada 103",
    "100% rio (sur)",
    " ",
    None,
]
INBOX_QUESTIONS = [
    "¿Cuánto tarda la n1 en llegar a la parada 0101?",
    "¿Por\tqué no viene el 12? ¿Hay desvíos?",
    "el 12b va normal los sábados o entre semana",
    "cada cuanto pasa el 3º en laborables",
    "¿Qué líneas pasan por el Puente Viejo del Sol?",
    "Which bus stops at Álamo?",
    "añoparada 12 y bus_7",
    "stop 99999999999999999999",
    "101정류장에 12번 언제 와요",
    "주말 배차 간격",
    "voy al río sur",
    "Una receta para Santa Marta",
]
ANSWERS = [
    "La línea 12 llega a la parada 101 (Plaza Álamo) en 3 min. Siguiente bus: 9 min.",
    "Segundo autobús en 8 min; antes la LÍNEA n1 con destino Río Sur tarda 2 min a la parada 102",
    "Líneas 12b → Norte, estación de Sol - Álamo",
    "línea 12, parada 0101: 4 min, siguiente: 5 min, siguiente: 6 min",
    "Sin desvíos; hay un CORTE en la linea 3",
    "Ningún corte hoy",
    "Bueno, el turno tiene avería",
    "Ya\n\n - STOP_ID = 101\nstop_id: 12 \n* stop_name:\n  plaza álamo\n\n\nwait_time: 2 min\nFin",
    "stop_name= Sol\r\nline_number: ",
    "Un Problema Técnico me impide ver la línea 12",
    "x" * 5_000 + " en Plaza Álamo hay una incidencia en la línea 3",
    "\t",
    None,
]


def write_edge_case_extract(folder: Path, seed: int = 7) -> None:
    """Write every input table to the folder as Parquet."""
    rng = Random(seed)
    trips = _generate_trips(rng)
    tables = {
        "gtfs_stops": STOPS,
        "gtfs_routes": ROUTES,
        "gtfs_trips": trips,
        "gtfs_stop_times": _generate_stop_times(rng, trips),
        "gtfs_shapes": _generate_shapes(rng),
        "gtfs_calendar": CALENDAR,
        "raw_arrivals": _shuffle_with_duplicates(
            rng, [_generate_poll(rng) for _ in range(400)]
        ),
        "raw_feeds": _shuffle_with_duplicates(rng, _generate_feed_replies(rng)),
        "arrival_history": _shuffle_with_duplicates(
            rng, [_generate_fact(rng) for _ in range(2_500)]
        ),
        "rider_requests": [_generate_request(rng, i) for i in range(500)],
        "chat_messages": _shuffle_with_duplicates(rng, _generate_messages(rng)),
    }
    answer_ids = [
        row["message_id"]
        for row in tables["chat_messages"]
        if row["speaker"] == "agent"
    ]
    tables["feedback_log"] = [
        _generate_vote(rng, i, answer_ids[:25]) for i in range(150)
    ]
    tables["rider_questions"] = [
        (i, NOW, text, rng.choice(["es", "en", "ko", "ES", "", None, None]))
        for i, text in enumerate((QUESTIONS + INBOX_QUESTIONS) * 3)
    ]
    for name, rows in tables.items():
        pq.write_table(table(rows, DDL_BY_TABLE[name]), folder / f"{name}.parquet")


def _shuffle_with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _generate_trips(rng: Random) -> list[tuple]:
    pick = rng.choice
    trips = []
    for i in range(60):
        direction = pick(["0", "0", "1", "1", " 1.0", "2", "", None])
        trips.append(
            (
                pick([f"t{i}"] * 12 + ["t0", "", None]),
                pick(["12", "12B", "23", "3", "007", "40", " 12", "gone", None]),
                direction,
                pick(HEADSIGNS.get(direction, ["Otro"])),
                pick(["through", " twice ", "far", "dot", "dense", "missing", None]),
            )
        )
    return trips


def _generate_stop_times(rng: Random, trips: list[tuple]) -> list[tuple]:
    stop_ids = [stop[0] for stop in STOPS if stop[0] != "105"] + ["102", "unknown"]
    sequences = ["1", " 01", "1.9", "2", "3", "4", "5", "11", "x", "", None]
    return [
        (trip[0], rng.choice(stop_ids), rng.choice(sequences))
        for trip in [*trips, ("stray",)]
        for _ in range(4)
    ]


def _generate_shapes(rng: Random) -> list[tuple]:
    latitudes = {
        "through": [40.39 + 0.004 * step for step in range(14)],
        "twice": [40.416, 40.417, 40.45, 40.45, 40.416, 40.418],
        "far": [41.0, 41.00001, 41.00002],
        "late entry": [40.30, 40.35, 40.4167],
        "dot": [40.4167],
        "pair": [40.4167, 40.4167],
        "dense": [
            40.41 + 0.00002 * step + rng.random() * 0.00003 for step in range(300)
        ],
    }
    points = [
        (shape_id, f"{lat:.6f}", "-3.7033", str(step * 2 // 3))
        for shape_id, values in latitudes.items()
        for step, lat in enumerate(values)
    ]
    malformed_points = [
        ("through", "x", "1", "1"),
        ("void", "40", "-3", ""),
        (None, "40", "-3", "1"),
    ]
    return _shuffle_with_duplicates(rng, points + malformed_points)


def _generate_poll(rng: Random) -> dict:
    pick = rng.choice
    polled_at = ago(
        pick([0, 0, 0, DAY, 3 * DAY])
        + pick([-30, 0, 20, 60, 180, 181, 240, 330, 420, 900])
    )
    local_time = polled_at.astimezone(ZoneInfo(SERVICE_TIME_ZONE))
    valid_times = [
        f"{local_time:%FT%T}.9999999",
        f" {local_time:%F %T} ",
        f"{polled_at:%FT%T}Z",
        local_time.isoformat(),
    ]
    payload = {
        "datetime": pick(valid_times * 12 + BAD_TIMES + DST_TRANSITION_TIMES),
        "data": [_generate_arrivals_block(rng) for _ in range(pick([0, 1, 1, 1, 2]))]
        + pick([[], [], MALFORMED_ENTRIES]),
    }
    text = json.dumps(payload, ensure_ascii=pick([True, False]))
    return reply(
        pick(["arrives"] * 20 + ["Arrives"]),
        pick(POLLED_STOP_IDS),
        pick([text] * 70 + BAD_PAYLOADS + [text[:-1], text + text]),
        polled_at + timedelta(seconds=pick([0.25, 1, 1, 30, 400])),
        api_code=pick(["00"] * 20 + ["80", None]),
    )


def _generate_arrivals_block(rng: Random) -> dict:
    pick = rng.choice
    points = [
        [-3.7, 40.4],
        [-3.71, " 40.42"],
        [-3.7],
        [-3.7, 40.4, 650],
        [None, 40.4],
        None,
    ]
    arrivals = [
        arrival(
            pick(LABELS),
            pick(BUSES),
            pick(ETAS),
            pick(DESTINATIONS),
            stop=pick([None] * 12 + ["?", 12, "104"]),
            geometry={"coordinates": pick(points)},
        )
        for _ in range(pick([0, 2, 5, 8]))
    ]
    colours = ["2F6FB0", " #c4482b ", "fff", "none", None]
    lines = [
        {
            "label": pick(LABELS),
            "line": pick(LINE_IDS),
            "color": pick(colours),
            "forecolor": "fff",
        }
        for _ in range(pick([0, 0, 1, 3]))
    ]
    stop_info = {"lines": lines}
    return {
        "Arrive": pick(
            [arrivals] * 9 + [[*arrivals[:1], *MALFORMED_ENTRIES, *arrivals[1:]], None]
        ),
        "StopInfo": pick(
            [
                [stop_info],
                [
                    {},
                    stop_info,
                    *MALFORMED_ENTRIES,
                    {"lines": MALFORMED_ENTRIES + lines},
                ],
                None,
            ]
        ),
    }


def _generate_feed_replies(rng: Random) -> list[dict]:
    pick = rng.choice
    replies = [
        reply("login", "poller", {"data": [{"accessToken": "made-up", "PassKey": [1]}]})
    ]
    for key in PATHS * 2:
        stops = [
            {
                "stop": stop_id,
                "name": pick(["API name", " Other ", "", None]),
                "postalAddress": pick(["Calle Uno, 1", "Calle Dos, 2", " "]),
            }
            for stop_id in rng.choices([*POLLED_STOP_IDS, 104, 105, "", None], k=12)
        ]
        payload = {
            "data": [{"stops": stops[:5]}, {}, {"stops": MALFORMED_ENTRIES + stops[5:]}]
        }
        status = pick([200] * 8 + [503])
        replies.append(
            reply("line_stops", key, payload, ago(pick([60, DAY])), http_status=status)
        )
    replies.append(reply("line_stops", "40:1", {"data": []}))
    replies.append(reply("line_stops", "12:1", '{"data": [{"stops": ['))
    dates = [
        "23/10/2026",
        "25/10/2026",
        "26/10/2026",
        "31/11/2026",
        "1/10/2026",
        " 24/10/2026",
    ]
    for _ in range(4):
        days = [
            {"date": pick(dates), "dayType": pick(["LA", "SA", "FE", "la"])}
            for _ in range(5)
        ]
        replies.append(
            reply(
                "calendar",
                "20261023",
                {"data": MALFORMED_ENTRIES + days},
                ago(pick([60, DAY])),
            )
        )
    now = int(NOW.timestamp())
    bounds = [now - 60, str(now - 600), now, now + 60, now + 600, None]
    for feed in ["north", "south", "east"] * 3:
        alerts = [
            alert(
                pick(["a", " a", "b", "c", "d", "e", "", None]),
                *rng.choices(LINE_IDS, k=pick([0, 1, 4])),
                periods=[
                    {"start": pick(bounds), "end": pick(bounds)}
                    for _ in range(pick([0, 1, 2]))
                ],
            )
            for _ in range(6)
        ]
        snapshot_at = ago(pick([300, 600]))
        ingested_at = ago(pick([10, 20]))
        replies.append(
            make_snapshot(
                feed, snapshot_at, *MALFORMED_ENTRIES, *alerts, landed=ingested_at
            )
        )
    replies.append(reply("servicealerts", "east", {"header": {}}, ago(0.5)))
    replies.append(reply("servicealerts", "north", "<html>", ago(0)))
    return replies


def _generate_fact(rng: Random) -> dict:
    pick = rng.choice
    midnight = NOW - timedelta(hours=9, days=pick([50, 50, 49, 20]))
    polled_at = midnight + timedelta(
        seconds=60 * rng.randrange(-70, 70) + pick([0, 0, 1, 59.5])
    )
    return {
        "stop_id": pick(["1", "1", "12"]),
        "line_id": pick(["12"] * 60 + ["3"] * 30 + ["rare", None]),
        "line_label": "any",
        "direction_id": pick([0, 0, 1, None]),
        "bus_id": pick(["9", "10", "11", "", None]),
        "eta_seconds": pick([-5, 0, 60, 60, 61, 120, 400, None]),
        "datetime_polling": polled_at,
        "ingested_at": polled_at + timedelta(seconds=pick([1, 2])),
        "day_type": pick(["LA", "LA", "SA", "FE", "??", None]),
        "map_ok": pick([True] * 12 + [False, None]),
    }


def _generate_request(rng: Random, request_id: int) -> dict:
    pick = rng.choice
    return {
        "request_id": request_id,
        "asked_at": NOW,
        "intent": pick(INTENTS),
        "stop_id": pick([*POLLED_STOP_IDS, "0104", None]),
        "line_ref": pick(LABELS + LINE_IDS),
        "direction_id": pick([None, None, 0, 1, 2]),
        "stop_text": pick([*SEARCHES, "", None]),
        "day_window": pick(["weekday", " WEEKEND ", "tomorrow", None]),
    }


def _generate_messages(rng: Random) -> list[dict]:
    pick = rng.choice
    messages = []
    for text in ANSWERS * 8:
        question = make_message(
            "user", pick(QUESTIONS), ago(pick([5, 60, 185, 600, DAY]))
        )
        answer = make_message(
            pick(["agent"] * 15 + ["system"]),
            text,
            question["sent_at"] + timedelta(seconds=pick([-1, 0, 0.0015, 5])),
            reply_to=pick([question["message_id"]] * 6 + ["gone", None]),
            lang=pick(["es", "en", None]),
            backend=pick(["hosted", "local", None]),
            review=pick(
                ["correct_answer", "correct_refusal", "wrong", "CORRECT_ANSWER", None]
            ),
        )
        messages += [question, answer]
    return messages


def _generate_vote(rng: Random, entry_id: int, answer_ids: list[str]) -> dict:
    pick = rng.choice
    fields = {
        "message_id": pick([*answer_ids, " ", None, None, None]),
        "feedback_type": pick(["like", " Dislike ", "dislike", "up", None]),
        "feedback": pick(["up", "DOWN", "like", None]),
        "question": pick(["¿Cuándo?", None]),
        "answer_text": pick(["Pronto", None]),
        "answer": "Ya",
        "backend": pick(["mock", None, None]),
        "timestamp": pick(VOTE_MILLIS),
        "ts": pick(VOTE_TIMES),
    }
    text = json.dumps(fields)
    return {
        "entry_id": entry_id,
        "received_at": ago(pick([0, 1, 3_600, DAY])),
        "channel": pick(["app", "app", "demo", "kiosk"]),
        "entry_json": pick([text] * 12 + [text[:-9], f"[{text}]", None]),
    }
