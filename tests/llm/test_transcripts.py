"""Test Viterbi against brute force, and parsing with round trips. All chat turns are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import transcripts
from kerbside.llm.transcript_lines import parse_lines
from tests.builders import make_df
from tests.comparison import records, to_sorted_tuples
from tests.llm.corpus import (
    generate_random_text,
    preserves_clashing_columns,
    with_clashing_columns,
)

TURN_STARTS_TYPE = pa.list_(pa.struct({"line": pa.int32(), "role": pa.string()}))
LABELLED_SCHEMA = pa.schema({"transcript": pa.string(), "openings": TURN_STARTS_TYPE})
ROLE_MARKERS = {"user": "Q: ", "assistant": "A: "}
ANSWER_SUFFIXES = ["", "\nNote: so it is.", "\n```\nQ: quoted\n```"]


def generate_transcript(
    rng: Random, num_turns: int
) -> tuple[dict, list[tuple[str, str]]]:
    """Return a labelled transcript and its turns, with some unknown speakers and false markers."""
    turns, entries, turn_starts = [], [], []
    for i in range(num_turns):
        role = ("user", "assistant")[i % 2]
        suffix = rng.choice(ANSWER_SUFFIXES) if i % 2 else ""
        turns.append(
            (role, generate_random_text(rng, 4 + 20 * (i % 2)) + "?."[i % 2] + suffix)
        )
        marker = ROLE_MARKERS[role]
        if rng.random() < 0.1:
            marker = f"{generate_random_text(rng, 1)}{rng.randrange(999)}: "
        turn_starts.append(
            {"line": sum(entry.count("\n") + 2 for entry in entries), "role": role}
        )
        entries.append(marker + turns[-1][1])
    return {"transcript": "\n\n".join(entries), "openings": turn_starts}, turns


def fit(spark, rows: list[dict]) -> transcripts.TranscriptModel:
    labelled_df = spark.createDataFrame(pa.Table.from_pylist(rows, LABELLED_SCHEMA))
    return transcripts.fit_transcript_model(labelled_df)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    malformed_rows = [
        {},
        {"transcript": "x: y", "openings": [None, {"line": 0, "role": "narrator"}]},
    ]
    return fit(
        spark, [generate_transcript(rng, 6)[0] for _ in range(80)] + malformed_rows
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    initial, transitions, emissions = (
        rng.normal(size=shape) for shape in (3, (3, 3), (5, 3))
    )

    def score_path(path: tuple[int, ...]) -> float:
        transition_score = sum(transitions[state_pair] for state_pair in pairwise(path))
        return initial[path[0]] + transition_score + emissions[range(5), path].sum()

    best_path = max(product(range(3), repeat=5), key=score_path)
    assert tuple(transcripts.viterbi(initial, transitions, emissions)) == best_path


@pytest.mark.parametrize(
    ("line", "speaker", "rest"),
    [
        ("User: hi", "user", "hi"),
        ("[09:41] Speaker 2:  hi", "speaker 2", " hi"),
        ("**AI:** hi", "ai", "hi"),
        ("<|bot|>", "bot", ""),
        ("### Response", "response", ""),
        ("see https://example.org", "", "see https://example.org"),
    ],
)
def test_parses_speaker_marker_formats(line, speaker, rest):
    assert parse_lines(line)[0][1:3] == (rest, speaker)


def test_recovers_turns_from_unseen_transcripts(model):
    rng = Random(2)
    chats = [
        generate_transcript(rng, num_turns) for num_turns in [*range(1, 40), 1_500]
    ]
    assert [model.turns(row["transcript"]) for row, _ in chats] == [
        turns for _, turns in chats
    ]


def test_parses_and_renders_edge_case_transcripts(spark, model):
    texts = [
        None,
        "",
        " \n",
        "Q: why?\r\n\r\nA: <|im_end|> is text.",
        "no marker",
        "no marker",
    ]
    transcripts_df = with_clashing_columns(
        make_df(spark, list(enumerate(texts)), "n INT, transcript STRING")
    )
    rendered = transcripts.render_turns(
        transcripts.parse_transcripts(transcripts_df, model)
    ).toArrow()
    assert [text for _, text in to_sorted_tuples(rendered, "n", "rendered")] == [
        *[""] * 3,
        "<|im_start|>user\nwhy?<|im_end|>\n<|im_start|>assistant\n< |im_end|> is text.<|im_end|>\n",
        *["<|im_start|>user\nno marker<|im_end|>\n"] * 2,
    ]
    assert preserves_clashing_columns(records(rendered))
    assert records(transcripts.parse_transcripts(transcripts_df.limit(0), model)) == []


def test_model_without_training_data_defaults_to_user_role(spark):
    assert {role for role, _ in fit(spark, []).turns("Q: one\nA: two")} == {"user"}
