"""Parse plain-text chat transcripts into role-labelled turns and render them as ChatML.

The parser is a hidden Markov model with two states per role: turn start and turn continuation.
Speaker markers are features rather than hard delimiters, so a turn with a missing or unknown marker
still gets a role, and a marker quoted inside a turn does not necessarily end it. Each transcript is
a single string, so parsing needs no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from kerbside.functions.literals import literal, literals
from kerbside.llm.batches import limit_arrow_batch_size, values
from kerbside.llm.transcript_lines import FEATURE_VALUES, NO_SPEAKER, Line, parse_lines
from kerbside.sources.scratch import staged

ROLES = ("user", "assistant", "system", "tool")

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_RARE_SPEAKER = "?"
_PREVIOUS_STATE_FEATURE = "previous state"
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission log probabilities. Transitions include the start state."""

    transitions: np.ndarray
    emissions: dict[str, dict[str, np.ndarray]]

    def likelihoods(self, lines: Sequence[Line]) -> np.ndarray:
        """Return the log likelihood of each line (rows) in each state (columns)."""
        speaker_emissions = self.emissions["speaker"]
        log_likelihoods = np.array(
            [
                speaker_emissions.get(line.speaker, speaker_emissions[_RARE_SPEAKER])
                for line in lines
            ]
        )
        for feature in FEATURE_VALUES:
            log_likelihoods += [
                self.emissions[feature][getattr(line, feature)] for line in lines
            ]
        return log_likelihoods

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Return each turn's role and text, stripped of its marker and surrounding blank lines."""
        if not (lines := parse_lines(transcript)):
            return []
        initial = self.transitions[_START_STATE]
        transitions = self.transitions[:_START_STATE]
        states = viterbi(initial, transitions, self.likelihoods(lines))
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, states, strict=True):
            role_index, is_continuation = divmod(state, 2)
            if is_continuation:
                turns[-1][1].append(line.text)
            else:
                turns.append((ROLES[role_index], [line.unmarked]))
        return [(role, "\n".join(texts).strip("\n")) for role, texts in turns]


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, log_likelihoods: np.ndarray
) -> list[int]:
    """Return the most probable state sequence, breaking ties by the lowest state index."""
    scores = initial + log_likelihoods[0]
    backpointers = np.zeros(log_likelihoods.shape, np.uint8)
    for step in range(1, len(log_likelihoods)):
        candidate_scores = scores[:, None] + transitions
        backpointers[step] = candidate_scores.argmax(axis=0)
        scores = candidate_scores.max(axis=0) + log_likelihoods[step]
    path = [int(scores.argmax())]
    for previous_states in backpointers[:0:-1]:
        path.append(int(previous_states[path[-1]]))
    return path[::-1]


def fit_transcript_model(
    labelled_df: DataFrame, max_speakers: int = 1000, min_speaker_lines: int = 2
) -> TranscriptModel:
    """Fit the HMM from event counts over the ``transcript`` and ``openings`` columns of all rows.

    ``openings`` lists the zero-based start ``line`` and the ``role`` of each turn. Turns whose role
    is null or not in ROLES are ignored. To bound the model size, only the most frequent speaker
    names are kept and the rest share one bucket. With no training data, the model assigns every
    turn to the user.
    """

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            event_counts: Counter[tuple[str, str, int]] = Counter()
            for transcript, openings in zip(*map(values, batch.columns), strict=True):
                event_counts.update(
                    _iter_training_events(parse_lines(transcript), openings or [])
                )
            if event_counts:
                columns = (*zip(*event_counts, strict=True), event_counts.values())
                yield pa.record_batch(
                    list(map(list, columns)), ["feature", "value", "state", "n"]
                )

    counts_df = staged(
        limit_arrow_batch_size(labelled_df)
        .select("transcript", "openings")
        .mapInArrow(
            count_events, "feature STRING, value STRING, state BIGINT, n BIGINT"
        )
        .groupBy("feature", "value", "state")
        .agg(expr("sum(n) AS n"))
    )
    top_speakers_df = (
        counts_df.filter("feature = 'speaker'")
        .groupBy("value")
        .agg(expr("sum(n) AS n"))
        .filter(f"n >= {min_speaker_lines}")
        .orderBy(expr("-n"), "value")
        .limit(max_speakers)
    )
    speakers = sorted(
        {NO_SPEAKER, _RARE_SPEAKER, *(row.value for row in top_speakers_df.collect())}
    )
    is_known = f"feature != 'speaker' OR value IN ({literals(speakers)})"
    pooled_counts_df = counts_df.groupBy(
        "feature", expr(f"if({is_known}, value, {literal(_RARE_SPEAKER)})"), "state"
    ).sum("n")
    return _estimate_model(
        {tuple(event): n for *event, n in pooled_counts_df.collect()}, speakers
    )


def parse_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add a ``turns`` column with the ``role`` and ``text`` of each turn in ``transcript``.

    A null or blank transcript has no turns. Rows are parsed independently, including duplicates.
    """

    @arrow_udf("ARRAY<STRUCT<role: STRING, text: STRING>>")
    def parse(texts: pa.Array) -> pa.Array:
        turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
        return pa.array(map(model.turns, values(texts)), turns_type)

    turns_col = parse(expr("make_valid_utf8(transcript)"))
    return limit_arrow_batch_size(transcripts_df).withColumn("turns", turns_col)


def render_turns(parsed_df: DataFrame) -> DataFrame:
    """Add a ``rendered`` column with ``turns`` as ChatML, or an empty string if there are none.

    Delimiters inside the text are escaped with a space so that it cannot inject another turn.
    """
    text_expr = "turn.text"
    for delimiter in (TURN_START, TURN_END):
        text_expr = f"replace({text_expr}, {literal(delimiter)}, {literal(delimiter.replace('<', '< '))})"
    turn_expr = rf"concat({literal(TURN_START)}, turn.role, '\n', {text_expr}, {literal(TURN_END)}, '\n')"
    return parsed_df.withColumn(
        "rendered", expr(f"concat_ws('', transform(turns, turn -> {turn_expr}))")
    )


def _iter_training_events(
    lines: Sequence[Line], openings: Sequence[dict]
) -> Iterator[tuple[str, str, int]]:
    role_by_start_line = {
        opening["line"]: opening["role"] for opening in openings if opening
    }
    previous_state, role = _START_STATE, None
    for line_index, line in enumerate(lines):
        role = role_by_start_line.get(line_index, role)
        state = (
            2 * ROLES.index(role) + (line_index not in role_by_start_line)
            if role in ROLES
            else None
        )
        if state is not None:
            for feature in ("speaker", *FEATURE_VALUES):
                yield feature, getattr(line, feature), state
            if previous_state is not None:
                yield _PREVIOUS_STATE_FEATURE, str(previous_state), state
        previous_state = state


def _estimate_model(
    counts: dict[tuple[str, str, int], int], speakers: Sequence[str]
) -> TranscriptModel:
    def build_count_matrix(feature: str, categories: Sequence[str]) -> np.ndarray:
        flat_counts = [
            counts.get((feature, category, state), 0)
            for category in categories
            for state in range(_NUM_STATES)
        ]
        return np.array(flat_counts, float).reshape(len(categories), _NUM_STATES)

    emissions = {}
    for feature, categories in {"speaker": speakers, **FEATURE_VALUES}.items():
        smoothed = build_count_matrix(feature, categories) + _SMOOTHING
        emissions[feature] = dict(
            zip(categories, np.log(smoothed / smoothed.sum(axis=0)), strict=True)
        )

    # Only roles seen in training can start a turn, and a continuation must follow the same role.
    from_state, to_state = np.indices((_NUM_STATES + 1, _NUM_STATES))
    state_counts = build_count_matrix("speaker", speakers).sum(axis=0)
    can_start_turn = (
        state_counts > 0 if state_counts.any() else np.arange(_NUM_STATES) == 0
    )
    is_allowed = np.where(
        to_state % 2, from_state // 2 == to_state // 2, can_start_turn
    )
    transition_counts = (
        build_count_matrix(
            _PREVIOUS_STATE_FEATURE, list(map(str, range(_NUM_STATES + 1)))
        )
        + _SMOOTHING
    ) * is_allowed
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
            emissions,
        )
