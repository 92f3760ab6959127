"""Extract per-line features from plain-text chat transcripts."""

import re
from typing import NamedTuple

NO_SPEAKER = ""

# Possible values of each feature except the speaker.
FEATURE_VALUES = {
    "layout": ("plain", "blank", "code", "quoted", "listed"),
    "gap": ("first", "after blank", "tight", "tight in spaced text"),
    "length": tuple("012345"),
    "ending": ("?", ".", ":", "other"),
}

_NAME = r"[^\W\d_][\w.-]{0,23}(?: \w{1,12})?"
_SPEAKER_MARKER = re.compile(
    rf"""(?:\[?\d\d?:\d\d(?::\d\d)?\]?[ ])?(?:
        (?:\#{{1,4}}[ ]|\*\*)?(?P<labelled>(?-x:{_NAME}))(?:\*\*)?:(?:\*\*)?(?:[ ]|$)
        | (?:\[|<\|?)(?P<bracketed>(?-x:{_NAME}))(?:\]|\|?>):?(?:[ ]|$)
        | \#{{1,4}}[ ](?P<heading>(?-x:{_NAME}))$
    )""",
    re.VERBOSE,
)
_LIST_ITEM = re.compile(r"\s*(?:[-*•]|\d+[.)])\s")


class Line(NamedTuple):
    """A line's original text, its text without the speaker marker, and its features."""

    text: str
    unmarked: str
    speaker: str
    layout: str
    gap: str
    length: str
    ending: str


def parse_lines(transcript: str | None) -> list[Line]:
    """Parse a transcript into lines with features. Null or blank input returns an empty list.

    A line prefix such as 'Name:', '**Name:**', '[Name]', '<|name|>' or '### Name', optionally
    preceded by a timestamp, is a candidate speaker marker. The model makes the final decision.
    """
    if not transcript or transcript.isspace():
        return []
    raw_lines = transcript.replace("\r\n", "\n").split("\n")
    markers = [_SPEAKER_MARKER.match(text) for text in raw_lines]
    blank_flags = [not text.strip() for text in raw_lines]
    blank_before_marker = [
        is_blank
        for is_blank, marker in zip(blank_flags, markers[1:], strict=False)
        if marker
    ]
    tight_gap = (
        "tight in spaced text"
        if 2 * sum(blank_before_marker) > len(blank_before_marker)
        else "tight"
    )

    lines, gap, in_code_block = [], "first", False
    for text, marker, is_blank in zip(raw_lines, markers, blank_flags, strict=True):
        content = text[marker.end() :] if marker else text
        speaker = marker[marker.lastgroup].lower() if marker else NO_SPEAKER
        length_bucket = str(min(5, len(content).bit_length() // 2))
        ending = (
            last_char
            if (last_char := content.rstrip()[-1:]) in FEATURE_VALUES["ending"]
            else "other"
        )
        layout = (
            "code" if in_code_block else "blank" if is_blank else _classify_layout(text)
        )
        lines.append(Line(text, content, speaker, layout, gap, length_bucket, ending))
        gap = "after blank" if is_blank else tight_gap
        in_code_block ^= (
            content.lstrip().startswith("```") and content.count("```") == 1
        )
    return lines


def _classify_layout(text: str) -> str:
    if _LIST_ITEM.match(text):
        return "listed"
    return "quoted" if text.startswith((">", "  ", "\t")) else "plain"
