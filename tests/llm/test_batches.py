"""Tests that splitting text in chunks gives the same words as splitting it all at once."""

from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import batches


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("ab é\t\n\r\x0b\x0c\x1c\x85\xa0", max_size=40), st.integers(1, 8))
def test_word_chunks_match_full_text_split(text, chunk_bytes):
    with patch.object(batches, "WORD_SLICE_BYTES", chunk_bytes):
        chunks = list(batches.iter_word_chunks(text.encode()))
    assert [word for chunk in chunks for word in chunk] == text.encode().split()
    assert all(len(chunk) <= chunk_bytes // 2 + 1 for chunk in chunks)
