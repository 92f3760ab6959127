"""Test token counts against encoding each text directly with the tokenizer."""

import os
from random import Random

import pytest
from tiktoken import Encoding
from tokenizers import AddedToken, Tokenizer, models

from kerbside.llm import queries, token_counts
from tests.comparison import records, run_sql, to_sorted_tuples
from tests.llm.corpus import generate_random_text, documents

# Synthetic fragments covering edge cases in normalisation and pre-tokenization.
TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200b\u0301\0",
    *[
        "It's",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "é",
        "2026",
        "½",
        "🚌",
        "버스",
        "...",
        "word",
        "Ā",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>"],
    *["<s>", "</s>", "<unk>", "<0x0A>", "▁", " " * 20],
]


def load(name: str) -> token_counts.AnyTokenizer:
    return token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def compute_reference_token_counts(
    tokenizer: token_counts.AnyTokenizer, rows: list[tuple]
) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    if isinstance(tokenizer, Tokenizer):
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    elif isinstance(tokenizer, token_counts.TiktokenVocabulary):
        encodings = Encoding(
            "whole",
            pat_str=tokenizer.pattern,
            mergeable_ranks=tokenizer.ranks,
            special_tokens={},
        ).encode_ordinary_batch(texts)
    else:
        encodings = tokenizer.encode(texts)
    return [
        (doc_id, len(text.encode()), len(encoding))
        for (doc_id, _), text, encoding in zip(rows, texts, encodings, strict=True)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def test_edge_case_token_counts_match_tokenizer(spark, name):
    rng, tokenizer = Random(1), load(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(600)
    ]
    rows = list(
        enumerate(
            [None, "", " ", "x" * 20_000, generate_random_text(rng, 50_000), *texts]
        )
    )
    docs = documents(spark, [*rows, rows[7], rows[7], (None, "no id")])
    counts = token_counts.count_tokens(docs, tokenizer, common_pretokens=20)
    assert to_sorted_tuples(counts) == compute_reference_token_counts(
        tokenizer, [(None, "no id"), *rows]
    )


def test_document_token_counts_match_tokenizer(spark, sample_folder):
    rows = to_sorted_tuples(
        run_sql(sample_folder, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (*row, row[2] > 2048)
        for row in compute_reference_token_counts(load(queries.TOKENIZER_FILE), rows)
    ]
    assert (
        to_sorted_tuples(queries.document_token_counts(spark, sample_folder))
        == expected
    )


def test_empty_input_produces_no_counts(spark):
    counts = token_counts.count_tokens(
        documents(spark, []), load(queries.TOKENIZER_FILE)
    )
    assert records(counts) == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="across the ends of words"):
        token_counts.HuggingFaceSplitter(Tokenizer(models.BPE()))
    ranks = load("byte_bpe_50k.tiktoken").ranks
    with pytest.raises(ValueError, match="across the ends of words"):
        token_counts.TiktokenSplitter(
            token_counts.TiktokenVocabulary(ranks, r"\S+\s*|\s+")
        )
    lstrip_tokenizer = load("byte_bpe_50k.json")
    lstrip_tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="text around them"):
        token_counts.HuggingFaceSplitter(lstrip_tokenizer)
