"""Count the tokens in a corpus without encoding every document.

A subword model tokenizes each pre-token independently, and a corpus has far fewer distinct
pre-tokens than occurrences. Each distinct pre-token is therefore tokenized once, and a document's
token count is the sum of its pre-token frequencies times their piece counts.
"""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from kerbside.llm.batches import (
    limit_arrow_batch_size,
    coalesce_batches,
    get_text_buffers,
    values,
)
from kerbside.llm.columns import DOCUMENT_KEY, TEXT_BYTES
from kerbside.operators.common.keyed import skew_aware_join
from kerbside.sources.scratch import staged

MAX_COMMON_PRETOKEN_BYTES = 32

# Standard byte-level BPE pre-tokenization pattern; rank files do not include their own.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Sentinel for any special token, counted as one piece. Real pre-tokens are never empty.
_SPECIAL_PRETOKEN = ""
_SLICE_BYTES = 16 << 20
_TEXT_BATCH_SIZE = 512
_PRETOKEN_BATCH_SIZE = 4096

# SentencePiece's replacement character for a space.
_SPACE_MARK = "▁"

# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "It's  1,024 Días  of\tthe sea.\n\n Then (more)!\nAnd on and on "


class HuggingFaceSplitter:
    """Runs pre-tokenization and subword tokenization separately for a ``tokenizers`` tokenizer.

    Raises ValueError if the tokenizer's pre-tokens extend into the whitespace after a word, or if
    its added tokens depend on the surrounding text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"\s", token.content)
            for token in added_tokens
        ) or (tokenizer.normalizer and any(token.normalized for token in added_tokens)):
            raise ValueError(
                "the tokenizer's added tokens depend on the text around them"
            )
        token_strings = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, token_strings)) or "(?!)")
        _validate_word_boundaries(self.pretokens)

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged; no preprocessing is needed before word splitting."""
        return texts

    def pretokens(self, texts: pa.Array) -> pa.ListArray:
        """Return the normalised pre-tokens of each UTF-8 text."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        flat_pretokens, offsets = [], [0]
        for text in values(texts):
            for index, segment in enumerate(
                self._specials.split(text.decode(errors="replace"))
            ):
                if index:
                    flat_pretokens.append(_SPECIAL_PRETOKEN)
                normalized = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                if pre_tokenizer is not None:
                    flat_pretokens += [
                        pretoken
                        for pretoken, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
                elif normalized:
                    flat_pretokens.append(normalized)
            offsets.append(len(flat_pretokens))
        return pa.ListArray.from_arrays(offsets, pa.array(flat_pretokens, pa.string()))

    def piece_counts(self, pretokens: pa.Array) -> pa.Array:
        """Return the number of subword pieces in each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        counts = (
            1 if text == _SPECIAL_PRETOKEN else len(tokenize(text))
            for text in values(pretokens)
        )
        return pa.array(counts, pa.int64())


class SentencePieceSplitter:
    """Splitter for a SentencePiece model, where a pre-token is a word and its leading whitespace.

    Raises ValueError if the model's normalisation rewrites the text, if it lacks byte fallback, or
    if its pieces extend into the whitespace after a word.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._model = model
        piece_ids = range(model.vocab_size())
        probe_text = f"{_PROBE_TEXT}ﬁ"
        if model.normalize(probe_text) != f" {probe_text}".replace(" ", _SPACE_MARK):
            raise ValueError("the model does more to a text than put a space before it")
        if not any(map(model.is_byte, piece_ids)):
            raise ValueError("the model has no byte fallback")
        pieces = map(model.id_to_piece, piece_ids)
        if any(
            "\n" in piece or _SPACE_MARK in piece.lstrip(_SPACE_MARK)
            for piece in pieces
        ):
            raise ValueError("the model's pieces reach across the ends of words")

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Replace space markers with spaces and add the model's leading space to non-empty texts."""
        unescaped = pc.replace_substring(texts.cast(pa.binary()), _SPACE_MARK, " ")
        prefixed = pc.binary_join_element_wise(b" ", unescaped, b"")
        return pc.if_else(pc.equal(pc.binary_length(unescaped), 0), unescaped, prefixed)

    def pretokens(self, words: pa.Array) -> pa.ListArray:
        """Return each UTF-8 word as a single pre-token."""
        pretoken_lists = ([word.decode(errors="replace")] for word in values(words))
        return pa.array(pretoken_lists, pa.list_(pa.string()))

    def piece_counts(self, pretokens: pa.Array) -> pa.Array:
        """Return the number of subword pieces in each pre-token."""
        # No piece contains a newline, so it stops the leading space merging with the pre-token.
        encode = self._model.encode
        prefix_length = len(encode("\n"))
        return pa.array(
            (len(encode(f"\n{text}")) - prefix_length for text in values(pretokens)),
            pa.int64(),
        )


@dataclass(frozen=True)
class TiktokenVocabulary:
    """A tiktoken vocabulary: the merge rank of each piece and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = BYTE_BPE_PATTERN


class TiktokenSplitter:
    """Runs pre-tokenization and BPE merging separately for a tiktoken vocabulary.

    Raises ValueError if the pattern's matches extend into the whitespace after a word.
    """

    def __init__(self, vocabulary: TiktokenVocabulary) -> None:
        self._pattern = regex.compile(vocabulary.pattern)
        self._unsplit = Encoding(
            "unsplit",
            pat_str="(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        _validate_word_boundaries(self.pretokens)

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged; no preprocessing is needed before word splitting."""
        return texts

    def pretokens(self, texts: pa.Array) -> pa.ListArray:
        """Return the pattern's matches in each UTF-8 text."""
        matches_by_text = (
            self._pattern.finditer(text.decode(errors="replace"))
            for text in values(texts)
        )
        return pa.array(
            ([match[0] for match in matches] for matches in matches_by_text),
            pa.list_(pa.string()),
        )

    def piece_counts(self, pretokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token after BPE merging."""
        return pa.array(
            map(len, map(self._unsplit.encode_ordinary, values(pretokens))), pa.int64()
        )


AnyTokenizer = Tokenizer | SentencePieceProcessor | TiktokenVocabulary
AnySplitter = HuggingFaceSplitter | SentencePieceSplitter | TiktokenSplitter


def _validate_word_boundaries(pretokenize: Callable[[pa.Array], pa.ListArray]) -> None:
    probe = pa.array([_PROBE_TEXT.encode()])
    if pretokenize(_split_words(probe)[0]).flatten() != pretokenize(probe).flatten():
        raise ValueError("the tokenizer's pre-tokens reach across the ends of words")


def _create_splitter(tokenizer: AnyTokenizer) -> AnySplitter:
    if isinstance(tokenizer, SentencePieceProcessor):
        return SentencePieceSplitter(tokenizer)
    return (
        TiktokenSplitter(tokenizer)
        if isinstance(tokenizer, TiktokenVocabulary)
        else HuggingFaceSplitter(tokenizer)
    )


def load_tokenizer(path: str) -> AnyTokenizer:
    """Load a SentencePiece ``.model``, a ``.tiktoken`` rank file, or else a ``tokenizers`` file."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path)
    if path.endswith(".tiktoken"):
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return TiktokenVocabulary(
            {b64decode(piece): int(rank) for piece, rank in lines}
        )
    return Tokenizer.from_file(path)


def count_tokens(
    docs: DataFrame, tokenizer: AnyTokenizer, common_pretokens: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, deduplicating identical rows.

    Counts match encoding the full text without added special tokens, truncation or padding. A
    special token's string inside a text counts as one token with ``tokenizers`` and as plain text
    otherwise. Null and empty texts count 0. Rows with a null id produce one row per distinct text.

    The piece counts of at most ``common_pretokens`` short pre-tokens are broadcast, which keeps
    all hot keys and most frequencies out of the shuffle. The remaining ones use a shuffle join.
    """
    splitter = _create_splitter(tokenizer)
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "doc_id", f"{TEXT_BYTES} AS text")
    frequencies = staged(_count_pretokens(texts, splitter))
    vocabulary = staged(_build_vocabulary(frequencies, splitter))
    common_vocabulary = staged(
        vocabulary.filter(
            f"octet_length(pretoken) <= {MAX_COMMON_PRETOKEN_BYTES} AND holders > 1"
        )
        .orderBy(expr("-holders"), "pretoken")
        .limit(common_pretokens)
    )
    rare_frequencies = frequencies.join(
        broadcast(common_vocabulary), "pretoken", "left_anti"
    )
    token_counts = (
        frequencies.join(broadcast(common_vocabulary), "pretoken")
        .unionByName(skew_aware_join(rare_frequencies, vocabulary, ["pretoken"]))
        .selectExpr("pieces", "inline(arrays_zip(keys, counts)) AS (key, count)")
        .groupBy("key")
        .agg(expr("sum(pieces * count) AS tokens"))
    )
    doc_stats = texts.groupBy("key").agg(
        expr("max(doc_id) AS doc_id"),
        expr("CAST(max(length(text)) AS BIGINT) AS n_bytes"),
        expr("count(*) AS copies"),
    )
    return doc_stats.join(token_counts, "key", "left").selectExpr(
        "doc_id", "n_bytes", "coalesce(tokens div copies, 0L) AS n_tokens"
    )


def _build_vocabulary(frequencies: DataFrame, splitter: AnySplitter) -> DataFrame:
    @arrow_udf("BIGINT")
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return splitter.piece_counts(pretokens)

    doc_frequencies = frequencies.groupBy("pretoken").agg(
        expr("sum(size(counts)) AS holders")
    )
    return doc_frequencies.withColumn("pieces", count_pieces("pretoken"))


def _count_pretokens(texts: DataFrame, splitter: AnySplitter) -> DataFrame:
    """Count pre-tokens per document, returning one row per pre-token for each slice of texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _SLICE_BYTES):
            yield from _count_slice_pretokens(table, splitter)
            pa.default_memory_pool().release_unused()

    schema = "pretoken STRING, keys ARRAY<BIGINT>, counts ARRAY<INT>"
    return (
        limit_arrow_batch_size(texts)
        .select("key", "text")
        .mapInArrow(count_batches, schema)
    )


def _count_slice_pretokens(
    table: pa.Table, splitter: AnySplitter
) -> Iterator[pa.RecordBatch]:
    """Count pre-tokens per batch of texts, then merge the counts in batches of pre-tokens."""
    keys = table["key"].to_numpy()
    pretokens, sorted_runs = _count_pretoken_row_pairs(table, splitter)
    for start in range(0, len(pretokens), _PRETOKEN_BATCH_SIZE):
        pretoken_batch = pretokens.slice(start, _PRETOKEN_BATCH_SIZE)
        bounds = np.arange(start, start + len(pretoken_batch) + 1) * len(keys)
        run_slices = [
            run[:, slice(*np.searchsorted(run[0], bounds[[0, -1]]))]
            for run in sorted_runs
        ]
        pairs, counts = np.hstack(run_slices)
        order = np.argsort(pairs, kind="stable")
        offsets = np.searchsorted(pairs, bounds, sorter=order)
        yield pa.record_batch(
            {
                "pretoken": pretoken_batch,
                "keys": pa.ListArray.from_arrays(
                    offsets, keys[pairs[order] % len(keys)]
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, counts.astype(np.int32)[order]
                ),
            }
        )


def _count_pretoken_row_pairs(
    table: pa.Table, splitter: AnySplitter
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct pre-tokens and sorted runs, each a 2 x N array of pairs and counts.

    A (pre-token, row) pair is encoded as ``pretoken_index * num_rows + row_index``.
    """
    split_batches = (
        _split_words(splitter.prepared(batch["text"]))
        for batch in table.to_batches(_TEXT_BATCH_SIZE)
    )
    encoded_batches = [
        (words.dictionary_encode(), word_offsets)
        for words, word_offsets in split_batches
    ]
    encoded_words = _dictionary_encode(
        pa.concat_arrays([words.dictionary for words, _ in encoded_batches])
    )
    pretokens, indices_by_word = _index_pretokens(encoded_words.dictionary, splitter)

    sorted_runs = []
    row_offset = 0
    dictionary_offset = 0
    for words, word_offsets in encoded_batches:
        pretoken_indices = indices_by_word.take(
            encoded_words.indices.slice(dictionary_offset).take(words.indices)
        )
        pretokens_per_row = np.diff(pretoken_indices.offsets.to_numpy()[word_offsets])
        pairs = pretoken_indices.values.to_numpy().astype(np.int64) * table.num_rows
        pairs += np.repeat(
            row_offset + np.arange(len(pretokens_per_row)), pretokens_per_row
        )
        sorted_runs.append(np.stack(np.unique(pairs, return_counts=True)))
        row_offset += len(pretokens_per_row)
        dictionary_offset += len(words.dictionary)
    return pretokens, sorted_runs


def _index_pretokens(
    words: pa.Array, splitter: AnySplitter
) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of distinct pre-tokens and each word's indices into it."""
    batch_starts = range(0, len(words) + 1, _PRETOKEN_BATCH_SIZE)
    pretokens_by_word = pa.concat_arrays(
        [
            splitter.pretokens(words.slice(start, _PRETOKEN_BATCH_SIZE))
            for start in batch_starts
        ]
    )
    encoded = _dictionary_encode(pretokens_by_word.values)
    return encoded.dictionary, pa.ListArray.from_arrays(
        pretokens_by_word.offsets, encoded.indices
    )


def _dictionary_encode(strings: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode the strings and release the hash table memory that Arrow would retain."""
    encoded = strings.dictionary_encode()
    pa.default_memory_pool().release_unused()
    return encoded


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace starts; return the words and each text's first word index."""
    data, offsets = get_text_buffers(texts)
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    may_follow_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes > 127) & np.isin(data[space_offsets - 2], _MULTIBYTE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~may_follow_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)
