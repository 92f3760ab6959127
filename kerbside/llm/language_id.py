"""Compression-based language identification using one context tree per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from kerbside.llm.batches import limit_arrow_batch_size
from kerbside.llm.columns import TEXT_BYTES, pack_row_struct, deterministic_uniform
from kerbside.llm.context_trees import MAX_ORDER, ContextTree, iter_ngram_windows
from kerbside.sources.scratch import staged_with

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"


@dataclass(frozen=True)
class LanguageModel:
    """An immutable context tree for each language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                ngram_bits = tree.code_lengths(unique_ngrams)[indices]
                bits[nonempty_rows, column] += np.add.reduceat(
                    ngram_bits, offsets[nonempty_rows]
                )
        return bits


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = 3,
    sample_texts: int = 1000,
    sample_bytes: int = 4 << 20,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The sample is bounded: for each language, distinct full texts are taken in hash order until
    ``sample_texts`` or ``sample_bytes`` is reached. A tree has at most one leaf per sampled byte,
    so the model does not grow with the corpus.

    Raises:
        ValueError: If there are more than MAX_LANGUAGES labels, which cannot all be languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for window, _ in iter_ngram_windows(texts, order):
                    ngrams, counts = np.unique(window, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    ngram_counts = (
        _sample_per_language(
            limit_arrow_batch_size(labelled_docs), sample_texts, sample_bytes
        )
        .mapInArrow(count_ngrams, "lang STRING, gram BIGINT, count BIGINT")
        .groupBy("lang", "gram")
        .agg(expr("sum(count) AS count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_ngrams = ngram_counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _sample_per_language(
    labelled_docs: DataFrame, sample_texts: int, sample_bytes: int
) -> DataFrame:
    """Sample each language, counting texts first so little more than the sample is shuffled."""
    texts = labelled_docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "CAST(lang AS STRING) AS lang",
        f"{TEXT_BYTES} AS text",
        f"{deterministic_uniform('text', 0)} AS draw",
    )
    text_counts = texts.groupBy("lang").agg(
        expr("approx_count_distinct(draw) AS texts")
    )
    staged_counts, num_languages = staged_with(text_counts, "count(*)")
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has {num_languages} different values")
    window_sql = "OVER (PARTITION BY lang ORDER BY draw)"
    return (
        texts.join(broadcast(staged_counts), "lang")
        .filter(f"draw * texts < {1.2 * sample_texts + 20}")
        .distinct()
        .withColumn("place", expr(f"row_number() {window_sql}"))
        .withColumn(
            "bytes_before", expr(f"sum(length(text)) {window_sql} - length(text)")
        )
        .filter(f"place <= {sample_texts} AND bytes_before < {sample_bytes}")
        .select("lang", "text")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the shortest code length for ``text``, and ``score``.

    Ties are broken by language name. The score, from 0 to 1, compares the predicted language with
    the other languages and an uncompressed baseline, so mixed-language texts and unknown scripts
    score low. The result is 'und' with score 0 if the text is null or has no letters, or if the
    model has no languages. Each row is scored independently, including duplicates, and no shuffle
    is required.
    """
    scored = pack_row_struct(limit_arrow_batch_size(docs), "text").select(
        "row", _predict_language(model).alias("found")
    )
    row = scored["row"]
    for name in ("lang_pred", "score"):
        row = row.withField(name, scored["found"][name])
    return scored.select(row.alias("row")).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows identified as one of the model's languages with a score of at least ``min_score``.

    A model with no languages cannot rule out any text, so all rows containing a letter are kept.
    """
    if not model.trees:
        return docs.filter(_HAS_LETTER)
    prediction = _predict_language(model)
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return limit_arrow_batch_size(docs).filter(is_identified)


def _predict_language(model: LanguageModel) -> Column:
    if not model.trees:
        return expr(f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D)")

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts)
        byte_lengths = pc.binary_length(texts).to_numpy().astype(float)
        # Random variation in code length grows with the square root of the text length.
        logits = (
            -np.column_stack([bits, 8 * byte_lengths])
            / np.sqrt(np.maximum(byte_lengths, 1))[:, None]
        )
        scores = np.exp2(
            logits[:, :-1].max(axis=1) - np.logaddexp2.reduce(logits, axis=1)
        )
        best_langs = pa.array(list(model.trees)).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letter, best_langs, UNDETERMINED),
                pc.if_else(has_letter, scores, 0.0),
            ],
            ["lang_pred", "score"],
        )

    return predict(expr(TEXT_BYTES), expr(_HAS_LETTER))
