"""A linear domain classifier that scores text using built-in Spark SQL functions.

A token is a run of letters, of digits or of other non-whitespace characters. A text's features
are its distinct tokens plus its bucketed type-token ratio.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from math import inf, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbside.functions.literals import literal, literals
from kerbside.sources.scratch import staged

L2_PENALTY = 0.1
TOLERANCE = 1e-4

_TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class DomainModel:
    """Per-domain intercepts (``baseline``) and feature coefficients (``weights``), in log-odds."""

    domains: tuple[str, ...]
    baseline: list[float]
    weights: dict[str, list[float]]


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    max_features: int = 256,
) -> DomainModel:
    """Fit a ``domain`` classifier on up to ``sample_rows`` labels, sampled by ``doc_id`` hash.

    Null domains are ignored, and texts are deduplicated within each domain. Spark selects up to
    ``max_features`` features most associated with the domain, and only the sample's values for
    those are collected to the driver to fit a logistic regression.
    """
    sample = (
        labels.filter("domain IS NOT NULL")
        .selectExpr("doc_id", "CAST(domain AS STRING) AS domain")
        .orderBy(expr("xxhash64(doc_id)"), "domain")
        .limit(sample_rows)
    )
    texts = (
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id").drop("doc_id")
    )
    examples = staged(_with_features(texts.distinct()).select("domain", "features"))
    domain_counts = dict(sorted(examples.groupBy("domain").count().collect()))
    if not domain_counts:
        return DomainModel((), [], {})

    domains = tuple(domain_counts)
    vocabulary = _select_features(examples, domain_counts, max_features)
    feature_index = {
        feature: column for column, feature in enumerate(vocabulary, start=1)
    }
    features_sql = rf"array_join(array_intersect(features, {_array_literal(vocabulary, 'STRING')}), '\n')"
    rows = sorted(examples.selectExpr("domain", features_sql).collect())
    inputs = np.zeros((len(rows), len(vocabulary) + 1))
    targets = np.zeros((len(rows), len(domains)))
    for row, (domain, row_features) in enumerate(rows):
        inputs[
            row,
            [
                0,
                *(
                    feature_index[feature]
                    for feature in row_features.split("\n")
                    if feature
                ),
            ],
        ] = 1
        targets[row, domains.index(domain)] = 1
    intercepts, *weights = _fit_logistic_regression(inputs, targets).tolist()
    return DomainModel(domains, intercepts, dict(zip(vocabulary, weights, strict=True)))


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``posterior`` (one probability per domain) for each row.

    Null or empty text has no tokens. No shuffle is required.
    """
    logits_sql = _array_literal(model.baseline, "DOUBLE")
    if model.weights:
        vocabulary_sql = _array_literal(model.weights, "STRING")
        weights_sql = ", ".join(
            _array_literal(weights, "DOUBLE") for weights in model.weights.values()
        )
        weight_lookup_sql = (
            f"map_from_arrays({vocabulary_sql}, array({weights_sql}))[feature]"
        )
        logits_sql = f"""aggregate(array_intersect(features, {vocabulary_sql}), {logits_sql},
            (odds, feature) -> zip_with(odds, {weight_lookup_sql}, (sum, weight) -> sum + weight))"""
    return (
        _with_features(docs.select("doc_id", "text"))
        .selectExpr("doc_id", "n_tokens", f"{logits_sql} AS odds")
        .withColumn("mass", expr("transform(odds, x -> exp(x - array_max(odds)))"))
        .selectExpr(
            "doc_id",
            "n_tokens",
            "transform(mass, x -> x / aggregate(mass, 0D, (sum, y) -> sum + y)) AS posterior",
        )
    )


def _with_features(texts: DataFrame) -> DataFrame:
    tokens_sql = f"regexp_extract_all(coalesce(text, ''), {literal(_TOKEN)}, 0)"
    # Tokens never contain spaces, so this feature cannot collide with one.
    diversity_sql = "concat('variety ', 10 * size(kinds) div greatest(n_tokens, 1))"
    return (
        texts.withColumn("tokens", expr(tokens_sql))
        .selectExpr(
            "*", "bigint(size(tokens)) AS n_tokens", "array_distinct(tokens) AS kinds"
        )
        .withColumn("features", expr(f"concat(kinds, array({diversity_sql}))"))
    )


def _select_features(
    examples: DataFrame, domain_counts: Mapping[str, int], max_features: int
) -> list[str]:
    """Return the top features by G statistic, among those above the significance threshold."""

    def build_g_term(observed: str, expected: str) -> str:
        return f"if({observed} = 0, 0D, ({observed}) * ln(({observed}) / ({expected})))"

    total = sum(domain_counts.values())
    doc_counts_sql = ", ".join(
        f"count_if(domain = {literal(domain)})" for domain in domain_counts
    )
    g_score_sql = " + ".join(
        f"{build_g_term(f'holders[{index}]', f'{count} * share')}"
        f" + {build_g_term(f'{count} - holders[{index}]', f'{count} * (1 - share)')}"
        for index, count in enumerate(domain_counts.values())
    )
    top_features = (
        examples.selectExpr("domain", "explode(features) AS feature")
        .groupBy("feature")
        .agg(
            expr(f"array({doc_counts_sql}) AS holders"),
            expr(f"count(*) / {total} AS share"),
        )
        .withColumn("evidence", expr(g_score_sql))
        .filter(f"evidence > {literal(1.5 * log(total))}")
        .orderBy(expr("-evidence"), "feature")
        .limit(max_features)
    )
    return [row.feature for row in top_features.collect()]


def _fit_logistic_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit with Newton steps; a fixed Hessian bound (Böhning, 1992) prevents overshooting."""
    inverse_hessian = np.linalg.inv(
        inputs.T @ inputs / 2 + L2_PENALTY * np.eye(inputs.shape[1])
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    prev_loss = inf
    while True:
        log_probs = inputs @ weights
        log_probs -= np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        loss = L2_PENALTY * np.sum(weights**2) / 2 - np.sum(targets * log_probs)
        if loss >= (1 - TOLERANCE) * prev_loss:
            return weights
        weights += inverse_hessian @ (
            inputs.T @ (targets - np.exp(log_probs)) - L2_PENALTY * weights
        )
        prev_loss = loss


def _array_literal(values: Iterable[str | float], element_type: str) -> str:
    return f"CAST(array({literals(values)}) AS ARRAY<{element_type}>)"
