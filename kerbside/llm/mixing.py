"""Resample a corpus to match target domain weights using only built-in Spark functions.

Documents are soft-assigned to domains by posterior probability. At a given sampling rate, a
document contributes an expected ``rate * n_tokens * posterior`` tokens to a domain. Rates are per
document and stay on the executors: each optimisation step collects only a few sums per domain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literals
from kerbside.llm.columns import (
    stage_with_join_hint,
    pack_row_struct,
    deterministic_uniform,
)
from kerbside.llm.domains import DomainModel, predict_domain_posteriors
from kerbside.sources.scratch import staged

# Each iteration tries a plain gradient step, plus a Hessian-scaled step for each damping factor.
_DAMPING_FACTORS = (1e-1, 1e-2, 1e-3, 1e-4, 1e-6)


@dataclass(frozen=True)
class Recipe:
    """Target mixture and convergence criteria.

    ``weights`` are relative, and ``budget`` is the mixture size as a multiple of the corpus token
    count. Missing weights default to zero, and the weight of a domain with no tokens is
    redistributed to the others. Sampling rates are capped at ``max_rate``. Fitting stops when every
    domain is within ``tolerance`` (a fraction of the token budget) of its target or, if the targets
    are infeasible, when a step's relative loss reduction falls below ``min_gain``.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    min_gain: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.max_rate, *self.weights.values()) < 0:
            raise ValueError("weights, budget and max_rate must not be negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and convergence statistics.

    ``rates`` has the columns ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies``.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: int


def fit_mixture(docs: DataFrame, model: DomainModel, config: Recipe) -> Mixture:
    """Predict domain posteriors for every row and fit sampling rates; see ``fit_rates``."""
    return fit_rates(
        staged(predict_domain_posteriors(docs, model)), model.domains, config
    )


def fit_rates(posteriors: DataFrame, domains: Sequence[str], config: Recipe) -> Mixture:
    """Fit per-document sampling rates by projected gradient descent.

    The loss sums each domain's squared error from its target, divided by its available tokens. Each
    step moves the rates against the gradient and clips them to their bounds. Plain steps converge
    slowly when domains overlap, so scaled steps (Bertsekas, 1982) are evaluated in the same pass.

    Rates are initialised to the budget and stay there if no positively weighted domain has tokens.
    ``copies`` is the rate stochastically rounded using a hash of ``doc_id``. Duplicate rows are all
    counted and get the same rate and copies. A row with no tokens gets the same rate as others with
    its posterior but contributes nothing to the totals.
    """
    initial_rate = min(config.budget, config.max_rate)
    max_rate = config.max_rate
    baseline = posteriors.selectExpr(
        "n_tokens", "posterior", "0 AS trial", "1D AS rate"
    )
    ((available_tokens, hessian),) = _evaluate_trials(baseline, 1, len(domains), inf)
    targets = _compute_token_targets(domains, available_tokens, config)
    scale = np.where(available_tokens > 0, available_tokens, 1)
    totals, steps = initial_rate * available_tokens, []

    def loss(tokens: np.ndarray) -> float:
        return np.sum((tokens - targets) ** 2 / scale)

    while np.abs(totals - targets).max(initial=0) > config.tolerance * targets.sum():
        preconditioners = [
            np.diag(scale),
            *(hessian + np.diag(damping * scale) for damping in _DAMPING_FACTORS),
        ]
        trial_steps = [
            np.linalg.solve(matrix, totals - targets) for matrix in preconditioners
        ]
        trial_rates = (
            _with_sampling_rates(posteriors, initial_rate, steps, max_rate)
            .selectExpr(
                "*", f"posexplode({_matrix_literal(trial_steps)}) AS (trial, step)"
            )
            .withColumn("rate", expr(_rate_update_expr(max_rate)))
        )
        results = _evaluate_trials(
            trial_rates, len(trial_steps), len(domains), max_rate
        )
        best_trial = np.argmin([loss(tokens) for tokens, _ in results])
        if loss(results[best_trial][0]) >= (1 - config.min_gain) * loss(totals):
            break
        steps.append(trial_steps[best_trial])
        totals, hessian = results[best_trial]

    copies_expr = (
        f"CAST(floor(rate + {deterministic_uniform('doc_id', config.seed)}) AS INT)"
    )
    return Mixture(
        _with_sampling_rates(posteriors, initial_rate, steps, max_rate).withColumn(
            "copies", expr(copies_expr)
        ),
        dict(zip(domains, targets.tolist(), strict=True)),
        dict(zip(domains, totals.tolist(), strict=True)),
        len(steps),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row ``copies`` times. Rows with a null id pass through unchanged."""
    changed_docs = mixture.rates.filter("copies != 1").groupBy("doc_id")
    return (
        pack_row_struct(docs, "doc_id")
        .join(
            stage_with_join_hint(changed_docs.agg(expr("max(copies) AS copies"))),
            "doc_id",
            "left",
        )
        .selectExpr("row", "explode(array_repeat(true, coalesce(copies, 1)))")
        .select("row.*")
    )


def _compute_token_targets(
    domains: Sequence[str], available_tokens: np.ndarray, config: Recipe
) -> np.ndarray:
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains]) * (
        available_tokens > 0
    )
    if not weights.any():
        return config.budget * available_tokens
    return config.budget * available_tokens.sum() * weights / weights.sum()


def _rate_update_expr(max_rate: float) -> str:
    """Build the SQL that updates and clips ``rate`` for a ``step`` with one value per domain."""
    delta_expr = (
        "aggregate(zip_with(posterior, step, (p, x) -> p * x), 0D, (sum, x) -> sum + x)"
    )
    return f"least(greatest(rate - {delta_expr}, 0D), double('{max_rate}'))"


def _with_sampling_rates(
    posteriors: DataFrame, initial_rate: float, steps: list[np.ndarray], max_rate: float
) -> DataFrame:
    rate_expr = f"aggregate({_matrix_literal(steps)}, double({initial_rate}), (rate, step) -> {_rate_update_expr(max_rate)})"
    return posteriors.selectExpr(
        "doc_id", "n_tokens", "posterior", f"{rate_expr} AS rate"
    )


def _matrix_literal(rows: list[np.ndarray]) -> str:
    """Render a matrix as one SQL constant so Spark reuses its generated code across steps."""
    arrays = ", ".join(f"array({literals(row.tolist())})" for row in rows)
    return f"CAST(array({arrays}) AS ARRAY<ARRAY<DOUBLE>>)"


def _evaluate_trials(
    trial_rates: DataFrame, n_trials: int, n_domains: int, max_rate: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the expected tokens per domain and the Hessian for each ``trial``.

    Only rows whose rate is strictly within bounds contribute to the Hessian.
    """
    domain_pairs = np.triu_indices(n_domains)
    agg_exprs = [f"sum(rate * n_tokens * posterior[{i}])" for i in range(n_domains)]
    agg_exprs += [
        f"sum(free * posterior[{i}] * posterior[{j}])"
        for i, j in zip(*domain_pairs, strict=True)
    ]
    free_tokens_expr = f"if(rate > 0 AND rate < double('{max_rate}'), n_tokens, 0)"
    by_trial = trial_rates.withColumn("free", expr(free_tokens_expr)).groupBy("trial")
    totals = np.zeros((n_trials, n_domains))
    hessians = np.zeros((n_trials, n_domains, n_domains))
    for trial, *values in (
        by_trial.agg(*map(expr, agg_exprs)).collect() if agg_exprs else []
    ):
        totals[trial] = values[:n_domains]
        hessians[trial][domain_pairs] = hessians[trial].T[domain_pairs] = values[
            n_domains:
        ]
    return list(zip(totals, hessians, strict=True))
