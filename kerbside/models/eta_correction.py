"""Correct the operator's ETAs using their historical errors.

The actual wait is modelled as the ETA times three correction factors: network-wide, per local hour
on working or non-working days, and per line. Each is the median residual ratio after applying the
previous factors, shrunk toward 1 for small samples.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literal
from kerbside.functions.times import local_hour, seconds_between
from kerbside.operators.common.keyed import join_lookup

MIN_ESTIMATE_S = 120
MAX_ESTIMATE_S = 1_800
# Prior strength: a factor estimated from this many examples is shrunk halfway toward 1.
PRIOR_EXAMPLES = 3

_FACTOR_KEYS = (["network"], ["working_day", "hour"], ["line_id"])


def examples(passages_df: DataFrame) -> DataFrame:
    """Return features at first observation and the actual wait for passages with an in-range ETA."""
    return passages_df.filter(
        f"first_eta_seconds BETWEEN {MIN_ESTIMATE_S} AND {MAX_ESTIMATE_S}"
    ).selectExpr(
        "stop_id",
        "line_id",
        "bus_id",
        "first_seen_at",
        "first_eta_seconds",
        f"{seconds_between('first_seen_at', 'passed_at')} AS actual_seconds",
        "true AS network",
        "coalesce(on_working_day, true) AS working_day",
        f"{local_hour('first_seen_at')} AS hour",
    )


def train_and_predict(examples_df: DataFrame, train_before: datetime) -> DataFrame:
    """Train on examples before ``train_before`` and return the rest with ``predicted_seconds``."""
    is_training = f"first_seen_at < {literal(train_before)}"
    median_ratio = "percentile_approx(actual_seconds / predicted_seconds, 0.5)"
    shrinkage_weight = f"count(*) / (count(*) + {PRIOR_EXAMPLES})"
    predictions_df = examples_df.selectExpr(
        "*", "CAST(first_eta_seconds AS DOUBLE) AS predicted_seconds"
    )
    for group_keys in _FACTOR_KEYS:
        factors_df = (
            predictions_df.filter(is_training)
            .groupBy(*group_keys)
            .agg(expr(f"1 + ({median_ratio} - 1) * {shrinkage_weight} AS factor"))
        )
        predictions_df = join_lookup(predictions_df, factors_df, group_keys).selectExpr(
            "* EXCEPT (predicted_seconds, factor)",
            "predicted_seconds * coalesce(factor, 1) AS predicted_seconds",
        )
    return predictions_df.filter(f"NOT {is_training}")


def compute_mae(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in seconds for the model and the operator's raw ETA."""
    metrics_df = predictions_df.selectExpr(
        "count(*) AS held_out",
        "avg(abs(actual_seconds - predicted_seconds)) AS model_error_s",
        "avg(abs(actual_seconds - first_eta_seconds)) AS raw_error_s",
    )
    return metrics_df.first().asDict()
