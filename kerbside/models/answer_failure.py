"""Predict the probability that an answer failed, to prioritise manual review.

Uses logistic regression on the answer's words, language, backend and latency.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.functions.literals import literal
from kerbside.operators.chat.quality import IS_SUCCESS, compute_answer_latencies

NUM_FEATURES = 1 << 14
L2_PENALTY = 0.002
# Training runs until the relative change in loss falls below this value, with no iteration limit.
TOLERANCE = 1e-5
_NO_ITERATION_LIMIT = 2**31 - 1


def build_examples(messages_df: DataFrame) -> DataFrame:
    """Return each answer's feature ``terms`` and ``failed`` label (null without a review verdict)."""
    words_expr = r"array_distinct(regexp_extract_all(lower(coalesce(message_text, '')), '\\p{L}+', 0))"
    return compute_answer_latencies(
        messages_df, "backend", "lang", "review", f"{words_expr} AS words"
    ).selectExpr(
        "message_id",
        "sent_at",
        f"NOT {IS_SUCCESS} AS failed",
        """concat(words, array(
            concat_ws('=', '#backend', backend),
            concat_ws('=', '#lang', lang),
            concat_ws('=', '#length', floor(log2(size(words) + 1))),
            concat_ws('=', '#latency', floor(log2(latency_ms + 1))))) AS terms""",
    )


def train_and_score(
    examples_df: DataFrame, train_before: datetime, model_path: str
) -> tuple[DataFrame, int]:
    """Train on labelled answers before ``train_before`` and score all other answers.

    Returns the scored rows and the number of training iterations. If the training set lacks either
    class, every answer gets the same score.
    """
    is_training = f"failed IS NOT NULL AND sent_at < {literal(train_before)}"
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(examples_df)
    train_df = features_df.filter(is_training)
    holdout_df = features_df.filter(f"NOT ({is_training})")

    train_count, failure_count = train_df.selectExpr(
        "count(*)", "count_if(failed)"
    ).first()
    if failure_count in (0, train_count):
        return (
            holdout_df.withColumn(
                "failure_score", lit((failure_count + 1) / (train_count + 2))
            ),
            0,
        )
    model = LogisticRegression(
        maxIter=_NO_ITERATION_LIMIT,
        tol=TOLERANCE,
        regParam=L2_PENALTY,
        standardization=False,
    ).fit(train_df.selectExpr("features", "CAST(failed AS DOUBLE) AS label"))
    # A fitted model references its training data and session; reloading keeps only the weights.
    model.save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(holdout_df)
    failure_probability = vector_to_array("probability")[1]
    return (
        scored_df.withColumn("failure_score", failure_probability),
        model.summary.totalIterations,
    )


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of labelled answers (ties count half), or None if a class is missing."""
    labelled_df = scored_df.filter("failed IS NOT NULL").selectExpr(
        "CAST(failed AS DOUBLE) AS label", "failure_score AS rawPrediction"
    )
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(numBins=0).evaluate(labelled_df)
