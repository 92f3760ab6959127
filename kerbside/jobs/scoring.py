"""Train the models, store their scores and evaluate them on held-out data."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from kerbside.models import answer_failure, eta_correction
from kerbside.operators.history.passages import detect_passages
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.scratch import staged

log = logging.getLogger(__name__)


def correct_etas(
    lake: Lakehouse, facts: DataFrame, train_before: datetime
) -> dict[str, float | None]:
    """Predict actual wait times for held-out passages and compare model MAE with raw ETA MAE."""
    examples = staged(eta_correction.examples(detect_passages(facts)))
    lake.replace(
        tables.ETA_PREDICTIONS, eta_correction.train_and_predict(examples, train_before)
    )
    report = eta_correction.compute_mae(lake.read(tables.ETA_PREDICTIONS))
    log.info("estimate correction: %s", report)
    return report


def score_answers(
    lake: Lakehouse, messages: DataFrame, train_before: datetime
) -> dict[str, float | None]:
    """Score held-out answers and compute ROC AUC on the labelled ones."""
    examples = staged(answer_failure.build_examples(messages))
    model_dir = f"{lake.root}/_models/answer_failure-{uuid4().hex}"
    scores, iterations = answer_failure.train_and_score(
        examples, train_before, model_dir
    )
    lake.replace(tables.FAILURE_SCORES, scores)
    auc = answer_failure.area_under_roc(lake.read(tables.FAILURE_SCORES))
    report = {"area_under_roc": auc, "iterations": iterations}
    log.info("answer failure model: %s", report)
    return report
