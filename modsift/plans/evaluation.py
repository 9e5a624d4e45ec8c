"""Live classifier evaluation: scores paired with moderator-confirmed labels, and metrics per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import feedback as fb
from modsift.operators import metrics as M
from modsift.plans.context import Inputs

GROUP = ["model_version"]


def scores_with_labels(scores: DataFrame, events: DataFrame) -> DataFrame:
    """(model_version, message_id, y_true, p): latest non-null score per version and message, with the
    label of the message's newest exported feedback record."""
    p = (
        scores.where(F.col("probability").isNotNull())
        .groupBy("model_version", "message_id")
        .agg(F.max_by("probability", F.struct("scored_at", "probability")).alias("p"))
    )
    exported = fb.fold_records(events).where(fb.exportable())
    labels = exported.groupBy("message_id").agg(F.max_by("label", "id").alias("y_true"))
    return p.join(labels, "message_id").select("model_version", "message_id", F.col("y_true").cast("int"), "p")


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir).tables
    return scores_with_labels(t.classifier_scores, t.feedback_events)


def evaluation_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live classifier score paired with the moderator-confirmed label of its message."""
    return _scored(spark, base_dir)


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """True/false positives/negatives of each model version at a probability threshold."""
    return M.confusion(_scored(spark, base_dir), GROUP, threshold)


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model version evaluated at the standard thresholds."""
    return M.threshold_sweep(_scored(spark, base_dir), GROUP)


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-interpolated average precision of each model version's scores."""
    return M.average_precision(_scored(spark, base_dir), GROUP)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of each model version's scores, ties counting one half."""
    return M.roc_auc(_scored(spark, base_dir), GROUP)


def recommend_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommended auto-delete threshold per model version, with fixed review and log thresholds."""
    return M.recommend_thresholds(M.threshold_sweep(_scored(spark, base_dir), GROUP), GROUP)


def select_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best model version by its recommended sweep row (ties to the smallest version name)."""
    best = M.best_sweep_rows(M.threshold_sweep(_scored(spark, base_dir), GROUP), GROUP)
    key = F.struct(F.col("false_positive_rate"), -F.col("precision"), -F.col("recall"), -F.col("f1"),
                   F.col("model_version"))
    row = F.struct("model_version", "threshold", "false_positive_rate", "precision", "recall", "f1")
    return best.agg(F.min_by(row, key).alias("b")).select("b.*")
