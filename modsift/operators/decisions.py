"""Action decision from rule score, classifier probability and report count.

One chained CASE, first match wins, all comparisons inclusive.  Threshold
arguments are Columns so each row can carry its own guild's thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed probability thresholds and the fixed medium rule score.
AUTO_DELETE_PROBABILITY = 0.90
LOG_ONLY_PROBABILITY = 0.55
MEDIUM_RULE_SCORE = 3
# Defaults used when a guild configures nothing.
DEFAULT_MOD_REVIEW_PROBABILITY = 0.75
DEFAULT_CRITICAL_RULE_SCORE = 16
DEFAULT_HIGH_RULE_SCORE = 8


def _row(action: str, reason: str, band: str) -> Column:
    return F.struct(F.lit(action).alias("action"), F.lit(reason).alias("reason"), F.lit(band).alias("band"))


def decide(
    score: Column,
    probability: Column,
    reports: Column,
    critical: Column,
    high: Column,
    mod_review: Column,
    auto_delete_critical: Column,
    auto_delete_high: Column,
    auto_delete_probability: Column | None = None,
    log_only_probability: Column | None = None,
    medium: Column | None = None,
) -> Column:
    """struct<action, reason, band> for one message."""
    s = F.coalesce(score, F.lit(0))
    p = probability
    r = F.coalesce(reports, F.lit(0))
    adp = auto_delete_probability if auto_delete_probability is not None else F.lit(AUTO_DELETE_PROBABILITY)
    lop = log_only_probability if log_only_probability is not None else F.lit(LOG_ONLY_PROBABILITY)
    med = medium if medium is not None else F.lit(MEDIUM_RULE_SCORE)
    return (
        F.when((s >= critical) & auto_delete_critical, _row("delete", "critical_rule_score_auto_delete", "critical"))
        .when(s >= critical, _row("review", "critical_rule_score_review", "critical"))
        .when((s >= high) & auto_delete_high, _row("delete", "high_rule_score_auto_delete", "high"))
        .when(s >= high, _row("review", "high_rule_score_review", "high"))
        .when(p >= adp, _row("delete", "classifier_auto_delete_threshold", "high"))
        .when(p >= mod_review, _row("review", "classifier_mod_review_threshold", "medium"))
        .when(p >= lop, _row("log", "classifier_log_only_threshold", "low"))
        .when(s >= med, _row("review", "medium_rule_score_review", "medium"))
        .when(r > 0, _row("review", "user_report_review_priority", "low"))
        .otherwise(_row("allow", "low_rule_score", "low"))
    )
