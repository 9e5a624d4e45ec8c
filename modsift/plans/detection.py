"""Detection jobs: thresholds, decisions, tiered detection and what follows from it.

Query functions take ``(spark, base_dir)`` and return DataFrames; ``run_*``
functions also write their outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.text import humanize_label, is_blank, strip_ws, truncate_with_ellipsis
from modsift.operators import detection as det
from modsift.operators.config import thresholds_columns
from modsift.operators.decisions import decide
from modsift.operators.reports import report_counts_by_guild, report_decisions
from modsift.operators.approx_similarity import template_tier
from modsift.plans.context import MESSAGE_COLUMNS, Inputs



def _not_allowed() -> Column:
    return F.col("action") != "allow"


def _thresholds(ctx: Inputs) -> DataFrame:
    cfg = ctx.stored_config
    default = ctx.spark.range(1).select(
        F.lit(None).cast("bigint").alias("guild_id"),
        *[ctx.defaults.literal(n).alias(n) for n in
          ("mod_review_threshold", "auto_delete_critical", "auto_delete_high",
           "critical_rule_score_threshold", "high_rule_score_threshold")],
    )
    rows = cfg.select("guild_id", "mod_review_threshold", "auto_delete_critical", "auto_delete_high",
                      "critical_rule_score_threshold", "high_rule_score_threshold").unionByName(default)
    return rows.select("guild_id", *[c.alias(n) for n, c in thresholds_columns().items()])


def decision_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective decision thresholds per configured guild, plus the default row (guild_id null)."""
    return _thresholds(Inputs(spark, base_dir))


def detections(
    ctx: Inputs,
    templates: bool = False,
    classifier: bool = False,
    reports: bool = False,
    model_version: str | None = None,
    outcomes: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Full detection frame (trace columns plus message and configuration columns).

    With ``outcomes`` it has what became of each message's deletion, for ``taken``.
    With ``among``, only the messages whose message_id it has are detected.
    """
    tier = template_tier(ctx.tables.scam_templates) if templates else {}

    probs = det.latest_probability(ctx.tables.classifier_scores, model_version) if classifier else None
    counts = report_counts_by_guild(ctx.tables.report_stream) if reports else None
    messages = ctx.messages(among=among)
    if outcomes:
        messages = messages.join(latest_delete_outcome(ctx.tables.delete_attempts), "message_id", "left")
    return det.detect(
        messages, ctx.members(), ctx.stored_config, ctx.defaults, ctx.lexicon,
        ctx.service_author_id, probabilities=probs, report_counts=counts, **tier,
    )


def detect_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch detection with rules only (no template matcher, no classifier)."""
    return detections(Inputs(spark, base_dir)).select(*det.DETECTION_COLUMNS)


def detect_with_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection where uncertain scored messages meet the known scam templates."""
    return detections(Inputs(spark, base_dir), templates=True).select(*det.DETECTION_COLUMNS)


def detect_with_classifier(spark: SparkSession, base_dir: str, model_version: str | None = None) -> DataFrame:
    """Detection where medium-level messages below the high gate use the classifier's probability."""
    return detections(Inputs(spark, base_dir), classifier=True, model_version=model_version).select(
        *det.DETECTION_COLUMNS)


def detect_all_tiers(spark: SparkSession, base_dir: str, model_version: str | None = None) -> DataFrame:
    """Detection with every tier: template similarity first, then the classifier on the boosted score,
    and accepted member reports in the decision."""
    d = detections(Inputs(spark, base_dir), templates=True, classifier=True, reports=True,
                   model_version=model_version)
    return d.select(*det.DETECTION_COLUMNS, "report_count")


def detect_with_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection whose decisions also weigh the number of accepted member reports."""
    return detections(Inputs(spark, base_dir), reports=True).select(*det.DETECTION_COLUMNS, "report_count")


def decide_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action, reason and band from the rule score, any classifier probability and report count."""
    ctx = Inputs(spark, base_dir)
    d = detections(ctx, reports=True)
    probs = det.latest_probability(ctx.tables.classifier_scores)
    d = d.join(probs, "message_id", "left")
    rule_scored = F.col("eligible") & (F.size("signals") > 0)
    decision = decide(
        F.when(rule_scored, F.col("rule_score_value")), F.col("probability"), F.col("report_count"),
        critical=F.coalesce(F.col("cfg_critical_rule_score_threshold"), F.lit(16)),
        high=F.coalesce(F.col("cfg_high_rule_score_threshold"), F.lit(8)),
        mod_review=F.col("cfg_mod_review_threshold"),
        auto_delete_critical=F.col("cfg_auto_delete_critical"),
        auto_delete_high=F.col("cfg_auto_delete_high"),
    )
    return d.select("message_id", decision.alias("d")).select(
        "message_id", F.col("d.action").alias("action"), F.col("d.reason").alias("reason"),
        F.col("d.band").alias("band"))


# Delete outcomes: which count as deleted, and tie order (failures first) at equal times.
DELETED_OUTCOMES = ["deleted", "not_found"]
OUTCOME_TIE_RANK = {"failed": 3, "forbidden": 2, "not_found": 1, "deleted": 0}


def latest_delete_outcome(attempts: DataFrame) -> DataFrame:
    rank = F.coalesce(*[F.when(F.col("outcome") == k, F.lit(v)) for k, v in OUTCOME_TIE_RANK.items()], F.lit(-1))
    return attempts.groupBy("message_id").agg(
        F.max_by("outcome", F.struct("attempted_at", rank)).alias("latest_outcome")
    )


def taken() -> Column:
    """The action actually carried out for a detection with its latest delete outcome; 'allow' for allowed messages."""
    return (
        F.when(F.col("action") != "delete", F.col("action"))
        .when(~F.col("cfg_delete_enabled"), "delete_skipped")
        .when(F.col("latest_outcome").isNull() | F.col("latest_outcome").isin(DELETED_OUTCOMES), "deleted")
        .otherwise("delete_failed")
    )


def with_action_taken(d: DataFrame, attempts: DataFrame) -> DataFrame:
    """Non-allowed detections with the action actually carried out."""
    return d.where(_not_allowed()).join(latest_delete_outcome(attempts), "message_id", "left").withColumn("action_taken", taken())


def action_taken(spark: SparkSession, base_dir: str) -> DataFrame:
    """The action actually carried out for each non-allowed detection."""
    ctx = Inputs(spark, base_dir)
    return with_action_taken(detections(ctx), ctx.tables.delete_attempts).select("message_id", "action", "action_taken")


CANDIDATE_BANDS = ["critical", "high", "medium"]


def is_candidate() -> Column:
    return _not_allowed() & F.col("band").isin(CANDIDATE_BANDS) & F.col("guild_id").isNotNull() & ~is_blank(F.col("content"))


def candidates_from(acted: DataFrame, *more: str) -> DataFrame:
    """Review candidates among detections that aren't allowed, with ``more`` of their columns."""
    return acted.where(is_candidate()).select(
        "message_id", "guild_id", "channel_id", F.lit("pending_candidate").alias("kind"),
        F.col("content").alias("text"), "reason", "action_taken", *more,
    )


def pending_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review candidates (feedback events) for detections banded critical, high or medium."""
    ctx = Inputs(spark, base_dir)
    return candidates_from(with_action_taken(detections(ctx), ctx.tables.delete_attempts))


# Alert wording by action taken, then by decided action.
VERB_BY_TAKEN = {
    "reported": "has received a user report",
    "deleted": "has blocked a message",
    "delete_failed": "attempted to block a message",
    "delete_skipped": "flagged a message (delete skipped)",
}
VERB_BY_ACTION = {"review": "has flagged a message for review", "log": "has logged a message"}
VERB_DEFAULT = "has flagged a message"
KEY_SIGNAL_LIMIT = 4
ALERT_PREVIEW_LIMIT = 1800
EMPTY_PREVIEW = "[empty message]"


def action_verb(action: Column, taken: Column) -> Column:
    v = None
    for k, text in VERB_BY_TAKEN.items():
        v = F.when(taken == k, text) if v is None else v.when(taken == k, text)
    for k, text in VERB_BY_ACTION.items():
        v = v.when(action == k, text)
    return v.otherwise(VERB_DEFAULT)


def key_signals(reasons: Column, limit: int = KEY_SIGNAL_LIMIT) -> Column:
    shown = F.transform(F.slice(reasons, 1, limit), humanize_label)
    more = F.when(F.size(reasons) > limit, F.array(F.format_string("+%d more", F.size(reasons) - limit)))
    joined = F.array_join(F.concat(shown, F.coalesce(more, F.array().cast("array<string>"))), ", ")
    return F.when(reasons.isNull() | (F.size(reasons) == 0), F.lit("none")).otherwise(joined)


def is_alert() -> Column:
    notify = F.col("action").isin("delete", "review") | ((F.col("action") == "log") & F.col("cfg_notify_log_actions"))
    return notify & F.col("cfg_mod_review_channel_id").isNotNull()


def alerts_from(acted: DataFrame) -> DataFrame:
    a = acted.where(is_alert())
    trimmed = strip_ws(F.coalesce(F.col("content"), F.lit("")))
    preview = truncate_with_ellipsis(F.when(trimmed == "", F.lit(EMPTY_PREVIEW)).otherwise(trimmed), ALERT_PREVIEW_LIMIT)
    header = F.format_string("**Scam Bot** %s in <#%s>", action_verb(F.col("action"), F.col("action_taken")),
                             F.col("channel_id").cast("string"))
    return a.select(
        "message_id", F.col("cfg_mod_review_channel_id").alias("alert_channel_id"), "action_taken",
        header.alias("header"), key_signals(F.col("score_reasons")).alias("key_signals"), preview.alias("preview"),
    )


def alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderator alert rows for notifiable decisions, routed to each guild's review channel."""
    ctx = Inputs(spark, base_dir)
    return alerts_from(with_action_taken(detections(ctx), ctx.tables.delete_attempts))


def report_alerts_from(ctx: Inputs, accepted: DataFrame) -> DataFrame:
    """One review alert per accepted report whose guild has a review channel.

    Each reported message is detected once, as if it had a single report.
    """
    reported = accepted.select("message_id", "guild_id").distinct().withColumn("reports", F.lit(1))
    messages = ctx.messages().join(reported.select("message_id"), "message_id", "left_semi")
    found = det.detect(messages, ctx.members(), ctx.stored_config, ctx.defaults, ctx.lexicon, ctx.service_author_id,
                       report_counts=reported)
    shown = found.withColumn("action", F.lit("review")).withColumn("action_taken", F.lit("reported"))
    alerts = alerts_from(shown).join(found.select("message_id", humanize_label(F.col("reason")).alias("rule")), "message_id")
    return accepted.select("report_id", "message_id").join(alerts, "message_id").select(
        "report_id", "message_id", "alert_channel_id", F.lit("review").alias("action"), "action_taken", "header", "rule",
        "key_signals", "preview")


def report_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderator alerts for accepted member reports, always as review."""
    ctx = Inputs(spark, base_dir)
    d = report_decisions(ctx.tables.report_stream, ctx.reported_messages())
    return report_alerts_from(ctx, d.where("accepted"))


# Display labels of actions taken; others are humanised.
ACTION_TAKEN_LABELS = {
    "deleted": "Blocked",
    "delete_skipped": "Delete skipped",
    "delete_failed": "Delete failed",
    "review": "Flagged for review",
    "log": "Logged",
    "allow": "Allowed",
    "reported": "Reported by user",
}
ALERT_BODY_LIMIT = 4000
METADATA_SEPARATOR = " · "
# Line boundaries as Python's str.splitlines() sees them.
LINE_BREAKS = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def action_taken_label(taken: Column) -> Column:
    label = None
    for k, text in ACTION_TAKEN_LABELS.items():
        label = F.when(taken == k, text) if label is None else label.when(taken == k, text)
    return label.otherwise(humanize_label(taken))


def alert_color(action: Column, taken: Column) -> Column:
    """Colour class of an alert: red when deleted, dark red for other deletes, then by action."""
    return (
        F.when(taken == "deleted", "red")
        .when(action == "delete", "dark_red")
        .when(action == "review", "orange")
        .when(action == "log", "blurple")
        .otherwise("light_grey")
    )


def _author_name() -> Column:
    def named(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return F.coalesce(named("author_display_name"), named("author_global_name"), named("author_username"),
                      F.col("author_id").cast("string"))


def payloads_from(acted: DataFrame) -> DataFrame:
    notify = F.col("action").isin("delete", "review") | ((F.col("action") == "log") & F.col("cfg_notify_log_actions"))
    a = acted.where(notify & F.col("cfg_mod_review_channel_id").isNotNull())
    trimmed = strip_ws(F.coalesce(F.col("content"), F.lit("")))
    preview = truncate_with_ellipsis(F.when(trimmed == "", F.lit(EMPTY_PREVIEW)).otherwise(trimmed),
                                     ALERT_PREVIEW_LIMIT)
    quoted = F.array_join(F.transform(F.split(preview, LINE_BREAKS),
                                      lambda line: F.when(line == "", F.lit(">")).otherwise(F.concat(F.lit("> "), line))),
                          "\n")
    signals = F.when(F.size(F.coalesce(F.col("score_reasons"), F.array().cast("array<string>"))) > 0,
                     F.concat(F.lit("**Signals:** "), key_signals(F.col("score_reasons"))))
    meta = F.concat_ws(METADATA_SEPARATOR, signals,
                       F.concat(F.lit("**Rule:** "), humanize_label(F.col("reason"))),
                       F.concat(F.lit("**Action:** "), action_taken_label(F.col("action_taken"))))
    body = F.concat(F.lit("**"), _author_name(), F.lit("**\n"), quoted, F.lit("\n\n"), meta)
    return a.select("message_id", alert_color(F.col("action"), F.col("action_taken")).alias("color"),
                    truncate_with_ellipsis(body, ALERT_BODY_LIMIT).alias("body"))


def alert_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour class and body text (author, quoted message, signals, rule, action) of every alert."""
    ctx = Inputs(spark, base_dir)
    messages = ctx.messages([*MESSAGE_COLUMNS, "author_username", "author_global_name", "author_display_name"])
    d = det.detect(messages, ctx.members(), ctx.stored_config, ctx.defaults, ctx.lexicon, ctx.service_author_id)
    return payloads_from(with_action_taken(d, ctx.tables.delete_attempts))


SUMMARY_PREVIEW_LIMIT = 300


def _opt(c: Column) -> Column:
    return F.coalesce(c, F.lit("none"))


def _opt_float(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("none")).otherwise(F.format_string("%.3f", c))


def _py_bool(c: Column) -> Column:
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))


def summary_text() -> Column:
    """The fixed 16-line moderation summary of one detection."""
    preview = truncate_with_ellipsis(
        strip_ws(F.replace(F.coalesce(F.col("content"), F.lit("")), F.lit("`"), F.lit("'"))), SUMMARY_PREVIEW_LIMIT)
    reasons = F.array_join(F.col("screen_reasons"), ", ")
    lines = [
        F.lit("**Scam detection event**"),
        F.concat(F.lit("Action: "), F.col("action")),
        F.concat(F.lit("Reason: "), F.col("reason")),
        F.concat(F.lit("Author: "), F.col("author_id").cast("string")),
        F.concat(F.lit("Channel: "), _opt(F.col("channel_id").cast("string"))),
        F.concat(F.lit("Final score: "), F.coalesce(F.col("score"), F.lit(0)).cast("string")),
        F.concat(F.lit("Rule level: "), _opt(F.col("level"))),
        F.concat(F.lit("Screening reasons: "), F.when(reasons == "", F.lit("none")).otherwise(reasons)),
        F.concat(F.lit("Embedding called: "), _py_bool(F.col("embedding_called"))),
        F.concat(F.lit("Embedding similarity: "), _opt_float(F.col("embedding_similarity"))),
        F.concat(F.lit("Embedding match category: "), _opt(F.col("embedding_category"))),
        F.concat(F.lit("Embedding skip reason: "), _opt(F.col("embedding_skip_reason"))),
        F.concat(F.lit("Classifier called: "), _py_bool(F.col("classifier_called"))),
        F.concat(F.lit("Classifier skip reason: "), _opt(F.col("classifier_skip_reason"))),
        F.concat(F.lit("Classifier probability: "), _opt_float(F.col("classifier_probability"))),
        F.concat(F.lit("Message: `"), preview, F.lit("`")),
    ]
    return F.concat_ws("\n", *lines)


def detection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderation summary text of every non-allowed detection."""
    d = detections(Inputs(spark, base_dir)).where(_not_allowed())
    return d.select("message_id", summary_text().alias("summary"))


def signal_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each rule reason fires per guild, as messages and share of the guild's triggered messages."""
    ctx = Inputs(spark, base_dir)
    s = det.screened(ctx.messages(), ctx.members(), ctx.lexicon, ctx.service_author_id)
    s = s.where(F.col("eligible") & (F.size("signals") > 0)).select("message_id", "guild_id", "rule_reasons")
    per_guild = s.groupBy("guild_id").agg(F.count(F.lit(1)).alias("triggered"))
    hits = s.select("guild_id", "message_id", F.explode(F.array_distinct("rule_reasons")).alias("reason")) \
        .groupBy("guild_id", "reason").agg(F.count(F.lit(1)).alias("messages"))
    return hits.join(per_guild, "guild_id").select(
        "guild_id", "reason", "messages", (F.col("messages") / F.col("triggered")).alias("share"))


def guild_action_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily detections per guild by action and band, with the mean rule score."""
    d = detections(Inputs(spark, base_dir)).where(F.col("guild_id").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return d.groupBy("guild_id", day.alias("day"), "action", "band").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("mean_score"))
