"""Tiered message detection as one wide projection.

Cheapest test first: eligibility, trusted-role bypass, cheap screen, rule
score, then the optional template and classifier tiers, then the decision.
Gates are ``when`` columns rather than filters, so every message keeps one
row and the expensive tiers run only on the rows their gate selects (the
tier results are computed on the gated subset and left-joined back on
``message_id``, which the upstream dedup already partitions by).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import has_link, normalize_text
from modsift.operators import signals as S
from modsift.operators.config import DefaultConfig, with_guild_config
from modsift.operators.decisions import decide
from modsift.operators.fence import computed_once
from modsift.operators.lexicon import Lexicon
from modsift.operators.reports import with_accepted_reports

# Similarity cut points (inclusive) and the score they add.
SIMILAR_THRESHOLD = 0.18
HIGHLY_SIMILAR_THRESHOLD = 0.24
SIMILAR_BOOST = 3
HIGHLY_SIMILAR_BOOST = 5
SIMILAR_REASONS = ["similar_to_known_scam_template", "highly_similar_to_known_scam_template"]

DETECTION_COLUMNS = [
    "message_id", "guild_id", "eligible", "triggered", "screen_reasons", "score", "level", "score_reasons",
    "embedding_called", "embedding_similarity", "embedding_category", "embedding_skip_reason",
    "classifier_called", "classifier_probability", "classifier_skip_reason", "action", "reason", "band",
]


def has_mention() -> Column:
    return F.coalesce(F.col("mentions_everyone"), F.lit(False)) | (F.coalesce(F.size("mention_ids"), F.lit(0)) > 0)


def message_features(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Author and content features; members joined on (guild_id, author_id), left outer."""
    mem = members.select(
        F.col("guild_id").alias("_m_guild"), F.col("user_id").alias("_m_user"),
        F.col("joined_at").alias("_m_joined"), F.col("role_ids").alias("_m_roles"),
        F.lit(True).alias("_m_present"),
    )
    j = messages.join(
        mem, (messages["guild_id"] == mem["_m_guild"]) & (messages["author_id"] == mem["_m_user"]), "left"
    )
    present = F.coalesce(F.col("_m_present"), F.lit(False))
    created = F.unix_micros("created_at")
    return j.withColumns({
        "account_age_seconds": (created - F.unix_micros("author_created_at")) / F.lit(1e6),
        "member_join_age_seconds": (created - F.unix_micros("_m_joined")) / F.lit(1e6),
        "message_length": F.length(F.coalesce(F.col("content"), F.lit(""))).cast("int"),
        "has_link": has_link(F.col("content")),
        "has_mention": has_mention(),
        "num_roles": F.when(present, F.greatest(F.size("_m_roles") - 1, F.lit(0))).cast("int"),
        "author_role_ids": F.when(present, F.col("_m_roles")).otherwise(F.array().cast("array<bigint>")),
    }).drop("_m_guild", "_m_user", "_m_joined", "_m_roles", "_m_present")


def eligibility(service_author_id: int | None = None) -> tuple[Column, Column]:
    """(eligible, ineligible_reason) over columns author_id, author_is_bot, guild_id, normalized."""
    own = F.col("author_id") == F.lit(service_author_id) if service_author_id is not None else F.lit(False)
    reason = (
        F.when(own, "own_message")
        .when(F.coalesce(F.col("author_is_bot"), F.lit(False)), "bot_author")
        .when(F.col("guild_id").isNull(), "no_guild")
        .when(F.col("normalized") == "", "empty_text")
    )
    return reason.isNull(), reason


def screened(messages: DataFrame, members: DataFrame | None, lexicon: Lexicon,
             service_author_id: int | None = None) -> DataFrame:
    """Messages with features, eligibility, signal flags, screen reasons and the rule score columns.

    Signals depend on the message alone; without ``members`` there is no join, and the score knows nothing of its author.
    """
    f = message_features(messages, members) if members is not None else messages.withColumns({
        "has_link": has_link(F.col("content")), "has_mention": has_mention(),
        "member_join_age_seconds": F.lit(None).cast("double"), "num_roles": F.lit(None).cast("int")})
    f = f.withColumn("normalized", normalize_text(F.col("content")))
    eligible, reason = eligibility(service_author_id)
    f = f.withColumns({"eligible": eligible, "ineligible_reason": reason})
    f = S.with_signal_flags(f, lexicon)
    score, score_reasons = S.rule_score()
    sig = S.signal_reasons()
    return computed_once(S.drop_flags(f.withColumns({
        "signals": F.when(F.col("eligible"), sig).otherwise(F.array().cast("array<string>")),
        "rule_score_value": score,
        "rule_reasons": score_reasons,
    })))


def latest_probability(scores: DataFrame, model_version: str | None = None) -> DataFrame:
    """Per message: the latest non-null probability (ties to the larger), optionally of one model version."""
    s = scores.where(F.col("probability").isNotNull())
    if model_version is not None:
        s = s.where(F.col("model_version") == model_version)
    return s.groupBy("message_id").agg(
        F.max_by("probability", F.struct("scored_at", "probability")).alias("probability")
    )


def detect(
    messages: DataFrame,
    members: DataFrame,
    config: DataFrame,
    defaults: DefaultConfig,
    lexicon: Lexicon,
    service_author_id: int | None = None,
    template_match: Callable[[DataFrame], DataFrame] | None = None,
    template_scorer: Callable[[Column], Column] | None = None,
    probabilities: DataFrame | None = None,
    report_counts: DataFrame | None = None,
) -> DataFrame:
    """Detection rows with all trace columns, plus pass-through message columns.

    ``template_scorer``: Column function from normalised text to
    struct<max_similarity, matched_category>, evaluated in-row on the gated
    rows (one pass); or ``template_match``: function from a (message_id,
    content) frame to (message_id, max_similarity, matched_category), joined
    back on message_id.  Either enables the template tier.
    ``probabilities``: (message_id, probability); enables the classifier tier.
    ``report_counts``: (message_id, guild_id, reports) per reporting guild; accepted ones feed the decision.
    """
    if probabilities is not None:  # first, as messages still lie by their ids
        messages = messages.join(probabilities.select("message_id", F.col("probability").alias("_p")), "message_id", "left")
    base = screened(messages, members, lexicon, service_author_id)
    base = with_guild_config(base, config, defaults)
    high = F.coalesce(F.col("cfg_high_rule_score_threshold"), F.lit(8))
    trusted = F.col("eligible") & F.coalesce(
        F.arrays_overlap(F.col("author_role_ids"), F.col("cfg_trusted_role_ids")), F.lit(False))
    state = (
        F.when(~F.col("eligible"), "ineligible")
        .when(trusted, "trusted")
        .when(F.size("signals") == 0, "untriggered")
        .otherwise("scored")
    )
    d = base.withColumn("_state", state)
    scored = F.col("_state") == "scored"
    d = d.withColumns({
        "triggered": scored,
        "screen_reasons": F.when(F.col("_state") == "trusted", F.array(F.lit("whitelisted_role")))
        .when(scored, F.col("signals")).otherwise(F.array().cast("array<string>")),
        "score": F.when(scored, F.col("rule_score_value")),
        "score_reasons": F.when(scored, F.col("rule_reasons")),
        "_skip": F.when(F.col("_state") == "ineligible", "ineligible_message")
        .when(F.col("_state") == "trusted", "whitelisted_role")
        .when(F.col("_state") == "untriggered", "screening_not_triggered"),
    })
    d = d.withColumn("level", F.when(scored, S.risk_level(F.col("score"))))
    below_high = scored & (F.col("score") < high)

    if template_scorer is not None or template_match is not None:
        if template_scorer is not None:
            hit = template_scorer(F.when(below_high, F.col("normalized")))
            d = d.withColumn("_hit", hit).withColumns({
                "_sim": F.col("_hit.max_similarity"), "_cat": F.col("_hit.matched_category")}).drop("_hit")
        else:
            gated = d.where(below_high).select("message_id", "content")
            sim = template_match(gated).select(
                "message_id", F.col("max_similarity").alias("_sim"), F.col("matched_category").alias("_cat"))
            d = d.join(sim, "message_id", "left")
        s6 = F.round(F.coalesce(F.col("_sim"), F.lit(0.0)), 6)
        boost = F.when(s6 >= HIGHLY_SIMILAR_THRESHOLD, HIGHLY_SIMILAR_BOOST).when(s6 >= SIMILAR_THRESHOLD, SIMILAR_BOOST).otherwise(0)
        add = F.when(s6 >= HIGHLY_SIMILAR_THRESHOLD, F.array(*[F.lit(r) for r in SIMILAR_REASONS])) \
            .when(s6 >= SIMILAR_THRESHOLD, F.array(F.lit(SIMILAR_REASONS[0]))) \
            .otherwise(F.array().cast("array<string>"))
        d = d.withColumns({
            "embedding_called": below_high,
            "embedding_similarity": F.when(below_high, F.coalesce(F.col("_sim"), F.lit(0.0))),
            "embedding_category": F.when(below_high, F.col("_cat")),
            "embedding_skip_reason": F.when(scored & ~below_high, F.concat(F.col("level"), F.lit("_rule_score")))
            .when(~scored, F.col("_skip")),
            "score": F.when(below_high, F.col("score") + boost).otherwise(F.col("score")),
            "score_reasons": F.when(below_high, F.array_distinct(F.concat(F.col("score_reasons"), add)))
            .otherwise(F.col("score_reasons")),
        }).drop("_sim", "_cat")
        d = d.withColumn("level", F.when(scored, S.risk_level(F.col("score"))))
    else:
        d = d.withColumns({
            "embedding_called": F.lit(False),
            "embedding_similarity": F.lit(None).cast("double"),
            "embedding_category": F.lit(None).cast("string"),
            "embedding_skip_reason": F.when(scored & (F.col("score") >= high), F.concat(F.col("level"), F.lit("_rule_score")))
            .when(scored, F.lit("embedding_similarity_disabled")).otherwise(F.col("_skip")),
        })

    at_high = scored & (F.col("score") >= high)
    if probabilities is not None:
        call = scored & ~at_high & (F.col("level") == "medium")
        d = d.withColumns({
            "classifier_called": call,
            "classifier_probability": F.when(call, F.col("_p")),
            "classifier_skip_reason": F.when(at_high, F.concat(F.col("level"), F.lit("_rule_score")))
            .when(~scored, F.col("_skip")),
        }).drop("_p")
    else:
        d = d.withColumns({
            "classifier_called": F.lit(False),
            "classifier_probability": F.lit(None).cast("double"),
            "classifier_skip_reason": F.when(at_high, F.concat(F.col("level"), F.lit("_rule_score")))
            .when(scored, F.lit("classifier_unavailable")).otherwise(F.col("_skip")),
        })

    if report_counts is not None:
        d = with_accepted_reports(d, report_counts)
    else:
        d = d.withColumn("report_count", F.lit(0).cast("bigint"))

    decision = decide(
        F.col("score"), F.col("classifier_probability"), F.col("report_count"),
        critical=F.coalesce(F.col("cfg_critical_rule_score_threshold"), F.lit(16)),
        high=high,
        mod_review=F.col("cfg_mod_review_threshold"),
        auto_delete_critical=F.col("cfg_auto_delete_critical"),
        auto_delete_high=F.col("cfg_auto_delete_high"),
    )
    d = d.withColumn("_decision", decision)
    return d.withColumns({
        "action": F.col("_decision.action"),
        "reason": F.col("_decision.reason"),
        "band": F.col("_decision.band"),
    }).drop("_decision", "_state", "_skip")
