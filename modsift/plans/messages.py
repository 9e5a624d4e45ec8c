"""Per-message jobs: normalisation, eligibility, features, phrase hits, signals, screen, score.

Every function takes ``(spark, base_dir)`` and returns a DataFrame over the
whole ``chat_messages`` table of that folder (one row per distinct message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.text import normalize_text, word_count
from modsift.functions.text import phone_contact as phone_contact_col
from modsift.operators import detection as det
from modsift.operators import lexicon as lex
from modsift.operators.config import with_guild_config
from modsift.operators.signals import risk_level
from modsift.plans.context import Inputs


def normalize_message_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical matching form of each message's content."""
    return Inputs(spark, base_dir).normalized_messages().select("message_id", "normalized")


def message_eligibility(spark: SparkSession, base_dir: str, service_author_id: int | None = None) -> DataFrame:
    """Whether each message may be screened, and the first failing test when not."""
    m = Inputs(spark, base_dir).messages(["message_id", "guild_id", "author_id", "author_is_bot", "content"])
    m = m.withColumn("normalized", normalize_text(F.col("content")))
    eligible, reason = det.eligibility(service_author_id)
    return m.select("message_id", eligible.alias("eligible"), reason.alias("ineligible_reason"))


def message_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author ages, length, word count, link/mention flags and roles of each message."""
    ctx = Inputs(spark, base_dir)
    f = det.message_features(ctx.messages(), ctx.members())
    return f.select(
        "message_id", "account_age_seconds", "member_join_age_seconds", "message_length",
        word_count(F.col("content")).alias("word_count"), "has_link", "has_mention", "num_roles", "author_role_ids",
    )


def phrase_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon categories contained in each message's normalised text, with the matched phrases."""
    ctx = Inputs(spark, base_dir)
    return lex.phrase_hits(ctx.normalized_messages(), ctx.lexicon)


def phone_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages asking to be contacted by phone or chat app."""
    n = Inputs(spark, base_dir).normalized_messages()
    return n.select("message_id", phone_contact_col(F.col("content"), F.col("normalized")).alias("phone_contact"))


def _screened(ctx: Inputs, scored: bool = False) -> DataFrame:
    return det.screened(ctx.messages(), ctx.members() if scored else None, ctx.lexicon, ctx.service_author_id)


def message_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered rule signals of each message ([] for ineligible ones)."""
    return _screened(Inputs(spark, base_dir)).select("message_id", F.col("signals").alias("reasons"))


def cheap_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible messages and whether they pass the cheap text screen."""
    s = _screened(Inputs(spark, base_dir)).where(F.col("eligible"))
    return s.select("message_id", (F.size("signals") > 0).alias("triggered"), F.col("signals").alias("reasons"))


def rule_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted rule score, risk level and reasons of each triggered message."""
    s = _screened(Inputs(spark, base_dir), scored=True).where(F.col("eligible") & (F.size("signals") > 0))
    return s.select(
        "message_id", F.col("rule_score_value").alias("score"),
        risk_level(F.col("rule_score_value")).alias("level"), F.col("rule_reasons").alias("reasons"),
    )


def trusted_role_bypass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible messages whose author holds a role the guild trusts."""
    ctx = Inputs(spark, base_dir)
    m = ctx.messages()
    f = det.message_features(m, ctx.members()).withColumn("normalized", normalize_text(F.col("content")))
    eligible, _ = det.eligibility(ctx.service_author_id)
    f = f.where(eligible)
    f = with_guild_config(f, ctx.stored_config, ctx.defaults)
    shared = F.array_sort(F.array_intersect(F.col("author_role_ids"), F.col("cfg_trusted_role_ids")))
    return f.select("message_id", (F.size(shared) > 0).alias("bypassed"), shared.alias("matched_roles"))
