"""Rule signals, cheap screen, weighted rule score and risk level as Columns.

All of it is one narrow projection over the message rows: boolean flags
first, then the ordered reason list and the score built from those flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import names_where, phone_contact
from modsift.operators.lexicon import CATEGORIES, MATCHES, Lexicon

# Signal names in the order reasons are listed (after the keyword reasons).
SIGNAL_ORDER = [
    "has_link",
    "mass_mention",
    "has_mention",
    "high_value_item",
    "giveaway_language",
    "free_offer",
    "dm_request",
    "urgency_phrase",
    "friend_request_or_external_contact",
    "whatsapp_or_phone_contact",
    "emotional_need_framing",
    "recently_upgraded_framing",
    "condition_framing",
    "high_value_giveaway_dm_pattern",
    "mass_mention_giveaway_pattern",
    "free_high_value_item_pattern",
]

# Score weight of each signal; the three framing signals weigh nothing alone.
SIGNAL_WEIGHTS = {
    "has_link": 1,
    "mass_mention": 3,
    "has_mention": 1,
    "high_value_item": 1,
    "giveaway_language": 1,
    "free_offer": 1,
    "dm_request": 1,
    "urgency_phrase": 1,
    "friend_request_or_external_contact": 1,
    "whatsapp_or_phone_contact": 2,
    "high_value_giveaway_dm_pattern": 4,
    "mass_mention_giveaway_pattern": 3,
    "free_high_value_item_pattern": 3,
}
KEYWORD_WEIGHT = 2
# Combination bonuses (no reason of their own).
ITEM_AND_GIVEAWAY_BONUS = 5
OFFERED_ITEM_BONUS = {  # H = item and (giveaway or free offer), plus ...
    "urgency_phrase": 2,
    "whatsapp_or_phone_contact": 3,
    "emotional_need_framing": 2,
    "recently_upgraded_framing": 2,
    "condition_framing": 1,
}
NEW_MEMBER_SECONDS = 3600
NEW_MEMBER_WEIGHT = 2
NO_ROLES_WEIGHT = 1

# Risk level cut points (fixed, independent of guild thresholds).
CRITICAL_SCORE = 16
HIGH_SCORE = 8
MEDIUM_SCORE = 3

FLAG_PREFIX = "_sig_"


def flag(name: str) -> Column:
    return F.col(FLAG_PREFIX + name)


def with_signal_flags(
    df: DataFrame,
    lexicon: Lexicon,
    raw: str = "content",
    normalized: str = "normalized",
    link: str = "has_link",
    mention: str = "has_mention",
) -> DataFrame:
    """Add one boolean column per signal plus ``_kw_reasons`` (keyword reasons in lexicon order)."""
    n = F.col(normalized)
    df = lexicon.looked_up(df, normalized)
    hit = {c: lexicon.contains_any(n, c) for c in CATEGORIES}
    phone = phone_contact(F.col(raw), n)
    mass = n.contains("@everyone") | n.contains("@here")
    cols = {
        "has_link": F.coalesce(F.col(link), F.lit(False)),
        "mass_mention": mass,
        "has_mention": F.coalesce(F.col(mention), F.lit(False)) & ~mass,
        "friend_request_or_external_contact": n.contains("friend request") | n.contains("whatsapp") | phone,
        "whatsapp_or_phone_contact": phone,
    }
    for c in (
        "high_value_item", "giveaway_language", "free_offer", "dm_request", "urgency_phrase",
        "emotional_need_framing", "recently_upgraded_framing", "condition_framing",
    ):
        cols[c] = hit[c]
    out = df.withColumns({FLAG_PREFIX + k: v for k, v in cols.items()}
                         | {"_kw_reasons": lexicon.labelled(n, "keyword")})
    return out.withColumns({
        FLAG_PREFIX + "high_value_giveaway_dm_pattern":
            flag("high_value_item") & flag("giveaway_language") & flag("dm_request"),
        FLAG_PREFIX + "mass_mention_giveaway_pattern": flag("mass_mention") & flag("giveaway_language"),
        FLAG_PREFIX + "free_high_value_item_pattern": flag("high_value_item") & flag("free_offer"),
    })


def signal_reasons() -> Column:
    """Keyword reasons, then signals in their fixed order, without duplicates."""
    sig = names_where([(flag(s), s) for s in SIGNAL_ORDER])
    return F.array_distinct(F.concat(F.col("_kw_reasons"), sig))


def suspicious_content() -> Column:
    """Content signals that make member-risk signals count: keywords, giveaway, free offer, DM, patterns."""
    return (
        (F.size("_kw_reasons") > 0)
        | flag("giveaway_language") | flag("free_offer") | flag("dm_request")
        | flag("high_value_giveaway_dm_pattern") | flag("mass_mention_giveaway_pattern")
        | flag("free_high_value_item_pattern")
    )


def _int(c: Column) -> Column:
    return c.cast("int")


def rule_score(join_age: str = "member_join_age_seconds", num_roles: str = "num_roles") -> tuple[Column, Column]:
    """(score, reasons) of the weighted rules; reasons = signals then new_member / no_roles."""
    score = F.size("_kw_reasons") * KEYWORD_WEIGHT
    for s, w in SIGNAL_WEIGHTS.items():
        score = score + _int(flag(s)) * w
    item, give, free = flag("high_value_item"), flag("giveaway_language"), flag("free_offer")
    score = score + _int(item & give) * ITEM_AND_GIVEAWAY_BONUS
    offered = item & (give | free)
    for s, w in OFFERED_ITEM_BONUS.items():
        score = score + _int(offered & flag(s)) * w
    sus = suspicious_content()
    new_member = sus & F.coalesce(F.col(join_age) < NEW_MEMBER_SECONDS, F.lit(False))
    no_roles = sus & F.coalesce(F.col(num_roles) == 0, F.lit(False))
    score = score + _int(new_member) * NEW_MEMBER_WEIGHT + _int(no_roles) * NO_ROLES_WEIGHT
    extra = names_where([(new_member, "new_member"), (no_roles, "no_roles")])
    reasons = F.array_distinct(F.concat(signal_reasons(), extra))
    return score.cast("int"), reasons


def risk_level(score: Column) -> Column:
    return (
        F.when(score >= CRITICAL_SCORE, "critical")
        .when(score >= HIGH_SCORE, "high")
        .when(score >= MEDIUM_SCORE, "medium")
        .otherwise("low")
    )


def drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(FLAG_PREFIX)], "_kw_reasons", MATCHES)
