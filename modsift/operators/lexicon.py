"""Phrase-lexicon matching by plain substring containment, for lexicons of any size.

A usual lexicon is a small configuration table (category, phrase).  It is
compiled into one native ``contains`` test per phrase, so matching stays inside
whole-stage codegen with no join and no shuffle.  A lexicon above
``MAX_INLINE_PHRASES`` is joined to the texts instead: on the first characters
of each phrase, then on the whole phrase.  Both ways give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import names_where
from modsift.sources.stored import stored

# Categories the rule signals read, in signal order.
CATEGORIES = [
    "keyword",
    "giveaway_language",
    "free_offer",
    "dm_request",
    "urgency_phrase",
    "high_value_item",
    "recently_upgraded_framing",
    "emotional_need_framing",
    "condition_framing",
]

# Largest lexicon compiled into expressions; bigger ones are joined.
MAX_INLINE_PHRASES = 2000
# Leading characters of a phrase that a text is looked up by.
HEAD = 8
MATCHES = "_phrases"


@dataclass(frozen=True)
class Lexicon:
    """Phrases per category, each list in phrase_id order; or their ``table`` where they are too many to compile."""

    phrases: dict[str, list[str]]
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, lexicon: DataFrame, limit: int = MAX_INLINE_PHRASES) -> "Lexicon":
        named = lexicon.select("phrase_id", "category", "phrase") \
            .where(F.col("phrase").isNotNull() & F.col("category").isNotNull())
        rows = named.orderBy("phrase_id").take(limit + 1)
        if len(rows) > limit:
            return cls({}, stored(named))
        phrases: dict[str, list[str]] = {c: [] for c in CATEGORIES}
        for r in rows:
            phrases.setdefault(r["category"], []).append(r["phrase"])
        return cls(phrases)

    def looked_up(self, messages: DataFrame, normalized: str = "normalized") -> DataFrame:
        """``messages`` with what the methods below need: the phrases found by the join, if there is one."""
        if self.table is None:
            return messages
        found = phrase_matches(messages, self.table, normalized).groupBy("message_id").agg(
            F.array_sort(F.collect_set(F.struct("phrase_id", "category", "phrase"))).alias(MATCHES))
        return messages.join(found, "message_id", "left")

    def _found(self, category: str) -> Column:
        return F.filter(MATCHES, lambda m: m["category"] == category)

    def contains_any(self, normalized: Column, category: str) -> Column:
        if self.table is not None:
            return F.coalesce(F.size(self._found(category)) > 0, F.lit(False))
        test = F.lit(False)
        for p in self.phrases.get(category, []):
            test = test | normalized.contains(p)
        return test

    def labelled(self, normalized: Column, category: str) -> Column:
        """``category:phrase`` of each distinct matched phrase, in phrase_id order."""
        label = category + ":"
        if self.table is not None:
            names = F.transform(self._found(category), lambda m: F.concat(F.lit(label), m["phrase"]))
            return F.array_distinct(F.coalesce(names, F.array().cast("array<string>")))
        return F.array_distinct(names_where([(normalized.contains(p), label + p) for p in self.phrases.get(category, [])]))

    def matched(self, normalized: Column, category: str) -> Column:
        """Distinct matched phrases of one category of a compiled lexicon, ascending."""
        terms = sorted(set(self.phrases.get(category, [])))
        return names_where([(normalized.contains(p), p) for p in terms])


def phrase_matches(messages: DataFrame, phrases: DataFrame, normalized: str = "normalized") -> DataFrame:
    """(message_id, phrase_id, category, phrase) for each place where a text holds a phrase.

    A text sends one row per position and length of a phrase's head, as long as
    the longest phrase; the join on the head leaves few phrases to compare.
    """
    head = F.least(F.length("phrase"), F.lit(HEAD))
    shape = phrases.agg(F.collect_set(head).alias("heads"), F.max(F.length("phrase")).alias("longest")).first()
    text = F.col(normalized)

    def pieces(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(
            F.substr(text, i, F.lit(size)).alias("head"), F.substr(text, i, F.lit(shape["longest"])).alias("piece")))

    looked_at = F.concat(*map(pieces, shape["heads"])) if shape["heads"] else F.expr(
        "cast(array() as array<struct<head string, piece string>>)")
    texts = messages.where(text != "").select("message_id", F.inline(F.array_distinct(looked_at)))
    heads = phrases.withColumn("head", F.substring("phrase", 1, HEAD))
    return texts.join(heads, "head").where(F.startswith("piece", "phrase")) \
        .select("message_id", "phrase_id", "category", "phrase")


def phrase_hits(messages: DataFrame, lexicon: Lexicon, normalized: str = "normalized") -> DataFrame:
    """One row per (message_id, category) with at least one phrase contained in the normalised text."""
    if lexicon.table is not None:
        return phrase_matches(messages, lexicon.table, normalized).groupBy("message_id", "category").agg(
            F.array_sort(F.collect_set("phrase")).alias("matched_phrases"))
    n = F.col(normalized)
    per_cat = F.array(
        *[
            F.struct(F.lit(c).alias("category"), lexicon.matched(n, c).alias("matched_phrases"))
            for c in sorted(lexicon.phrases)
        ]
    )
    return (
        messages.where(n != "")
        .select("message_id", F.inline(per_cat))
        .where(F.size("matched_phrases") > 0)
    )
