"""Signals, rule score and level on made-up messages with a small lexicon."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from modsift.operators import detection as det
from modsift.functions.text import normalize_text
from modsift.operators.lexicon import MAX_INLINE_PHRASES, Lexicon, phrase_hits
from tests.helpers import T0, message, table

LEXICON = [
    ("keyword", ["free nitro", "claim", "airdrop", "giveaway"]),
    ("giveaway_language", ["giving away", "free to a good home"]),
    ("free_offer", ["for free", "free to a good home"]),
    ("dm_request", ["dm me", "if interested", "friend request"]),
    ("urgency_phrase", ["asap", "first come first serve"]),
    ("high_value_item", ["macbook", "laptop", "ps5", "e bike"]),
    ("recently_upgraded_framing", ["just upgraded"]),
    ("emotional_need_framing", ["someone who needs it"]),
    ("condition_framing", ["like new"]),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    rows, i = [], 1
    for cat, phrases in LEXICON:
        for p in phrases:
            rows.append({"phrase_id": i, "category": cat, "phrase": p})
            i += 1
    return Lexicon.from_table(table(spark, "phrase_lexicon", rows))


@pytest.fixture(scope="module")
def members(spark):
    # Author 2001 joined 60 s before the message and holds only the default role.
    return table(spark, "guild_members", [
        {"guild_id": 100, "user_id": 2001, "joined_at": T0 - dt.timedelta(seconds=60), "role_ids": [100],
         "is_bot": False, "snapshot_at": T0},
    ]).select("guild_id", "user_id", "joined_at", "role_ids")


# Messages made up for the test: (fields, expected score, level, reasons).
CASES = {
    1: (dict(text="airdrop until noon, claim at https://prizes.invalid/7", author_id=2001), 8, "high",
        ["keyword:claim", "keyword:airdrop", "has_link", "new_member", "no_roles"]),
    2: (dict(text="free nitro claim"), 4, "medium", ["keyword:free nitro", "keyword:claim"]),
    3: (dict(text="DM me about this MacBook"), 2, "low", ["high_value_item", "dm_request"]),
    4: (dict(text="the bike shop"), 1, "low", ["high_value_item"]),
    5: (dict(text="released 2024-01-01"), 3, "medium",
        ["friend_request_or_external_contact", "whatsapp_or_phone_contact"]),
    6: (dict(text="@hereafter"), 3, "medium", ["mass_mention"]),
    7: (dict(text="reclaimed"), 2, "low", ["keyword:claim"]),
    8: (dict(text="Giving away my PS5, like new, for free - DM me ASAP"), 20, "critical",
        ["high_value_item", "giveaway_language", "free_offer", "dm_request", "urgency_phrase", "condition_framing",
         "high_value_giveaway_dm_pattern", "free_high_value_item_pattern"]),
    9: (dict(text="just upgraded"), 0, "low", ["recently_upgraded_framing"]),
}


@pytest.fixture(scope="module")
def scored(spark, lexicon, members):
    rows = []
    for i, (kw, _, _, _) in CASES.items():
        kw = dict(kw)
        text = kw.pop("text")
        rows.append(message(i, text, **kw))
    msgs = table(spark, "chat_messages", rows)
    return det.screened(msgs, members, lexicon).collect()


def test_scores_levels_reasons(scored):
    by_id = {r["message_id"]: r for r in scored}
    for i, (_, score, level, reasons) in CASES.items():
        r = by_id[i]
        assert r["rule_score_value"] == score, (i, r["rule_score_value"], r["rule_reasons"])
        assert r["rule_reasons"] == reasons, (i, r["rule_reasons"])
        lv = "critical" if score >= 16 else "high" if score >= 8 else "medium" if score >= 3 else "low"
        assert lv == level


def test_framing_alone_triggers_with_score_zero(scored):
    r = {x["message_id"]: x for x in scored}[9]
    assert r["signals"] == ["recently_upgraded_framing"] and r["rule_score_value"] == 0


def test_phrase_hits_join_equals_inline(spark):
    rows = []
    for i, (cat, phrases) in enumerate(LEXICON):
        for j, p in enumerate(phrases):
            rows.append({"phrase_id": i * 100 + j, "category": cat, "phrase": p})
    lex_table = table(spark, "phrase_lexicon", rows)
    # Message texts made up for the test.
    msgs = table(spark, "chat_messages", [message(i, t) for i, t in enumerate([
        "Free Nitro! claim it ASAP", "the bike is like new", "", None, "giving away my laptop for free, DM me"])])
    n = msgs.select("message_id", normalize_text(F.col("content")).alias("normalized"))
    a = {(r["message_id"], r["category"]): r["matched_phrases"] for r in
         phrase_hits(n, Lexicon.from_table(lex_table)).collect()}
    b = {(r["message_id"], r["category"]): r["matched_phrases"] for r in
         phrase_hits(n, Lexicon.from_table(lex_table, limit=1)).collect()}
    assert a == b and a


def test_lexicon_too_large_to_compile_gives_the_same_rows(spark, members):
    rows = [{"phrase_id": i, "category": cat, "phrase": p}
            for i, (cat, p) in enumerate((c, p) for c, phrases in LEXICON for p in phrases)]
    # Phrases made up for the test; no message holds them.
    more = [{"phrase_id": 1000 + i, "category": "keyword", "phrase": f"unused phrase {i}"} for i in range(MAX_INLINE_PHRASES)]
    msgs = table(spark, "chat_messages", [message(i, **fields) for i, (fields, *_) in CASES.items()])

    def scores(lexicon):
        found = det.screened(msgs, members, lexicon).select("message_id", "signals", "rule_score_value", "rule_reasons")
        return sorted(map(tuple, found.collect()))

    large = Lexicon.from_table(table(spark, "phrase_lexicon", rows + more))
    assert large.table is not None
    assert scores(large) == scores(Lexicon.from_table(table(spark, "phrase_lexicon", rows)))


def test_signals_need_no_members(spark, lexicon, scored):
    msgs = table(spark, "chat_messages", [message(i, **fields) for i, (fields, *_) in CASES.items()])
    alone = {r["message_id"]: r["signals"] for r in det.screened(msgs, None, lexicon).collect()}
    assert alone == {r["message_id"]: r["signals"] for r in scored}
