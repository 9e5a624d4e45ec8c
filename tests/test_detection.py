"""Decision branches and detection tier gates on made-up rows."""

import pytest
from pyspark.sql import functions as F

from modsift.operators import detection as det
from modsift.operators.config import DefaultConfig, fold_guild_commands
from modsift.operators.decisions import decide
from modsift.operators.lexicon import Lexicon
from modsift.operators.similarity import TemplateIndex, best_template
from modsift.plans.context import Inputs
from modsift.plans.detection import payloads_from
from tests.helpers import T0, message, table

# (score, probability, reports) -> (action, reason, band) under default thresholds 16/8/3, 0.90/0.75/0.55.
DECISIONS = [
    (16, None, 0, ("delete", "critical_rule_score_auto_delete", "critical")),
    (8, None, 0, ("review", "high_rule_score_review", "high")),
    (2, 0.95, 0, ("delete", "classifier_auto_delete_threshold", "high")),
    (2, 0.75, 0, ("review", "classifier_mod_review_threshold", "medium")),
    (5, 0.60, 0, ("log", "classifier_log_only_threshold", "low")),
    (5, 0.40, 0, ("review", "medium_rule_score_review", "medium")),
    (0, None, 2, ("review", "user_report_review_priority", "low")),
    (None, None, 0, ("allow", "low_rule_score", "low")),
    (2, 0.549999, 0, ("allow", "low_rule_score", "low")),
]


def test_decision_branches(spark):
    df = spark.createDataFrame([(i, s, p, r) for i, (s, p, r, _) in enumerate(DECISIONS)],
                               "i int, s int, p double, r int")
    d = decide(F.col("s"), F.col("p"), F.col("r"), critical=F.lit(16), high=F.lit(8), mod_review=F.lit(0.75),
               auto_delete_critical=F.lit(True), auto_delete_high=F.lit(False))
    got = {r["i"]: tuple(r["d"]) for r in df.select("i", d.alias("d")).collect()}
    for i, (*_, want) in enumerate(DECISIONS):
        assert got[i] == want, DECISIONS[i]


@pytest.fixture(scope="module")
def inputs(spark):
    lex = Lexicon.from_table(table(spark, "phrase_lexicon", [
        {"phrase_id": 1, "category": "keyword", "phrase": "claim"},
        {"phrase_id": 2, "category": "high_value_item", "phrase": "laptop"},
        {"phrase_id": 3, "category": "giveaway_language", "phrase": "giving away"},
        {"phrase_id": 4, "category": "dm_request", "phrase": "dm me"},
    ]))
    members = table(spark, "guild_members", [
        {"guild_id": 100, "user_id": 1005, "joined_at": T0, "role_ids": [100, 77], "is_bot": False,
         "snapshot_at": T0},
    ]).select("guild_id", "user_id", "joined_at", "role_ids")
    defaults = DefaultConfig(trusted_role_ids=(77,))
    # Guild 200 sets its high threshold through nothing (commands only change channel/mode/roles),
    # so thresholds come from defaults; guild 300 has a config row that drops the trusted role.
    commands = table(spark, "guild_commands", [
        {"seq": 1, "issued_at": T0, "guild_id": 300, "actor_id": 9, "command": "untrust", "option_role_id": 77},
        {"seq": 1, "issued_at": T0, "guild_id": 300, "actor_id": 9, "command": "untrust", "option_role_id": 77},
        {"seq": 2, "issued_at": T0, "guild_id": 300, "actor_id": 9, "command": "status"},
    ])
    return lex, members, defaults, fold_guild_commands(commands, defaults)


def _detect(spark, inputs, rows, defaults=None, probabilities=None):
    lex, members, d0, cfg = inputs
    msgs = table(spark, "chat_messages", rows)
    out = det.detect(msgs, members, cfg, defaults or d0, lex, probabilities=probabilities)
    return {r["message_id"]: r for r in out.select(*det.DETECTION_COLUMNS).collect()}


def test_states_and_skips(spark, inputs):
    # Messages made up for the test.
    got = _detect(spark, inputs, [
        message(1, "🎉🎉"),                                   # empty after normalisation
        message(2, "claim now", author_is_bot=True),
        message(3, "claim now", guild_id=None),
        message(4, "thanks for the update"),
        message(5, "claim now"),                             # author 1005 holds trusted role 77
        message(6, "claim this laptop i am giving away, dm me"),
        message(7, "claim now", guild_id=300, author_id=1005),
    ])
    assert got[1]["embedding_skip_reason"] == "ineligible_message" and not got[1]["eligible"]
    assert got[2]["classifier_skip_reason"] == "ineligible_message"
    assert got[3]["score"] is None and got[3]["screen_reasons"] == []
    assert got[4]["eligible"] and not got[4]["triggered"] and got[4]["embedding_skip_reason"] == "screening_not_triggered"
    # message 5's author is 1005 in guild 100 via the member row
    assert got[5]["screen_reasons"] == ["whitelisted_role"] and got[5]["classifier_skip_reason"] == "whitelisted_role"
    # claim 2 + laptop 1 + giving away 1 + dm me 1 + item/giveaway/dm pattern 4 + item and giveaway 5 = 14
    assert got[6]["score"] == 14 and got[6]["level"] == "high"
    assert got[6]["embedding_skip_reason"] == "high_rule_score"
    assert (got[6]["action"], got[6]["reason"]) == ("review", "high_rule_score_review")
    # guild 300's own config row removed the trusted role, and that row wins over the defaults
    assert got[7]["triggered"] and got[7]["screen_reasons"] == ["keyword:claim"]
    assert got[4]["action"] == "allow" and got[1]["action"] == "allow"


def test_guild_high_threshold_gates_classifier(spark, inputs):
    # Score 9 is level 'high' by the fixed cut points; with a guild high threshold of 10 it stays
    # below the gate, and since its level is not 'medium' the classifier is not called.
    rows = [message(11, "claim claim laptop giving away"), message(12, "claim laptop")]
    probs = spark.createDataFrame([(11, 0.99), (12, 0.60)], "message_id long, probability double")
    d = DefaultConfig(high_rule_score_threshold=10)
    got = _detect(spark, inputs, rows, defaults=d, probabilities=probs)
    assert got[11]["score"] == 9 and got[11]["level"] == "high"
    assert not got[11]["classifier_called"] and got[11]["classifier_skip_reason"] is None
    assert got[11]["action"] == "review" and got[11]["reason"] == "medium_rule_score_review"
    # Score 3 (medium, keyword counted once) is sent to the classifier; p = 0.60 downgrades it to log.
    assert got[12]["classifier_called"] and got[12]["classifier_probability"] == 0.60
    assert got[12]["action"] == "log" and got[12]["band"] == "low"


def test_low_guild_threshold_skips_with_level(spark, inputs):
    rows = [message(21, "claim laptop")]
    got = _detect(spark, inputs, rows, defaults=DefaultConfig(high_rule_score_threshold=3))
    assert got[21]["score"] == 3 and got[21]["embedding_skip_reason"] == "medium_rule_score"
    assert got[21]["action"] == "review" and got[21]["reason"] == "high_rule_score_review"


def test_all_tiers_order(spark, inputs):
    # The template tier runs first; the classifier then sees the boosted score and level.
    lex, members, d0, cfg = inputs
    temps = table(spark, "scam_templates", [{"template_idx": 0, "category": "giveaway",
                                             "text": "claim this laptop now"}])
    index = TemplateIndex(temps)
    msgs = table(spark, "chat_messages", [message(31, "claim this laptop now"), message(32, "claim")])
    probs = spark.createDataFrame([(31, 0.95), (32, 0.95)], "message_id long, probability double")
    out = det.detect(msgs, members, cfg, d0, lex, template_match=lambda rows: best_template(rows, index),
                     probabilities=probs)
    got = {r["message_id"]: r for r in out.collect()}
    # 31: score 3 + 5 (identical to the template) = 8 reaches the high gate; classifier skipped.
    assert got[31]["embedding_similarity"] == 1.0 and got[31]["score"] == 8
    assert got[31]["classifier_skip_reason"] == "high_rule_score" and not got[31]["classifier_called"]
    # 32: score 2 + 5 (similarity 0.41) = 7 is medium after the tier, so the classifier is called and
    # its probability 0.95 decides.
    assert got[32]["embedding_similarity"] == 0.410363 and got[32]["score"] == 7 and got[32]["level"] == "medium"
    assert got[32]["classifier_called"]
    assert (got[32]["action"], got[32]["reason"]) == ("delete", "classifier_auto_delete_threshold")


def test_alert_payload_body(spark):
    # Made-up alert rows; only the columns the payload reads.
    rows = [
        (1, "delete", "deleted", "critical_rule_score_auto_delete", ["keyword:claim", "dm_request", "has_link",
         "no_roles", "new_member"], "  Claim now!\n\nDM me  ", "Nick", "Global", "user1", 11),
        (2, "review", "review", "medium_rule_score_review", [], "", "", None, "user2", 12),
        (3, "log", "log", "classifier_log_only_threshold", None, "x" * 2000, None, None, None, 13),
    ]
    df = spark.createDataFrame(rows, "message_id long, action string, action_taken string, reason string, "
                                     "score_reasons array<string>, content string, author_display_name string, "
                                     "author_global_name string, author_username string, author_id long") \
        .withColumns({"cfg_notify_log_actions": F.lit(True), "cfg_mod_review_channel_id": F.lit(5).cast("long")})
    got = {r["message_id"]: (r["color"], r["body"]) for r in payloads_from(df).collect()}
    assert got[1] == ("red", "**Nick**\n> Claim now!\n>\n> DM me\n\n**Signals:** Keyword: Claim, DM Request, "
                             "Has Link, No Roles, +1 more · **Rule:** Critical Rule Score Auto Delete · "
                             "**Action:** Blocked")
    assert got[2] == ("orange", "**user2**\n> [empty message]\n\n**Rule:** Medium Rule Score Review · "
                                "**Action:** Flagged for review")
    color, body = got[3]
    assert color == "blurple" and body.startswith("**13**\n> " + "x" * 1797 + "...")


def test_unique_messages_skip_dedup(spark, data_root):
    base = f"{data_root}/sf0.001"
    dedup = Inputs(spark, base).messages()
    unique = Inputs(spark, base, messages_unique=True).messages()
    assert "Aggregate" in dedup._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in unique._jdf.queryExecution().optimizedPlan().toString()
    assert dedup.count() == unique.dropDuplicates(["message_id"]).count()
