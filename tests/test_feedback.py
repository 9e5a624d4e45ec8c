"""The feedback fold equals a one-event-at-a-time replay, and named transitions behave as specified."""

import datetime as dt
import random

import pytest

from modsift.operators import feedback as fb
from tests.helpers import T0, table

KINDS = ["pending_candidate", "user_report", "confirm", "ignore", "confirmed_label", "bogus"]


def replay(events, start=(), log=None):
    """Apply accepted events in seq order to an in-memory record store, one event at a time.

    ``start`` are records from before; ``log`` gets (event, record after it) for everything that happens.
    """
    log = [] if log is None else log
    seen, ordered = set(), []
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] not in seen:
            seen.add(e["seq"])
            ordered.append(e)
    recs = {("old", r["id"]): dict(r) for r in start}
    for e in ordered:
        k, text = e["kind"], e.get("text")
        if k not in KINDS[:5]:
            continue
        if k in ("confirm", "confirmed_label") and e.get("label") not in (0, 1):
            continue
        if k in ("pending_candidate", "confirmed_label", "user_report") and (text is None or not text.strip()):
            continue
        mine = [r for r in recs.values() if r["message_id"] == e["message_id"]]

        def new(**kw):
            base = dict(id=e["seq"], message_id=e["message_id"], guild_id=e["guild_id"], channel_id=e["channel_id"],
                        text=text, reason=e.get("reason"), created_at=e["event_ts"], updated_at=e["event_ts"])
            base.update(kw)
            recs[e["seq"]] = base
            log.append((e, dict(base)))

        if k == "pending_candidate":
            new(moderator_id=None, label=None, label_source="bot_flag", review_status="pending", needs_review=True,
                action_taken=e.get("action_taken"), report_count=0, review_priority=1)
        elif k == "confirmed_label":
            new(moderator_id=e.get("actor_id"), label=e["label"], label_source="moderator_confirmed",
                review_status="confirmed", needs_review=False, action_taken=None, report_count=0, review_priority=0)
        elif k in ("confirm", "ignore"):
            for r in mine:
                r["moderator_id"] = e.get("actor_id")
                if e.get("reason") is not None:
                    r["reason"] = e["reason"]
                if k == "confirm":
                    r["label"], r["label_source"], r["review_status"] = e["label"], "moderator_confirmed", "confirmed"
                else:
                    r["review_status"] = "ignored"
                r["needs_review"] = False
                r["updated_at"] = e["event_ts"]
                log.append((e, dict(r)))
        elif k == "user_report":
            if mine:
                r = max(mine, key=lambda r: (r.get("old") is None, r["id"]))
                r["report_count"] += 1
                r["review_priority"] += 1
                r["needs_review"] = True
                r["updated_at"] = e["event_ts"]
                log.append((e, dict(r)))
            else:
                new(moderator_id=e.get("actor_id"), label=None, label_source="user_report", review_status="pending",
                    needs_review=True, action_taken="reported", report_count=1, review_priority=1)
    return recs


def random_events(seed, n=160):
    rnd = random.Random(seed)
    events = []
    for seq in range(1, n + 1):
        k = rnd.choice(KINDS[:5] * 4 + ["bogus"])
        e = {"seq": seq, "event_ts": T0 + dt.timedelta(minutes=rnd.randint(0, 10_000)), "kind": k,
             "message_id": rnd.randint(1, 12), "guild_id": 5, "channel_id": 6, "actor_id": rnd.randint(1, 4)}
        if k in ("pending_candidate", "user_report", "confirmed_label"):
            e["text"] = rnd.choice(["free stuff", "  ", "", None, "hello there"])  # made-up texts, some blank
        if k in ("confirm", "confirmed_label"):
            e["label"] = rnd.choice([0, 1, 1, 2, None])
        e["reason"] = rnd.choice([None, "r1", "r2", " padded "])
        if k == "pending_candidate":
            e["action_taken"] = rnd.choice(["deleted", "review", "log"])
        events.append(e)
        if rnd.random() < 0.05:
            events.append(dict(e))  # a repeated log row
    return events


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_fold_equals_replay(spark, seed):
    events = random_events(seed)
    got = {r["id"]: r.asDict() for r in fb.fold_records(table(spark, "feedback_events", events)).collect()}
    want = replay(events)
    assert set(got) == set(want)
    for i, w in want.items():
        g = got[i]
        for col in fb.RECORD_COLUMNS:
            assert g[col] == w[col], (seed, i, col, g[col], w[col])


def _ev(seq, kind, **kw):
    e = {"seq": seq, "event_ts": T0 + dt.timedelta(minutes=seq), "kind": kind, "message_id": 1, "guild_id": 5,
         "channel_id": 6}
    e.update(kw)
    return e


def _export(spark, events):
    return [tuple(r) for r in fb.training_export(fb.fold_records(table(spark, "feedback_events", events))).collect()]


def test_named_transitions(spark):
    pending = _ev(1, "pending_candidate", text="free stuff", action_taken="review")
    # Confirm then ignore: not exported.  Ignore then confirm: exported.  Confirm then report: still exported.
    assert _export(spark, [pending, _ev(2, "confirm", actor_id=3, label=1), _ev(3, "ignore", actor_id=3)]) == []
    assert _export(spark, [pending, _ev(2, "ignore", actor_id=3), _ev(3, "confirm", actor_id=3, label=1)]) \
        == [(1, "free stuff", 1)]
    events = [pending, _ev(2, "confirm", actor_id=3, label=0), _ev(3, "user_report", actor_id=8, text="free stuff")]
    assert _export(spark, events) == [(1, "free stuff", 0)]
    rec = fb.fold_records(table(spark, "feedback_events", events)).collect()[0]
    assert rec["needs_review"] and rec["report_count"] == 1 and rec["review_priority"] == 2


def test_report_creates_record_with_reporter(spark):
    events = [_ev(1, "confirm", actor_id=3, label=1), _ev(2, "user_report", actor_id=8, text="odd link"),
              _ev(3, "user_report", actor_id=9, text="odd link")]
    recs = fb.fold_records(table(spark, "feedback_events", events)).collect()
    assert len(recs) == 1
    r = recs[0]
    assert (r["id"], r["moderator_id"], r["action_taken"], r["report_count"], r["review_priority"]) == (2, 8, "reported", 2, 2)
    assert r["label"] is None and r["review_status"] == "pending"


def test_rejects(spark):
    events = [_ev(1, "confirm", label=2), _ev(2, "confirmed_label", label=1, text="  "), _ev(3, "shout"),
              _ev(4, "pending_candidate", text=None), _ev(5, "ignore")]
    got = {r["seq"]: r["reject_reason"] for r in fb.rejects(table(spark, "feedback_events", events)).collect()}
    assert got == {1: "bad_label", 2: "blank_text", 3: "unknown_kind", 4: "blank_text"}


@pytest.mark.parametrize("seed", [5, 6])
def test_history_equals_replay(spark, seed):
    events, log = random_events(seed, 500), []
    replay(events, log=log)
    want, changes = {}, {}
    for e, r in log:
        changes[r["id"]] = changes.get(r["id"], 0) + 1
        own = {c: e.get(c) for c in ("seq", "kind", "event_ts", "actor_id")}
        want[r["id"], changes[r["id"]]] = {**r, **own, "change_no": changes[r["id"]]}
    rows = fb.record_history(table(spark, "feedback_events", events)).collect()
    assert {(r["id"], r["change_no"]): r.asDict() for r in rows} == {
        k: {c: w[c] for c in fb.HISTORY_COLUMNS} for k, w in want.items()}
    assert len(rows) == len(want) > 200


def old_record(i, message_id, **kw):
    """A record of the store that was used before, made up for the test."""
    return dict(id=i, message_id=message_id, guild_id=5, channel_id=6, moderator_id=1, text="old", label=1, reason="was",
                label_source="import", review_status="confirmed", needs_review=False, action_taken=None, report_count=0,
                review_priority=0, created_at=T0, updated_at=T0) | kw


@pytest.mark.parametrize("seed", [7, 8])
def test_fold_goes_on_from_stored_records(spark, seed):
    events = random_events(seed)
    # Ids of old records may be those of new ones, or larger; message 99 has no events.
    start = [old_record(k, m) for k, m in ((1, 1), (2, 1), (40, 3), (900, 3), (5, 99), (6, 12))]
    store = spark.createDataFrame([tuple(r[c] for c in fb.RECORD_COLUMNS) for r in start], fb.RECORD_SCHEMA)
    got = {("old", r["id"]) if r["old"] else r["id"]: r.asDict()
           for r in fb.fold_records(table(spark, "feedback_events", events), store).collect()}
    want = replay(events, [r | {"old": True} for r in start])
    assert got == {k: {c: w[c] for c in fb.RECORD_COLUMNS} | {"old": isinstance(k, tuple)} for k, w in want.items()}
    assert {c: got["old", 5][c] for c in fb.RECORD_COLUMNS} == start[4]
