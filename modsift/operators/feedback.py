"""Feedback log → feedback record table.

The log is append-only (pending candidates, confirmed labels, confirms,
ignores, member reports).  Records are created by pending_candidate,
confirmed_label, and by a user_report of a message that has no record yet;
confirm/ignore touch every record that exists at that moment; a later report
touches only the newest record.

Instead of replaying events one by one, the fold uses two facts:

* the last confirm/ignore touching record r is the message's last
  confirm/ignore whenever that one comes after r (its seq is larger), so
  label, moderator, reason, source and status come from per-message
  ``max_by`` aggregates (partial aggregation; a hot message is one row);
* a report attaches to the newest record created before it, an as-of match
  over only the creating events and reports, computed by a skew-safe carry
  forward (a message with a third of all events still spans many tasks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import is_blank
from modsift.operators.ordered import carry_forward, running_totals
from modsift.sources.stored import stored

KINDS = ["pending_candidate", "user_report", "confirm", "ignore", "confirmed_label"]
LABEL_KINDS = ["confirm", "confirmed_label"]
TEXT_KINDS = ["pending_candidate", "confirmed_label", "user_report"]
RECORD_SCHEMA = (
    "id long, message_id long, guild_id long, channel_id long, moderator_id long, text string, label int, reason string, "
    "label_source string, review_status string, needs_review boolean, action_taken string, report_count int, "
    "review_priority int, created_at timestamp, updated_at timestamp")
RECORD_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]


def reject_reason() -> Column:
    kind = F.col("kind")
    return (
        F.when(~kind.isin(KINDS) | kind.isNull(), "unknown_kind")
        .when(kind.isin(LABEL_KINDS) & (F.col("label").isNull() | ~F.col("label").isin(0, 1)), "bad_label")
        .when(kind.isin(TEXT_KINDS) & is_blank(F.col("text")), "blank_text")
    )


def validated(events: DataFrame) -> DataFrame:
    """Events once per seq, with ``reject_reason`` (null when accepted)."""
    return events.dropDuplicates(["seq"]).withColumn("reject_reason", reject_reason())


def rejects(events: DataFrame) -> DataFrame:
    v = validated(events)
    return v.where(F.col("reject_reason").isNotNull()).select("seq", "kind", "message_id", "reject_reason")


def accepted(events: DataFrame) -> DataFrame:
    return validated(events).where(F.col("reject_reason").isNull()).drop("reject_reason")


def with_creating(events: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Accepted events plus ``creating``: whether an event makes a record instead of changing some.

    A report does so only as the first event with a text of a message that has no record in ``start``.
    """
    texts = events.where(F.col("kind").isin(TEXT_KINDS)).select("message_id", F.struct(F.lit(1), "seq").alias("_at"))
    if start is not None:
        texts = texts.unionByName(start.select("message_id", F.struct(F.lit(0), F.col("id").alias("seq")).alias("_at")))
    # Aggregates are stored before they meet the events, so that Spark can split a message that has very many.
    first = stored(texts.groupBy("message_id").agg(F.min("_at").alias("_first")))
    kind = F.col("kind")
    creating = kind.isin("pending_candidate", "confirmed_label") | (
        (kind == "user_report") & (F.col("_first") == F.struct(F.lit(1), F.col("seq"))))
    return events.join(first, "message_id", "left").withColumn("creating", creating).drop("_first")


def created_records(events: DataFrame) -> DataFrame:
    """The records that creating events make, as they are before any other event."""
    kind = F.col("kind")
    confirmed, reported = kind == "confirmed_label", kind == "user_report"
    return events.where("creating").select(
        F.col("seq").alias("id"), "message_id", "guild_id", "channel_id",
        F.when(kind != "pending_candidate", F.col("actor_id")).alias("moderator_id"), "text",
        F.when(confirmed, F.col("label")).cast("int").alias("label"), "reason",
        F.when(confirmed, "moderator_confirmed").when(reported, "user_report").otherwise("bot_flag").alias("label_source"),
        F.when(confirmed, "confirmed").otherwise("pending").alias("review_status"), (~confirmed).alias("needs_review"),
        F.when(reported, F.lit("reported")).when(kind == "pending_candidate", F.col("action_taken")).alias("action_taken"),
        F.when(reported, 1).otherwise(0).alias("report_count"), F.when(confirmed, 0).otherwise(1).alias("review_priority"),
        F.col("event_ts").alias("created_at"), F.col("event_ts").alias("updated_at"))


def attached_reports(events: DataFrame, records: DataFrame) -> DataFrame:
    """Reports that make no record, with the record they change: ``to``, the newest of their message at that moment.

    ``records`` has message_id, id and ``old``: whether a record is older than all events.
    """
    steps = events.where(~F.col("creating") & (F.col("kind") == "user_report")).select(
        "message_id", F.struct(F.lit(1).alias("era"), "seq").alias("_at"), "seq", "event_ts", "actor_id",
        F.lit(None).cast("struct<old:boolean,id:bigint>").alias("_own")
    ).unionByName(records.select(
        "message_id", F.struct(F.when(F.col("old"), 0).otherwise(1).alias("era"), F.col("id").alias("seq")).alias("_at"),
        F.struct("old", "id").alias("_own")), allowMissingColumns=True)
    return carry_forward(steps, "message_id", "_at", "_own", "to").where(F.col("_own").isNull() & F.col("to").isNotNull()) \
        .select("message_id", "seq", "event_ts", "actor_id", "to")


def fold_records(events: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Current feedback records from the events of the log, each seq once.

    With ``start``, a table of records, the log goes on from there: all events
    are later than these records, the larger id among them is newer, and the
    result tells them by ``old``.
    """
    e = with_creating(accepted(events), start)
    rec = created_records(e).withColumn("old", F.lit(False))
    if start is not None:
        rec = rec.unionByName(start.select(*RECORD_COLUMNS).withColumn("old", F.lit(True)))

    # Per-message state from confirms and ignores.
    kind = F.col("kind")
    touch = stored(e.where(kind.isin("confirm", "ignore")).groupBy("message_id").agg(
        F.max_by(F.struct("seq", "kind", "actor_id", "event_ts"), "seq").alias("_last_ci"),
        F.max_by(F.struct("seq", "label"), F.when(kind == "confirm", F.col("seq"))).alias("_last_confirm"),
        F.max_by(F.struct("seq", "reason"), F.when(F.col("reason").isNotNull(), F.col("seq"))).alias("_last_reason"),
    ))
    attached = attached_reports(e, rec).groupBy("to").agg(
        F.count(F.lit(1)).alias("_reports"), F.max_by(F.struct("seq", "event_ts"), "seq").alias("_last_report"))
    r = rec.join(touch, "message_id", "left").join(attached, F.struct("old", "id") == F.col("to"), "left")

    def after(s: Column) -> Column:
        return s.isNotNull() & (F.col("old") | (s > F.col("id")))

    ci_after, confirm_after = after(F.col("_last_ci.seq")), after(F.col("_last_confirm.seq"))
    n_reports = F.coalesce(F.col("_reports"), F.lit(0))
    reported_last = F.col("_last_report").isNotNull() & (~ci_after | (F.col("_last_report.seq") > F.col("_last_ci.seq")))
    changed = {
        "moderator_id": F.when(ci_after, F.col("_last_ci.actor_id")).otherwise(F.col("moderator_id")),
        "label": F.when(confirm_after, F.col("_last_confirm.label")).otherwise(F.col("label")),
        "reason": F.when(after(F.col("_last_reason.seq")), F.col("_last_reason.reason")).otherwise(F.col("reason")),
        "label_source": F.when(confirm_after, F.lit("moderator_confirmed")).otherwise(F.col("label_source")),
        "review_status": F.when(ci_after & (F.col("_last_ci.kind") == "confirm"), "confirmed").when(ci_after, "ignored")
        .otherwise(F.col("review_status")),
        "needs_review": F.when(reported_last, True).when(ci_after, False).otherwise(F.col("needs_review")),
        "report_count": (F.col("report_count") + n_reports).cast("int"),
        "review_priority": (F.col("review_priority") + n_reports).cast("int"),
        "updated_at": F.when(reported_last, F.col("_last_report.event_ts")).when(ci_after, F.col("_last_ci.event_ts"))
        .otherwise(F.col("updated_at")),
    }
    out = r.select(*[changed.get(c, F.col(c)).alias(c) for c in RECORD_COLUMNS], "old")
    return out.drop("old") if start is None else out


HISTORY_COLUMNS = [
    "id", "change_no", "seq", "kind", "event_ts", "actor_id", "message_id", "moderator_id", "label", "reason", "label_source",
    "review_status", "needs_review", "report_count", "review_priority",
]


def record_history(events: DataFrame) -> DataFrame:
    """Every record once for each event that touches it, with its state right after that event.

    What a message's confirms and ignores amount to at each event is carried
    along its events, and reports and verdicts are numbered over the whole log,
    so a record's change numbers and reports are differences to those at its
    creation.  No message's or record's changes have to meet in one task.
    """
    e = with_creating(accepted(events))
    kind = F.col("kind")
    verdict, report = kind.isin("confirm", "ignore"), (kind == "user_report") & ~F.col("creating")
    e = running_totals(e, [F.col("message_id"), F.col("seq")], {
        "_verdicts": F.when(verdict, 1).otherwise(0), "_all_reports": F.when(report, 1).otherwise(0)})
    e = e.withColumns({
        "_verdict": F.when(verdict, F.struct("seq", "kind", "actor_id")),
        "_confirm": F.when(kind == "confirm", F.struct("seq", "label")),
        "_said": F.when(verdict & F.col("reason").isNotNull(), F.struct("seq", "reason"))})
    for value in ("_verdict", "_confirm", "_said"):
        e = carry_forward(e, "message_id", "seq", value, f"{value}_now")
    now = ["_verdicts", "_all_reports", "_verdict_now", "_confirm_now", "_said_now"]
    e = stored(e.select("seq", "kind", "event_ts", "actor_id", "creating", "message_id", "guild_id", "channel_id", "text", "label",
                        "reason", "action_taken", *now))

    records = created_records(e)
    attached = stored(attached_reports(e, records.withColumn("old", F.lit(False))).select(F.col("to.id").alias("id"), "seq"))
    begun = e.where("creating").select(F.col("seq").alias("id"), F.col("_verdicts").alias("_verdicts_then"),
                                       F.col("_all_reports").alias("_reports_then"))
    records = stored(records.drop("guild_id", "channel_id", "text", "action_taken", "created_at", "updated_at").join(begun, "id")
                     .join(attached.groupBy("id").agg(F.count("*").alias("_own_reports")), "id", "left"))

    event = e.select("seq", "kind", "event_ts", "actor_id", *now)
    verdicts = e.where(verdict).select("message_id", *event.columns)
    touched = records.join(event, F.col("id") == F.col("seq")).unionByName(
        records.join(attached.join(event, "seq"), "id")).unionByName(
        records.join(verdicts, "message_id").where(F.col("seq") > F.col("id")))

    def since(value: str) -> Column:
        """Whether the message's last ``value`` came after the record."""
        return F.coalesce(F.col(f"{value}.seq") > F.col("id"), F.lit(False))

    # Reports after the next record was made are not this one's.
    reports = F.least(F.coalesce("_own_reports", F.lit(0)), F.col("_all_reports") - F.col("_reports_then"))
    judged = since("_verdict_now")
    state = {
        "change_no": (1 + F.col("_verdicts") - F.col("_verdicts_then") + reports).cast("int"),
        "moderator_id": F.when(judged, F.col("_verdict_now.actor_id")).otherwise(F.col("moderator_id")),
        "label": F.when(since("_confirm_now"), F.col("_confirm_now.label")).otherwise(F.col("label")),
        "reason": F.when(since("_said_now"), F.col("_said_now.reason")).otherwise(F.col("reason")),
        "label_source": F.when(since("_confirm_now"), "moderator_confirmed").otherwise(F.col("label_source")),
        "review_status": F.when(~judged, F.col("review_status")).when(F.col("_verdict_now.kind") == "confirm", "confirmed")
        .otherwise("ignored"),
        "needs_review": F.when(F.col("seq") == F.col("id"), F.col("needs_review")).otherwise(F.col("kind") == "user_report"),
        "report_count": (F.col("report_count") + reports).cast("int"),
        "review_priority": (F.col("review_priority") + reports).cast("int"),
    }
    return touched.select(*[state.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS])


def exportable() -> Column:
    """Records whose label a moderator confirmed and that are still confirmed."""
    return (F.col("label_source") == "moderator_confirmed") & (F.col("review_status") == "confirmed") \
        & F.col("label").isNotNull()


def training_export(records: DataFrame) -> DataFrame:
    """Moderator-confirmed labelled rows (id, text, label)."""
    return records.where(exportable()).select("id", "text", "label")
