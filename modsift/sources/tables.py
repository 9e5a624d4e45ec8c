"""Declared schemas of the moderation tables and readers that use them.

Every job reads its inputs with an explicit schema: no inference pass over
the files, and a file whose types drift fails loudly at scan time instead of
silently changing a join key's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "chat_messages": _schema(
        ("message_id", _L), ("guild_id", _L), ("channel_id", _L), ("author_id", _L),
        ("author_is_bot", _B), ("author_username", _S), ("author_global_name", _S),
        ("author_display_name", _S), ("author_created_at", _TS), ("content", _S),
        ("mentions_everyone", _B), ("mention_ids", T.ArrayType(_L)),
        ("attachment_count", _I), ("created_at", _TS), ("received_at", _TS),
    ),
    "guild_members": _schema(
        ("guild_id", _L), ("user_id", _L), ("joined_at", _TS),
        ("role_ids", T.ArrayType(_L)), ("nickname", _S), ("is_bot", _B), ("snapshot_at", _TS),
    ),
    "guild_commands": _schema(
        ("seq", _L), ("issued_at", _TS), ("guild_id", _L), ("actor_id", _L), ("command", _S),
        ("option_channel_id", _L), ("option_mode", _S), ("option_role_id", _L),
    ),
    "bot_settings": _schema(("setting_key", _S), ("setting_value", _S)),
    "phrase_lexicon": _schema(("phrase_id", _I), ("category", _S), ("phrase", _S)),
    "scam_templates": _schema(("template_idx", _I), ("category", _S), ("text", _S)),
    "classifier_scores": _schema(
        ("message_id", _L), ("model_version", _S), ("scored_at", _TS), ("probability", _D),
    ),
    "feedback_events": _schema(
        ("seq", _L), ("event_ts", _TS), ("kind", _S), ("message_id", _L), ("guild_id", _L),
        ("channel_id", _L), ("actor_id", _L), ("text", _S), ("label", _I), ("reason", _S),
        ("action_taken", _S),
    ),
    "report_stream": _schema(
        ("report_id", _L), ("reported_at", _TS), ("guild_id", _L), ("channel_id", _L),
        ("reporter_id", _L), ("message_id", _L),
    ),
    "delete_attempts": _schema(
        ("message_id", _L), ("attempted_at", _TS), ("outcome", _S), ("error_text", _S),
    ),
    "labelled_messages": _schema(
        ("row_id", _L), ("source_split", _S), ("lable", _S), ("msg_content", _S),
        ("msg_timestamp", _S), ("usr_joined_at", _S), ("time_since_join", _S),
        ("message_length", _I), ("word_count", _I), ("has_link", _B), ("has_mention", _B),
        ("num_roles", _I),
    ),
    "legacy_feedback": _schema(
        ("id", _L), ("message_id", _L), ("guild_id", _L), ("channel_id", _L),
        ("moderator_id", _L), ("text", _S), ("label", _I), ("reason", _S), ("source", _S),
        ("created_at", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one moderation table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled corpus with the declared columns that its files have, so that a missing one can be told.

    Labels keep their type, because some publishers store them as numbers.
    """
    df = spark.read.parquet(table_path(base_dir, "labelled_messages"))
    return df.select(*[
        F.col(f.name) if f.name == "lable" else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["labelled_messages"] if f.name in df.columns])


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a folder of parquet files of table ``name`` as a streaming source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).chat_messages``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name == "labelled_messages":
            return read_labelled(self.spark, self.base_dir)
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
