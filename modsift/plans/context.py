"""Shared inputs of the moderation jobs over one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.text import normalize_text
from modsift.operators.config import DefaultConfig, fold_guild_commands
from modsift.operators.lexicon import Lexicon
from modsift.sources.stored import stored
from modsift.sources.tables import Tables

# Message columns the detection jobs carry.
MESSAGE_COLUMNS = [
    "message_id", "guild_id", "channel_id", "author_id", "author_is_bot", "author_created_at",
    "content", "mentions_everyone", "mention_ids", "created_at",
]


def distinct_messages(chat: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message_id (repeated deliveries are identical rows).

    Output is hash-partitioned by message_id, which every later per-message
    join and aggregate reuses without another shuffle.
    """
    cols = columns or MESSAGE_COLUMNS
    return chat.select(*cols).dropDuplicates(["message_id"])


class Inputs:
    """Tables of one folder plus the small configuration derived from them (read once)."""

    def __init__(self, spark: SparkSession, base_dir: str, service_author_id: int | None = None,
                 messages_unique: bool = False):
        """``messages_unique``: the ``chat_messages`` table already holds one row per message (for
        example the table written by ``ingest.write_ingested``), so the per-job deduplication shuffle
        is skipped."""
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)
        self.service_author_id = service_author_id
        self.messages_unique = messages_unique

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.from_table(self.tables.phrase_lexicon)

    @cached_property
    def defaults(self) -> DefaultConfig:
        return DefaultConfig.from_settings(self.spark, self.tables.bot_settings)

    def messages(self, columns: list[str] | None = None, among: DataFrame | None = None) -> DataFrame:
        """Each message once; with ``among``, only those whose message_id it has."""
        chat = self.tables.chat_messages
        if among is not None:  # before copies are dropped, so that no other message is shuffled for it
            chat = chat.join(among.select("message_id"), "message_id", "left_semi")
        if self.messages_unique:
            return chat.select(*(columns or MESSAGE_COLUMNS))
        return distinct_messages(chat, columns)

    def reported_messages(self) -> DataFrame:
        """Messages that members reported, as a written table: beside it Spark can split a message with very many reports."""
        reported = self.tables.report_stream.select("message_id").distinct()
        found = self.messages(["message_id", "guild_id", "channel_id", "content"])
        return stored(found.join(reported, "message_id", "left_semi"))

    def members(self) -> DataFrame:
        return self.tables.guild_members.select("guild_id", "user_id", "joined_at", "role_ids")

    def guild_config(self) -> DataFrame:
        return fold_guild_commands(self.tables.guild_commands, self.defaults)

    @cached_property
    def stored_config(self) -> DataFrame:
        """The guild configuration as a written table: small ones are broadcast, and with larger ones Spark can split a
        guild that has many messages, which it can't beside an aggregate."""
        return stored(self.guild_config())

    def normalized_messages(self) -> DataFrame:
        return self.messages(["message_id", "content"]).withColumn("normalized", normalize_text(F.col("content")))
