"""Judge URLs by pattern rules, running only the few patterns that a URL's words point to.

Each rule is filed under its rarest literal word, counted over the URLs at
hand.  A URL looks its words up in this index; only the rules found there run
their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modsift.sources.stored import stored

TOKEN = r"[a-z0-9]+"


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path``; both empty for null or a URL without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))
    return {"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path}


def site_rule(rule: str, action: str, tier: int = 1) -> tuple[str, str, str, str, int]:
    """A rule ``host/path`` for a host with its subdomains and every path that starts so."""
    host, _, path = rule.partition("/")
    quoted = "".join("\\" + c if c in r".\+*?()[]{}|^$-" else c for c in host + "/" + path)
    return rule, rf"(?s)^([^/]*\.)?{quoted}", host, action, tier


def word_rule(word: str, action: str, tier: int = 0) -> tuple[str, str, str, str, int]:
    """A rule for hosts that hold ``word`` between other characters than letters and digits."""
    return word, rf"(?s)^([^/]*[^a-z0-9/])?{word}([^a-z0-9]|$)", word, action, tier


RULE_COLUMNS = "rule string, pattern string, literal string, action string, tier int"


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str, str, int]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``tier`` and ``verdict``.

    ``rules`` are (rule, pattern over host and path, literal that every match
    holds in its host as whole words, action, tier).  The highest tier that
    fits wins, in it the longest rule, then the smaller one by name; without a
    fitting rule the verdict is ``default``.  Repeated pages stay; a null URL
    has no host and fits nothing.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("page_id"), *[c.alias(n) for n, c in url_parts(F.col(url_col)).items()]) \
        .withColumn("_row", F.monotonically_increasing_id())
    words = F.array_distinct(F.regexp_extract_all("host", F.lit(f"({TOKEN})"), 1))

    table = spark.createDataFrame(rules, RULE_COLUMNS)
    literals = table.select("rule", "pattern", F.explode(F.array_distinct(
        F.regexp_extract_all("literal", F.lit(f"({TOKEN})"), 1))).alias("_word"))
    wanted = F.broadcast(literals.select("_word").distinct())  # a subset of the rules' words, given by the caller
    seen = urls.select(F.explode(words).alias("_word")).join(wanted, "_word").groupBy("_word").count()
    rarest = Window.partitionBy("rule", "pattern").orderBy(F.coalesce("count", F.lit(0)), "_word")
    index = stored(literals.join(seen, "_word", "left").withColumn("_nth", F.row_number().over(rarest))
                   .where("_nth = 1").select("rule", "pattern", "_word").join(table, ["rule", "pattern"]))

    target = F.concat("host", "path")
    candidates = urls.withColumn("_word", F.explode_outer(words)).join(index, "_word", "left")
    hit = F.when(F.regexp_like(target, F.col("pattern")), F.struct(
        F.col("tier"), F.length("rule").alias("length"), F.col("rule"), F.col("action")))
    best = candidates.groupBy("_row").agg(
        *[F.first(c).alias(c) for c in ("page_id", "host", "path")], F.max(hit).alias("_hit"))
    return best.select("page_id", "host", "path", F.col("_hit.rule").alias("rule"), F.col("_hit.tier").alias("tier"),
                       F.coalesce("_hit.action", F.lit(default)).alias("verdict"))
