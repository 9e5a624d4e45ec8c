"""Turn reply trees into training conversations: one text per chosen root-to-leaf path.

Control strings all hold ``<|``.  Inside roles and texts one backslash is put
between these two characters (after any that are there already), so a text can
say anything, control strings included, and is read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modsift.sources.stored import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LOSS_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def root_paths(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for every node on the path from each leaf to its root; ``up`` is its distance to the leaf.

    ``nodes`` has tree, node and parent (null or unknown: a root).  Joining the
    parent links with themselves gives links over 2, 4, 8 ... levels; each leaf
    then reaches every ancestor exactly once by the binary digits of the
    distance, so a path of a thousand replies takes ten joins.  Nodes on a
    reply cycle hang on no root: the leaves below them give no path.
    """
    nodes = stored(nodes)
    known = nodes.select("tree", F.col("node").alias("parent"))
    links = [stored(nodes.select("tree", "node", F.col("parent").alias("above"))
                    .join(known.withColumnRenamed("parent", "above"), ["tree", "above"]))]
    most = nodes.count()
    while not links[-1].isEmpty() and 2 ** len(links) <= 2 * most:
        step = links[-1]
        further = step.select("tree", F.col("node").alias("above"), F.col("above").alias("_top"))
        links.append(stored(step.join(further, ["tree", "above"]).select("tree", "node", F.col("_top").alias("above"))))
    looped = links.pop()  # links longer than any path: empty unless there are cycles
    inner = links[0].select("tree", F.col("above").alias("node")) if links else looped.select("tree", "node")
    paths = nodes.select("tree", "node").join(inner, ["tree", "node"], "left_anti") \
        .join(looped.select("tree", "node"), ["tree", "node"], "left_anti") \
        .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("up"))
    for k in reversed(range(len(links))):
        higher = paths.join(links[k], ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + 2 ** k).alias("up"))
        paths = stored(paths.unionByName(higher))  # else every step would plan all earlier ones twice
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``messages`` has tree, node (unique in its tree, not null), parent, role,
    text and score.  Branches of a tree are ranked by their mean score, then by
    leaf; the best ``branches`` are kept (all by default).  ``loss_spans`` lists
    (start, length) in code points of the assistant's texts inside
    ``formatted``, without any control string.  Null roles and texts are empty;
    nodes without a tree make up one tree.
    """
    # A struct equals another with the same null in it, so joins keep nodes without a tree.
    messages = messages.withColumn("tree", F.struct("tree"))
    paths = root_paths(messages.select("tree", "node", "parent"))
    if branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        mean = paths.join(messages.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(
            F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
        chosen = mean.withColumn("_nth", F.row_number().over(best)).where(F.col("_nth") <= branches)
        paths = paths.join(chosen, ["tree", "leaf"], "left_semi")
    said = messages.select("tree", "node",
                           F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)).alias("_head"),
                           escaped(F.col("text")).alias("_text"), (F.col("role") == LOSS_ROLE).alias("_loss"))
    rows = paths.join(said, ["tree", "node"])
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("_head") + F.length("_text") + len(END)
    rows = rows.withColumn("_start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("_head"))
    span = F.when(F.col("_loss"), F.struct(F.col("_start").alias("start"), F.length("_text").alias("length")))
    turn = F.struct((-F.col("up")).alias("at"), F.concat("_head", "_text", F.lit(END)).alias("said"))
    out = rows.groupBy("tree", "leaf").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(turn)).alias("_turns"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return out.select("tree.tree", "leaf", "n_turns", F.array_join("_turns.said", "").alias("formatted"), "loss_spans")


def parsed_turns(formatted: Column | str) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    def quoted(mark: str) -> str:
        return mark.replace("|", r"\|")

    def turn(part: Column) -> Column:
        halves = F.split(part, quoted(TEXT), -1)
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    parts = F.split(formatted, quoted(END) + "(?=" + quoted(TURN) + "|$)", -1)
    parts = F.filter(parts, lambda p: p != "")
    return F.transform(parts, lambda p: turn(F.substr(p, F.lit(len(TURN) + 1))))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask."""
    return F.transform(spans, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"])))
