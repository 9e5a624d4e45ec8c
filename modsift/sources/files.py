"""File sources: labelled-data splits, CSV exports, and template lists in JSON.

These readers turn files as they are published upstream into the table
layouts the jobs read (``labelled_messages``, ``scam_templates``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modsift.functions.text import decimal_number
from modsift.operators.dataset import REQUIRED_SOURCE, MissingColumns, number_label
from modsift.operators.ordered import running_total
from modsift.sources.stored import stored
from modsift.sources.tables import SCHEMAS

# Cells that stand for a missing value in exported files, exactly as written.
MISSING_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                   "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
MOST_COLUMNS = 100


def load_splits(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """All splits concatenated by column name (missing columns null), each row tagged ``_source_split``.

    Raises ``ValueError`` when no split is given.
    """
    if not paths:
        raise ValueError("no dataset splits to load")
    frames = [
        spark.read.format(fmt).load(path).withColumn("_source_split", F.lit(name))
        for name, path in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


class CsvFolder:
    """All records of the CSV files under a folder, whose columns are matched by the names in each file's first record.

    ``records`` has ``file``, ``position`` (from 0, over all files in the order
    of their paths), and ``cells`` and ``names`` side by side.  However many
    files and headers there are, they are read in one plan.  Cells keep their
    line breaks, quotes and blanks; markers of missing values are null.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        cells = [f"c{k}" for k in range(MOST_COLUMNS)]
        raw = spark.read.schema(", ".join(f"{c} string" for c in cells)).option("multiLine", True).option("escape", '"') \
            .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).csv(folder)
        # A file with line breaks in its cells is read by one task, in order.
        raw = stored(raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_at"),
                                F.array(*cells).alias("cells")))
        names = F.transform("cells", lambda name: F.regexp_replace(name, "^\ufeff", ""))
        firsts = stored(raw.groupBy("file").agg(F.min("_at").alias("_at"), (F.count("*") - 1).alias("_records")))
        firsts = running_total(firsts, [F.col("file")], F.col("_records"), "_end")
        self.headers = stored(raw.join(firsts, ["file", "_at"]).select(
            "file", F.col("_at").alias("_first"), (F.col("_end") - F.col("_records")).alias("_before"), names.alias("names")))
        widest = self.headers.agg(F.max(F.element_at("names", -1))).first()[0]
        if self.headers.isEmpty():
            raise FileNotFoundError(f"no CSV records under {folder}")
        if widest is not None:
            raise ValueError(f"files may have up to {MOST_COLUMNS - 1} columns")
        # The records of a file have consecutive numbers, so none is sorted or moved to be counted.
        position = F.col("_before") + F.col("_at") - F.col("_first") - 1
        self.records = raw.join(self.headers, "file").where(F.col("_at") > F.col("_first")).select(
            "file", position.alias("position"), "cells", "names")

    def has(self, column: str) -> bool:
        """Whether any file has the column."""
        return not self.headers.where(F.array_contains("names", column)).isEmpty()

    def cell(self, column: str) -> Column:
        """A record's value of the column; null in files without it."""
        value = F.get("cells", (F.array_position("names", column) - 1).cast("int"))
        return F.when(~value.isin(MISSING_MARKERS), value)


def load_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of a published corpus in the layout of the labelled corpus; ``row_id`` is a record's position.

    No record is dropped or merged.  A file whose labels are all numbers has a
    number column: only their whole part counts, 1 or 0.  Fails if there is no
    file, or no file has the text or the label column.
    """
    files = CsvFolder(spark, folder)
    missing = [c for c in REQUIRED_SOURCE if c != "row_id" and not files.has(c)]
    if missing:
        raise MissingColumns(f"labelled files lack required columns: {missing}")
    types = {f.name: f.dataType for f in SCHEMAS["labelled_messages"].fields}
    rows = stored(files.records.select("file", F.col("position").alias("row_id"), *[
        files.cell(c).alias(c) for c in types if c not in ("row_id", "source_split")]))
    number = decimal_number(F.col("lable"))
    numeric = stored(rows.groupBy("file").agg(F.bool_and(F.col("lable").isNull() | number.isNotNull()).alias("_numbers")))

    def typed(name: str) -> Column:
        value = F.col(name)
        if name == "lable":
            return F.when(F.col("_numbers"), number_label(number)).otherwise(value)
        if isinstance(types[name], T.IntegerType):
            return decimal_number(value).try_cast("int")
        return value.try_cast(types[name])

    return rows.join(numeric, "file").select(
        "row_id", F.regexp_extract("file", r"([^/]*)\.csv$", 1).alias("source_split"),
        *[typed(c).alias(c) for c in types if c not in ("row_id", "source_split")])


TEMPLATE_LIST = T.ArrayType(T.StructType([T.StructField("category", T.StringType()),
                                          T.StructField("text", T.StringType())]))
TEMPLATE_MAP = T.MapType(T.StringType(), T.ArrayType(T.StringType()))


def load_templates_json(spark: SparkSession, path: str) -> DataFrame:
    """Scam templates from one JSON document: a list of {category, text}, or a map category -> [texts].

    ``template_idx`` is the position in the document (list order, or map
    order then list order), which decides ties between equally similar
    templates.
    """
    raw = spark.read.text(path, wholetext=True).select(F.trim("value").alias("doc"))
    as_list = F.from_json("doc", TEMPLATE_LIST)
    as_map = F.from_json("doc", TEMPLATE_MAP)
    entries = F.when(F.col("doc").startswith("["), as_list).otherwise(
        F.flatten(F.transform(F.map_entries(as_map),
                              lambda e: F.transform(e["value"], lambda t: F.struct(e["key"].alias("category"),
                                                                                   t.alias("text"))))))
    return raw.select(F.posexplode(entries).alias("template_idx", "t")).select(
        F.col("template_idx").cast("int"), F.col("t.category").alias("category"), F.col("t.text").alias("text"))
