"""Formats with fewer surrogates than there are entities; all entities are made up for the test."""

import string

import pytest
from pyspark.sql import functions as F

from modsift.llm import surrogates

CROWDS = {
    "one-letter addresses": [f"write to {c}@example.com now" for c in string.ascii_lowercase],
    "five-digit phones": [f"call +1{k:04} now" for k in range(10_000)],
}


@pytest.mark.parametrize("crowd", CROWDS)
def test_short_entities_find_different_surrogates(spark, crowd):
    texts = CROWDS[crowd]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    out = surrogates.replace_personal_data(docs, b"test")
    n, different, replaced, left = out.agg(
        F.count("*"), F.count_distinct("text"), F.sum("n_replaced"), F.count_if(F.col("text").isin(texts[:500]))).first()
    assert (n, different, replaced, left) == (len(texts), len(texts), len(texts), 0)
