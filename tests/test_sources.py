"""File sources: split union, CSV folder with missing markers, template JSON in both forms."""

import json
import os

import pandas as pd
import pytest

from modsift.operators.dataset import MissingColumns
from modsift.plans.dataset import clean_dataset, import_labelled_files
from modsift.sources.files import CsvFolder, load_labelled_files, load_splits, load_templates_json


def test_load_splits_unions_by_name(spark, tmp_path):
    a = pd.DataFrame({"lable": ["scam"], "msg_content": ["win"], "num_roles": [2]})
    b = pd.DataFrame({"msg_content": ["hi"], "lable": ["ham"], "has_link": [True]})
    a.to_parquet(tmp_path / "train.parquet")
    b.to_parquet(tmp_path / "test.parquet")
    df = load_splits(spark, {"train": str(tmp_path / "train.parquet"), "test": str(tmp_path / "test.parquet")})
    rows = {r["_source_split"]: r.asDict() for r in df.collect()}
    assert rows["train"]["num_roles"] == 2 and rows["train"]["has_link"] is None
    assert rows["test"]["lable"] == "ham" and rows["test"]["num_roles"] is None
    with pytest.raises(ValueError):
        load_splits(spark, {})


def test_import_labelled_files(spark, tmp_path):
    # Made-up export files: columns in different orders, quoted cells, missing-value markers, labels as text and as numbers.
    files = tmp_path / "files"
    os.makedirs(files / "more")
    (files / "b.csv").write_text('lable,msg_content,num_roles\nscam,"line one\nline ""two"", three",2\nNA,hello,\n1.0,  null ,x\n')
    (files / "a.csv").write_text("msg_content,extra,lable\nNone,1,1.9\nhi,2,0.7\nhi,2,\nna,3,2\nyo,,-1.0\n")
    (files / "more" / "c.csv").write_text("has_link,msg_content\ntrue,last\n")
    (files / "notes.txt").write_text("ignored")
    rows = import_labelled_files(spark, str(files), str(tmp_path / "out")).orderBy("row_id").collect()
    assert [(r["row_id"], r["text"], r["label"], r["num_roles"], r["has_link"]) for r in rows] == [
        (0, None, 1, None, None), (1, "hi", 0, None, None), (2, "hi", None, None, None), (3, "na", None, None, None),
        (4, "yo", None, None, None), (5, 'line one\nline "two", three', 1, 2, None), (6, "hello", None, None, None),
        (7, "  null ", None, None, None), (8, "last", None, None, True)]
    assert clean_dataset(spark, str(tmp_path / "out")).count() == 2
    empty, partial = tmp_path / "empty", tmp_path / "partial"
    os.makedirs(empty)
    os.makedirs(partial)
    (partial / "a.csv").write_text("msg_content\nhi\n")
    with pytest.raises(FileNotFoundError):
        load_labelled_files(spark, str(empty))
    with pytest.raises(MissingColumns):
        load_labelled_files(spark, str(partial))


def test_load_templates_both_forms(spark, tmp_path):
    listed = [{"category": "giveaway", "text": "Free laptop"}, {"category": "crypto", "text": "Claim tokens"}]
    mapped = {"giveaway": ["Free laptop", "Free phone"], "crypto": ["Claim tokens"]}
    (tmp_path / "list.json").write_text(json.dumps(listed, indent=2))
    (tmp_path / "map.json").write_text(json.dumps(mapped))
    a = [tuple(r) for r in load_templates_json(spark, str(tmp_path / "list.json")).orderBy("template_idx").collect()]
    b = [tuple(r) for r in load_templates_json(spark, str(tmp_path / "map.json")).orderBy("template_idx").collect()]
    assert a == [(0, "giveaway", "Free laptop"), (1, "crypto", "Claim tokens")]
    assert b == [(0, "giveaway", "Free laptop"), (1, "giveaway", "Free phone"), (2, "crypto", "Claim tokens")]


def test_csv_records_are_numbered_where_they_lie(spark, tmp_path):
    # Made-up files of different lengths.
    for k, size in enumerate([3, 1, 4]):
        (tmp_path / f"{k}.csv").write_text("lable,msg_content\n" + "".join(f"ham,text {k} {i}\n" for i in range(size)))
    records = CsvFolder(spark, str(tmp_path)).records
    assert "Window" not in records._jdf.queryExecution().executedPlan().toString()
    assert [r["cells"][1] for r in records.orderBy("position").collect()] == [f"text {k} {i}" for k, n in enumerate([3, 1, 4]) for i in range(n)]
    assert [r["position"] for r in records.orderBy("position").collect()] == list(range(8))
