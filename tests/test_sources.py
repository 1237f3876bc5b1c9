"""Sources and sinks: the FAQ loader, JSON export, the table store and the
skew-safe numbering helpers."""

from __future__ import annotations

import json
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from rentlane import schemas
from rentlane.operators.sequence import ordinal, running_sum
from rentlane.plans import sources
from rentlane.sources.knowledge_base import load_knowledge_base, load_knowledge_base_lines
from rentlane.sources.store import read_back, read_manifest

from .conftest import data_dir


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_knowledge_base_positions_and_bad_files(spark, scratch_dir):
    # Made-up FAQ entries for the test.
    items = [{"question": "hi", "answer": "Hello!"}, {"question": "no answer"},
             {"question": "", "answer": ""}, {"answer": "no question"},
             {"question": "last", "answer": "x"}]
    good = _write(os.path.join(scratch_dir, "faq.json"), json.dumps(items))
    rows = [tuple(r) for r in load_knowledge_base(spark, good).orderBy("kb_id").collect()]
    assert rows == [(0, "hi", "Hello!"), (2, "", ""), (4, "last", "x")]
    bad = _write(os.path.join(scratch_dir, "bad.json"), '[{"question": "hi", ')
    obj = _write(os.path.join(scratch_dir, "obj.json"), '{"question": "hi", "answer": "x"}')
    assert load_knowledge_base(spark, bad).count() == 0
    assert load_knowledge_base(spark, obj).count() == 0
    assert load_knowledge_base(spark, os.path.join(scratch_dir, "missing.json")).count() == 0


def test_knowledge_base_lines(spark, scratch_dir):
    # Made-up FAQ entries for the test.
    items = [{"kb_id": 0, "question": "hi", "answer": "Hello!"}, {"kb_id": 1, "question": "no answer"},
             {"kb_id": 2, "question": "", "answer": "two\nlines"}]
    path = _write(os.path.join(scratch_dir, "faq.jsonl"), "\n".join(map(json.dumps, items)) + '\n{"kb_id": 3, "que')
    rows = [tuple(r) for r in load_knowledge_base_lines(spark, path).orderBy("kb_id").collect()]
    assert rows == [(0, "hi", "Hello!"), (2, "", "two\nlines")]
    assert load_knowledge_base_lines(spark, os.path.join(scratch_dir, "missing.jsonl")).count() == 0


def test_export_keeps_nulls_and_never_the_password(spark, scratch_dir):
    folder = data_dir("odd")
    out = sources.export_json(spark, folder, os.path.join(scratch_dir, "export-odd"))
    stored = {r["customer_id"]: r for r in
              pd.read_parquet(f"{folder}/customers.parquet").to_dict("records")}
    rows = out.collect()
    assert len(rows) == len(stored)
    for r in rows:
        obj = json.loads(r.json)
        assert set(obj) == {"customer_id", "first_name", "last_name", "email", "phone", "address"}
        want = stored[r.customer_id]
        for k in ("first_name", "email", "address"):
            assert obj[k] == (None if pd.isna(want[k]) else want[k])


def test_store_round_trip(spark, scratch_dir):
    folder = data_dir("odd")
    root = os.path.join(scratch_dir, "store-odd")
    counts = {r.table_name: r.row_count for r in sources.seed_store(spark, folder, root).collect()}
    assert counts["admins"] == 0 and len(counts) == 7
    for name in ["cars", "rentals", "customers"]:
        back = read_back(spark, root, name)
        assert [(f.name, f.dataType) for f in back.schema] == \
            [(f.name, f.dataType) for f in schemas.STORED[name]]
        assert back.count() == counts[name] == len(pd.read_parquet(f"{folder}/{name}.parquet"))
    assert read_manifest(spark, root).count() == 7


def test_ordinal_and_running_sum_match_pandas(spark):
    random.seed(7)
    # A key holding most rows, a null key and ties on the order column.
    data = [(i, random.choice([1, 1, 1, 1, 2, None]), random.randint(0, 20), random.randint(-3, 5))
            for i in range(3000)]
    df = spark.createDataFrame(data, "id long, k long, o long, v long")
    p = pd.DataFrame(data, columns=["id", "k", "o", "v"])
    got = ordinal(df, [F.col("o").desc(), F.col("id").asc()], by=["k"], partitions=16).toPandas()
    p1 = p.sort_values(["o", "id"], ascending=[False, True])
    p1["want"] = p1.groupby(p1.k.fillna(-1)).cumcount() + 1
    m = got.merge(p1, on="id")
    assert (m.position == m.want).all()
    got = running_sum(df, "v", ["o", "id"], by=["k"], partitions=16).toPandas()
    p2 = p.sort_values(["o", "id"])
    p2["want"] = p2.groupby(p2.k.fillna(-1)).v.cumsum()
    m = got.merge(p2, on="id")
    assert (m.running == m.want).all()
