"""The search for repeated keys moves few rows, however many tasks share the work."""

from __future__ import annotations

import numpy as np

from rentlane.llm.common import with_row_id
from rentlane.llm.repeats import repeated_keys
from rentlane.llm.substrings import byte_anchors


def rows_made(node) -> list[int]:
    """The number of rows that each Python step of an executed plan returned."""
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return rows_made(node.executedPlan())
    if node.getClass().getSimpleName().endswith("QueryStageExec"):
        return rows_made(node.plan())
    own = [node.metrics().apply("pythonNumRowsReceived").value()] if node.nodeName().startswith("MapInArrow") else []
    children = node.children()
    return own + [n for i in range(children.size()) for n in rows_made(children.apply(i))]


def cut(texts):
    return byte_anchors(texts, 50, np.empty(0, np.uint64))


def test_a_text_gets_its_keys_as_one_row(spark):
    # Neighbours share 20 of their 40 made-up words, so each text has many keys in common with two others.
    texts = [" ".join(f"word{20 * i + k:07}" for k in range(40)) for i in range(3000)]
    rows = with_row_id(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).repartition(8, "row_id")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        known = repeated_keys(rows, cut, across=True)
        found = {r["row_id"]: set(r["keys"]) for r in known.collect()}
        made = rows_made(known._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)

    ids = {r["text"]: r["row_id"] for r in rows.collect()}
    keys = [set(cut([t.encode()]).key.astype(np.int32).tolist()) for t in texts]
    for i, own in enumerate(keys):
        shared = own & set().union(*keys[max(i - 1, 0):i], *keys[i + 1:i + 2])
        assert shared and shared <= found[ids[texts[i]]] <= own
    assert len(made) >= 2 and max(made) <= len(texts)
