"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, folds: int):
    """CRC-32 of a column's decimal text modulo ``folds``, to hold rows out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents.

    Leaves out the fold ``held_out`` and rows without a label. ``docs`` has
    ``doc_id`` and ``text``. The choice follows a hash of the id, so it is the
    same in every run and has both labels in their own proportions.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
                          & (remainder("doc_id", folds) != held_out))
    chosen = (usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # Ids and labels of a bounded number of rows: small enough for every task.
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
