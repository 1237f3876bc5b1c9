"""Shared steps of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

#: Stands for a missing document id inside the operators: larger than any id.
NO_ID = (1 << 63) - 1

#: Bytes of text that a worker handles at once in byte-wise NumPy steps.
CHUNK_BYTES = 2_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, whatever
    executors are lost meanwhile.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns that operators read, as ``doc_id`` (never null)
    and ``text`` (null as empty)."""
    return docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def row_hash(doc_id: Column, text: Column) -> Column:
    """Tells rows of one document id apart. Among billions of rows some hashes
    of different documents are equal, so it names a row only beside the id."""
    return F.xxhash64(doc_id, text)


def with_row_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_id``, ``doc_id`` and ``text``; rows are the same if alike in ``doc_id`` and ``row_id``."""
    rows = id_and_text(docs, id_col, text_col)
    return rows.select(row_hash(rows.doc_id, rows.text).alias("row_id"), "doc_id", "text")


def restore_id(df: DataFrame, *columns: str) -> DataFrame:
    """Turn the stand-in for a missing id back into null."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in columns or ("doc_id",)})


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column without nulls."""
    wide = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def chunks(texts: list[bytes], most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``most`` bytes; a longer text
    forms a run of its own."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > most:
            yield slice(start, i)
            start, held = i, 0
        held += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser of a common hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
