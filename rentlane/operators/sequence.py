"""Row numbers, consecutive ids and running sums that scale with skew.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task, and ``Window.partitionBy(key)`` moves every row of a key into one task,
so a key that holds a third of a table stalls the job. These helpers instead
range-partition on (key, order), which cuts even a single hot key into
balanced slices, number rows inside each slice, and add per-slice offsets
computed from small per-slice counts.

The numbered rows are checkpointed once, so a lost executor cannot
renumber them when a later stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _as_sort(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _numbered_slices(df: DataFrame, by: Sequence[str], order: Sequence,
                     partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)  # fail early without a shared work folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in by] + [_as_sort(c) for c in order]
    # Range partitioning samples its input before the shuffle; keeping the
    # input for the duration spares computing the upstream plan twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    x = (kept.repartitionByRange(n, *sort_cols)
         .sortWithinPartitions(*sort_cols)
         .withColumn("_seq_mid", F.monotonically_increasing_id()))
    x = x.checkpoint(eager=True)
    kept.unpersist()
    return (x.withColumn("_seq_pid", F.shiftright("_seq_mid", _LOCAL_BITS))
             .withColumn("_seq_loc", F.col("_seq_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))


def _join_slice_stats(x: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    s = stats
    renamed = {k: f"_seq_s_{k}" for k in by}
    for k, r in renamed.items():
        s = s.withColumnRenamed(k, r)
    cond = F.col("_seq_pid") == F.col("_seq_s_pid")
    for k, r in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    s = s.withColumnRenamed("_seq_pid", "_seq_s_pid")
    if not by:
        # One row per slice: bounded by the partition count, safe to broadcast.
        s = F.broadcast(s)
    out = x.join(s, cond, "inner")
    return out.drop("_seq_s_pid", *renamed.values())


def ordinal(df: DataFrame, order: Sequence, by: Sequence[str] = (),
            name: str = "position", start: int = 1,
            partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, separately per ``by``.

    ``order`` must make the order total (end it with a unique column), or
    ties get an arbitrary but stable order. Returns ``df`` plus ``name``.
    """
    by = list(by)
    x = _numbered_slices(df, by, order, partitions)
    if not by:
        counts = x.groupBy("_seq_pid").agg(F.count(F.lit(1)).alias("_seq_n"))
        w = Window.orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
        stats = counts.select("_seq_pid", F.coalesce(F.sum("_seq_n").over(w), F.lit(0)).alias("_seq_before"),
                              F.lit(0).cast("long").alias("_seq_first"))
    else:
        per = x.groupBy("_seq_pid", *by).agg(F.min("_seq_loc").alias("_seq_first"),
                                         F.count(F.lit(1)).alias("_seq_n"))
        w = Window.partitionBy(*by).orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
        stats = per.select("_seq_pid", *by, "_seq_first",
                           F.coalesce(F.sum("_seq_n").over(w), F.lit(0)).alias("_seq_before"))
    out = _join_slice_stats(x, stats, by)
    pos = F.col("_seq_before") + F.col("_seq_loc") - F.col("_seq_first") + F.lit(start)
    return out.withColumn(name, pos.cast("long")).drop("_seq_mid", "_seq_pid", "_seq_loc", "_seq_first", "_seq_before", "_seq_n")


def running_sum(df: DataFrame, value: str | Column, order: Sequence,
                by: Sequence[str] = (), name: str = "running",
                partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` in ``order``, separately per ``by``.

    Null values count as 0. ``order`` must be total within ``by``.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    x = _numbered_slices(df.withColumn("_seq_v", F.coalesce(v, F.lit(0))), by, order, partitions)
    w_local = (Window.partitionBy("_seq_pid", *by).orderBy("_seq_mid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_seq_local", F.sum("_seq_v").over(w_local))
    per = x.groupBy("_seq_pid", *by).agg(F.sum("_seq_v").alias("_seq_total"))
    w = Window.partitionBy(*by).orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = per.select("_seq_pid", *by, F.coalesce(F.sum("_seq_total").over(w), F.lit(0)).alias("_seq_before"))
    out = _join_slice_stats(x, stats, by)
    return (out.withColumn(name, (F.col("_seq_before") + F.col("_seq_local")).cast("long"))
               .drop("_seq_mid", "_seq_pid", "_seq_loc", "_seq_v", "_seq_local", "_seq_before"))


def assign_ids(rows: DataFrame, floor: Column | int, order: Sequence,
               name: str = "new_id") -> DataFrame:
    """Consecutive ids ``floor+1, floor+2, ...`` in ``order``.

    ``floor`` is usually the target table's largest id (a one-value
    aggregate). Ids never reuse an existing id and have no gaps.
    """
    numbered = ordinal(rows, order, name="_pos")
    base = F.lit(floor) if isinstance(floor, int) else floor
    return numbered.withColumn(name, (base + F.col("_pos")).cast("long")).drop("_pos")


def max_id(df: DataFrame, column: str) -> Column:
    """The largest id of a table as a scalar subquery, 0 for an empty table."""
    return df.select(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()


def assign_ids_above(rows: DataFrame, table: DataFrame, id_col: str,
                     order: Sequence, name: str = "new_id") -> DataFrame:
    """``assign_ids`` with the floor taken from ``table``'s largest ``id_col``.

    The floor is a scalar subquery, evaluated once.
    """
    return assign_ids(rows, max_id(table, id_col), order, name)
