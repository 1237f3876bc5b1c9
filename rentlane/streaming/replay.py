"""Landing folders for file streams.

``land_in_order`` replays a stored log as a stream's input: it lands the log as
consecutive time slices. A job that takes the files of one slice per micro-batch
(``one_slice``) then sees the rows in order of time, and the size of a slice, not
that of the log, bounds what a micro-batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a slice that one micro-batch takes comfortably.
SLICE_ROWS = 5_000_000
#: Rows of a file, which one task writes and reads.
FILE_ROWS = 400_000


def _files(rows: int) -> int:
    return -(-rows // FILE_ROWS) or 1


def one_slice(slice_rows: int = SLICE_ROWS) -> dict[str, str]:
    """Source options of a job that reads a folder filled by ``land_in_order``."""
    return {"maxFilesPerTrigger": str(_files(slice_rows))}


def land_in_order(df: DataFrame, folder: str, staging: str, slice_rows: int = SLICE_ROWS,
                  order: tuple[str, ...] = ("ts", "request_id")) -> str:
    """Land ``df`` under ``folder`` in slices of about ``slice_rows`` rows, by
    ``order``; returns the glob that a stream reads.

    The log is sorted into slices once, in parallel, under ``staging``. Each
    slice is then copied from its own files, one after another, since a file
    source takes files by their time of arrival. So every row is read a fixed
    number of times, however many slices there are. All slices have the same
    number of files, by which a job tells them apart.
    """
    spark = df.sparkSession
    rows, files = df.count(), _files(slice_rows)
    slices = -(-rows // slice_rows) or 1
    if slices == 1:
        df.coalesce(_files(rows)).write.parquet(f"{folder}/slice-00000")
        return f"{folder}/*"
    (df.repartitionByRange(slices * files, *order).withColumn("slice", F.floor(F.spark_partition_id() / files).cast("int"))
     .write.partitionBy("slice").parquet(staging))
    # Sampled borders can leave a slice without rows.
    filled = spark.read.parquet(staging).select("slice").distinct().orderBy("slice").collect()
    for (i,) in filled:
        part = spark.read.schema(df.schema).parquet(f"{staging}/slice={i}")
        # Rows are dealt in turn, so each file gets some.
        part = part.repartition(files) if files > 1 else part.coalesce(1)
        part.write.parquet(f"{folder}/slice-{i:05d}")
    return f"{folder}/*"
