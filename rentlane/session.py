"""Session settings and the shared work folder.

The library never invents a machine-local scratch folder: intermediate
tables that cut lineage go under ``spark.checkpoint.dir`` (or the folder the
session's SparkContext was given with ``setCheckpointDir``), which on a
cluster is a shared, fault-tolerant file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time, ANSI semantics, and adaptive
# execution so joins switch to broadcast only when the measured side is small
# and skewed shuffle partitions are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "rentlane",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the session has none yet, so a
    cluster-wide setting always wins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for intermediate tables, from the session.

    Reads ``spark.checkpoint.dir`` from the configuration, else the folder
    set on the SparkContext. A session in local mode without either gets a
    fresh folder of its own (there is only one machine); on a cluster a
    missing setting is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root and required and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rentlane-work-")
    if root and sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    if not root and required:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir for the session")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/rentlane-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
