"""Session settings and the shared scratch folder.

Jobs that must cut lineage or keep intermediate files write them below the
cluster's checkpoint folder (``spark.checkpoint.dir``), which every executor
can reach.  The folder is read from the session; nothing here invents a
machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the reports at any scale: adaptive execution re-plans
# shuffles from runtime sizes (coalescing small partitions, splitting skewed
# ones, turning joins into broadcasts only when the measured side is small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (line deduplication, running totals) in RocksDB, on
    # local disk with changelog checkpoints, instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradewind",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Looks at ``spark.checkpoint.dir`` first, then at the folder set on the
    SparkContext.  Raises if neither is set: callers must name a folder that
    all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder that "
            "every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint folder, for one run."""
    return f"{checkpoint_root(spark)}/tradewind/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf).exists(jpath)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that Spark has written completely."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return [str(x.getPath().getParent()) for x in found or []]
