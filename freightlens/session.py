"""Session helpers: recommended settings and the shared work folder.

Jobs that write tables (warehouse loads, model artefacts, stream checkpoints)
put them below the folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; the library never invents a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall clock for timestamp_ntz data,
# ANSI arithmetic, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpointed frames (distributed positions, materialised inputs) are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "freightlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of the cluster (``spark.checkpoint.dir``).

    A checkpoint folder already registered on the SparkContext is accepted
    too.  The folder is also registered as the RDD checkpoint folder so
    ``DataFrame.checkpoint`` can cut long lineages.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/freightlens/{purpose}/{uuid.uuid4().hex}"


MAX_SHUFFLE_PARTITIONS = 60_000


def scale_conf(
    input_bytes: int,
    executors: int,
    cores_per_executor: int,
    target_partition_mb: int = 256,
    shuffled_fraction: float = 0.3,
) -> dict[str, str]:
    """Shuffle and scan sizing for a given input size and cluster shape.

    Jobs shuffle only the columns they use, so the shuffled volume is taken
    as ``shuffled_fraction`` of the input.  The initial shuffle partition count
    aims at ``target_partition_mb`` per task, never below two waves of the
    cluster's cores and never above ``MAX_SHUFFLE_PARTITIONS`` (the number of
    shuffle blocks grows with map tasks times reducers).  Adaptive execution
    then coalesces small partitions and splits skewed ones around the same
    advisory size; file splits are capped so a scan task reads a bounded slice.
    """
    cores = max(1, executors * cores_per_executor)
    by_size = int(-(-input_bytes * shuffled_fraction // (target_partition_mb * 1024 * 1024)))
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * cores, by_size))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * target_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }
