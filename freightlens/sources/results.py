"""Result sinks: run-stamped result tables with read-back verification, versioned lookup sets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_RUN_ROWS = 50


def write_run(spark: SparkSession, rows: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Write one run's result rows into the ``run_id=<id>`` partition and verify by re-counting.

    The partition path is built from the run id as data, never from row
    values; a count mismatch between what was written and what is read back
    fails the run.  The rows are persisted so they are computed once for both
    the count and the write.
    """
    path = f"{folder.rstrip('/')}/run_id={run_id}"
    staged = rows.persist()
    expected = staged.count()
    staged.write.mode("overwrite").parquet(path)
    staged.unpersist()
    back = spark.read.parquet(path)
    got = back.count()
    if expected != got:
        raise RuntimeError(f"run {run_id}: wrote {expected} rows but read back {got}")
    return back


def latest_run(spark: SparkSession, folder: str, minimum: int = MIN_RUN_ROWS) -> DataFrame:
    """Row count of the latest run (greatest run id) and whether it reaches ``minimum``."""
    runs = spark.read.parquet(folder).withColumn("run_id", F.col("run_id").cast("string"))
    per_run = runs.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    latest = per_run.select(F.max("run_id")).scalar()
    return per_run.where(F.col("run_id") == latest).select("run_id", "rows", (F.col("rows") >= minimum).alias("success"))


def write_lookup_set(spark: SparkSession, folder: str, artefacts: dict[str, DataFrame]) -> tuple[str, DataFrame]:
    """Write a set of lookup tables as one version and publish it atomically.

    Every artefact goes under ``<folder>/v=<stamp>/<name>``; the version is
    published by appending one row to ``<folder>/_current`` after all writes,
    so readers following the latest published version see a whole set.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    version = stamp.strftime("%Y%m%dT%H%M%S%f")
    base = f"{folder.rstrip('/')}/v={version}"
    counts = []
    for name, df in artefacts.items():
        df.withColumn("refreshed_at", F.lit(stamp).cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{base}/{name}")
        counts.append((name, spark.read.parquet(f"{base}/{name}").count()))
    published = spark.createDataFrame([(version, stamp)], "version string, published_at timestamp_ntz")
    published.write.mode("append").parquet(f"{folder.rstrip('/')}/_current")
    return version, spark.createDataFrame(counts, "artefact string, rows bigint")


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An artefact of the latest published lookup version."""
    version = spark.read.parquet(f"{folder.rstrip('/')}/_current").select(F.max("version")).first()[0]
    return spark.read.parquet(f"{folder.rstrip('/')}/v={version}/{name}")
