"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlens.session import run_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once, written below ``spark.checkpoint.dir`` and read back."""
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
