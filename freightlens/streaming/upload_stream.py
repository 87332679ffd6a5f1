"""Labelled uploads added to the training set and the route baselines as they come in."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightlens.plans.uploads import add_to_baselines


def start_upload_stream(spark: SparkSession, upload_rows: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add a stream of uploaded rows to the store at ``root``.

    Rows that the store has, from a file sent twice or a batch repeated after a crash, add nothing.
    """
    prefix = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def add(batch: DataFrame, batch_id: int) -> None:
        add_to_baselines(spark, batch, root, f"{prefix}-{batch_id}")

    writer = upload_rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
