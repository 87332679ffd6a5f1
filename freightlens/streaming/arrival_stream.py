"""Arrival reports written back to the stored predictions as they come in."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightlens.operators.arrival_history import apply_reports


def start_arrival_stream(spark: SparkSession, reports: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge a stream of reports into the predictions stored at ``root``.

    A batch that is repeated after a crash finds its reports in the table and changes nothing.
    """
    prefix = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_reports(spark, batch, root, f"{prefix}-{batch_id}")

    writer = reports.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
