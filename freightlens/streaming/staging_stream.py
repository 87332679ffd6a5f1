"""Drop-folder ingest as a Structured Streaming file stream.

The file source discovers new extract files (a file name already processed is
never picked again: the source keeps its seen-file log in the checkpoint).
Each micro-batch hands its file paths (one small row per file, read without the
file's content) to the same gate-and-load job as the batch ingest, with the
micro-batch id as load id.
A restart replays an unfinished micro-batch under the same load id; a load id
already committed loads nothing, so files are neither lost nor loaded twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightlens.sources.ingest import ingest_files

# The fixed columns of Spark's binary file source, which opens a file only if its content is selected.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_staging_stream(
    spark: SparkSession,
    drop_folder: str,
    root: str,
    archive: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; returns the running query."""
    prefix = hashlib.md5(checkpoint.encode()).hexdigest()[:12]
    files = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(drop_folder)
        .select("path")
    )

    def load_batch(batch, batch_id: int) -> None:
        paths = sorted({r.path for r in batch.collect()})
        if paths:
            ingest_files(spark, paths, root, archive, f"{prefix}-{batch_id}")

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
