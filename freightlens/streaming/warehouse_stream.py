"""Extract files streamed from a drop folder into the warehouse.

Each micro-batch loads its files into the trip fact and the three dimensions as
one unit: all of them show the batch, or none does.  A batch repeated after a
crash finds its load committed, and a file that arrives again under another
name is on the list of loaded files, so neither changes anything.  Once the next
batch begins, the file source moves finished files to the archive folder as they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from freightlens.operators.warehouse import LOADED_FILES, load_ready_files
from freightlens.sources import store


def start_warehouse_stream(
    spark: SparkSession,
    files: str,
    schema: StructType,
    registries: tuple[DataFrame, DataFrame, DataFrame],
    root: str,
    archive: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading Parquet extracts that match the pattern ``files``; returns the running query.

    ``registries`` are the carriers, vessels and ports known beforehand.  Files
    of a batch move to ``archive`` when the next batch begins.
    """
    prefix = hashlib.md5(checkpoint.encode()).hexdigest()[:12]
    options = {"maxFilesPerTrigger": files_per_batch, "cleanSource": "archive", "sourceArchiveDir": archive}
    extracts = spark.readStream.schema(schema).options(**options).parquet(files)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Files loaded before change nothing, so their lines are neither held nor checked again.
        batch = store.new_rows(spark, batch, root, LOADED_FILES, ["source_file"]).persist()
        load_ready_files(spark, batch, *registries, root, f"{prefix}-{batch_id}")
        batch.unpersist()

    writer = extracts.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
