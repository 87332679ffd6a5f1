"""Tables whose rows change: copy-on-write of the parts that a change touches.

A table is cut into parts, small enough to be rewritten.  A change writes only
the parts it touches, as a load of its own, and then appends to the list of
parts which load now holds them; that list is the commit.  Readers open exactly
the folders that the list names, so a failed change leaves no trace, and one
that changes nothing writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.sources import store

PART = "part"


def _list_name(table: str) -> str:
    return f"{table}_parts"


def current_parts(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The load that holds each part; one entry per part, so the list is short."""
    listed = store.committed(spark, root, _list_name(table))
    if listed is None:
        return {}
    newest = Window.partitionBy(PART).orderBy(F.desc("change"))
    return dict(listed.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(PART, "load").collect())


def read_parts(spark: SparkSession, root: str, table: str, only: list[str] | None = None) -> DataFrame | None:
    """The table's rows as last committed, or only some of its parts; None if there are none."""
    folder = store.table_folder(root, table)
    paths = [f"{folder}/load_id={load}/{PART}={part}" for part, load in current_parts(spark, root, table).items() if only is None or part in only]
    return spark.read.option("basePath", folder).parquet(*paths).drop("load_id") if paths else None


def replace_parts(spark: SparkSession, rows: DataFrame, root: str, table: str, load_id: str) -> None:
    """Write ``rows``, which have all rows of the parts they belong to, and make them the current ones."""
    path = f"{store.table_folder(root, table)}/load_id={load_id}"
    rows.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(path)
    listed = store.committed(spark, root, _list_name(table))
    change = 1 + (0 if listed is None else listed.agg(F.coalesce(F.max("change"), F.lit(0))).first()[0])
    written = spark.read.parquet(path).select(F.col(PART).cast("string").alias(PART)).distinct()
    log = written.select(PART, F.lit(load_id).alias("load"), F.lit(change).cast("long").alias("change"))
    store.write_load(spark, log.coalesce(1), root, _list_name(table), load_id)
    store.commit_load(spark, root, load_id, [_list_name(table)])
