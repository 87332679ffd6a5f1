"""Load-stamped Parquet tables with a commit log.

A warehouse table is a folder partitioned by ``load_id``.  A load writes its
rows into its own partition (overwriting a partial partition left by a failed
attempt of the same load) and becomes visible only when its id is appended to
the ``_loads`` log, after every table of the load is written.  Readers see
committed loads only, so several tables written by one load appear together or
not at all, and a retried load never doubles rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_LOG = "_loads"


def table_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist yet. Load ids are text, whatever they look like."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException:
        return None
    if "load_id" not in found.columns or found.schema["load_id"].dataType == T.StringType():
        return found
    fields = [T.StructField(f.name, T.StringType() if f.name == "load_id" else f.dataType) for f in found.schema]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def committed_loads(spark: SparkSession, root: str) -> DataFrame | None:
    return read_or_none(spark, table_folder(root, LOAD_LOG))


def committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of a table from committed loads only (None when the table does not exist)."""
    rows = read_or_none(spark, table_folder(root, table))
    log = committed_loads(spark, root)
    if rows is None or log is None:
        return None
    # The log holds one row per load, so it stays small enough to broadcast.
    ids = F.broadcast(log.where(F.array_contains("tables", table)).select("load_id").distinct())
    return rows.join(ids, "load_id", "left_semi").drop("load_id")


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_rows(
    spark: SparkSession, df: DataFrame, root: str, table: str, keys: list[str], narrow_by: str | None = None
) -> DataFrame:
    """Rows of ``df`` whose key (NULLs equal) is not yet in the committed table.

    With ``narrow_by`` (a key column whose distinct values in one load are few,
    such as the source file of extract lines) the committed keys are first
    restricted to the values present in ``df`` by a semi join (adaptive
    execution broadcasts the small distinct list once it has measured it), so
    a load compares against the rows of its own files instead of shuffling the
    keys of the whole table.
    """
    existing = committed(spark, root, table)
    if existing is None:
        return df
    old = existing.select(*keys)
    if narrow_by:
        present = df.select(narrow_by).where(F.col(narrow_by).isNotNull()).distinct()
        old = old.join(present, narrow_by, "left_semi")
    return df.join(old, null_safe_match(df, old, keys), "left_anti")


def write_load(spark: SparkSession, df: DataFrame, root: str, table: str, load_id: str) -> DataFrame:
    """Write one load's rows of a table (uncommitted) and return them as read back."""
    put_load(df, root, table, load_id)
    return read_load(spark, root, table, load_id)


def put_load(df: DataFrame, root: str, table: str, load_id: str) -> None:
    """Write one load's rows of a table (uncommitted) without reading them back, which many small loads can't afford."""
    df.write.mode("overwrite").parquet(f"{table_folder(root, table)}/load_id={load_id}")


def read_load(spark: SparkSession, root: str, table: str, load_id: str) -> DataFrame:
    """The rows that one load wrote to a table."""
    return spark.read.parquet(f"{table_folder(root, table)}/load_id={load_id}")


def commit_load(spark: SparkSession, root: str, load_id: str, tables: list[str]) -> None:
    """Make a load visible: append its id to the commit log (the last write of a load)."""
    now = F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    row = spark.range(0, 1, 1, 1).select(F.lit(load_id).alias("load_id"), F.array(*map(F.lit, tables)).alias("tables"), now.alias("committed_at"))
    row.write.mode("append").parquet(table_folder(root, LOAD_LOG))


def is_committed(spark: SparkSession, root: str, load_id: str, tables: list[str]) -> bool:
    """True when the load with this id has committed all of these tables."""
    log = committed_loads(spark, root)
    if log is None:
        return False
    done = log.where(F.col("load_id") == load_id).select(F.explode("tables").alias("name"))
    return done.where(F.col("name").isin(tables)).distinct().count() == len(set(tables))
