"""Drop-folder listings from file metadata (file contents are not read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.text import file_stem


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Path, name, modification time and size of the files in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("bytes"),
    )


def newest_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The most recently modified file (ties: greatest name), the one a single-file load takes."""
    pick = list_files(spark, folder, pattern).select(F.max(F.struct("modified_at", "file_name", "path")).alias("p"))
    return pick.select("p.path", "p.file_name", "p.modified_at")


def route_folder(spark: SparkSession, folder: str, known_tables: list[str], pattern: str = "*") -> DataFrame:
    """Target table of every file of a folder: its stem when a table of that name exists."""
    files = list_files(spark, folder, pattern)
    stem = file_stem(F.col("file_name"))
    target = F.when(stem.isin(*known_tables), stem)
    return files.select("path", "file_name", stem.alias("stem"), target.alias("target_table"), target.isNotNull().alias("routed"))
