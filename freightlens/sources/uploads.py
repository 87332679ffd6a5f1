"""Readers for uploaded files: labelled trip uploads and port coordinate maps.

Uploads arrive as CSV (or text with a CSV layout) or Parquet with column names
spelled many ways (``PolCode``, ``POL``, ``pol_code`` ...).  Every column is
read as text, renamed to its canonical name case-insensitively, and typed with
``try_cast`` so a bad value becomes NULL instead of failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Holds lines whose number of fields is wrong.
UNPARSED = "_unparsed"
# Canonical upload columns, their types and the header spellings accepted for them.
UPLOAD_COLUMNS = {
    "trip_id": ("string", ["trip_id", "tripid"]),
    "pol_code": ("string", ["pol_code", "polcode", "pol", "port_of_dep"]),
    "pod_code": ("string", ["pod_code", "podcode", "pod", "port_of_arr"]),
    "mode_of_transport": ("string", ["mode_of_transport", "modeoftransport", "mode"]),
    "carrier": ("string", ["carrier", "carrier_scac_code"]),
    "trip_atd": ("date", ["trip_atd", "atd", "departure_date"]),
    "actual_duration_hours": ("double", ["actual_duration_hours", "actualdurationhours", "duration_hours"]),
}


def _found_columns(df: DataFrame) -> dict[str, Column]:
    """Canonical name -> column of ``df`` with one of its spellings, in any case; NULL if there is none."""
    lower = {c.lower(): c for c in df.columns}
    found = {name: next((lower[s] for s in spellings if s in lower), None) for name, (_, spellings) in UPLOAD_COLUMNS.items()}
    return {name: F.col(f"`{column}`") if column else F.lit(None) for name, column in found.items()}


def canonical_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename known spellings to canonical names (case-insensitive), type them, add missing ones as NULL."""
    cols = [F.col(c) for c in (keep or [])]
    for name, value in _found_columns(df).items():
        cols.append(value.cast("string").try_cast(UPLOAD_COLUMNS[name][0]).alias(name))
    return df.select(*cols)


def read_upload(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """A labelled upload file (CSV, text in CSV layout, or Parquet) as its file name plus canonical typed columns."""
    if file_format == "parquet":
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    named = raw.withColumn("upload_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
    return canonical_columns(named, keep=["upload_file"])


def _upload_rows(raw: DataFrame) -> DataFrame:
    """Typed upload columns, the file's name, and ``reasons``: what keeps the line from being read."""
    name = F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1).alias("file")
    listed = next((F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")) for c in raw.columns if c.lower() == "upload_file"), F.lit(None))
    values = {column: F.nullif(value.cast("string"), F.lit("")) for column, value in _found_columns(raw).items()}
    typed = {column: value.try_cast(UPLOAD_COLUMNS[column][0]) for column, value in values.items()}
    wrong = [
        F.when(values[c].isNotNull() & typed[c].isNull(), F.concat(F.lit(f"{c} is no {UPLOAD_COLUMNS[c][0]}: "), values[c])) for c in typed
    ]
    broken = F.when(F.col(UNPARSED).isNotNull(), F.lit("wrong number of fields")) if UNPARSED in raw.columns else F.lit(None)
    reasons = F.array_compact(F.array(broken.cast("string"), *wrong)).alias("reasons")
    upload_file = F.coalesce(listed.cast("string"), name).alias("upload_file")
    return raw.select(name, upload_file, *[value.alias(column) for column, value in typed.items()], reasons)


def read_upload_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of all CSV, text (.txt) and Parquet uploads below a folder.

    Columns are found by name, in any case and order; files of one kind share
    their header.  Empty text becomes NULL, all other text stays as it is.
    Quoted line breaks belong to their field, so a CSV file is read by one task.
    A line with a missing or surplus field, or a value of another type, is left
    out and reported with its ``file`` and ``reason``.
    """
    found = []
    for kind in ("csv", "txt", "parquet"):
        reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{kind}")
        try:
            if kind == "parquet":
                raw = reader.parquet(folder)
            else:
                reader = reader.options(header=True, multiLine=True, escape='"', enforceSchema=False, columnNameOfCorruptRecord=UNPARSED)
                fields = [T.StructField(name, T.StringType()) for name in [*reader.csv(folder).columns, UNPARSED]]
                raw = reader.schema(T.StructType(fields)).csv(folder)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            continue  # no file of this kind
        found.append(_upload_rows(raw))
    if not found:
        raise FileNotFoundError(f"no upload files below {folder}")
    rows = reduce(DataFrame.union, found)
    good = rows.where(F.size("reasons") == 0).select("upload_file", *UPLOAD_COLUMNS)
    return good, rows.where(F.size("reasons") > 0).select("file", F.array_join("reasons", "; ").alias("reason"))


def read_port_map(spark: SparkSession, path: str) -> DataFrame:
    """Ports from a JSON object mapping code -> {lat, lon}, one row per code."""
    doc = spark.read.option("wholetext", True).text(path)
    parsed = doc.select(F.explode(F.from_json("value", "map<string,struct<lat:double,lon:double>>")).alias("port_code", "p"))
    return parsed.select("port_code", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
