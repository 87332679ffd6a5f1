"""Drop-folder ingest of shipment extract CSV files into staging.

Files are read as text so every line keeps its exact line number: the text
source reports the byte offset of each file split, rows of one split arrive in
order inside one task, and the position within the split plus the line counts
of the earlier splits of the same file gives the line number.  No file is ever
read whole by one task or by the driver.

Lines are parsed with a declared all-text schema and typed with ``try_cast``;
a line whose field count is wrong or whose non-empty value does not convert is
a reject, kept with its file, line and reason.  Each file is gated on the
share of valid lines (the ingest row rules); files below the threshold load
nothing.  Loaded files are recorded in the load log so a second run over the
same folder loads nothing again, and a copy of every processed file's lines is
written to the archive folder.  Input files are never moved or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.operators import quality
from freightlens.sources import store

STAGING_TABLE = "shipment_staging"
REJECT_TABLE = "staging_rejects"
FILE_LOG = "ingested_files"

# Extract columns in file order, with their staging types.
EXTRACT_COLUMNS = [
    ("port_of_dep", "string"),
    ("port_of_dep_act_dt", "timestamp_ntz"),
    ("port_of_dep_est_dt", "timestamp_ntz"),
    ("port_of_arr", "string"),
    ("port_of_arrvl_act_dt", "timestamp_ntz"),
    ("port_of_arrvl_est_dt", "timestamp_ntz"),
    ("carrier_scac_code", "string"),
    ("carrier_name", "string"),
    ("master_carrier_scac_code", "string"),
    ("master_carrier_name", "string"),
    ("vessel_imo", "string"),
    ("vessel_name", "string"),
    ("vessel_mmsi", "string"),
    ("vessel_call_sign", "string"),
    ("mode_of_transport", "string"),
]
TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in EXTRACT_COLUMNS] + [T.StructField("_extra", T.StringType())])
STAGING_COLUMNS = ["source_file", "file_row"] + [name for name, _ in EXTRACT_COLUMNS] + ["loaded_at"]


def read_lines(spark: SparkSession, paths: str | list[str], done: DataFrame | None = None) -> DataFrame:
    """Every line of the CSV files with its file name and 1-based line number, without files whose name is in ``done``."""
    raw = spark.read.option("pathGlobFilter", "*.csv").text(paths).select(
        F.col("value"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return number_lines(raw, done)


def number_lines(raw: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Line numbers from (file, split offset, in-partition position), without files whose name is in ``done``.

    There is one small row per split of a file, so these are broadcast and the lines stay where they were read.
    """
    splits = raw.groupBy("source_file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if done is not None:
        splits = splits.join(done.select("source_file"), "source_file", "left_anti")
    return (
        raw.join(F.broadcast(splits), ["source_file", "_block"])
        .withColumn("file_row", (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .select("source_file", "file_row", "value")
    )


# Quotes inside a quoted field are doubled.
CSV_READ = {"mode": "PERMISSIVE", "enforceSchema": "true", "escape": '"'}


def parse_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Parsed data lines with typed columns and a ``reject_reason`` (NULL when the line parses)."""
    data = lines.where(F.col("file_row") > header_lines)
    # Columns that several others use are steps of their own, so that they are worked out once a line.
    parsed = data.withColumn("_f", F.from_csv(F.col("value"), TEXT_SCHEMA.simpleString(), CSV_READ))
    parsed = parsed.withColumn("_unquoted", F.regexp_replace(F.col("value"), r'"[^"]*"', ""))
    typed = [F.col(f"_f.{name}").try_cast(t).alias(name) if t != "string" else F.col(f"_f.{name}").alias(name) for name, t in EXTRACT_COLUMNS]
    separators = F.length("_unquoted") - F.length(F.replace("_unquoted", F.lit(",")))
    parsed = parsed.select("source_file", "file_row", "value", "_f", *typed, separators.alias("_separators"))
    bad_types = [
        F.when(F.col(f"_f.{name}").isNotNull() & F.col(name).isNull(), F.lit(f"{name} is not a valid {t}"))
        for name, t in EXTRACT_COLUMNS
        if t != "string"
    ]
    expected = len(EXTRACT_COLUMNS) - 1
    reason = F.coalesce(
        F.when(F.col("_f").isNull(), F.lit("line does not parse")),
        F.when(F.col("_separators") > expected, F.lit("too many fields")),
        F.when(F.col("_separators") < expected, F.lit("too few fields")),
        *bad_types,
    )
    return parsed.withColumn("reject_reason", reason).drop("_f", "_separators")


def gate_files(parsed: DataFrame, threshold: float = quality.READY_THRESHOLD_PCT) -> DataFrame:
    """Per-file accuracy of the data lines (rejects count as invalid) and readiness."""
    checked = quality.check_rows(parsed).withColumn("is_valid", F.col("is_valid") & F.col("reject_reason").isNull())
    acc = checked.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_valid").alias("valid_rows"))
    pct = F.round(F.col("valid_rows").cast("decimal(20,0)") * 100 / F.col("rows"), 2).cast("double")
    return acc.withColumn("accuracy_pct", pct).withColumn("ready", F.col("accuracy_pct") >= F.lit(threshold))


def ingest_files(
    spark: SparkSession,
    paths: str | list[str],
    root: str,
    archive: str,
    load_id: str,
    threshold: float = quality.READY_THRESHOLD_PCT,
) -> dict[str, DataFrame]:
    """Gate and load extract files into the staging table at ``root``.

    Returns the staging rows, rejects and gate report of this load.  Files
    already in the load log are skipped.  A load id that is already committed,
    as when a stream repeats a batch, loads nothing and returns what it loaded.
    """
    written = {"staging": STAGING_TABLE, "rejects": REJECT_TABLE, "files": FILE_LOG}
    if store.is_committed(spark, root, load_id, list(written.values())):
        return {name: store.read_load(spark, root, table, load_id) for name, table in written.items()}
    lines = read_lines(spark, paths, store.committed(spark, root, FILE_LOG))
    held = parse_lines(lines, header_lines=0).persist()  # with the headers, which the archive keeps
    parsed = held.where(F.col("file_row") > 1)
    now = F.localtimestamp()
    log = gate_files(parsed, threshold).withColumn("loaded", F.col("ready")).withColumn("processed_at", now)
    log_w = store.write_load(spark, log, root, FILE_LOG, load_id).drop("load_id")  # one row per file
    accepted = parsed.join(F.broadcast(log_w.where("ready").select("source_file")), "source_file", "left_semi")
    staged = accepted.where(F.col("reject_reason").isNull()).withColumn("loaded_at", now).select(*STAGING_COLUMNS)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("source_file", "file_row", F.col("reject_reason").alias("reason"), F.col("value").alias("line"))
    staged_w = store.write_load(spark, staged, root, STAGING_TABLE, load_id).drop("load_id")
    rejects_w = store.write_load(spark, rejects, root, REJECT_TABLE, load_id).drop("load_id")
    processed = held.join(F.broadcast(log_w.select("source_file")), "source_file", "left_semi")
    processed.select("source_file", "value").write.mode("append").partitionBy("source_file").text(archive)
    store.commit_load(spark, root, load_id, [STAGING_TABLE, REJECT_TABLE, FILE_LOG])
    held.unpersist()
    return {"staging": staged_w, "rejects": rejects_w, "files": log_w}
