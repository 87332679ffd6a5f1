"""Stored predictions with every arrival reported for them, and the history of corrections.

Each prediction carries its reports as a short list in order of their time, one
per point in time.  A late report takes its place in that list, so the order in
which reports are processed doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.accuracy import COMPLETED, arrival_columns, measured
from freightlens.sources import parts

TABLE = "predictions_with_arrivals"
REPORTS = "array<struct<reported_at:timestamp_ntz,actual_arrival:timestamp_ntz>>"
# Slices of a month of departures, each rewritten on its own; more of them suit months that outgrow a few tasks.
SLICES = 1


def _part() -> Column:
    """Month of departure and slice: reports mostly concern recent departures, so old months stay as they are."""
    month = F.coalesce(F.date_format("departure_date", "yyyyMM"), F.lit("none"))
    return F.concat_ws("-", month, F.pmod(F.xxhash64("prediction_id"), F.lit(SLICES)).cast("string"))


def create_table(spark: SparkSession, predictions: DataFrame, root: str) -> None:
    """Store predictions without arrivals, unless the store has them already."""
    if not parts.current_parts(spark, root, TABLE):
        rows = predictions.withColumn("ata_datetime", F.lit(None).cast("timestamp_ntz"))
        rows = rows.withColumn("reports", F.array().cast(REPORTS)).withColumn(parts.PART, _part())
        parts.replace_parts(spark, rows, root, TABLE, "created")


def _one_per_time(reports: Column) -> Column:
    """Reports in order; of several at one time only the one with the latest arrival."""
    ordered = F.array_sort(reports)
    return F.filter(ordered, lambda r, i: F.coalesce(F.get(ordered, i + 1)["reported_at"] != r["reported_at"], F.lit(True)))


def apply_reports(spark: SparkSession, arrivals: DataFrame, root: str, load_id: str) -> int:
    """Merge arrival reports into the stored predictions; returns the number of parts rewritten.

    Reports without an arrival or for unknown predictions are left out.  Only
    parts with a prediction that gets a new report are rewritten; reports that
    are already known change no row and no file.
    """
    new = arrivals.where("actual_arrival IS NOT NULL").groupBy("prediction_id").agg(
        _one_per_time(F.collect_set(F.struct("reported_at", "actual_arrival"))).cast(REPORTS).alias("new")
    )
    table = parts.read_parts(spark, root, TABLE)
    merged = _one_per_time(F.array_union("reports", "new"))
    touched = table.select("prediction_id", "reports", parts.PART).join(new, "prediction_id").where(merged != F.col("reports"))
    names = [r[0] for r in touched.select(F.col(parts.PART).cast("string")).distinct().collect()]  # at most all parts
    if not names:
        return 0
    rows = parts.read_parts(spark, root, TABLE, names).join(new, "prediction_id", "left")
    rows = rows.withColumn("new", F.coalesce(merged, "reports")).withColumn("_changed", F.col("new") != F.col("reports"))
    last = F.try_element_at("new", F.lit(-1))["actual_arrival"]
    changes = {
        "status": F.when(F.col("_changed"), COMPLETED).otherwise(F.col("status")),
        "updated_at": F.when(F.col("_changed"), F.localtimestamp()).otherwise(F.col("updated_at")),
        "ata_datetime": last,
        "reports": F.col("new"),
    }
    parts.replace_parts(spark, rows.withColumns(changes).select(*table.columns), root, TABLE, load_id)
    return len(names)


def arrival_versions(table: DataFrame) -> DataFrame:
    """One row per version of a prediction's arrival: a report that differs from the one before opens a new version."""
    reports = F.col("reports")
    opening = F.filter(reports, lambda r, i: (i == 0) | (F.get(reports, i - 1)["actual_arrival"] != r["actual_arrival"]))
    rows = table.withColumn("_open", opening).select("*", F.posexplode("_open").alias("_i", "_v"))
    rows = rows.select(
        "prediction_id", "departure_date", "predicted_hours", (F.col("_i") + 1).alias("version"), F.col("_v.actual_arrival").alias("actual_arrival"),
        F.col("_v.reported_at").alias("valid_from"), F.get("_open", F.col("_i") + 1)["reported_at"].alias("valid_to"),
    )
    known = measured(rows)
    return known.select("*", *arrival_columns(known)).select(
        "prediction_id", "version", "ata_datetime", "valid_from", "valid_to", "variance_hours", "accuracy_pct"
    )
