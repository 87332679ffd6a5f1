"""Arrival windows of shipments from a model that is fitted once and kept in a lasting store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import arrival_windows as operators
from freightlens.operators.scorecards import SPLIT_DATE
from freightlens.session import run_folder
from freightlens.sources import store, tables

LOOKUPS = [*operators.LEVELS, "spread"]
FITTED = "fitted"


def saved_model(spark: SparkSession, trips: DataFrame, root: str) -> dict[str, DataFrame]:
    """The model stored at ``root``; it is fitted on completed ``trips`` and saved if there is none."""
    names = [f"window_{name}" for name in LOOKUPS]
    if not store.is_committed(spark, root, FITTED, names):
        for name, rows in operators.fit(trips).items():
            store.write_load(spark, rows, root, f"window_{name}", FITTED)
        store.commit_load(spark, root, FITTED, names)
    return {name: store.read_load(spark, root, f"window_{name}", FITTED) for name in LOOKUPS}


def windows_since(spark: SparkSession, staging: DataFrame, root: str, since: str = SPLIT_DATE) -> DataFrame:
    """Windows of the shipments that depart from ``since`` on; a model that has to be fitted learns from earlier arrivals only."""
    shipments, start = operators.shipments(staging), F.lit(since).cast("timestamp_ntz")
    model = saved_model(spark, shipments.where((F.col("arrived") > F.col("departure")) & (F.col("arrived") < start)), root)
    return operators.windows(shipments.where(F.col("departure") >= start).drop("arrived"), model)


def arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, likely and latest arrival of every shipment departing from 2025 on."""
    return windows_since(spark, tables.staging(spark, data_dir), run_folder(spark, "windows"))
