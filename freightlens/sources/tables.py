"""Readers for the application's Parquet tables.

All readers take the folder that holds ``<name>.parquet`` for each table.
Reads stay lazy so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING = "shipment_staging"
LANE_SNAPSHOTS = "lane_risk_snapshots"
UPLOADS = "upload_rows"
PREDICTIONS = "prediction_results"
ARRIVALS = "arrival_updates"
PORTS = "port_locations"
CARRIERS = "carrier_registry"
VESSELS = "vessel_registry"
TRAINING_RUNS = "training_runs"

# The tables of one data set, in the order inventories list them.
REQUIRED_TABLES = [STAGING, LANE_SNAPSHOTS, UPLOADS, PREDICTIONS, ARRIVALS, PORTS, CARRIERS, VESSELS, TRAINING_RUNS]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A table as a stream of its Parquet files, whether it is one file or a folder of part files."""
    schema = read_table(spark, data_dir, name).schema
    # A stream takes a single file only by a pattern.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{table_path(data_dir, name)}*")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING)


def lane_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANE_SNAPSHOTS)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTIONS)


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARRIVALS)


def ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PORTS)


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARRIERS)


def vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VESSELS)


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_RUNS)
