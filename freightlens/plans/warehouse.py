"""Warehouse load and quality-gate jobs over staged shipment lines.

Each job writes into a fresh warehouse folder below the session's shared root
(``spark.checkpoint.dir``) and returns what that load added; library callers
pass their own warehouse root and load id to :func:`load_warehouse`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import quality, warehouse
from freightlens.operators.trips import trip_fact
from freightlens.session import run_folder
from freightlens.sources import tables


def load_warehouse(spark: SparkSession, data_dir: str, root: str, load_id: str, only: list[str] | None = None) -> dict[str, DataFrame]:
    """Load the staging table of ``data_dir`` into the warehouse at ``root``."""
    return warehouse.load_tables(
        spark,
        tables.staging(spark, data_dir),
        tables.carriers(spark, data_dir),
        tables.vessels(spark, data_dir),
        tables.ports(spark, data_dir),
        root,
        load_id,
        only=only,
    )


def _single(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    added = load_warehouse(spark, data_dir, run_folder(spark, "warehouse"), uuid.uuid4().hex, only=[table])
    return added[table]


def load_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged lines to the trip fact (numeric vessel number, stable trip id)."""
    return _single(spark, data_dir, warehouse.TRIP_FACT)


def load_carrier_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append carrier codes the registry lacks to the carrier dimension."""
    return _single(spark, data_dir, warehouse.CARRIER_DIM)


def load_vehicle_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append vessels the registry lacks to the vessel dimension."""
    return _single(spark, data_dir, warehouse.VEHICLE_DIM)


def load_port_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append port codes the port list lacks to the port dimension."""
    return _single(spark, data_dir, warehouse.PORT_DIM)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load of all four tables as one unit; rows added per table."""
    added = load_warehouse(spark, data_dir, run_folder(spark, "warehouse"), uuid.uuid4().hex)
    return warehouse.load_counts(spark, added)


def load_files(spark: SparkSession, data_dir: str, root: str, load_id: str) -> DataFrame:
    """Load the extract files that are ready and not yet in the warehouse at ``root``; what each file added."""
    sources = tables.staging, tables.carriers, tables.vessels, tables.ports
    return warehouse.load_ready_files(spark, *(read(spark, data_dir) for read in sources), root, load_id)


def file_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extract files, one after another, into a new warehouse; what each file added."""
    return load_files(spark, data_dir, run_folder(spark, "warehouse"), uuid.uuid4().hex)


def quality_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line with its broken ingest rules."""
    return quality.check_rows(tables.staging(spark, data_dir)).select("source_file", "file_row", "is_valid", "errors")


def quality_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid lines per extract file and whether the file may load."""
    return quality.file_accuracy(tables.staging(spark, data_dir))


def quality_first_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten invalid lines of each extract file."""
    return quality.first_errors(tables.staging(spark, data_dir))


def distinct_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct carrier codes in the trip history, compared as stored."""
    return trip_fact(tables.staging(spark, data_dir)).select(F.count_distinct("carrier_scac_code").alias("carriers"))


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
LOAD_TRIP_FACT_SQL = """
SELECT substr(sha256(source_file || chr(31) || CAST(file_row AS VARCHAR)), 1, 32) AS trip_id, source_file, file_row,
       port_of_dep AS pol, port_of_dep_act_dt AS pol_atd, port_of_dep_est_dt AS pol_etd, port_of_arr AS pod,
       port_of_arrvl_act_dt AS pod_atd, port_of_arrvl_est_dt AS pod_etd, carrier_scac_code,
       TRY_CAST(trim(vessel_imo) AS DECIMAL(38,0)) AS vessel_imo
FROM (SELECT DISTINCT ON (source_file, file_row) * FROM shipment_staging
      WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL)
"""

LOAD_CARRIER_DIM_SQL = """
SELECT crr_scac_cd, crr_name, 'Ocean' AS crr_type, true AS is_active, DATE '2024-01-01' AS service_start_date
FROM (SELECT carrier_scac_code AS crr_scac_cd, carrier_name AS crr_name FROM shipment_staging
      UNION SELECT master_carrier_scac_code, master_carrier_name FROM shipment_staging)
WHERE crr_scac_cd IS NOT NULL AND crr_scac_cd NOT IN (SELECT crr_scac_cd FROM carrier_registry WHERE crr_scac_cd IS NOT NULL)
"""

LOAD_VEHICLE_DIM_SQL = """
SELECT DISTINCT TRY_CAST(trim(vessel_imo) AS DECIMAL(38,0)) AS vehicle_number, vessel_name AS vehicle_nm,
       vessel_mmsi AS vehicle_secondary_number, vessel_call_sign AS vehicle_call_sign
FROM shipment_staging
WHERE TRY_CAST(trim(vessel_imo) AS DECIMAL(38,0)) IS NOT NULL
  AND TRY_CAST(trim(vessel_imo) AS DECIMAL(38,0)) NOT IN (SELECT vehicle_number FROM vessel_registry WHERE vehicle_number IS NOT NULL)
"""

LOAD_PORT_DIM_SQL = """
SELECT code, 'SHIPMENT_STAGING' AS source_name
FROM (SELECT port_of_dep AS code FROM shipment_staging UNION SELECT port_of_arr FROM shipment_staging)
WHERE code IS NOT NULL AND code NOT IN (SELECT port_code FROM port_locations WHERE port_code IS NOT NULL)
"""

_VALID_LINE = """
  NOT (port_of_arr IS NULL OR trim(port_of_arr) = '')
  AND NOT (port_of_dep IS NULL OR trim(port_of_dep) = '')
  AND length(coalesce(trim(carrier_scac_code), '')) = 4
  AND length(coalesce(trim(master_carrier_scac_code), '')) = 4
  AND regexp_full_match(regexp_replace(coalesce(trim(vessel_imo), ''), '\\.0$', ''), '[0-9]{7}')
"""

QUALITY_ACCURACY_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows,
       round(100.0 * count(*) FILTER (WHERE valid) / count(*), 2) AS accuracy_pct,
       round(100.0 * count(*) FILTER (WHERE valid) / count(*), 2) >= 90 AS ready
FROM (SELECT source_file, """ + _VALID_LINE + """ AS valid FROM shipment_staging)
GROUP BY source_file
"""

DISTINCT_CARRIERS_SQL = """
SELECT count(DISTINCT carrier_scac_code) AS carriers FROM shipment_staging
WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL
"""

WAREHOUSE_LOAD_SQL = (
    "SELECT 'trip_fact' AS target_table, count(*) AS rows_added FROM (" + LOAD_TRIP_FACT_SQL + ")"
    + " UNION ALL SELECT 'carrier_dim', count(*) FROM (" + LOAD_CARRIER_DIM_SQL + ")"
    + " UNION ALL SELECT 'vehicle_dim', count(*) FROM (" + LOAD_VEHICLE_DIM_SQL + ")"
    + " UNION ALL SELECT 'port_dim', count(*) FROM (" + LOAD_PORT_DIM_SQL + ")"
)

FILE_TO_WAREHOUSE_SQL = "WITH q AS (" + QUALITY_ACCURACY_SQL + """),
s AS (SELECT s.* FROM shipment_staging s JOIN q USING (source_file) WHERE ready),
trips AS (SELECT source_file, count(DISTINCT file_row) AS n FROM s WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL GROUP BY 1),
codes AS (
  SELECT 'carrier' AS kind, source_file, carrier_scac_code AS code, carrier_name AS detail FROM s
  UNION SELECT 'carrier', source_file, master_carrier_scac_code, master_carrier_name FROM s
  UNION SELECT 'vessel', source_file, CAST(TRY_CAST(trim(vessel_imo) AS DECIMAL(38,0)) AS VARCHAR),
               CAST(struct_pack(a := vessel_name, b := vessel_mmsi, c := vessel_call_sign) AS VARCHAR) FROM s
  UNION SELECT 'port', source_file, port_of_dep, '' FROM s
  UNION SELECT 'port', source_file, port_of_arr, '' FROM s
), known AS (
  SELECT 'carrier' AS kind, crr_scac_cd AS code FROM carrier_registry
  UNION SELECT 'vessel', CAST(vehicle_number AS VARCHAR) FROM vessel_registry
  UNION SELECT 'port', port_code FROM port_locations
), fresh AS (
  SELECT * FROM codes WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = codes.kind AND k.code = codes.code)
  QUALIFY source_file = min(source_file) OVER (PARTITION BY kind, code)
), added AS (
  SELECT source_file, count(*) FILTER (WHERE kind = 'carrier') AS carriers, count(*) FILTER (WHERE kind = 'vessel') AS vessels,
         count(*) FILTER (WHERE kind = 'port') AS ports FROM fresh GROUP BY 1
)
SELECT source_file, rows, ready, coalesce(trips.n, 0) AS trips_added, coalesce(carriers, 0) AS carriers_added,
       coalesce(vessels, 0) AS vessels_added, coalesce(ports, 0) AS ports_added
FROM q LEFT JOIN trips USING (source_file) LEFT JOIN added USING (source_file)
"""
