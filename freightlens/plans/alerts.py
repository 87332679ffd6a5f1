"""Alerts on shipments under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.session import run_folder
from freightlens.sources import store, tables
from freightlens.streaming.risk_stream import ALERTS, alert_all_days

EVENTS = "source_file string, file_row int, factor string, snapshot_date date, level int, band string, previous_band string"
# A year of past days at a time catches up in few batches.
CATCH_UP_DAYS = 366


def eta_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rise of a lane's congestion or weather risk to a higher band while a shipment is under way."""
    folder = run_folder(spark, "alerts")
    alert_all_days(spark, tables.staging(spark, data_dir), tables.lane_snapshots(spark, data_dir), f"{folder}/store", f"{folder}/checkpoint", CATCH_UP_DAYS)
    found = store.committed(spark, f"{folder}/store", ALERTS)
    return spark.createDataFrame([], EVENTS) if found is None else found


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
ETA_RISK_EVENTS_SQL = """
WITH s AS (
  SELECT DISTINCT source_file, file_row, carrier_scac_code AS carrier, port_of_dep || '-' || port_of_arr AS lane,
         CAST(coalesce(port_of_dep_act_dt, port_of_dep_est_dt) AS DATE) AS since, CAST(coalesce(port_of_arrvl_act_dt, port_of_arrvl_est_dt) AS DATE) AS until
  FROM shipment_staging
), d AS (
  SELECT carrier_scac_code AS carrier, lane_name AS lane, snapshot_date, weather_risk_score AS w, port_congestion_score AS c FROM lane_risk_snapshots
  QUALIFY row_number() OVER (PARTITION BY carrier_scac_code, lane_name, snapshot_date ORDER BY w DESC NULLS LAST, c DESC NULLS LAST) = 1
), f AS (
  SELECT carrier, lane, snapshot_date, 'weather' AS factor, CASE WHEN w IS NULL OR w = 0 THEN 10 ELSE CAST(trunc(w) AS INTEGER) END AS level FROM d
  UNION ALL
  SELECT carrier, lane, snapshot_date, 'congestion', CASE WHEN c IS NULL OR c = 0 THEN 10 ELSE CAST(trunc(c) AS INTEGER) END FROM d
), b AS (
  SELECT *, CASE WHEN level <= 20 THEN 1 WHEN level <= 50 THEN 2 WHEN level <= 80 THEN 3 ELSE 4 END AS band FROM f
), seen AS (
  SELECT s.source_file, s.file_row, b.factor, b.snapshot_date, b.level, b.band,
         coalesce((SELECT arg_max(x.band, x.snapshot_date) FROM b x
                   WHERE x.carrier = s.carrier AND x.lane = s.lane AND x.factor = b.factor AND x.snapshot_date <= s.since), 1) AS start
  FROM s JOIN b ON b.carrier = s.carrier AND b.lane = s.lane AND b.snapshot_date > s.since AND b.snapshot_date <= s.until
), h AS (
  SELECT *, greatest(start, max(band) OVER (PARTITION BY source_file, file_row, factor ORDER BY snapshot_date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS highest FROM seen
), names AS (
  SELECT MAP {'congestion': ['Normal', 'Moderate', 'Heavy', 'Severe'], 'weather': ['Clear', 'Minor', 'Significant', 'Extreme']} AS n
)
SELECT source_file, file_row, factor, snapshot_date, level, n[factor][band] AS band, n[factor][highest] AS previous_band
FROM h, names WHERE band > highest
"""
