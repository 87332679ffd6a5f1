"""Jobs over trips and lane risk features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import lanes, trips
from freightlens.sources import tables


def lane_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest risk snapshot of every lane name: the row training joins to trips."""
    return lanes.latest_snapshot_per_lane(tables.lane_snapshots(spark, data_dir))


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with hour-boundary transit joined to the latest features of their region lane."""
    fact = trips.trip_fact(tables.staging(spark, data_dir))
    return lanes.training_view(fact, tables.lane_snapshots(spark, data_dir))


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip history with actual-arrival durations and zero-filled region-lane features."""
    fact = trips.trip_fact(tables.staging(spark, data_dir))
    return lanes.history_export(fact, tables.lane_snapshots(spark, data_dir))


def asof_lane_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged shipment, weather and congestion levels as of its departure."""
    return lanes.asof_lane_risk(tables.staging(spark, data_dir), tables.lane_snapshots(spark, data_dir))


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
LANE_LATEST_SNAPSHOT_SQL = """
SELECT lane_name, carrier_scac_code, snapshot_date, weather_risk_score, geopolitical_risk_score, labor_strike_score,
       customs_delay_score, port_congestion_score, carrier_delay_score, peak_season_score, total_lane_risk_score,
       base_eta_days, adjusted_eta_days
FROM lane_risk_snapshots
QUALIFY row_number() OVER (
  PARTITION BY lane_name ORDER BY snapshot_date DESC, carrier_scac_code ASC NULLS LAST,
  weather_risk_score DESC NULLS LAST, geopolitical_risk_score DESC NULLS LAST, labor_strike_score DESC NULLS LAST,
  customs_delay_score DESC NULLS LAST, port_congestion_score DESC NULLS LAST, carrier_delay_score DESC NULLS LAST,
  peak_season_score DESC NULLS LAST, total_lane_risk_score DESC NULLS LAST, base_eta_days DESC NULLS LAST,
  adjusted_eta_days DESC NULLS LAST) = 1
"""

TRAINING_VIEW_SQL = """
WITH fact AS (
  SELECT DISTINCT ON (source_file, file_row) * FROM shipment_staging
  WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL
), latest AS (""" + LANE_LATEST_SNAPSHOT_SQL + """), t AS (
  SELECT *,
    (CASE WHEN port_of_dep LIKE 'US%' THEN 'North America' WHEN port_of_dep LIKE 'CN%' THEN 'Asia'
          WHEN port_of_dep LIKE 'NL%' THEN 'Europe' ELSE 'Asia' END) || '-' ||
    (CASE WHEN port_of_arr LIKE 'US%' THEN 'North America' WHEN port_of_arr LIKE 'CN%' THEN 'Asia'
          WHEN port_of_arr LIKE 'NL%' THEN 'Europe' ELSE 'Asia' END) AS lane
  FROM fact WHERE port_of_dep_act_dt IS NOT NULL AND port_of_arrvl_est_dt IS NOT NULL
)
SELECT t.source_file, t.file_row, substr(sha256(t.source_file || chr(31) || CAST(t.file_row AS VARCHAR)), 1, 32) AS trip_id,
       t.port_of_dep AS pol, t.port_of_arr AS pod, 'OCEAN' AS mode_of_transport, t.carrier_scac_code AS carrier,
       abs(date_diff('hour', t.port_of_dep_act_dt, t.port_of_arrvl_est_dt)) AS actual_duration_hours,
       l.total_lane_risk_score AS external_risk_score, l.base_eta_days, l.weather_risk_score, l.geopolitical_risk_score,
       l.labor_strike_score, l.customs_delay_score, l.port_congestion_score, l.carrier_delay_score, l.peak_season_score
FROM t LEFT JOIN latest l ON l.lane_name = t.lane
"""

ASOF_LANE_RISK_SQL = """
WITH s AS (
  SELECT DISTINCT ON (source_file, file_row) source_file, file_row, carrier_scac_code,
         port_of_dep || '-' || port_of_arr AS lane_name, coalesce(port_of_dep_act_dt, port_of_dep_est_dt) AS departure
  FROM shipment_staging
), m AS (
  SELECT s.*, l.snapshot_date, l.weather_risk_score AS w, l.port_congestion_score AS c,
         row_number() OVER (PARTITION BY s.source_file, s.file_row ORDER BY l.snapshot_date DESC,
                            l.weather_risk_score DESC NULLS LAST, l.port_congestion_score DESC NULLS LAST) AS rn
  FROM s LEFT JOIN lane_risk_snapshots l
    ON l.carrier_scac_code = s.carrier_scac_code AND l.lane_name = s.lane_name AND l.snapshot_date <= CAST(s.departure AS DATE)
  WHERE s.departure IS NOT NULL
)
SELECT source_file, file_row, carrier_scac_code, lane_name, departure, snapshot_date,
       CASE WHEN w IS NULL OR w = 0 THEN 10 ELSE CAST(trunc(w) AS INTEGER) END AS weather_severity,
       CASE WHEN c IS NULL OR c = 0 THEN 10 ELSE CAST(trunc(c) AS INTEGER) END AS congestion_level
FROM m WHERE rn = 1
"""
