"""Queries with list, JSON or generated-id columns, compared with DuckDB after flattening those columns."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from freightlens.plans import predictions, uploads, warehouse
from tests.frames import duckdb_frame

IMO = "regexp_replace(coalesce(trim(vessel_imo), ''), '\\.0$', '')"
ERRORS = f"""list_filter([
  CASE WHEN port_of_arr IS NULL OR trim(port_of_arr) = '' THEN 'port_of_arr is empty' END,
  CASE WHEN port_of_dep IS NULL OR trim(port_of_dep) = '' THEN 'port_of_dep is empty' END,
  CASE WHEN length(coalesce(trim(carrier_scac_code), '')) <> 4 THEN 'carrier_scac_code must be 4 characters' END,
  CASE WHEN length(coalesce(trim(master_carrier_scac_code), '')) <> 4 THEN 'master_carrier_scac_code must be 4 characters' END,
  CASE WHEN NOT regexp_full_match({IMO}, '[0-9]{{7}}') THEN 'vessel_imo must be exactly 7 digits (got ''' || {IMO} || ''')' END
], lambda x: x IS NOT NULL)"""


def test_quality_row_rules(spark, sf01):
    got = Counter((r.source_file, r.file_row, r.is_valid, "|".join(r.errors)) for r in warehouse.quality_row_rules(spark, sf01).collect())
    want_df = duckdb_frame(sf01, f"SELECT source_file, file_row, {ERRORS} AS e FROM shipment_staging")
    want = Counter((r.source_file, r.file_row, len(r.e) == 0, "|".join(r.e)) for r in want_df.itertuples())
    assert got == want


def test_quality_first_errors(spark, sf01):
    got = {(r.source_file, r.error_rank): (r.file_row, "|".join(r.errors)) for r in warehouse.quality_first_errors(spark, sf01).collect()}
    want_df = duckdb_frame(
        sf01,
        f"""SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY file_row) AS error_rank, file_row, e
            FROM (SELECT source_file, file_row, {ERRORS} AS e FROM shipment_staging) WHERE len(e) > 0
            QUALIFY error_rank <= 10""",
    )
    assert {(r.source_file, r.error_rank): (r.file_row, "|".join(r.e)) for r in want_df.itertuples()} == got


def test_request_validation(spark, sf01):
    got = Counter((r.upload_file, r.trip_id, r.valid, "|".join(r.violations)) for r in uploads.request_validation(spark, sf01).collect())
    want_df = duckdb_frame(
        sf01,
        """SELECT upload_file, trip_id, list_filter([
             CASE WHEN pol_code IS NULL OR length(trim(pol_code)) <> 5 THEN 'pol_code' END,
             CASE WHEN pod_code IS NULL OR length(trim(pod_code)) <> 5 THEN 'pod_code' END,
             CASE WHEN mode_of_transport IS NULL OR upper(trim(mode_of_transport)) NOT IN ('OCEAN', 'AIR', 'ROAD', 'RAIL') THEN 'mode_of_transport' END,
             CASE WHEN carrier IS NULL OR length(trim(carrier)) <> 4 THEN 'carrier' END,
             CASE WHEN trip_atd IS NULL THEN 'trip_atd' END], lambda x: x IS NOT NULL) AS v
           FROM upload_rows""",
    )
    want = Counter((r.upload_file, r.trip_id, len(r.v) == 0, "|".join(r.v)) for r in want_df.itertuples())
    assert got == want


DEAD_SQL = """
SELECT source_file, file_row, port_of_dep, port_of_arr, carrier_scac_code,
  CASE WHEN coalesce(port_of_dep_act_dt, port_of_dep_est_dt) IS NULL THEN 'missing departure'
       WHEN port_of_dep IS NULL OR trim(port_of_dep) = '' OR port_of_arr IS NULL OR trim(port_of_arr) = '' THEN 'missing port'
       WHEN carrier_scac_code IS NULL OR trim(carrier_scac_code) = '' THEN 'missing carrier' END AS error_msg
FROM (SELECT DISTINCT ON (source_file, file_row) * FROM shipment_staging)
"""


def test_display_fields(spark, sf01):
    geo = {r.prediction_id: r for r in predictions.shipment_geometry(spark, sf01).collect()}
    hours = duckdb_frame(sf01, "SELECT prediction_id, CAST(predicted_hours AS DOUBLE) AS h, md5(prediction_id) AS m FROM prediction_results")
    statuses = ["In Transit", "Customs Clearance", "Arrived at Hub", "Out for Delivery"]
    got = {r.prediction_id: r for r in predictions.display_fields(spark, sf01).collect()}
    for w in hours.itertuples():
        g, s = got[w.prediction_id], geo[w.prediction_id]
        assert g.hours_text == f"{round(w.h + 1e-9, 1):.1f}h"
        assert g.distance_text == f"{s.distance_value:.1f} {s.distance_unit}"
        assert g.co2_text.endswith(" kgCO2e") and float(g.co2_text.split()[0]) == pytest.approx(s.co2_kg, abs=0.051)
        assert g.live_status == statuses[int(w.m[:8], 16) % 4]
