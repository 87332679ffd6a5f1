"""Queries without expected-result SQL, checked against brute-force evaluations and their stated laws."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import duckdb
import numpy as np
import pytest

from freightlens.functions.codes import CONTINENT_OF_COUNTRY
from freightlens.plans import models, predictions, reports
from freightlens.sources.tables import table_path


def continent_of(code):
    if code is None or len(code) < 2:
        return "UNKNOWN"
    return CONTINENT_OF_COUNTRY.get(code[:2].upper(), "UNKNOWN")


def test_lane_quantiles_within_rank_error(spark, sf01):
    got = {r.lane: r for r in reports.lane_transit_quantiles(spark, sf01).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT port_of_dep || '-' || port_of_arr AS lane,
                   list(abs(date_diff('hour', port_of_dep_act_dt, port_of_arrvl_act_dt)) ORDER BY 1) AS hours
            FROM (SELECT DISTINCT ON (source_file, file_row) * FROM read_parquet('{table_path(sf01, 'shipment_staging')}'))
            WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL AND port_of_dep_act_dt IS NOT NULL AND port_of_arrvl_act_dt IS NOT NULL
            GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(rows)
    for lane, hours in rows:
        hours = sorted(hours)
        n = len(hours)
        r = got[lane]
        assert r.trips == n and r.p50_hours <= r.p90_hours
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            exact = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, h in enumerate(hours) if h == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_correlation_matches_numpy(spark, sf01):
    history = reports.history_export(spark, sf01).select(*reports.CORRELATED).toPandas().astype(float)
    got = {(r.col_a, r.col_b): r.corr for r in reports.feature_correlation(spark, sf01).collect()}
    assert len(got) == 100
    matrix = np.corrcoef(history.to_numpy().T)
    for i, a in enumerate(reports.CORRELATED):
        for j, b in enumerate(reports.CORRELATED):
            if np.isnan(matrix[i, j]):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(matrix[i, j], abs=1e-9)
                assert got[(a, b)] == pytest.approx(got[(b, a)], abs=1e-12)


def test_clusters_are_consistent(spark, sf01):
    centres = models.shipment_clusters(spark, sf01).collect()
    points = reports.history_export(spark, sf01).select("actual_duration_hours", "external_risk_score").toPandas().to_numpy(float)
    assert sum(c.members for c in centres) == len(points)
    assert len(centres) == 3
    c = np.array([[x.centre_duration, x.centre_risk] for x in centres])
    nearest = np.argmin(((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    for k, centre in enumerate(centres):
        members = points[nearest == k]
        assert len(members) == centre.members
        assert members.mean(axis=0) == pytest.approx(c[k], rel=1e-6)


def test_live_sample_is_repeatable(spark, sf01):
    a = [r.prediction_id for r in reports.live_sample(spark, sf01, seed=3).collect()]
    b = [r.prediction_id for r in reports.live_sample(spark, sf01, seed=3).collect()]
    c = [r.prediction_id for r in reports.live_sample(spark, sf01, seed=4).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 100 and set(a) != set(c)


def test_delay_risk_beats_majority_guess(spark, sf01):
    r = models.delay_risk_training(spark, sf01).first()
    assert r.sample_size > 0
    assert r.accuracy >= max(r.positive_rate, 1 - r.positive_rate) - 0.01
    probs = [x.delay_probability for x in models.delay_risk_scoring(spark, sf01).collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_eta_models_beat_the_median(spark, sf001, data_root):
    from freightlens.operators import models as model_ops
    from freightlens.operators.uploads import labelled_trips
    from freightlens.sources import tables

    report = {r.model_name: r for r in models.eta_model_training(spark, sf001).collect()}
    assert set(report) == {"boosted_trees", "random_forest", "linear"}
    data = labelled_trips(tables.uploads(spark, sf001)).withColumn("_train", model_ops.split_flag()).toPandas()
    median = data[data["_train"]]["actual_duration_hours"].median()
    held_out = data[~data["_train"]]["actual_duration_hours"]
    baseline = float(np.mean(np.abs(held_out - median)))
    assert report["boosted_trees"].sample_size == len(held_out)
    for name in ("boosted_trees", "random_forest"):
        assert report[name].mae < baseline and report[name].r2 > 0


def half_up(x: float, digits: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_enriched_record_agrees_with_its_parts(spark, sf01):
    scenario = {r.prediction_id: r for r in predictions.scenario_eta(spark, sf01).collect()}
    routes = {(r.pol_code, r.pod_code, r.mode_of_transport): r for r in predictions.transshipment_routes(spark, sf01).collect()}
    risk = {(r.pol_code, r.pod_code, r.mode_of_transport, r.carrier_scac_code): r for r in predictions.shipment_risk_confidence(spark, sf01).collect()}
    keys = {r.prediction_id: r for r in spark.read.parquet(table_path(sf01, "prediction_results")).collect()}
    rows = predictions.enriched_prediction(spark, sf01).collect()
    assert len(rows) == len(scenario)
    for e in rows:
        s, k = scenario[e.prediction_id], keys[e.prediction_id]
        assert e.prediction_hours == pytest.approx(half_up(s.final_hours, 2), abs=1e-9)
        assert e.scenario_impact.total_delay == pytest.approx(half_up(s.total_delay, 2), abs=1e-9)
        route = routes.get((k.pol_code, k.pod_code, k.mode_of_transport))
        hubs = [] if route is None or route.via_ports == "DIRECT" else route.via_ports.split("|")
        assert [v.code for v in e.coordinates.via_stops] == hubs
        assert e.route_details.via_port == ("|".join(hubs) if hubs else "DIRECT") and e.route_details.stops_count == len(hubs)
        r = risk.get((k.pol_code, k.pod_code, k.mode_of_transport, k.carrier_scac_code))
        assert (e.risk_score, e.confidence_score) == ((r.risk_score, r.confidence) if r else (None, None))
