"""Row-level rules on small hand-built rows, with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.functions.codes import continent, md5_seed
from freightlens.functions.geo import haversine_km
from freightlens.functions.timecols import hour_boundary_hours
from freightlens.operators import accuracy, quality

STAGING_SCHEMA = (
    "source_file string, file_row int, port_of_dep string, port_of_dep_act_dt timestamp_ntz, port_of_dep_est_dt timestamp_ntz, "
    "port_of_arr string, port_of_arrvl_act_dt timestamp_ntz, port_of_arrvl_est_dt timestamp_ntz, carrier_scac_code string, "
    "carrier_name string, master_carrier_scac_code string, master_carrier_name string, vessel_imo string, vessel_name string, "
    "vessel_mmsi string, vessel_call_sign string, mode_of_transport string, loaded_at timestamp_ntz"
)


def staging_row(file_row, pol="CNSHA", pod="USLAX", act=None, est=None, carrier="ABCD", master="ABCD", imo="1234567"):
    t = dt.datetime(2024, 1, 1)
    return ("f.csv", file_row, pol, act, est, pod, None, None, carrier, "Name", master, "Name", imo, "V", "1", "C", "OCEAN", t)


def test_hour_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1)), (dt.datetime(2024, 1, 1, 11, 1), dt.datetime(2024, 1, 1, 10, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r.h for r in df.select(hour_boundary_hours(F.col("a"), F.col("b")).alias("h")).collect()] == [1, 1]


def test_md5_seed_and_continents(spark):
    df = spark.createDataFrame([("CNSHGUSLAX", "de"), (None, "B"), ("x", "BEANR")], "s string, code string")
    rows = df.select(md5_seed(F.col("s")).alias("seed"), continent(F.col("code")).alias("c")).collect()
    assert rows[0].seed == 4108674779
    assert rows[0].c == "EU"
    assert rows[1].c == "UNKNOWN" and rows[2].c == "UNKNOWN"


def test_accuracy_rule(spark, scratch):
    preds = spark.createDataFrame(
        [("p1", dt.date(2024, 1, 1), Decimal("40.00")), ("p2", dt.date(2024, 1, 1), Decimal("10.00")),
         ("p3", dt.date(2024, 1, 1), Decimal("0.00")), ("p4", dt.date(2024, 1, 1), Decimal("5.00"))],
        "prediction_id string, departure_date date, predicted_hours decimal(10,2)",
    ).withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    # Made-up arrival reports: a correction and a repeated delivery for p1, an unknown id.
    reports = spark.createDataFrame(
        [("p1", dt.datetime(2024, 1, 2, 20), dt.datetime(2024, 1, 3), "edi"),
         ("p1", dt.datetime(2024, 1, 2, 18), dt.datetime(2024, 1, 4), "edi"),
         ("p1", dt.datetime(2024, 1, 2, 18), dt.datetime(2024, 1, 4), "edi"),
         ("p2", dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 3), "edi"),
         ("p3", dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 3), "edi"),
         ("zz", dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 3), "edi")],
        "prediction_id string, actual_arrival timestamp_ntz, reported_at timestamp_ntz, feed string",
    )
    accuracy.apply_arrivals(preds, reports).write.parquet(f"{scratch}/merged")
    merged = spark.read.parquet(f"{scratch}/merged")
    rows = {r.prediction_id: r for r in merged.collect()}
    assert rows["p1"].ata_hours == Decimal("42.00") and rows["p1"].variance_hours == Decimal("2.00")
    assert rows["p1"].accuracy_pct == Decimal("95.00") and rows["p1"].status == "COMPLETED"
    assert rows["p2"].accuracy_pct == Decimal("0.00")
    assert rows["p3"].accuracy_pct is None
    assert rows["p4"].status == "PREDICTED" and rows["p4"].ata_hours is None and rows["p4"].updated_at is None
    assert rows["p4"].accuracy_pct is None and rows["p4"].variance_days is None
    again = {r.prediction_id: r.updated_at for r in accuracy.apply_arrivals(merged, reports).collect()}
    assert again == {k: r.updated_at for k, r in rows.items()}


def test_kpi_and_wape_laws(spark):
    preds = spark.createDataFrame(
        [(f"p{i}", dt.date(2024, 1, 1), Decimal(h)) for i, h in enumerate([10, 20, 30])],
        "prediction_id string, departure_date date, predicted_hours decimal(10,2)",
    )
    same = spark.createDataFrame(
        [(f"p{i}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), dt.datetime(2024, 2, 1), "edi") for i, h in enumerate([10, 20, 30])],
        "prediction_id string, actual_arrival timestamp_ntz, reported_at timestamp_ntz, feed string",
    )
    actuals = accuracy.with_actuals(preds, same)
    w = accuracy.wape(actuals).first()
    assert (w.shipments, w.wape_accuracy_pct, w.deviations) == (3, 100.0, 0)
    k = accuracy.kpi_summary(actuals).first()
    assert k.on_time_rate == 100.0 and k.late_shipments_count == 0 and k.avg_delay_days == 0.0 and k.reliability_score == 10.0
    none = accuracy.kpi_summary(actuals.where("false")).first()
    assert none.total_shipments == 0 and none.on_time_rate is None and none.late_shipments_count == 0


def test_quality_rules_and_gate(spark):
    rows = [staging_row(i) for i in range(2, 11)] + [staging_row(11, imo="123456")]
    rows += [staging_row(12, pol="  ", carrier=" ABC ", master=None, imo="1234567.0")]
    df = spark.createDataFrame(rows, STAGING_SCHEMA)
    checked = {r.file_row: r for r in quality.check_rows(df).collect()}
    assert checked[11].errors == ["vessel_imo must be exactly 7 digits (got '123456')"]
    assert checked[12].errors == [
        "port_of_dep is empty",
        "carrier_scac_code must be 4 characters",
        "master_carrier_scac_code must be 4 characters",
    ]
    assert checked[2].is_valid and checked[2].errors == []
    nine_of_ten = quality.file_accuracy(df.where("file_row <= 11")).first()
    assert (nine_of_ten.accuracy_pct, nine_of_ten.ready) == (90.0, True)
    missing = quality.file_accuracy(df.drop("vessel_imo")).first()
    assert (missing.accuracy_pct, missing.ready) == (0.0, False)


def test_distance_symmetric_and_unknown_is_zero(spark):
    df = spark.createDataFrame([(31.23, 121.47, 33.74, -118.26), (0.0, 0.0, 33.74, -118.26)], "a double, b double, c double, d double")
    rows = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
    ).collect()
    assert rows[0].x == pytest.approx(rows[0].y) and 10000 < rows[0].x < 11000
    assert rows[1].x == 0.0


PREDICTION_SCHEMA = (
    "prediction_id string, pol_code string, pod_code string, mode_of_transport string, carrier_scac_code string, "
    "departure_date date, congestion_level decimal(3,0), weather_severity decimal(3,0), predicted_hours decimal(10,2), "
    "model_version string, model_accuracy_pct decimal(5,2)"
)


def test_prediction_inputs_are_checked_in_rule_order(spark):
    from freightlens.operators.uploads import prediction_violations

    schema = (
        "prediction_id string, pol_code string, pod_code string, mode_of_transport string, carrier_scac_code string, "
        "departure_date date, congestion_level int, weather_severity int"
    )
    day = dt.date(2024, 5, 1)
    rows = [
        ("ok", " CNSHA ", "NLRTM", " ocean", "MAEU", day, 0, 100),
        ("levels", "CNSHA", "NLRTM", "AIR", "MAEU", day, 101, -1),
        ("none", None, None, None, None, None, None, None),
    ]
    got = {r.prediction_id: (r.valid, r.violations) for r in prediction_violations(spark.createDataFrame(rows, schema)).collect()}
    names = [part.split()[0] for part in schema.split(", ")[1:]]
    assert got == {"ok": (True, []), "levels": (False, names[-2:]), "none": (False, names)}


def test_legs_pass_known_hubs_in_order(spark):
    from freightlens.operators.geometry import path_via_hubs

    ports = spark.createDataFrame(
        [("CNSHA", 31.0, 121.0), ("DEHAM", None, None), ("NLRTM", 52.0, 4.0), ("AAAAA", 0.0, 0.0), ("SGSIN", 1.0, 104.0), ("CNHKG", 22.0, 114.0)],
        "port_code string, lat double, lon double",
    )
    rows = [
        ("CNSHA", "NLRTM", "OCEAN", ["SGSIN", "DEHAM"]),
        ("CNSHA", "NLRTM", "AIR", ["KRPUS"]),
        ("CNSHA", "CNSHA", "OCEAN", ["CNHKG"]),
        ("AAAAA", "NLRTM", "OCEAN", ["SGSIN"]),
    ]
    routes = spark.createDataFrame(rows, "pol_code string, pod_code string, mode_of_transport string, hubs array<string>")
    path = path_via_hubs(routes, ports).where("point IN (0, 100)").orderBy("pod_code", "mode_of_transport", "leg", "point")
    ends = {}
    for r in path.collect():
        ends.setdefault((r.pod_code, r.mode_of_transport), []).append((round(r.lat, 6), round(r.lon, 6)))
    assert ends == {
        ("CNSHA", "OCEAN"): [(31, 121), (22, 114), (22, 114), (31, 121)],
        ("NLRTM", "AIR"): [(31, 121), (52, 4)],
        ("NLRTM", "OCEAN"): [(31, 121), (1, 104), (1, 104), (53.55, 9.97), (53.55, 9.97), (52, 4)],
    }
