"""Upload readers, drop-folder listings and the retrain guard on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from freightlens.operators.uploads import labelled_trips
from freightlens.plans.models import guarded_retrain
from freightlens.sources import drop_folder, tables
from freightlens.sources.uploads import read_port_map, read_upload


def test_read_upload_with_other_spellings(spark, scratch):
    # Made-up upload file with differently spelled headers and one bad number.
    with open(f"{scratch}/u1.csv", "w") as f:
        f.write("TRIP_ID,PolCode,PodCode,ModeOfTransport,Actual_Duration_Hours,trip_ATD\n")
        f.write("T1,CNSHA,USLAX,Ocean,402.6,2026-01-10\n")
        f.write("T2, SGSIN ,AEDXB,AIR,oops,\n")
    rows = {r.trip_id: r for r in read_upload(spark, f"{scratch}/u1.csv").collect()}
    assert rows["T1"].pol_code == "CNSHA" and rows["T1"].actual_duration_hours == 402.6
    assert rows["T1"].trip_atd == dt.date(2026, 1, 10) and rows["T1"].carrier is None
    assert rows["T2"].pol_code == " SGSIN " and rows["T2"].actual_duration_hours is None
    assert rows["T1"].upload_file == "u1.csv"


def test_port_map(spark, scratch):
    # Made-up coordinates.
    with open(f"{scratch}/ports.json", "w") as f:
        json.dump({"AAAAA": {"lat": 1.5, "lon": 2.5}, "BBBBB": {"lat": None, "lon": 3.0}}, f)
    rows = {r.port_code: (r.lat, r.lon) for r in read_port_map(spark, f"{scratch}/ports.json").collect()}
    assert rows == {"AAAAA": (1.5, 2.5), "BBBBB": (None, 3.0)}


def test_newest_file_and_routing(spark, scratch):
    for i, name in enumerate(["old.csv", "upload_rows.csv", "new.csv"]):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("a\n1\n")
        os.utime(f"{scratch}/{name}", (time.time() - 100 + i, time.time() - 100 + i))
    assert drop_folder.newest_file(spark, scratch).first().file_name == "new.csv"
    routes = {r.file_name: r.target_table for r in drop_folder.route_folder(spark, scratch, tables.REQUIRED_TABLES, "*.csv").collect()}
    assert routes == {"old.csv": None, "upload_rows.csv": "upload_rows", "new.csv": None}


def test_retrain_guard_logs_and_keeps(spark, sf001, scratch):
    labelled = labelled_trips(tables.uploads(spark, sf001))
    # Made-up accuracy log: the linear model was last trained on fewer rows, at a low accuracy.
    runs = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1), "eta_linear", -1000.0, 1.0, 0.1, 5), (dt.datetime(2025, 1, 2), "delay_risk_forest", 50.0, None, None, 10**9)],
        "training_time timestamp_ntz, model_name string, accuracy_pct double, mae double, r2 double, sample_size bigint",
    )
    verdict = {r.model_name: r for r in guarded_retrain(spark, labelled, runs, scratch).collect()}
    assert verdict["eta_linear"].retrain and verdict["eta_linear"].kept
    assert not verdict["delay_risk_forest"].retrain and verdict["delay_risk_forest"].kept is None
    log = spark.read.parquet(f"{scratch}/model_accuracy_log")
    assert log.where(F.col("model_name") == "eta_linear").count() == 1


def test_doubled_quotes_and_commas_stay_inside_their_field(spark, scratch):
    from freightlens.sources.ingest import EXTRACT_COLUMNS, parse_lines
    from freightlens.sources.uploads import read_upload

    names = [n for n, _ in EXTRACT_COLUMNS]
    fields = ['"Acme ""Sea"", Ltd"' if n == "carrier_name" else "" for n in names]
    lines = spark.createDataFrame([("a.csv", 2, ",".join(fields)), ("a.csv", 3, ",".join([*fields, "more"]))], "source_file string, file_row int, value string")
    good, long = parse_lines(lines).orderBy("file_row").collect()
    assert good.carrier_name == 'Acme "Sea", Ltd' and good.reject_reason is None
    assert long.reject_reason == "too many fields"
    with open(f"{scratch}/up.csv", "w") as file:
        file.write('trip_id,carrier,pol_code\n1,"Acme ""Sea"", Ltd",USNYC\n')
    row = read_upload(spark, f"{scratch}/up.csv").first()
    assert row.carrier == 'Acme "Sea", Ltd' and row.pol_code == "USNYC"


def test_uploads_of_all_kinds_with_rejected_lines(spark, scratch):
    from freightlens.sources.uploads import read_upload_folder

    with open(f"{scratch}/a.csv", "w") as f:
        f.write('TRIP_ID,POL_CODE,ACTUAL_DURATION_HOURS\n"T 1,\n""x""", CN ,1.5\nT2,NA,many\nT3,NULL\n')
    with open(f"{scratch}/b.txt", "w") as f:
        f.write('actual_duration_hours,trip_id,pol_code\n0.1,"",USLAX\n')
    spark.createDataFrame([("T4", "", 2.0)], "trip_id string, PolCode string, actual_duration_hours double").write.parquet(f"{scratch}/c")
    good, bad = read_upload_folder(spark, scratch)
    got = {(r.trip_id, r.pol_code, r.actual_duration_hours) for r in good.collect()}
    assert got == {('T 1,\n"x"', " CN ", 1.5), (None, "USLAX", 0.1), ("T4", None, 2.0)}
    assert {(r.file, r.reason) for r in bad.collect()} == {
        ("a.csv", "actual_duration_hours is no double: many"), ("a.csv", "wrong number of fields"),
    }
