"""Stateful jobs: idempotent loads, all-or-nothing commits, ingest reruns, stream restarts, positions."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from freightlens.operators import models, ordering
from freightlens.plans import warehouse as warehouse_plans
from freightlens.sources import ingest, store, tables
from freightlens.streaming.staging_stream import start_staging_stream

HEADER = ",".join(name for name, _ in ingest.EXTRACT_COLUMNS)
GOOD = "CNSHA,2024-01-01 10:00:00,2024-01-01 09:00:00,USLAX,2024-01-20 10:00:00.123456,,ABCD,Name,ABCD,Name,1234567,V,1,C,OCEAN"


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join([HEADER] + lines) + "\n")


def test_warehouse_load_twice_adds_nothing(spark, sf001, scratch):
    first = warehouse_plans.load_warehouse(spark, sf001, scratch, "load-1")
    counts = {k: v.count() for k, v in first.items()}
    assert counts["trip_fact"] > 0 and counts["port_dim"] > 0
    again = warehouse_plans.load_warehouse(spark, sf001, scratch, "load-2")
    assert {k: v.count() for k, v in again.items()} == {k: 0 for k in counts}
    same_id = warehouse_plans.load_warehouse(spark, sf001, scratch, "load-1")
    assert all(v.count() == 0 for v in same_id.values())
    fact = store.committed(spark, scratch, "trip_fact")
    assert fact.count() == counts["trip_fact"] == fact.select("source_file", "file_row").distinct().count()


def test_uncommitted_load_is_invisible(spark, sf001, scratch):
    rows = tables.staging(spark, sf001).limit(5)
    store.write_load(spark, rows, scratch, "partial", "broken-load")
    store.commit_load(spark, scratch, "other-load", ["nothing"])
    assert store.committed(spark, scratch, "partial").count() == 0


def test_csv_ingest_lines_rejects_gate_and_rerun(spark, scratch):
    drop = f"{scratch}/drop"
    # Made-up extract files: one clean, one with an unparsable timestamp and a short line, one below the gate.
    write_csv(drop, "a.csv", [GOOD] * 10)
    write_csv(drop, "b.csv", [GOOD] * 19 + [GOOD.replace("2024-01-01 10:00:00", "not a time"), "CNSHA,too,short"])
    write_csv(drop, "c.csv", [GOOD.replace("1234567", "UNKNOWN")] * 5 + [GOOD] * 5)
    out = ingest.ingest_files(spark, drop, f"{scratch}/wh", f"{scratch}/archive", "load-1")
    staged = out["staging"]
    per_file = {r.source_file: r["count"] for r in staged.groupBy("source_file").count().collect()}
    assert per_file == {"a.csv": 10, "b.csv": 19}
    assert sorted(r.file_row for r in staged.where("source_file = 'a.csv'").collect()) == list(range(2, 12))
    first = staged.where("source_file = 'a.csv' AND file_row = 2").first()
    assert first.port_of_arrvl_act_dt.microsecond == 123456 and first.port_of_arrvl_est_dt is None
    rejects = {(r.source_file, r.file_row): r.reason for r in out["rejects"].collect()}
    assert rejects == {("b.csv", 21): "port_of_dep_act_dt is not a valid timestamp_ntz", ("b.csv", 22): "too few fields"}
    again = ingest.ingest_files(spark, drop, f"{scratch}/wh", f"{scratch}/archive", "load-2")
    assert again["staging"].count() == 0
    assert store.committed(spark, f"{scratch}/wh", ingest.STAGING_TABLE).count() == 29
    assert spark.read.text(f"{scratch}/archive").count() > 0


def test_archive_keeps_the_lines_that_were_loaded(spark, scratch, monkeypatch):
    drop, write_load = f"{scratch}/drop", store.write_load
    # Made-up extract files: one clean, one below the gate, one with nothing but a header.
    files = {"a.csv": [GOOD] * 3, "b.csv": [GOOD.replace("1234567", "UNKNOWN"), "short"], "c.csv": []}
    for name, lines in files.items():
        write_csv(drop, name, lines)

    def replaced_meanwhile(spark, df, root, table, load_id):
        written = write_load(spark, df, root, table, load_id)
        if table == ingest.REJECT_TABLE:
            write_csv(drop, "a.csv", [GOOD.replace("CNSHA", "CNNGB")] * 3)
        return written

    monkeypatch.setattr(store, "write_load", replaced_meanwhile)
    out = ingest.ingest_files(spark, drop, f"{scratch}/wh", f"{scratch}/archive", "load-1")
    assert {(r.source_file, r.rows, r.loaded) for r in out["files"].collect()} == {("a.csv", 3, True), ("b.csv", 2, False)}
    kept = spark.read.text(f"{scratch}/archive").groupBy("source_file").agg(F.sort_array(F.collect_list("value")).alias("lines"))
    assert {r.source_file: r.lines for r in kept.collect()} == {name: sorted([HEADER, *files[name]]) for name in ("a.csv", "b.csv")}


def test_ingest_stream_restart_loads_each_file_once(spark, scratch):
    drop = f"{scratch}/drop"
    write_csv(drop, "a.csv", [GOOD] * 3)
    root, checkpoint = f"{scratch}/wh", f"{scratch}/checkpoint"
    start_staging_stream(spark, drop, root, f"{scratch}/archive", checkpoint).awaitTermination()
    write_csv(drop, "b.csv", [GOOD] * 4)
    start_staging_stream(spark, drop, root, f"{scratch}/archive", checkpoint).awaitTermination()
    start_staging_stream(spark, drop, root, f"{scratch}/archive", checkpoint).awaitTermination()
    rows = store.committed(spark, root, ingest.STAGING_TABLE)
    assert {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()} == {"a.csv": 3, "b.csv": 4}


@pytest.mark.parametrize("parts", [1, 7])
def test_distributed_position_matches_row_number(spark, parts):
    df = spark.range(0, 5000, numPartitions=parts).withColumn("k", F.pmod(F.col("id") * 7919, F.lit(1000)))
    order = [F.col("k").asc(), F.col("id").desc()]
    got = ordering.distributed_position(df, order, "pos").select("id", "pos")
    want = ordering.bounded_position(df, order, "pos").select("id", "pos")
    assert got.exceptAll(want).count() == 0 and got.count() == 5000


def test_a_load_id_of_digits_stays_visible_and_is_kept_per_table(spark, scratch):
    rows = spark.range(3)
    for table in ("one", "two"):
        assert not store.is_committed(spark, scratch, "007", [table])
        store.write_load(spark, rows, scratch, table, "007")
        store.commit_load(spark, scratch, "007", [table])
        assert store.committed(spark, scratch, table).count() == 3


def test_a_second_run_loads_no_file_twice(spark, sf001, scratch):
    from freightlens.plans.warehouse import load_files

    first = load_files(spark, sf001, scratch, "a").collect()
    again = load_files(spark, sf001, scratch, "b").collect()
    added = ["trips_added", "carriers_added", "vessels_added", "ports_added"]
    assert len(first) == len(again) and sum(r.trips_added for r in first)
    assert all(r[name] == 0 for r in again for name in added)
    repeated = load_files(spark, sf001, scratch, "a").collect()
    assert sorted(repeated) == sorted(first)
    assert store.committed(spark, scratch, "trip_fact").count() == sum(r.trips_added for r in first)


def test_repeating_a_committed_file_load_keeps_its_rows(spark, scratch):
    write_csv(f"{scratch}/drop", "a.csv", [GOOD] * 4)
    for _ in range(2):
        out = ingest.ingest_files(spark, f"{scratch}/drop", f"{scratch}/wh", f"{scratch}/archive", "load-1")
        assert out["staging"].count() == 4 and out["files"].count() == 1
    assert store.committed(spark, f"{scratch}/wh", ingest.STAGING_TABLE).count() == 4


def test_learning_trains_on_growth_and_keeps_the_better_model(spark, sf001, scratch, monkeypatch):
    from freightlens.plans import models
    from freightlens.sources import tables

    rows = tables.uploads(spark, sf001)
    first = models.learning_cycle(spark, rows.where("trip_atd < '2024-01-01'"), scratch, "a")
    assert first.trained and first.published and first.current_accuracy_pct == first.accuracy_pct
    again = models.learning_cycle(spark, rows.where("trip_atd < '2024-01-01'"), scratch, "b")
    assert not again.trained and not again.published and again.current_accuracy_pct == first.accuracy_pct
    train = models.train_eta

    def worse(*args, **kwargs):
        index, fitted, report = train(*args, **kwargs)
        return index, fitted, report.withColumn("accuracy_pct", F.lit(-1000.0))

    monkeypatch.setattr(models, "train_eta", worse)
    before = spark.read.parquet(f"{scratch}/eta_current").first()
    last = models.learning_cycle(spark, rows, scratch, "c")
    assert last.trained and not last.published and last.current_accuracy_pct == first.accuracy_pct
    assert spark.read.parquet(f"{scratch}/eta_current").first() == before


def test_models_with_and_without_risk_beat_the_median(spark, sf01, scratch):
    from freightlens.plans.models import train_with_risk
    from freightlens.sources import tables

    report = train_with_risk(spark, tables.staging(spark, sf01), tables.lane_snapshots(spark, sf01), scratch).collect()
    trips = spark.read.parquet(f"{scratch}/trips")
    middle = trips.where("_train").agg(F.median("actual_duration_hours")).first()[0]
    plain = trips.where("NOT _train").agg(F.avg(F.abs(F.col("actual_duration_hours") - middle)), F.count("*")).first()
    assert {r.feature_set for r in report} == {"route", "route_and_risk"}
    assert all(r.mae < plain[0] and r.held_out_trips == plain[1] for r in report)


def test_training_partitions_grow_once_all_cores_are_busy(spark, monkeypatch):
    useful = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PARTITION", 10)
    monkeypatch.setattr(models, "MOST_ROWS_PER_TRAINING_PARTITION", 50)
    for rows, parts in ((0, 1), (10, 1), (11, 2), (30 * useful, useful), (100 * useful, 2 * useful)):
        assert models.sized_for_training(spark.range(rows)).rdd.getNumPartitions() == parts


def test_forest_remembers_nodes_and_stays_the_same(spark):
    hours = (F.col("id") % 7 * 10 + F.col("id") % 11).alias("actual_duration_hours")
    trips = spark.range(600).select((F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"), hours).repartition(2).persist()
    forest = models.regressors()["random_forest"]
    assert forest.getCacheNodeIds()
    trees = [models.fit_regressor(trips, f, ["a", "b"]).stages[-1].toDebugString.split("\n", 1)[1] for f in (forest, forest.copy({forest.cacheNodeIds: False}))]
    assert trees[0] == trees[1]
    trips.unpersist()
