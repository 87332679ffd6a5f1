"""Streams into stored tables: repeated batches, repeated files, corrections in any order, archiving."""

from __future__ import annotations

import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from freightlens.operators import arrival_history, warehouse
from freightlens.sources import parts, store, tables
from freightlens.streaming import warehouse_stream
from freightlens.streaming.warehouse_stream import start_warehouse_stream


def digests(folder):
    return {p.rsplit("/", 1)[1]: hashlib.md5(open(p, "rb").read()).hexdigest() for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_reports_change_only_the_parts_they_touch(spark, sf001, scratch):
    predictions, reports = tables.predictions(spark, sf001), tables.arrivals(spark, sf001)
    arrival_history.create_table(spark, predictions, scratch)
    early = reports.where("reported_at < '2024-06-01'")
    # The later reports come first.
    assert arrival_history.apply_reports(spark, reports.where("reported_at >= '2024-06-01'"), scratch, "late") > 0
    assert arrival_history.apply_reports(spark, early, scratch, "early") > 0
    files = digests(scratch)
    assert arrival_history.apply_reports(spark, reports, scratch, "again") == 0
    assert digests(scratch) == files
    table = parts.read_parts(spark, scratch, arrival_history.TABLE)
    assert table.count() == predictions.count()
    one = table.where("ata_datetime IS NOT NULL").first()
    fix = spark.createDataFrame([(one.prediction_id, one.ata_datetime, one.updated_at)], "prediction_id string, actual_arrival timestamp_ntz, reported_at timestamp_ntz")
    fix = fix.withColumn("actual_arrival", F.expr("actual_arrival + INTERVAL 1 HOUR")).withColumn("reported_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    before = parts.current_parts(spark, scratch, arrival_history.TABLE)
    assert arrival_history.apply_reports(spark, fix, scratch, "fix") == 1
    after = parts.current_parts(spark, scratch, arrival_history.TABLE)
    assert sum(after[p] != before[p] for p in before) == 1
    now = parts.read_parts(spark, scratch, arrival_history.TABLE)
    assert now.exceptAll(table).select("prediction_id").collect() == [(one.prediction_id,)]
    assert now.where(F.col("prediction_id") == one.prediction_id).first().status == "COMPLETED"


def test_failed_change_leaves_the_table_as_it_was(spark, sf001, scratch, monkeypatch):
    predictions, reports = tables.predictions(spark, sf001), tables.arrivals(spark, sf001)
    arrival_history.create_table(spark, predictions, scratch)

    def lost(*args):
        raise RuntimeError("lost before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(store, "commit_load", lost)
        with pytest.raises(RuntimeError):
            arrival_history.apply_reports(spark, reports, scratch, "one")
    assert parts.read_parts(spark, scratch, arrival_history.TABLE).where("size(reports) > 0").count() == 0
    assert arrival_history.apply_reports(spark, reports, scratch, "one") > 0


def test_warehouse_stream_repeats_nothing_and_archives_files(spark, sf001, scratch, monkeypatch):
    staging = tables.staging(spark, sf001)
    registries = tuple(read(spark, sf001) for read in (tables.carriers, tables.vessels, tables.ports))
    root, drop = f"{scratch}/warehouse", f"{scratch}/drop"

    def run():
        start_warehouse_stream(
            spark, f"{drop}/*/*.parquet", staging.schema, registries, root, f"{scratch}/archive", f"{scratch}/checkpoint", files_per_batch=2
        ).awaitTermination()

    staging.withColumn("f", F.col("source_file")).repartition("f").write.partitionBy("f").parquet(drop)
    sent, commit, crashes = digests(drop), store.commit_load, [True]

    def committed_then_lost(*args):
        commit(*args)
        if crashes:
            crashes.clear()
            raise RuntimeError("lost after the commit")

    monkeypatch.setattr(store, "commit_load", committed_then_lost)
    with pytest.raises(Exception, match="lost after the commit"):
        run()
    run()
    fact = store.committed(spark, root, warehouse.TRIP_FACT)
    rows = fact.count()
    want = warehouse.load_ready_files(spark, staging, *registries, f"{scratch}/whole", "all").agg(F.sum("trips_added")).first()[0]
    assert rows == want == fact.select("source_file", "file_row").distinct().count()
    # The same rows under new file names.
    staging.withColumn("f", F.concat(F.lit("again-"), "source_file")).repartition("f").write.mode("append").partitionBy("f").parquet(drop)
    run()
    assert store.committed(spark, root, warehouse.TRIP_FACT).count() == rows
    archived = digests(f"{scratch}/archive")
    assert sent.items() <= archived.items() and not sent.keys() & digests(drop).keys()


def test_warehouse_stream_checks_only_files_not_loaded_before(spark, sf001, scratch, monkeypatch):
    schema, root, seen = tables.staging(spark, sf001).schema, f"{scratch}/warehouse", []
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name != "source_file"]
    lines = spark.range(6).select(F.expr("elt(id % 3 + 1, 'old.csv', 'new.csv', NULL)").alias("source_file"), *columns)
    lines.select(*schema.names).write.parquet(f"{scratch}/drop")
    store.put_load(spark.createDataFrame([("old.csv",)], "source_file string"), root, warehouse.LOADED_FILES, "earlier")
    store.commit_load(spark, root, "earlier", [warehouse.LOADED_FILES])
    monkeypatch.setattr(warehouse_stream, "load_ready_files", lambda spark, batch, *more: seen.extend(r.source_file for r in batch.collect()))
    start_warehouse_stream(spark, f"{scratch}/drop/*.parquet", schema, (), root, f"{scratch}/archive", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(seen, key=str) == [None, None, "new.csv", "new.csv"]


def test_encodings_never_see_a_trip_itself_or_later_ones(spark, sf001):
    from freightlens.operators.encodings import ENCODINGS, with_target_encodings
    from freightlens.operators.uploads import labelled_trips

    trips = labelled_trips(tables.uploads(spark, sf001)).where("trip_id IS NOT NULL")
    day = trips.where("trip_atd IS NOT NULL").agg(F.median(F.unix_date("trip_atd")).cast("int")).first()[0]
    late = F.unix_date("trip_atd") >= day
    changed = trips.withColumn("actual_duration_hours", F.when(late, F.col("actual_duration_hours") * 9).otherwise(F.col("actual_duration_hours")))
    seen = F.unix_date("trip_atd") <= day
    rows = ["trip_id", "trip_atd", *(F.round(c, 9) for c in ENCODINGS)]
    before, after = (with_target_encodings(t).where(seen).select(*rows) for t in (trips, changed))
    assert before.count() and before.exceptAll(after).count() == 0
