"""Stores that grow with uploads and days: repeats add nothing, merged statistics stay near the exact ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens.operators import arrival_windows
from freightlens.operators.baselines import baseline_history
from freightlens.operators.uploads import labelled_trips
from freightlens.plans import backtests
from freightlens.plans.alerts import ETA_RISK_EVENTS_SQL
from freightlens.plans.models import ACCURACY_LOG
from freightlens.plans.uploads import BASELINES, TRAINING_SET, add_to_baselines
from freightlens.plans.windows import windows_since
from freightlens.sources import store, tables
from freightlens.streaming.risk_stream import ALERTS, alert_all_days
from freightlens.streaming.upload_stream import start_upload_stream
from tests.frames import assert_same_rows, duckdb_frame


def busy_route(spark, trips):
    """Made-up trips of one route over three months, with codes in both cases."""
    n = F.col("id")
    return spark.range(trips).select(
        F.lit("f").alias("upload_file"), n.cast("string").alias("trip_id"), F.when(n % 2 == 0, " cnsha").otherwise("CNSHA").alias("pol_code"),
        F.lit("NLRTM").alias("pod_code"), F.lit("Ocean ").alias("mode_of_transport"), F.lit("ABCD").alias("carrier"),
        F.date_add(F.lit("2024-01-01").cast("date"), (n % 90).cast("int")).alias("trip_atd"),
        (F.pow(F.pmod(F.hash(n), F.lit(10_000)) / 100, F.lit(2)) + 1).alias("actual_duration_hours"),
    )


def test_merged_quantiles_stay_within_one_percent_of_the_rank(spark, scratch):
    trips = busy_route(spark, 30_000)
    for part in range(3):
        add_to_baselines(spark, trips.where(F.col("trip_id").cast("int") % 3 == part), scratch, str(part))
    add_to_baselines(spark, trips, scratch, "again")
    rows = baseline_history(store.committed(spark, scratch, BASELINES)).orderBy("month").collect()
    assert [r.month.month for r in rows] == [1, 2, 3] and rows[-1].known_trips == 30_000
    for row in rows:
        known = sorted(r[0] for r in trips.where(F.trunc("trip_atd", "month") <= F.lit(row.month)).select("actual_duration_hours").collect())
        assert len(known) == row.known_trips and row.mean_hours == pytest.approx(sum(known) / len(known))
        for share, hours in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            ranks = [i + 1 for i, h in enumerate(known) if h == hours]
            assert min(abs(r - share * len(known)) for r in ranks) <= 0.01 * len(known)


def test_repeated_uploads_and_load_ids_add_nothing(spark, sf001, scratch):
    rows, root = tables.uploads(spark, sf001), f"{scratch}/store"
    rows.coalesce(1).write.parquet(f"{scratch}/drop")

    def run():
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/drop")
        start_upload_stream(spark, stream, root, f"{scratch}/checkpoint").awaitTermination()
        return [store.committed(spark, root, name) for name in (TRAINING_SET, BASELINES)]

    trips, statistics = run()
    want = labelled_trips(rows).count(), statistics.agg(F.sum("trips")).first()[0]
    assert trips.count() == want[0]
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/drop")
    trips, statistics = run()
    assert (trips.count(), statistics.agg(F.sum("trips")).first()[0]) == want
    load = store.committed_loads(spark, root).orderBy("committed_at").first().load_id
    add_to_baselines(spark, rows, root, load)
    assert store.committed(spark, root, TRAINING_SET).count() == want[0]


def test_alerts_survive_a_crash_between_commit_and_checkpoint(spark, sf001, scratch, monkeypatch):
    staging, snapshots, commit, crashes = tables.staging(spark, sf001), tables.lane_snapshots(spark, sf001), store.commit_load, [True]

    def run():
        alert_all_days(spark, staging.union(staging), snapshots, f"{scratch}/store", f"{scratch}/checkpoint", days_per_batch=400)

    def committed_then_lost(*args):
        commit(*args)
        if crashes:
            crashes.clear()
            raise RuntimeError("lost after the commit")

    monkeypatch.setattr(store, "commit_load", committed_then_lost)
    with pytest.raises(Exception, match="lost after the commit"):
        run()
    run()
    assert_same_rows(store.committed(spark, f"{scratch}/store", ALERTS).toPandas(), duckdb_frame(sf001, ETA_RISK_EVENTS_SQL))


def test_backtest_trains_on_earlier_trips_only(spark, sf001, scratch):
    trips, since = labelled_trips(tables.uploads(spark, sf001)), dt.date(2025, 7, 1)
    report = backtests.backtest(spark, trips, f"{scratch}/run", since).orderBy("quarter", "model").collect()
    assert [(r.quarter, r.model) for r in report] == [(q, m) for q in (since, dt.date(2025, 10, 1)) for m in ("frozen", "retrained")]
    for row in report:
        day = row.quarter if row.model == "retrained" else since
        assert row.training_trips == trips.where(F.col("trip_atd") < F.lit(day)).count()
        assert row.scored_trips == trips.where(F.trunc("trip_atd", "quarter") == F.lit(row.quarter)).count()
    assert spark.read.parquet(f"{scratch}/run/{ACCURACY_LOG}").count() == 4
    assert backtests.backtest(spark, trips, f"{scratch}/none", dt.date(2000, 1, 1)).count() == 0


def test_windows_hold_for_later_trips_and_are_learned_once(spark, sf01, scratch, monkeypatch):
    staging = tables.staging(spark, sf01)
    first = windows_since(spark, staging, scratch).toPandas()
    monkeypatch.setattr(arrival_windows, "fit", None)
    # Ports, carriers and modes that no trip had, and no arrival to look at.
    unknown = {c: F.lit(None).cast("string") for c in ("port_of_dep", "mode_of_transport", "carrier_scac_code")}
    again = windows_since(spark, staging.withColumns(unknown).withColumn("port_of_arrvl_act_dt", F.lit(None).cast("timestamp_ntz")), scratch).toPandas()
    for found in (first, again):
        assert len(found) == len(first) and (found.departure < found.earliest_arrival).all()
        assert (found.earliest_arrival <= found.likely_arrival).all() and (found.likely_arrival <= found.latest_arrival).all()
    done = staging.where("port_of_arrvl_act_dt > coalesce(port_of_dep_act_dt, port_of_dep_est_dt)")
    done = first.merge(done.select("source_file", "file_row", "port_of_arrvl_act_dt").distinct().toPandas(), on=["source_file", "file_row"])
    assert 0.75 <= done.port_of_arrvl_act_dt.between(done.earliest_arrival, done.latest_arrival).mean() <= 0.85
