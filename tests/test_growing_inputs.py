"""Jobs whose effort must not outgrow their input: what they shuffle, and how many batches and reads they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.operators import geometry, risk_alerts, warehouse
from freightlens.sources import ingest, store, tables
from freightlens.streaming import staging_stream
from tests.test_jobs import GOOD, write_csv


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(folder: str, count: int) -> None:
    for i in range(count):
        write_csv(folder, f"{i}.csv", [GOOD, GOOD])


def test_waiting_extract_files_are_loaded_together(spark, scratch):
    write_files(f"{scratch}/drop", 5)
    staging_stream.start_staging_stream(spark, f"{scratch}/drop", f"{scratch}/wh", f"{scratch}/archive", f"{scratch}/checkpoint").awaitTermination()
    assert store.committed(spark, f"{scratch}/wh", ingest.STAGING_TABLE).count() == 10
    assert store.committed_loads(spark, f"{scratch}/wh").count() == 1


def test_the_ingest_stream_lists_files_without_reading_their_lines(spark, scratch):
    write_files(f"{scratch}/drop", 3)
    write_csv(f"{scratch}/drop", "with space.csv", [GOOD, GOOD])
    open(f"{scratch}/drop/empty.csv", "w").close()
    stream = staging_stream.start_staging_stream(spark, f"{scratch}/drop", f"{scratch}/wh", f"{scratch}/archive", f"{scratch}/checkpoint")
    stream.awaitTermination()
    assert sum(p["numInputRows"] for p in stream.recentProgress) == 4
    assert store.committed(spark, f"{scratch}/wh", ingest.STAGING_TABLE).count() == 8


def test_extract_lines_are_numbered_where_they_are_read(spark, scratch):
    write_files(f"{scratch}/drop", 2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with files too large to broadcast
    try:
        done = spark.createDataFrame([("0.csv",)], "source_file string")
        lines = ingest.read_lines(spark, f"{scratch}/drop", done)
        assert "BroadcastHashJoin [source_file" in plan(lines)
        assert sorted((r.source_file, r.file_row) for r in lines.collect()) == [("1.csv", n) for n in (1, 2, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_each_extract_line_is_searched_and_typed_once(spark):
    # Made-up damaged lines.
    values = [None, "", "," * 14, "," * 15, "," * 14 + '"a""b,c"', "x,2024-01-01,never" + "," * 12, "x," + " ," * 13]
    lines = spark.createDataFrame([("a.csv", n, v) for n, v in enumerate(values, 2)], "source_file string, file_row int, value string")
    parsed = ingest.parse_lines(lines)
    shape = plan(parsed)
    assert shape.count("from_csv(") == shape.count("regexp_replace(") == 1 and shape.count("try_cast(") == 4
    late = "port_of_dep_act_dt is not a valid timestamp_ntz"
    reasons = ["line does not parse", "too few fields", None, "too many fields", None, late.replace("act", "est"), late]
    assert [r.reject_reason for r in parsed.orderBy("file_row").collect()] == reasons


def test_first_files_of_new_codes_are_found_in_one_pass(spark):
    rows = [("b", "X", "one"), ("a", "X", "two"), ("a", "X", None), (None, "X", "one"), ("c", "Y", "one"), ("c", "Y", "one"), (None, "Z", "one"), ("", " X", "one")]
    staging = spark.createDataFrame(rows, "source_file string, carrier_scac_code string, carrier_name string")
    staging = staging.withColumn("master_carrier_scac_code", F.lit(None).cast("string")).withColumn("master_carrier_name", F.lit("none"))
    registry = spark.createDataFrame([("W",), (None,)], "crr_scac_cd string")
    found = warehouse._first_bringers(warehouse.new_carriers(staging, registry, ("source_file",)), "crr_scac_cd")
    shape = plan(found)
    assert shape.count("WindowGroupLimit") == 2 and shape.count("Join") == 1
    assert sorted((r.source_file, r.crr_scac_cd, str(r.crr_name)) for r in found.collect()) == [("", " X", "one"), ("a", "X", "None"), ("a", "X", "two"), ("c", "Y", "one")]


def test_alerts_and_shipments_under_way_share_one_pass(spark, sf001):
    step = risk_alerts.advance(tables.staging(spark, sf001), tables.lane_snapshots(spark, sf001), F.lit("2024-06-30").cast("date"))
    assert "InMemoryTableScan" in plan(step.events) and "InMemoryTableScan" in plan(step.under_way)
    for frame in step.held:
        frame.unpersist()


def test_positions_are_summed_up_before_the_shuffle(spark, sf001):
    cells = geometry.traffic_density(tables.staging(spark, sf001), tables.ports(spark, sf001))
    shuffles = [line for line in plan(cells).splitlines() if "Exchange hashpartitioning" in line]
    assert sum("source_file" in line for line in shuffles) == 1  # repeated lines are removed, nothing else
    assert cells.where("shipments > shipment_days OR shipments < 1").count() == 0 and cells.count()
