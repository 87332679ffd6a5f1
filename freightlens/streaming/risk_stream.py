"""Risk alerts as a stream over departures and lane snapshots in order of their dates.

Each micro-batch covers a range of days.  Its alerts and what the next range
needs are committed as one load, named after the last day of the range, so a
batch repeated after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.operators.risk_alerts import advance
from freightlens.sources import store
from freightlens.streaming.positions import Positions

ALERTS, NEWEST, UNDER_WAY = "risk_alerts", "risk_newest_snapshots", "risk_under_way"


def _load_id(last: int) -> str:
    return f"day-{last}"


def _between(column: str, after: int, last: int) -> Column:
    """Days since 1970 in (after, last], in a form that reaches the scan."""
    start, end = (F.date_add(F.lit("1970-01-01").cast("date"), day + 1) for day in (after, last))
    return (F.col(column) >= start) & (F.col(column) < end)


def advance_days(spark: SparkSession, staging: DataFrame, snapshots: DataFrame, after: int, last: int, root: str) -> None:
    """Commit the alerts of the days after one day up to another; the range that ends at ``after`` was committed before, if any."""
    names = [ALERTS, NEWEST, UNDER_WAY]
    if store.is_committed(spark, root, _load_id(last), names):
        return
    left = _between("port_of_dep_act_dt", after, last) | (F.col("port_of_dep_act_dt").isNull() & _between("port_of_dep_est_dt", after, last))
    before = [None, None]
    if store.is_committed(spark, root, _load_id(after), names):
        before = [store.read_load(spark, root, name, _load_id(after)) for name in (NEWEST, UNDER_WAY)]
    last_day = F.date_add(F.lit("1970-01-01").cast("date"), last)
    step = advance(staging.where(left), snapshots.where(_between("snapshot_date", after, last)), last_day, *before)
    for name, rows in zip(names, step):
        store.write_load(spark, rows, root, name, _load_id(last))
    store.commit_load(spark, root, _load_id(last), names)
    for frame in step.held:
        frame.unpersist()


def start_risk_stream(spark: SparkSession, staging: DataFrame, snapshots: DataFrame, root: str, checkpoint: str, days_per_batch: int = 31) -> StreamingQuery | None:
    """Start working through the days up to the newest snapshot; None if there is no snapshot."""
    leaving = staging.select(F.min(F.unix_date(F.to_date(F.coalesce("port_of_dep_act_dt", "port_of_dep_est_dt"))))).first()[0]
    first, last = snapshots.select(F.min(F.unix_date("snapshot_date")), F.max(F.unix_date("snapshot_date"))).first()
    if last is None:
        return None
    spark.dataSource.register(Positions)
    start = min(first, first if leaving is None else leaving) - 1
    ranges = spark.readStream.format("positions").options(first=start, rows=last, rowsPerBatch=days_per_batch).load()

    def alert(batch: DataFrame, batch_id: int) -> None:
        for after, end in batch.collect():  # one range
            advance_days(spark, staging, snapshots, after, end, root)

    return ranges.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint).start()


def alert_all_days(spark: SparkSession, staging: DataFrame, snapshots: DataFrame, root: str, checkpoint: str, days_per_batch: int = 31) -> None:
    """Work through all days there are, then stop. A later call goes on from the checkpoint."""
    query = start_risk_stream(spark, staging, snapshots, root, checkpoint, days_per_batch)
    if query:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
