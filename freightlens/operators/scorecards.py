"""Carrier scorecards, route statistics and lane, destination and hub risk profiles.

Medians are exact (``median`` keeps a value -> count map per group, merged
map-side), so their memory follows the number of distinct durations of a
group, not its row count; a hot route is combined partially before the
shuffle like any other group.  The global median is a scalar subquery
evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_COLS = ["pol_code", "pod_code", "mode_of_transport"]
ON_TIME_FACTOR = 1.1
DELAY_FACTOR = 1.2
SPLIT_DATE = "2025-01-01"


def global_median(labelled: DataFrame) -> Column:
    """Exact median transit of all labelled trips, as a scalar subquery."""
    return labelled.select(F.median("actual_duration_hours")).scalar()


def tier(score: Column) -> Column:
    """Reliability tier of a score: High above 80, Medium above 50, else Low."""
    return F.when(score > 80, F.lit("High")).when(score > 50, F.lit("Medium")).otherwise(F.lit("Low"))


def carrier_scorecard(labelled: DataFrame) -> DataFrame:
    """Per carrier: trips, on-time share against 1.1 x the global median, score, average delay and tier."""
    m = global_median(labelled)
    d = F.col("actual_duration_hours")
    per = (
        labelled.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            (F.avg(F.when(d <= m * ON_TIME_FACTOR, F.lit(1.0)).otherwise(F.lit(0.0))) * 100).alias("on_time_pct"),
            F.avg(d).alias("_mean"),
        )
    )
    return per.select(
        "carrier",
        "total_trips",
        "on_time_pct",
        F.round("on_time_pct", 1).alias("score"),
        F.round(F.col("_mean") - m, 1).alias("avg_delay_hours"),
        tier(F.round("on_time_pct", 1)).alias("reliability_tier"),
    )


def route_key(sep: str = "_") -> Column:
    """Route text of origin, destination and mode joined by ``sep``."""
    return F.concat_ws(sep, *[F.col(c) for c in ROUTE_COLS])


def _routed(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("pol_code").isNotNull() & F.col("pod_code").isNotNull() & F.col("mode_of_transport").isNotNull())


def route_statistics(labelled: DataFrame) -> DataFrame:
    """Mean, sample standard deviation (0.1 x mean for one trip) and count per route."""
    stats = (
        _routed(labelled)
        .withColumn("route", route_key())
        .groupBy("route")
        .agg(F.avg("actual_duration_hours").alias("mean_hours"), F.stddev_samp("actual_duration_hours").alias("_sd"), F.count(F.lit(1)).alias("count"))
    )
    return stats.select(
        "route",
        "mean_hours",
        F.when(F.col("count") == 1, F.col("mean_hours") * 0.1).otherwise(F.col("_sd")).alias("std_hours"),
        "count",
    )


def merge_route_statistics(old: DataFrame, new: DataFrame) -> DataFrame:
    """New statistics replace old ones of the same route; other old routes stay."""
    kept = old.join(new.select("route"), "route", "left_anti")
    return new.withColumn("source", F.lit("new")).unionByName(kept.withColumn("source", F.lit("old")))


def split_by_date(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(older, recent) labelled trips around the statistics refresh date; undated trips count as older."""
    before = labelled.where(F.col("trip_atd").isNull() | (F.col("trip_atd") < F.lit(SPLIT_DATE).cast("date")))
    after = labelled.where(F.col("trip_atd") >= F.lit(SPLIT_DATE).cast("date"))
    return before, after


def with_route_median(labelled: DataFrame) -> DataFrame:
    """Routed labelled trips with their route's exact median as ``baseline``."""
    trips = _routed(labelled)
    medians = trips.groupBy(*ROUTE_COLS).agg(F.median("actual_duration_hours").alias("baseline"))
    return trips.join(medians, ROUTE_COLS, "inner")


def lane_profile(labelled: DataFrame) -> DataFrame:
    """Per lane: mean delay against the route median, its sample deviation (0 for one trip) and volume."""
    t = with_route_median(labelled).withColumn("delay", F.col("actual_duration_hours") - F.col("baseline"))
    return (
        t.withColumn("lane", F.concat_ws("-", "pol_code", "pod_code"))
        .groupBy("lane")
        .agg(
            F.avg("delay").alias("lane_avg_delay"),
            F.coalesce(F.stddev_samp("delay"), F.lit(0.0)).alias("lane_delay_volatility"),
            F.count(F.lit(1)).alias("lane_volume"),
        )
    )


def _delayed() -> Column:
    return F.col("actual_duration_hours") > F.col("baseline") * DELAY_FACTOR


def destination_risk(labelled: DataFrame) -> DataFrame:
    """Per arrival port: share of trips over 1.2 x their route median."""
    t = with_route_median(labelled)
    return (
        t.groupBy("pod_code")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(_delayed()).alias("delayed"))
        .withColumn("dest_risk", F.col("delayed") * 100.0 / F.col("trips"))
    )


def via_port_risk(labelled: DataFrame) -> DataFrame:
    """Per port touched (origin or destination): share of delayed trips."""
    t = with_route_median(labelled).withColumn("_late", _delayed())
    ports = t.select(F.explode(F.array_distinct(F.array("pol_code", "pod_code"))).alias("port"), "_late")
    return (
        ports.groupBy("port")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if("_late").alias("delayed"))
        .withColumn("via_risk", F.col("delayed") * 100.0 / F.col("trips"))
    )


def delay_labels(labelled: DataFrame) -> DataFrame:
    """Labelled trips with ``is_delayed`` = transit over 1.2 x the global median."""
    m = global_median(labelled)
    return labelled.withColumn(
        "is_delayed", F.when(F.col("actual_duration_hours") > m * DELAY_FACTOR, F.lit(1)).otherwise(F.lit(0))
    )


def carrier_lane_scorecard(labelled: DataFrame) -> DataFrame:
    """Reliability of each carrier on each lane against the route's own median transit.

    A trip is on time when it takes at most 1.1 times the exact median of its
    route (origin, destination, mode), so air and ocean lanes are judged on
    their own scale; the delay is transit minus that median.  One row per
    (carrier, origin, destination) with a carrier.
    """
    t = with_route_median(labelled).where(F.col("carrier").isNotNull())
    d, base = F.col("actual_duration_hours"), F.col("baseline")
    per = t.groupBy("carrier", "pol_code", "pod_code").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.avg(F.when(d <= base * ON_TIME_FACTOR, F.lit(1.0)).otherwise(F.lit(0.0))) * 100).alias("on_time_pct"),
        F.avg(d - base).alias("_delay"),
    )
    return per.select(
        "carrier",
        "pol_code",
        "pod_code",
        "trips",
        F.round("on_time_pct", 1).alias("score"),
        F.round("_delay", 1).alias("avg_delay_hours"),
        tier(F.round("on_time_pct", 1)).alias("reliability_tier"),
    )


def carrier_lane_trend(labelled: DataFrame) -> DataFrame:
    """Monthly on-time share of each carrier on each lane, against the route's own median transit.

    Months come from the trip's departure date ('yyyy-MM'); trips without a
    departure date or carrier are left out.  Shows whether a carrier's
    reliability on a lane drifts over time.
    """
    t = with_route_median(labelled).where(F.col("carrier").isNotNull() & F.col("trip_atd").isNotNull())
    d, base = F.col("actual_duration_hours"), F.col("baseline")
    return t.groupBy("carrier", "pol_code", "pod_code", F.date_format("trip_atd", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(F.avg(F.when(d <= base * ON_TIME_FACTOR, F.lit(1.0)).otherwise(F.lit(0.0))) * 100, 1).alias("on_time_pct"),
        F.round(F.avg(d - base), 1).alias("avg_delay_hours"),
    )
