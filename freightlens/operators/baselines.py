"""Normal transit time of each route as known at every month's end, from statistics that can be merged.

A month of a route is summed up once: its trips, their hours and up to
``POINTS`` durations at even ranks.  Such summaries of several months or uploads
merge by putting their durations together, so earlier trips are not read again.
With up to ``POINTS`` trips a summary is exact; beyond that, a quantile taken
from merged summaries is off by less than 1 % of the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.codes import clean_code
from freightlens.operators.scorecards import ROUTE_COLS

POINTS = 200
# Keeps a rank that is a whole number from being rounded up to the next one.
_BELOW = 1e-9


def monthly_statistics(trips: DataFrame) -> DataFrame:
    """Trips, hours and durations at even ranks per route and month of departure.

    Codes are compared without case and surrounding white space; trips without a
    date or a code are left out.  Durations are summarised before the shuffle,
    so a busy route sends one summary per task.
    """
    rows = trips.select(*(clean_code(F.col(c)).alias(c) for c in ROUTE_COLS), F.trunc("trip_atd", "month").alias("month"), "actual_duration_hours")
    ranks = [(i + 0.5) / POINTS - _BELOW for i in range(POINTS)]
    found = rows.dropna(subset=[*ROUTE_COLS, "month"]).groupBy(*ROUTE_COLS, "month").agg(
        F.count("*").alias("trips"),
        F.sum("actual_duration_hours").alias("hours"),
        F.percentile_approx("actual_duration_hours", ranks).alias("durations"),
    )
    every_trip = F.transform(F.sequence(F.lit(1), F.col("trips")), lambda k: F.col("durations")[F.floor(k * POINTS / F.col("trips") + 0.5).cast("int") - 1])
    return found.withColumn("durations", F.when(F.col("trips") <= POINTS, every_trip).otherwise(F.col("durations")))


def _percentile(durations: Column, trips: Column, percent: int) -> Column:
    """The duration at rank ceil(percent % of trips) in sorted (hours, trips) pairs."""
    rank = F.floor((trips * percent + 99) / 100) - 0.5
    start = F.struct(F.lit(0.0).alias("passed"), F.lit(None).cast("double").alias("hours"))
    return F.aggregate(
        durations,
        start,
        lambda seen, d: F.when(seen["passed"] >= rank, seen).otherwise(F.struct((seen["passed"] + d["trips"]).alias("passed"), d["hours"].alias("hours"))),
        lambda seen: seen["hours"],
    )


def baseline_history(statistics: DataFrame) -> DataFrame:
    """One row per route and month with trips: mean, median and 90th percentile of all trips up to its end."""
    weighted = F.transform("durations", lambda d: F.struct(d.alias("hours"), (F.col("trips") / F.size("durations")).alias("trips")))
    months = statistics.groupBy(*ROUTE_COLS, "month").agg(
        F.sum("trips").alias("new_trips"), F.sum("hours").alias("hours"), F.flatten(F.collect_list(weighted)).alias("durations")
    )
    so_far = Window.partitionBy(*ROUTE_COLS).orderBy("month")
    known = months.select(
        *ROUTE_COLS, "month", "new_trips",
        F.sum("new_trips").over(so_far).alias("known_trips"),
        F.sum("hours").over(so_far).alias("hours"),
        F.array_sort(F.flatten(F.collect_list("durations").over(so_far))).alias("durations"),
    )
    return known.select(
        *ROUTE_COLS, "month", "new_trips", "known_trips",
        (F.col("hours") / F.col("known_trips")).alias("mean_hours"),
        _percentile(F.col("durations"), F.col("known_trips"), 50).alias("p50_hours"),
        _percentile(F.col("durations"), F.col("known_trips"), 90).alias("p90_hours"),
    )
