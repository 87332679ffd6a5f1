"""Routes and carriers encoded by their past transit times, so that no trip's own outcome is among its inputs.

A trip only sees trips that left on earlier days.  Sums per key and day come
first, so running totals hold one row per day, however busy a route is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["pol_code", "pod_code", "mode_of_transport"]
CARRIER = ["carrier"]
# An encoding leans towards the mean of all trips as if so many of them were on the route.
PRIOR_TRIPS = 10
ENCODINGS = ["route_target_enc", "carrier_target_enc"]


def _target() -> Column:
    return F.log1p("actual_duration_hours")


def _earlier(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Sum and number of the targets of earlier days per key and day; trips without a day see all that have one."""
    days = trips.groupBy(*keys, "trip_atd").agg(F.sum(_target()).alias("y"), F.count("*").alias("n"))
    before = Window.partitionBy(*keys).orderBy(F.col("trip_atd").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "trip_atd", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in ("y", "n")))


def _joined(trips: DataFrame, sums: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """Trips with two columns of ``sums``; a NULL key equals NULL."""
    sums = sums.toDF(*(f"_k_{k}" for k in keys), *names)
    match = F.lit(True)
    for key in keys:
        match = match & F.col(key).eqNullSafe(F.col(f"_k_{key}"))
    return trips.join(sums, match).drop(*(f"_k_{k}" for k in keys))


def with_target_encodings(trips: DataFrame) -> DataFrame:
    """Adds ENCODINGS to labelled trips; 0 where no trip is earlier."""
    found = _joined(trips, _earlier(trips, []), ["trip_atd"], ("_all_y", "_all_n"))
    mean = F.coalesce(F.try_divide("_all_y", "_all_n"), F.lit(0.0))
    for keys, name in zip((ROUTE, CARRIER), ENCODINGS):
        found = _joined(found, _earlier(trips, keys), [*keys, "trip_atd"], ("_y", "_n"))
        found = found.withColumn(name, (F.col("_y") + PRIOR_TRIPS * mean) / (F.col("_n") + PRIOR_TRIPS)).drop("_y", "_n")
    return found.drop("_all_y", "_all_n")


def encoding_lookup(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Encoding of each value over all trips, for shipments that are yet to be scored."""
    mean = trips.select(F.avg(_target())).scalar()
    return trips.groupBy(*keys).agg(((F.sum(_target()) + PRIOR_TRIPS * F.first(mean)) / (F.count("*") + PRIOR_TRIPS)).alias("target_enc"))
