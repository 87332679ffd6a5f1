"""Arrival windows: the earliest, likely and latest arrival of a shipment, learned from completed trips.

The hours of a trip are compared on a log scale with what its route and carrier
usually take.  What is left over varies by mode of transport, and its
percentiles give the window.  The fitted model is a small lookup per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.codes import clean_code
from freightlens.functions.timecols import add_hours, hours_between
from freightlens.operators.trips import LINE_KEY, distinct_lines, with_departure

# Each level leans towards the one before it as if so many trips agreed with that one.
LEVELS = {"all": (["any"], 0), "mode": (["mode"], 10), "ports": (["pol", "pod", "mode"], 2), "carrier": (["carrier"], 20)}
SHARES = {"earliest": 0.1, "likely": 0.5, "latest": 0.9}
# Below this many trips, a mode takes the percentiles of all modes.
ENOUGH_TRIPS = 200
SHORTEST_HOURS = 0.01


def shipments(staging: DataFrame) -> DataFrame:
    """Shipments with a departure; missing ports, carriers and modes are values of their own."""
    codes = {"pol": "port_of_dep", "pod": "port_of_arr", "mode": "mode_of_transport", "carrier": "carrier_scac_code"}
    lines = distinct_lines(staging, [*codes.values(), "port_of_dep_act_dt", "port_of_dep_est_dt", "port_of_arrvl_act_dt"])
    named = [F.coalesce(clean_code(F.col(c)), F.lit("")).alias(name) for name, c in codes.items()]
    return with_departure(lines).where("departure IS NOT NULL").select(*LINE_KEY, F.lit(1).alias("any"), *named, "departure", F.col("port_of_arrvl_act_dt").alias("arrived"))


def _usual(level: str) -> str:
    return f"usual_{level}"


def fit(trips: DataFrame) -> dict[str, DataFrame]:
    """Lookups of the model from completed trips: mean deviation per value of each level, and percentiles of the rest.

    The deviation of a trip from its own group leaves the trip itself out, so
    the windows are as wide for new trips as they have to be.
    """
    rest = trips.withColumn("rest", F.log(F.greatest(hours_between(F.col("departure"), F.col("arrived")), F.lit(SHORTEST_HOURS))))
    found = {}
    for level, (keys, agreeing) in LEVELS.items():
        sums = rest.groupBy(*keys).agg(F.sum("rest").alias("total"), F.count("*").alias("trips"))
        found[level] = sums.select(*keys, (F.col("total") / (F.col("trips") + agreeing)).alias(_usual(level)))
        others = F.coalesce(F.try_divide(F.col("total") - F.col("rest"), F.col("trips") - 1 + agreeing), F.lit(0.0))
        rest = rest.join(sums, keys).withColumn("rest", F.col("rest") - others).drop("total", "trips")
    spread = F.percentile_approx("rest", list(SHARES.values())).alias("spread")
    # The row without a mode is about all trips.
    found["spread"] = rest.rollup("mode").agg(spread, F.count("*").alias("trips"))
    return found


def windows(trips: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """The window of each shipment; values that the model has not seen take what is usual for all others."""
    found, spread = trips, model["spread"]
    for level, (keys, _) in LEVELS.items():
        found = found.join(model[level], keys, "left")
    usual = sum(F.coalesce(_usual(level), F.lit(0.0)) for level in LEVELS)
    of_all = spread.where("mode IS NULL").select("spread").scalar()
    found = found.join(spread.where(F.col("trips") >= ENOUGH_TRIPS).select("mode", "spread"), "mode", "left")
    found = found.withColumns({"usual": usual, "spread": F.coalesce("spread", of_all)})
    hours = [F.greatest(F.exp(F.col("usual") + F.col("spread")[i]), F.lit(SHORTEST_HOURS)) for i in range(len(SHARES))]
    return found.select(*LINE_KEY, "departure", *(add_hours(F.col("departure"), h).alias(f"{name}_arrival") for name, h in zip(SHARES, hours)))
