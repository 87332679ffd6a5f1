"""Alerts for shipments under way whose lane's congestion or weather risk rises to a higher band.

Time advances in ranges of days.  Between two ranges only the newest snapshot of
each carrier and lane and the shipments still under way are kept, so a range
reads its own departures and snapshots and nothing earlier.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.timecols import departure
from freightlens.operators.lanes import LEVEL_SCORES, asof_lane_risk, level_from_score, snapshot_per_day
from freightlens.operators.scoring import CONGESTION_BANDS, WEATHER_BANDS, band_number
from freightlens.operators.trips import LINE_KEY, distinct_lines

LANE = ["carrier_scac_code", "lane_name"]
FACTORS = {"congestion": ("congestion_level", "port_congestion_score", CONGESTION_BANDS), "weather": ("weather_severity", "weather_risk_score", WEATHER_BANDS)}


class Step(NamedTuple):
    """What a range of days gives: alerts, newest snapshots per lane, and shipments still under way with their highest bands.

    ``held`` are the cached frames that these share, to be released once they are written.
    """

    events: DataFrame
    newest: DataFrame
    under_way: DataFrame
    held: tuple[DataFrame, ...]


def _departed(staging: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Shipments with the day of departure and arrival and the band of each factor at departure."""
    arrival = F.to_date(departure(F.col("port_of_arrvl_act_dt"), F.col("port_of_arrvl_est_dt")))
    arrivals = distinct_lines(staging, ["port_of_arrvl_act_dt", "port_of_arrvl_est_dt"]).select(*LINE_KEY, arrival.alias("until")).where("until IS NOT NULL")
    bands = [band_number(F.col(level)).alias(name) for name, (level, _, _) in FACTORS.items()]
    start = asof_lane_risk(staging, snapshots).select(*LINE_KEY, *LANE, F.to_date("departure").alias("since"), *bands)
    return start.join(arrivals, LINE_KEY).where("until > since")


def _label(factor: Column, number: Column) -> Column:
    labels = F.create_map(*[x for name, (_, _, bands) in FACTORS.items() for x in (F.lit(name), F.array(*map(F.lit, bands)))])
    return labels[factor][number]


def advance(staging: DataFrame, snapshots: DataFrame, last_day: Column, newest: DataFrame | None = None, under_way: DataFrame | None = None) -> Step:
    """Alerts of a range of days that ends with ``last_day``.

    ``staging`` and ``snapshots`` hold the departures and snapshots of the range;
    ``newest`` and ``under_way`` come from the range before.
    """
    columns = [*LANE, "snapshot_date", *LEVEL_SCORES]
    known = snapshots.select(*columns) if newest is None else snapshots.select(*columns).unionByName(newest)
    shipments = _departed(staging, known)
    if under_way is not None:
        shipments = shipments.unionByName(under_way)
    shipments = shipments.persist()
    days = snapshot_per_day(snapshots)
    during = (F.col("snapshot_date") > F.col("since")) & (F.col("snapshot_date") <= F.col("until"))
    levels = [F.struct(F.lit(name).alias("factor"), level_from_score(F.col(f"s.{score}")).alias("level"), F.col(name).alias("start"))
              for name, (_, score, _) in FACTORS.items()]
    seen = shipments.join(days, LANE).where(during).select(*LINE_KEY, "snapshot_date", F.inline(F.array(*levels)))
    # Only the first day of a band above the one at departure can be an alert: these few rows per shipment are found before the shuffle.
    seen = seen.withColumn("band", band_number(F.col("level"))).where("band > start")
    seen = seen.groupBy(*LINE_KEY, "factor", "start", "band").agg(F.min(F.struct("snapshot_date", "level")).alias("f")).select("*", "f.*")
    earlier = Window.partitionBy(*LINE_KEY, "factor").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    rising = seen.withColumn("highest", F.greatest("start", F.max("band").over(earlier))).where("band > highest").persist()
    events = rising.select(
        *LINE_KEY, "factor", "snapshot_date", "level",
        _label(F.col("factor"), F.col("band")).alias("band"), _label(F.col("factor"), F.col("highest")).alias("previous_band"),
    )
    tops = rising.groupBy(*LINE_KEY).agg(*(F.max(F.when(F.col("factor") == name, F.col("band"))).alias(f"_{name}") for name in FACTORS))
    still = shipments.where(F.col("until") > last_day).join(tops, LINE_KEY, "left")
    still = still.select(*LINE_KEY, *LANE, "since", "until", *(F.greatest(name, f"_{name}").alias(name) for name in FACTORS))
    latest = snapshot_per_day(known).groupBy(*LANE).agg(F.max(F.struct("snapshot_date", "s")).alias("d"))
    return Step(events, latest.select(*LANE, "d.snapshot_date", "d.s.*"), still, (shipments, rising))
