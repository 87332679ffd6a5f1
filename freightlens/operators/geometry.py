"""Port coordinates, distances, map paths, emissions and tracking records.

``port_locations`` is a fixed lookup table of a few hundred ports, so it is
broadcast; every shipment-side operator here is a narrow projection after that
join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.codes import clean_code
from freightlens.functions.geo import central_angle, co2_kg, display_units, haversine_km, implied_speed_kmh
from freightlens.functions.timecols import departure, hours_between, micros_between, midnight
from freightlens.operators.routing import HUB_PORTS
from freightlens.operators.trips import LINE_KEY, distinct_lines

PATH_POINTS = 100
# Position (lat, lon) of hubs that the port list may lack.
HUB_POSITIONS = {
    "SGSIN": (1.27, 103.82),
    "BEANR": (51.23, 4.42),
    "DEHAM": (53.55, 9.97),
    "AEDXB": (25.27, 55.28),
    "SAJED": (21.47, 39.15),
    "OMSLL": (17.05, 54.11),
    "USLAX": (33.72, -118.28),
    "USNYC": (40.71, -74.01),
    "CAMTR": (45.5, -73.55),
}


def port_points(ports: DataFrame) -> DataFrame:
    """Code -> (lat, lon) with unknown coordinates as (0, 0)."""
    missing = F.col("lat").isNull() | F.col("lon").isNull()
    return ports.select(
        F.col("port_code").alias("_code"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("lat")).alias("_lat"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("lon")).alias("_lon"),
    )


def with_coordinates(df: DataFrame, ports: DataFrame, code_col: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>_lat``/``<prefix>_lon`` for the first five characters of a code; (0, 0) when unknown."""
    pts = F.broadcast(port_points(ports))
    joined = df.join(pts, F.substring(df[code_col], 1, 5) == pts["_code"], "left")
    return (
        joined.withColumn(f"{prefix}_lat", F.coalesce(F.col("_lat"), F.lit(0.0)))
        .withColumn(f"{prefix}_lon", F.coalesce(F.col("_lon"), F.lit(0.0)))
        .drop("_code", "_lat", "_lon")
    )


def with_geometry(df: DataFrame, ports: DataFrame, pol: str, pod: str, hours: F.Column, mode_upper: F.Column) -> DataFrame:
    """Coordinates of both ends, distance, implied speed, display units and CO2."""
    g = with_coordinates(with_coordinates(df, ports, pol, "origin"), ports, pod, "dest")
    dist = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    g = g.withColumn("distance_km", dist).withColumn("speed_kmh", implied_speed_kmh(F.col("distance_km"), hours))
    units = display_units(F.col("distance_km"), F.col("speed_kmh"), mode_upper)
    return g.withColumns(units).withColumn("co2_kg", co2_kg(F.col("distance_km"), mode_upper))


GEOMETRY_COLUMNS = ["distance_km", "speed_kmh", "distance_value", "distance_unit", "speed_value", "speed_unit", "co2_kg"]


def shipment_geometry(predictions: DataFrame, ports: DataFrame) -> DataFrame:
    """Distance, implied speed, display units and CO2 of each prediction."""
    m = F.upper(F.col("mode_of_transport"))
    g = with_geometry(predictions, ports, "pol_code", "pod_code", F.col("predicted_hours"), m)
    return g.select("prediction_id", *GEOMETRY_COLUMNS)


def _with_known_ends(routes: DataFrame, ports: DataFrame) -> DataFrame:
    """Routes whose two ports have coordinates, as ``o_lat``, ``o_lon``, ``d_lat`` and ``d_lon``."""
    g = with_coordinates(with_coordinates(routes, ports, "pol_code", "o"), ports, "pod_code", "d")
    return g.where(~((F.col("o_lat") == 0) & (F.col("o_lon") == 0)) & ~((F.col("d_lat") == 0) & (F.col("d_lon") == 0)))


def _on_great_circle(f: F.Column) -> list[F.Column]:
    """``lat`` and ``lon`` at the share ``f`` of the way from (o_lat, o_lon) to (d_lat, d_lon); ``_d`` is the angle between them."""
    d = F.col("_d")
    la1, lo1 = F.radians("o_lat"), F.radians("o_lon")
    la2, lo2 = F.radians("d_lat"), F.radians("d_lon")
    a = F.try_divide(F.sin((F.lit(1.0) - f) * d), F.sin(d))
    b = F.try_divide(F.sin(f * d), F.sin(d))
    x = a * F.cos(la1) * F.cos(lo1) + b * F.cos(la2) * F.cos(lo2)
    y = a * F.cos(la1) * F.sin(lo1) + b * F.cos(la2) * F.sin(lo2)
    z = a * F.sin(la1) + b * F.sin(la2)
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    same = d == 0
    return [F.when(same, F.col("o_lat")).otherwise(lat).alias("lat"), F.when(same, F.col("o_lon")).otherwise(lon).alias("lon")]


def _with_angle(g: DataFrame) -> DataFrame:
    return g.withColumn("_d", central_angle(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")))


def _path_points(g: DataFrame, keys: list[str], points: int) -> DataFrame:
    """``points + 1`` interpolated points along the great circle between the two ends of each row."""
    g = _with_angle(g).select("*", F.explode(F.sequence(F.lit(0), F.lit(points))).alias("point"))
    return g.select(*keys, F.col("point").cast("int"), *_on_great_circle(F.col("point") / F.lit(float(points))))


CELL_DEGREES = 5


DAY_MICROS = 86_400_000_000
# Positions that a task works out at once; a longer voyage is taken alone.
POSITIONS_AT_ONCE = 500_000


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions and shipments per month and cell, for each batch of shipments."""
    for batch in batches:
        left, arrived, first = (batch.column(c).cast(pa.int64()).to_numpy() for c in ("left", "arrived", "first"))
        ends = [batch.column(c).to_numpy() for c in ("o_lat", "o_lon", "d_lat", "d_lon", "_d")]
        days = (arrived - first) // DAY_MICROS + 1
        group = np.cumsum(days) // POSITIONS_AT_ONCE
        for part in np.split(np.arange(len(days)), np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                yield _cells_of(left[part], arrived[part], first[part], days[part], *(e[part] for e in ends))


def _cells_of(left, arrived, first, days, o_lat, o_lon, d_lat, d_lon, angle) -> pa.RecordBatch:
    """The cells on the great circles of some shipments, each ``days`` noons under way."""
    ship = np.repeat(np.arange(len(days)), days)
    noon = first[ship] + (np.arange(len(ship)) - np.repeat(np.cumsum(days) - days, days)) * DAY_MICROS
    way, d = (noon - left[ship]) / (arrived - left)[ship], angle[ship]
    la1, lo1, la2, lo2 = map(np.radians, (o_lat, o_lon, d_lat, d_lon))
    start, end = ((np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)) for la, lo in ((la1, lo1), (la2, lo2)))
    stays = d == 0
    sin_d = np.where(stays, 1.0, np.sin(d))
    a, b = np.sin((1 - way) * d) / sin_d, np.sin(way * d) / sin_d
    x, y, z = (a * s[ship] + b * e[ship] for s, e in zip(start, end))
    lat = np.where(stays, o_lat[ship], np.degrees(np.arctan2(z, np.hypot(x, y))))
    lon = np.where(stays, o_lon[ship], np.degrees(np.arctan2(y, x)))
    month = noon.astype("datetime64[us]").astype("datetime64[M]")
    rows, cols = (np.floor(v / CELL_DEGREES).astype(np.int64) for v in (lat, lon))
    # One number per month and cell: -90 to 90 and -180 to 180 degrees give fewer than 100 rows and columns each.
    kinds, kind = np.unique((month.astype(np.int64) * 100 + rows + 50) * 100 + cols + 50, return_inverse=True)
    once = np.unique(ship * len(kinds) + kind) % len(kinds)
    months = (kinds // 10_000).astype("datetime64[M]").astype("datetime64[D]")
    cells = (((part - 50) * CELL_DEGREES).astype(np.int32) for part in (kinds // 100 % 100, kinds % 100))
    counts = (np.bincount(k, minlength=len(kinds)) for k in (kind, once))
    return pa.RecordBatch.from_arrays([pa.array(v) for v in (months, *cells, *counts)], ["month", "cell_lat", "cell_lon", "shipment_days", "shipments"])


def traffic_density(staging: DataFrame, ports: DataFrame) -> DataFrame:
    """Positions at noon of shipments under way, counted per month and cell of CELL_DEGREES.

    Codes are compared without case and surrounding white space; shipments with
    an unknown end are left out.  Each task places its own shipments and sums
    them up per month and cell, so only these sums are shuffled.
    """
    times = ["port_of_dep_act_dt", "port_of_dep_est_dt", "port_of_arrvl_act_dt", "port_of_arrvl_est_dt"]
    trips = distinct_lines(staging, ["port_of_dep", "port_of_arr", *times]).select(
        *LINE_KEY, clean_code(F.col("port_of_dep")).alias("pol_code"), clean_code(F.col("port_of_arr")).alias("pod_code"),
        departure(F.col(times[0]), F.col(times[1])).alias("left"), departure(F.col(times[2]), F.col(times[3])).alias("arrived"),
    ).where("arrived > left")
    day, noon = F.expr("INTERVAL 1 DAY"), midnight(F.to_date("left")) + F.expr("INTERVAL 12 HOURS")
    trips = trips.withColumn("first", F.when(noon < F.col("left"), noon + day).otherwise(noon)).where("first <= arrived")

    placed = _with_angle(_with_known_ends(trips, ports)).select("left", "arrived", "first", "o_lat", "o_lon", "d_lat", "d_lon", "_d")
    cells = placed.mapInArrow(_count_cells, "month date, cell_lat int, cell_lon int, shipment_days long, shipments long")
    return cells.groupBy("month", "cell_lat", "cell_lon").agg(F.sum("shipment_days").alias("shipment_days"), F.sum("shipments").alias("shipments"))


def great_circle_path(predictions: DataFrame, ports: DataFrame, points: int = PATH_POINTS) -> DataFrame:
    """Map path of each predicted port pair along its great circle."""
    pairs = predictions.select("pol_code", "pod_code").where(F.col("pol_code").isNotNull() & F.col("pod_code").isNotNull()).distinct()
    return _path_points(_with_known_ends(pairs, ports), ["pol_code", "pod_code"], points)


def hub_positions(ports: DataFrame) -> F.Column:
    """Map hub code -> (lat, lon): from the port list where both are known, else from HUB_POSITIONS."""
    listed = ports.where(F.col("port_code").isin(*HUB_PORTS) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    found = HUB_POSITIONS | {r.port_code: (r.lat, r.lon) for r in listed.collect()}  # at most the fixed hubs
    return F.create_map(*[x for k, (lat, lon) in found.items() for x in (F.lit(k), F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")))])


def path_via_hubs(routes: DataFrame, ports: DataFrame, points: int = PATH_POINTS) -> DataFrame:
    """Map path of each route in legs between its origin, its ``hubs`` and its destination.

    Hubs without a known position are skipped.
    """
    known = hub_positions(ports)

    def end(prefix: str) -> F.Column:
        return F.array(F.struct(F.col(f"{prefix}_lat").alias("lat"), F.col(f"{prefix}_lon").alias("lon")))

    keys = ["pol_code", "pod_code", "mode_of_transport"]
    stops = _with_known_ends(routes.withColumn("hubs", F.array_compact(F.transform("hubs", lambda hub: F.try_element_at(known, hub)))), ports)
    stops = stops.select(*keys, F.concat(end("o"), "hubs", end("d")).alias("stops"))
    legs = stops.select("*", F.explode(F.sequence(F.lit(1), F.size("stops") - 1)).alias("leg"))
    start, stop = F.col("stops")[F.col("leg") - 1], F.col("stops")[F.col("leg")]
    legs = legs.select(
        *keys, "leg", start["lat"].alias("o_lat"), start["lon"].alias("o_lon"), stop["lat"].alias("d_lat"), stop["lon"].alias("d_lon")
    )
    return _path_points(legs, [*keys, "leg"], points)


def port_coordinate_check(predictions: DataFrame, ports: DataFrame) -> DataFrame:
    """Listed / has-coordinates / near (0, 0) / used flags for every known or used code."""
    used = (
        predictions.select(F.col("pol_code").alias("code"))
        .unionByName(predictions.select(F.col("pod_code").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("used", F.lit(True))
    )
    listed = ports.select(
        F.col("port_code").alias("code"),
        F.lit(True).alias("listed"),
        (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("has_coordinates"),
        (F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.abs("lat") <= 1) & (F.abs("lon") <= 1)).alias("near_zero"),
    )
    joined = used.join(F.broadcast(listed), "code", "full")
    return joined.select(
        "code",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("has_coordinates", F.lit(False)).alias("has_coordinates"),
        F.coalesce("near_zero", F.lit(False)).alias("near_zero"),
        F.coalesce("used", F.lit(False)).alias("used"),
    )


def vessel_tracking(staging: DataFrame, ports: DataFrame) -> DataFrame:
    """First staged trip of every vessel with coordinates, distance, speed and emissions."""
    vid = F.regexp_replace(F.col("vessel_imo"), r"^\s+|\s+$", "")
    first = (
        staging.withColumn("tracking_id", vid)
        .where(F.col("tracking_id").isNotNull() & (F.col("tracking_id") != ""))
        .groupBy("tracking_id")
        .agg(F.min(F.struct("source_file", "file_row", "port_of_dep", "port_of_arr", "mode_of_transport",
                            "port_of_dep_act_dt", "port_of_dep_est_dt", "port_of_arrvl_act_dt", "port_of_arrvl_est_dt")).alias("t"))
        .select("tracking_id", "t.*")
    )
    dur = hours_between(
        departure(F.col("port_of_dep_act_dt"), F.col("port_of_dep_est_dt")),
        departure(F.col("port_of_arrvl_act_dt"), F.col("port_of_arrvl_est_dt")),
    )
    first = first.withColumn("duration_hours", dur)
    m_units = F.upper(F.col("mode_of_transport"))
    g = with_geometry(first, ports, "port_of_dep", "port_of_arr", F.col("duration_hours"), m_units)
    return g.select(
        "tracking_id",
        F.col("port_of_dep").alias("origin_code"),
        F.col("port_of_arr").alias("dest_code"),
        F.col("mode_of_transport").alias("mode"),
        "origin_lat",
        "origin_lon",
        "dest_lat",
        "dest_lon",
        "duration_hours",
        "distance_km",
        "speed_kmh",
        "distance_value",
        "distance_unit",
        "speed_value",
        "speed_unit",
        "co2_kg",
    )
