"""Great-circle geometry, unit conversion and emission factors as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_TO_NM = 0.539957

# Emission factor per transport mode (upper-cased); other modes use 50.
CO2_FACTOR = {"AIR": 500, "ROAD": 62, "TRUCK": 62, "RAIL": 22, "OCEAN": 8, "SEA": 8}
DEFAULT_CO2_FACTOR = 50
NAUTICAL_MODES = ["AIR", "OCEAN", "SEA"]


def central_angle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine central angle in radians between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; 0 when either end sits exactly at (0, 0)."""
    unknown = ((lat1 == 0) & (lon1 == 0)) | ((lat2 == 0) & (lon2 == 0))
    return F.when(unknown, F.lit(0.0)).otherwise(F.lit(EARTH_RADIUS_KM) * central_angle(lat1, lon1, lat2, lon2))


def implied_speed_kmh(distance_km: Column, hours: Column) -> Column:
    """distance / hours * 1.1; 0 when hours is NULL or not positive."""
    h = hours.cast("double")
    return F.when(h.isNull() | (h <= 0), F.lit(0.0)).otherwise(distance_km / h * F.lit(1.1))


def co2_factor(mode_upper: Column) -> Column:
    """Emission factor of a transport mode (upper-cased); 50 for other modes."""
    items = []
    for k, v in CO2_FACTOR.items():
        items += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*items), mode_upper), F.lit(DEFAULT_CO2_FACTOR))


def co2_kg(distance_km: Column, mode_upper: Column) -> Column:
    """Estimated CO2 in kg: distance x mode factor x 10 / 1000."""
    return distance_km * co2_factor(mode_upper) * F.lit(10) / F.lit(1000)


def display_units(distance_km: Column, speed_kmh: Column, mode_upper: Column) -> dict[str, Column]:
    """Distance and speed in nautical units for sea and air, metric otherwise."""
    nautical = mode_upper.isin(*NAUTICAL_MODES)
    return {
        "distance_value": F.when(nautical, F.round(distance_km * KM_TO_NM, 0)).otherwise(F.round(distance_km, 0)),
        "distance_unit": F.when(nautical, F.lit("NM")).otherwise(F.lit("km")),
        "speed_value": F.when(nautical, F.round(speed_kmh * KM_TO_NM, 1)).otherwise(F.round(speed_kmh, 1)),
        "speed_unit": F.when(nautical, F.lit("Knots")).otherwise(F.lit("km/h")),
    }
