"""Column expressions over port, carrier and mode codes.

Lookup lists are small literal maps evaluated inside the JVM (no UDF, no join).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is NULL or only white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def clean_code(c: Column) -> Column:
    """Trimmed, upper-cased code; blank becomes NULL."""
    t = F.upper(strip_ws(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def mode_key(c: Column) -> Column:
    """Transport mode trimmed and upper-cased, the form mode rules compare."""
    return F.upper(strip_ws(c))


def _lookup(mapping: dict[str, str]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _prefix2(c: Column) -> Column:
    return F.upper(F.substring(c, 1, 2))


# Country prefix -> continent code used by the feasibility and hub rules.
CONTINENT_OF_COUNTRY = {
    "US": "NA", "CA": "NA", "MX": "NA",
    "CN": "AS", "JP": "AS", "IN": "AS", "SG": "AS", "KR": "AS",
    "AE": "ME", "SA": "ME",
    "DE": "EU", "NL": "EU", "GB": "EU", "FR": "EU", "ES": "EU", "IT": "EU",
    "BR": "SA", "AR": "SA", "CL": "SA",
    "AU": "OC", "NZ": "OC",
    "ZA": "AF", "EG": "AF", "NG": "AF",
}

# Countries treated as islands by the land-transport rule.
ISLAND_COUNTRIES = ["BM", "JP", "TW", "PH", "ID", "NZ", "AU", "LK", "IE", "IS", "MG", "CU", "JM", "DO", "PR", "MT", "CY"]

# Country prefix -> region name of the exported history (other codes: Asia).
EXPORT_REGION_OF_COUNTRY = {
    "US": "North America", "CA": "North America", "MX": "North America",
    "IN": "India",
    "CN": "Asia", "JP": "Asia", "KR": "Asia", "SG": "Asia", "MY": "Asia",
    "VN": "Asia", "TH": "Asia", "HK": "Asia", "TW": "Asia",
    "DE": "Europe", "GB": "Europe", "NL": "Europe", "FR": "Europe",
    "ES": "Europe", "IT": "Europe", "BE": "Europe", "PL": "Europe",
    "AE": "Middle East", "SA": "Middle East", "OM": "Middle East",
    "QA": "Middle East", "KW": "Middle East",
}

EXPORT_REGIONS = ["North America", "India", "Asia", "Europe", "Middle East", "Unknown"]
TRAINING_REGIONS = ["North America", "Asia", "Europe"]


def continent(code: Column) -> Column:
    """Continent code of a port: first two characters upper-cased, untrimmed.

    'UNKNOWN' when the code is NULL, shorter than 2 characters or unmapped.
    """
    found = F.try_element_at(_lookup(CONTINENT_OF_COUNTRY), _prefix2(code))
    return F.when(code.isNull() | (F.length(code) < 2), F.lit("UNKNOWN")).otherwise(
        F.coalesce(found, F.lit("UNKNOWN"))
    )


def country(code: Column) -> Column:
    """Country prefix: first two characters upper-cased."""
    return _prefix2(code)


def training_region(code: Column) -> Column:
    """Region used by the training view: case-sensitive prefix on the stored text."""
    return (
        F.when(code.startswith("US"), F.lit("North America"))
        .when(code.startswith("CN"), F.lit("Asia"))
        .when(code.startswith("NL"), F.lit("Europe"))
        .otherwise(F.lit("Asia"))
    )


def export_region(code: Column) -> Column:
    """Region used by the history export; 'Unknown' for NULL or 1-character codes."""
    found = F.try_element_at(_lookup(EXPORT_REGION_OF_COUNTRY), _prefix2(code))
    return F.when(code.isNull() | (F.length(code) < 2), F.lit("Unknown")).otherwise(
        F.coalesce(found, F.lit("Asia"))
    )


def region_lanes(regions: list[str]) -> list[str]:
    """Every 'A-B' lane name over a region list (a fixed, small set)."""
    return [f"{a}-{b}" for a in regions for b in regions]


def md5_seed(text: Column) -> Column:
    """Stable seed: the first 8 hex digits of md5(text) as a number."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def land_mode(mode: Column) -> Column:
    """True for ROAD, RAIL and TRUCK (trimmed, upper-cased)."""
    return mode_key(mode).isin("ROAD", "RAIL", "TRUCK")
