"""Labelled uploads: normalisation, request rules, geographic feasibility, training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.codes import ISLAND_COUNTRIES, clean_code, continent, country, land_mode, mode_key, strip_ws
from freightlens.operators.ordering import distributed_position

CONTENT = ["trip_id", "pol_code", "pod_code", "mode_of_transport", "carrier", "trip_atd", "actual_duration_hours"]
REQUEST_MODES = ["OCEAN", "AIR", "ROAD", "RAIL"]
DEFAULT_CARRIER = "UNKNOWN"


def labelled_trips(uploads: DataFrame) -> DataFrame:
    """Completed trips usable as labels: positive duration, each distinct content once."""
    return uploads.where(F.col("actual_duration_hours") > 0).select(*CONTENT).dropDuplicates(CONTENT)


def fill_trip_ids(labelled: DataFrame, start: int | F.Column = 0) -> DataFrame:
    """NULL trip ids become 'UPLOAD_<n>', numbered over the contents in sorted order.

    Numbering uses a distributed position (range sort plus per-partition
    offsets), so it scales with the number of unnamed rows.
    """
    named = labelled.where(F.col("trip_id").isNotNull())
    unnamed = labelled.where(F.col("trip_id").isNull())
    order = [F.col(c).asc_nulls_first() for c in CONTENT if c != "trip_id"]
    numbered = distributed_position(unnamed, order, "_n").withColumn(
        "trip_id", F.concat(F.lit("UPLOAD_"), (F.col("_n") - 1 + start).cast("string"))
    )
    return named.unionByName(numbered.select(*CONTENT))


def normalised_uploads(uploads: DataFrame) -> DataFrame:
    """Model column names and conventions: trimmed upper-case codes, default carrier, zero-filled duration."""
    carrier = clean_code(F.col("carrier"))
    return uploads.select(
        "trip_id",
        clean_code(F.col("pol_code")).alias("PolCode"),
        clean_code(F.col("pod_code")).alias("PodCode"),
        clean_code(F.col("mode_of_transport")).alias("ModeOfTransport"),
        F.coalesce(carrier, F.lit(DEFAULT_CARRIER)).alias("Carrier"),
        F.col("trip_atd").alias("trip_ATD"),
        F.coalesce(F.col("actual_duration_hours"), F.lit(0.0)).alias("Actual_Duration_Hours"),
    )


def _broken_fields(carrier: str, departure: str, levels: list[str]) -> list[F.Column]:
    """``valid`` and ``violations``: names of the fields that break a rule of scoring requests, in rule order."""

    def bad_len(c: str, n: int) -> F.Column:
        return F.col(c).isNull() | (F.length(strip_ws(F.col(c))) != n)

    checks = [
        (bad_len("pol_code", 5), "pol_code"),
        (bad_len("pod_code", 5), "pod_code"),
        (F.col("mode_of_transport").isNull() | ~mode_key(F.col("mode_of_transport")).isin(*REQUEST_MODES), "mode_of_transport"),
        (bad_len(carrier, 4), carrier),
        (F.col(departure).isNull(), departure),
        *[(F.col(c).isNull() | ~F.col(c).between(0, 100), c) for c in levels],
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    return [(F.size(violations) == 0).alias("valid"), violations.alias("violations")]


def request_violations(uploads: DataFrame) -> DataFrame:
    """Field rules of a scoring request, checked on uploaded rows."""
    return uploads.select("upload_file", "trip_id", *_broken_fields("carrier", "trip_atd", []))


def prediction_violations(predictions: DataFrame) -> DataFrame:
    """The same rules on the inputs of stored predictions, with both levels between 0 and 100."""
    levels = ["congestion_level", "weather_severity"]
    return predictions.select("prediction_id", *_broken_fields("carrier_scac_code", "departure_date", levels))


def with_continents(uploads: DataFrame) -> DataFrame:
    """Adds the continent codes of both ports."""
    return uploads.withColumn("pol_continent", continent(F.col("pol_code"))).withColumn(
        "pod_continent", continent(F.col("pod_code"))
    )


def continent_violation() -> F.Column:
    """True for a land mode between two different known continents."""
    c1, c2 = F.col("pol_continent"), F.col("pod_continent")
    return (c1 != "UNKNOWN") & (c2 != "UNKNOWN") & (c1 != c2) & land_mode(F.col("mode_of_transport"))


def feasibility(uploads: DataFrame) -> DataFrame:
    """Land modes between two different known continents are infeasible."""
    c = with_continents(uploads)
    return c.select(
        "upload_file", "trip_id", "pol_code", "pod_code", "mode_of_transport", "pol_continent", "pod_continent",
        F.coalesce(~continent_violation(), F.lit(True)).alias("feasible"),
    )


def infeasible_reasons(uploads: DataFrame) -> DataFrame:
    """Rejection reason text of the continent rule, else the island rule."""
    c = with_continents(
        uploads.where(F.col("pol_code").isNotNull() & F.col("pod_code").isNotNull() & F.col("mode_of_transport").isNotNull())
    )
    k1, k2 = country(F.col("pol_code")), country(F.col("pod_code"))
    island = land_mode(F.col("mode_of_transport")) & (k1 != k2) & (k1.isin(*ISLAND_COUNTRIES) | k2.isin(*ISLAND_COUNTRIES))
    rule = F.when(continent_violation(), F.lit("continent")).when(island, F.lit("island"))
    reason = F.when(
        rule == "continent",
        F.format_string(
            "Route Error: %s cannot be used between %s (%s) and %s (%s). Please use Air or Ocean.",
            F.col("mode_of_transport"), F.col("pol_code"), F.col("pol_continent"), F.col("pod_code"), F.col("pod_continent"),
        ),
    ).when(
        rule == "island",
        F.format_string("Route Error: %s cannot be used for Island destination %s from %s. Use Air or Ocean.", F.col("mode_of_transport"), k2, k1),
    )
    return c.select("upload_file", "trip_id", "pol_code", "pod_code", "mode_of_transport", rule.alias("rule"), reason.alias("reason")).where(
        F.col("rule").isNotNull()
    )


def mode_average(labelled: DataFrame) -> DataFrame:
    """Trips and mean transit hours per mode, case and spacing ignored."""
    m = mode_key(F.col("mode_of_transport"))
    return (
        labelled.withColumn("mode", m)
        .where(F.col("mode").isNotNull() & (F.col("mode") != ""))
        .groupBy("mode")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("actual_duration_hours").alias("avg_hours"))
    )
