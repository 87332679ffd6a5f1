"""Staged shipment lines -> trips.

A retried bulk load inserts the same extract lines again (same file, line and
values), so every consumer first keeps one row per ``(source_file, file_row)``.
The dedupe is a hash aggregate with map-side combine; at scale it is one
shuffle keyed on the line identity, which spreads evenly even when one carrier
or lane dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.codes import clean_code, strip_ws
from freightlens.functions.timecols import departure, hour_boundary_hours, hours_between

LINE_KEY = ["source_file", "file_row"]


DEPARTURE_COLUMNS = ["port_of_dep_act_dt", "port_of_dep_est_dt"]
SCORING_COLUMNS = ["port_of_dep", "port_of_arr", "carrier_scac_code"] + DEPARTURE_COLUMNS
FACT_SOURCE_COLUMNS = [
    "port_of_dep", "port_of_dep_act_dt", "port_of_dep_est_dt", "port_of_arr", "port_of_arrvl_act_dt",
    "port_of_arrvl_est_dt", "carrier_scac_code", "vessel_imo",
]


def distinct_lines(staging: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per extract line with the given columns; repeated loads of a line collapse.

    Repeated lines are exact copies, so the columns a job needs are projected
    first and the copies removed with ``distinct``: a hash aggregate on the
    projected columns with map-side combine, reading only those columns.
    """
    cols = LINE_KEY + [c for c in (columns or staging.columns) if c not in LINE_KEY]
    return staging.select(*cols).distinct()


def trip_id(source_file: Column, file_row: Column) -> Column:
    """Stable text key of a line: the same on every run, distinct across lines."""
    return F.sha2(F.concat_ws("\u001f", source_file, file_row.cast("string")), 256).substr(1, 32)


def imo_number(text: Column) -> Column:
    """Numeric IMO: trimmed text as a whole number (half away from zero), NULL if not a number."""
    return strip_ws(text).try_cast("decimal(38,0)")


def with_departure(df: DataFrame) -> DataFrame:
    """Adds ``departure``: actual departure, else the estimate."""
    return df.withColumn("departure", departure(F.col("port_of_dep_act_dt"), F.col("port_of_dep_est_dt")))


def trip_fact(staging: DataFrame) -> DataFrame:
    """Trip fact rows: lines with both port codes present (blank passes), loaded once."""
    lines = staging.where(F.col("port_of_dep").isNotNull() & F.col("port_of_arr").isNotNull())
    return distinct_lines(lines, FACT_SOURCE_COLUMNS).select(
        trip_id(F.col("source_file"), F.col("file_row")).alias("trip_id"),
        "source_file",
        "file_row",
        F.col("port_of_dep").alias("pol"),
        F.col("port_of_dep_act_dt").alias("pol_atd"),
        F.col("port_of_dep_est_dt").alias("pol_etd"),
        F.col("port_of_arr").alias("pod"),
        F.col("port_of_arrvl_act_dt").alias("pod_atd"),
        F.col("port_of_arrvl_est_dt").alias("pod_etd"),
        "carrier_scac_code",
        imo_number(F.col("vessel_imo")).alias("vessel_imo"),
    )


def trip_durations(trips: DataFrame, arrival_col: str) -> DataFrame:
    """Trips with both times known and their hour-boundary transit duration."""
    return trips.where(F.col("pol_atd").isNotNull() & F.col(arrival_col).isNotNull()).withColumn(
        "actual_duration_hours", hour_boundary_hours(F.col("pol_atd"), F.col(arrival_col))
    )


def daily_port_delays(fact: DataFrame) -> DataFrame:
    """Per port and day: departures, arrivals and their mean delay in hours (negative when early).

    Codes are compared without case and surrounding white space; blank ones are
    left out.  Each trip is read once and gives up to two events, which are
    summed up before the shuffle, so a busy port costs no more than a quiet one.
    """

    def event(port: str, actual: str, estimate: str, leaves: bool) -> Column:
        delay = hours_between(F.col(estimate), F.col(actual)).alias("delay")
        return F.struct(F.col(port).alias("port"), F.col(actual).alias("at"), delay, F.lit(leaves).alias("leaves"))

    both = F.array(event("pol", "pol_atd", "pol_etd", True), event("pod", "pod_atd", "pod_etd", False))
    events = fact.select(F.explode(both).alias("e")).select("e.*").where("at IS NOT NULL")
    events = events.select(clean_code(F.col("port")).alias("port_code"), F.to_date("at").alias("day"), "delay", "leaves")
    return events.where("port_code IS NOT NULL").groupBy("port_code", "day").agg(
        F.count_if("leaves").alias("departures"),
        F.count_if(~F.col("leaves")).alias("arrivals"),
        F.round(F.avg(F.when(F.col("leaves"), F.col("delay"))), 6).alias("avg_departure_delay_hours"),
        F.round(F.avg(F.when(~F.col("leaves"), F.col("delay"))), 6).alias("avg_arrival_delay_hours"),
    )
