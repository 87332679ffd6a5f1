"""Staging -> trip fact and carrier, vessel and port dimensions.

Codes are copied exactly as stored: the dimension upserts compare raw text, so
a code with surrounding spaces is a different code.  The registries are fixed
lookup tables (hundreds to tens of thousands of rows), so they are
broadcast into the anti joins and the large staging side never shuffles for
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.operators.quality import file_accuracy
from freightlens.operators.trips import imo_number, trip_fact
from freightlens.sources import store

TRIP_FACT = "trip_fact"
CARRIER_DIM = "carrier_dim"
VEHICLE_DIM = "vehicle_dim"
PORT_DIM = "port_dim"
LOADED_FILES = "loaded_files"
# What a file adds to each table, as its load reports it.
ADDED_BY_FILE = {TRIP_FACT: "trips_added", CARRIER_DIM: "carriers_added", VEHICLE_DIM: "vessels_added", PORT_DIM: "ports_added"}

TRIP_KEY = ["source_file", "file_row"]
CARRIER_KEY = ["crr_scac_cd", "crr_name"]
VEHICLE_KEY = ["vehicle_number", "vehicle_nm", "vehicle_secondary_number", "vehicle_call_sign"]
PORT_KEY = ["code"]

STAGING_SOURCE_LABEL = "SHIPMENT_STAGING"


def new_carriers(staging: DataFrame, registry: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Carrier and master-carrier (code, name) pairs the registry lacks, with fixed defaults; once for each value of ``per``."""
    pairs = staging.select(*per, F.col("carrier_scac_code").alias("crr_scac_cd"), F.col("carrier_name").alias("crr_name")).unionByName(
        staging.select(*per, F.col("master_carrier_scac_code").alias("crr_scac_cd"), F.col("master_carrier_name").alias("crr_name"))
    )
    known = F.broadcast(registry.select("crr_scac_cd").where(F.col("crr_scac_cd").isNotNull()).distinct())
    return (
        pairs.where(F.col("crr_scac_cd").isNotNull())
        .distinct()
        .join(known, "crr_scac_cd", "left_anti")
        .select(
            "crr_scac_cd",
            "crr_name",
            F.lit("Ocean").alias("crr_type"),
            F.lit(True).alias("is_active"),
            F.lit("2024-01-01").cast("date").alias("service_start_date"),
            *per,
        )
    )


def new_vessels(staging: DataFrame, registry: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Vessels with a numeric IMO that the registry lacks, one row per distinct description and value of ``per``."""
    vessels = staging.select(
        imo_number(F.col("vessel_imo")).alias("vehicle_number"),
        F.col("vessel_name").alias("vehicle_nm"),
        F.col("vessel_mmsi").alias("vehicle_secondary_number"),
        F.col("vessel_call_sign").alias("vehicle_call_sign"),
        *per,
    ).where(F.col("vehicle_number").isNotNull())
    known = F.broadcast(registry.select("vehicle_number").where(F.col("vehicle_number").isNotNull()).distinct())
    return vessels.join(known, "vehicle_number", "left_anti").distinct()


def new_ports(staging: DataFrame, port_list: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Departure and arrival codes the port list lacks (blank text counts as a code), once for each value of ``per``."""
    codes = staging.select(*per, F.col("port_of_dep").alias("code")).unionByName(staging.select(*per, F.col("port_of_arr").alias("code")))
    known = F.broadcast(port_list.select(F.col("port_code").alias("code")).where(F.col("code").isNotNull()).distinct())
    return (
        codes.where(F.col("code").isNotNull())
        .distinct()
        .join(known, "code", "left_anti")
        .select("code", F.lit(STAGING_SOURCE_LABEL).alias("source_name"), *per)
    )


def load_tables(
    spark: SparkSession,
    staging: DataFrame,
    carrier_registry: DataFrame,
    vessel_registry: DataFrame,
    port_list: DataFrame,
    root: str,
    load_id: str,
    only: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Load staging into the warehouse at ``root`` as one unit; return each table's added rows.

    All tables are computed from the same staging snapshot and written into the
    load's partitions; the load is committed (made visible) only after every
    write succeeded.  Rows already present in committed loads are not added
    again, and a load id adds nothing to tables for which it is already committed.
    """
    targets = {
        TRIP_FACT: (lambda: trip_fact(staging), TRIP_KEY, "source_file"),
        CARRIER_DIM: (lambda: new_carriers(staging, carrier_registry), CARRIER_KEY, None),
        VEHICLE_DIM: (lambda: new_vessels(staging, vessel_registry), VEHICLE_KEY, None),
        PORT_DIM: (lambda: new_ports(staging, port_list), PORT_KEY, None),
    }
    names = only or list(targets)
    due = [name for name in names if not store.is_committed(spark, root, load_id, [name])]
    added = {name: targets[name][0]().limit(0) for name in names if name not in due}
    if not due:
        return added
    for name in due:
        build, keys, narrow_by = targets[name]
        rows = store.new_rows(spark, build(), root, name, keys, narrow_by)
        added[name] = store.write_load(spark, rows, root, name, load_id).drop("load_id")
    store.commit_load(spark, root, load_id, due)
    return added


def _first_bringers(rows: DataFrame, code: str) -> DataFrame:
    """The rows of each code's first file in order of name: files loaded later find the code present.

    Ranking lets each task drop the later files of a code before the shuffle, so a code that many files bring costs little.
    """
    by_file = Window.partitionBy(code).orderBy("source_file")
    return rows.where(F.col("source_file").isNotNull()).withColumn("_rank", F.rank().over(by_file)).where("_rank = 1").drop("_rank")


def load_ready_files(
    spark: SparkSession,
    staging: DataFrame,
    carrier_registry: DataFrame,
    vessel_registry: DataFrame,
    port_list: DataFrame,
    root: str,
    load_id: str,
) -> DataFrame:
    """Load each extract file that passes the quality gate, as if one after another in order of name.

    All files are loaded by the same set-based jobs: a code counts for the
    first file that brings it.  Facts, dimensions and the list of loaded files
    are committed together, so a file is in all of them or in none, and a
    later run takes only files that are not on that list.  Returns for each
    file its rows, whether it is ready, and what it added in this load; a load
    id that is already committed changes nothing.
    """
    files = file_accuracy(staging).select("source_file", "rows", "ready")
    if not store.is_committed(spark, root, load_id, [LOADED_FILES, *ADDED_BY_FILE]):
        _write_ready_files(spark, staging, files, carrier_registry, vessel_registry, port_list, root, load_id)
    for table, name in ADDED_BY_FILE.items():
        added = store.read_load(spark, root, table, load_id).groupBy("source_file").agg(F.count("*").alias(name))
        files = files.join(added, "source_file", "left")
    return files.na.fill(0, list(ADDED_BY_FILE.values()))


def _write_ready_files(
    spark: SparkSession,
    staging: DataFrame,
    files: DataFrame,
    carrier_registry: DataFrame,
    vessel_registry: DataFrame,
    port_list: DataFrame,
    root: str,
    load_id: str,
) -> None:
    """Write and commit the facts, the dimensions and the list of files of one load."""
    fresh = store.new_rows(spark, files.where("ready").select("source_file"), root, LOADED_FILES, ["source_file"])
    fresh = store.write_load(spark, fresh, root, LOADED_FILES, load_id).drop("load_id")
    lines = staging.join(fresh, "source_file", "left_semi")
    per = ("source_file",)

    def known(registry: DataFrame, column: str, table: str, key: str) -> DataFrame:
        codes, stored = registry.select(column), store.committed(spark, root, table)
        return codes if stored is None else codes.union(stored.select(key))

    carriers = known(carrier_registry, "crr_scac_cd", CARRIER_DIM, "crr_scac_cd")
    vessels = known(vessel_registry, "vehicle_number", VEHICLE_DIM, "vehicle_number")
    ports = known(port_list, "port_code", PORT_DIM, "code")
    targets = {
        TRIP_FACT: trip_fact(lines),
        CARRIER_DIM: _first_bringers(new_carriers(lines, carriers, per), "crr_scac_cd"),
        VEHICLE_DIM: _first_bringers(new_vessels(lines, vessels, per), "vehicle_number"),
        PORT_DIM: _first_bringers(new_ports(lines, ports, per), "code"),
    }
    for table, rows in targets.items():
        store.write_load(spark, rows, root, table, load_id)
    store.commit_load(spark, root, load_id, [LOADED_FILES, *targets])


def codes_with_trips(spark: SparkSession, carrier_registry: DataFrame, vessel_registry: DataFrame, port_list: DataFrame, root: str) -> DataFrame:
    """Every code of the three dimensions of the warehouse at ``root``, whether a load added it, and its trips."""
    fact = store.committed(spark, root, TRIP_FACT)
    ports = F.array_distinct(F.array("pol", "pod"))
    sides = [
        ("carrier", carrier_registry.select("crr_scac_cd"), store.committed(spark, root, CARRIER_DIM).select("crr_scac_cd"), fact.select("carrier_scac_code")),
        ("vessel", vessel_registry.select("vehicle_number"), store.committed(spark, root, VEHICLE_DIM).select("vehicle_number"), fact.select("vessel_imo")),
        ("port", port_list.select("port_code"), store.committed(spark, root, PORT_DIM).select("code"), fact.select(F.explode(ports))),
    ]
    found = None
    for name, known, added, trips in sides:
        rows = known.toDF("code").select("code", F.lit(False).alias("added"), F.lit(0).alias("trips"))
        rows = rows.union(added.toDF("code").select("code", F.lit(True), F.lit(0))).union(trips.toDF("code").select("code", F.lit(False), F.lit(1)))
        counted = rows.where("code IS NOT NULL").groupBy("code").agg(F.max("added").alias("added"), F.sum("trips").alias("trips"))
        counted = counted.select(F.lit(name).alias("dimension"), F.col("code").cast("string").alias("code"), "added", "trips")
        found = counted if found is None else found.union(counted)
    return found


def load_counts(spark: SparkSession, added: dict[str, DataFrame]) -> DataFrame:
    """One row per target table with the number of rows the load added."""
    frames = [df.select(F.lit(name).alias("target_table"), F.count(F.lit(1)).alias("rows_added")) for name, df in added.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def trips_with_carriers(fact: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Trips of carriers present in the carrier dimension, with the carrier's name and type.

    A carrier code listed under several names yields one row per name, as the
    dimension holds them.
    """
    dim = carrier_dim.select(F.col("crr_scac_cd").alias("carrier_scac_code"), "crr_name", "crr_type")
    return fact.join(dim, "carrier_scac_code", "inner")
