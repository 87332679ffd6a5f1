"""Drop-folder, inventory, result-run and lookup-refresh jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.text import file_stem
from freightlens.plans import models as models_sql
from freightlens.plans import uploads as uploads_sql
from freightlens.operators import models, scorecards, uploads
from freightlens.session import run_folder
from freightlens.sources import results, tables


def newest_file_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract file with the latest load time (ties: greatest name) and its line count."""
    per_file = tables.staging(spark, data_dir).groupBy("source_file").agg(
        F.max("loaded_at").alias("file_time"), F.count(F.lit(1)).alias("rows")
    )
    pick = per_file.select(F.max(F.struct("file_time", "source_file", "rows")).alias("p"))
    return pick.select("p.source_file", "p.file_time", "p.rows")


def route_files(files: DataFrame, known_tables: list[str]) -> DataFrame:
    """Target table of each file: its stem when a table of that name exists."""
    stem = file_stem(F.col("file_name"))
    target = F.when(stem.isin(*known_tables), stem)
    return files.select("file_name", stem.alias("stem"), target.alias("target_table"), target.isNotNull().alias("routed"))


def file_table_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every dropped file (extracts and uploads) to the table named like its stem."""
    files = (
        tables.staging(spark, data_dir).select(F.col("source_file").alias("file_name"))
        .unionByName(tables.uploads(spark, data_dir).select(F.col("upload_file").alias("file_name")))
        .where(F.col("file_name").isNotNull())
        .distinct()
    )
    return route_files(files, tables.REQUIRED_TABLES)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and row count of every required table."""
    parts = []
    for name in tables.REQUIRED_TABLES:
        try:
            df = tables.read_table(spark, data_dir, name)
            parts.append(df.select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), F.count(F.lit(1)).alias("rows")))
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, False, None)], "table_name string, present boolean, rows bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def result_run_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each upload's feasible rows as a run-stamped result, verify by re-count, report the latest run."""
    feasible = uploads.feasibility(tables.uploads(spark, data_dir)).where("feasible").withColumn("run_id", F.col("upload_file"))
    folder = f"{run_folder(spark, 'results')}/scored_uploads"
    staged = feasible.persist()
    expected = staged.count()
    staged.write.mode("overwrite").partitionBy("run_id").parquet(folder)
    staged.unpersist()
    if spark.read.parquet(folder).count() != expected:
        raise RuntimeError("result runs: rows read back differ from rows written")
    return results.latest_run(spark, folder)


def feature_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the scorer's lookup artefacts and publish them as one versioned set."""
    # Seven artefacts read the labelled trips: materialise them once (reliable checkpoint).
    lab = uploads.labelled_trips(tables.uploads(spark, data_dir)).checkpoint(eager=True)
    artefacts = {
        "category_index": models.category_index(lab),
        "route_statistics": scorecards.route_statistics(lab),
        "carrier_scorecard": scorecards.carrier_scorecard(lab),
        "lane_profile": scorecards.lane_profile(lab),
        "destination_risk": scorecards.destination_risk(lab),
        "via_port_risk": scorecards.via_port_risk(lab),
        "mode_average": uploads.mode_average(lab),
    }
    _, counts = results.write_lookup_set(spark, run_folder(spark, "feature_store"), artefacts)
    return counts


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
NEWEST_FILE_PICK_SQL = """
SELECT source_file, max(loaded_at) AS file_time, count(*) AS rows FROM shipment_staging
GROUP BY source_file ORDER BY file_time DESC, source_file DESC LIMIT 1
"""

FILE_TABLE_ROUTING_SQL = """
WITH f AS (SELECT source_file AS file_name FROM shipment_staging UNION SELECT upload_file FROM upload_rows),
s AS (SELECT file_name, CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1) ELSE file_name END AS stem FROM f
      WHERE file_name IS NOT NULL)
SELECT file_name, stem,
       CASE WHEN stem IN ('shipment_staging', 'lane_risk_snapshots', 'upload_rows', 'prediction_results', 'arrival_updates',
                          'port_locations', 'carrier_registry', 'vessel_registry', 'training_runs') THEN stem END AS target_table,
       stem IN ('shipment_staging', 'lane_risk_snapshots', 'upload_rows', 'prediction_results', 'arrival_updates',
                'port_locations', 'carrier_registry', 'vessel_registry', 'training_runs') AS routed
FROM s
"""

TABLE_INVENTORY_SQL = """
SELECT 'shipment_staging' AS table_name, true AS present, count(*) AS rows FROM shipment_staging
UNION ALL SELECT 'lane_risk_snapshots', true, count(*) FROM lane_risk_snapshots
UNION ALL SELECT 'upload_rows', true, count(*) FROM upload_rows
UNION ALL SELECT 'prediction_results', true, count(*) FROM prediction_results
UNION ALL SELECT 'arrival_updates', true, count(*) FROM arrival_updates
UNION ALL SELECT 'port_locations', true, count(*) FROM port_locations
UNION ALL SELECT 'carrier_registry', true, count(*) FROM carrier_registry
UNION ALL SELECT 'vessel_registry', true, count(*) FROM vessel_registry
UNION ALL SELECT 'training_runs', true, count(*) FROM training_runs
"""

RESULT_RUN_VERIFY_SQL = "WITH f AS (" + uploads_sql.FEASIBLE_SHIPMENTS_SQL + """)
SELECT upload_file AS run_id, count(*) AS rows, count(*) >= 50 AS success FROM f
WHERE feasible AND upload_file = (SELECT max(upload_file) FROM f WHERE feasible)
GROUP BY upload_file
"""

FEATURE_STORE_REFRESH_SQL = (
    "SELECT 'category_index' AS artefact, count(*) AS rows FROM (" + models_sql.CATEGORY_INDEX_SQL + ")"
    + " UNION ALL SELECT 'route_statistics', count(*) FROM (" + uploads_sql.ROUTE_STATISTICS_SQL + ")"
    + " UNION ALL SELECT 'carrier_scorecard', count(*) FROM (" + uploads_sql.CARRIER_SCORECARD_SQL + ")"
    + " UNION ALL SELECT 'lane_profile', count(*) FROM (" + uploads_sql.LANE_PROFILE_SQL + ")"
    + " UNION ALL SELECT 'destination_risk', count(*) FROM (" + uploads_sql.DESTINATION_RISK_SQL + ")"
    + " UNION ALL SELECT 'via_port_risk', count(*) FROM (" + uploads_sql.VIA_PORT_RISK_SQL + ")"
    + " UNION ALL SELECT 'mode_average', count(*) FROM (" + uploads_sql.MODE_AVERAGE_SQL + ")"
)
