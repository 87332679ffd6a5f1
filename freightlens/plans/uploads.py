"""Jobs over labelled uploads: validation, feasibility, training rows and scorecards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import baselines, ordering, scorecards, uploads
from freightlens.session import run_folder
from freightlens.sources import store, tables


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips of the uploads: positive duration, each distinct content once."""
    return uploads.labelled_trips(tables.uploads(spark, data_dir))


def normalised_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded rows in the model's column names and value conventions."""
    return uploads.normalised_uploads(tables.uploads(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request field rules of every uploaded row and its violations."""
    return uploads.request_violations(tables.uploads(spark, data_dir))


def feasible_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continents of both ports and the land-route feasibility flag per uploaded row."""
    return uploads.feasibility(tables.uploads(spark, data_dir))


def infeasible_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection reasons of the continent and island rules."""
    return uploads.infeasible_reasons(tables.uploads(spark, data_dir))


TRAINING_SET = "training_set"
SOURCE_CONTENT = ["source_trip_id"] + [c for c in uploads.CONTENT if c != "trip_id"]


def append_labels(spark: SparkSession, upload_rows: DataFrame, root: str, load_id: str) -> DataFrame:
    """Append labelled rows to the training set at ``root``; rows already there are not added again.

    Rows are compared on their uploaded content (the trip id as uploaded), so
    re-uploading a file adds nothing; missing trip ids continue the
    'UPLOAD_<n>' numbering of the stored set.  A load id that is already
    committed adds nothing; its rows are returned as they are stored.
    """
    if store.is_committed(spark, root, load_id, [TRAINING_SET]):
        return store.read_load(spark, root, TRAINING_SET, load_id)
    rows = uploads.labelled_trips(upload_rows).withColumn("source_trip_id", F.col("trip_id"))
    fresh = store.new_rows(spark, rows, root, TRAINING_SET, SOURCE_CONTENT)
    existing = store.committed(spark, root, TRAINING_SET)
    start = 0 if existing is None else existing.where(F.col("source_trip_id").isNull()).select(F.count(F.lit(1))).scalar()
    named = fresh.where(F.col("trip_id").isNotNull())
    filled = uploads.fill_trip_ids(fresh.where(F.col("trip_id").isNull()).drop("source_trip_id"), start).withColumn(
        "source_trip_id", F.lit(None).cast("string")
    )
    added = store.write_load(spark, named.unionByName(filled), root, TRAINING_SET, load_id).drop("load_id")
    store.commit_load(spark, root, load_id, [TRAINING_SET])
    return added


def labelled_upload_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append labelled uploads to a fresh training set; the rows it took."""
    added = append_labels(spark, tables.uploads(spark, data_dir), run_folder(spark, "training"), uuid.uuid4().hex)
    return added.select(*uploads.CONTENT)


BASELINES = "route_baselines"


def add_to_baselines(spark: SparkSession, upload_rows: DataFrame, root: str, load_id: str) -> None:
    """Append labelled rows to the training set at ``root`` and the statistics of the new ones to the route baselines."""
    added = append_labels(spark, upload_rows, root, load_id)
    if not store.is_committed(spark, root, load_id, [BASELINES]):
        store.write_load(spark, baselines.monthly_statistics(added), root, BASELINES, load_id)
        store.commit_load(spark, root, load_id, [BASELINES])


def route_baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal transit time per route at every month's end; trips from 2025 on join the statistics of the earlier ones."""
    rows, root = tables.uploads(spark, data_dir), run_folder(spark, "baselines")
    recent = F.col("trip_atd") >= F.lit(scorecards.SPLIT_DATE).cast("date")
    add_to_baselines(spark, rows.where(~recent), root, "stored")
    add_to_baselines(spark, rows.where(recent), root, "recent")
    return baselines.baseline_history(store.committed(spark, root, BASELINES))


def mode_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average transit hours per mode, persisted as the mode-average lookup."""
    avg = uploads.mode_average(labelled(spark, data_dir))
    path = f"{run_folder(spark, 'lookups')}/mode_average"
    avg.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier reliability against the global median transit."""
    return scorecards.carrier_scorecard(labelled(spark, data_dir))


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by score, best first (one row per carrier, so a bounded ordering)."""
    card = scorecards.carrier_scorecard(labelled(spark, data_dir))
    ranked = ordering.bounded_position(
        card, [F.col("score").desc(), F.col("total_trips").desc(), F.col("carrier").asc()], "rank"
    )
    return ranked.select(F.col("rank").cast("int"), "carrier", "score", "reliability_tier").orderBy("rank")


def carrier_lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier reliability per lane, judged against each route's own median transit."""
    return scorecards.carrier_lane_scorecard(labelled(spark, data_dir))


def carrier_lane_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time share per carrier and lane, to see reliability drift."""
    return scorecards.carrier_lane_trend(labelled(spark, data_dir))


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and count of transit hours per route and mode."""
    return scorecards.route_statistics(labelled(spark, data_dir))


def route_statistics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of recent trips replace the stored ones of their routes; stored table overwritten."""
    before, after = scorecards.split_by_date(labelled(spark, data_dir))
    merged = scorecards.merge_route_statistics(scorecards.route_statistics(before), scorecards.route_statistics(after))
    path = f"{run_folder(spark, 'lookups')}/route_statistics"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lane_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay against the route median, volatility and volume per lane."""
    return scorecards.lane_profile(labelled(spark, data_dir))


def destination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per arrival port that ran over 1.2 x their route median."""
    return scorecards.destination_risk(labelled(spark, data_dir))


def via_port_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delayed trips touching each port."""
    return scorecards.via_port_risk(labelled(spark, data_dir))


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay label per labelled trip (over 1.2 x the global median)."""
    return scorecards.delay_labels(labelled(spark, data_dir))


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
_LABELLED_CTE = """
WITH lab AS (
  SELECT DISTINCT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours
  FROM upload_rows WHERE actual_duration_hours > 0
)
"""

ROUTED_TRIPS_CTE = _LABELLED_CTE + """
, routed AS (SELECT * FROM lab WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL AND mode_of_transport IS NOT NULL),
med AS (SELECT pol_code, pod_code, mode_of_transport, median(actual_duration_hours) AS baseline FROM routed GROUP BY ALL),
t AS (SELECT r.*, m.baseline FROM routed r JOIN med m USING (pol_code, pod_code, mode_of_transport))
"""

CARRIER_SCORECARD_SQL = _LABELLED_CTE + """
, m AS (SELECT median(actual_duration_hours) AS m FROM lab)
SELECT carrier, count(*) AS total_trips,
       100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * m THEN 1.0 ELSE 0.0 END) AS on_time_pct,
       round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * m THEN 1.0 ELSE 0.0 END), 1) AS score,
       round(avg(actual_duration_hours) - any_value(m), 1) AS avg_delay_hours,
       CASE WHEN round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * m THEN 1.0 ELSE 0.0 END), 1) > 80 THEN 'High'
            WHEN round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * m THEN 1.0 ELSE 0.0 END), 1) > 50 THEN 'Medium'
            ELSE 'Low' END AS reliability_tier
FROM lab, m WHERE carrier IS NOT NULL GROUP BY carrier
"""

ROUTE_STATISTICS_SQL = _LABELLED_CTE + """
SELECT pol_code || '_' || pod_code || '_' || mode_of_transport AS route,
       avg(actual_duration_hours) AS mean_hours,
       CASE WHEN count(*) = 1 THEN 0.1 * avg(actual_duration_hours) ELSE stddev_samp(actual_duration_hours) END AS std_hours,
       count(*) AS count
FROM lab WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL AND mode_of_transport IS NOT NULL
GROUP BY 1
"""

LANE_PROFILE_SQL = ROUTED_TRIPS_CTE + """
SELECT pol_code || '-' || pod_code AS lane, avg(actual_duration_hours - baseline) AS lane_avg_delay,
       coalesce(stddev_samp(actual_duration_hours - baseline), 0) AS lane_delay_volatility, count(*) AS lane_volume
FROM t GROUP BY 1
"""

DESTINATION_RISK_SQL = ROUTED_TRIPS_CTE + """
SELECT pod_code, count(*) AS trips, count(*) FILTER (WHERE actual_duration_hours > 1.2 * baseline) AS delayed,
       100.0 * count(*) FILTER (WHERE actual_duration_hours > 1.2 * baseline) / count(*) AS dest_risk
FROM t GROUP BY pod_code
"""

VIA_PORT_RISK_SQL = ROUTED_TRIPS_CTE + """
, p AS (
  SELECT pol_code AS port, actual_duration_hours > 1.2 * baseline AS late FROM t
  UNION ALL
  SELECT pod_code AS port, actual_duration_hours > 1.2 * baseline AS late FROM t WHERE pod_code <> pol_code
)
SELECT port, count(*) AS trips, count(*) FILTER (WHERE late) AS delayed, 100.0 * count(*) FILTER (WHERE late) / count(*) AS via_risk
FROM p GROUP BY port
"""

MODE_AVERAGE_SQL = _LABELLED_CTE + """
SELECT upper(trim(mode_of_transport)) AS mode, count(*) AS trips, avg(actual_duration_hours) AS avg_hours
FROM lab WHERE mode_of_transport IS NOT NULL AND trim(mode_of_transport) <> '' GROUP BY 1
"""

DELAY_LABELS_SQL = _LABELLED_CTE + """
, m AS (SELECT median(actual_duration_hours) AS m FROM lab)
SELECT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours,
       CASE WHEN actual_duration_hours > 1.2 * m THEN 1 ELSE 0 END AS is_delayed
FROM lab, m
"""

FEASIBLE_SHIPMENTS_SQL = """
WITH c AS (
  SELECT *,
    CASE WHEN pol_code IS NULL OR length(pol_code) < 2 THEN 'UNKNOWN' ELSE CASE upper(substr(pol_code, 1, 2))
      WHEN 'US' THEN 'NA' WHEN 'CA' THEN 'NA' WHEN 'MX' THEN 'NA'
      WHEN 'CN' THEN 'AS' WHEN 'JP' THEN 'AS' WHEN 'IN' THEN 'AS' WHEN 'SG' THEN 'AS' WHEN 'KR' THEN 'AS'
      WHEN 'AE' THEN 'ME' WHEN 'SA' THEN 'ME'
      WHEN 'DE' THEN 'EU' WHEN 'NL' THEN 'EU' WHEN 'GB' THEN 'EU' WHEN 'FR' THEN 'EU' WHEN 'ES' THEN 'EU' WHEN 'IT' THEN 'EU'
      WHEN 'BR' THEN 'SA' WHEN 'AR' THEN 'SA' WHEN 'CL' THEN 'SA'
      WHEN 'AU' THEN 'OC' WHEN 'NZ' THEN 'OC'
      WHEN 'ZA' THEN 'AF' WHEN 'EG' THEN 'AF' WHEN 'NG' THEN 'AF' ELSE 'UNKNOWN' END END AS pol_continent,
    CASE WHEN pod_code IS NULL OR length(pod_code) < 2 THEN 'UNKNOWN' ELSE CASE upper(substr(pod_code, 1, 2))
      WHEN 'US' THEN 'NA' WHEN 'CA' THEN 'NA' WHEN 'MX' THEN 'NA'
      WHEN 'CN' THEN 'AS' WHEN 'JP' THEN 'AS' WHEN 'IN' THEN 'AS' WHEN 'SG' THEN 'AS' WHEN 'KR' THEN 'AS'
      WHEN 'AE' THEN 'ME' WHEN 'SA' THEN 'ME'
      WHEN 'DE' THEN 'EU' WHEN 'NL' THEN 'EU' WHEN 'GB' THEN 'EU' WHEN 'FR' THEN 'EU' WHEN 'ES' THEN 'EU' WHEN 'IT' THEN 'EU'
      WHEN 'BR' THEN 'SA' WHEN 'AR' THEN 'SA' WHEN 'CL' THEN 'SA'
      WHEN 'AU' THEN 'OC' WHEN 'NZ' THEN 'OC'
      WHEN 'ZA' THEN 'AF' WHEN 'EG' THEN 'AF' WHEN 'NG' THEN 'AF' ELSE 'UNKNOWN' END END AS pod_continent
  FROM upload_rows
)
SELECT upload_file, trip_id, pol_code, pod_code, mode_of_transport, pol_continent, pod_continent,
       NOT (pol_continent <> 'UNKNOWN' AND pod_continent <> 'UNKNOWN' AND pol_continent <> pod_continent
            AND coalesce(upper(trim(mode_of_transport)) IN ('ROAD', 'RAIL', 'TRUCK'), false)) AS feasible
FROM c
"""

_CONTINENT = """CASE WHEN {c} IS NULL OR length({c}) < 2 THEN 'UNKNOWN' ELSE CASE upper(substr({c}, 1, 2))
      WHEN 'US' THEN 'NA' WHEN 'CA' THEN 'NA' WHEN 'MX' THEN 'NA'
      WHEN 'CN' THEN 'AS' WHEN 'JP' THEN 'AS' WHEN 'IN' THEN 'AS' WHEN 'SG' THEN 'AS' WHEN 'KR' THEN 'AS'
      WHEN 'AE' THEN 'ME' WHEN 'SA' THEN 'ME'
      WHEN 'DE' THEN 'EU' WHEN 'NL' THEN 'EU' WHEN 'GB' THEN 'EU' WHEN 'FR' THEN 'EU' WHEN 'ES' THEN 'EU' WHEN 'IT' THEN 'EU'
      WHEN 'BR' THEN 'SA' WHEN 'AR' THEN 'SA' WHEN 'CL' THEN 'SA'
      WHEN 'AU' THEN 'OC' WHEN 'NZ' THEN 'OC'
      WHEN 'ZA' THEN 'AF' WHEN 'EG' THEN 'AF' WHEN 'NG' THEN 'AF' ELSE 'UNKNOWN' END END"""

INFEASIBLE_REASONS_SQL = """
WITH c AS (
  SELECT *, """ + _CONTINENT.format(c="pol_code") + """ AS c1, """ + _CONTINENT.format(c="pod_code") + """ AS c2,
         upper(trim(mode_of_transport)) AS m, upper(substr(pol_code, 1, 2)) AS k1, upper(substr(pod_code, 1, 2)) AS k2
  FROM upload_rows WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL AND mode_of_transport IS NOT NULL
), r AS (
  SELECT *, CASE
      WHEN c1 <> 'UNKNOWN' AND c2 <> 'UNKNOWN' AND c1 <> c2 AND m IN ('ROAD', 'RAIL', 'TRUCK') THEN 'continent'
      WHEN m IN ('ROAD', 'RAIL', 'TRUCK') AND k1 <> k2 AND (k1 IN ('BM','JP','TW','PH','ID','NZ','AU','LK','IE','IS','MG','CU','JM','DO','PR','MT','CY')
           OR k2 IN ('BM','JP','TW','PH','ID','NZ','AU','LK','IE','IS','MG','CU','JM','DO','PR','MT','CY')) THEN 'island'
    END AS rule
  FROM c
)
SELECT upload_file, trip_id, pol_code, pod_code, mode_of_transport, rule,
       CASE WHEN rule = 'continent' THEN 'Route Error: ' || mode_of_transport || ' cannot be used between ' || pol_code || ' (' || c1 || ') and '
                 || pod_code || ' (' || c2 || '). Please use Air or Ocean.'
            ELSE 'Route Error: ' || mode_of_transport || ' cannot be used for Island destination ' || k2 || ' from ' || k1 || '. Use Air or Ocean.' END AS reason
FROM r WHERE rule IS NOT NULL
"""

NORMALISED_UPLOADS_SQL = """
SELECT trip_id, nullif(upper(trim(pol_code)), '') AS PolCode, nullif(upper(trim(pod_code)), '') AS PodCode,
       nullif(upper(trim(mode_of_transport)), '') AS ModeOfTransport, coalesce(nullif(upper(trim(carrier)), ''), 'UNKNOWN') AS Carrier,
       trip_atd AS trip_ATD, coalesce(actual_duration_hours, 0) AS Actual_Duration_Hours
FROM upload_rows
"""

ROUTE_STATISTICS_MERGE_SQL = _LABELLED_CTE + """
, stats AS (
  SELECT trip_atd IS NOT NULL AND trip_atd >= DATE '2025-01-01' AS recent,
         pol_code || '_' || pod_code || '_' || mode_of_transport AS route,
         avg(actual_duration_hours) AS mean_hours,
         CASE WHEN count(*) = 1 THEN 0.1 * avg(actual_duration_hours) ELSE stddev_samp(actual_duration_hours) END AS std_hours,
         count(*) AS count
  FROM lab WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL AND mode_of_transport IS NOT NULL
  GROUP BY 1, 2
)
SELECT route, mean_hours, std_hours, count, 'new' AS source FROM stats WHERE recent
UNION ALL
SELECT route, mean_hours, std_hours, count, 'old' AS source FROM stats s
WHERE NOT recent AND NOT EXISTS (SELECT 1 FROM stats n WHERE n.recent AND n.route = s.route)
"""

CARRIER_RANKING_SQL = "WITH card AS (" + CARRIER_SCORECARD_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY score DESC, total_trips DESC, carrier) AS INTEGER) AS rank, carrier, score, reliability_tier
FROM card
"""

LABELLED_UPLOAD_APPEND_SQL = _LABELLED_CTE + """
SELECT coalesce(trip_id, 'UPLOAD_' || CAST(row_number() OVER (
         PARTITION BY trip_id IS NULL
         ORDER BY pol_code NULLS FIRST, pod_code NULLS FIRST, mode_of_transport NULLS FIRST, carrier NULLS FIRST,
                  trip_atd NULLS FIRST, actual_duration_hours NULLS FIRST) - 1 AS VARCHAR)) AS trip_id,
       pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours
FROM lab
"""

CARRIER_LANE_SCORECARD_SQL = ROUTED_TRIPS_CTE + """
SELECT carrier, pol_code, pod_code, count(*) AS trips,
       round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * baseline THEN 1.0 ELSE 0.0 END), 1) AS score,
       round(avg(actual_duration_hours - baseline), 1) AS avg_delay_hours,
       CASE WHEN round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * baseline THEN 1.0 ELSE 0.0 END), 1) > 80 THEN 'High'
            WHEN round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * baseline THEN 1.0 ELSE 0.0 END), 1) > 50 THEN 'Medium'
            ELSE 'Low' END AS reliability_tier
FROM t WHERE carrier IS NOT NULL GROUP BY carrier, pol_code, pod_code
"""

CARRIER_LANE_TREND_SQL = ROUTED_TRIPS_CTE + """
SELECT carrier, pol_code, pod_code, strftime(trip_atd, '%Y-%m') AS month, count(*) AS trips,
       round(100.0 * avg(CASE WHEN actual_duration_hours <= 1.1 * baseline THEN 1.0 ELSE 0.0 END), 1) AS on_time_pct,
       round(avg(actual_duration_hours - baseline), 1) AS avg_delay_hours
FROM t WHERE carrier IS NOT NULL AND trip_atd IS NOT NULL GROUP BY ALL
"""

ROUTE_BASELINE_HISTORY_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours FROM upload_rows
  WHERE actual_duration_hours > 0 AND trip_atd IS NOT NULL
), c AS (
  SELECT upper(regexp_replace(pol_code, '^\\s+|\\s+$', '', 'g')) AS pol_code, upper(regexp_replace(pod_code, '^\\s+|\\s+$', '', 'g')) AS pod_code,
         upper(regexp_replace(mode_of_transport, '^\\s+|\\s+$', '', 'g')) AS mode_of_transport,
         CAST(date_trunc('month', trip_atd) AS DATE) AS month, actual_duration_hours AS h FROM t
), m AS (
  SELECT DISTINCT pol_code, pod_code, mode_of_transport, month FROM c WHERE pol_code <> '' AND pod_code <> '' AND mode_of_transport <> ''
)
SELECT pol_code, pod_code, mode_of_transport, m.month, count(*) FILTER (c.month = m.month) AS new_trips, count(*) AS known_trips,
       avg(h) AS mean_hours, list_sort(list(h))[(count(*) * 50 + 99) // 100] AS p50_hours, list_sort(list(h))[(count(*) * 90 + 99) // 100] AS p90_hours
FROM m JOIN c USING (pol_code, pod_code, mode_of_transport) WHERE c.month <= m.month GROUP BY ALL
"""
