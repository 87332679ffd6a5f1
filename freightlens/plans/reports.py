"""Dashboard, listing and history jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.text import compact_count
from freightlens.functions.timecols import departure, hour_boundary_hours
from freightlens.operators import ordering, scorecards, scoring, trips, uploads
from freightlens.operators.lanes import SCORE_COLUMNS
from freightlens.operators.trips import DEPARTURE_COLUMNS, LINE_KEY, distinct_lines, trip_durations, trip_fact
from freightlens.plans import uploads as uploads_plans
from freightlens.plans.lanes import history_frame
from freightlens.session import run_folder
from freightlens.sources import tables

CORRELATED = ["actual_duration_hours", "external_risk_score", "base_eta_days"] + SCORE_COLUMNS
# Relative rank error 1/1000 of the sketches: ten times inside the 1 % the quantile report allows.
QUANTILE_ACCURACY = 1_000


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full trip history with region-lane features, written as a Parquet training file."""
    path = f"{run_folder(spark, 'exports')}/trip_history"
    history_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric history columns, in one aggregation pass."""
    h = history_frame(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in CORRELATED])
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[i:]]

    def correlation(a: str, b: str) -> Column:
        # corr() fails on a constant column; here its deviation of zero gives NULL.
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        spread = F.stddev_pop(F.when(both, F.col(a))) * F.stddev_pop(F.when(both, F.col(b)))
        return F.try_divide(F.covar_pop(a, b), spread)

    row = h.agg(*[correlation(a, b).alias(f"{a}|{b}") for a, b in pairs])
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr")))
    out = row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    diag = F.col("col_a") == F.col("col_b")
    return out.withColumn("corr", F.when(diag & F.col("corr").isNotNull(), F.lit(1.0)).otherwise(F.col("corr")))


def lane_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of transit hours per port pair (mergeable sketches)."""
    trips = trip_durations(trip_fact(tables.staging(spark, data_dir)), "pod_atd")
    lanes = trips.where(F.col("pol").isNotNull() & F.col("pod").isNotNull()).withColumn("lane", F.concat_ws("-", "pol", "pod"))
    q = F.percentile_approx("actual_duration_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return lanes.groupBy("lane").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "lane", "trips", F.col("q")[0].cast("bigint").alias("p50_hours"), F.col("q")[1].cast("bigint").alias("p90_hours")
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per departure month ('yyyy-MM')."""
    lines = distinct_lines(tables.staging(spark, data_dir), DEPARTURE_COLUMNS).select(
        departure(F.col("port_of_dep_act_dt"), F.col("port_of_dep_est_dt")).alias("d")
    )
    return (
        lines.where(F.col("d").isNotNull())
        .groupBy(F.date_format("d", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("shipments"))
        .orderBy("month")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, ISO week and quarter of each staged shipment's departure."""
    lines = distinct_lines(tables.staging(spark, data_dir), DEPARTURE_COLUMNS)
    d = departure(F.col("port_of_dep_act_dt"), F.col("port_of_dep_est_dt"))
    return lines.select(
        *LINE_KEY,
        d.alias("departure"),
        F.month(d).alias("departure_month"),
        F.weekofyear(d).alias("departure_week"),
        F.quarter(d).alias("departure_quarter"),
    )


def newest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recent predictions (top-k, then ranked)."""
    order = [F.col("prediction_timestamp").desc(), F.col("prediction_id").asc()]
    top = tables.predictions(spark, data_dir).orderBy(*order).limit(50)
    ranked = ordering.bounded_position(top, order, "rank")
    return ranked.select(
        F.col("rank").cast("int"), "prediction_id", "prediction_timestamp", "pol_code", "pod_code", "mode_of_transport",
        "carrier_scac_code", "departure_date", "predicted_hours", "status",
    ).orderBy("rank")


def active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 trips of the trip fact in line order, with transit hours as text."""
    order = [F.col("source_file").asc(), F.col("file_row").asc()]
    top = trip_fact(tables.staging(spark, data_dir)).orderBy(*order).limit(100)
    hours = hour_boundary_hours(F.col("pol_atd"), F.col("pod_etd"))
    return top.select(
        "source_file", "file_row", F.col("trip_id").alias("id"), F.col("pol").alias("origin"), F.col("pod").alias("destination"),
        F.lit("OCEAN").alias("mode"), F.lit("In Transit").alias("status"), F.concat(hours.cast("string"), F.lit("h")).alias("eta"),
    ).orderBy(*order)


def port_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct port codes in binary order with their position."""
    codes = tables.ports(spark, data_dir).select("port_code").where(F.col("port_code").isNotNull()).distinct()
    return ordering.bounded_position(codes, [F.col("port_code").asc()], "position").select(
        F.col("position").cast("int"), "port_code"
    ).orderBy("position")


def trip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of every prediction id named in arrival reports (batch point lookup as a semi join)."""
    ids = tables.arrivals(spark, data_dir).select(F.regexp_replace("prediction_id", r"^\s+|\s+$", "").alias("prediction_id")).distinct()
    preds = tables.predictions(spark, data_dir)
    return preds.join(ids, "prediction_id", "left_semi").select(
        "prediction_id", "pol_code", "pod_code", "mode_of_transport", "carrier_scac_code", "departure_date", "predicted_hours", "status"
    )


def filter_lanes(predictions: DataFrame, origin, destination) -> DataFrame:
    """Predictions matching an origin and a destination; NULL or empty matches any port.

    Origin and destination may be text or columns (for example scalar subqueries).
    """

    def matches(code: str, wanted) -> F.Column:
        w = wanted if isinstance(wanted, F.Column) else F.lit(wanted).cast("string")
        return w.isNull() | (w == F.lit("")) | (F.col(code) == w)

    return predictions.where(matches("pol_code", origin) & matches("pod_code", destination))


def lane_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions from the busiest origin port to any destination."""
    preds = tables.predictions(spark, data_dir)
    busiest = (
        preds.where(F.col("pol_code").isNotNull())
        .groupBy("pol_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.min(F.struct((-F.col("n")).alias("neg"), F.col("pol_code"))).getField("pol_code"))
        .scalar()
    )
    return filter_lanes(preds, busiest, None).select(
        "prediction_id", "pol_code", "pod_code", "mode_of_transport", "carrier_scac_code", "departure_date", "predicted_hours"
    )


def batch_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions named by manual arrival reports, ordered by departure (distributed positions)."""
    ids = tables.arrivals(spark, data_dir).where(F.col("feed") == "manual").select("prediction_id").distinct()
    batch = tables.predictions(spark, data_dir).join(ids, "prediction_id", "left_semi").select(
        "prediction_id", "pol_code", "pod_code", "carrier_scac_code", "departure_date", "predicted_hours"
    )
    ranked = ordering.distributed_position(batch, [F.col("departure_date").asc_nulls_first(), F.col("prediction_id").asc()], "position")
    return ranked.select(F.col("position").cast("int"), "prediction_id", "pol_code", "pod_code", "carrier_scac_code", "departure_date", "predicted_hours")


def sample_predictions(predictions: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows, each equally likely, repeatable per seed: the ``n`` smallest seeded hashes of the id."""
    h = F.xxhash64(F.lit(seed), F.col("prediction_id"))
    return predictions.withColumn("_h", h).orderBy("_h", "prediction_id").limit(n).drop("_h")


def live_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Repeatable random sample of 100 predictions for the live view."""
    s = sample_predictions(tables.predictions(spark, data_dir), 100, seed)
    return s.select("prediction_id", "pol_code", "pod_code", "mode_of_transport", "predicted_hours")


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, carriers and predictions with compact display text."""
    trips = trip_fact(tables.staging(spark, data_dir)).select(F.lit("trips").alias("metric"), F.count(F.lit(1)).alias("value"))
    carriers = tables.carriers(spark, data_dir).select(F.lit("carriers").alias("metric"), F.count(F.lit(1)).alias("value"))
    preds = tables.predictions(spark, data_dir).select(F.lit("predictions").alias("metric"), F.count(F.lit(1)).alias("value"))
    out = trips.unionByName(carriers).unionByName(preds)
    return out.withColumn("value_text", compact_count(F.col("value")))


def port_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals of every port and day, with their mean delay against the estimates."""
    return trips.daily_port_delays(trip_fact(tables.staging(spark, data_dir)))


def carrier_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers of the trip history with their name, number of trips and reliability, for choosing carriers."""
    card = scorecards.carrier_scorecard(uploads.labelled_trips(tables.uploads(spark, data_dir)))
    return scoring.carrier_usage(trip_fact(tables.staging(spark, data_dir)), tables.carriers(spark, data_dir), card)


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
MONTHLY_VOLUME_SQL = """
SELECT strftime(d, '%Y-%m') AS month, count(*) AS shipments
FROM (SELECT DISTINCT ON (source_file, file_row) coalesce(port_of_dep_act_dt, port_of_dep_est_dt) AS d FROM shipment_staging)
WHERE d IS NOT NULL GROUP BY 1
"""

CALENDAR_FEATURES_SQL = """
SELECT source_file, file_row, d AS departure, CAST(month(d) AS INTEGER) AS departure_month,
       CAST(week(d) AS INTEGER) AS departure_week, CAST(quarter(d) AS INTEGER) AS departure_quarter
FROM (SELECT DISTINCT ON (source_file, file_row) source_file, file_row,
             coalesce(port_of_dep_act_dt, port_of_dep_est_dt) AS d FROM shipment_staging)
"""

NEWEST_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY prediction_timestamp DESC, prediction_id) AS INTEGER) AS rank, prediction_id,
       prediction_timestamp, pol_code, pod_code, mode_of_transport, carrier_scac_code, departure_date, predicted_hours, status
FROM prediction_results ORDER BY prediction_timestamp DESC, prediction_id LIMIT 50
"""

PORT_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY port_code) AS INTEGER) AS position, port_code
FROM (SELECT DISTINCT port_code FROM port_locations WHERE port_code IS NOT NULL)
"""

TRIP_LOOKUP_SQL = """
SELECT prediction_id, pol_code, pod_code, mode_of_transport, carrier_scac_code, departure_date, predicted_hours, status
FROM prediction_results WHERE prediction_id IN (SELECT trim(prediction_id) FROM arrival_updates)
"""

BATCH_BY_DEPARTURE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY departure_date NULLS FIRST, prediction_id) AS INTEGER) AS position,
       prediction_id, pol_code, pod_code, carrier_scac_code, departure_date, predicted_hours
FROM prediction_results WHERE prediction_id IN (SELECT prediction_id FROM arrival_updates WHERE feed = 'manual')
"""

LANE_FILTER_SQL = """
WITH busiest AS (
  SELECT pol_code FROM prediction_results WHERE pol_code IS NOT NULL
  GROUP BY pol_code ORDER BY count(*) DESC, pol_code LIMIT 1
)
SELECT prediction_id, pol_code, pod_code, mode_of_transport, carrier_scac_code, departure_date, predicted_hours
FROM prediction_results WHERE pol_code = (SELECT pol_code FROM busiest)
"""

ACTIVE_TRIPS_SQL = """
SELECT source_file, file_row, substr(sha256(source_file || chr(31) || CAST(file_row AS VARCHAR)), 1, 32) AS id,
       port_of_dep AS origin, port_of_arr AS destination, 'OCEAN' AS mode, 'In Transit' AS status,
       CAST(abs(date_diff('hour', port_of_dep_act_dt, port_of_arrvl_est_dt)) AS VARCHAR) || 'h' AS eta
FROM (SELECT DISTINCT ON (source_file, file_row) * FROM shipment_staging WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL)
ORDER BY source_file, file_row LIMIT 100
"""

WAREHOUSE_COUNTS_SQL = """
WITH c AS (
  SELECT 'trips' AS metric, count(*) AS value FROM (SELECT DISTINCT source_file, file_row FROM shipment_staging
                                                    WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL)
  UNION ALL SELECT 'carriers', count(*) FROM carrier_registry
  UNION ALL SELECT 'predictions', count(*) FROM prediction_results
)
SELECT metric, value,
       CASE WHEN value >= 1000000 THEN CAST(round(value / 1000000.0, 1) AS DECIMAL(38,1))::VARCHAR || 'M'
            WHEN value >= 1000 THEN CAST(round(value / 1000.0, 1) AS DECIMAL(38,1))::VARCHAR || 'K'
            ELSE CAST(value AS VARCHAR) END AS value_text
FROM c
"""

_EXPORT_REGION = """CASE WHEN {c} IS NULL OR length({c}) < 2 THEN 'Unknown' ELSE CASE upper(substr({c}, 1, 2))
    WHEN 'US' THEN 'North America' WHEN 'CA' THEN 'North America' WHEN 'MX' THEN 'North America' WHEN 'IN' THEN 'India'
    WHEN 'CN' THEN 'Asia' WHEN 'JP' THEN 'Asia' WHEN 'KR' THEN 'Asia' WHEN 'SG' THEN 'Asia' WHEN 'MY' THEN 'Asia'
    WHEN 'VN' THEN 'Asia' WHEN 'TH' THEN 'Asia' WHEN 'HK' THEN 'Asia' WHEN 'TW' THEN 'Asia'
    WHEN 'DE' THEN 'Europe' WHEN 'GB' THEN 'Europe' WHEN 'NL' THEN 'Europe' WHEN 'FR' THEN 'Europe' WHEN 'ES' THEN 'Europe'
    WHEN 'IT' THEN 'Europe' WHEN 'BE' THEN 'Europe' WHEN 'PL' THEN 'Europe'
    WHEN 'AE' THEN 'Middle East' WHEN 'SA' THEN 'Middle East' WHEN 'OM' THEN 'Middle East' WHEN 'QA' THEN 'Middle East'
    WHEN 'KW' THEN 'Middle East' ELSE 'Asia' END END"""

HISTORY_EXPORT_SQL = """
WITH fact AS (
  SELECT DISTINCT ON (source_file, file_row) * FROM shipment_staging WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL
), latest AS (
  SELECT * FROM lane_risk_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY lane_name ORDER BY snapshot_date DESC, carrier_scac_code ASC NULLS LAST,
    weather_risk_score DESC NULLS LAST, geopolitical_risk_score DESC NULLS LAST, labor_strike_score DESC NULLS LAST,
    customs_delay_score DESC NULLS LAST, port_congestion_score DESC NULLS LAST, carrier_delay_score DESC NULLS LAST,
    peak_season_score DESC NULLS LAST, total_lane_risk_score DESC NULLS LAST, base_eta_days DESC NULLS LAST,
    adjusted_eta_days DESC NULLS LAST) = 1
), t AS (
  SELECT *, (""" + _EXPORT_REGION.format(c="port_of_dep") + ") || '-' || (" + _EXPORT_REGION.format(c="port_of_arr") + """) AS lane
  FROM fact WHERE port_of_dep_act_dt IS NOT NULL AND port_of_arrvl_act_dt IS NOT NULL
)
SELECT t.source_file, t.file_row, substr(sha256(t.source_file || chr(31) || CAST(t.file_row AS VARCHAR)), 1, 32) AS trip_id,
       t.port_of_dep AS pol_code, t.port_of_arr AS pod_code, t.carrier_scac_code AS carrier, t.port_of_dep_act_dt AS trip_atd,
       'OCEAN' AS mode_of_transport, abs(date_diff('hour', t.port_of_dep_act_dt, t.port_of_arrvl_act_dt)) AS actual_duration_hours,
       coalesce(l.total_lane_risk_score, 0) AS external_risk_score, coalesce(l.base_eta_days, 0) AS base_eta_days,
       coalesce(l.weather_risk_score, 0) AS weather_risk_score, coalesce(l.geopolitical_risk_score, 0) AS geopolitical_risk_score,
       coalesce(l.labor_strike_score, 0) AS labor_strike_score, coalesce(l.customs_delay_score, 0) AS customs_delay_score,
       coalesce(l.port_congestion_score, 0) AS port_congestion_score, coalesce(l.carrier_delay_score, 0) AS carrier_delay_score,
       coalesce(l.peak_season_score, 0) AS peak_season_score
FROM t LEFT JOIN latest l ON l.lane_name = t.lane
"""

PORT_DELAY_DAILY_SQL = """
WITH fact AS (SELECT DISTINCT ON (source_file, file_row) * FROM shipment_staging WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL),
events AS (
  SELECT upper(trim(port_of_dep)) AS port_code, port_of_dep_act_dt AS moment, port_of_dep_est_dt AS planned, true AS leaves FROM fact
  UNION ALL SELECT upper(trim(port_of_arr)), port_of_arrvl_act_dt, port_of_arrvl_est_dt, false FROM fact
), d AS (SELECT *, (epoch_us(moment) - epoch_us(planned)) / 3600000000.0 AS delay FROM events WHERE moment IS NOT NULL AND port_code <> '')
SELECT port_code, CAST(moment AS DATE) AS day, count(*) FILTER (WHERE leaves) AS departures, count(*) FILTER (WHERE NOT leaves) AS arrivals,
       round(avg(delay) FILTER (WHERE leaves), 6) AS avg_departure_delay_hours,
       round(avg(delay) FILTER (WHERE NOT leaves), 6) AS avg_arrival_delay_hours
FROM d GROUP BY ALL
"""

CARRIER_USAGE_REPORT_SQL = """
WITH fact AS (SELECT DISTINCT source_file, file_row, carrier_scac_code FROM shipment_staging
              WHERE port_of_dep IS NOT NULL AND port_of_arr IS NOT NULL AND carrier_scac_code IS NOT NULL),
used AS (SELECT carrier_scac_code, count(*) AS trips FROM fact GROUP BY 1),
names AS (SELECT crr_scac_cd, min(crr_name) AS carrier_name FROM carrier_registry GROUP BY 1),
card AS (""" + uploads_plans.CARRIER_SCORECARD_SQL + """)
SELECT carrier_scac_code, carrier_name, trips, coalesce(round(score), 50) AS score, coalesce(reliability_tier, 'Unknown') AS reliability_tier
FROM used LEFT JOIN names ON crr_scac_cd = carrier_scac_code LEFT JOIN card ON carrier = carrier_scac_code
"""
