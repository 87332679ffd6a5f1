"""Jobs comparing stored predictions with reported actual arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import accuracy, ordering, scoring
from freightlens.operators import arrival_history as history
from freightlens.plans import predictions as predictions_plans
from freightlens.session import run_folder
from freightlens.sources import tables
from freightlens.sources.parts import read_parts
from freightlens.streaming.arrival_stream import start_arrival_stream


def _actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.with_actuals(tables.predictions(spark, data_dir), tables.arrivals(spark, data_dir))


def actual_arrival_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reported arrivals into the prediction table and return each prediction's arrival columns.

    The merged table is written as a new version below the shared root; the
    returned rows are read back from it.
    """
    merged = accuracy.apply_arrivals(tables.predictions(spark, data_dir), tables.arrivals(spark, data_dir))
    path = f"{run_folder(spark, 'predictions')}/merged"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("prediction_id", *accuracy.MERGED_COLUMNS)


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions, completed shipments, mean accuracy and error, extreme variances."""
    return accuracy.overall_accuracy(_actuals(spark, data_dir))


def route_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per route of completed shipments, best routes first."""
    per_route = accuracy.route_accuracy(_actuals(spark, data_dir))
    ranked = ordering.distributed_position(
        per_route, [F.col("avg_accuracy_pct").desc_nulls_last(), F.col("route").asc_nulls_last()], "rank"
    )
    return ranked.select(
        F.col("rank").cast("int"), "route", "predictions", "avg_predicted_hours", "avg_actual_hours", "avg_variance_hours", "avg_accuracy_pct"
    ).orderBy("rank")


def batch_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy statistics and rating band per model version."""
    return accuracy.batch_rating(_actuals(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPI set of completed predictions."""
    return accuracy.kpi_summary(_actuals(spark, data_dir))


def wape_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE accuracy and deviations over five hours of all completed predictions."""
    return accuracy.wape(_actuals(spark, data_dir))


def accuracy_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE accuracy per transport mode."""
    return accuracy.wape(_actuals(spark, data_dir), ["mode_of_transport"])


def accuracy_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE accuracy per carrier."""
    return accuracy.wape(_actuals(spark, data_dir), ["carrier_scac_code"])


def accuracy_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE accuracy per origin and destination port pair."""
    return accuracy.wape(_actuals(spark, data_dir), ["pol_code", "pod_code"])


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and R^2 of predicted versus actual transit hours."""
    return accuracy.error_metrics(_actuals(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual (actual - predicted) histogram in 50 equal-width bins."""
    return accuracy.residual_histogram(_actuals(spark, data_dir))


def on_track_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed prediction gap and on-track / deviation flag per completed prediction."""
    return accuracy.on_track_flags(_actuals(spark, data_dir))


def reliability_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of actual versus scenario-predicted reliability (24 h band)."""
    actuals = _actuals(spark, data_dir)
    with_delay = scoring.with_scenario(actuals)
    return accuracy.reliability_confusion(with_delay)


def estimate_vs_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model and of the carriers' own estimates against actual arrivals, per transport mode."""
    return accuracy.estimate_vs_prediction(tables.predictions(spark, data_dir), tables.staging(spark, data_dir))


def latest_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently created predictions as predicted versus actual arrival."""
    preds = tables.predictions(spark, data_dir)
    top = preds.orderBy(F.col("created_at").desc(), F.col("prediction_id").asc()).limit(10).drop("status")
    # Only the reports of those ten ids are reduced: the semi join runs before the aggregate.
    ids = top.select("prediction_id")
    reports = tables.arrivals(spark, data_dir).join(F.broadcast(ids), "prediction_id", "left_semi")
    actuals = accuracy.with_actuals(top, reports)
    out = actuals.select("*", *accuracy.arrival_columns(actuals))
    ranked = ordering.bounded_position(out, [F.col("created_at").desc(), F.col("prediction_id").asc()], "rank")
    route = F.when(F.col("pol_code").isNull() | F.col("pod_code").isNull(), F.lit(None)).otherwise(
        F.concat(F.col("pol_code"), F.lit(" \u2192 "), F.col("pod_code"))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "prediction_id",
        route.alias("route"),
        "carrier_scac_code",
        "departure_date",
        F.to_date("predicted_arrival").alias("predicted_date"),
        "predicted_hours",
        "ata_date",
        "ata_hours",
        "variance_hours",
        "accuracy_pct",
        "status",
    ).orderBy("rank")


def arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the arrival reported for each prediction, after a stream has written the reports back to the predictions."""
    root = run_folder(spark, "arrivals")
    history.create_table(spark, tables.predictions(spark, data_dir), root)
    reports = tables.stream_table(spark, data_dir, tables.ARRIVALS)
    start_arrival_stream(spark, reports, root, f"{root}/_checkpoint").awaitTermination()
    return history.arrival_versions(read_parts(spark, root, history.TABLE))


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
_COMPLETED_CTE = """
WITH ranked AS (
  SELECT prediction_id, actual_arrival,
         row_number() OVER (PARTITION BY prediction_id ORDER BY reported_at DESC, actual_arrival DESC) AS rn
  FROM arrival_updates WHERE actual_arrival IS NOT NULL
), rep AS (SELECT prediction_id, actual_arrival FROM ranked WHERE rn = 1),
x AS (
  SELECT p.*, r.actual_arrival, r.actual_arrival IS NOT NULL AS completed,
         (epoch_us(r.actual_arrival) - epoch_us(CAST(p.departure_date AS TIMESTAMP))) / 3600000000.0 AS a,
         CAST(p.predicted_hours AS DOUBLE) AS ph
  FROM prediction_results p LEFT JOIN rep r USING (prediction_id)
), y AS (
  SELECT *, a - ph AS v, CASE WHEN ph = 0 OR a IS NULL OR ph IS NULL THEN NULL ELSE greatest(0, 100 - abs((a - ph) / ph * 100)) END AS acc FROM x
)
"""

OVERALL_ACCURACY_SQL = _COMPLETED_CTE + """
SELECT count(*) AS total_predictions,
       count(*) FILTER (WHERE completed) AS completed_shipments,
       avg(acc) FILTER (WHERE completed) AS avg_accuracy_pct,
       avg(abs(v)) FILTER (WHERE completed) AS avg_error_hours,
       min(v) FILTER (WHERE completed) AS best_variance_hours,
       max(v) FILTER (WHERE completed) AS worst_variance_hours
FROM y
"""

WAPE_ACCURACY_SQL = _COMPLETED_CTE + """
SELECT count(*) AS shipments,
       round(100 * (1 - sum(abs(a - ph)) / nullif(sum(abs(a)), 0)), 2) AS wape_accuracy_pct,
       count(*) FILTER (WHERE abs(a - ph) > 5) AS deviations
FROM y WHERE completed
"""

ACCURACY_BY_MODE_SQL = _COMPLETED_CTE + """
SELECT mode_of_transport, count(*) AS shipments,
       round(100 * (1 - sum(abs(a - ph)) / nullif(sum(abs(a)), 0)), 2) AS wape_accuracy_pct,
       count(*) FILTER (WHERE abs(a - ph) > 5) AS deviations
FROM y WHERE completed GROUP BY mode_of_transport
"""

ACCURACY_BY_CARRIER_SQL = _COMPLETED_CTE + """
SELECT carrier_scac_code, count(*) AS shipments,
       round(100 * (1 - sum(abs(a - ph)) / nullif(sum(abs(a)), 0)), 2) AS wape_accuracy_pct,
       count(*) FILTER (WHERE abs(a - ph) > 5) AS deviations
FROM y WHERE completed GROUP BY carrier_scac_code
"""

ACCURACY_BY_ROUTE_SQL = _COMPLETED_CTE + """
SELECT pol_code, pod_code, count(*) AS shipments,
       round(100 * (1 - sum(abs(a - ph)) / nullif(sum(abs(a)), 0)), 2) AS wape_accuracy_pct,
       count(*) FILTER (WHERE abs(a - ph) > 5) AS deviations
FROM y WHERE completed GROUP BY pol_code, pod_code
"""

ERROR_METRICS_SQL = _COMPLETED_CTE + """
SELECT count(*) AS n, avg(abs(a - ph)) AS mae,
       1 - sum((a - ph) * (a - ph)) / nullif(var_pop(a) * count(*), 0) AS r2
FROM y WHERE completed
"""

BATCH_RATING_SQL = _COMPLETED_CTE + """
SELECT model_version, count(*) AS completed, avg(acc) AS avg_accuracy_pct, avg(abs(v)) AS avg_error_hours,
       min(v) AS best_variance_hours, max(v) AS worst_variance_hours,
       CASE WHEN avg(acc) >= 90 THEN 'EXCELLENT' WHEN avg(acc) >= 85 THEN 'GOOD'
            WHEN avg(acc) >= 80 THEN 'ACCEPTABLE' ELSE 'NEEDS IMPROVEMENT' END AS rating
FROM y WHERE completed GROUP BY model_version
"""

ROUTE_ACCURACY_SQL = _COMPLETED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg(acc) DESC NULLS LAST, route ASC) AS INTEGER) AS rank,
       route, count(*) AS predictions, avg(ph) AS avg_predicted_hours, avg(a) AS avg_actual_hours,
       avg(v) AS avg_variance_hours, avg(acc) AS avg_accuracy_pct
FROM y WHERE completed GROUP BY route
"""

ON_TRACK_FLAGS_SQL = _COMPLETED_CTE + """
SELECT prediction_id, ph - a AS diff_hours, CASE WHEN abs(ph - a) > 5 THEN 'DEVIATION' ELSE 'ON TRACK' END AS flag
FROM y WHERE completed
"""

KPI_SUMMARY_SQL = _COMPLETED_CTE + """
, d AS (SELECT a - ph AS d FROM y WHERE completed)
SELECT count(*) AS total_shipments,
       round(100.0 * count(*) FILTER (WHERE abs(d) <= 5) / nullif(count(*), 0), 1) AS on_time_rate,
       count(*) FILTER (WHERE d > 1) AS late_shipments_count,
       round(100.0 * count(*) FILTER (WHERE d > 1) / nullif(count(*), 0), 1) AS delayed_rate,
       CASE WHEN count(*) = 0 THEN NULL ELSE round(coalesce(avg(d) FILTER (WHERE d > 1), 0) / 24, 2) END AS avg_delay_days,
       round(max(d) / 24, 1) AS max_delay_days,
       round(avg(abs(d)) / 24, 2) AS avg_eta_variance_days,
       round(100.0 * count(*) FILTER (WHERE d < -1) / nullif(count(*), 0), 1) AS early_arrival_rate,
       round(100 - 100.0 * count(*) FILTER (WHERE d > 1) / nullif(count(*), 0), 1) AS on_time_arrival_rate,
       count(*) FILTER (WHERE d > 72) AS critical_delays_count,
       round(round(100.0 * count(*) FILTER (WHERE abs(d) <= 5) / nullif(count(*), 0), 1) / 10, 1) AS reliability_score
FROM d
"""

# Exact rounding (half away from zero) with integer microseconds: round(n / d, 2) = sign(n) * ((|n| * 100 + d / 2) // d) / 100.
_EXACT_CTE = _COMPLETED_CTE + """
, e AS (
  SELECT *, CAST(epoch_us(actual_arrival) - epoch_us(CAST(departure_date AS TIMESTAMP)) AS HUGEINT) AS um,
         CAST(round(predicted_hours * 100) AS HUGEINT) * 36000000 AS pm
  FROM y
), f AS (SELECT *, um - pm AS vm FROM e)
"""


def _exact_2dp(n: str, d: int) -> str:
    return f"CAST(sign({n}) * ((abs({n}) * 100 + {d // 2}) // {d}) AS DECIMAL(20,0)) / 100"


ACTUAL_ARRIVAL_UPDATE_SQL = _EXACT_CTE + f"""
SELECT prediction_id, CASE WHEN completed THEN 'COMPLETED' ELSE 'PREDICTED' END AS status,
       actual_arrival AS ata_datetime, CAST(actual_arrival AS DATE) AS ata_date,
       CAST({_exact_2dp("um", 3600000000)} AS DECIMAL(10,2)) AS ata_hours,
       CAST({_exact_2dp("um", 86400000000)} AS DECIMAL(10,2)) AS ata_days,
       CAST({_exact_2dp("vm", 3600000000)} AS DECIMAL(10,2)) AS variance_hours,
       CAST({_exact_2dp("vm", 86400000000)} AS DECIMAL(10,2)) AS variance_days,
       CAST(CASE WHEN pm = 0 OR vm IS NULL THEN NULL WHEN abs(vm) >= abs(pm) THEN 0
                 ELSE CAST((2 * 10000 * (abs(pm) - abs(vm)) + abs(pm)) // (2 * abs(pm)) AS DECIMAL(20,0)) / 100 END AS DECIMAL(5,2)) AS accuracy_pct
FROM f
"""

LATEST_PREDICTED_VS_ACTUAL_SQL = _EXACT_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, prediction_id) AS INTEGER) AS rank, prediction_id,
       CASE WHEN pol_code IS NULL OR pod_code IS NULL THEN NULL ELSE pol_code || ' → ' || pod_code END AS route,
       carrier_scac_code, departure_date, CAST(predicted_arrival AS DATE) AS predicted_date, predicted_hours,
       CAST(actual_arrival AS DATE) AS ata_date,
       CAST({_exact_2dp("um", 3600000000)} AS DECIMAL(10,2)) AS ata_hours,
       CAST({_exact_2dp("vm", 3600000000)} AS DECIMAL(10,2)) AS variance_hours,
       CAST(CASE WHEN pm = 0 OR vm IS NULL THEN NULL WHEN abs(vm) >= abs(pm) THEN 0
                 ELSE CAST((2 * 10000 * (abs(pm) - abs(vm)) + abs(pm)) // (2 * abs(pm)) AS DECIMAL(20,0)) / 100 END AS DECIMAL(5,2)) AS accuracy_pct,
       CASE WHEN completed THEN 'COMPLETED' ELSE 'PREDICTED' END AS status
FROM f ORDER BY created_at DESC, prediction_id LIMIT 10
"""

RESIDUAL_HISTOGRAM_SQL = _COMPLETED_CTE + """
, r AS (SELECT a - ph AS r FROM y WHERE completed AND a - ph IS NOT NULL),
b AS (SELECT min(r) AS lo, max(r) AS hi FROM r),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((r.r - b.lo) / ((b.hi - b.lo) / 50)), 49) END AS bin FROM r, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.range AS INTEGER) AS bin, b.lo + g.range * ((b.hi - b.lo) / 50) AS lower_edge,
       b.lo + (g.range + 1) * ((b.hi - b.lo) / 50) AS upper_edge, coalesce(c.n, 0) AS count
FROM range(50) g CROSS JOIN b LEFT JOIN counts c ON c.bin = g.range
WHERE b.lo IS NOT NULL
"""

RELIABILITY_CONFUSION_SQL = _COMPLETED_CTE + ", " + predictions_plans._ROUTES_CTE + """
, cls AS (
  SELECT CASE WHEN abs(y.a - y.ph) < 24 THEN 'Reliable' ELSE 'Unreliable' END AS actual_class,
         CASE WHEN y.ph * coalesce(CAST(y.congestion_level AS DOUBLE), 0) * 0.005
                   + y.ph * coalesce(CAST(y.weather_severity AS DOUBLE), 0) * 0.003
                   + coalesce(r.via_delay_hours, 0) < 24 THEN 'Reliable' ELSE 'Unreliable' END AS predicted_class
  FROM y LEFT JOIN routes r ON r.pol_code = y.pol_code AND r.pod_code = y.pod_code AND r.mode_of_transport = y.mode_of_transport
  WHERE y.completed
), grid AS (
  SELECT * FROM (VALUES ('Reliable', 'Reliable'), ('Reliable', 'Unreliable'), ('Unreliable', 'Reliable'), ('Unreliable', 'Unreliable'))
    AS g(actual_class, predicted_class)
)
SELECT g.actual_class, g.predicted_class, count(c.actual_class) AS shipments
FROM grid g LEFT JOIN cls c ON c.actual_class = g.actual_class AND c.predicted_class = g.predicted_class
GROUP BY g.actual_class, g.predicted_class
"""

ESTIMATE_VS_PREDICTION_SQL = """
WITH s AS (SELECT DISTINCT ON (source_file, file_row) *, CAST(coalesce(port_of_dep_act_dt, port_of_dep_est_dt) AS DATE) AS day FROM shipment_staging),
e AS (
  SELECT p.mode_of_transport, abs(epoch_us(p.predicted_arrival) - epoch_us(s.port_of_arrvl_act_dt)) AS model,
         abs(epoch_us(s.port_of_arrvl_est_dt) - epoch_us(s.port_of_arrvl_act_dt)) AS carrier
  FROM prediction_results p JOIN s ON p.pol_code = s.port_of_dep AND p.pod_code = s.port_of_arr
       AND p.carrier_scac_code = s.carrier_scac_code AND p.departure_date = s.day
)
SELECT mode_of_transport, count(*) AS pairs, avg(model) / 3600000000.0 AS model_mae_hours, avg(carrier) / 3600000000.0 AS carrier_mae_hours,
       100.0 * count(*) FILTER (WHERE model < carrier) / count(*) AS model_nearer_pct
FROM e WHERE model IS NOT NULL AND carrier IS NOT NULL GROUP BY 1
"""

ARRIVAL_HISTORY_SQL = """
WITH r AS (
  SELECT prediction_id, reported_at, max(actual_arrival) AS ata FROM arrival_updates
  WHERE actual_arrival IS NOT NULL AND prediction_id IN (SELECT prediction_id FROM prediction_results) GROUP BY ALL
), opened AS (
  SELECT * FROM r QUALIFY lag(ata) OVER (PARTITION BY prediction_id ORDER BY reported_at) IS DISTINCT FROM ata
), v AS (
  SELECT prediction_id, row_number() OVER w AS version, ata, reported_at AS valid_from, lead(reported_at) OVER w AS valid_to
  FROM opened WINDOW w AS (PARTITION BY prediction_id ORDER BY reported_at)
), h AS (
  SELECT v.*, date_diff('microsecond', CAST(departure_date AS TIMESTAMP), ata) / 3600000000.0 AS a, CAST(predicted_hours AS DOUBLE) AS p
  FROM v JOIN prediction_results USING (prediction_id)
)
SELECT prediction_id, CAST(version AS INTEGER) AS version, ata AS ata_datetime, valid_from, valid_to,
       CAST(round(a - p, 2) AS DECIMAL(10,2)) AS variance_hours,
       CAST(round(greatest(0, CASE WHEN p <> 0 THEN 100 - abs((a - p) / p * 100) END), 2) * CASE WHEN p <> 0 AND a IS NOT NULL THEN 1 END AS DECIMAL(5,2)) AS accuracy_pct
FROM h
"""
