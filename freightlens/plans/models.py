"""Model jobs: category indexes, arrival-time regressors, delay-risk classifier, model log, clusters."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import encodings, models, scorecards, uploads
from freightlens.plans.lanes import history_frame
from freightlens.plans.uploads import TRAINING_SET, append_labels
from freightlens.session import run_folder
from freightlens.sources import store, tables
from freightlens.sources.store import read_or_none

ACCURACY_LOG = "model_accuracy_log"
ETA_LOG_PREFIX = "eta_"
# Size of the training set at each training of a learning store.
LEARNT = "learning_runs"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.labelled_trips(tables.uploads(spark, data_dir))


def fit_index(spark: SparkSession, labelled: DataFrame, folder: str) -> DataFrame:
    """Fit the category index, persist it with its fit time, and return it as stored."""
    index = models.category_index(labelled).withColumn("fitted_at", F.lit(_now()).cast("timestamp_ntz"))
    path = f"{folder}/category_index"
    index.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted category indexes of the model's text features, persisted with the fit time."""
    return fit_index(spark, _labelled(spark, data_dir), run_folder(spark, "models")).select("feature", "value", "idx")


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions' text features encoded with the fitted indexes (unknown -> 0)."""
    index = fit_index(spark, _labelled(spark, data_dir), run_folder(spark, "models"))
    preds = tables.predictions(spark, data_dir)
    enc = models.encode(preds, index, models.text_feature_columns("pol_code", "pod_code", "mode_of_transport", "carrier_scac_code"))
    return enc.select(
        "prediction_id",
        F.col("pol_code_idx").alias("pol_idx"),
        F.col("pod_code_idx").alias("pod_idx"),
        F.col("mode_of_transport_idx").alias("mode_idx"),
        F.col("carrier_idx").alias("carrier_idx"),
        F.col("route_idx").alias("route_idx"),
    )


def training_frame(labelled: DataFrame, index: DataFrame) -> DataFrame:
    """Encoded model inputs of labelled trips."""
    return models.eta_frame(labelled, index, "pol_code", "pod_code", "mode_of_transport", "carrier", "trip_atd")


def publish_eta(best: DataFrame, folder: str) -> None:
    """Make a saved model (its name, folder and time of choice) the current one."""
    best.write.mode("overwrite").parquet(f"{folder}/eta_current")


def train_eta(
    spark: SparkSession, labelled: DataFrame, folder: str, names: list[str] | None = None, publish: bool = True
):
    """Fit the arrival-time regressors on the training part; return (index, fitted models, held-out metrics).

    Models and the index are saved below ``folder`` under a version of their
    own; one accuracy-log row per model is appended; with ``publish`` the model
    with the lowest held-out mae becomes the current one.
    """
    version = f"{folder}/versions/{uuid.uuid4().hex}"
    index = fit_index(spark, labelled, version)
    data = training_frame(labelled, index).withColumn("_train", models.split_flag())
    data = models.sized_for_training(data).persist()
    train, test = data.where("_train"), data.where("NOT _train")
    fitted, metrics = {}, []
    for name, estimator in models.regressors().items():
        if names and name not in names:
            continue
        model = models.fit_regressor(train, estimator)
        model.write().overwrite().save(f"{version}/eta/{name}")
        fitted[name] = model
        m = models.regression_metrics(models.predict_hours(model, test)).withColumn("model_name", F.lit(name))
        metrics.append(m)
    report = metrics[0]
    for m in metrics[1:]:
        report = report.unionByName(m)
    report = report.select("model_name", "sample_size", "mae", "r2", "accuracy_pct", F.lit(version).alias("version"))
    path = f"{version}/eta_report"
    report.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    stamp = _now()
    log = report.select(
        F.lit(stamp).cast("timestamp_ntz").alias("training_time"),
        F.concat(F.lit(ETA_LOG_PREFIX), F.col("model_name")).alias("model_name"),
        "accuracy_pct",
        "mae",
        "r2",
        "sample_size",
    )
    log.write.mode("append").parquet(f"{folder}/{ACCURACY_LOG}")
    best = report.where(F.col("mae").isNotNull()).orderBy("mae", "model_name").limit(1)
    if publish:
        publish_eta(best.select("model_name", "version", F.lit(stamp).cast("timestamp_ntz").alias("chosen_at")), folder)
    data.unpersist()
    return index, fitted, report


def guarded_retrain(spark: SparkSession, labelled: DataFrame, runs: DataFrame, folder: str) -> DataFrame:
    """Retrain the arrival-time models whose labelled data grew since their last logged run.

    Every retrain is logged; a new model is kept (recorded in ``kept_models``)
    only when its held-out accuracy is not below the last logged accuracy.  The
    most accurate of those kept becomes the current model; if none is kept, the
    current model stays as it was.
    Returns the decision per model with ``kept`` for the retrained ones.
    """
    current = labelled.select(F.count(F.lit(1))).scalar()
    decision = models.retrain_decision(runs, current)
    path = f"{folder}/retrain_decision"
    decision.write.mode("overwrite").parquet(path)
    decision = spark.read.parquet(path)
    # One row per model type: a handful of names.
    due = [r.model_name[len(ETA_LOG_PREFIX):] for r in decision.where("retrain").select("model_name").collect()
           if r.model_name.startswith(ETA_LOG_PREFIX)]
    due = [n for n in due if n in models.regressors()]
    if not due:
        return decision.withColumn("kept", F.lit(None).cast("boolean"))
    _, _, report = train_eta(spark, labelled, folder, names=due, publish=False)
    new = report.select(F.concat(F.lit(ETA_LOG_PREFIX), F.col("model_name")).alias("model_name"), F.col("accuracy_pct").alias("new_accuracy_pct"), "version")
    verdict = decision.join(new, "model_name", "left").withColumn(
        "kept",
        F.when(F.col("new_accuracy_pct").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("new_accuracy_pct") >= F.col("last_accuracy_pct"), F.lit(True))
        ),
    )
    verdict.where("kept").select("model_name", F.lit(_now()).cast("timestamp_ntz").alias("kept_at")).write.mode("append").parquet(
        f"{folder}/kept_models"
    )
    chosen = verdict.where("kept").orderBy(F.desc("new_accuracy_pct"), "model_name").limit(1)
    if not chosen.isEmpty():
        name = F.substring("model_name", len(ETA_LOG_PREFIX) + 1, 100).alias("model_name")
        publish_eta(chosen.select(name, "version", F.lit(_now()).cast("timestamp_ntz").alias("chosen_at")), folder)
    return verdict.drop("version")


def eta_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the arrival-time regressors, report held-out errors, log the run and keep the best."""
    _, _, report = train_eta(spark, _labelled(spark, data_dir), run_folder(spark, "models"))
    return report.drop("version")


def quick_eta_model(spark: SparkSession, labelled: DataFrame, folder: str):
    """The current arrival-time model and its index, for scoring jobs; a random forest is trained if there is none."""
    current = read_or_none(spark, f"{folder}/eta_current")
    chosen = current.first() if current is not None else None
    if chosen:
        model = PipelineModel.load(f"{chosen.version}/eta/{chosen.model_name}")
        return spark.read.parquet(f"{chosen.version}/category_index"), model
    index, fitted, _ = train_eta(spark, labelled, folder, names=["random_forest"])
    return index, fitted["random_forest"]


def learning_cycle(spark: SparkSession, upload_rows: DataFrame, root: str, cycle: str) -> Row:
    """One cycle of continuous learning in the store at ``root``.

    New labelled trips join the training set.  A model is trained only if the
    set is larger than at the last training, and becomes the current one only
    if it is not less accurate than the current model.
    """
    append_labels(spark, upload_rows, root, cycle)
    labelled = store.committed(spark, root, TRAINING_SET)
    seen, runs = labelled.count(), read_or_none(spark, f"{root}/{LEARNT}")
    found = read_or_none(spark, f"{root}/eta_current")
    current = found.first() if found is not None else None
    best = current and spark.read.parquet(f"{current.version}/eta_report").where(F.col("model_name") == current.model_name).first()
    best = best and best.accuracy_pct
    trained = seen > (runs.agg(F.max("labelled_trips")).first()[0] if runs is not None else 0)
    accuracy, published = None, False
    if trained:
        _, _, report = train_eta(spark, labelled, root, names=["random_forest"], publish=False)
        accuracy = report.first().accuracy_pct
        published = current is None or (accuracy is not None and (best is None or accuracy >= best))
        if published:
            publish_eta(report.select("model_name", "version", F.lit(_now()).cast("timestamp_ntz").alias("chosen_at")), root)
            best = accuracy
        spark.createDataFrame([(cycle, seen)], "cycle string, labelled_trips long").write.mode("append").parquet(f"{root}/{LEARNT}")
    return Row(labelled_trips=seen, trained=trained, accuracy_pct=accuracy, published=published, current_accuracy_pct=best)


def continuous_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three learning cycles: trips up to 2024, the same again, then all; what each one trained and published."""
    rows, root = tables.uploads(spark, data_dir), run_folder(spark, "learning")
    early = rows.where(F.col("trip_atd").isNull() | (F.col("trip_atd") < F.lit(scorecards.SPLIT_DATE).cast("date")))
    done = [(i, *learning_cycle(spark, seen, root, str(i))) for i, seen in enumerate((early, early, rows), 1)]
    schema = "cycle int, labelled_trips long, trained boolean, accuracy_pct double, published boolean, current_accuracy_pct double"
    return spark.createDataFrame(done, schema)


def train_with_risk(spark: SparkSession, staging: DataFrame, snapshots: DataFrame, folder: str) -> DataFrame:
    """Fit the arrival-time model on completed trips without and with the lane risk known at departure.

    Both models learn from the same trips and are measured on the same held-out
    fifth; they are saved with their category indexes, and each adds a line to
    the accuracy log.
    """
    trips = models.completed_trips(staging, snapshots)
    trips.write.parquet(f"{folder}/trips")
    trips = spark.read.parquet(f"{folder}/trips")
    index = fit_index(spark, trips, folder)
    columns = models.text_feature_columns("pol_code", "pod_code", "mode_of_transport", "carrier")
    data = models.sized_for_training(models.encode(trips, index, columns)).persist()
    reports = []
    for name, inputs in models.RISK_FEATURE_SETS.items():
        model = models.fit_regressor(data.where("_train"), models.regressors()["random_forest"], inputs)
        model.write().save(f"{folder}/{name}")
        reports.append(models.regression_metrics(models.predict_hours(model, data.where("NOT _train"))).withColumn("feature_set", F.lit(name)))
    report = reports[0].union(reports[1]).withColumn("trips", F.lit(trips.count()).cast("long"))
    report.write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    stamp, name = F.lit(_now()).cast("timestamp_ntz").alias("training_time"), F.concat(F.lit(ETA_LOG_PREFIX), "feature_set").alias("model_name")
    report.select(stamp, name, "accuracy_pct", "mae", "r2", "sample_size").write.mode("append").parquet(f"{folder}/{ACCURACY_LOG}")
    data.unpersist()
    return report.select("feature_set", "trips", F.col("sample_size").alias("held_out_trips"), "mae", "r2", "accuracy_pct")


def risk_eta_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the lane risk at departure improve the arrival-time model? Held-out errors without and with it."""
    return train_with_risk(spark, tables.staging(spark, data_dir), tables.lane_snapshots(spark, data_dir), run_folder(spark, "models"))


def encode_targets(spark: SparkSession, upload_rows: DataFrame, folder: str) -> DataFrame:
    """Labelled trips with their routes and carriers encoded by earlier transit times.

    Saves the encodings over all trips as lookups for scoring, and logs the
    held-out error of the arrival-time model without and with the encodings.
    """
    trips = append_labels(spark, upload_rows, folder, uuid.uuid4().hex).select(*uploads.CONTENT)
    encodings.with_target_encodings(trips).write.parquet(f"{folder}/encoded_trips")
    encoded = spark.read.parquet(f"{folder}/encoded_trips")
    for name, keys in (("route", encodings.ROUTE), ("carrier", encodings.CARRIER)):
        encodings.encoding_lookup(trips, keys).write.parquet(f"{folder}/{name}_encodings")
    data = training_frame(encoded, fit_index(spark, trips, folder)).withColumn("_train", models.split_flag())
    data = models.sized_for_training(data).persist()
    train, test = data.where("_train"), data.where("NOT _train")
    if not train.isEmpty() and not test.isEmpty():
        for name, more in (("without_encodings", []), ("with_encodings", encodings.ENCODINGS)):
            model = models.fit_regressor(train, models.regressors()["random_forest"], [*models.ETA_INPUTS, *more])
            report = models.regression_metrics(models.predict_hours(model, test))
            stamp = F.lit(_now()).cast("timestamp_ntz").alias("training_time")
            log = report.select(stamp, F.lit(ETA_LOG_PREFIX + name).alias("model_name"), "accuracy_pct", "mae", "r2", "sample_size")
            log.write.mode("append").parquet(f"{folder}/{ACCURACY_LOG}")
    data.unpersist()
    return encoded


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and carriers of all labelled trips, encoded by the transit times of earlier trips."""
    return encode_targets(spark, tables.uploads(spark, data_dir), run_folder(spark, "encodings"))


def _risk_frame(labels: DataFrame, index: DataFrame) -> DataFrame:
    return models.eta_frame(labels, index, "pol_code", "pod_code", "mode_of_transport", "carrier", "trip_atd")


def train_delay_risk(spark: SparkSession, labelled: DataFrame, folder: str):
    """Fit the delay-risk classifier on the training part; save it, log it, report held-out accuracy."""
    index = fit_index(spark, labelled, folder)
    labels = scorecards.delay_labels(labelled)
    data = models.sized_for_training(_risk_frame(labels, index).withColumn("_train", models.split_flag())).persist()
    train, test = data.where("_train"), data.where("NOT _train")
    model = models.fit_delay_risk(train)
    model.write().overwrite().save(f"{folder}/delay_risk")
    # The class is decided on the exact probability; only the scored output is rounded.
    scored = models.delay_probability(model, test, digits=None)
    report = scored.agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.avg(F.when((F.col("delay_probability") > 0.5).cast("int") == F.col("is_delayed"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.col("is_delayed").cast("double")).alias("positive_rate"),
    ).select(F.lit("delay_risk_forest").alias("model_name"), "sample_size", "accuracy", "positive_rate")
    path = f"{folder}/delay_risk_report"
    report.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    report.select(
        F.lit(_now()).cast("timestamp_ntz").alias("training_time"), "model_name", (F.col("accuracy") * 100).alias("accuracy_pct"),
        F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("r2"), "sample_size",
    ).write.mode("append").parquet(f"{folder}/{ACCURACY_LOG}")
    data.unpersist()
    return index, model, report


def delay_risk_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the delay-risk classifier and report held-out accuracy at 0.5."""
    _, _, report = train_delay_risk(spark, _labelled(spark, data_dir), run_folder(spark, "models"))
    return report


def delay_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of delay for every labelled trip from the trained classifier."""
    labelled = _labelled(spark, data_dir)
    index, model, _ = train_delay_risk(spark, labelled, run_folder(spark, "models"))
    labels = scorecards.delay_labels(labelled)
    scored = models.delay_probability(model, _risk_frame(labels, index))
    return scored.select(*uploads.CONTENT, "delay_probability")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged metrics per model and the winner by lowest mae."""
    return models.model_comparison(tables.training_runs(spark, data_dir))


def model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of the best-scored model per shipment key."""
    return models.model_choice(tables.predictions(spark, data_dir))


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a model only when labelled data grew since its last logged run."""
    current = _labelled(spark, data_dir).select(F.count(F.lit(1))).scalar()
    return models.retrain_decision(tables.training_runs(spark, data_dir), current)


def latest_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent row of the accuracy log."""
    return models.latest_training_log(tables.training_runs(spark, data_dir))


def shipment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of trips by duration and lane risk; trips labelled and written."""
    points = history_frame(spark, data_dir).select("source_file", "file_row", "actual_duration_hours", "external_risk_score")
    labelled, centres = models.clusters(points)
    folder = run_folder(spark, "clusters")
    labelled.select("source_file", "file_row", "cluster").write.mode("overwrite").parquet(f"{folder}/trip_clusters")
    centres.write.mode("overwrite").parquet(f"{folder}/centres")
    return spark.read.parquet(f"{folder}/centres")


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
MODEL_CHOICE_SQL = """
SELECT pol_code, pod_code, carrier_scac_code, departure_date,
       arg_min(prediction_id, (-model_accuracy_pct, prediction_timestamp, prediction_id)) AS prediction_id,
       arg_min(model_version, (-model_accuracy_pct, prediction_timestamp, prediction_id)) AS model_version,
       arg_min(predicted_hours, (-model_accuracy_pct, prediction_timestamp, prediction_id)) AS predicted_hours,
       count(*) AS candidates
FROM prediction_results GROUP BY ALL
"""

LATEST_TRAINING_LOG_SQL = """
SELECT training_time, model_name, accuracy_pct, mae, r2, sample_size FROM training_runs
ORDER BY training_time DESC, sample_size DESC, model_name LIMIT 1
"""

MODEL_COMPARISON_SQL = """
WITH latest AS (
  SELECT * FROM training_runs
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY training_time DESC, sample_size DESC, mae ASC NULLS LAST) = 1
), best AS (SELECT model_name FROM latest WHERE mae IS NOT NULL ORDER BY mae, model_name LIMIT 1)
SELECT model_name, training_time, mae, r2, accuracy_pct, sample_size,
       coalesce(model_name = (SELECT model_name FROM best), false) AS is_winner
FROM latest
"""

_INDEX_VALUES = """
WITH lab AS (
  SELECT DISTINCT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours
  FROM upload_rows WHERE actual_duration_hours > 0
), v AS (
  SELECT 'pol_code' AS feature, pol_code AS value FROM lab
  UNION SELECT 'pod_code', pod_code FROM lab
  UNION SELECT 'mode_of_transport', mode_of_transport FROM lab
  UNION SELECT 'carrier', carrier FROM lab
  UNION SELECT 'route', pol_code || '_' || pod_code || '_' || mode_of_transport FROM lab
), idx AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS idx
  FROM v WHERE value IS NOT NULL
)
"""

CATEGORY_INDEX_SQL = _INDEX_VALUES + "SELECT feature, value, idx FROM idx"

CATEGORY_ENCODING_SQL = _INDEX_VALUES + """
SELECT p.prediction_id,
  coalesce((SELECT idx FROM idx WHERE feature = 'pol_code' AND value = p.pol_code), 0) AS pol_idx,
  coalesce((SELECT idx FROM idx WHERE feature = 'pod_code' AND value = p.pod_code), 0) AS pod_idx,
  coalesce((SELECT idx FROM idx WHERE feature = 'mode_of_transport' AND value = p.mode_of_transport), 0) AS mode_idx,
  coalesce((SELECT idx FROM idx WHERE feature = 'carrier' AND value = p.carrier_scac_code), 0) AS carrier_idx,
  coalesce((SELECT idx FROM idx WHERE feature = 'route' AND value = p.pol_code || '_' || p.pod_code || '_' || p.mode_of_transport), 0) AS route_idx
FROM prediction_results p
"""

RETRAIN_DECISION_SQL = """
WITH cur AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours
                             FROM upload_rows WHERE actual_duration_hours > 0)
), last AS (
  SELECT * FROM training_runs
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY training_time DESC, sample_size DESC) = 1
)
SELECT model_name, sample_size AS last_sample_size, accuracy_pct AS last_accuracy_pct, cur.n AS current_rows,
       cur.n > sample_size AS retrain
FROM last, cur
"""

TARGET_ENCODINGS_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours FROM upload_rows
  WHERE actual_duration_hours > 0
), numbered AS (
  SELECT coalesce(trip_id, 'UPLOAD_' || (row_number() OVER (PARTITION BY trip_id IS NULL ORDER BY pol_code NULLS FIRST, pod_code NULLS FIRST,
           mode_of_transport NULLS FIRST, carrier NULLS FIRST, trip_atd NULLS FIRST, actual_duration_hours NULLS FIRST) - 1)) AS trip_id,
         pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours, ln(1 + actual_duration_hours) AS y,
         coalesce(trip_atd, DATE '9999-12-31') AS d FROM t
), s AS (
  SELECT *, coalesce(sum(y) OVER (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
                     / count(*) OVER (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS g,
         coalesce(sum(y) OVER r, 0) AS ry, count(*) OVER r AS rn, coalesce(sum(y) OVER c, 0) AS cy, count(*) OVER c AS cn
  FROM numbered
  WINDOW r AS (PARTITION BY pol_code, pod_code, mode_of_transport ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
         c AS (PARTITION BY carrier ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours,
       (ry + 10 * g) / (rn + 10) AS route_target_enc, (cy + 10 * g) / (cn + 10) AS carrier_target_enc FROM s
"""
