"""Does regular retraining pay off? Old and retrained arrival-time models, measured on the same later trips."""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.codes import clean_code
from freightlens.operators import models, scorecards, uploads
from freightlens.plans.models import ACCURACY_LOG, ETA_LOG_PREFIX, fit_index, publish_eta, training_frame
from freightlens.session import run_folder
from freightlens.sources import tables

KIND = "random_forest"
FROZEN, RETRAINED = "frozen", "retrained"
REPORT = "quarter date, model string, training_trips long, scored_trips long, mae double, accuracy_pct double"


class Trained(NamedTuple):
    """A model saved in ``version`` and the number of trips it learned from."""

    model: PipelineModel
    index: DataFrame
    version: str
    trips: int


def train_before(spark: SparkSession, trips: DataFrame, day: _dt.date, folder: str) -> Trained:
    """Fit and save the arrival-time model and its category index on the trips that left before ``day``."""
    past, version = trips.where(F.col("trip_atd") < F.lit(day)), f"{folder}/versions/before-{day}"
    index = fit_index(spark, past, version)
    data = models.sized_for_training(training_frame(past, index)).persist()
    model = models.fit_regressor(data, models.regressors()[KIND])
    model.write().overwrite().save(f"{version}/eta/{KIND}")
    learned = Trained(model, index, version, data.count())
    data.unpersist()
    return learned


def _measured(scored: DataFrame) -> DataFrame:
    """Errors of the predicted hours per quarter and model."""
    actual, error = F.col("actual_duration_hours"), F.col("actual_duration_hours") - F.col("model_hours")
    return scored.groupBy("quarter", "model", "training_trips").agg(
        F.count("*").alias("scored_trips"),
        F.avg(F.abs(error)).alias("mae"),
        (100 * (1 - F.sum(F.abs(error)) / F.sum(actual))).alias("accuracy_pct"),
        (1 - F.try_divide(F.sum(error * error), F.var_pop(actual) * F.count("*"))).alias("r2"),
    )


def backtest(spark: SparkSession, labelled: DataFrame, folder: str, since: _dt.date) -> DataFrame:
    """Errors per quarter from ``since`` on of a model frozen then and of one retrained before each quarter.

    Both predict all trips of the quarter.  Each adds a line to the accuracy
    log; the last retrained model becomes the current one unless the frozen one
    had the smaller error in the last quarter.  There are no rows without trips
    before ``since``.
    """
    codes = {c: clean_code(F.col(c)) for c in ("pol_code", "pod_code", "mode_of_transport", "carrier")}
    labelled.where(F.col("trip_atd").isNotNull()).withColumns(codes).write.parquet(f"{folder}/trips")
    trips = spark.read.parquet(f"{folder}/trips").withColumn("quarter", F.trunc("trip_atd", "quarter"))
    later = trips.where(F.col("trip_atd") >= F.lit(since))
    quarters = [r.quarter for r in later.select("quarter").distinct().orderBy("quarter").collect()]  # as many as the calendar has
    if not quarters or trips.where(F.col("trip_atd") < F.lit(since)).isEmpty():
        return spark.createDataFrame([], REPORT)
    trained = {day: train_before(spark, trips, day, folder) for day in sorted({since, *quarters})}
    for name, day, scored in [(FROZEN, since, later), *((RETRAINED, q, later.where(F.col("quarter") == F.lit(q))) for q in quarters)]:
        hours = models.predict_hours(trained[day].model, training_frame(scored, trained[day].index))
        labels = F.lit(name).alias("model"), F.lit(trained[day].trips).cast("long").alias("training_trips")
        hours.select("quarter", *labels, "actual_duration_hours", "model_hours").write.mode("append").parquet(f"{folder}/scored")
    _measured(spark.read.parquet(f"{folder}/scored")).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    now = F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    name = F.concat(F.lit(ETA_LOG_PREFIX), "model").alias("model_name")
    log = report.select(now.alias("training_time"), name, "accuracy_pct", "mae", "r2", F.col("scored_trips").alias("sample_size"))
    log.write.mode("append").parquet(f"{folder}/{ACCURACY_LOG}")
    last = dict(report.where(F.col("quarter") == F.lit(quarters[-1])).select("model", "mae").collect())
    if last[RETRAINED] <= last[FROZEN]:
        chosen = [(KIND, trained[quarters[-1]].version)]
        publish_eta(spark.createDataFrame(chosen, "model_name string, version string").withColumn("chosen_at", now), folder)
    return report.drop("r2")


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the frozen and the retrained arrival-time model on the trips of every quarter from 2025 on."""
    labelled = uploads.labelled_trips(tables.uploads(spark, data_dir))
    return backtest(spark, labelled, run_folder(spark, "backtest"), _dt.date.fromisoformat(scorecards.SPLIT_DATE))
