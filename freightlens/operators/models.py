"""Arrival-time and delay-risk models with Spark ML, plus the model accuracy log.

Text features are label-encoded with a fitted index (sorted order, unknown
values -> 0) and fed to tree ensembles as numbers, the way the application
scores them.  The 80/20 split hashes each row's content, so it is repeatable
for a seed and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.codes import clean_code
from freightlens.functions.timecols import hours_between
from freightlens.operators.lanes import LEVEL_SCORES, asof_snapshots
from freightlens.operators.ordering import distributed_position
from freightlens.operators.trips import LINE_KEY, distinct_lines
from freightlens.operators.uploads import CONTENT

TEXT_FEATURES = ["pol_code", "pod_code", "mode_of_transport", "carrier", "route"]
SEED = 42
TRAIN_PERCENT = 80
FALLBACK_HOURS = 120.0


def route_text(pol: Column, pod: Column, mode: Column) -> Column:
    """Route category text 'pol_pod_mode' (NULL when a part is NULL)."""
    return F.concat(pol, F.lit("_"), pod, F.lit("_"), mode)


def category_index(labelled: DataFrame) -> DataFrame:
    """(feature, value, idx): 0-based position of each distinct value in binary order within its feature.

    Values are numbered by one distributed position over (feature, value);
    each feature's first position (five rows) is subtracted, so no feature's
    values ever sit in a single task.
    """
    t = labelled.withColumn("route", route_text(F.col("pol_code"), F.col("pod_code"), F.col("mode_of_transport")))
    stacked = t.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in TEXT_FEATURES])).alias("kv")
    ).select("kv.feature", "kv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    ranked = distributed_position(distinct, [F.col("feature"), F.col("value")], "_pos")
    first = ranked.groupBy("feature").agg(F.min("_pos").alias("_first"))
    return (
        ranked.join(F.broadcast(first), "feature")
        .select("feature", "value", (F.col("_pos") - F.col("_first")).cast("int").alias("idx"))
    )


def encode(df: DataFrame, index: DataFrame, columns: dict[str, Column], suffix: str = "_idx") -> DataFrame:
    """Adds ``<feature><suffix>`` for each feature -> value column; unknown or NULL values get 0."""
    out = df
    for feature, value in columns.items():
        lookup = index.where(F.col("feature") == feature).select(F.col("value").alias(f"_v_{feature}"), F.col("idx").alias(f"{feature}{suffix}"))
        out = out.withColumn(f"_k_{feature}", value)
        out = out.join(lookup, out[f"_k_{feature}"] == lookup[f"_v_{feature}"], "left").drop(f"_v_{feature}", f"_k_{feature}")
        out = out.withColumn(f"{feature}{suffix}", F.coalesce(F.col(f"{feature}{suffix}"), F.lit(0)))
    return out


def text_feature_columns(pol: str, pod: str, mode: str, carrier: str) -> dict[str, Column]:
    """The five text features of the arrival-time model from the given column names."""
    return {
        "pol_code": F.col(pol),
        "pod_code": F.col(pod),
        "mode_of_transport": F.col(mode),
        "carrier": F.col(carrier),
        "route": route_text(F.col(pol), F.col(pod), F.col(mode)),
    }


ETA_INPUTS = [f"{f}_idx" for f in TEXT_FEATURES] + ["dep_month", "dep_week", "dep_quarter"]
RISK_INPUTS = ["pol_code_idx", "pod_code_idx", "mode_of_transport_idx", "carrier_idx", "dep_month"]


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Departure month, ISO week and quarter (0 when the date is missing)."""
    d = F.to_date(F.col(date_col))
    return (
        df.withColumn("dep_month", F.coalesce(F.month(d), F.lit(0)))
        .withColumn("dep_week", F.coalesce(F.weekofyear(d), F.lit(0)))
        .withColumn("dep_quarter", F.coalesce(F.quarter(d), F.lit(0)))
    )


def eta_frame(df: DataFrame, index: DataFrame, pol: str, pod: str, mode: str, carrier: str, date_col: str) -> DataFrame:
    """Encoded model inputs of shipments."""
    return with_calendar(encode(df, index, text_feature_columns(pol, pod, mode, carrier)), date_col)


# Inputs of the model on staged trips, without and with the lane risk known at departure.
_LANE_SCORES = ("total_lane_risk_score", "base_eta_days")
_ROUTE_INPUTS = ["pol_code_idx", "pod_code_idx", "mode_of_transport_idx", "carrier_idx", "dep_hour", "dep_weekday", "dep_month"]
RISK_FEATURE_SETS = {"route": _ROUTE_INPUTS, "route_and_risk": [*_ROUTE_INPUTS, *LEVEL_SCORES, *_LANE_SCORES]}


def completed_trips(staging: DataFrame, snapshots: DataFrame, seed: int = SEED, percent: int = TRAIN_PERCENT) -> DataFrame:
    """Staged trips that have arrived: hours under way, route features, lane risk at departure (0 if unknown), ``_train``."""
    done = staging.where("port_of_arrvl_act_dt > port_of_dep_act_dt")
    scores = asof_snapshots(done, snapshots, _LANE_SCORES).select(
        *LINE_KEY, *[F.coalesce(f"s.{c}", F.lit(0.0)).alias(c) for c in (*LEVEL_SCORES, *_LANE_SCORES)]
    )
    columns = ["port_of_dep", "port_of_arr", "mode_of_transport", "carrier_scac_code", "port_of_dep_act_dt", "port_of_arrvl_act_dt"]
    left, arrival = F.col("port_of_dep_act_dt"), F.col("port_of_arrvl_act_dt")
    trips = distinct_lines(done, columns).select(
        *LINE_KEY,
        clean_code(F.col("port_of_dep")).alias("pol_code"),
        clean_code(F.col("port_of_arr")).alias("pod_code"),
        clean_code(F.col("mode_of_transport")).alias("mode_of_transport"),
        clean_code(F.col("carrier_scac_code")).alias("carrier"),
        F.hour(left).alias("dep_hour"), F.dayofweek(left).alias("dep_weekday"), F.month(left).alias("dep_month"),
        hours_between(left, arrival).alias("actual_duration_hours"),
        (F.pmod(F.xxhash64(F.lit(seed), *LINE_KEY), F.lit(100)) < percent).alias("_train"),
    )
    return trips.join(scores, LINE_KEY)


def split_flag(seed: int = SEED, percent: int = TRAIN_PERCENT) -> Column:
    """True for the training part: a seeded hash of the row's content."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in CONTENT]), F.lit(100)) < percent


ROWS_PER_TRAINING_PARTITION = 100_000
MOST_ROWS_PER_TRAINING_PARTITION = 500_000
TRAINING_PARTITIONS_PER_CORE = 2


def sized_for_training(df: DataFrame) -> DataFrame:
    """Repartition a training frame to about one partition per 100k rows, at most two per core.

    Tree learners run one distributed pass per tree level, and in each pass
    every partition sends statistics of all nodes, whatever its number of rows.
    More partitions than the cores can use only add to that, so partitions of
    large sets grow instead, to 500k rows at most to fit in memory.
    """
    rows = df.count()
    useful = TRAINING_PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(-(-rows // ROWS_PER_TRAINING_PARTITION), useful), -(-rows // MOST_ROWS_PER_TRAINING_PARTITION))
    return df.repartition(parts)


def regressors(seed: int = SEED) -> dict:
    """The arrival-time regressors, keyed by their report names."""
    return {
        "boosted_trees": GBTRegressor(
            maxDepth=10, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", maxIter=200, seed=seed, maxBins=64
        ),
        # Remembering each trip's node spares the way down every tree in every pass; the forest stays the same.
        "random_forest": RandomForestRegressor(numTrees=40, maxDepth=10, seed=seed, maxBins=64, cacheNodeIds=True),
        "linear": LinearRegression(maxIter=50, regParam=0.01),
    }


def fit_regressor(train: DataFrame, estimator, inputs: list[str] = ETA_INPUTS):
    """Pipeline of feature assembly and a regressor on log(1 + hours)."""
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    estimator = estimator.setFeaturesCol("features").setLabelCol("label")
    data = train.withColumn("label", F.log1p(F.col("actual_duration_hours")))
    return Pipeline(stages=[assembler, estimator]).fit(data)


def predict_hours(model, df: DataFrame, out: str = "model_hours") -> DataFrame:
    """Transit hours from a fitted pipeline (exp of the log prediction minus one)."""
    scored = model.transform(df)
    return scored.withColumn(out, F.expm1(F.col("prediction"))).drop("features", "prediction")


def regression_metrics(scored: DataFrame, actual: str = "actual_duration_hours", predicted: str = "model_hours") -> DataFrame:
    """Held-out size, MAE, R^2 and WAPE accuracy of scored rows in one pass."""
    a, p = F.col(actual), F.col(predicted)
    stats = scored.agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.sum(F.pow(a - p, 2)).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
        F.sum(F.abs(a - p)).alias("_ae"),
        F.sum(F.abs(a)).alias("_aa"),
    )
    return stats.select(
        "sample_size",
        "mae",
        F.when(F.col("_sst") == 0, F.lit(None)).otherwise(F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        F.round(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("_ae"), F.col("_aa"))), 2).alias("accuracy_pct"),
    )


def fit_delay_risk(train: DataFrame, seed: int = SEED):
    """Random-forest delay-risk classifier (100 trees, depth 5) on the five risk inputs."""
    assembler = VectorAssembler(inputCols=RISK_INPUTS, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(numTrees=100, maxDepth=5, seed=seed, labelCol="is_delayed", featuresCol="features", maxBins=64)
    return Pipeline(stages=[assembler, forest]).fit(train)


def delay_probability(model, df: DataFrame, digits: int | None = 2) -> DataFrame:
    """Probability of delay (class 1), rounded to ``digits`` (None keeps it exact); 0.5 when there is no model."""
    if model is None:
        return df.withColumn("delay_probability", F.lit(0.5))
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability")).getItem(1)
    prob = prob if digits is None else F.round(prob, digits)
    return scored.withColumn("delay_probability", prob).drop("features", "rawPrediction", "probability", "prediction")


def latest_runs(runs: DataFrame) -> DataFrame:
    """Latest log row per model: newest time, then larger sample, then smaller mae (NULL last)."""
    w = Window.partitionBy("model_name").orderBy(
        F.col("training_time").desc(), F.col("sample_size").desc(), F.col("mae").asc_nulls_last()
    )
    return runs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def model_comparison(runs: DataFrame) -> DataFrame:
    """Each model's latest metrics and the single winner by lowest mae."""
    latest = latest_runs(runs)
    best = latest.where(F.col("mae").isNotNull()).select(F.min(F.struct("mae", "model_name")).getField("model_name")).scalar()
    return latest.select(
        "model_name", "training_time", "mae", "r2", "accuracy_pct", "sample_size",
        F.coalesce(F.col("model_name") == best, F.lit(False)).alias("is_winner"),
    )


def model_choice(predictions: DataFrame) -> DataFrame:
    """Per shipment key, the prediction of the best-scored model (ties: earliest, then smallest id)."""
    key = ["pol_code", "pod_code", "carrier_scac_code", "departure_date"]
    pick = F.min(
        F.struct(
            (-F.col("model_accuracy_pct")).alias("neg_acc"),
            F.col("prediction_timestamp"),
            F.col("prediction_id"),
            F.col("model_version"),
            F.col("predicted_hours"),
        )
    )
    return (
        predictions.groupBy(*key)
        .agg(pick.alias("c"), F.count(F.lit(1)).alias("candidates"))
        .select(*key, "c.prediction_id", "c.model_version", "c.predicted_hours", "candidates")
    )


def retrain_decision(runs: DataFrame, current_rows: Column) -> DataFrame:
    """Per model, its last logged run and whether labelled data grew since."""
    w = Window.partitionBy("model_name").orderBy(F.col("training_time").desc(), F.col("sample_size").desc())
    last = runs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return last.select(
        "model_name",
        F.col("sample_size").alias("last_sample_size"),
        F.col("accuracy_pct").alias("last_accuracy_pct"),
        current_rows.cast("long").alias("current_rows"),
        (current_rows > F.col("sample_size")).alias("retrain"),
    )


def latest_training_log(runs: DataFrame) -> DataFrame:
    """The most recent accuracy-log row (ties: larger sample, then smaller name)."""
    return runs.orderBy(F.col("training_time").desc(), F.col("sample_size").desc(), F.col("model_name").asc()).limit(1)


def clusters(points: DataFrame, k: int = 3, seed: int = SEED):
    """k-means on (duration, risk); returns (labelled points, cluster centres)."""
    assembler = VectorAssembler(inputCols=["actual_duration_hours", "external_risk_score"], outputCol="features")
    data = assembler.transform(points.withColumn("actual_duration_hours", F.col("actual_duration_hours").cast("double")))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features", predictionCol="cluster").fit(data)
    labelled = model.transform(data).drop("features")
    centres = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("actual_duration_hours").alias("centre_duration"),
        F.avg("external_risk_score").alias("centre_risk"),
    )
    return labelled, centres.select(F.col("cluster").cast("int"), "members", "centre_duration", "centre_risk")
