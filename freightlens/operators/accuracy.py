"""Predicted versus actual arrival: arrival merge, accuracy, KPI and error reports.

Arrival reports are reduced to one report per prediction with ``max_by`` (a
partial aggregate, so repeated or corrected reports are combined map-side)
before they meet the prediction table in a single shuffle join on the
prediction id.  All report aggregates are one pass each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.timecols import MICROS_PER_HOUR, exact_hours, hours_between, micros_between, midnight
from freightlens.operators.trips import DEPARTURE_COLUMNS, distinct_lines, with_departure

COMPLETED = "COMPLETED"
PREDICTED = "PREDICTED"
DEVIATION_HOURS = 5
RELIABILITY_BAND_HOURS = 24


def latest_reports(arrivals: DataFrame) -> DataFrame:
    """One actual arrival per prediction: latest report, then latest arrival."""
    return (
        arrivals.where(F.col("actual_arrival").isNotNull())
        .groupBy("prediction_id")
        .agg(F.max_by("actual_arrival", F.struct("reported_at", "actual_arrival")).alias("actual_arrival"))
    )


def with_actuals(predictions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Predictions with unrounded actual transit, variance and accuracy.

    Adds ``completed``, ``ata_hours_x`` (hours from departure midnight to the
    actual arrival), ``variance_x`` and ``accuracy_x`` (NULL when the
    prediction is 0 hours), plus ``a`` and ``p`` (actual and predicted hours)
    for statistics.  The rounded report columns are computed from exact
    decimals (``*_dec``), so a value exactly halfway rounds away from zero.
    """
    return measured(predictions.join(latest_reports(arrivals), "prediction_id", "left"))


def measured(joined: DataFrame) -> DataFrame:
    """The columns that :func:`with_actuals` adds, for predictions that carry their ``actual_arrival``."""
    a = hours_between(midnight(F.col("departure_date")), F.col("actual_arrival"))
    p = F.col("predicted_hours").cast("double")
    # greatest() skips NULLs, so rows whose deviation is unknown are kept NULL explicitly.
    deviation = F.try_divide(a - p, p) * 100
    accuracy = F.when(deviation.isNotNull(), F.greatest(F.lit(0.0), F.lit(100.0) - F.abs(deviation)))
    exact = exact_hours(midnight(F.col("departure_date")), F.col("actual_arrival"))
    exact_variance = exact - F.col("predicted_hours")
    exact_deviation = F.try_divide(exact_variance, F.col("predicted_hours")) * F.lit(100)
    exact_accuracy = F.when(
        exact_deviation.isNotNull(), F.greatest(F.lit(0).cast("decimal(38,12)"), F.lit(100) - F.abs(exact_deviation))
    )
    return (
        joined.withColumn("completed", F.col("actual_arrival").isNotNull())
        .withColumn("ata_hours_dec", exact)
        .withColumn("variance_dec", exact_variance)
        .withColumn("accuracy_dec", exact_accuracy)
        .withColumn("a", a)
        .withColumn("p", p)
        .withColumn("ata_hours_x", F.col("a"))
        .withColumn("variance_x", F.col("a") - F.col("p"))
        .withColumn("accuracy_x", accuracy)
    )


def _r2(x: Column, t: str) -> Column:
    """Round half up to 2 decimals into a fixed decimal type; NULL (not an error) if it does not fit."""
    return F.round(x, 2).try_cast(t)


def arrival_columns(df: DataFrame) -> list[Column]:
    """Rounded arrival columns of a prediction (NULL and PREDICTED without a report)."""
    done = F.col("completed")
    return [
        F.when(done, F.lit(COMPLETED)).otherwise(F.lit(PREDICTED)).alias("status"),
        F.col("actual_arrival").alias("ata_datetime"),
        F.to_date("actual_arrival").alias("ata_date"),
        _r2(F.col("ata_hours_dec"), "decimal(10,2)").alias("ata_hours"),
        _r2(F.col("ata_hours_dec") / 24, "decimal(10,2)").alias("ata_days"),
        _r2(F.col("variance_dec"), "decimal(10,2)").alias("variance_hours"),
        _r2(F.col("variance_dec") / 24, "decimal(10,2)").alias("variance_days"),
        _r2(F.col("accuracy_dec"), "decimal(5,2)").alias("accuracy_pct"),
    ]


MERGED_COLUMNS = ["status", "ata_datetime", "ata_date", "ata_hours", "ata_days", "variance_hours", "variance_days", "accuracy_pct"]


def apply_arrivals(predictions: DataFrame, arrivals: DataFrame, now: Column | None = None) -> DataFrame:
    """Merge actual arrivals into the prediction table by prediction id.

    Rows whose arrival columns change get ``updated_at = now``; applying the
    same reports to an already merged table changes nothing.
    """
    now = now if now is not None else F.localtimestamp()
    present = [c for c in MERGED_COLUMNS if c in predictions.columns]
    base = predictions.withColumnsRenamed({c: f"_old_{c}" for c in present})
    enriched = with_actuals(base, arrivals)
    merged = enriched.select("*", *arrival_columns(enriched))
    if "ata_datetime" in present:
        changed = ~(F.col("_old_ata_datetime").eqNullSafe(F.col("ata_datetime")) & F.col("_old_status").eqNullSafe(F.col("status")))
    elif "status" in present:
        changed = ~F.col("_old_status").eqNullSafe(F.col("status"))
    else:
        changed = F.col("completed")
    merged = merged.withColumn("updated_at", F.when(changed, now).otherwise(F.col("updated_at")))
    keep = [c for c in predictions.columns if c not in MERGED_COLUMNS] + MERGED_COLUMNS
    return merged.select(*keep)


def overall_accuracy(actuals: DataFrame) -> DataFrame:
    """One row: predictions, completed shipments, mean accuracy and absolute error, extreme variances."""
    done = F.col("completed")
    return actuals.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_if(done).alias("completed_shipments"),
        F.avg(F.when(done, F.col("accuracy_x"))).alias("avg_accuracy_pct"),
        F.avg(F.when(done, F.abs(F.col("variance_x")))).alias("avg_error_hours"),
        F.min(F.when(done, F.col("variance_x"))).alias("best_variance_hours"),
        F.max(F.when(done, F.col("variance_x"))).alias("worst_variance_hours"),
    )


def route_accuracy(actuals: DataFrame) -> DataFrame:
    """Accuracy per route text of completed shipments (grouped before any ordering)."""
    return (
        actuals.where("completed")
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg("p").alias("avg_predicted_hours"),
            F.avg("a").alias("avg_actual_hours"),
            F.avg("variance_x").alias("avg_variance_hours"),
            F.avg("accuracy_x").alias("avg_accuracy_pct"),
        )
    )


def rating(avg_accuracy: Column) -> Column:
    """Rating band of a mean accuracy: 90 / 85 / 80 thresholds, NULL rates lowest."""
    return (
        F.when(avg_accuracy >= 90, F.lit("EXCELLENT"))
        .when(avg_accuracy >= 85, F.lit("GOOD"))
        .when(avg_accuracy >= 80, F.lit("ACCEPTABLE"))
        .otherwise(F.lit("NEEDS IMPROVEMENT"))
    )


def batch_rating(actuals: DataFrame, batch_col: str = "model_version") -> DataFrame:
    """Accuracy statistics and rating per batch (model version) of completed predictions."""
    return (
        actuals.where("completed")
        .groupBy(batch_col)
        .agg(
            F.count(F.lit(1)).alias("completed"),
            F.avg("accuracy_x").alias("avg_accuracy_pct"),
            F.avg(F.abs(F.col("variance_x"))).alias("avg_error_hours"),
            F.min("variance_x").alias("best_variance_hours"),
            F.max("variance_x").alias("worst_variance_hours"),
        )
        .withColumn("rating", rating(F.col("avg_accuracy_pct")))
    )


def kpi_summary(actuals: DataFrame) -> DataFrame:
    """Dashboard KPI set over completed predictions (half-even rounding)."""
    d = F.col("a") - F.col("p")
    c = actuals.where("completed").select(d.alias("d"))
    n = F.count(F.lit(1))
    late = F.count_if(F.col("d") > 1)
    stats = c.agg(
        n.alias("n"),
        F.count_if(F.abs(F.col("d")) <= DEVIATION_HOURS).alias("on_time"),
        late.alias("late"),
        F.count_if(F.col("d") < -1).alias("early"),
        F.count_if(F.col("d") > 72).alias("critical"),
        F.avg(F.when(F.col("d") > 1, F.col("d"))).alias("late_mean"),
        F.max("d").alias("max_d"),
        F.avg(F.abs(F.col("d"))).alias("mean_abs"),
    )

    def share(x: str) -> Column:
        return F.try_divide(F.col(x) * F.lit(100.0), F.col("n").cast("double"))

    on_time_rate = F.bround(share("on_time"), 1)
    delayed = share("late")
    return stats.select(
        F.col("n").alias("total_shipments"),
        on_time_rate.alias("on_time_rate"),
        F.col("late").alias("late_shipments_count"),
        F.bround(delayed, 1).alias("delayed_rate"),
        F.when(F.col("n") == 0, F.lit(None)).otherwise(F.bround(F.coalesce(F.col("late_mean"), F.lit(0.0)) / 24, 2)).alias("avg_delay_days"),
        F.bround(F.col("max_d") / 24, 1).alias("max_delay_days"),
        F.bround(F.col("mean_abs") / 24, 2).alias("avg_eta_variance_days"),
        F.bround(share("early"), 1).alias("early_arrival_rate"),
        F.bround(F.lit(100.0) - delayed, 1).alias("on_time_arrival_rate"),
        F.col("critical").alias("critical_delays_count"),
        F.bround(on_time_rate / 10, 1).alias("reliability_score"),
    )


def wape(actuals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """100 * (1 - sum|a - p| / sum|a|) and deviations over 5 h, overall or per group."""
    c = actuals.where("completed")
    aggs = [
        F.count(F.lit(1)).alias("shipments"),
        F.round(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.sum(F.abs(F.col("a") - F.col("p"))), F.sum(F.abs("a")))), 2).alias(
            "wape_accuracy_pct"
        ),
        F.count_if(F.abs(F.col("a") - F.col("p")) > DEVIATION_HOURS).alias("deviations"),
    ]
    return c.groupBy(*by).agg(*aggs) if by else c.agg(*aggs)


def error_metrics(actuals: DataFrame) -> DataFrame:
    """MAE and R^2 in one pass (R^2 denominator from a numerically stable variance)."""
    c = actuals.where("completed")
    stats = c.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("a") - F.col("p"))).alias("mae"),
        F.sum(F.pow(F.col("a") - F.col("p"), 2)).alias("sse"),
        (F.var_pop("a") * F.count(F.lit(1))).alias("sst"),
    )
    return stats.select(
        "n",
        "mae",
        F.when(F.col("sst") == 0, F.lit(None)).otherwise(F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
    )


def residual_histogram(actuals: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of ``a - p`` in equal-width bins between min and max (last bin closed)."""
    r = actuals.where("completed").select((F.col("a") - F.col("p")).alias("r")).where("r IS NOT NULL")
    # One subquery gives both bounds, for the bins and for their edges.
    bounds = r.agg(F.struct(F.min("r").alias("lo"), F.max("r").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    binned = (
        r.withColumn(
            "bin",
            F.when(width == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("r") - lo) / width), F.lit(bins - 1))).cast("int"),
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = actuals.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi")).where("lo IS NOT NULL")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (
        grid.join(binned, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * w).alias("lower_edge"),
            (F.col("lo") + (F.col("bin") + 1) * w).alias("upper_edge"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def on_track_flags(actuals: DataFrame) -> DataFrame:
    """Signed gap (predicted - actual hours) and an on-track / deviation flag at five hours."""
    diff = F.col("p") - F.col("a")
    return actuals.where("completed").select(
        "prediction_id",
        diff.alias("diff_hours"),
        F.when(F.abs(diff) > DEVIATION_HOURS, F.lit("DEVIATION")).otherwise(F.lit("ON TRACK")).alias("flag"),
    )


def reliability_confusion(actuals_with_scenario: DataFrame) -> DataFrame:
    """Actual versus predicted reliability class with a 24-hour band.

    Actual class: the shipment arrived within 24 h of its prediction.
    Predicted class: the scenario delay (congestion, weather, transshipment)
    expected for it stays under 24 h.  Always four cells.
    """
    c = actuals_with_scenario.where("completed").select(
        F.when(F.abs(F.col("a") - F.col("p")) < RELIABILITY_BAND_HOURS, F.lit("Reliable")).otherwise(F.lit("Unreliable")).alias("actual_class"),
        F.when(F.col("total_delay") < RELIABILITY_BAND_HOURS, F.lit("Reliable")).otherwise(F.lit("Unreliable")).alias("predicted_class"),
    )
    counts = c.groupBy("actual_class", "predicted_class").agg(F.count(F.lit(1)).alias("shipments"))
    classes = ["Reliable", "Unreliable"]
    spark = actuals_with_scenario.sparkSession
    grid = spark.createDataFrame([(x, y) for x in classes for y in classes], "actual_class string, predicted_class string")
    return (
        F.broadcast(grid)
        .join(counts, ["actual_class", "predicted_class"], "left")
        .select("actual_class", "predicted_class", F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"))
    )


def estimate_vs_prediction(predictions: DataFrame, staging: DataFrame) -> DataFrame:
    """Per mode, the mean errors of predicted arrivals and of the carriers' estimates, in hours.

    Predictions meet the staged shipments of the same ports, carrier and
    departure day; only those with all three arrival times count.
    """
    arrival, estimate = F.col("port_of_arrvl_act_dt"), F.col("port_of_arrvl_est_dt")
    arrived = staging.where(arrival.isNotNull() & estimate.isNotNull())
    columns = ["port_of_dep", "port_of_arr", "carrier_scac_code", *DEPARTURE_COLUMNS, "port_of_arrvl_act_dt", "port_of_arrvl_est_dt"]
    ships = with_departure(distinct_lines(arrived, columns)).select(
        F.col("port_of_dep").alias("pol_code"), F.col("port_of_arr").alias("pod_code"), "carrier_scac_code",
        F.to_date("departure").alias("departure_date"), arrival, estimate,
    )
    pairs = predictions.where("predicted_arrival IS NOT NULL").join(ships, ["pol_code", "pod_code", "carrier_scac_code", "departure_date"])
    errors = pairs.select(
        "mode_of_transport",
        F.abs(micros_between(arrival, F.col("predicted_arrival"))).alias("model"),
        F.abs(micros_between(arrival, estimate)).alias("carrier"),
    )
    return errors.groupBy("mode_of_transport").agg(
        F.count("*").alias("pairs"),
        (F.avg("model") / MICROS_PER_HOUR).alias("model_mae_hours"),
        (F.avg("carrier") / MICROS_PER_HOUR).alias("carrier_mae_hours"),
        (F.count_if(F.col("model") < F.col("carrier")) * 100.0 / F.count("*")).cast("double").alias("model_nearer_pct"),
    )
