"""Learned models over the flight schedule: departure delay and cancellation.

Both use only what is known before a flight leaves - its schedule, route,
aircraft and the airports' places - and are trained on flights before a
cut-off date and applied to flights after it (a split by date, never by
random rows). Training is Spark ML's distributed gradient-boosted trees:
each round aggregates feature histograms per partition, so the data is
never gathered in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import exact_seconds_between
from flightmart.operators.dimensions import airport_points
from flightmart.sources.warehouse import read_table, write_table

SPLIT_DATE = dt.date(2026, 3, 1)     # first day that is predicted rather than learned
EXTRACT_DATE = dt.date(2026, 5, 20)  # last day whose flights have a known outcome
CATEGORICAL = ("departure_airport", "arrival_airport", "aircraft_code")
NUMERIC = ("dep_hour", "dep_minute_of_day", "dep_weekday", "block_minutes", "dep_long", "dep_lat",
           "arr_long", "arr_lat")
SEED = 7


def schedule_features(flights: DataFrame, airports: DataFrame, aircraft: DataFrame | None = None) -> DataFrame:
    """Per flight, features known at scheduling time, with ``flight_id`` and the outcome columns.

    With ``aircraft``, the model's range is added as ``aircraft_range``.
    """
    pts = airport_points(airports)
    dep = pts.select(F.col("airport_code").alias("_d"), F.col("long").alias("dep_long"), F.col("lat").alias("dep_lat"))
    arr = pts.select(F.col("airport_code").alias("_a"), F.col("long").alias("arr_long"), F.col("lat").alias("arr_lat"))
    sd = F.col("scheduled_departure")
    f = flights.select(
        "flight_id", "scheduled_departure", "actual_departure", "status",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL],
        F.hour(sd).cast("double").alias("dep_hour"),
        (F.hour(sd) * 60 + F.minute(sd)).cast("double").alias("dep_minute_of_day"),
        F.dayofweek(sd).cast("double").alias("dep_weekday"),
        (exact_seconds_between("scheduled_departure", "scheduled_arrival") / 60.0).alias("block_minutes"),
    )
    f = f.join(dep, f.departure_airport == dep._d, "left").join(arr, f.arrival_airport == arr._a, "left")
    numeric = list(NUMERIC)
    if aircraft is not None:
        ranges = aircraft.select(F.col("aircraft_code").alias("_m"),
                                                   F.col("range").cast("double").alias("aircraft_range"))
        f = f.join(ranges, f.aircraft_code == ranges._m, "left").drop("_m")
        numeric.append("aircraft_range")
    return f.drop("_d", "_a").fillna(0.0, subset=numeric)


def _bins(train: DataFrame) -> int:
    """Bins for the trees: one for each value of the largest category and one for values not seen in training."""
    kinds = train.agg(*[F.count_distinct(F.col(c)).alias(c) for c in CATEGORICAL]).first()
    return max(256, *(n + 1 for n in kinds))


def _pipeline(estimator, extra: tuple[str, ...] = ()) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + list(NUMERIC) + list(extra),
                                outputCol="features")
    return Pipeline(stages=[indexer, assembler, estimator])


def store_with_report(predictions: DataFrame, target: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write predictions to ``<target>/predictions`` and the report on them to ``<target>/report``; return the stored predictions."""
    write_table(predictions, f"{target}/predictions")
    stored = read_table(predictions.sparkSession, f"{target}/predictions")
    write_table(report(stored), f"{target}/report")
    return stored


def _delay_labelled(flights: DataFrame, airports: DataFrame) -> DataFrame:
    f = schedule_features(flights, airports).where(F.col("actual_departure").isNotNull())
    return f.withColumn("label", exact_seconds_between("scheduled_departure", "actual_departure") / 60.0)


def departure_delay_model(flights: DataFrame, airports: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Predicted departure delay (minutes) of every flight on or after ``split`` that has left.

    Gradient-boosted trees with absolute loss, which estimates the median
    delay for the flight's route, aircraft and time of day.
    """
    data = _delay_labelled(flights, airports)
    train = data.where(F.to_date("scheduled_departure") < F.lit(split))
    test = data.where(F.to_date("scheduled_departure") >= F.lit(split))
    gbt = GBTRegressor(lossType="absolute", maxIter=30, maxDepth=5, maxBins=_bins(train), stepSize=0.3, seed=SEED)
    model = _pipeline(gbt).fit(train)
    return model.transform(test).select("flight_id", F.col("prediction").alias("predicted_delay_minutes"))


def delay_model_report(flights: DataFrame, airports: DataFrame, predictions: DataFrame,
                       split: dt.date = SPLIT_DATE) -> DataFrame:
    """Mean absolute error of the predictions and of the training median, over predicted flights."""
    data = _delay_labelled(flights, airports)
    median = data.where(F.to_date("scheduled_departure") < F.lit(split)).agg(
        F.percentile_approx("label", 0.5, 100_000)).first()[0]
    scored = predictions.join(data.select("flight_id", "label"), "flight_id").withColumn("median", F.lit(median))
    return scored.agg(
        F.count(F.lit(1)).alias("num_predicted"),
        F.avg(F.abs(F.col("predicted_delay_minutes") - F.col("label"))).alias("mae_model"),
        F.avg(F.abs(F.col("median") - F.col("label"))).alias("mae_median_baseline"),
    )


def _cancel_labelled(flights: DataFrame, airports: DataFrame, aircraft: DataFrame | None = None) -> DataFrame:
    f = schedule_features(flights.where(F.col("status").isin("Cancelled", "Arrived", "Departed")), airports,
                          aircraft)
    return f.withColumn("label", (F.col("status") == "Cancelled").cast("double"))


def cancellation_model(flights: DataFrame, airports: DataFrame, aircraft: DataFrame | None = None,
                       split: dt.date = SPLIT_DATE, end: dt.date = EXTRACT_DATE) -> DataFrame:
    """Probability of cancellation of each flight with a known outcome from ``split`` to ``end``.

    Gradient-boosted trees over the schedule features and, when ``aircraft``
    is given, the aircraft model's range.
    """
    data = _cancel_labelled(flights, airports, aircraft)
    day = F.to_date("scheduled_departure")
    train = data.where(day < F.lit(split))
    test = data.where((day >= F.lit(split)) & (day <= F.lit(end)))
    gbt = GBTClassifier(maxIter=30, maxDepth=4, maxBins=_bins(train), stepSize=0.2, seed=SEED)
    model = _pipeline(gbt, ("aircraft_range",) if aircraft is not None else ()).fit(train)
    return model.transform(test).select(
        "flight_id", vector_to_array("probability")[1].alias("p_cancel"))


def cancellation_model_report(flights: DataFrame, airports: DataFrame, scores: DataFrame) -> DataFrame:
    """Area under the ROC curve of the scores on the scored flights."""
    scored = scores.join(_cancel_labelled(flights, airports).select("flight_id", "label"), "flight_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    n = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("c")).first()
    return scored.sparkSession.createDataFrame(
        [(int(n["n"]), int(n["c"] or 0), float(auc))], "num_scored bigint, num_cancelled bigint, auc double")
