"""Forecast of each pool's fees in the coming hour, learned from stored history.

Fees are log10(1 + the growth of the fee counter over an hour). The model is a linear one
over a pool's fees of earlier hours; Spark fits it in one pass over all pools and hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import hour_floor, timestamp_literal
from poolscope.operators.readings import last_readings

HOUR = dt.timedelta(hours=1)
TEST_HOURS = 48
FEATURES = ["previous", "second", "third", "mean_6", "mean_24", "max_24", "day_before"]


def hourly_fees(history: DataFrame, last: dt.datetime) -> DataFrame:
    """Per pool and whole hour up to ``last``: its fees in the hour that begins then, and the features known by then.

    A pool begins one hour after its fee counter is first known. Hours without rows have no fees.
    """
    floor, hour = hour_floor("created_at"), F.expr("INTERVAL 1 HOUR")
    mark = F.when(F.col("created_at") == floor, floor).otherwise(floor + hour)
    readings = last_readings(history, "hour", mark).where("cumulative_fee_volume IS NOT NULL").select(
        "pair_id", "hour", F.col("cumulative_fee_volume").alias("counter"))
    pool = Window.partitionBy("pair_id").orderBy("hour")
    grown = F.log10(1 + F.greatest(F.lead("counter").over(pool) - F.col("counter"), F.lit(0.0)))
    following = F.lead("hour").over(pool)
    # a counter holds until the hour before its next reading, where all the growth falls
    held = readings.select("pair_id", "hour", following.alias("next"), grown.alias("grown"))
    end = F.greatest("hour", F.coalesce(F.col("next") - hour, timestamp_literal(last)))
    hours = held.select("pair_id", "next", "grown", F.explode(F.sequence("hour", end, hour)).alias("hour"))
    fees = hours.where(F.col("hour") <= timestamp_literal(last)).select(
        "pair_id", "hour", F.when(F.col("hour") + hour == F.col("next"), F.col("grown")).otherwise(0.0).alias("actual"))

    def earlier(n: int):
        return F.coalesce(F.lag("actual", n).over(pool), F.lit(0.0))

    day = pool.rowsBetween(-24, -1)
    return fees.select(
        "pair_id", "hour", "actual", F.lag("actual").over(pool).alias("previous"), earlier(2).alias("second"), earlier(3).alias("third"),
        F.avg("actual").over(pool.rowsBetween(-6, -1)).alias("mean_6"), F.avg("actual").over(day).alias("mean_24"),
        F.max("actual").over(day).alias("max_24"), earlier(24).alias("day_before")).where("previous IS NOT NULL")


def _with_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit_forecast(rows: DataFrame) -> LinearRegressionModel | None:
    """The model of ``actual``; None where there is nothing to learn from."""
    if rows.isEmpty():
        return None
    # the penalty only keeps columns that depend on each other solvable
    return LinearRegression(labelCol="actual", regParam=1e-6, solver="normal").fit(_with_features(rows))


def forecast(rows: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``forecast``, never below 0; without a model, the fees of the hour before."""
    if model is None:
        return rows.withColumn("forecast", F.col("previous"))
    values = zip(FEATURES, model.coefficients.toArray().tolist())
    return rows.withColumn("forecast", F.greatest(F.lit(0.0), sum((F.col(c) * w for c, w in values), F.lit(float(model.intercept)))))


def _newest(history: DataFrame) -> dt.datetime:
    return history.agg(F.max("created_at").alias("t")).first()["t"] or dt.datetime(1970, 1, 1)


def backtest_forecast(history: DataFrame, test_hours: int = TEST_HOURS) -> DataFrame:
    """Forecast, actual and previous fees of every pool for the last whole hours of ``history``.

    The model learns from the hours that end by the first of them.
    """
    last = _newest(history).replace(minute=0, second=0, microsecond=0) - HOUR
    first = timestamp_literal(last - (test_hours - 1) * HOUR)
    rows = hourly_fees(history, last).checkpoint(eager=True)
    model = fit_forecast(rows.where(F.col("hour") < first))
    return forecast(rows.where(F.col("hour") >= first), model).select("hour", "pair_id", "forecast", "actual", "previous")


def forecast_errors(tested: DataFrame) -> DataFrame:
    """Mean squared error of the forecast, and of taking the hour before for it."""
    def error(name: str):
        return F.avg(F.pow(F.col(name) - F.col("actual"), 2)).alias(f"{name}_error")

    return tested.agg(F.count("*").alias("rows"), error("forecast"), error("previous"))


def forecast_next_hour(history: DataFrame) -> DataFrame:
    """Every pool's forecast fees for the hour after the newest row, by a model of all hours before."""
    newest = _newest(history)
    coming = newest.replace(minute=0, second=0, microsecond=0)
    coming += HOUR if coming < newest else dt.timedelta(0)
    rows = hourly_fees(history, coming).checkpoint(eager=True)
    model = fit_forecast(rows.where(F.col("hour") < timestamp_literal(coming)))
    return forecast(rows.where(F.col("hour") == timestamp_literal(coming)), model).select("hour", "pair_id", "forecast")
