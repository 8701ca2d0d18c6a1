"""Forecast each station's next bike count from its feed history.

Bike counts have daily seasonality, with a different phase per station. The model fits an intercept and a daily
sinusoid per station, then blends that curve with the last reading. The blend weight (``trust``) is estimated
on a holdout set of the final training hours. Without seasonality, the weight drops to zero and the prediction
is the last reading. Both fits are plain aggregations.
"""

import logging
import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_values import json_integer, json_string
from quayside.operators.joins import lookup_join
from quayside.operators.station_feed import station_field, explode_stations
from quayside.operators.timeline import with_previous_value
from quayside.scratch import materialize
from quayside.sinks.tables import Table

logger = logging.getLogger(__name__)

MAX_BIKES = 10_000
HOLD_OUT = timedelta(hours=6)
# Ridge penalty, in units of readings. Shrinks the seasonal amplitude for stations with few observations.
RIDGE_PENALTY = 1.0


def forecast_bikes(
    lines: DataFrame, cutoff: datetime, model: Table, scores: Table
) -> DataFrame:
    """Train on readings before ``cutoff`` and predict each remaining reading that has a previous value.

    Overwrites ``model`` with the fitted curves, and ``scores`` with the RMSE of both the model and a naive
    baseline that repeats the last reading.
    """
    readings = materialize(extract_bike_readings(lines))
    model.replace(
        fit_model(readings.filter(F.col("fetched_ts") < cutoff), cutoff - HOLD_OUT)
    )
    test_readings = readings.filter(
        (F.col("fetched_ts") >= cutoff) & F.col("previous_bikes").isNotNull()
    )
    forecast = predict(test_readings, model.read())
    scores.replace(
        forecast.agg(
            _rmse("predicted_bikes").alias("model_rmse"),
            _rmse("previous_bikes").alias("baseline_rmse"),
        )
    )
    logger.info("Bike forecast: %s", scores.read().first())
    return forecast


def extract_bike_readings(lines: DataFrame) -> DataFrame:
    """Return the maximum in-range ``bikes`` value per station and poll, with the station's ``previous_bikes``."""
    raw_readings = explode_stations(
        lines.select("fetched_ts", "line"),
        json_string(station_field("id")).alias("station_id"),
        json_integer(station_field("bikes")).alias("bikes"),
    )
    readings = (
        raw_readings.filter(
            F.col("station_id").isNotNull() & F.col("bikes").between(0, MAX_BIKES)
        )
        .groupBy("station_id", "fetched_ts")
        .agg(F.max("bikes").cast("int").alias("bikes"))
    )
    return with_previous_value(
        materialize(readings),
        ["station_id"],
        "fetched_ts",
        F.col("bikes"),
        "previous_bikes",
    )


def fit_model(readings: DataFrame, holdout_start: datetime) -> DataFrame:
    """Return one row per station with its curve coefficients and the global blend weight, ``trust``."""
    is_holdout = F.col("fetched_ts") >= holdout_start
    holdout = lookup_join(
        readings.filter(is_holdout),
        _fit_curves(readings.filter(~is_holdout)),
        ["station_id"],
        "inner",
    )
    curve_delta = _curve_prediction() - F.col("previous_bikes")
    actual_delta = F.col("bikes") - F.col("previous_bikes")
    slope = (
        holdout.agg(
            F.try_divide(
                F.sum(curve_delta * actual_delta), F.sum(curve_delta * curve_delta)
            )
        ).first()[0]
        or 0.0
    )
    return _fit_curves(readings).withColumn("trust", F.lit(min(1.0, max(0.0, slope))))


def predict(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_bikes`` from the time of day and ``previous_bikes``. Unseen stations use ``previous_bikes``."""
    previous = F.col("previous_bikes")
    prediction = previous + F.coalesce(
        F.col("trust") * (_curve_prediction() - previous), F.lit(0.0)
    )
    return lookup_join(readings, model, ["station_id"]).select(
        *readings.columns, F.greatest(prediction, F.lit(0.0)).alias("predicted_bikes")
    )


def _fit_curves(readings: DataFrame) -> DataFrame:
    """Solve each station's two-variable ridge regression from its means and covariances."""
    sine = F.sin(_day_angle())
    cosine = F.cos(_day_angle())
    bikes = F.col("bikes")
    penalty = RIDGE_PENALTY / F.count("*")
    var_sin = F.var_pop(sine) + penalty
    var_cos = F.var_pop(cosine) + penalty
    cov_sin_cos = F.covar_pop(sine, cosine)
    cov_sin_bikes = F.covar_pop(sine, bikes)
    cov_cos_bikes = F.covar_pop(cosine, bikes)
    determinant = var_sin * var_cos - cov_sin_cos * cov_sin_cos
    sine_weight = (cov_sin_bikes * var_cos - cov_cos_bikes * cov_sin_cos) / determinant
    cosine_weight = (
        cov_cos_bikes * var_sin - cov_sin_bikes * cov_sin_cos
    ) / determinant
    intercept = F.avg(bikes) - sine_weight * F.avg(sine) - cosine_weight * F.avg(cosine)
    return readings.groupBy("station_id").agg(
        intercept.alias("level"),
        sine_weight.alias("sine_weight"),
        cosine_weight.alias("cosine_weight"),
    )


def _curve_prediction() -> Column:
    angle = _day_angle()
    return (
        F.col("level")
        + F.col("sine_weight") * F.sin(angle)
        + F.col("cosine_weight") * F.cos(angle)
    )


def _day_angle() -> Column:
    seconds_per_day = int(timedelta(days=1).total_seconds())
    return F.pmod(F.unix_seconds("fetched_ts"), F.lit(seconds_per_day)) * (
        math.tau / seconds_per_day
    )


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("bikes")) ** 2))
