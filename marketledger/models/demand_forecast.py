"""Forecast each product's daily unit sales for the week ahead.

A single linear model covers all products. It learns weights for a product's long-run level, its
last week of sales and its seller's weekly seasonality, using a rolling forecast origin over all
earlier weeks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.operators.demand import SERIES_KEY
from marketledger.operators.skew import lookup
from marketledger.session import checkpoint

WEEK = 7
LOOKBACK_DAYS = 28

FEATURES = ["level", "recent_shift", "weekday_shift"]

# Shrinkage prior: a seller's weekly seasonality gets half weight at this many units, less below.
_SEASONALITY_PRIOR_UNITS = 140


def forecast_week(
    daily_df: DataFrame,
    history_start: date,
    start: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Forecast the seven days from ``start`` for every series with data before that date.

    ``daily_df`` holds daily units since ``history_start``. Data from ``start`` onward is held out
    from the model and only returned as ``actual_units``, alongside the units from a week earlier
    as ``baseline_units``. The model is trained on all earlier weeks. ``lookback_days`` is the
    window each forecast uses to estimate a product's level and its seller's seasonality.
    """
    if lookback_days < WEEK:
        raise ValueError("a forecast must look back at least a week")
    histories_df = checkpoint(
        _build_histories(checkpoint(daily_df), start, lookback_days)
    )
    examples_df = _build_examples(histories_df, history_start, lookback_days)
    forecast = _fit_forecast(examples_df.filter(F.col("origin") < start))
    return examples_df.filter(F.col("origin") == start).select(
        *SERIES_KEY,
        "snapshot_date",
        "actual_units",
        "baseline_units",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the sum of squared errors for the model, the baseline and an all-zero forecast."""
    actual = F.col("actual_units")
    predictions = {
        "model": F.col("forecast_units"),
        "baseline": F.col("baseline_units"),
        "zero": 0,
    }
    return forecasts_df.agg(
        F.count("*").alias("forecasts"),
        *[
            total(F.pow(actual - prediction, 2)).alias(f"{name}_squared_error")
            for name, prediction in predictions.items()
        ],
    )


def _fit_forecast(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression, or ``level`` if there is no usable data."""
    if train_df.filter("actual_units != 0 AND level != 0").isEmpty():
        return F.col("level")
    # Count variance grows with the level, so a few best sellers would dominate an unweighted fit.
    weighted_df = train_df.withColumn("weight", 1 / (1 + F.abs("level")))
    model = LinearRegression(
        labelCol="actual_units", weightCol="weight", solver="normal", regParam=1e-3
    ).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighted_df)
    )
    # Round off floating-point noise that depends on the order in which partitions are summed.
    terms = [
        round(float(c), 6) * F.col(name)
        for c, name in zip(model.coefficients, FEATURES)
    ]
    return sum(terms, F.lit(round(model.intercept, 6)))


def _build_histories(daily_df: DataFrame, start: date, lookback_days: int) -> DataFrame:
    """Aggregate past sales, seller seasonality and next-week sales per series and forecast origin.

    Origins are a whole number of weeks before ``start``. Each daily row is exploded only to the
    few origins whose lookback window or horizon includes it, plus ``start``, so that every known
    series gets a forecast.
    """
    offset = F.datediff("snapshot_date", "origin")
    in_lookback = offset.between(-lookback_days, -1)

    def sum_by_day(condition: Callable[[int], Column]) -> Column:
        return F.array(*[total("units_sold", condition(day)) for day in range(WEEK)])

    age_days = F.datediff(F.lit(start), "snapshot_date")
    candidate_weeks = F.sequence(
        F.ceil((age_days - lookback_days) / WEEK), F.ceil(age_days / WEEK)
    )
    weeks_back = F.array_prepend(F.filter(candidate_weeks, lambda weeks: weeks > 0), 0)
    exploded_df = daily_df.withColumn("weeks_back", F.explode(weeks_back)).withColumn(
        "origin", F.date_sub(F.lit(start), F.col("weeks_back").cast("int") * WEEK)
    )
    series_df = (
        exploded_df.groupBy(*SERIES_KEY, "origin")
        .agg(
            F.bool_or(offset < 0).alias("has_history"),
            total("units_sold", in_lookback).alias("past_units"),
            sum_by_day(lambda day: offset == day - WEEK).alias("last_week"),
            sum_by_day(lambda day: offset == day).alias("next_week"),
        )
        .filter("has_history")
    )
    join_keys = ["seller_id", "scope", "origin"]
    seasonality_df = exploded_df.groupBy(*join_keys).agg(
        total("units_sold", in_lookback).alias("account_units"),
        sum_by_day(
            lambda day: in_lookback & (F.pmod(offset, F.lit(WEEK)) == day)
        ).alias("rhythm"),
    )
    return lookup(series_df, seasonality_df, join_keys)


def _build_examples(
    histories_df: DataFrame, history_start: date, lookback_days: int
) -> DataFrame:
    """Explode each history into one row per forecast day, with its features and label."""
    day, level = F.col("day"), F.col("level")
    past_days = F.least(
        F.datediff("origin", F.lit(history_start)), F.lit(lookback_days)
    )
    recent_units = sum(F.col("last_week")[index] for index in range(WEEK))
    recent_level = recent_units / F.least(past_days, F.lit(WEEK))
    expected_units = (
        F.col("account_units") * F.floor((past_days + day) / WEEK) / past_days
    )
    weekday_lift = (F.get("rhythm", day) - expected_units) / (
        F.abs(expected_units) + _SEASONALITY_PRIOR_UNITS / WEEK
    )
    return (
        histories_df.selectExpr("*", "posexplode(next_week) AS (day, actual_units)")
        .withColumn("level", F.col("past_units") / past_days)
        .select(
            *SERIES_KEY,
            "origin",
            F.date_add("origin", day).alias("snapshot_date"),
            "actual_units",
            F.get("last_week", day).alias("baseline_units"),
            level,
            (recent_level - level).alias("recent_shift"),
            (level * weekday_lift).alias("weekday_shift"),
        )
    )
