"""Jobs that train, persist and evaluate the planning models."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.models import cancellation_risk, weekday_clusters
from marketledger.models.demand_forecast import (
    WEEK,
    compute_forecast_errors,
    forecast_week,
)
from marketledger.operators.demand import aggregate_daily_units
from marketledger.operators.history import current_asin_sales, get_current_country_sales
from marketledger.operators.order_feed import current_orders, with_local_day
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, run_concurrently
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import (
    ALL_PARTITIONS,
    Inputs,
    Selection,
    collect_snapshot_dates,
)
from marketledger.sources.schemas import DAY_KEY

logger = logging.getLogger(__name__)

_RISK_MODELS = "cancellation_risk_models"


def backtest_demand_forecast(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Backtest the forecast using the last stored week as a holdout, and record the errors."""
    forecasts = _forecast(inputs, days_after_last=1 - WEEK)
    _record(compute_forecast_errors(forecasts), warehouse, "demand_forecast_errors")
    return forecasts


def forecast_next_week(inputs: Inputs) -> DataFrame:
    """Forecast demand for the seven days after the latest stored date."""
    return _forecast(inputs, days_after_last=1).drop("actual_units")


def train_cancellation_risk(
    inputs: Inputs, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Train on orders created before ``cutoff``, save the model and score the holdout orders."""
    orders = current_orders(inputs.read("order_feed"))
    is_before_cutoff = F.col("created_at") < cutoff
    model = cancellation_risk.train(
        orders.filter(is_before_cutoff), inputs.marketplaces
    )

    def save_model() -> None:
        model_path = warehouse.path(
            f"{_RISK_MODELS}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        model.save(model_path)
        Folder(warehouse.spark, model_path).write_bytes("_SUCCESS", b"")

    def evaluate_model() -> DataFrame:
        predictions = cancellation_risk.score(
            model, orders.filter(~is_before_cutoff), inputs.marketplaces
        )
        predictions = checkpoint(
            predictions.select("amazon_order_id", "is_canceled", "cancel_probability")
        )
        _record(
            cancellation_risk.evaluate(predictions),
            warehouse,
            "cancellation_risk_quality",
        )
        return predictions

    return run_concurrently(warehouse.spark, [save_model, evaluate_model])[-1]


def load_cancellation_risk(warehouse: Warehouse) -> PipelineModel:
    """Load the latest saved model for :func:`marketledger.models.cancellation_risk.score`."""
    success_markers = Folder(warehouse.spark, warehouse.path(_RISK_MODELS)).glob(
        "*/_SUCCESS"
    )
    if not success_markers:
        raise FileNotFoundError(
            f"no model has been saved in {warehouse.path(_RISK_MODELS)}"
        )
    return PipelineModel.load(max(success_markers).removesuffix("/_SUCCESS"))


def score_cancellation_risk(
    inputs: Inputs, warehouse: Warehouse, selection: Selection = ALL_PARTITIONS
) -> DataFrame:
    """Score the orders created on the selected days with the saved model, without retraining."""
    model = load_cancellation_risk(warehouse)
    marketplaces = inputs.marketplaces
    orders = with_local_day(current_orders(inputs.read("order_feed")), marketplaces)
    predictions = cancellation_risk.score(model, selection.apply(orders), marketplaces)
    return predictions.select("amazon_order_id", *DAY_KEY, "cancel_probability")


def cluster_weekday_demand(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Cluster accounts by weekday demand profile and record the cluster centroids."""
    sales = get_current_country_sales(inputs.read("daily_agg_history"))
    clustered = weekday_clusters.cluster_profiles(
        weekday_clusters.weekday_profiles(sales)
    )
    centroids = _record(
        weekday_clusters.compute_centroids(clustered), warehouse, "weekday_profiles"
    )
    return weekday_clusters.with_centroid_distance(clustered, centroids).drop("profile")


def _forecast(inputs: Inputs, days_after_last: int) -> DataFrame:
    history = inputs.read("asin_daily_history")
    snapshot_dates = collect_snapshot_dates(history) or [date.today()]
    forecast_start = snapshot_dates[-1] + timedelta(days=days_after_last)
    return forecast_week(
        aggregate_daily_units(current_asin_sales(history)),
        snapshot_dates[0],
        forecast_start,
    )


def _record(summary: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append a small summary DataFrame to ``table`` with a training timestamp, and log it."""
    summary = checkpoint(summary)
    warehouse.table(table).append(
        summary.withColumn("trained_at", F.current_timestamp())
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", table, [row.asDict() for row in summary.take(10)])
    return summary
