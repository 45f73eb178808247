"""Planning models trained on the stored tables and evaluated on held-out data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketledger.plans import training
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.inputs import Inputs

TRAINING_CUTOFF = datetime(2026, 3, 23, tzinfo=UTC)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last stored week and return forecast, actual and baseline units per product."""
    return training.backtest_demand_forecast(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    )


def next_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per product for the seven days after the last stored date."""
    return training.forecast_next_week(Inputs(spark, data_dir))


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders created before ``cutoff`` and score cancellation risk for the rest."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return training.train_cancellation_risk(inputs, warehouse, cutoff)


def weekday_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster seller accounts into three groups by their day-of-week sales profile."""
    return training.cluster_weekday_demand(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    )
