"""SQL views of the latest daily sales, deduplicated so that a day can safely be rerun.

Shared views are registered in the catalog and return the data stored at query time to any session.
The other views are session-scoped. For a view over a path, Spark lists the directory on every
query, so rows appended later are included. A view over a DataFrame returns that DataFrame's rows
until the view is recreated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketledger.functions.scopes import ALL, TOTAL_COUNTRY
from marketledger.sources.catalog import Dataset, quoted

COUNTRY_VIEW = "sales_daily_latest_country"
TOTAL_VIEW = "sales_daily_latest_all"

_VIEW_FILTERS = {
    COUNTRY_VIEW: f"country_code != '{TOTAL_COUNTRY}' AND marketplace_id != '{ALL}'",
    TOTAL_VIEW: f"country_code = '{TOTAL_COUNTRY}' AND marketplace_id = '{ALL}'",
}

_KEY_COLUMNS = "seller_id, scope, snapshot_date, country_code, marketplace_id"
_VALUE_COLUMNS = """run_id, ingested_at, orders_count, units_sold,
    filter_mode, excluded_canceled_orders, excluded_non_amazon_orders"""

_VIEW_SQL_TEMPLATE = f"""
SELECT seller_id, scope, snapshot_date, country_code AS country, marketplace_id, {_VALUE_COLUMNS}
FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY ingested_at DESC, run_id DESC) AS age
    FROM {{source}}
    WHERE {{condition}})
WHERE age = 1
"""


def define_shared_views(dataset: Dataset, daily_agg_tables: Sequence[str]) -> None:
    """Define the country and total views over a dataset's daily country sales tables."""
    selects = [
        f"SELECT {_KEY_COLUMNS}, {_VALUE_COLUMNS} FROM {dataset.qualified(name)}"
        for name in daily_agg_tables
    ]
    source = f"({' UNION ALL '.join(selects)})"
    for view, condition in _VIEW_FILTERS.items():
        dataset.define_view(
            view, _VIEW_SQL_TEMPLATE.format(source=source, condition=condition)
        )


def create_country_view(
    spark: SparkSession,
    daily_agg: str | DataFrame,
    name: str = COUNTRY_VIEW,
    temporary: bool = True,
) -> DataFrame:
    """Create or replace the view of the latest row per day, country and marketplace."""
    return _create_view(spark, daily_agg, name, temporary, _VIEW_FILTERS[COUNTRY_VIEW])


def create_total_view(
    spark: SparkSession,
    daily_agg: str | DataFrame,
    name: str = TOTAL_VIEW,
    temporary: bool = True,
) -> DataFrame:
    """Create or replace the view of each day's latest stored EU total, without recomputing it."""
    return _create_view(spark, daily_agg, name, temporary, _VIEW_FILTERS[TOTAL_VIEW])


def _create_view(
    spark: SparkSession,
    daily_agg: str | DataFrame,
    name: str,
    temporary: bool,
    condition: str,
) -> DataFrame:
    if isinstance(daily_agg, DataFrame):
        source = f"{name}_history"
        daily_agg.createOrReplaceTempView(source)
    else:
        source = f"parquet.{quoted(daily_agg)}"
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    select_sql = _VIEW_SQL_TEMPLATE.format(source=source, condition=condition)
    spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {select_sql}")
    return spark.table(name)
