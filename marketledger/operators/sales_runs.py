"""Sales runs and their decoded responses, used as input by every daily sales operator."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero
from marketledger.operators.skew import lookup
from marketledger.session import materialize, run_concurrently
from marketledger.sources import responses
from marketledger.sources.inputs import Inputs
from marketledger.sources.schemas import INPUT_SCHEMAS


def get_registered_runs(sync_runs: DataFrame, job: str) -> DataFrame:
    """Return the runs of one job, each with the ``ingested_at`` timestamp for its output rows.

    The timestamp is the run's fetch start time, not the Spark job's processing time. A re-run
    therefore supersedes the earlier run even if they are loaded together or out of order, and
    a restarted job writes the same timestamp to a run's remaining rows.
    """
    return sync_runs.filter(F.col("job") == job).withColumn(
        "ingested_at", F.col("started_at")
    )


@dataclass(frozen=True)
class SalesRuns:
    """A set of sales runs with their order and order item response pages.

    The pages may include those of other runs. Operators filter them out by joining with ``runs``
    as the last step, when the fewest rows remain.
    """

    runs: DataFrame
    order_pages: DataFrame
    item_pages: DataFrame
    stored_totals: DataFrame | None = None

    @classmethod
    def decode(cls, sync_runs: DataFrame, api_responses: DataFrame) -> SalesRuns:
        """Select the sales runs in ``sync_runs`` and decode the landed responses."""
        return cls(
            get_registered_runs(sync_runs, "sales"),
            responses.order_pages(api_responses),
            responses.item_pages(api_responses),
        )

    @classmethod
    def read(cls, inputs: Inputs) -> SalesRuns:
        """Read all sales runs from an input directory."""
        return cls.decode(inputs.read("sync_runs"), inputs.responses_to_parse())

    @classmethod
    def blank(cls, spark: SparkSession) -> SalesRuns:
        """Create an empty instance, used to resolve the schemas of derived DataFrames."""
        table_names = ["sync_runs", "api_responses"]
        return cls.decode(
            *[spark.createDataFrame([], INPUT_SCHEMAS[name]) for name in table_names]
        )

    def checkpointed(self, keep_raw_json: bool = True) -> SalesRuns:
        """Materialize the parsed pages so that repeated reads do not re-parse the response bodies.

        Only the pages of ``runs`` are kept. They are stored as Parquet so aggregates skip the raw JSON.
        """
        pages = [
            responses.filter_by_runs(df, self.runs)
            for df in (self.order_pages, self.item_pages)
        ]
        if not keep_raw_json:
            pages = [responses.clear_raw_json(df) for df in pages]
        materialized = run_concurrently(
            self.runs.sparkSession, [partial(materialize, df) for df in pages]
        )
        return SalesRuns(self.runs, *materialized)

    def with_stored_totals(self) -> SalesRuns:
        """Materialize :attr:`order_totals` for reuse across multiple aggregations."""
        return replace(self, stored_totals=materialize(self.order_totals))

    @cached_property
    def occurrences(self) -> DataFrame:
        """One row per occurrence of an order in a run's listing, including duplicates."""
        return responses.listed_orders(self.order_pages)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per run and order line, regardless of how often the order is listed."""
        return responses.explode_order_lines(self.item_pages)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per run, order and marketplace, with occurrence counts per state.

        A duplicated order counts once in order counts but once per occurrence in units. These
        counts support both without joining every duplicate to every line.
        """
        counts = self.occurrences.groupBy(
            "run_id", "amazon_order_id", "marketplace_id"
        ).agg(
            F.count("*").alias("times_listed"),
            F.count_if("is_valid").alias("times_valid"),
            F.count_if("is_canceled").alias("times_canceled"),
            F.count_if("is_non_amazon").alias("times_non_amazon"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min(F.when(F.col("is_valid"), F.col("seq"))).alias("first_valid_seq"),
        )
        return (
            counts
            if self.stored_totals is None
            else self.stored_totals.select(counts.columns)
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        """:attr:`orders` with their item totals."""
        if self.stored_totals is None:
            return self.with_item_totals(self.orders)
        return self.stored_totals

    def with_item_totals(self, orders: DataFrame, repeated: bool = False) -> DataFrame:
        """Join orders to their item request results. Set ``repeated`` if an order may have many rows.

        Adds ``line_count`` and net ``units`` (0 without lines), and ``item_failure``: a
        struct describing the first failed page, or null if the request succeeded.
        """
        page_no = F.col("page_no")
        error_cols = ["page_no", "http_status", "payload_keys", "error_body"]
        failed_page = F.when(F.isnotnull("fault"), F.struct(*error_cols, "fault"))
        item_totals = self.item_pages.groupBy(
            "run_id", F.col("request_key").alias("amazon_order_id")
        ).agg(
            F.sum("record_count").alias("line_count"),
            F.sum("units").alias("units"),
            F.min(failed_page).alias("item_failure"),
            F.max_by("http_status", page_no).alias("last_http_status"),
            F.min_by("payload_keys", F.when(F.col("usable"), page_no)).alias(
                "first_payload_keys"
            ),
        )
        no_response = F.struct(
            *[F.lit(None).alias(name) for name in error_cols],
            F.lit("no_response").alias("fault"),
        )
        join_fn = lookup if repeated else DataFrame.join
        return join_fn(
            orders, item_totals, ["run_id", "amazon_order_id"], "left"
        ).withColumns(
            {
                "item_failure": F.nvl2("line_count", "item_failure", no_response),
                "line_count": or_zero("line_count"),
                "units": or_zero("units"),
            }
        )

    def with_run(self, df: DataFrame) -> DataFrame:
        """Inner-join with ``runs`` to add run metadata and drop rows from other runs."""
        return lookup(df, self.runs, ["run_id"])
