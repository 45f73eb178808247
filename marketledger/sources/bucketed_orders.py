"""Copies of the order feed and order lines, bucketed and sorted by order ID.

An order's states and lines are co-located in the same bucket of both tables, so selecting the
latest state, deduplicating lines, joining the tables and aggregating per order never require a
shuffle. Each input file is shuffled only once, when it is loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.orders import has_order_key
from marketledger.operators.order_feed import ORDER_KEY, STATE_ORDER
from marketledger.operators.versions import newest_row
from marketledger.session import run_concurrently
from marketledger.sources.catalog import Dataset
from marketledger.sources.order_intake import IncrementalOrderSource

# One task joins each bucket, so the bucketed tables are skipped if any order exceeds this limit.
MAX_ORDER_LINES = 1_000_000

(_ID,) = ORDER_KEY


class BucketedOrders(IncrementalOrderSource):
    """Bucketed copies of an input directory's order tables, stored under ``path``."""

    def catch_up(self, buckets: int | None = None) -> None:
        """Incrementally load new files. The number of ``buckets`` is fixed by the first load.

        Defaults to four buckets per core. Choose enough for the eventual size of the lines table.
        """
        spark = self.feed.sparkSession
        load_ids = self.loads()
        existing_buckets = self.record_of(load_ids[0])["buckets"] if load_ids else None
        if existing_buckets and buckets and buckets != existing_buckets:
            raise ValueError(f"the orders are kept in {existing_buckets} buckets")
        buckets = (
            existing_buckets or buckets or 4 * spark.sparkContext.defaultParallelism
        )

        def write_load(load_id: str, feed_df: DataFrame, lines_df: DataFrame) -> dict:
            tables = self._define(buckets, load_ids)
            # Keep only each order's latest state, which also drops repeats from a stuck producer.
            latest_df = newest_row(
                feed_df.filter(has_order_key()), ORDER_KEY, STATE_ORDER
            )
            run_concurrently(
                spark,
                [
                    lambda: _append_bucketed(latest_df, tables[0], load_id, buckets),
                    lambda: _append_bucketed(
                        lines_df.drop("title"), tables[1], load_id, buckets
                    ),
                ],
            )
            counts_df = (
                spark.table(tables[1])
                .filter(F.col("load") == load_id)
                .groupBy(_ID)
                .count()
            )
            return {
                "buckets": buckets,
                "most_lines": counts_df.agg(F.max("count")).first()[0] or 0,
            }

        self.take_new_files(write_load)

    def is_usable(self) -> bool:
        """Return whether at least one load exists and none has an order too large for one task."""
        max_line_counts = [
            self.record_of(load_id)["most_lines"] for load_id in self.loads()
        ]
        return bool(max_line_counts) and max(max_line_counts) <= MAX_ORDER_LINES

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return each load's latest order states, and the order lines without ``title``."""
        spark = self.feed.sparkSession
        load_ids = self.loads()
        feed_table, lines_table = self._define(
            self.record_of(load_ids[0])["buckets"], load_ids
        )
        return spark.table(feed_table).drop("load"), spark.table(lines_table).drop(
            "load"
        )

    def _define(self, buckets: int, load_ids: list[str]) -> list[str]:
        """Register both tables and return their names. Only the catalog stores bucket metadata."""
        suffix = uuid.uuid5(uuid.NAMESPACE_URL, self.folder.uri).hex
        dataset = Dataset(self.feed.sparkSession, f"orders_{suffix}")
        dataset.create(self.folder)
        bucket_spec = f"CLUSTERED BY ({_ID}) SORTED BY ({_ID}) INTO {buckets} BUCKETS"
        tables = {"feed": self.feed, "lines": self.lines.drop("title")}
        for name, df in tables.items():
            schema = df.withColumn("load", F.lit("")).schema
            dataset.define_table(
                name, schema, self.folder.child(name), ["load"], bucket_spec
            )
            dataset.set_partitions(name, [f"load={load_id}" for load_id in load_ids])
        return [dataset.qualified(name) for name in tables]


def _append_bucketed(df: DataFrame, table: str, load_id: str, buckets: int) -> None:
    # Each task writes one file per bucket it has rows for. Rebalancing limits the buckets per task
    # while still splitting skewed buckets.
    rebalanced_df = df.withColumn("bucket", F.pmod(F.hash(_ID), buckets)).hint(
        "rebalance", "bucket"
    )
    writer = (
        rebalanced_df.drop("bucket")
        .withColumn("load", F.lit(load_id))
        .write.partitionBy("load")
    )
    writer.bucketBy(buckets, _ID).sortBy(_ID).saveAsTable(table, "parquet", "append")
