"""An index from order IDs to input files, used for file skipping in incremental runs.

Order lines have no date to prune by, and an order's rows may arrive weeks apart. However, nearly
all arrive within days, so an incremental run touches few files. The index has one narrow row per
order, file and update date, and is extended by reading only new files. It is sorted by ID and has
Parquet Bloom filters, so small lookups skip most of it. Large lookups scan the ID column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.functions.dates import utc_date
from marketledger.session import materialize, create_empty_df
from marketledger.sources.inputs import Selection
from marketledger.sources.order_intake import IncrementalOrderSource, file_path

# Maximum number of IDs to push down as a Parquet filter. Larger sets use a semi join.
MAX_PUSHED_IDS = 1000

_ID = "amazon_order_id"
_SCHEMA = f"""
    {_ID} string, file string, created_on date, updated_on date,
    first_received timestamp, last_received timestamp"""

# Maps each order timestamp to its UTC date column in the index. Order lines have neither.
_DAY_OF = {"created_at": "created_on", "updated_at": "updated_on"}

_BLOOM_FILTER = {
    f"parquet.bloom.filter.enabled#{_ID}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 4 << 20,
    # Parquet omits the Bloom filter for dictionary-encoded columns.
    f"parquet.enable.dictionary#{_ID}": False,
}


class OrderIndex(IncrementalOrderSource):
    """A file index over the inputs, stored at ``path``. It affects performance, not results."""

    def catch_up(self) -> None:
        """Index any new input files."""
        self.take_new_files(self._index)

    def last_arrival(self) -> datetime:
        """Return the latest ``received_at`` of any order, or the epoch if the index is empty."""
        micros = (
            self._read(self.loads())
            .agg(F.unix_micros(F.max("last_received")))
            .first()[0]
        )
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)

    def orders_indexed_after(self, load_id: str) -> DataFrame:
        """Return the IDs of orders with a row in any load after ``load_id``."""
        return self._read(
            [other_id for other_id in self.loads() if other_id > load_id]
        ).select(_ID)

    def orders_received(self, since: datetime, before: datetime) -> DataFrame:
        """Return the IDs of orders that may have a row received in ``[since, before)``."""
        overlaps = (F.col("last_received") >= since) & (
            F.col("first_received") < before
        )
        return self._read(self.loads()).filter(overlaps).select(_ID)

    def orders_near(
        self, days: Selection, timestamp_columns: Sequence[str] = ("created_at",)
    ) -> DataFrame:
        """Return the IDs of orders that may fall on a selected date in any time zone.

        Any order version may match on any of ``timestamp_columns``. Null dates count as a match.
        """
        padded_filter = days.widened()
        predicates = [
            F.coalesce(padded_filter.holds(F.col(_DAY_OF[name])), F.lit(True))
            for name in timestamp_columns
        ]
        order_versions = self._read(self.loads()).filter(F.isnotnull("created_on"))
        return order_versions.filter(reduce(or_, predicates)).select(_ID)

    def days(self) -> list[date]:
        """Return the sorted dates when orders may have been created or updated in any time zone."""
        dates_df = self._read(self.loads()).select(
            F.explode(F.array(*_DAY_OF.values())).alias("day")
        )
        return (
            Selection(days=dates_df.agg(F.collect_set("day")).first()[0]).widened().days
        )

    def rows_of(self, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all feed rows and lines for ``orders``, reading only the files that contain them.

        The file paths are collected to the driver, but are a subset of those Spark already listed.
        """
        order_ids = materialize(orders.select(_ID).distinct())
        collected_ids = [row[0] for row in order_ids.take(MAX_PUSHED_IDS + 1)]

        def filter_by_order_ids(df: DataFrame) -> DataFrame:
            if len(collected_ids) > MAX_PUSHED_IDS:
                return df.join(order_ids, _ID, "left_semi").select(*df.columns)
            return df.filter(F.col(_ID).isin(collected_ids))

        files = (
            filter_by_order_ids(self._read(self.loads()))
            .select("file")
            .distinct()
            .collect()
        )
        feed, lines = self.in_files([row.file for row in files])
        return filter_by_order_ids(feed), filter_by_order_ids(lines)

    def _index(self, load_id: str, feed: DataFrame, lines: DataFrame) -> None:
        common_columns = [_ID, file_path().alias("file"), "received_at"]
        date_columns = [
            utc_date(F.col(source)).alias(target) for source, target in _DAY_OF.items()
        ]
        feed_entries = feed.select(*common_columns, *date_columns)
        (
            feed_entries.unionByName(
                lines.select(*common_columns), allowMissingColumns=True
            )
            .filter(F.col(_ID) != "")
            .groupBy(_ID, "file", *_DAY_OF.values())
            .agg(
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
            .sortWithinPartitions(_ID)
            .write.options(**_BLOOM_FILTER)
            .parquet(self.folder.child(load_id).path)
        )

    def _read(self, load_ids: Sequence[str]) -> DataFrame:
        spark = self.feed.sparkSession
        schema = StructType.fromDDL(_SCHEMA)
        root = self.folder.path
        if not load_ids:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            *[f"{root}/{load_id}" for load_id in load_ids]
        )
