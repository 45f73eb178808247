"""Input table readers and the partition filter that selects the data a job processes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.session import apply_defaults, scale_shuffle_partitions
from marketledger.sources.filesystem import Folder
from marketledger.sources.marketplaces import STANDARD_MARKETPLACES, Marketplaces
from marketledger.sources.schemas import INPUT_SCHEMAS, RESPONSE_KEY

# Default Parquet row group size. A row group is the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20


class Inputs:
    """A directory with one ``<table>.parquet`` file or subdirectory per input table.

    ``path_overrides`` gives the paths of tables stored outside it, such as another job's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._elsewhere = dict(path_overrides or {})
        self._replaced: dict[str, DataFrame] = {}
        self._sized: set[str] = set()
        if unknown_tables := sorted(set(self._elsewhere) - set(INPUT_SCHEMAS)):
            raise ValueError(f"not an input table: {', '.join(unknown_tables)}")

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with some tables overridden by DataFrames, such as filtered subsets."""
        inputs = copy(self)
        inputs._replaced = self._replaced | tables
        return inputs

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        if table in self._replaced:
            raise ValueError(f"{table} is not a folder of files")
        return self._elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read an input table's current files with its declared schema.

        The first read scales up the session's shuffle partitions to match the table's size.
        """
        schema = StructType.fromDDL(INPUT_SCHEMAS[table])
        if table in self._replaced:
            return self._replaced[table].to(schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if (
            table not in self._sized
            and (source := Folder(self.spark, self.path(table))).exists()
        ):
            self._sized.add(table)
            scale_shuffle_partitions(self.spark, source.size())
        # Spark moves partition columns to the end, so restore the declared order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def responses_to_parse(self) -> DataFrame:
        """Read ``api_responses`` for body parsing, which is best done in the scan stage.

        Only a single file too small to split is first repartitioned across all cores. That
        shuffle co-locates duplicate responses, so deduplication needs no further shuffle.
        """
        df = self.read("api_responses")
        if "api_responses" in self._replaced:
            return df
        source = Folder(self.spark, self.path("api_responses"))
        if source.is_file() and source.size() <= _ROW_GROUP_BYTES:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *RESPONSE_KEY
            )
        return df

    @cached_property
    def marketplaces(self) -> Marketplaces:
        """The marketplace settings, or the standard ones if the table does not exist."""
        if not Folder(self.spark, self.path("marketplaces")).exists():
            return Marketplaces(STANDARD_MARKETPLACES)
        return Marketplaces.from_table(self.read("marketplaces"))


@dataclass(frozen=True)
class Selection:
    """The scopes and dates to process. Unset fields apply no filter."""

    scopes: Sequence[str] | None = None
    days: Sequence[date] | None = None
    first_day: date | None = None
    last_day: date | None = None

    @property
    def span(self) -> tuple[date | None, date | None]:
        """The inclusive lower and upper date bounds; None means unbounded."""
        sorted_days = sorted(self.days or [])
        lower_bounds = [day for day in (self.first_day, *sorted_days[:1]) if day]
        upper_bounds = [day for day in (self.last_day, *sorted_days[-1:]) if day]
        return max(lower_bounds, default=None), min(upper_bounds, default=None)

    @property
    def restricts_days(self) -> bool:
        """Whether any date filter is set."""
        return self != Selection(self.scopes)

    def has_day(self, day: date) -> bool:
        """Return whether a date matches the filter."""
        in_range = (self.first_day or day) <= day <= (self.last_day or day)
        return in_range and (self.days is None or day in self.days)

    def holds(self, day: Column) -> Column:
        """Return the column predicate equivalent to :meth:`has_day`."""
        predicate = F.lit(True) if self.days is None else day.isin(list(self.days))
        if self.first_day is not None:
            predicate &= day >= self.first_day
        if self.last_day is not None:
            predicate &= day <= self.last_day
        return predicate

    def widened(self) -> Selection:
        """Return a filter padded by one day on each side, which covers any UTC offset."""
        one_day = timedelta(days=1)
        padded_days = {
            day + offset * one_day for day in self.days or () for offset in (-1, 0, 1)
        }
        return Selection(
            self.scopes,
            None if self.days is None else sorted(padded_days),
            self.first_day and self.first_day - one_day,
            self.last_day and self.last_day + one_day,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df``, pruning partitions if the table is partitioned by date and scope."""
        if self.scopes is not None:
            df = df.filter(
                F.col("scope").isin([scope.upper() for scope in self.scopes])
            )
        return (
            df.filter(self.holds(F.col("snapshot_date"))) if self.restricts_days else df
        )


ALL_PARTITIONS = Selection()


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct snapshot dates. Size depends on date range, not data volume."""
    return df.agg(F.sort_array(F.collect_set("snapshot_date"))).first()[0]
