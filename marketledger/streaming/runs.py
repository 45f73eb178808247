"""Incremental refresh of stored runs as their API responses arrive.

There is no signal that a run's last response has arrived: a late page can complete, extend or
invalidate a run. Each response is therefore parsed once into a page log, and every micro-batch
rebuilds the affected runs from all of their pages, using the same commit logic as the batch job.

Streaming state holds each run's registration and the date partitions its pages landed in. This
lets a run be registered before or after its responses, and limits each batch to those partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.operators.sales_runs import get_registered_runs
from marketledger.plans.corrections import Ledger
from marketledger.plans.run_store import RunStore
from marketledger.plans.warehouse import Warehouse
from marketledger.session import materialize, run_concurrently
from marketledger.sources.inputs import Selection, collect_snapshot_dates
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.responses import drop_copies
from marketledger.sources.revisions import Retention
from marketledger.sources.schemas import INPUT_SCHEMAS
from marketledger.sources.versioned_tables import BatchLog
from marketledger.streaming.runner import run_stream


class RunRefresh(ABC):
    """Base class for streams that refresh the runs of one ``job``.

    Subclasses define the stream's ``name`` and the ``parsers`` for the job's ``endpoints``.

    Read the output tables through ``store``, or by name if the warehouse is published. Each batch
    deletes its intermediate results, applies ``retention`` to superseded data and posts its
    corrections to ``ledgers``.
    """

    name: ClassVar[str]
    job: ClassVar[str]
    endpoints: ClassVar[Sequence[str]]
    parsers: ClassVar[Sequence[Callable[[DataFrame], DataFrame]]]
    store_type: ClassVar[type[RunStore]]

    def __init__(
        self,
        marketplaces: Marketplaces,
        warehouse: Warehouse,
        retention: Retention = Retention(),
        ledgers: Sequence[Ledger] = (),
    ) -> None:
        self._marketplaces = marketplaces
        self._warehouse = warehouse
        self._retention = retention
        self._ledgers = ledgers
        spark = warehouse.spark
        base_path = warehouse.path(self.name)
        empty_df = spark.createDataFrame([], INPUT_SCHEMAS["api_responses"])
        self._logs = {
            parse: BatchLog(
                spark,
                f"{base_path}/{parse.__name__}",
                parse(empty_df).schema,
                by_day=True,
            )
            for parse in self.parsers
        }
        self.store = self.store_type(warehouse)

    def run(
        self, sync_runs: DataFrame, responses: DataFrame, every: str | None = None
    ) -> None:
        """Consume the run and response streams, with ``every`` as an optional trigger interval."""
        runs = get_registered_runs(sync_runs, self.job).filter("NOT dry")
        pages = responses.filter(F.col("endpoint").isin(*self.endpoints))
        affected_runs = (
            runs.select("run_id", F.struct("*").alias("run"))
            .unionByName(
                pages.select("run_id", "snapshot_date"), allowMissingColumns=True
            )
            .groupBy("run_id")
            .agg(
                F.max("run").alias("run"),
                F.collect_set("snapshot_date").alias("landing_days"),
            )
        )
        changes = affected_runs.unionByName(pages, allowMissingColumns=True)
        logs = list(self._logs.values())
        run_stream(
            changes, self._warehouse, self.name, self._refresh, every, "update", logs
        )
        self._after_commit()

    @abstractmethod
    def _commit(self, store: RunStore, runs: DataFrame, *pages: DataFrame) -> None:
        """Write ``runs`` to ``store``, given all of their pages as one DataFrame per parser."""

    def _after_commit(self) -> None:
        """Refresh any data derived from the stored runs."""

    def _refresh(self, changes: DataFrame, batch_id: int) -> None:
        spark = self._warehouse.spark
        store = self.store.pinned()
        # The streaming session lacks adaptive query execution, which splits skewed keys and dates.
        changes = materialize(changes, reader=spark)
        run_concurrently(
            spark,
            [
                partial(log.commit, parse(changes), batch_id)
                for parse, log in self._logs.items()
            ],
        )
        affected_runs = changes.filter(F.isnotnull("run"))
        runs = affected_runs.select("run.*")
        partition_filter = Selection(
            days=collect_snapshot_dates(
                affected_runs.selectExpr("explode(landing_days) AS snapshot_date")
            )
        )
        pages = [
            log.read(runs.select("run_id"), days=partition_filter)
            for log in self._logs.values()
        ]

        self._commit(store, runs, *map(drop_copies, pages))
        store.tidy(self._retention)
        for ledger in self._ledgers:
            ledger.post(self._warehouse)
        self._after_commit()
