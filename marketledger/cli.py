"""Run a job, a stream or a query from the command line."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.plans import (
    backfill,
    current_state,
    item_maintenance,
    queued_rows,
    training,
)
from marketledger.plans.active_products import refresh_active_products
from marketledger.plans.corrections import (
    COUNTRY_SALES_LEDGER,
    LEDGERS,
    PRODUCT_SALES_LEDGER,
    STOCK_LEDGER,
)
from marketledger.plans.daily_sales import run_daily_sales, get_write_report
from marketledger.plans.history_repair import repair_history
from marketledger.plans.inventory_snapshots import (
    run_inventory_snapshots,
    read_stock_history,
)
from marketledger.plans.landed_files import load_landing_area
from marketledger.plans.late_runs import complete_late_inventory, complete_late_runs
from marketledger.plans.order_facts import load_order_facts
from marketledger.plans.publishing import (
    load_histories,
    migrate_histories,
    publish_warehouse,
)
from marketledger.plans.restatement import restate_changed_days
from marketledger.plans.sales_store import SalesStore
from marketledger.plans.validation import (
    HISTORY_TO_LIVE_TABLE,
    SalesHistory,
    ingest_and_validate,
    evaluate_daily_validity,
)
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.catalog import discover_queries
from marketledger.session import build_session, checkpoint
from marketledger.sources.inputs import Inputs, Selection
from marketledger.sources.landing import select_valid_responses, stream_json_lines
from marketledger.streaming import api_health, inventory, orders, sales, stock
from marketledger.streaming.runner import follow

_OPTIONS = {
    "--input": {"required": True, "help": "folder of input tables"},
    "--table": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "PATH"),
        "help": "an input table that lies outside the input folder; may be repeated",
    },
    "--history": {
        "help": "a warehouse whose stored runs stand in for the input's histories"
    },
    "--warehouse": {"required": True, "help": "folder of output tables"},
    "--landing": {"required": True, "help": "folder of landed JSON-lines files"},
    "--from-landing": {
        "help": "follow landed JSON-lines files instead of the response table"
    },
    "--scope": {"action": "append", "help": "a scope to work on; may be repeated"},
    "--day": {
        "action": "append",
        "type": date.fromisoformat,
        "help": "a day; may be repeated",
    },
    "--first-day": {"type": date.fromisoformat, "help": "the first day to work on"},
    "--last-day": {"type": date.fromisoformat, "help": "the last day to work on"},
    "--dry": {"action": "store_true", "help": "compute and report, but write nothing"},
    "--annotate": {
        "action": "store_true",
        "help": "write debug runs' verdicts into their JSON",
    },
    "--run-id": {
        "required": True,
        "help": "names the backfill; repeat it to resume one",
    },
    "--slice-days": {
        "type": int,
        "help": "work through so many days at a time, newest first",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first UTC day to test on",
    },
    "--before": {"type": datetime.fromisoformat, "help": "such as 2026-03-16T00:00Z"},
    "--every": {
        "help": "keep running, with batches this far apart, such as '5 minutes'"
    },
    "--batch-bytes": {"type": int, "help": "the size of the files in one batch"},
    "--buckets": {
        "type": int,
        "help": "the number of buckets, which the first load fixes",
    },
    "--dataset": {
        "required": True,
        "help": "the name under which the tables are published",
    },
    "--keep-commits": {
        "type": int,
        "default": 2,
        "help": "earlier commits that readers may hold",
    },
    "--sql": {"help": "a query to run on the published names"},
    "--all-days": {
        "action": "store_true",
        "help": "also compare the days that seem unchanged",
    },
    "--posting": {"type": int, "help": "the last posting to count"},
    "--post": {
        "action": "store_true",
        "help": "post each batch's corrections to the ledgers",
    },
    "ledger": {"choices": LEDGERS, "metavar": "LEDGER", "help": "one of: %(choices)s"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_LOCATIONS = ("--input", "--table", "--history", "--warehouse")
_STREAMING = ("--input", "--table", "--warehouse", "--every", "--batch-bytes")
_SELECTION = ("--scope", "--day", "--first-day", "--last-day")


@dataclass
class _Call:
    """One invocation: its session, its options and the locations that they name."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def inputs(self) -> Inputs:
        inputs = Inputs(self.spark, self.options.input, dict(self.options.table or []))
        if not getattr(self.options, "history", None):
            return inputs
        source = Warehouse(self.spark, self.options.history)
        if source.table("inventory_fba").schema():
            inputs = inputs.replacing(stock_history=read_stock_history(source))
        store = SalesStore(source).pinned()
        return inputs.replacing(
            **{old: store.read(new) for old, new in HISTORY_TO_LIVE_TABLE.items()}
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def selection(self) -> Selection:
        options = self.options
        if "input" in options:
            self.inputs.marketplaces.require_scopes(options.scope or [])
        return Selection(
            options.scope, options.day, options.first_day, options.last_day
        )

    def follow(self, table: str) -> DataFrame:
        return follow(self.inputs, table, bytes_per_batch=self.options.batch_bytes)

    def follow_responses(self) -> DataFrame:
        if not self.options.from_landing:
            return self.follow("api_responses")
        lines = stream_json_lines(
            self.spark, self.options.from_landing, self.options.batch_bytes
        )
        return select_valid_responses(lines)


@dataclass(frozen=True)
class _Command:
    run: Callable[[_Call], DataFrame | None]
    options: Sequence[str]
    succeeded: str | None


_COMMANDS: dict[str, _Command] = {}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command.

    The exit code is 1 if its report holds a failed run, row or check, and 2 if it was called
    wrongly, such as with an unknown scope or a table that does not exist.
    """
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("marketledger").setLevel(logging.INFO)
    try:
        return _run(options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"marketledger {options.command}: error: {error}", file=sys.stderr)
        return 2


def _run(options: argparse.Namespace) -> int:
    command = _COMMANDS[options.command]
    report = command.run(_Call(build_session(options.master), options))
    if report is None:
        return 0
    if command.succeeded:
        report = checkpoint(report)
    if options.report:
        report.write.parquet(options.report)
    else:
        report.show(truncate=60)
    failed = (
        command.succeeded and not report.filter(f"NOT ({command.succeeded})").isEmpty()
    )
    return 1 if failed else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        own = commands.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in command.options:
            own.add_argument(option, **_OPTIONS[option])
        own.add_argument(
            "--report", help="write the whole result to this new Parquet folder"
        )
        own.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _register_command(*options: str, succeeded: str | None = None):
    """Register a function as a command. ``succeeded`` must hold for every row of its report."""

    def register(run):
        _COMMANDS[run.__name__.strip("_").replace("_", "-")] = _Command(
            run, options, succeeded
        )
        return run

    return register


@_register_command("name", "--input")
def _query(call: _Call) -> DataFrame:
    """Run a named query over the input tables."""
    return discover_queries()[call.options.name](call.spark, call.options.input)


@_register_command("--landing", "--warehouse", *_SELECTION)
def _load_landed(call: _Call) -> DataFrame:
    """Load landed JSON-lines files into the response table."""
    return load_landing_area(call.options.landing, call.warehouse, call.selection)


@_register_command(*_LOCATIONS, *_SELECTION, "--dry", "--annotate", succeeded="ok")
def _daily_sales(call: _Call) -> DataFrame:
    """Store the landed sales runs."""
    return run_daily_sales(
        call.inputs,
        call.warehouse,
        call.selection,
        dry=call.options.dry,
        annotate_debug_runs=call.options.annotate,
    )


@_register_command(*_LOCATIONS, *_SELECTION, succeeded="stage = 'complete'")
def _complete_runs(call: _Call) -> DataFrame:
    """Store what has landed since, and tell which runs that added, replaced or withdrew."""
    return complete_late_runs(call.inputs, call.warehouse, call.selection)


@_register_command("ledger", "--warehouse", "--all-days")
def _post_corrections(call: _Call) -> DataFrame:
    """Append to a ledger how the current figures differ from those that it holds."""
    return LEDGERS[call.options.ledger].post(call.warehouse, call.options.all_days)


@_register_command("ledger", "--warehouse", "--posting")
def _balances(call: _Call) -> DataFrame:
    """Show a ledger's figures as they stood after a posting."""
    return LEDGERS[call.options.ledger].balances(call.warehouse, call.options.posting)


@_register_command("--warehouse", "--dataset", "--sql")
def _publish(call: _Call) -> DataFrame:
    """Publish the warehouse's tables and both latest-sales views by name."""
    dataset = publish_warehouse(call.warehouse, call.options.dataset)
    return call.spark.sql(call.options.sql or f"SHOW TABLES IN `{dataset.name}`")


@_register_command(*_LOCATIONS, "--before")
def _load_histories(call: _Call) -> None:
    """Create and migrate the four history tables, and append what they lack."""
    migrate_histories(call.warehouse)
    load_histories(call.inputs, call.warehouse, call.options.before)


@_register_command(*_LOCATIONS, succeeded="NOT needs_rerun")
def _repair_history(call: _Call) -> DataFrame:
    """Copy the sales history without repeated writes and with its lost EU totals."""
    tables = [call.inputs.read(name) for name in HISTORY_TO_LIVE_TABLE]
    history = SalesHistory(*tables, view_source=tables[-1])
    return repair_history(history, call.inputs.marketplaces, call.warehouse).runs


@_register_command("--warehouse", "--keep-commits")
def _superseded(call: _Call) -> None:
    """List the folders that a retention policy may remove."""
    for folder in call.warehouse.superseded_folders(call.options.keep_commits):
        print(folder)


@_register_command("--warehouse", *_SELECTION, succeeded="failed = 0")
def _write_report(call: _Call) -> DataFrame:
    """Show how many rows of each sales run every table took and refused."""
    return get_write_report(call.warehouse, call.selection)


@_register_command(*_LOCATIONS, *_SELECTION, "--dry", succeeded="ok")
def _inventory(call: _Call) -> DataFrame:
    """Store the landed inventory runs."""
    dry = call.options.dry
    return run_inventory_snapshots(call.inputs, call.warehouse, call.selection, dry=dry)


@_register_command(*_LOCATIONS, *_SELECTION, succeeded="stage = 'complete'")
def _complete_inventory(call: _Call) -> DataFrame:
    """Store the stock that has landed since, and tell which runs that changed, and how."""
    return complete_late_inventory(call.inputs, call.warehouse, call.selection)


@_register_command("--warehouse", *_SELECTION, succeeded="sound")
def _validate(call: _Call) -> DataFrame:
    """Check the stored sales tables for duplicate keys and missing totals."""
    report = checkpoint(
        evaluate_daily_validity(
            SalesHistory.of_warehouse(call.warehouse), call.selection
        )
    )
    if report.isEmpty():
        raise ValueError(
            "the warehouse holds nothing to check in the selected scopes and days"
        )
    return report


@_register_command(*_LOCATIONS, *_SELECTION, succeeded="accepted")
def _ingest(call: _Call) -> DataFrame:
    """Store, verify and validate the landed sales runs in one go."""
    return ingest_and_validate(call.inputs, call.warehouse, call.selection)


@_register_command(*_LOCATIONS, succeeded="failed = 0")
def _append_country_queue(call: _Call) -> DataFrame:
    """Append queued country rows, refusing any that does not match the table."""
    queue = call.inputs.read("insert_queue").filter(
        F.col("target_table") == "daily_agg_history"
    )
    return queued_rows.append_strict(queue, call.warehouse, "orders_daily_agg")


@_register_command(*_LOCATIONS)
def _append_asin_queue(call: _Call) -> DataFrame:
    """Append queued product rows, dropping the fields that the table lacks."""
    queue = call.inputs.read("insert_queue").filter(
        F.col("target_table") == "asin_daily_history"
    )
    return queued_rows.append_permissive(queue, call.warehouse, "sales_asin_daily")


@_register_command("--warehouse")
def _migrate(call: _Call) -> None:
    """Add the item table's newer columns and create the product table, where needed."""
    print(item_maintenance.migrate(call.warehouse))


@_register_command(*_LOCATIONS)
def _repair_items(call: _Call) -> DataFrame:
    """Copy the item history with the newer columns of old rows filled in."""
    return item_maintenance.repair_items(
        call.inputs.read("order_items_history"), call.warehouse
    )


@_register_command(*_LOCATIONS)
def _compact_items(call: _Call) -> DataFrame:
    """Split the item history into each day's newest run and an archive."""
    return item_maintenance.compact_items(
        call.inputs.read("order_items_history"), call.warehouse
    )


@_register_command(*_LOCATIONS, *_SELECTION)
def _order_facts(call: _Call) -> DataFrame:
    """Load order-by-product facts for the orders that are not processed yet."""
    return load_order_facts(call.inputs, call.warehouse, call.selection)


@_register_command(*_LOCATIONS)
def _check_orders(call: _Call) -> DataFrame:
    """Find the typed orders and lines that sales would pass over."""
    return backfill.check_order_lines(call.inputs, call.warehouse)


@_register_command(*_LOCATIONS, "--buckets")
def _bucket_orders(call: _Call) -> None:
    """Keep copies of the typed orders and lines from which backfills need no shuffle to join."""
    backfill.bucket_orders(call.inputs, call.warehouse, call.options.buckets)


@_register_command(*_LOCATIONS, *_SELECTION, "--run-id", "--slice-days")
def _backfill_asins(call: _Call) -> DataFrame:
    """Compute daily product sales for many days from typed orders."""
    return _run_backfill(backfill.backfill_asin_sales, call)


@_register_command(*_LOCATIONS, *_SELECTION, "--run-id", "--slice-days")
def _backfill_countries(call: _Call) -> DataFrame:
    """Compute daily country sales for many days from typed orders."""
    return _run_backfill(backfill.backfill_country_sales, call)


def _run_backfill(fill: Callable[..., DataFrame], call: _Call) -> DataFrame:
    arguments = call.inputs, call.warehouse, call.options.run_id, call.selection
    if call.options.slice_days is None:
        return fill(*arguments)
    return backfill.backfill_in_slices(fill, *arguments, call.options.slice_days)


@_register_command(*_LOCATIONS, "--before")
def _restate(call: _Call) -> DataFrame:
    """Publish a new version of the days that newly received orders and lines change."""
    return restate_changed_days(call.inputs, call.warehouse, call.options.before)


@_register_command(*_LOCATIONS)
def _merge_orders(call: _Call) -> None:
    """Merge the order feed into the table of current orders."""
    current_state.merge_order_delivery(call.inputs.read("order_feed"), call.warehouse)


@_register_command(*_LOCATIONS, *_SELECTION)
def _merge_asins(call: _Call) -> DataFrame:
    """Merge re-run days into the table of current product sales."""
    runs = call.selection.apply(call.inputs.read("asin_daily_history"))
    return current_state.merge_asin_runs(runs, call.warehouse)


@_register_command(*_LOCATIONS, *_SELECTION)
def _active_products(call: _Call) -> DataFrame:
    """Refresh the daily sketches of the products that sold, and estimate their number."""
    return refresh_active_products(call.inputs, call.warehouse, call.selection)


@_register_command(*_LOCATIONS)
def _backtest_demand(call: _Call) -> DataFrame:
    """Forecast the last stored week, and record the errors."""
    return training.backtest_demand_forecast(call.inputs, call.warehouse)


@_register_command(*_LOCATIONS)
def _cluster_sellers(call: _Call) -> DataFrame:
    """Group sellers by their weekly rhythm, and record each group's profile."""
    return training.cluster_weekday_demand(call.inputs, call.warehouse)


@_register_command(*_LOCATIONS, "--cutoff")
def _train_cancellations(call: _Call) -> DataFrame:
    """Train, save and test the model of cancellation risk."""
    cutoff = datetime.combine(call.options.cutoff, time(), UTC)
    return training.train_cancellation_risk(call.inputs, call.warehouse, cutoff)


@_register_command(*_LOCATIONS, *_SELECTION)
def _score_cancellations(call: _Call) -> DataFrame:
    """Give the orders of the selected days their risk of cancellation, from the saved model."""
    return training.score_cancellation_risk(call.inputs, call.warehouse, call.selection)


@_register_command(*_STREAMING, "--from-landing", "--post")
def _stream_daily_sales(call: _Call) -> DataFrame:
    """Refresh the daily sales tables as responses land."""
    ledgers = [COUNTRY_SALES_LEDGER, PRODUCT_SALES_LEDGER] if call.options.post else []
    refresh = sales.DailyRefresh(
        call.inputs.marketplaces, call.warehouse, ledgers=ledgers
    )
    refresh.run(call.follow("sync_runs"), call.follow_responses(), call.options.every)
    return refresh.current_days()


@_register_command(*_STREAMING, "--from-landing", "--post")
def _stream_inventory(call: _Call) -> DataFrame:
    """Refresh the stock snapshots as responses land."""
    ledgers = [STOCK_LEDGER] if call.options.post else []
    refresh = inventory.InventoryRefresh(
        call.inputs.marketplaces, call.warehouse, ledgers=ledgers
    )
    refresh.run(call.follow("sync_runs"), call.follow_responses(), call.options.every)
    return refresh.current_pools()


@_register_command(*_STREAMING)
def _stream_country_sales(call: _Call) -> DataFrame:
    """Keep the current country sales as runs are appended to the history."""
    appended = call.follow("daily_agg_history")
    return sales.maintain_latest_country_sales(
        appended, call.warehouse, call.options.every
    )


@_register_command(*_STREAMING)
def _stream_new_orders(call: _Call) -> DataFrame:
    """Emit every order once."""
    feed = call.follow("order_feed")
    marks = call.inputs.read("orders_checkpoint")
    marketplaces = call.inputs.marketplaces
    return orders.emit_new_orders(
        feed, marks, marketplaces, call.warehouse, call.options.every
    )


@_register_command(*_STREAMING)
def _stream_order_counts(call: _Call) -> DataFrame:
    """Keep live order counts per country and day."""
    feed = call.follow("order_feed")
    marketplaces = call.inputs.marketplaces
    return orders.maintain_live_order_counts(
        feed, marketplaces, call.warehouse, call.options.every
    )


@_register_command(*_STREAMING)
def _stream_order_lines(call: _Call) -> DataFrame:
    """Flag the orders whose lines did not arrive within an hour."""
    feed = call.follow("order_feed")
    lines = call.follow("order_lines")
    return orders.match_orders_with_lines(
        feed, lines, call.warehouse, call.options.every
    )


@_register_command(*_STREAMING)
def _stream_api_health(call: _Call) -> DataFrame:
    """Keep the API's error rates over a sliding hour."""
    responses = call.follow("api_responses")
    return api_health.maintain_error_rates(
        responses, call.warehouse, call.options.every
    )


@_register_command(*_STREAMING)
def _stream_stock(call: _Call) -> DataFrame:
    """Turn stock snapshots into sold-out and restocked events."""
    snapshots = call.follow("stock_history")
    return stock.maintain_stock_transitions(
        snapshots, call.warehouse, call.options.every
    )
