"""Business rules that determine which orders count as sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero
from marketledger.functions.reuse import built_once
from marketledger.functions.text import WHITE_SPACE, or_empty, strip

_SPACE_PATTERN = f"[{WHITE_SPACE.encode('unicode_escape').decode()}]"


def has_order_key(order: Column | None = None) -> Column:
    """Check whether the row, or the given struct, has a non-empty order id and marketplace id.

    Nulls propagate, which allows predicate pushdown to the Parquet scan.
    """
    get_field = F.col if order is None else order.getField
    return (get_field("amazon_order_id") != "") & (get_field("marketplace_id") != "")


def is_canceled(status: Column | str) -> Column:
    """Check whether the status is "canceled" or "cancelled" (case-insensitive, not trimmed)."""
    return or_empty(status).rlike(r"(?i)\A(canceled|cancelled)\z")


def is_non_amazon(channel: Column | str) -> Column:
    """Check whether the sales channel is not Amazon. A blank channel counts as Amazon."""
    return ~or_empty(channel).rlike(rf"(?i)\A{_SPACE_PATTERN}*+(amazon|\z)")


@built_once
def order_flags() -> dict[str, Column]:
    """Build ``is_canceled``, ``is_non_amazon`` and ``is_valid`` (neither) for ``withColumns``."""
    canceled = is_canceled("order_status")
    non_amazon = is_non_amazon("sales_channel")
    return {
        "is_canceled": canceled,
        "is_non_amazon": non_amazon,
        "is_valid": ~(canceled | non_amazon),
    }


def net_units(ordered: Column | str, cancelled: Column | str) -> Column:
    """Return ordered minus cancelled units, treating null as 0 and clamping the result at 0."""
    return F.greatest(or_zero(ordered) - or_zero(cancelled), F.lit(0))


def status_label(status: Column | str) -> Column:
    """Format the status for reports: trimmed with case preserved, or UNKNOWN if blank."""
    return F.coalesce(F.nullif(strip(status), F.lit("")), F.lit("UNKNOWN"))


def filters_by_update_time(filter_mode: Column | str) -> Column:
    """Check whether a filter mode selects orders by last update time instead of creation time."""
    return or_empty(filter_mode).rlike(r"(?i)\Alast")
