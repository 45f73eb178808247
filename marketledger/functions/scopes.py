"""Rules derived from a run's scope: API region, inventory pools and the total row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketledger.functions.text import or_empty

# Country code for marketplaces outside the scope.
UNKNOWN_COUNTRY = "UNK"

# Only this scope has a total row, identified by this country code and marketplace id.
TOTAL_SCOPE = "EU"
TOTAL_COUNTRY = "EU"
ALL = "__ALL__"

# Fulfilment-centre (FBA) pools fetched by an inventory run, keyed by scope.
FBA_POOLS = {"EU": ["DE", "UK"], "UK": ["UK"], "NA": ["US"]}

# Bulk warehouse (AWD) inventory: its pool, the scope that fetches it and the pool it replenishes.
AWD_POOL = "US_AWD"
AWD_SCOPE = "NA"
AWD_SUPPLIED_POOL = "US"

# Additional scopes served by each API region. Unlisted scopes map to a region of the same name.
REGION_MEMBERS = {"EU": ["UK"], "NA": ["US", "CA", "MX", "BR", ""]}


def normalize_scope(scope: Column | str) -> Column:
    """Uppercase a caller-supplied scope without trimming it, treating null as empty."""
    return F.upper(or_empty(scope))


def api_region(scope: Column | str) -> Column:
    """Return the API region that serves a scope."""
    region = scope = normalize_scope(scope)
    for region_name, region_scopes in REGION_MEMBERS.items():
        region = F.when(scope.isin(region_scopes), region_name).otherwise(region)
    return region


def fba_pools(scope: Column) -> Column:
    """Return the FBA pools of a scope, or an empty array if the scope is unknown."""
    pools = F.array().cast("array<string>")
    for scope_name, scope_pools in FBA_POOLS.items():
        pools = F.when(scope == scope_name, F.lit(scope_pools)).otherwise(pools)
    return pools


def is_total_row() -> Column:
    """Check whether a daily country sales row has both total-row sentinel values."""
    return (F.col("country_code") == TOTAL_COUNTRY) & (F.col("marketplace_id") == ALL)


def is_country_row() -> Column:
    """Check whether a daily country sales row has neither total-row sentinel value."""
    return (F.col("country_code") != TOTAL_COUNTRY) & (F.col("marketplace_id") != ALL)
