"""Marketplace settings: the countries, time zone and inventory pool of each scope."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.scopes import UNKNOWN_COUNTRY

# Sanity limit: there is one marketplace per country, so a larger table cannot be valid settings.
MAX_MARKETPLACES = 500


class Marketplace(NamedTuple):
    """Settings for a single marketplace."""

    marketplace_id: str
    scope: str
    country: str
    time_zone: str
    inv_pool: str


# Amazon's published marketplace IDs for Europe and North America, with their default scopes.
STANDARD_MARKETPLACES = [
    Marketplace("A1PA6795UKMFR9", "EU", "DE", "Europe/Berlin", "DE"),
    Marketplace("A13V1IB3VIYZZH", "EU", "FR", "Europe/Berlin", "DE"),
    Marketplace("APJ6JRA9NG5V4", "EU", "IT", "Europe/Berlin", "DE"),
    Marketplace("A1RKKUPIHCS9HS", "EU", "ES", "Europe/Berlin", "DE"),
    Marketplace("A1805IZSGTT6HS", "EU", "NL", "Europe/Berlin", "DE"),
    Marketplace("A2NODRKZP88ZB9", "EU", "SE", "Europe/Berlin", "DE"),
    Marketplace("A1C3SOZRARQ6R3", "EU", "PL", "Europe/Berlin", "DE"),
    Marketplace("A1F83G8C2ARO7P", "UK", "UK", "Europe/London", "UK"),
    Marketplace("ATVPDKIKX0DER", "NA", "US", "America/Los_Angeles", "US"),
    Marketplace("A2EUQ1WTGCTBG2", "NA", "CA", "America/Los_Angeles", "US"),
    Marketplace("A1AM78C64UM0Y8", "NA", "MX", "America/Los_Angeles", "US"),
]


class Marketplaces:
    """Marketplace settings lookups, exposed as column expressions.

    The settings do not grow with the data, so they are compiled into constant maps. Lookups
    need no join and work the same way in batch and streaming jobs.
    """

    def __init__(self, marketplaces: Iterable[Marketplace]) -> None:
        self._all = sorted(marketplaces)
        self._scopes: dict[str, list[dict[str, str]]] = {}
        for entry in self._all:
            self._scopes.setdefault(entry.scope, []).append(entry._asdict())

    @classmethod
    def from_table(cls, df: DataFrame) -> Marketplaces:
        """Load the settings from a table with the columns of :class:`Marketplace`."""
        rows = df.select(*Marketplace._fields).take(MAX_MARKETPLACES + 1)
        if len(rows) > MAX_MARKETPLACES:
            raise ValueError(f"expected at most {MAX_MARKETPLACES} marketplaces")
        return cls(Marketplace(*row) for row in rows)

    def require_scopes(self, scopes: Iterable[str]) -> None:
        """Raise ``ValueError`` if any scope is unknown. Matching is case-insensitive."""
        for scope in scopes:
            if scope.upper() not in self._scopes:
                known_scopes = ", ".join(sorted(self._scopes))
                raise ValueError(
                    f"unknown scope {scope!r}; expected one of {known_scopes}"
                )

    def ids(self, scope: str) -> list[str]:
        """Return the marketplace IDs of a scope (case-insensitive). The scope must exist."""
        self.require_scopes([scope])
        return [entry["marketplace_id"] for entry in self._scopes[scope.upper()]]

    def of_scope(self, scope: Column | str = "scope") -> Column:
        """The scope's marketplace ids with their countries; null for an unknown scope."""
        value_type = "array<struct<marketplace_id: string, country: string>>"
        return _map_lookup(self._scopes, scope, value_type)

    def knows_scope(self, scope: Column | str = "scope") -> Column:
        """Check whether the scope has at least one marketplace."""
        return self.of_scope(scope).isNotNull()

    def country(
        self, scope: str = "scope", marketplace_id: str = "marketplace_id"
    ) -> Column:
        """Look up the marketplace's country; UNK if it is unknown or belongs to another scope."""
        countries = {entry.marketplace_id: entry.country for entry in self._all}
        in_scope = self.scope(marketplace_id) == F.col(scope)
        return F.when(in_scope, _map_lookup(countries, marketplace_id)).otherwise(
            UNKNOWN_COUNTRY
        )

    def scope(self, marketplace_id: Column | str = "marketplace_id") -> Column:
        """Look up the marketplace's scope; null for an unknown marketplace."""
        return _map_lookup(
            {entry.marketplace_id: entry.scope for entry in self._all}, marketplace_id
        )

    def time_zone(self, scope: Column | str = "scope") -> Column:
        """The scope's time zone; UTC for an unknown scope."""
        time_zones = {entry.scope: entry.time_zone for entry in self._all}
        return F.coalesce(_map_lookup(time_zones, scope), F.lit("UTC"))

    def supplying_pool(self, scope: Column | str = "scope") -> Column:
        """The stock pool that supplies the scope's sales; null for an unknown scope."""
        return _map_lookup({entry.scope: entry.inv_pool for entry in self._all}, scope)

    def id_of_country(self, country: Column | str) -> Column:
        """Look up the marketplace ID of a country, or of the inventory pool named after it."""
        return _map_lookup(
            {entry.country: entry.marketplace_id for entry in self._all}, country
        )


def _map_lookup(
    mapping: Mapping, key: Column | str, value_type: str = "string"
) -> Column:
    # Values must not be maps: Spark cannot compare them, which would prevent shuffle reuse.
    map_literal = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return F.try_element_at(map_literal, key)
