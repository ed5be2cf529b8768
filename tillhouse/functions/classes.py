"""Classification rules for sales and stock lines. Nulls never match a condition, so they fall back to the default."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    upper,
    when,
)

from tillhouse.codes import OWNED_GROUP_NAMES, SERVICES

# Reporting levels.
CORE_RETAIL = "L-1"
CONCESSIONS = "L-2"
INTERCOMPANY = "L-3"

# Item group codes and their labels.
ITEM_GROUP_NAMES = {
    "N": "NORMAL PURCHASE",
    "I": "PURCHASE FOREIGN",
    "C": "CONSIGNMENT",
    "D": "CONCESSION",
    "H": "DROP-SHIPPING",
    "S": "SERVICE",
}

# Item groups by reporting level.
CORE_GROUPS = ("C", "N", "I", "H")
CONCESSION_GROUPS = ("D", "S")
TICKETING_GROUP = "T"
INTERCOMPANY_GROUPS = ("M", "F", "INTERCO")

# Subclasses of the services department that count as core retail.
CORE_SERVICES = ("NAJM CARD", "MAGAZINES")

# Departments of the TECH division.
TECH_DEPARTMENTS = ("MUSIC", "ELECTRONICS", "GAMING")

# Companies that report under the country of another company.
HOST_COUNTRIES = {"KAT": "OMN"}

# The product attributes that ``sales_level`` reads.
LEVEL_ATTRIBUTES = ("department", "subclass", "vendorgroup")


def _map_codes(code: Column, mapping: dict[str, str]) -> Column:
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, code), code)


def is_intercompany(warehouseid: Column) -> Column:
    """Return whether a warehouse ID is in a range reserved for intercompany trade."""
    return (
        warehouseid.endswith("90")
        | warehouseid.endswith("99")
        | warehouseid.startswith("491")
    )


def sales_level() -> Column:
    """Derive a sales line's reporting level from its ``warehouseid`` and the product's ``LEVEL_ATTRIBUTES``.

    Intercompany trade takes precedence. Otherwise, services are classified by subclass and goods by item group;
    ticketing is a concession unless it is a core service. All other lines default to core retail.
    """
    item_group = col("vendorgroup")
    is_service = col("department") == SERVICES
    is_concession = (
        when(
            is_service & col("subclass").isNotNull(),
            ~col("subclass").isin(*CORE_SERVICES),
        )
        .when(item_group == TICKETING_GROUP, True)
        .otherwise(~is_service & item_group.isin(*CONCESSION_GROUPS))
    )
    return (
        when(
            is_intercompany(col("warehouseid")) | item_group.isin(*INTERCOMPANY_GROUPS),
            INTERCOMPANY,
        )
        .when(is_concession, CONCESSIONS)
        .otherwise(CORE_RETAIL)
    )


def item_group_name(code: Column | str) -> Column:
    """Map an item group code to its label, ignoring case. Unmapped values, including labels, are only upper-cased."""
    return _map_codes(upper(code), ITEM_GROUP_NAMES)


def stock_level() -> Column:
    """Derive a stock line's reporting level from its own ``storetype`` and ``itemgroupname`` (code or label)."""
    is_core = item_group_name("itemgroupname").isin(
        [ITEM_GROUP_NAMES[code] for code in CORE_GROUPS]
    )
    return (
        when(col("storetype") == "InterCompany", INTERCOMPANY)
        .when(is_core, CORE_RETAIL)
        .otherwise(CONCESSIONS)
    )


def is_owned_stock() -> Column:
    """Return whether a stock line holds retailer-owned goods. ``itemgroupname`` must already be mapped to a label."""
    return col("itemgroupname").isin(*OWNED_GROUP_NAMES) & (
        col("department") != SERVICES
    )


def division(department: Column) -> Column:
    """Map an upper-cased department to ``'TECH'`` or ``'LIFESTYLE'``."""
    return when(department.isin(*TECH_DEPARTMENTS), "TECH").otherwise("LIFESTYLE")


def country(company: Column) -> Column:
    """Map an upper-cased company code to its reporting country."""
    return _map_codes(company, HOST_COUNTRIES)
