"""Build small raw tables from dictionaries. Omitted columns get their default value, or null if there is none."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.schemas import ALL_SCHEMAS

# Maps each schema type to its Arrow type and a parser for test values given as strings or plain numbers.
TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(18,4)": (pa.decimal128(18, 4), Decimal),
    "decimal(9,4)": (pa.decimal128(9, 4), Decimal),
}

_MOVEMENT = {
    "transdate": "2026-10-15",
    "sinkcreatedon": "2026-10-15",
    "companyid": "uae",
    "locationkey": 1,
    "productkey": 1,
}
_PERIOD = {"finyear": "2026-27", "finmonth": "Oct"}
DEFAULTS = {
    "factsales": {**_MOVEMENT, "transactionid": "T1", "qty": 1, "netsales": 100},
    "factinventory": {**_MOVEMENT, "warehouseid": "401", "netqty": 1},
    "factpurchaseorder": {
        "purchid": "PO1",
        "companyid": "uae",
        "storekey": 1,
        "productkey": 1,
    },
    "factscr": {
        **_PERIOD,
        "dataareaid": "uae",
        "warehouse": "401",
        "itemid": "P1",
        "producttype": 1,
    },
    "factstock": {
        **_PERIOD,
        "feed": "current",
        "company": "uae",
        "warehouseid": "401",
        "storetype": "Store",
        "productkey": 1,
        "productid": "P1",
    },
    "factforecast": {"modelrun": "backtest", "warehouseid": "401"},
    "itemprice": {
        "dataareaid": "uae",
        "itemid": "P1",
        "modifieddatetime": "2026-01-01",
    },
    "dimproduct": {
        "companyid": "Uae",
        "productid": "P1",
        "hir1": "Toys",
        "vendorgroup": "N",
        "producttype": "0",
        "itemmodelgroup": "AVG",
        "pgdescription": "ACTIVE",
    },
    "dimstore": {"warehouseid": "401", "companyid": "UAE", "storetype": "Store"},
    "dimexchangerate": {"companyid": "UAE", "exchangeratenew": "0.5"},
}

# Dimension tables that get one default row unless a test overrides them.
_PREPOPULATED_TABLES = ("dimproduct", "dimstore", "dimexchangerate")


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping of column names to declared types for a raw table."""
    tokens = [token.removesuffix(",") for token in ALL_SCHEMAS[table].split()]
    return dict(zip(tokens[::2], tokens[1::2]))


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a raw table to a Parquet file. A leading ID column defaults to the 1-based row number."""
    schema = get_column_types(table)
    first_col = next(iter(schema))
    records = []
    for i, row in enumerate(rows, start=1):
        assert set(row) <= set(
            schema
        ), f"{table} has no column {set(row) - set(schema)}"
        records.append(
            {
                **({first_col: i} if schema[first_col] == "bigint" else {}),
                **DEFAULTS.get(table, {}),
                **row,
            }
        )
    arrays = {}
    for name, dtype in schema.items():
        pa_type, parse = TYPES[dtype]
        arrays[name] = pa.array(
            [
                None if row.get(name) is None else parse(str(row[name]))
                for row in records
            ],
            pa_type,
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables. Omitted tables are empty, except for one default product, store and exchange rate."""
    assert set(tables) <= set(ALL_SCHEMAS)
    for name in ALL_SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            tables.get(name, [{}] if name in _PREPOPULATED_TABLES else []),
        )
    return str(folder)
