"""Generate a synthetic warehouse of dirty, edge-case test data.

Values are sampled from short lists of boundary cases to produce key collisions, dates on range boundaries and
tied amounts. Every nullable column is sometimes null, and the facts are skewed: one product has a third of the rows.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support.tables import get_column_types, write_tables

NON_NULL_COLUMNS = {
    "factinventory": "companyid netqty sinkcreatedon transdate",
    "factsales": "companyid netsales qty sinkcreatedon transactionid transdate",
    "factpurchaseorder": "companyid purchid",
    "factscr": "finmonth finyear",
    "factstock": "company feed finmonth finyear",
    "factforecast": "forecastdate modelrun",
    "itemprice": "dataareaid itemid modifieddatetime",
    "dimproduct": "companyid productid",
    "dimstore": "companyid warehouseid",
}
ROW_COUNTS = {
    "factinventory": 4000,
    "factsales": 4000,
    "factpurchaseorder": 300,
    "factscr": 600,
    "factstock": 1500,
    "factforecast": 200,
    "itemprice": 500,
    "dimproduct": 120,
    "dimstore": 18,
    "dimlfl": 16,
    "reportheader": 6,
    "dimprovision": 30,
    "dimhardware": 4,
}
TABLES_WITH_DUPLICATES = (
    "factinventory",
    "factsales",
    "factforecast",
    "dimlfl",
    "reportheader",
)

COMPANIES = ["UAE", "UAE", "QAT", "QAT", "KAT", "EGP", "BAH", " UAE"]
WAREHOUSES = [
    "401",
    "402",
    "403",
    "404",
    "405",
    "301",
    "302",
    "496",
    "490",
    "399",
    "49101",
    "49104",
    "",
    "490 ",
]
GROUPS = ["N", "N", "N", "I", "I", "C", "H", "D", "S", "T", "M", "INTERCO", "n", ""]
DEPARTMENTS = [
    "MUSIC",
    "Music",
    "BOOKS",
    "GAMING",
    "Electronics",
    "SERVICES",
    "services",
    "TOYS",
    "",
]
BOUNDARY_DATES = """
    2023-12-31 2024-01-31 2024-02-01 2024-02-29 2024-10-31 2024-11-01 2024-11-30 2025-01-31 2025-02-01 2025-02-28
    2025-03-01 2025-08-31 2025-09-01 2025-10-30 2025-10-31 2025-11-01 2026-01-31 2026-02-01 2026-05-03 2026-05-04
    2026-08-01 2026-08-02 2026-08-03 2026-08-31 2026-09-01 2026-09-15 2026-09-16 2026-09-17 2026-09-30 2026-10-01
    2026-10-16 2026-10-29 2026-10-30 2026-10-31 2026-11-01 2027-01-31 2027-02-01""".split()
TIMES = ["00:00:00", "00:00:00", "13:00:00", "23:59:59.999999"]
AMOUNTS = [
    0,
    0,
    1,
    2,
    -1,
    -2,
    5,
    18,
    21,
    100,
    -100,
    200,
    "0.99",
    "0.9901",
    "0.0001",
    "-0.3333",
    "12345.6789",
]
QUANTITIES = [0, 1, 1, 2, 3, 5, 12, -1, -1, -2, -3, -5, -12, "0.5", "-2.0001"]
TEXTS = [
    "a",
    "A",
    "b",
    "",
    "  ",
    " padded ",
    'say "so", twice',
    "two\nlines",
    "naïve 店",
    "n/a",
    "back\\slash",
]

CHOICES = {
    "warehouseid warehouse inventlocationid": WAREHOUSES,
    "storecode": ["401", " 402 ", "403", "404", "405", "301", "999"],
    "productid itemid": [f"P{number}" for number in range(20)] + ["p1"],
    "vendorgroup itemgroupid ltitemgroupid ltitemgroupid_it": GROUPS,
    "itemgroupname": ["NORMAL PURCHASE"] * 3
    + ["PURCHASE FOREIGN", "Normal Purchase", "N", "i", "c", "S", " N", "X"],
    "hir1 deptname department": DEPARTMENTS,
    "hir2 subdeptname": ["VINYL", "CDS", "POSTERS"],
    "hir4 subclassname subclass": [
        "IPHONE",
        "MAGAZINES",
        "NAJM CARD",
        "TABLETS",
        "CABLES",
        "PADS",
        "iphone",
    ],
    "storetype": ["Store"] * 6
    + ["InterCompany", "Demo", "Defective", "Ticketing", "RTV", "demo"],
    "sourcemovement": [
        "Purchase",
        "Sales",
        "TransferOut",
        "TransferIn",
        "StockAdjustment",
        "OtherMovement",
        "sales",
    ],
    "finyear": ["2026-27"] * 12
    + ["2025-26", "2025-26", "2026-28", "2026-27\n", "", "-001-00"],
    "finmonth": [
        "OCT",
        "Oct",
        "Oct",
        "oct",
        "Sep",
        "AUG",
        "Jun",
        "Feb",
        "Jan",
        "October",
        "",
    ],
    "feed": ["current", "current", "monthly", "monthly", "ageing", "Current"],
    "modelrun": ["backtest", "live", "Live"],
    "eventtype": [
        "new",
        "New",
        "Reno",
        "RENO",
        "reno",
        "Closure",
        "Closure",
        "tempstore",
        "Relocation",
    ],
    "typeperiod": ["TY", "ty", "LY"],
    "itemmodelgroup": ["AVG", "AVG", "FIFO"],
    "productlifecyclestateid popgradeno": ["1", "2", "3"],
    "pgdescription": ["ACTIVE", "ACTIVE", "DELISTED", "delisted"],
    "accountcode": ["1", "1", "1", "Group"],
    "accountrelation": ["400", "7000", "500"],
    "todate": ["2154-12-31", "1900-01-01", "2026-01-01"],
    "inventdimid reportname": ["D1", "D2"],
    "category": [
        "1 - LIFESTYLE Categories",
        "3 - TECH (HARDWARE Categories)",
        "4 - TECH (Other Categories)",
        "books",
    ],
    "approvalstatus": [30, 40, 50],
    "purchstatus returnstatus isincremental": [1, 1, 1, 0],
    "isdeleted ishardware intercompanyorder": [0] * 12 + [1],
}
CHOICES_BY_COLUMN = {
    name: values for names, values in CHOICES.items() for name in names.split()
}
CHOICES_BY_TYPED_COLUMN = {
    ("purchasetype", "string"): [
        "Purchase Order",
        "Purchase Order",
        "Return Order",
        "purchase order",
    ],
    ("purchasetype", "int"): [3, 3, 4],
    ("producttype", "string"): ["0", "0", "1"],
}


def _day(rng: random.Random) -> str:
    return (
        rng.choice(BOUNDARY_DATES)
        if rng.random() < 0.6
        else str(date(2025, 1, 1) + timedelta(rng.randrange(680)))
    )


def _random_value(rng: random.Random, name: str, dtype: str):
    if (name, dtype) in CHOICES_BY_TYPED_COLUMN:
        return rng.choice(CHOICES_BY_TYPED_COLUMN[name, dtype])
    if name in CHOICES_BY_COLUMN:
        return rng.choice(CHOICES_BY_COLUMN[name])
    if dtype == "timestamp_ntz":
        return f"{_day(rng)} {rng.choice(TIMES)}"
    if dtype == "date":
        return _day(rng)
    if dtype.startswith("decimal"):
        return rng.choice(QUANTITIES if "qty" in name else AMOUNTS)
    return {
        "string": rng.choice(TEXTS),
        "int": rng.randrange(5),
        "bigint": rng.randint(1, 20),
    }[dtype]


def _random_row(rng: random.Random, table: str, row_number: int) -> dict:
    column_types = get_column_types(table)
    first_col = next(iter(column_types))
    row = {
        name: _random_value(rng, name, dtype) for name, dtype in column_types.items()
    }
    product_key = (
        row_number
        if table == "dimproduct"
        else 1 if rng.random() < 1 / 3 else rng.randint(1, 130)
    )
    company = (
        COMPANIES[product_key % len(COMPANIES)]
        if rng.random() < 0.95
        else rng.choice(COMPANIES)
    )
    for name in row:
        if name == "productkey":
            row[name] = product_key
        elif name in ("companyid", "company", "dataareaid"):
            row[name] = rng.choice([company, company.lower(), company.title()])
        if name not in NON_NULL_COLUMNS.get(table, "").split() and rng.random() < 0.07:
            row[name] = None
    # Cap the movement dates of even-numbered products so that some stock is old enough to return.
    if table == "factinventory" and product_key % 2 == 0:
        row["transdate"] = min(
            row["transdate"], f"2026-{rng.choice(['05-04', '08-02'])} 13:00:00"
        )
    if column_types[first_col] == "bigint":
        row[first_col] = row_number
    return row


def write_dirty_tables(folder: Path, seed: int = 0) -> str:
    """Generate and write all tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    tables = {
        table: [_random_row(rng, table, n) for n in range(1, count + 1)]
        for table, count in ROW_COUNTS.items()
    }
    for table in TABLES_WITH_DUPLICATES:
        tables[table] += rng.choices(tables[table], k=len(tables[table]) // 5)
        rng.shuffle(tables[table])
    rates = {
        "UAE": "0.2815",
        "uae": "0.2725",
        "Qat": "0.2645",
        "KAT": "2.4875",
        "BAH": None,
    }
    tables["dimexchangerate"] = [
        {"companyid": code, "exchangeratenew": rate} for code, rate in rates.items()
    ]
    return write_tables(folder, **tables)
