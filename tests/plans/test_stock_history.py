import csv
from datetime import date

import pytest

from tests.support.results import collect_as_dict, collect_rows
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tests.support.tables import DEFAULTS, get_column_types
from tillhouse.plans.stock_history import (
    finalise_months,
    load_stock_files,
    load_stock_history,
    take_snapshot,
)
from tillhouse.sources.stock_files import read_stock_files
from tillhouse.sources.stored import StoredTable

MONTHLY_SNAPSHOT = {
    "feed": "monthly",
    "itemgroupname": "NORMAL PURCHASE",
    "department": "Toys",
    "total_stk_qty": 1,
}
SEPTEMBER = {**MONTHLY_SNAPSHOT, "lineid": 1, "finmonth": "SEP", "total_stk_usd": 10}
CURRENT = {
    "lineid": 2,
    "itemgroupname": "n",
    "total_stk_usd": 20,
    "total_stk": 40,
    "brand": "B",
    "stockbracket": 2,
}
OCTOBER = {**MONTHLY_SNAPSHOT, "lineid": 3, "finmonth": "oct", "total_stk_usd": 21}


@pytest.fixture
def snapshot(spark, tmp_path, target):
    return lambda folder, **options: take_snapshot(
        spark, folder, history=target, backup=tmp_path / "backup", **options
    )


@pytest.fixture
def stored(spark, target):
    """Return a function that reads the stock history as a mapping of lineid to is_provisional."""
    return lambda: collect_as_dict(
        StoredTable(spark, target).read(), "lineid", "is_provisional"
    )


def test_snapshot_adds_dimension_attributes_and_dates(
    spark, folder_of, snapshot, tmp_path
):
    folder = folder_of(
        factstock=[CURRENT],
        dimstore=[{"storename": "  ", "warehousename": "Depot"}],
        dimproduct=[
            {"hir4": "NEWER", "creationdate": "2026-01-01"},
            {"hir4": "UNDATED"},
        ],
    )
    snapshot_df = snapshot(folder, as_of=date(2026, 11, 3))
    assert collect_rows(
        snapshot_df,
        "fiscalyearmonthkey",
        "source_day",
        "storename",
        "subclass",
        "itemgroupname",
    ) == [(20262709, date(2026, 10, 31), "Depot", "NEWER", "NORMAL PURCHASE")]
    assert collect_rows(snapshot_df, "brand", "stockbracket", "total_stk") == [
        ("B", 2, 40)
    ]
    assert collect_rows(StoredTable(spark, tmp_path / "backup").read(), "lineid") == [
        (2,)
    ]


def test_later_snapshot_overwrites_backup(spark, folder_of, snapshot, stored, tmp_path):
    snapshot(folder_of(factstock=[CURRENT]), as_of=date(2026, 11, 1))
    snapshot(
        folder_of(factstock=[{**CURRENT, "lineid": 7}, {**CURRENT, "lineid": 8}]),
        as_of=date(2026, 11, 2),
    )
    assert stored() == {7: True, 8: True}
    assert collect_rows(StoredTable(spark, tmp_path / "backup").read(), "lineid") == [
        (7,),
        (8,),
    ]


def test_reuse_backup_reads_existing_backup_until_next_month(folder_of, snapshot):
    snapshot(folder_of(factstock=[CURRENT]), as_of=date(2026, 11, 1))
    november_folder = folder_of(factstock=[{**CURRENT, "lineid": 7, "finmonth": "Nov"}])
    for as_of, row in {
        date(2026, 11, 2): (2, date(2026, 10, 31)),
        date(2026, 12, 1): (7, date(2026, 11, 30)),
    }.items():
        assert collect_rows(
            snapshot(november_folder, as_of=as_of, reuse_backup=True),
            "lineid",
            "source_day",
        ) == [row]


def test_month_end_snapshot_and_finalisation_recover_from_failures(
    spark, folder_of, target, snapshot, stored
):
    provisional_folder = folder_of(factstock=[SEPTEMBER, CURRENT])
    final_folder = folder_of(factstock=[SEPTEMBER, CURRENT, OCTOBER])
    september_files = load_stock_history(
        spark, provisional_folder, history=target
    ).inputFiles()
    with stop_at_commit(2), pytest.raises(SimulatedJobFailure):
        snapshot(provisional_folder)
    snapshot(provisional_folder)
    snapshot(provisional_folder)
    finalise_months(spark, provisional_folder, history=target)
    with stop_at_commit(1), pytest.raises(SimulatedJobFailure):
        finalise_months(spark, final_folder, history=target)
    assert stored() == {1: False, 2: True}

    totals_df = finalise_months(spark, final_folder, history=target).filter(
        "finmonth = 'OCT'"
    )
    assert collect_rows(totals_df, "stage", "provisional_lines", "total_stk_usd") == [
        ("final", 0, 21),
        ("provisional", 1, 20),
    ]
    assert snapshot(final_folder).isEmpty()
    assert stored() == {1: False, 3: False}
    assert StoredTable(spark, target).read([20262708]).inputFiles() == september_files


def test_invalid_periods_are_replaced_independently(
    spark, folder_of, target, snapshot, stored
):
    load_stock_history(
        spark, folder_of(factstock=[{**SEPTEMBER, "finmonth": "Sept"}]), history=target
    )
    current_rows = [
        {**CURRENT, "finmonth": "Okt"},
        {**CURRENT, "lineid": 9, "finmonth": "SEPT"},
    ]
    for _ in range(2):
        assert collect_rows(
            snapshot(folder_of(factstock=current_rows)), "lineid", "fiscalyearmonthkey"
        ) == [(2, None)]
    finalise_months(
        spark, folder_of(factstock=[{**OCTOBER, "finmonth": "OKT"}]), history=target
    )
    assert stored() == {1: False, 3: False}


def write_file(path, rows, columns=tuple(get_column_types("factstock")), line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file,
            columns,
            restval=None,
            quoting=csv.QUOTE_NOTNULL,
            lineterminator=line_end,
        )
        writer.writeheader()
        writer.writerows(
            {**DEFAULTS["factstock"], **MONTHLY_SNAPSHOT, "lineid": line_id, **row}
            for line_id, row in enumerate(rows)
        )
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, line_end):
    values = [
        None,
        "",
        " ",
        " padded ",
        '"',
        '""',
        'a "b", c',
        "two\nlines",
        "back\\",
        "\\N",
        "n/a",
        "null",
        "#1",
        "naïve 店",
    ]
    if line_end == "\n":
        values += ["two\r\nlines", "carriage\rreturn", "\n"]
    stock_df = read_stock_files(
        spark,
        write_file(
            tmp_path / "a.csv",
            [{"brand": value} for value in values],
            line_end=line_end,
        ),
    )
    assert collect_as_dict(stock_df, "lineid", "brand") == dict(enumerate(values))


def test_rejects_file_with_mismatched_header(spark, tmp_path, target):
    path = write_file(
        tmp_path / "a.csv", [{}], columns=sorted(get_column_types("factstock"))
    )
    with pytest.raises(Exception, match="a.csv"):
        load_stock_files(
            spark, path, history=target, quarantine=tmp_path / "quarantine"
        )
    assert not StoredTable(spark, target).exists


def test_invalid_rows_are_quarantined_until_period_is_reloaded(
    spark, tmp_path, target, stored
):
    # The data quality errors in these rows are synthetic.
    first_batch = [
        {"finmonth": "Sep"},
        {},
        {"total_stk_qty": "n/a", "productid": None},
        {"finmonth": "Okt", "warehouseid": None},
        {"productid": None},
        {"wac": "1,5"},
    ]
    table_paths = {"history": target, "quarantine": tmp_path / "quarantine"}
    for _ in range(2):
        counts_df = load_stock_files(
            spark, write_file(tmp_path / "first.csv", first_batch), **table_paths
        )
        assert sum(count for (count,) in collect_rows(counts_df, "line_count")) == len(
            first_batch
        )
    outcomes = collect_as_dict(
        StoredTable(spark, table_paths["quarantine"]).read(), "lineid", "outcome"
    )
    assert outcomes == {
        2: "bad_quantity",
        3: "bad_period",
        4: "missing_key",
        5: "malformed",
    }

    counts_df = load_stock_files(
        spark, write_file(tmp_path / "second.csv", [{"lineid": 9}]), **table_paths
    )
    assert stored() == {0: False, 9: False}
    assert collect_rows(counts_df, "finmonth", "outcome") == [
        ("OCT", "loaded"),
        ("OKT", "bad_period"),
        ("SEP", "loaded"),
    ]
