from datetime import date

from tests.support.results import collect_rows
from tillhouse.plans.fact_audit import audit_transaction_fact
from tillhouse.plans.transaction_fact import build_transaction_fact
from tillhouse.sources.stored import StoredTable


def line(recid, day, **overrides):
    return {"recid": recid, "transdate": f"2026-10-{day:02d}", **overrides}


def test_audit_detects_missing_duplicate_changed_and_extra_rows(
    spark, folder_of, tmp_path, target
):
    source = [
        line(1, 1),
        line(1, 1),
        line(2, 2),
        line(3, 2),
        line(4, 2, ltbasesalesprice=0),
        line(5, 4),
    ]
    faulty = [
        line(1, 1),
        line(2, 2),
        line(2, 2),
        line(3, 2, ltbasesalesprice=0),
        line(4, 2, netsales=2),
        line(9, 3),
    ]
    fact_path = str(tmp_path / "fact")
    build_transaction_fact(spark, folder_of(factsales=faulty), target=fact_path)
    assert collect_rows(
        audit_transaction_fact(
            spark, folder_of(factsales=source), fact=fact_path, target=target
        )
    ) == [
        (date(2026, 10, 1), "UAE", 1, 1, 50, 50, 0, 0, 0, 0, 0, True),
        (date(2026, 10, 2), "UAE", 3, 4, 150, 151, 1, 1, 0, 1, 2, False),
        (date(2026, 10, 3), "UAE", 0, 1, 0, 50, 0, 0, 0, 1, 0, False),
        (date(2026, 10, 4), "UAE", 1, 0, 50, 0, 0, 0, 1, 0, 0, False),
    ]
    audit_lines_df = (
        StoredTable(spark, f"{target}/fact_audit_lines")
        .read()
        .drop("trans_day", "company")
    )
    assert collect_rows(audit_lines_df) == [
        (2, 0, 1, 0),
        (3, 0, 0, 1),
        (4, 0, 0, 1),
        (5, 1, 0, 0),
        (9, 0, 1, 0),
    ]
    assert [day.day for day in spark.table("fact_audit_coverage").first()] == [
        1,
        4,
        1,
        3,
    ]
    assert StoredTable(spark, fact_path).version == 1


def test_audit_supports_plain_parquet_fact_table(spark, folder_of, tmp_path, target):
    folder = folder_of(
        factsales=[line(1, 1, netsales="0.0001")],
        dimexchangerate=[{"exchangeratenew": "0.2725"}],
    )
    build_transaction_fact(spark, folder, target=target)
    StoredTable(spark, target).read().write.parquet(f"{tmp_path}/plain")
    assert collect_rows(
        audit_transaction_fact(spark, folder, fact=f"{tmp_path}/plain"), "is_ok"
    ) == [(True,)]
