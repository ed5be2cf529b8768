import pytest

from tests.support.results import frame, collect_rows
from tillhouse.operators import merge
from tillhouse.operators.merge import get_new_records
from tillhouse.sources.stored import StoredTable

RECORD_SCHEMA = "recid long, month int, qty int"


@pytest.mark.parametrize(
    "broadcast_ids", [0, merge.MAX_BROADCAST_IDS], ids=["many known", "few known"]
)
def test_get_new_records_deduplicates_by_id_and_skips_existing_ids(
    spark, target, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", broadcast_ids)
    table = StoredTable(spark, target, "month")
    table.append(
        frame(spark, RECORD_SCHEMA, [(1, 1, 0), (2, 1, 0), (3, 1, 0), (3, 1, 0)])
    )
    existing_rows = [(1, 1, 0), (2, 1, 0), (2, 1, 0)]
    unique_rows = [(4, 1, None)]
    duplicate_rows = [
        (5, 1, 7),
        (5, 1, 7),
        (6, 1, 9),
        (6, 2, 8),
        (None, 1, 1),
        (None, 1, 2),
    ]
    incoming_df = frame(
        spark, RECORD_SCHEMA, [*existing_rows, *unique_rows, *duplicate_rows]
    )
    new_df = get_new_records(incoming_df, table, incoming_df.select("recid", "month"))
    assert collect_rows(new_df) == [(4, 1, None), (5, 1, 7), (6, 2, 8), (None, 1, 2)]
