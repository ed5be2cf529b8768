import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table
from tests.support.results import collect_rows
from tillhouse.llm.syncmers import Syncmers, compare_texts, fingerprint_documents

PAIRS_SCHEMA = "id int, text string, others array<string>"


def random_text(seed, count):
    return "".join(
        random.Random(seed).choices("abcdefghijklmnopqrstuvwxyzé漢🙂 ", k=count)
    )


def smer_hash(smer):
    value = 0
    for character in smer:
        value = (value + ord(character)) * 0x9E3779B1 % 2**32
        value ^= value >> 15
    return value


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab🙂 ", max_size=60), max_size=5))
def test_anchors_are_closed_syncmers(texts):
    for text, fingerprint in zip(
        texts,
        Syncmers(k=7, s=3).fingerprints(pa.array(texts, pa.string())),
        strict=True,
    ):
        expected = {0} if len(text) < 11 else set()
        for pos in range(len(text) - 6):
            hashes = [
                smer_hash(text[start : start + 3]) for start in range(pos, pos + 5)
            ]
            expected |= {pos} if min(hashes) in (hashes[0], hashes[-1]) else set()
        assert fingerprint.positions.tolist() == sorted(expected) != []
        assert (np.diff(fingerprint.positions) <= 4).all()


def test_passage_anchors_are_context_independent(spark):
    passage = random_text(0, 300)
    docs = documents(
        spark, [(1, passage), (2, random_text(1, 77) + passage + random_text(2, 50))]
    )
    (_, standalone), (_, embedded) = collect_rows(
        fingerprint_documents(docs), "doc_id", "anchors"
    )
    assert list(map(tuple, standalone)) == [
        (pos - 77, value) for pos, value in embedded if 77 <= pos <= 77 + 300 - 16
    ]


def test_fingerprints_all_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice"), (None, "no id")]
    actual = collect_rows(
        fingerprint_documents(documents(spark, rows, "anchors", "digest"))
    )
    assert len(actual) == len(rows) and all(anchors for _, anchors, _ in actual)
    assert (
        actual[0][2] == actual[1][2]
        and len({digest for *_, digest in actual}) == len(rows) - 2
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_locates_moved_passages(spark):
    first = random_text(0, 600)
    second = random_text(1, 400_000)
    rows = [
        (
            1,
            first + second,
            [
                second + random_text(2, 100) + first,
                random_text(3, 5000),
                first + second[:199_700],
            ],
        )
    ]
    moved, unrelated, truncated = (
        compare_texts(table(spark, PAIRS_SCHEMA, rows)).first().matches
    )
    assert [start - other_start for start, other_start, _ in moved.passages] == [
        -400_100,
        600,
    ]
    assert [length for *_, length in moved.passages] == pytest.approx(
        [600, 400_000], abs=20
    )
    assert [moved.likeness, unrelated.likeness, truncated.likeness] == pytest.approx(
        [1, 0, 2 / 3], abs=0.01
    )


def test_identical_texts_match_and_extra_columns_pass_through(spark):
    rows = [
        *(
            (i, text, [text or "", "something else"])
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (50, "x", None),
    ]
    result = compare_texts(
        table(spark, PAIRS_SCHEMA, [*rows, (None, "", [None])]).withColumn(
            "digest", lit("clash")
        )
    )
    *actual, no_candidates_row, null_id_row = collect_rows(result)
    assert (
        result.columns == ["id", "digest", "matches"]
        and no_candidates_row[2] == []
        and null_id_row[2][0].likeness == 1
    )
    assert all(
        (same.digest, same.likeness, other.likeness) == (digest, 1, 0)
        for _, digest, (same, other) in actual
    )
    assert compare_texts(table(spark, PAIRS_SCHEMA, [])).isEmpty()
