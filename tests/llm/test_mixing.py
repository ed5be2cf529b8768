import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import table
from tests.support.results import (
    collect_as_dict,
    get_physical_plan,
    collect_rows,
    settings,
)
from tillhouse.llm.inputs import read_table
from tillhouse.llm.mixing import mix_sources, schedule_blocks
from tillhouse.llm.queries import low_discrepancy_mix, training_mix
from tillhouse.llm.rows import BROADCAST_ROWS_SETTING

SCHEMA = "doc_id long, source string, text string"


def expected_mix_targets(sizes):
    """Compute target word counts per source, capping and redistributing the budget until none exceeds its limit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_schedule_follows_van_der_corput_sequence_over_cumulative_shares(spark):
    block_counts = [700, 0, 1, 250, 349]
    block_sources = [
        rank for rank, count in enumerate(block_counts) for _ in range(count)
    ]
    points = (int(f"{i:011b}"[::-1], 2) for i in range(2048))
    seen, expected = Counter(), []
    for slot, rank in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((slot, rank, seen[rank]))
        seen[rank] += 1
        assert all(
            abs(seen[rank] - (slot + 1) * count / len(block_sources)) < 5
            for rank, count in enumerate(block_counts)
        )
    sources = table(
        spark,
        "source_rank long, words long",
        [(rank, 10 * count) for rank, count in enumerate(block_counts)],
    )
    assert collect_rows(schedule_blocks(sources, 10)) == expected


def test_target_and_sampled_word_counts_with_edge_case_rows(spark, never_broadcast):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "Z", "a", "é", "￿", "🙂", None]
    rows = [(i, rng.choice(sources), "w w\t" * rng.randint(0, 60)) for i in range(300)]
    rows += [(300, "mute", None), (301, "mute", " "), (302, "a", "long " * 50_000)]
    colliding_cols = {
        name: lit("clash") for name in ("size", "weight", "target", "key", "words")
    }
    docs = table(spark, SCHEMA, [*rows, rows[0], (None, "a", "no id")]).withColumns(
        colliding_cols
    )
    actual = {row.doc_id: row for row in training_mix(docs).taken().collect()}

    sizes, sampled_words = Counter(), Counter()
    for doc_id, source, text in rows:
        assert (
            actual[doc_id].size
            == len((text or "").encode().split())
            >= actual[doc_id].taken / 2
        )
        sizes[source] += actual[doc_id].size
        sampled_words[source] += actual[doc_id].taken
    targets = expected_mix_targets(sizes)
    assert len(actual) == len(rows) and dict(sampled_words) == pytest.approx(
        targets, abs=0.5
    )
    for doc_id, source, _ in rows:
        assert (actual[doc_id].source_size, actual[doc_id].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )


def test_blocks_are_full_and_deterministic_for_a_given_seed(spark):
    docs = table(
        spark, SCHEMA, [(i, "abc"[i % 3], "w " * (1 + i % 40)) for i in range(150)]
    )
    weight = when(col("source") == "a", 3).when(col("source") == "b", 1)

    def collect_spans(df, seed):
        return collect_rows(
            mix_sources(
                df, weight, budget_share=0.8, max_epochs=2.5, block_words=16, seed=seed
            ).spans
        )

    spans = collect_spans(docs, 0)
    words_by_slot = defaultdict(int)
    last_slot_by_source = {}
    for slot, position, rank, _, _, words in spans:
        assert position == words_by_slot[slot]
        words_by_slot[slot] += words
        last_slot_by_source[rank] = slot
    assert list(words_by_slot) == list(range(len(words_by_slot))) and set(
        last_slot_by_source
    ) == {0, 1}
    assert all(
        words == 16
        for slot, words in words_by_slot.items()
        if slot not in last_slot_by_source.values()
    )
    assert collect_spans(docs.repartition(7), 0) == spans != collect_spans(docs, 1)


def test_resample_rounds_to_whole_documents_and_avoids_shuffle(spark, never_broadcast):
    rng = random.Random(0)
    sources = ["hot"] * 15 + [None, "", *map(str, range(28))]
    rows = [
        (i, rng.choice(sources), " w" * rng.randint(0, 9) + " ") for i in range(600)
    ] + [(600, "mute", None)]
    colliding_cols = {name: lit("clash") for name in ("key", "row", "epoch", "end")}
    docs = table(spark, SCHEMA, [*rows, rows[0], (None, "hot", "no id")]).withColumns(
        colliding_cols
    )
    mix = mix_sources(
        docs, col("source_rank") % 5, budget_share=1.2, max_epochs=3.5, seed=7
    )
    word_counts = collect_rows(mix.taken().where("size > 0"), "doc_id", "size", "taken")
    expected = [
        rows[doc_id]
        for doc_id, size, words in word_counts
        for _ in range((2 * words + size) // (2 * size))
    ]
    assert collect_rows(mix.resample(docs), "doc_id", "source", "text") == expected
    with settings(spark, {BROADCAST_ROWS_SETTING: "40"}):
        resampled_df = mix.resample(docs)
    assert (
        resampled_df.columns == docs.columns
        and collect_rows(resampled_df, "doc_id", "source", "text") == expected
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(resampled_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_no_words_from_empty_input_or_null_text(spark, rows):
    assert collect_as_dict(
        training_mix(table(spark, SCHEMA, rows)).taken(), "doc_id", "taken"
    ) == {row[0]: 0 for row in rows}


def test_mixes_sample_documents_without_python_udfs(spark, sample_folder):
    result = low_discrepancy_mix(spark, sample_folder)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    by_source = result.join(
        read_table(spark, sample_folder, "documents"), "doc_id"
    ).groupBy("source")
    totals = by_source.agg(F.sum("size"), F.sum("taken")).collect()
    targets = expected_mix_targets({source: size for source, size, _ in totals})
    assert {
        source: sampled_words for source, _, sampled_words in totals
    } == pytest.approx(targets, abs=0.5)
