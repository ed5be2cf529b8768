import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_text
from tests.support.results import collect_as_dict, collect_rows
from tillhouse.llm.dart_minhash import WeightedSets, compute_signatures
from tillhouse.llm.inputs import read_table
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillhouse.llm.prefix_filter import prefix_buckets
from tillhouse.llm.queries import dart_minhash_classes


@pytest.mark.parametrize("size, heaviest", [(1, 9), (3, 2000), (40, 6), (3000, 2)])
def test_signature_match_rate_approximates_weighted_jaccard(size, heaviest):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size, np.uint64)
    weights_a = rng.integers(1, heaviest + 1, size)
    weights_b = rng.integers(1, 2 * heaviest + 1, size)
    weighted_sets = WeightedSets(
        np.tile(elements, 2), np.append(weights_a, weights_b), np.array([size, size])
    )
    signature_a, signature_b = compute_signatures(weighted_sets, 4000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)
    assert (
        compute_signatures(weighted_sets.take(np.array([1])), 4000) == signature_b
    ).all()


def brute_force_clusters(rows):
    counts = {}
    for doc_id, text in rows:
        words = (text or "").lower().encode().split()
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    totals, clusters = {
        doc_id: shingles.total() for doc_id, shingles in counts.items()
    }, {doc_id: doc_id for doc_id in counts}
    for a, b in combinations(counts, 2):
        if clusters[a] != clusters[b] and 4 * max(totals[a], totals[b]) <= 5 * min(
            totals[a], totals[b]
        ):
            overlap = sum(
                min(counts[a][shingle], counts[b][shingle])
                for shingle in counts[a].keys() & counts[b].keys()
            )
            if 5 * overlap >= 4 * (totals[a] + totals[b] - overlap):
                low, high = sorted((clusters[a], clusters[b]))
                clusters = {
                    doc_id: low if label == high else label
                    for doc_id, label in clusters.items()
                }
    return clusters


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def generate_edge_case_texts():
    rng = random.Random(0)
    passage = generate_zipf_text(-1, 120)
    near_threshold = [
        apply_random_edits(
            generate_zipf_text(1000 + i % 3, 200), rng, rng.randint(1, 5)
        )
        for i in range(150)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_zipf_text(2000 + i, rng.randint(10, 40))}"
        for i in range(100)
    ]
    chain = [
        " ".join(generate_zipf_text(3000, 400).split()[8 * step :][:150])
        for step in range(20)
    ]
    at_threshold = [
        generate_zipf_text(4000, 44),
        generate_zipf_text(4000, 54),
        generate_zipf_text(4001, 43),
        generate_zipf_text(4001, 54),
    ]
    long_text = generate_zipf_text(5000, 100_000)
    misc_texts = [
        long_text,
        apply_random_edits(long_text, rng, 500),
        passage.upper().replace(" ", "\n"),
        "la " * 950,
        "la " * 100,
        "x y",
        "X",
    ]
    texts = [
        *near_threshold,
        *shared_prefix_texts,
        *chain,
        *at_threshold,
        *misc_texts,
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_zipf_text(6000, 30)] * (len(texts) // 2)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("tile_seats", [512, 8])
def test_clusters_match_brute_force(spark, request, tile_seats):
    if tile_seats == 8:
        request.getfixturevalue("never_broadcast")
    rows = list(enumerate(generate_edge_case_texts(), -7))
    docs = documents(
        spark,
        [*rows, rows[0], (None, rows[1][1])],
        "class_id",
        "bucket",
        "seats",
        "signature",
    )
    result = cluster_near_duplicates(docs, SimilarityConfig(tile_seats=tile_seats))
    assert collect_as_dict(result, "doc_id", "class_id") == brute_force_clusters(rows)


def test_prefix_buckets_exclude_dissimilar_texts_with_shared_passage(spark):
    # With 100 shared shingles, two texts are similar if they have at most 25 unshared shingles combined.
    passage = " ".join(f"common{i}" for i in range(104))
    suffix_lengths = {doc_id: 5 + doc_id % 60 for doc_id in range(3000)}
    rows = [
        (doc_id, " ".join([passage, *(f"{doc_id}.{i}" for i in range(n))]))
        for doc_id, n in suffix_lengths.items()
    ]
    docs = documents(spark, rows)
    similar_ids = [doc_id for doc_id, n in suffix_lengths.items() if n <= 20]
    members = prefix_buckets(docs, 5, 0.8).drop("bucket").distinct()
    assert collect_as_dict(members, "doc_id", "first") == dict.fromkeys(similar_ids, 0)
    actual = collect_as_dict(
        cluster_near_duplicates(docs, SimilarityConfig(tile_seats=64)),
        "doc_id",
        "class_id",
    )
    assert actual == {
        **{doc_id: doc_id for doc_id in suffix_lengths},
        **dict.fromkeys(similar_ids, 0),
    }


def test_keeps_one_row_per_cluster(spark):
    text = generate_zipf_text(0, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (5, None),
        (6, ""),
        (7, generate_zipf_text(1, 100)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "class_id"))
    assert collect_rows(deduped_df, "doc_id", "class_id") == [
        (2, "clash"),
        (5, "clash"),
        (7, "clash"),
    ]


def test_drops_transitive_near_duplicates_without_broadcast(spark, never_broadcast):
    words = generate_zipf_text(0, 400).split()
    chain = [(step, " ".join(words[8 * step :][:150])) for step in range(20)]
    assert collect_rows(
        drop_near_duplicates(
            documents(spark, [*chain, (20, generate_zipf_text(1, 100))])
        ),
        "doc_id",
    ) == [(0,), (20,)]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_document_clusters_match_brute_force(spark, sample_folder):
    expected = brute_force_clusters(
        collect_rows(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    )
    assert (
        collect_as_dict(
            dart_minhash_classes(spark, sample_folder), "doc_id", "class_id"
        )
        == expected
    )
