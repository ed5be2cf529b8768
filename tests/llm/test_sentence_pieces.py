import random

import pytest
from pyspark.sql.functions import array, array_compact, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_text, table
from tests.llm.unigram_model import write_unigram_model
from tests.support.results import collect_as_dict, collect_rows
from tillhouse.llm.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.piece_lattice import SCORE_UNIT, Vocabulary
from tillhouse.llm.queries import n_best_pieces, piece_vocabulary
from tillhouse.llm.sentence_pieces import decode_pieces, encode_n_best, segmentation


@pytest.fixture(scope="module")
def vocabulary():
    return piece_vocabulary()


def expected_n_best_scores(vocabulary, text, n):
    """Compute the top ``n`` segmentation scores by dynamic programming, keeping the top ``n`` for each prefix."""
    text = f" {text}" if text else ""
    best_scores = [[0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(end - 20, 0), end):
            piece = text[start:end].encode()
            if piece in vocabulary.ids or end - start == 1:
                ids = (
                    [vocabulary.ids[piece]]
                    if piece in vocabulary.ids
                    else vocabulary.byte_ids[list(piece)]
                )
                candidates += [
                    score + int(vocabulary.scores[ids].sum())
                    for score in best_scores[start]
                ]
        best_scores.append(sorted(candidates, reverse=True)[:n])
    return best_scores[-1]


@pytest.mark.parametrize("n", [1, 6])
def test_returns_n_best_distinct_segmentations(spark, vocabulary, n):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab e\n.é漢𝔘1", k=rng.randint(1, 30))) for _ in range(150)
    ]
    long_words = [
        "".join(rng.choices("thera", k=length)) for length in (*range(60, 70), 400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        "The quick brown fox; the quick brown fox.",
        "7",
        generate_zipf_text(0, 300),
    ]
    encoded = encode_n_best(
        documents(spark, enumerate(texts), "ids", "score"), vocabulary, n
    )
    rows = encoded.withColumn(
        "spelt", array_compact(array(*map(segmentation, range(1, n + 2))))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        expected = expected_n_best_scores(vocabulary, text, n)
        assert [row.score, *(alt.score for alt in row.alternatives)] == [
            score * SCORE_UNIT for score in expected
        ]
        assert [vocabulary.scores[ids].sum() for ids in row.spelt] == expected
        assert len(set(map(tuple, row.spelt))) == len(expected)
        decoded_texts = {
            b"".join(vocabulary.surfaces[piece_id] for piece_id in ids).decode()
            for ids in row.spelt
        }
        assert decoded_texts == {f" {text}" if text else ""}
        assert row.round_trip and row.n_pieces == len(row.ids)


@pytest.mark.parametrize("adds_space", [True, False])
def test_unigram_n_best_matches_sentencepiece_library(spark, tmp_path, adds_space):
    rng = random.Random(1)
    pieces = [
        *"▁abcé",
        *("".join(rng.choices("▁abcé", k=rng.randint(2, 4))) for _ in range(120)),
    ]
    scores = {piece: -rng.randint(2000, 9000) / 1024 for piece in pieces}
    path = write_unigram_model(
        tmp_path / "unigram.model", scores, byte_fallback=True, adds_space=adds_space
    )
    tokenizer = SentencePieceProcessor(model_file=path)
    vocabulary = Vocabulary.load(path)

    texts = [
        "".join(rng.choices(" aabbcé漢", k=rng.randint(1, 40))) for _ in range(200)
    ]
    encoded = encode_n_best(documents(spark, enumerate(texts)), vocabulary, 5)
    for doc_id, segmentations in collect_rows(
        encoded.select("doc_id", array_compact(array(*map(segmentation, range(1, 6)))))
    ):
        expected = tokenizer.nbest_encode_as_ids(texts[doc_id], 6)
        totals = [vocabulary.scores[ids].sum() for ids in expected]
        assert [vocabulary.scores[ids].sum() for ids in segmentations] == totals[:5]
        assert all(
            ids == expected_ids
            for ids, expected_ids, total in zip(segmentations, expected, totals)
            if totals.count(total) == 1
        )


def test_encode_decode_round_trips_every_row(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_zipf_text(0, 500_000)),
        (51, "the" * 100_000),
    ]
    rows += [(52, "twice"), (52, "twice"), (None, "no id")]
    decoded = decode_pieces(
        encode_n_best(documents(spark, rows), vocabulary), vocabulary
    )
    assert collect_rows(decoded) == [(doc_id, text or "") for doc_id, text in rows]


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.ids[b" the"]
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [
        None,
        [],
        [1, word_id, None, -5, 10**6, word_id, 2],
        [utf8_lead_byte_id],
    ]
    df = table(spark, "doc_id long, ids array<int>", enumerate(id_lists)).withColumn(
        "text", lit("clash")
    )
    assert collect_as_dict(decode_pieces(df, vocabulary), "doc_id", "text") == {
        0: None,
        1: "",
        2: "the the",
        3: "�",
    }


def test_empty_input_and_null_text(spark, vocabulary):
    assert decode_pieces(
        encode_n_best(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert encode_n_best(documents(spark, [(1, None)]), vocabulary).first().ids == []


def test_sentencepiece_library_decodes_sample_documents(
    spark, sample_folder, vocabulary
):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    rows = (
        n_best_pieces(spark, sample_folder)
        .join(read_table(spark, sample_folder, "documents"), "doc_id")
        .collect()
    )
    assert rows and all(
        row.round_trip and tokenizer.decode(row.ids) == row.text for row in rows
    )
    assert all(
        row.score >= vocabulary.scores[tokenizer.encode(row.text)].sum() * SCORE_UNIT
        for row in rows
    )
