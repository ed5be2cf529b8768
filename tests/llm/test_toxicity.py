import random
from unittest import mock

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_text, table
from tests.support.results import collect_as_dict, collect_rows
from tillhouse.llm import toxicity
from tillhouse.llm.inputs import read_table
from tillhouse.llm.queries import noisy_or_toxicity
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

# These insults are made up for the test.
INSULTS = ["grumpkin", "grumpkins", "snärfwit", "blorg"]
LABELS_SCHEMA = "doc_id long, toxic int"


def story(seed, insult=None):
    rng = random.Random(seed)
    sentences = [generate_zipf_text(rng.random(), 8) for _ in range(rng.randint(2, 12))]
    if insult:
        sentences[rng.randrange(len(sentences))] += f" {insult}"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, story(i, INSULTS[i % 4] if i % 5 == 0 else None)) for i in range(900)]
    rows += [(None, "blorg"), (900, None), (901, "blorg"), rows[0]]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(900)),
        (900, 0),
        (901, None),
        (None, 1),
        (5, 0),
        (9999, 1),
    ]
    return train_toxicity(
        documents(spark, rows, "toxic", "order"),
        table(spark, LABELS_SCHEMA, labels),
        max_examples=500,
    )


def test_learns_toxic_spans_from_document_labels(spark, model):
    text = "Ünï ka lo. You “SNÄRFWIT”, ka!\nMi nu 🙂 pe? Such grumpkinish ra"
    (row,) = score_toxicity(
        model, documents(spark, [(1, text)], "score", "offending")
    ).collect()
    assert row.predicted == 1
    assert [text[span.start :][: span.length].strip() for span in row.offending] == [
        "You “SNÄRFWIT”, ka!",
        "Such grumpkinish ra",
    ]
    first_score, second_score = (span.score for span in row.offending)
    assert row.score == pytest.approx(
        1 - (1 - model.leak) * (1 - first_score) * (1 - second_score)
    )


def test_edge_case_and_long_texts_are_classified_by_content_only(spark, model):
    long_text = ". ".join(map(story, range(1000, 7000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, long_text),
        (101, f"{long_text} Blorg"),
        (None, "blorg"),
        (102, "ka"),
        (102, "ka"),
    ]
    docs = documents(spark, rows, "score")
    actual = collect_rows(score_toxicity(model, docs), "doc_id", "score", "predicted")
    assert len(actual) == len(rows) and actual[0][1] == actual[1][1] == pytest.approx(
        model.leak
    )
    assert [doc_id for doc_id, _, predicted in actual if predicted] == [101, None]
    non_toxic_df = drop_toxic(model, docs)
    assert non_toxic_df.columns == docs.columns
    assert collect_rows(non_toxic_df) == [
        (*row, "clash") for row in rows if row[0] not in (101, None)
    ]


def test_empty_or_single_class_training_set_and_empty_input(spark, model):
    docs = documents(spark, [(1, "blorg"), (2, None)])
    for labels in ([], [(1, 0)], [(3, 1)]):
        trivial_model = train_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
        assert collect_as_dict(
            score_toxicity(trivial_model, docs), "doc_id", "score"
        ) == {1: 0.0, 2: 0.0}
    assert (
        train_toxicity(docs, table(spark, LABELS_SCHEMA, [(1, 1), (2, 1)])).leak > 0.9
    )
    assert score_toxicity(model, documents(spark, [])).isEmpty()


def test_training_sample_respects_max_occurrences(spark):
    rows = [(i, story(i, "blorg" if i % 2 else None)) for i in range(200)] + [
        (201, "blorg " * 5000)
    ]
    labels = table(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    with mock.patch.object(toxicity, "_fit", side_effect=toxicity._fit) as mock_fit:
        model = train_toxicity(documents(spark, rows), labels, max_occurrences=150)
    assert 100 < sum(map(len, mock_fit.call_args.args[0]["cues"])) <= 150
    assert collect_as_dict(
        score_toxicity(model, documents(spark, rows[-3:])), "doc_id", "predicted"
    ) == {198: 0, 199: 1, 201: 1}


def test_detects_insult_that_only_cooccurs_with_another_in_training(spark):
    insults = {0: "blorg", 5: "snärfwit {} blorg"}
    rows = [
        (i, story(i, insults.get(i % 10, "").format(generate_zipf_text(i, 2))))
        for i in range(600)
    ]
    model = train_toxicity(
        documents(spark, rows),
        table(spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i, _ in rows]),
    )
    (row,) = score_toxicity(
        model, documents(spark, [(1, "Ka lo. Mi snärfwit. Nu pe.")])
    ).collect()
    assert [(span.start, span.length) for span in row.offending] == [(6, 13)]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_rare_words(spark):
    rows = [
        (i, story(i, "blorg" if i % 5 == 0 else None), int(i % 5 == 0))
        for i in range(500)
    ]
    rows += [
        (i, f"Ka zeppelin lo. Mi blorg nu. {generate_zipf_text(i, 3)}", 1)
        for i in range(500, 600)
    ]
    labels = table(spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows])
    model = train_toxicity(documents(spark, [row[:2] for row in rows]), labels)
    scores = score_toxicity(
        model, documents(spark, [(1, "Ka zeppelin lo."), (2, "Ka blorg lo.")])
    )
    assert collect_as_dict(scores, "doc_id", "predicted") == {1: 0, 2: 1}


def test_precision_and_recall_on_held_out_documents(spark, large_sample_folder):
    labels = read_table(spark, large_sample_folder, "labels")
    held_out = (
        noisy_or_toxicity(spark, large_sample_folder)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    outcomes = collect_rows(held_out, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.75
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.75
