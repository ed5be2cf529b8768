import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_text
from tests.support.results import collect_rows
from tillhouse.llm.queries import suffix_tree_scores
from tillhouse.llm.suffix_tree import score_documents, train_suffix_tree

END_TOKEN = b" "
OPTIONS = {"max_depth": 3, "min_share": 1e-3, "min_divergence": 0.02, "discount": 0.9}


def tokens_with_contexts(text, depth):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - length : i]) for length in range(min(depth, i) + 1)
        ]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the probabilistic suffix tree."""

    def __init__(self, texts, max_depth, min_share, min_divergence, discount):
        self.depth = max_depth
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for token, contexts in tokens_with_contexts(text, max_depth):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.states = {()}
        for context, total in self.totals.items():
            if context and total >= max(2, min_share * self.totals[()]):
                gain = sum(
                    count
                    * math.log2(
                        self.chance(token, context, 1)
                        / self.chance(token, context[1:], 1)
                    )
                    for token, count in self.after[context].items()
                )
                if gain >= min_divergence * total:
                    self.states |= {context[start:] for start in range(len(context))}

    def chance(self, token, context, held_out=0):
        count = self.after[context][token] - held_out
        total = self.totals[context] - held_out
        num_distinct = len(self.after[context])
        if not context:
            return (count + 1) / (total + num_distinct + 1)
        backoff_mass = self.discount * (num_distinct - held_out * (count == 0))
        return (
            max(count - self.discount, 0)
            + backoff_mass * self.chance(token, context[1:], held_out)
        ) / total

    def figures(self, text):
        token_states = [
            (token, max(self.states & set(contexts), key=len))
            for token, contexts in tokens_with_contexts(text, self.depth)
        ]
        return (
            len(token_states),
            sum(token in self.after[()] for token, _ in token_states),
            sum(math.log10(self.chance(token, ())) for token, _ in token_states),
            sum(math.log10(self.chance(token, state)) for token, state in token_states),
        )


def with_phrases(seed):
    rng = random.Random(seed)
    phrases = ["Red one two APPLE", "blue one two sky", "one two three"]
    return " ".join(
        f"{generate_zipf_text(rng.random(), 8)} {rng.choice(phrases)}" for _ in range(6)
    )


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_scores_match_reference_implementation(spark, fan_out):
    train = [*map(with_phrases, range(120)), *EDGE_CASE_TEXTS, with_phrases(0)]
    texts = [
        *train,
        *map(with_phrases, range(200, 220)),
        "never seen before",
        generate_zipf_text(1, 30_000),
    ]
    reference = ReferenceSuffixTree(train, **OPTIONS)
    assert (b"red", b"one", b"two") in reference.states and (
        b"ka",
        b"ka",
        b"ka",
    ) not in reference.states

    model = train_suffix_tree(
        documents(spark, enumerate(train), "count", "context"),
        **OPTIONS,
        fan_out=fan_out,
    )
    assert (model.train_tokens, model.tree.is_state.sum()) == (
        reference.totals[()],
        len(reference.states),
    )
    invalid_id_rows = [(None, "no id"), (0, texts[0]), (1, "")]
    actual = collect_rows(
        score_documents(
            model,
            documents(spark, [*enumerate(texts), *invalid_id_rows], "score", "address"),
        )
    )
    expected = [(i, *reference.figures(text)) for i, text in enumerate(texts)]
    assert actual == [
        pytest.approx(row, rel=0, abs=row[1] * 2.0**-32) for row in expected
    ]
    assert actual[0][1:] == actual[len(train) - 1][1:]


def test_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    model = train_suffix_tree(empty_df)
    assert collect_rows(score_documents(model, documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(model, empty_df).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, large_sample_folder):
    held_out = suffix_tree_scores(spark, large_sample_folder).filter("held_out")
    improved_fraction = held_out.agg(
        avg((col("score") > col("base_score")).cast("int"))
    ).first()[0]
    assert improved_fraction > 0.9
