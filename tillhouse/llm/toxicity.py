"""Toxicity detection with multiple-instance learning: a sentence classifier trained on document-level labels.

A sentence's toxicity probability is a logistic function of its features, called cues. Cues are words and word
prefixes, so one stem covers its inflections. A document is clean only if all of its sentences are (noisy-OR)::

    score = 1 - (1 - leak) * product(1 - sentence probability)

The leak term accounts for toxicity that no cue explains. A sentence without cues has probability 0, so length alone
never makes a document toxic. Sentences end at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace.

Toxic terms tend to co-occur, and one is enough to explain a label, so maximum likelihood alone gives the others no
weight. Cues that are strongly associated with the toxic label on their own therefore get a positive prior weight. All
other cues get a prior of 0.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, sqrt, try_divide, xxhash64

from tillhouse.llm.arrays import (
    to_list_array,
    mix,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    sequence_sums,
    take_sequences,
)
from tillhouse.llm.rows import with_prefix_sums
from tillhouse.llm.texts import IS_SPACE, Words, map_blocks, split_words, to_utf8
from tillhouse.sources.scratch import checkpoint

THRESHOLD = 0.3

# A word's cues are the full word and its prefixes of these lengths.
_STEM_LENGTHS = (4, 5, 6, 7)

_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))

# Feature selection thresholds: a cue needs a minimum count of toxic examples and a minimum z-score for that count.
# Even common words pass both in a large sample, so it also needs a minimum odds ratio for the toxic label.
_MIN_TOXIC_EXAMPLES = 3
_MIN_EXCESS = 3.0
_MIN_ODDS_RATIO = 2.0

# Cap the bias so that sentences with negligible cue weights score near 0. Otherwise it would absorb the cues' signal.
_MAX_BIAS = -5.0

# A cue is strong if the Bayes factor for this odds ratio, against no association, exceeds the minimum.
# Its prior approaches the full weight as the evidence grows beyond that threshold.
_STRONG_CUE_ODDS_RATIO = 1000.0
_MIN_BAYES_FACTOR = 1e5
_STRONG_CUE_WEIGHT = 8.0

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: cue hashes, their weights, the bias for sentences with cues, and the leak probability."""

    cues: pd.Index
    weights: np.ndarray
    bias: float
    leak: float


class _Sentences(NamedTuple):
    """The sentences in a batch and their cue occurrences (hits), each with a context hash of the adjacent words."""

    edges: np.ndarray
    documents: np.ndarray
    hit_sentences: np.ndarray
    hit_cues: np.ndarray
    hit_settings: np.ndarray


def _hash_word_cues(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and one row of cue hashes per distinct word. Stems longer than the word hash to 0."""
    words = split_words(texts, _IS_SEPARATOR)
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"[\pP\pS\pZ\pC]", "")
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer(
        to_utf8(normalized)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    positions = np.arange(len(code_points)) - np.repeat(offsets[:-1], lengths)
    # The hash of a prefix is the sum of the hashes of its (position, code point) pairs.
    prefix_sums = lengths_to_offsets(
        mix((positions << 32 | code_points).view(np.uint64)).view(np.int64)
    )
    stem_hashes = [
        (prefix_sums[offsets[:-1] + n * (lengths >= n)] - prefix_sums[offsets[:-1]])
        for n in _STEM_LENGTHS
    ]
    return words, np.column_stack([~np.diff(prefix_sums[offsets]), *stem_hashes])


def _hash_contexts(
    words: Words, word_hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash the previous and next word for each position, without crossing text boundaries."""
    text_offsets = lengths_to_offsets(words.counts)
    prev_hashes = word_hashes[words.which.take(positions - 1, mode="clip")] * ~np.isin(
        positions, text_offsets
    )
    next_hashes = word_hashes[words.which.take(positions + 1, mode="clip")] * ~np.isin(
        positions + 1, text_offsets
    )
    return mix(prev_hashes.view(np.uint64)).view(np.int64) + next_hashes


def _extract_sentences(texts: pa.Array, cues: pd.Index) -> _Sentences:
    data, offsets = to_utf8(texts)
    ends = (
        np.flatnonzero(
            (data[:-1] == ord("\n"))
            | (_IS_SENTENCE_END[data[:-1]] & IS_SPACE[data[1:]])
        )
        + 1
    )
    boundaries = np.union1d(offsets, ends)
    words, cue_hashes = _hash_word_cues(texts)
    cue_indices = cues.get_indexer(cue_hashes.ravel()).reshape(cue_hashes.shape)
    cues_per_word = (cue_indices >= 0).sum(axis=1)
    hit_positions = np.flatnonzero(cues_per_word[words.which])
    sentence_indices = (
        np.searchsorted(boundaries, words.starts[hit_positions], "right") - 1
    )
    hit_counts = cues_per_word[words.which[hit_positions]]
    return _Sentences(
        boundaries,
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
        np.repeat(sentence_indices, hit_counts),
        take_sequences(
            cue_indices[cue_indices >= 0], cues_per_word, words.which[hit_positions]
        ),
        np.repeat(_hash_contexts(words, cue_hashes[:, 0], hit_positions), hit_counts),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_cues: int = 20_000,
    max_occurrences: int = 1_000_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id``, ``toxic`` 0 or 1). Features come only from the ``text`` of ``docs``.

    Up to ``max_examples`` whole documents per class are sampled by ID hash and reweighted to match the class sizes.
    Spark selects the ``max_cues`` cues most overrepresented in toxic documents, and only their occurrences are
    collected to the driver. The sample is truncated if it would exceed ``max_occurrences`` cue occurrences. Training
    maximizes the likelihood with non-negative weights and an L1 ``penalty`` on their distance from the prior.

    Null IDs and labels are ignored, an ID with both labels is treated as toxic, and identical texts are deduplicated
    within each class. Without toxic examples, the model scores every document 0.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("long")).alias("toxic")
    )
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    if 1 not in class_counts:
        return ToxicityModel(pd.Index([], np.int64), np.empty(0), 0.0, 0.0)

    sorted_by_hash = valid_labels.orderBy(xxhash64("doc_id"), "doc_id")
    clean, toxic = (
        sorted_by_hash.where(col("toxic") == label).limit(max_examples)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    examples = checkpoint(examples.select("text", "toxic").distinct())
    cues = _select_candidate_cues(examples, max_cues)
    bags = _collect_cue_bags(examples, cues, max_occurrences)
    is_toxic = bags["toxic"].to_numpy()
    class_weights = np.array(
        [max(class_counts.get(label, 0) / max_examples, 1) for label in (0, 1)]
    )
    weights, bias, leak = _fit(
        bags,
        _compute_prior_weights(bags, len(cues)),
        class_weights[is_toxic] / class_weights[1],
        penalty,
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias, leak)


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> pd.Index:
    def count_docs_per_cue(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, cue_hashes = _hash_word_cues(batch["text"])
        cues, inverse = np.unique(cue_hashes, return_inverse=True)
        pairs = np.sort(
            inverse[words.which] * len(batch) + parent_indices(words.counts)[:, None],
            axis=None,
        )
        cue_indices, doc_indices = np.divmod(pairs[find_runs(pairs)[0]], len(batch))
        n_toxic = np.bincount(
            cue_indices[batch["toxic"].to_numpy()[doc_indices] == 1],
            minlength=len(cues),
        )
        return pa.record_batch(
            {
                "cue": cues,
                "seen": np.bincount(cue_indices, minlength=len(cues)),
                "toxic": n_toxic,
            }
        )

    base_rate = examples.agg(avg("toxic")).first()[0]
    counts = map_blocks(
        examples, count_docs_per_cue, "cue long, seen long, toxic long"
    ).where(col("cue") != 0)
    counts = counts.groupBy("cue").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    n_docs, n_toxic = col("seen"), col("toxic")
    z_score = try_divide(
        n_toxic - base_rate * n_docs, sqrt(base_rate * (1 - base_rate) * n_docs)
    )
    meets_odds_ratio = n_toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (
        n_docs - n_toxic
    )
    candidates = counts.where(
        (n_toxic >= _MIN_TOXIC_EXAMPLES) & (z_score >= _MIN_EXCESS) & meets_odds_ratio
    )
    return pd.Index(
        [row.cue for row in candidates.orderBy(z_score.desc(), "cue").take(max_cues)],
        np.int64,
    )


def _collect_cue_bags(
    examples: DataFrame, cues: pd.Index, max_occurrences: int
) -> pa.Table:
    """Collect each example's label and cue occurrences, with their sentences and contexts, in deterministic order."""

    def build_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentences = _extract_sentences(batch["text"], cues)
        hit_counts = np.bincount(
            sentences.documents[sentences.hit_sentences], minlength=len(batch)
        )
        lists = [
            to_list_array(column, hit_counts)
            for column in (
                sentences.hit_sentences,
                sentences.hit_cues,
                sentences.hit_settings,
            )
        ]
        names = ["order", "toxic", "sentences", "cues", "settings"]
        return pa.record_batch([batch["order"], batch["toxic"], *lists], names)

    with_sort_key = examples.withColumn("order", xxhash64("text", "toxic"))
    schema = "order long, toxic long, sentences array<long>, cues array<long>, settings array<long>"
    bag_size = size("cues")
    bags = checkpoint(
        map_blocks(with_sort_key, build_bags, schema).where(bag_size <= max_occurrences)
    )
    within_limit = with_prefix_sums(bags, ["order"], before=bag_size).where(
        col("before") + bag_size <= max_occurrences
    )
    return within_limit.toArrow().sort_by("order")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _get_cue_occurrences(bags: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the bag index and cue index of every cue occurrence."""
    return (
        parent_indices(pc.list_value_length(bags["cues"]).to_numpy()),
        pc.list_flatten(bags["cues"]).to_numpy(),
    )


def _compute_prior_weights(bags: pa.Table, n_cues: int) -> np.ndarray:
    """Compute the prior weight that each cue is regularized toward.

    Rare words in a heavily duplicated toxic text appear only in toxic examples, but always in the same context. A
    cue's toxic example count is therefore capped at its number of distinct contexts, and its prior is 0 if it has
    fewer than half as many distinct contexts as toxic examples.
    """
    is_toxic, (hit_bags, hit_cues) = bags[
        "toxic"
    ].to_numpy() == 1, _get_cue_occurrences(bags)

    def count_distinct_per_cue(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        pairs = pd.DataFrame(
            {"cue": hit_cues[mask], "value": values[mask]}
        ).drop_duplicates()
        return np.bincount(pairs["cue"], minlength=n_cues)

    n_toxic = count_distinct_per_cue(hit_bags, is_toxic[hit_bags])
    n_clean = count_distinct_per_cue(hit_bags, ~is_toxic[hit_bags])
    hit_contexts = pc.list_flatten(bags["settings"]).to_numpy()
    n_contexts = count_distinct_per_cue(hit_contexts, is_toxic[hit_bags])
    support = np.minimum(n_toxic, n_contexts)
    base_rate = is_toxic.sum() / max(len(bags), 1)
    log_normalizer = np.log1p((_STRONG_CUE_ODDS_RATIO - 1) * base_rate)
    log_bayes_factor = (
        support * np.log(_STRONG_CUE_ODDS_RATIO) - (support + n_clean) * log_normalizer
    )
    log_threshold = np.log(_MIN_BAYES_FACTOR)
    strength = (1 - log_threshold / np.maximum(log_bayes_factor, log_threshold)) * (
        2 * n_contexts >= n_toxic
    )

    # A word and its stems always co-occur, so split the weight between them.
    _, hits_per_word = find_runs(hit_contexts + hit_bags)
    n_strong_in_word = np.repeat(
        sequence_sums(strength[hit_cues] > 0, hits_per_word), hits_per_word
    )
    shares = np.bincount(
        hit_cues, strength[hit_cues] / np.maximum(n_strong_in_word, 1), n_cues
    )
    return (
        _STRONG_CUE_WEIGHT
        * shares
        / np.maximum(np.bincount(hit_cues, minlength=n_cues), 1)
    )


def _fit(
    bags: pa.Table, prior: np.ndarray, importance: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak with projected Adam on the negative log-likelihood of the document labels."""
    is_toxic, (hit_bags, hit_cues) = bags[
        "toxic"
    ].to_numpy() == 1, _get_cue_occurrences(bags)
    first_hits, hit_counts = find_runs(
        hit_bags << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
    )
    hit_sentences = parent_indices(hit_counts)
    sentence_bags = hit_bags[first_hits]

    def compute_gradient(
        weights: np.ndarray, bias: float, leak_logit: float
    ) -> np.ndarray:
        logits = bias + np.bincount(hit_sentences, weights[hit_cues])
        # A document's hazard is -log P(document is clean).
        hazards = np.logaddexp(0, leak_logit) + np.bincount(
            sentence_bags, np.logaddexp(0, logits), len(bags)
        )
        hazard_grad = importance * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        logit_grad = hazard_grad[sentence_bags] * _sigmoid(logits)
        weight_grad = np.bincount(
            hit_cues, logit_grad[hit_sentences], len(prior)
        ) + np.copysign(penalty, weights - prior)
        return np.append(
            weight_grad, [logit_grad.sum(), hazard_grad.sum() * _sigmoid(leak_logit)]
        )

    params = np.append(prior, [_MAX_BIAS, -3.0])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        params[:-2], params[-2] = np.maximum(params[:-2], 0), min(params[-2], _MAX_BIAS)
    return params[:-2], float(params[-2]), float(_sigmoid(params[-1]))


def _score_texts(
    model: ToxicityModel, texts: pa.Array
) -> tuple[np.ndarray, _Sentences, np.ndarray]:
    """Return the document scores, the extracted sentences and the sentence scores."""
    sentences = _extract_sentences(texts, model.cues)
    weight_sums = np.bincount(
        sentences.hit_sentences,
        model.weights[sentences.hit_cues],
        len(sentences.documents),
    )
    hazards = np.logaddexp(0, model.bias + weight_sums) * (weight_sums > 0)
    return (
        1
        - (1 - model.leak)
        * np.exp(-np.bincount(sentences.documents, hazards, len(texts))),
        sentences,
        -np.expm1(-hazards),
    )


def score_toxicity(
    model: ToxicityModel, docs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the full ``text`` of each document and locate its toxic sentences, without a shuffle.

    Returns ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 if ``score >= threshold``) and ``offending``: the
    sentences that individually reach the threshold, each with a 0-based ``start`` and a ``length`` in code points.

    The output has exactly one row per input row, regardless of ID. A null or empty text gets the leak probability as
    its score. Other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, sentences, sentence_scores = _score_texts(model, batch["text"])
        flagged = np.flatnonzero(sentence_scores >= threshold)
        data, offsets = to_utf8(batch["text"])
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        doc_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                offsets[sentences.documents[flagged]],
                sentences.edges[flagged],
                sentences.edges[flagged + 1],
            )
        )
        fields = [starts - doc_starts, ends - starts, sentence_scores[flagged]]
        spans = pa.StructArray.from_arrays(fields, ["start", "length", "score"])
        offending = to_list_array(
            spans, np.bincount(sentences.documents[flagged], minlength=len(batch))
        )
        columns = [
            batch["doc_id"],
            scores,
            (scores >= threshold).astype(np.int32),
            offending,
        ]
        return pa.record_batch(columns, ["doc_id", "score", "predicted", "offending"])

    schema = "doc_id long, score double, predicted int, offending array<struct<start:long, length:long, score:double>>"
    return map_blocks(
        docs.select(col("doc_id").cast("long"), "text"), score_batch, schema
    )


def drop_toxic(
    model: ToxicityModel, docs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold. Preserves all columns and does not shuffle."""
    return map_blocks(
        docs,
        lambda batch: batch.filter(_score_texts(model, batch["text"])[0] < threshold),
        docs.schema,
    )
