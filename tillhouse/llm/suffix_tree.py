"""A word-level variable-order language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

A context is the last few tokens before a token. It becomes a state of the tree if it is frequent and its next-token
distribution diverges from that of its suffix, the context without its oldest token. Each token is scored using the
longest state that precedes it. States are smoothed towards their suffix with absolute discounting, and the root (the
empty context) uses add-one smoothing.

Only frequent contexts can be states, so the tree size is bounded regardless of corpus size and each task gets a copy.
The next-token counts cover the full vocabulary and grow with the corpus, so they stay sharded.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end-of-text token. Tokens are
identified by 64-bit hashes. A null text is treated as empty and yields only the end-of-text token.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillhouse.llm.arrays import mix, parent_indices, sequence_sums
from tillhouse.llm.packets import (
    FAN_OUT,
    PACKET_SCHEMA,
    Entries,
    Exchange,
    make_passthrough_row,
    make_packet_batch,
    sum_by_key,
)
from tillhouse.llm.rows import deduplicate_by_id
from tillhouse.llm.texts import hashes, map_blocks, split_words
from tillhouse.operators.hot_keys import get_shuffle_partitions
from tillhouse.sources.scratch import checkpoint

# The end-of-text token. As the oldest token of a context, it marks the start of a text.
_END_TOKEN = np.uint64(0x2545F4914F6CDD1D)
_ROOT = 0

# Log probabilities are summed in fixed point at this resolution, so the result is independent of summation order.
_SCORE_UNIT = 2.0**-32

_BLOCK_BYTES = 4 << 20
_SHARD_TOKENS = 2_000_000
_SHARD_DOCUMENTS = 250_000

# Each task gets precomputed scores for (state, token) pairs that make up at least this fraction of the training tokens.
_COMMON_SHARE = 2e-6


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of all texts and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    return (
        np.insert(
            hashes(words.distinct)[words.which], np.cumsum(words.counts), _END_TOKEN
        ),
        words.counts + 1,
    )


def _extend_contexts(contexts: np.ndarray | int, prev_tokens: np.ndarray) -> np.ndarray:
    """Hash each context extended by one preceding token. The root's hash is 0."""
    return mix(contexts + prev_tokens)


def _pair_keys(tokens: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Hash (token, state) pairs into keys that sort by token first."""
    return tokens + states.astype(np.uint64)


@dataclass(frozen=True)
class SuffixTree:
    """The frequent contexts, shortest first, stored as arrays indexed by node id. Node 0 is the root."""

    contexts: np.ndarray
    suffixes: np.ndarray
    depths: np.ndarray
    is_state: np.ndarray
    discount: float
    # Total and distinct counts of the training tokens that follow each context.
    totals: np.ndarray | None = None
    kinds: np.ndarray | None = None

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.contexts)

    @cached_property
    def _branches(self) -> np.ndarray:
        """The hash of each node's single-token suffix."""
        nodes = np.arange(len(self.contexts))
        for _ in range(self.depths.max()):
            nodes = np.where(self.depths[nodes] > 1, self.suffixes[nodes], nodes)
        return self.contexts[nodes]

    def nodes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the node for each single-token context, or -1 if the token is too rare to have one."""
        return self._index.get_indexer(_extend_contexts(0, tokens))

    def longest_states(self, tokens: np.ndarray) -> np.ndarray:
        """Return the longest state that precedes each token. ``tokens`` must consist of complete texts."""
        states = np.zeros(len(tokens), np.int32)
        positions, contexts = np.arange(len(tokens)), 0
        for depth in range(1, self.depths.max() + 1):
            prev_tokens = tokens[positions - depth]
            contexts = _extend_contexts(contexts, prev_tokens)
            nodes = self._index.get_indexer(contexts)
            matched = (nodes >= 0) & self.is_state[nodes]
            states[positions[matched]] = nodes[matched]
            matched &= prev_tokens != _END_TOKEN
            positions = positions[matched]
            contexts = contexts[matched]
        return states

    def shard_hashes(
        self, tokens: np.ndarray, states: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        """Hash to co-locate a token's counts for a state and its suffixes. Frequent tokens are salted by branch."""
        return mix(tokens + self._branches[states] * (self.nodes_of(tokens) >= 0))


class _Shard:
    """One shard of the next-token counts, and the probabilities derived from them."""

    def __init__(self, tree: SuffixTree, entries: Entries):
        self.tree = tree
        self.tokens, self.nodes, self.counts = entries
        self._keys = _pair_keys(self.tokens, self.nodes)

    def _counts_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self.counts[indices] * (self._keys[indices] == keys)

    def _token_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Return unigram counts. A frequent token spans shards, so use its node's total, which equals its count."""
        nodes = self.tree.nodes_of(tokens)
        return np.where(nodes >= 0, self.tree.totals[nodes], self._counts_of(tokens))

    def _at_root(self, token_counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        return (token_counts - left_out + 1) / (
            self.tree.totals[_ROOT] - left_out + self.tree.kinds[_ROOT] + 1
        )

    def _smoothed(
        self,
        tokens: np.ndarray,
        nodes: np.ndarray,
        root_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the smoothed P(token | node). ``left_out=1`` excludes one occurrence of the pair (leave-one-out)."""
        tree = self.tree
        probs = np.zeros(len(tokens))
        backoff_weights = np.ones(len(tokens))
        indices = np.arange(len(tokens))
        while (non_root := nodes != _ROOT).any():
            indices = indices[non_root]
            nodes = nodes[non_root]
            counts = self._counts_of(_pair_keys(tokens[indices], nodes)) - left_out
            totals = tree.totals[nodes] - left_out
            probs[indices] += (
                backoff_weights[indices]
                * np.maximum(counts - tree.discount, 0)
                / totals
            )
            backoff_weights[indices] *= (
                tree.discount * (tree.kinds[nodes] - left_out * (counts == 0)) / totals
            )
            nodes = tree.suffixes[nodes]
        return probs + backoff_weights * root_probs

    def scores(self, tokens: np.ndarray, states: np.ndarray) -> Entries:
        """Return each token's in-vocabulary flag, its log probability at the root, and the log lift from its state."""
        counts = self._token_counts(tokens)
        root_probs = self._at_root(counts)
        lift = self._smoothed(tokens, states, root_probs) / root_probs
        return (
            (counts > 0).astype(np.int64),
            _to_fixed_point(np.log10(root_probs)),
            _to_fixed_point(np.log10(lift)),
        )

    def sizes(self) -> np.ndarray:
        """Return this shard's partial ``totals`` and ``kinds`` for the tree. The root's ``kinds`` omits frequent tokens."""
        num_nodes = len(self.tree.contexts)
        is_complete = (self.nodes != _ROOT) | (self.tree.nodes_of(self.tokens) < 0)
        return np.append(
            np.bincount(self.nodes, self.counts, num_nodes),
            np.bincount(self.nodes, is_complete, num_nodes),
        )

    def gains(self) -> np.ndarray:
        """Return each node's leave-one-out log-likelihood gain over its suffix on this shard's tokens, in bits."""
        is_eligible = (self.nodes != _ROOT) & (self.tree.totals[self.nodes] > 1)
        tokens = self.tokens[is_eligible]
        nodes = self.nodes[is_eligible]
        root_probs = self._at_root(self._token_counts(tokens), left_out=1)
        node_probs = self._smoothed(tokens, nodes, root_probs, left_out=1)
        suffix_probs = self._smoothed(
            tokens, self.tree.suffixes[nodes], root_probs, left_out=1
        )
        return np.bincount(
            nodes,
            self.counts[is_eligible] * np.log2(node_probs / suffix_probs),
            len(self.tree.contexts),
        )


def _to_fixed_point(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / _SCORE_UNIT).astype(np.int64)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained tree, its counts (one packet per shard), and the exchange that routes entries to those shards."""

    tree: SuffixTree
    counts: DataFrame
    to_shards: Exchange

    @property
    def train_tokens(self) -> int:
        return int(self.tree.totals[_ROOT])


def train_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 4,
    min_share: float = 2e-5,
    min_divergence: float = 0.02,
    discount: float = 0.9,
    fan_out: int = FAN_OUT,
) -> SuffixTreeModel:
    """Train a suffix tree on the ``text`` column in two scans. Duplicate rows all count; other columns are ignored.

    A context of up to ``max_depth`` tokens is kept, with its suffixes, if it precedes at least ``min_share`` of all
    tokens and its Kullback-Leibler divergence from its suffix is at least ``min_divergence`` bits. The divergence is
    a leave-one-out estimate, because in-sample estimates overfit sparse counts.

    Empty input produces a root-only tree that assigns probability 1 to every token.
    """
    if not (0 < discount < 1 and 0 < min_share <= 1):
        raise ValueError("discount and min_share must lie between 0 and 1")
    tree, train_tokens = _build_candidate_tree(
        docs.select("text"), max_depth, min_share, discount
    )
    num_shards = max(get_shuffle_partitions(docs), -(-train_tokens // _SHARD_TOKENS))
    exchange = Exchange(
        (np.uint64, np.int32, np.int64), num_shards, tree.shard_hashes, fan_out
    )
    counts_df = checkpoint(_count_next_tokens(docs.select("text"), tree, exchange))

    size = len(tree.contexts)
    totals, distinct_counts = (
        _sum_over_shards(counts_df, tree, exchange, _Shard.sizes, 2 * size)
        .astype(np.int64)
        .reshape(2, size)
    )
    distinct_counts[_ROOT] += np.count_nonzero(tree.depths == 1)
    tree = replace(tree, totals=totals, kinds=distinct_counts)

    gains = _sum_over_shards(counts_df, tree, exchange, _Shard.gains, size)
    is_state = (totals >= max(2, min_share * train_tokens)) & (
        gains >= min_divergence * totals
    )
    for _ in range(max_depth):
        is_state[tree.suffixes[is_state]] = True
    is_state[_ROOT] = True
    return SuffixTreeModel(replace(tree, is_state=is_state), counts_df, exchange)


def _build_candidate_tree(
    texts: DataFrame, max_depth: int, min_share: float, discount: float
) -> tuple[SuffixTree, int]:
    """Return a tree containing every context with a frequency of at least ``min_share``, and the total token count.

    Each block emits the contexts whose local frequency is at least ``min_share / 2``. The omitted occurrences of any
    context therefore total less than half the global threshold, so the emitted counts of a frequent context reach the
    other half. At most ``2 / min_share`` contexts of each length can qualify.
    """

    def count_contexts(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = _tokenize(block["text"])
        positions = np.arange(len(tokens))
        suffixes = np.zeros(len(tokens), np.uint64)
        levels = [(suffixes[:1], suffixes[:1], [0], [len(tokens)])]
        for depth in range(1, max_depth + 1):
            prev_tokens = tokens[positions - depth]
            contexts, inverse, counts = np.unique(
                _extend_contexts(suffixes, prev_tokens),
                return_inverse=True,
                return_counts=True,
            )
            context_suffixes = np.empty_like(contexts)
            context_suffixes[inverse] = suffixes
            frequent = counts >= min_share / 2 * len(tokens)
            levels.append(
                (
                    contexts[frequent],
                    context_suffixes[frequent],
                    np.full(frequent.sum(), depth),
                    counts[frequent],
                )
            )
            can_extend = frequent[inverse] & (prev_tokens != _END_TOKEN)
            positions = positions[can_extend]
            suffixes = contexts[inverse[can_extend]]
        columns = [np.concatenate(column).view(np.int64) for column in zip(*levels)]
        return pa.record_batch(columns, ["context", "suffix", "depth", "count"])

    block_counts_df = map_blocks(
        texts,
        count_contexts,
        "context long, suffix long, depth long, count long",
        _BLOCK_BYTES,
    )
    counts_df = checkpoint(
        block_counts_df.groupBy("context", "suffix", "depth").agg(
            F.sum("count").alias("count")
        )
    )
    train_tokens = counts_df.agg(F.max("count")).first()[0] or 0
    frequent_df = counts_df.where(
        (col("depth") > 0) & (col("count") >= min_share / 2 * train_tokens)
    )
    table = frequent_df.toArrow().sort_by(
        [("depth", "ascending"), ("count", "descending"), ("context", "ascending")]
    )
    # Output from two attempts of a task can let a context qualify without its suffix. It is not frequent, so prune it.
    for _ in range(max_depth):
        table = table.filter(np.isin(table["suffix"], np.append(0, table["context"])))
    contexts, suffixes, depths = (
        np.append(0, table[name].to_numpy()) for name in ("context", "suffix", "depth")
    )
    suffix_nodes = pd.Index(contexts).get_indexer(suffixes).astype(np.int32)
    return (
        SuffixTree(
            contexts.view(np.uint64),
            suffix_nodes,
            depths,
            np.ones(len(depths), bool),
            discount,
        ),
        train_tokens,
    )


def _count_next_tokens(
    texts: DataFrame, tree: SuffixTree, exchange: Exchange
) -> DataFrame:
    """Count each token once under its longest context, then roll the counts up to the suffixes within each shard."""

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = _tokenize(block["text"])
        occurrences = (
            tokens,
            tree.longest_states(tokens),
            np.ones(len(tokens), np.int64),
        )
        return exchange.send(sum_by_key([occurrences], _pair_keys, 2))

    def merge_counts(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokens, nodes, counts = sum_by_key(exchange.receive(batches), _pair_keys, 2)
        for depth in range(tree.depths.max(), 0, -1):
            at_depth = tree.depths[nodes] == depth
            rollup = tokens[at_depth], tree.suffixes[nodes[at_depth]], counts[at_depth]
            tokens, nodes, counts = sum_by_key(
                [list(map(np.append, (tokens, nodes, counts), rollup))], _pair_keys, 2
            )
        yield make_packet_batch([shard_id], [exchange.pack((tokens, nodes, counts))])

    return exchange.at_shards(
        exchange.deliver(map_blocks(texts, count_block, PACKET_SCHEMA, _BLOCK_BYTES)),
        merge_counts,
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], tree: SuffixTree, exchange: Exchange
) -> Iterator[_Shard]:
    for batch in batches:
        for row in range(len(batch)):
            yield _Shard(tree, next(exchange.receive([batch.slice(row, 1)])))


def _sum_over_shards(
    counts_df: DataFrame,
    tree: SuffixTree,
    exchange: Exchange,
    func: Callable[[_Shard], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one vector per shard by tree aggregation: within each partition, then in a few reducers, then on the driver."""

    def sum_vectors(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [sum(vectors, np.zeros(size)).tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_vectors(map(func, _iter_shards(batches, tree, exchange)))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_vectors(
            np.frombuffer(total.as_py())
            for batch in batches
            for total in batch["total"]
        )

    num_reducers = math.isqrt(get_shuffle_partitions(counts_df))
    totals_df = (
        counts_df.mapInArrow(sum_partition, "total binary")
        .repartition(num_reducers)
        .mapInArrow(merge_sums, "total binary")
    )
    return sum(
        (np.frombuffer(total) for (total,) in totals_df.collect()), np.zeros(size)
    )


def _common_scores(model: SuffixTreeModel) -> tuple[pd.Index, Entries]:
    """Collect scores for the most common pairs (at most ``1 / _COMMON_SHARE`` per depth), plus a trailing row of zeros."""
    tree = model.tree
    exchange = model.to_shards
    min_count = max(2, _COMMON_SHARE * model.train_tokens)

    def score_common_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, tree, exchange):
            is_common = (shard.counts >= min_count) & tree.is_state[shard.nodes]
            tokens = shard.tokens[is_common]
            states = shard.nodes[is_common]
            columns = [
                _pair_keys(tokens, states).view(np.int64),
                *shard.scores(tokens, states),
            ]
            yield pa.record_batch(columns, ["pair", "known", "base", "lift"])

    table = model.counts.mapInArrow(
        score_common_pairs, "pair long, known long, base long, lift long"
    ).toArrow()
    pairs, first_indices = np.unique(
        table["pair"].to_numpy().view(np.uint64), return_index=True
    )
    return pd.Index(pairs), [
        np.append(column.to_numpy()[first_indices], 0) for column in table.columns[1:]
    ]


def score_documents(model: SuffixTreeModel, docs: DataFrame) -> DataFrame:
    """Score each full ``text`` in one scan.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the text's log10
    probability under the root alone) and ``score`` (under the whole tree). Scores are accurate to ``2**-32`` per token,
    and identical texts get identical scores.

    Common (state, token) pairs, which would be hot keys in a join, are scored map-side. The rest are shuffled to their
    shard, which emits a partial sum per document.

    Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns
    are ignored. Empty input gives empty output.
    """
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", ["text"]
    )
    tree, shard_exchange = model.tree, model.to_shards
    common_pairs, common_scores = _common_scores(model)
    num_shards = max(get_shuffle_partitions(docs), -(-docs.count() // _SHARD_DOCUMENTS))
    doc_exchange = Exchange(
        [np.int64] * 5,
        num_shards,
        lambda ids, *_: mix(ids.view(np.uint64)),
        shard_exchange.fan_out,
    )

    def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, (tokens, lengths) = block["doc_id"].to_numpy(), _tokenize(block["text"])
        states = tree.longest_states(tokens)
        indices = common_pairs.get_indexer(_pair_keys(tokens, states))
        partial_sums = doc_exchange.pack(
            [
                ids,
                lengths,
                *(sequence_sums(column[indices], lengths) for column in common_scores),
            ]
        )
        is_rare = indices < 0
        requests = shard_exchange.send(
            (tokens[is_rare], states[is_rare], ids[parent_indices(lengths)[is_rare]])
        )
        return pa.concat_batches([requests, make_passthrough_row(partial_sums)])

    def score_rare_pairs(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if shard_id < 0:
            yield from map(doc_exchange.send, doc_exchange.receive(batches))
            return
        first_batch = next(batches)
        num_count_rows = int(first_batch["is_counts"][0].as_py())
        empty_entries = [np.empty(0, dtype) for dtype in shard_exchange.dtypes]
        shard = _Shard(
            tree,
            next(shard_exchange.receive([first_batch[:num_count_rows]]), empty_entries),
        )
        for tokens, states, ids in shard_exchange.receive(
            chain([first_batch[num_count_rows:]], batches)
        ):
            yield doc_exchange.send(
                sum_by_key(
                    [(ids, np.zeros_like(ids), *shard.scores(tokens, states))],
                    np.asarray,
                    1,
                )
            )

    def aggregate_scores(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ids, lengths, n_known, base, lift = sum_by_key(
            doc_exchange.receive(batches), np.asarray, 1
        )
        columns = [
            ids,
            lengths,
            n_known,
            base * _SCORE_UNIT,
            (base + lift) * _SCORE_UNIT,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )

    requests_df = shard_exchange.deliver(
        map_blocks(docs, score_block, PACKET_SCHEMA, _BLOCK_BYTES)
    ).withColumn("is_counts", lit(False))
    combined_df = requests_df.unionByName(
        model.counts.withColumn("is_counts", lit(True))
    )
    partial_scores_df = shard_exchange.at_shards(
        combined_df, score_rare_pairs, order=[desc("is_counts")]
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return doc_exchange.at_shards(
        doc_exchange.deliver(partial_scores_df), aggregate_scores, schema
    )
