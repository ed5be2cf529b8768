"""Encode full texts into their N-best SentencePiece segmentations, and decode ids back to text.

A text is split into words at boundaries that no piece can span, so its segmentations are the Cartesian product of its
words' segmentations. The N best can differ from the best only in the N - 1 words with the smallest margin between
their best and second-best paths. Only those words are searched further, and each alternative is stored as a few edits
to the best segmentation rather than as a full copy of the ids.

Texts are not normalised, so encoding and decoding round-trip exactly. With a BPE vocabulary the best path is the most
likely segmentation by piece rank, which may differ from the result of applying the merges in order.
"""

from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    sequence_sums,
    take_sequences,
)
from tillhouse.llm.piece_lattice import SCORE_UNIT, Lattice, Vocabulary
from tillhouse.llm.texts import Words, cut_words, map_blocks, to_utf8

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": _IDS_TYPE,
        "n_pieces": pa.int64(),
        "score": pa.float64(),
        "alternatives": pa.list_(
            pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
        ),
        "round_trip": pa.bool_(),
    }
)

_NO_MARGIN = 2**31 - 1
_IDS_PER_BATCH = 1 << 20


def encode_n_best(docs: DataFrame, vocabulary: Vocabulary, n: int = 4) -> DataFrame:
    """Compute the ``n`` best segmentations of each full ``text``, without a shuffle.

    Returns ``doc_id``; the best segmentation's ``ids``, ``n_pieces`` and ``score`` (a natural log probability); up to
    ``n - 1`` next-best ``alternatives``, which :func:`segmentation` expands into ids; and ``round_trip``, which is
    true if decoding the ids reproduces the text.

    Out-of-vocabulary characters use byte fallback. A null or empty text has no ids and a score of 0. Ties are broken
    deterministically. Each input row produces one output row regardless of its id, so empty input gives empty output.
    Other columns are ignored.
    """
    if n < 1:
        raise ValueError("n must be positive")

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words = _pretokenize(vocabulary, block["text"])
        lattice = Lattice(vocabulary, words.distinct)
        pieces, lengths = lattice.best_paths()
        n_pieces = sequence_sums(lengths[words.which], words.counts)
        ids = to_list_array(take_sequences(pieces, lengths, words.which), n_pieces)
        scores = sequence_sums(lattice.scores[words.which], words.counts)
        alternatives = _find_alternatives(lattice, words, pieces, lengths, scores, n)
        round_trip = pc.equal(_decode_ids(vocabulary, ids), block["text"].fill_null(""))
        columns = [
            block["doc_id"],
            ids,
            n_pieces,
            scores * SCORE_UNIT,
            alternatives,
            round_trip,
        ]
        return pa.record_batch(columns, _ENCODED_SCHEMA)

    return map_blocks(
        docs.select(col("doc_id").cast("long"), "text"),
        encode_block,
        from_arrow_schema(_ENCODED_SCHEMA),
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's ``rank``-th best segmentation (1-based), or null if there is none."""
    if rank == 1:
        return col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit.start),
            edit.ids,
            F.slice(ids, edit.start + edit.length + 1, size(ids)),
        )

    return aggregate(
        reverse(get("alternatives", rank - 2).edits), col("ids"), apply_edit
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``, without a shuffle.

    A null ``ids`` array decodes to null. Control ids, null elements and out-of-vocabulary ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Each input row produces one output row. Other columns are ignored.
    """

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )[:-1]
        texts = [
            _decode_ids(vocabulary, batch["ids"].slice(*chunk))
            for chunk in zip(*find_runs(offsets // _IDS_PER_BATCH))
        ]
        return pa.record_batch(
            [batch["doc_id"], pa.concat_arrays(texts)], ["doc_id", "text"]
        )

    df = df.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return df.mapInArrow(
        lambda batches: map(decode_batch, batches), "doc_id long, text string"
    )


def _pretokenize(vocabulary: Vocabulary, texts: pa.Array) -> Words:
    data, offsets = to_utf8(texts)
    if vocabulary.adds_space:
        lengths = np.diff(offsets)
        data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
        offsets = lengths_to_offsets(lengths + (lengths > 0))
    return cut_words(data, offsets, ~vocabulary.stay_together)


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.StringArray:
    piece_bytes, sizes = vocabulary.spellings
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    is_known = (ids >= 0) & (ids < len(sizes))
    ids = ids[is_known]
    counts = sequence_sums(is_known, counts)
    data = take_sequences(piece_bytes, sizes, ids).tobytes()
    offsets = lengths_to_offsets(sequence_sums(sizes[ids], counts)).tolist()
    prefix = b" " * vocabulary.adds_space
    texts = [
        data[start:end].removeprefix(prefix).decode(errors="replace")
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def _lowest_margin_words(
    margins: np.ndarray, word_counts: np.ndarray, k: int
) -> list[list[int]]:
    """Return the sorted positions of each text's ``k`` lowest-margin words, skipping words with only one path."""
    sort_keys = np.minimum(margins, _NO_MARGIN) << 32 | np.arange(len(margins))
    nonempty_texts = np.flatnonzero(word_counts)
    selected = np.full((len(word_counts), k), -1)
    for i in range(k):
        min_keys = np.minimum.reduceat(
            sort_keys, lengths_to_offsets(word_counts)[nonempty_texts]
        )
        selected[nonempty_texts, i] = np.where(
            min_keys >> 32 < _NO_MARGIN, min_keys & 0xFFFFFFFF, -1
        )
        sort_keys[min_keys & 0xFFFFFFFF] |= _NO_MARGIN << 32
    return [
        [position for position in row if position >= 0]
        for row in np.sort(selected).tolist()
    ]


def _find_alternatives(
    lattice: Lattice,
    words: Words,
    pieces: np.ndarray,
    lengths: np.ndarray,
    scores: np.ndarray,
    n: int,
) -> list[list[tuple]]:
    """Return the score and edits of each text's segmentations ranked 2 through ``n``."""
    piece_offsets = lengths_to_offsets(lengths)
    id_offsets = lengths_to_offsets(lengths[words.which])
    best_scores = lattice.scores

    @cache
    def get_alt_paths(word: int) -> list[tuple[int, list[int]]]:
        best_ids = pieces[piece_offsets[word] : piece_offsets[word + 1]].tolist()
        return [
            (int(best_scores[word]) - score, ids)
            for score, ids in lattice.n_best(word, n)
            if ids != best_ids
        ]

    result = []
    candidates = _lowest_margin_words(lattice.leads[words.which], words.counts, n - 1)
    for score, text_offset, positions in zip(
        scores.tolist(),
        id_offsets[lengths_to_offsets(words.counts)].tolist(),
        candidates,
    ):
        beam = [(0, [])]
        for position in positions:
            word = int(words.which[position])
            span = int(id_offsets[position]) - text_offset, int(lengths[word])
            expanded = [
                (loss + delta, [*edits, (*span, ids)])
                for loss, edits in beam
                for delta, ids in get_alt_paths(word)
            ]
            beam = sorted(beam + expanded, key=itemgetter(0))[:n]
        result.append(
            [((score - loss) * SCORE_UNIT, edits) for loss, edits in beam[1:]]
        )
    return result
