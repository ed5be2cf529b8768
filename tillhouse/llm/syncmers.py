"""Fingerprint documents with closed syncmers (Edgar, 2021) and compare the fingerprints by position.

A k-mer (a substring of ``k`` code points) is an anchor if its first or last s-mer has the minimum hash among its
s-mers. This depends only on the k-mer, so a passage has the same anchors in any text that contains it, and consecutive
anchors are at most ``k - s`` apart. A fingerprint is the list of a text's anchors and their positions.

Two texts share a passage when overlapping anchors in one also appear in the other, all shifted by the same offset. An
isolated anchor match is treated as a coincidence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import to_list_array, mix, lengths_to_offsets, find_runs
from tillhouse.llm.texts import map_blocks

_BLOCK_BYTES = 128 << 10

# Padding for texts shorter than one anchor. It is not a Unicode scalar value, so it cannot appear in the input.
_FILLER = "\udfff"

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)
_MATCH_TYPE = pa.struct(
    {
        "digest": pa.string(),
        "likeness": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


class Fingerprint(NamedTuple):
    """The anchors of a text of ``length`` code points, ordered by position."""

    positions: np.ndarray
    hashes: np.ndarray
    length: int

    def digest(self) -> str:
        """Return a deterministic hex digest of the anchor positions and hashes."""
        return xxhash.xxh3_128_hexdigest(
            self.positions.tobytes() + self.hashes.tobytes()
        )

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes, made unique by adding their occurrence number, and their anchor indices."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        return (
            hashes
            + (np.arange(len(hashes)) - np.searchsorted(hashes, hashes)).view(
                np.uint64
            ),
            order,
        )


@dataclass(frozen=True)
class Syncmers:
    """The k-mer and s-mer lengths of a syncmer scheme. Anchor density is about ``2 / (k - s + 1)``."""

    k: int = 16
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def fingerprints(self, texts: pa.Array) -> list[Fingerprint]:
        """Fingerprint each text. If it is null, empty or too short to guarantee an anchor, its first k-mer is used as one."""
        k, s = self.k, self.s
        texts = texts.fill_null("").to_pylist()
        lengths = np.array(list(map(len, texts)), np.int64)
        joined = "".join(text.ljust(k, _FILLER) for text in texts) or k * _FILLER
        smer_hashes = _ngram_hashes(
            np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), s
        )
        min_hashes = _window_minima(smer_hashes, k - s + 1)
        is_anchor = (smer_hashes[: len(min_hashes)] == min_hashes) | (
            smer_hashes[k - s :] == min_hashes
        )

        offsets = lengths_to_offsets(np.maximum(lengths, k))
        is_anchor[(offsets[1:-1, None] - np.arange(1, k)).ravel()] = False
        is_anchor[offsets[:-1][lengths < 2 * k - s]] = True
        positions = np.flatnonzero(is_anchor)
        hashes = np.zeros(len(positions), np.uint64)
        for smer_offset in (*range(0, k - s, s), k - s):
            hashes = mix(hashes + smer_hashes[positions + smer_offset])
        bounds = np.searchsorted(positions, offsets).tolist()
        return [
            Fingerprint(positions[start:end] - offset, hashes[start:end], length)
            for start, end, offset, length in zip(
                bounds, bounds[1:], offsets.tolist(), lengths.tolist()
            )
        ]

    def match(
        self, left: Fingerprint, right: Fingerprint
    ) -> tuple[float, list[tuple[int, int, int]]]:
        """Return the fraction of both texts' anchors in shared passages, and each passage's two starts and length.

        The n-th occurrence of a hash in ``left`` is paired with the n-th in ``right``, so repetition adds no extra cost.
        """
        (left_keys, left_order), (right_keys, right_order) = (
            left.numbered(),
            right.numbered(),
        )
        indices = np.minimum(
            np.searchsorted(right_keys, left_keys), len(right_keys) - 1
        )
        is_match = right_keys[indices] == left_keys
        if not is_match.any():
            return 0.0, []
        left_to_right = np.full(len(left_keys), -1)
        left_to_right[left_order[is_match]] = right_order[indices[is_match]]
        left_pos = left.positions[left_to_right >= 0]
        right_pos = right.positions[left_to_right[left_to_right >= 0]]

        breaks = (np.diff(left_pos) != np.diff(right_pos)) | (
            np.diff(left_pos) > self.k
        )
        run_starts, run_lengths = find_runs(lengths_to_offsets(breaks))
        is_passage = run_lengths >= min(2, len(left_keys), len(right_keys))
        run_starts = run_starts[is_passage]
        run_lengths = run_lengths[is_passage]
        lengths = (
            np.minimum(left_pos[run_starts + run_lengths - 1] + self.k, left.length)
            - left_pos[run_starts]
        )
        passages = list(
            zip(
                left_pos[run_starts].tolist(),
                right_pos[run_starts].tolist(),
                lengths.tolist(),
            )
        )
        return 2 * int(run_lengths.sum()) / (len(left_keys) + len(right_keys)), passages


def _ngram_hashes(code_points: np.ndarray, n: int) -> np.ndarray:
    """Return a 32-bit hash of every n-gram of code points."""
    hashes = np.zeros(len(code_points) - n + 1, np.uint32)
    for offset in range(n):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
    return hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Fingerprint each full ``text``, returning ``doc_id``, ``anchors`` (0-based ``position``, ``hash``) and ``digest``.

    Runs without a shuffle. A null text is treated as empty, and every text has at least one anchor. If s-mers tie for
    the minimum hash, the k-mer is an anchor as long as one of them is at either end. Each input row produces one output
    row regardless of its id, so empty input gives empty output. Other columns are ignored.
    """

    def fingerprint_block(block: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = syncmers.fingerprints(block["text"])
        positions, hashes, _ = zip(*fingerprints)
        fields = [np.concatenate(positions), np.concatenate(hashes).view(np.int64)]
        anchors = to_list_array(
            pa.StructArray.from_arrays(fields, ["position", "hash"]),
            list(map(len, positions)),
        )
        columns = [block["doc_id"], anchors, [fp.digest() for fp in fingerprints]]
        return pa.record_batch(columns, ["doc_id", "anchors", "digest"])

    schema = (
        "doc_id long, anchors array<struct<position:long, hash:long>>, digest string"
    )
    return map_blocks(
        docs.select(col("doc_id").cast("long"), "text"),
        fingerprint_block,
        schema,
        _BLOCK_BYTES,
    )


def compare_texts(df: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Compare each row's full ``text`` with every text in its ``others`` array, without a shuffle.

    Replaces those two columns with the text's ``digest`` and ``matches``. Each match holds the other text's ``digest``,
    a similarity score from 0 to 1 (``likeness``), and the shared ``passages`` (``start``, ``other_start`` and
    ``length``, in code points).

    Null texts and null arrays are treated as empty, and identical texts have a ``likeness`` of 1. Each input row
    produces one output row, so empty input gives empty output. Existing ``digest`` and ``matches`` columns are
    replaced, and other columns pass through.
    """
    df = df.drop("digest", "matches")
    result_schema = pa.schema({"digest": pa.string(), "matches": pa.list_(_MATCH_TYPE)})

    def compare_block(block: pa.RecordBatch) -> pa.RecordBatch:
        text_fps = syncmers.fingerprints(block["text"])
        other_fps = syncmers.fingerprints(block["others"].flatten())
        offsets = lengths_to_offsets(
            pc.list_value_length(block["others"]).fill_null(0).to_numpy()
        )
        matches = [
            [
                (other_fp.digest(), *syncmers.match(fp, other_fp))
                for other_fp in other_fps[start:end]
            ]
            for fp, start, end in zip(text_fps, offsets, offsets[1:])
        ]
        passthrough = block.drop_columns(["text", "others"])
        results = pa.record_batch(
            [[fp.digest() for fp in text_fps], matches], result_schema
        )
        return pa.record_batch(
            [*passthrough.columns, *results.columns],
            [*passthrough.schema.names, *result_schema.names],
        )

    output_schema = StructType(
        [*df.drop("text", "others").schema, *from_arrow_schema(result_schema)]
    )
    return map_blocks(df, compare_block, output_schema, _BLOCK_BYTES)
