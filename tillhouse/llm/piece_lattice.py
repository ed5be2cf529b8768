"""Lattice of all possible segmentations of words under a SentencePiece vocabulary."""

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import ranges, sequence_sums
from tillhouse.llm.texts import to_utf8

# Natural log probabilities are stored as fixed-point multiples of this unit, so equal sums compare exactly equal.
SCORE_UNIT = 2.0**-16
NO_PATH = -(2**60)

# Fallback bytes score this much below the rarest piece, matching SentencePiece's penalty for unknown characters.
_FALLBACK_PENALTY = 10.0

# Vectorize across words up to this byte position. Too few words are longer to benefit, so later edges run sequentially.
_MAX_VECTORIZED_POSITIONS = 64


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log probabilities indexed by piece id, with id lookups for text pieces and fallback bytes."""

    surfaces: list[bytes]
    scores: np.ndarray
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model file, which must have byte fallback enabled.

        Unigram models store log probabilities. BPE models store only the merge order, so each piece's probability is
        derived from its rank using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        surfaces = [b""] * len(model)
        ids = {}
        byte_ids = {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:-1])
                byte_ids[surfaces[piece_id][0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces[piece_id] = piece.replace(
                    "\N{LOWER ONE EIGHTH BLOCK}", " "
                ).encode()
                ids[surfaces[piece_id]] = piece_id
        if len(byte_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )

        piece_scores = np.array(
            [model.get_score(piece_id) for piece_id in ids.values()]
        )
        if (piece_scores == np.round(piece_scores)).all():
            zipf = 1 / (1 + np.argsort(np.argsort(-piece_scores, kind="stable")))
            piece_scores = np.log(zipf / zipf.sum())
        scores = np.full(len(model), piece_scores.min() - _FALLBACK_PENALTY)
        scores[list(ids.values())] = piece_scores
        adds_space = surfaces[model.encode("a")[0]].startswith(b" ")
        byte_to_id = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        return cls(
            surfaces,
            np.rint(scores / SCORE_UNIT).astype(np.int64),
            ids,
            byte_to_id,
            adds_space,
        )

    @cached_property
    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated bytes of all surface forms, and the byte length of each."""
        return np.frombuffer(b"".join(self.surfaces), np.uint8), np.array(
            list(map(len, self.surfaces))
        )

    @cached_property
    def stay_together(self) -> np.ndarray:
        """Boolean mask, indexed by (byte, next byte), of pairs that can be adjacent within a piece or character.

        Every lattice path has a boundary between any other pair, so text can safely be split there.
        """
        mask = np.zeros((256, 256), bool)
        mask[:, 0x80:0xC0] = True
        mask[
            tuple(zip(*{pair for piece in self.ids for pair in zip(piece, piece[1:])}))
        ] = True
        return mask

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Reversed-piece trie as (edges, piece id by node). Edge ``n``, ``256 * node + byte``, leads to ``n + 1``."""
        transitions, pieces = {}, {}
        for piece, piece_id in self.ids.items():
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            pieces[node] = piece_id
        node_to_piece = np.full(len(transitions) + 1, -1, np.int32)
        node_to_piece[list(pieces)] = list(pieces.values())
        return pd.Index(list(transitions)), node_to_piece


class Lattice:
    """Segmentation lattices for a batch of words, scored in a single forward Viterbi pass.

    Node ``i`` is the position after byte ``i``. All words share one start node, which has the last index.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        self._data, self._offsets = to_utf8(words)
        self._start = len(self._data)
        self._places = ranges(0, np.diff(self._offsets))
        self._has_piece = np.zeros(self._start, bool)
        # Per node: the best and second-best path scores, and the best path's last piece and backpointer.
        self._best, self._second = np.full((2, self._start + 1), NO_PATH)
        self._piece, self._previous = np.zeros((2, self._start), np.int32)
        self._best[self._start] = 0
        self._forward()

    def _edges(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return edges grouped as (piece length, end nodes, piece ids), each group sorted by position in the word."""
        transitions, node_to_piece = self.vocabulary.trie
        by_position = np.argsort(
            self._places.astype(np.min_scalar_type(self._places.max(initial=0))),
            kind="stable",
        )
        char_indices = np.cumsum(self._data & 0xC0 != 0x80, dtype=np.int32)
        ends = by_position
        nodes = np.zeros(self._start, np.int64)
        edges = []
        for length in count(1):
            nodes = (
                transitions.get_indexer(256 * nodes + self._data[ends - length + 1]) + 1
            )
            is_piece = node_to_piece[nodes] >= 0
            match_ends = ends[is_piece]
            edges.append((length, match_ends, node_to_piece[nodes[is_piece]]))
            single_char_ends = match_ends[
                char_indices[match_ends] == char_indices[match_ends - length + 1]
            ]
            self._has_piece[single_char_ends[:, None] - np.arange(length)] = True
            can_extend = (nodes > 0) & (self._places[ends] >= length)
            ends, nodes = ends[can_extend], nodes[can_extend]
            if not len(ends):
                break
        fallback_ends = by_position[~self._has_piece[by_position]]
        return [
            *edges,
            (1, fallback_ends, self.vocabulary.byte_ids[self._data[fallback_ends]]),
        ]

    def _forward(self) -> None:
        positions = np.arange(_MAX_VECTORIZED_POSITIONS + 1)
        groups = []
        for length, ends, pieces in self._edges():
            starts = np.where(self._places[ends] >= length, ends - length, self._start)
            bounds = np.searchsorted(self._places[ends], positions).tolist()
            groups.append(
                (bounds, ends, starts, pieces, self.vocabulary.scores[pieces])
            )
        for position in range(_MAX_VECTORIZED_POSITIONS):
            for bounds, *columns in groups:
                if bounds[position] < bounds[position + 1]:
                    self._relax(
                        *(
                            column[bounds[position] : bounds[position + 1]]
                            for column in columns
                        )
                    )
        remaining_edges = (
            [column[bounds[-1] :] for column in columns] for bounds, *columns in groups
        )
        self._relax_in_turn(*map(np.concatenate, zip(*remaining_edges)))

    def _relax(
        self,
        ends: np.ndarray,
        starts: np.ndarray,
        pieces: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        candidate = self._best[starts] + scores
        current = self._best[ends]
        second_best = np.maximum(self._second[ends], self._second[starts] + scores)
        self._second[ends] = np.maximum(np.minimum(candidate, current), second_best)
        better = candidate > current
        ends = ends[better]
        self._best[ends], self._piece[ends], self._previous[ends] = (
            candidate[better],
            pieces[better],
            starts[better],
        )

    def _relax_in_turn(self, *edges: np.ndarray) -> None:
        """Relax edges sequentially. Unlike :meth:`_relax`, this supports edges that depend on each other."""
        ends, starts, pieces, scores = map(memoryview, edges)
        best, second, piece, previous = map(
            memoryview, (self._best, self._second, self._piece, self._previous)
        )
        for edge in memoryview(np.argsort(ends, kind="stable")):
            end = ends[edge]
            start = starts[edge]
            score = scores[edge]
            candidate = best[start] + score
            current = best[end]
            second[end] = max(
                min(candidate, current), second[end], second[start] + score
            )
            if candidate > current:
                best[end], piece[end], previous[end] = candidate, pieces[edge], start

    @property
    def scores(self) -> np.ndarray:
        """The score of each word's best path."""
        return self._best[self._offsets[1:] - 1]

    @property
    def leads(self) -> np.ndarray:
        """The score margin between each word's best and second-best paths; very large if there is only one path."""
        return self.scores - self._second[self._offsets[1:] - 1]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all best paths, and the number of pieces per word."""
        on_path = np.zeros(self._start, bool)
        nodes = self._offsets[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = self._previous[nodes]
            nodes = nodes[nodes != self._start]
        return self._piece[on_path], sequence_sums(on_path, np.diff(self._offsets))

    def n_best(self, word_index: int, n: int) -> list[tuple[int, list[int]]]:
        """Return (score, piece ids) for a word's ``n`` best paths, best first, using backward A* search.

        A node's forward score is an exact heuristic, so complete paths are dequeued in score order and the queue can
        be pruned to the number of paths still needed. Ties go to the candidate nearest the start of the word;
        otherwise the many tied paths through a run of one repeated character would be explored breadth-first.
        """
        word_start, word_end = self._offsets[word_index : word_index + 2]
        word_bytes = self._data[word_start:word_end].tobytes()
        has_piece = self._has_piece[word_start:word_end]
        forward_scores = [0, *self._best[word_start:word_end].tolist()]
        vocabulary = self.vocabulary
        counter = count()
        paths = []
        queue = [(-forward_scores[-1], len(word_bytes), next(counter), 0, None)]
        while queue:
            _, end, _, score, tail = queue.pop(0)
            if end == 0:
                paths.append((score, _flatten_linked_list(tail)))
                continue
            starts = range(max(end - self._longest_piece, 0), end)
            edges = [
                (start, vocabulary.ids.get(word_bytes[start:end])) for start in starts
            ]
            if not has_piece[end - 1]:
                edges.append((end - 1, int(vocabulary.byte_ids[word_bytes[end - 1]])))
            for start, piece in edges:
                if piece is not None:
                    new_score = score + int(vocabulary.scores[piece])
                    queue.append(
                        (
                            -new_score - forward_scores[start],
                            start,
                            next(counter),
                            new_score,
                            (piece, tail),
                        )
                    )
            queue = sorted(queue)[: n - len(paths)]
        return paths

    @cached_property
    def _longest_piece(self) -> int:
        return int(self.vocabulary.spellings[1].max())


def _flatten_linked_list(tail: tuple | None) -> list[int]:
    pieces = []
    while tail:
        piece, tail = tail
        pieces.append(piece)
    return pieces
