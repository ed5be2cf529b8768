"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import find_runs, sequence_sums, take_sequences
from tillhouse.llm.texts import cut_words, from_utf8, to_utf8

# Lookup table of the bytes that can end a UTF-8 encoded Unicode whitespace character.
_IS_SPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)

# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"

_WORDS_PER_TEXT = 128
_BYTES_PER_CALL = 1 << 16

# Size limit of the word cache, about a million words. Frequent words appear early, so no eviction is needed.
_CACHE_BYTES = 20 << 20


class IdEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A plain byte-level tokenizer always starts a new token where whitespace begins or a run of letters ends. For these
    tokenizers, texts are split into words at those boundaries and only uncached words are encoded. Any other
    tokenizer encodes each text in full.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cuts = _build_safe_split_table(json.loads(self._definition))
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.largest_id = max(vocabulary.values())
        self._opens_with_space = np.zeros(self.largest_id + 1, bool)
        self._opens_with_space[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True
        self._remembered = (
            pa.array([], pa.large_string()),
            np.empty(0, np.uint32),
            np.empty(0, np.int64),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count of each text. Null texts have no tokens."""
        words = cut_words(*to_utf8(texts), self._cuts)
        cached_words, *cached_encodings = self._remembered
        cache_indices = (
            pc.index_in(words.distinct, cached_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._are_plain(words.distinct.take(misses))
        plain_words = words.distinct.take(misses[is_plain])
        other_words = words.distinct.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            cached_words
        ) + np.arange(len(misses))

        ids, lengths = map(
            np.concatenate,
            zip(
                cached_encodings,
                self._encode_plain(plain_words),
                self._encode(other_words),
            ),
        )
        if (
            cached_words.nbytes + plain_words.nbytes + other_words.nbytes
            <= _CACHE_BYTES
        ):
            self._remembered = (
                pa.concat_arrays([cached_words, plain_words, other_words]),
                ids,
                lengths,
            )
        word_indices = cache_indices[words.which]
        return take_sequences(ids, lengths, word_indices), sequence_sums(
            lengths[word_indices], words.counts
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of plain words: their only space is the first byte, and a space can safely follow them."""
        data, offsets = to_utf8(words)
        has_one_space = sequence_sums(data == ord(" "), np.diff(offsets)) == 1
        return (
            has_one_space
            & (data[offsets[:-1]] == ord(" "))
            & self._cuts[data[offsets[1:] - 1], ord(" ")]
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in concatenated groups, which halves tokenization time."""
        data, offsets = to_utf8(words)
        ids, _ = self._encode(
            from_utf8(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
        )
        return ids, np.diff(
            np.flatnonzero(self._opens_with_space[ids]), append=len(ids)
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start, count in zip(*find_runs(to_utf8(texts)[1][:-1] // _BYTES_PER_CALL)):
            batch = texts.slice(start, count).to_numpy(zero_copy_only=False).tolist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), np.array(lengths, np.int64)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a table, indexed by (byte, next byte), of where a text can be split without changing its tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any({" ", _SPACE} & set(token["content"]) for token in added_tokens)
    )
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
    can_split = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    can_split[:, list(b" \n")] = ~_IS_SPACE_LAST_BYTE[:, None]
    for token in added_tokens:
        for byte_pair in pairwise(token["content"].encode()):
            can_split[byte_pair] = False
    return can_split & is_plain_byte_level
