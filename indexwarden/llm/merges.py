"""Vectorized application of byte-level BPE merges to batches of short words."""

import numpy as np

from indexwarden.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges

_SLOT_BITS = 20

# Byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
UNICODE_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _PRINTABLE), 0x100))


class MergeTable:
    """Linear-probing hash table of the BPE merges in a tokenizer file's `model` section."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        byte_to_unicode = {byte: code for code, byte in UNICODE_TO_BYTE.items()}
        alphabet = [chr(byte_to_unicode.get(byte, byte)) for byte in range(256)]
        self._inner, self._last = (
            np.array([vocabulary.get(char + suffix, 0) for char in alphabet], np.int32)
            for suffix in ("", end_of_word_suffix)
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        token_ids = [
            vocabulary.get(token, 0) for a, b in merges for token in (a, b, a + b)
        ]
        left, right, self._merged = np.array(token_ids, np.int32).reshape(-1, 3).T
        keys = _pack_pair_keys(left, right)
        self._no_merge = len(merges)
        self._pairs = np.append(keys, -1)

        ranks = np.argsort(_hash_to_slots(keys))
        indices = np.arange(len(keys))
        self._ranks = np.full(
            (1 << _SLOT_BITS) + len(keys) + 1, self._no_merge, np.int32
        )
        self._ranks[
            np.maximum.accumulate(_hash_to_slots(keys)[ranks] - indices) + indices
        ] = ranks

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as bytes and offsets, into token ids and offsets.

        Words with the same symbol count form the columns of one matrix. Each step applies every
        word's lowest-rank merge (leftmost on ties), moving it into the batch one symbol shorter.
        """
        symbols = self._inner[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        max_length = int(lengths.max(initial=1))
        n_tokens = np.zeros_like(lengths)
        words, tokens = np.empty(0, int), np.empty((max_length, 0), np.int32)
        ranks = tokens[1:]
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            positions = np.arange(length)[:, None]
            new_tokens = symbols[offsets[new_words] + positions]
            words, tokens = np.append(words, new_words), np.hstack([tokens, new_tokens])
            ranks = np.hstack([ranks, self._rank_of(new_tokens[:-1], new_tokens[1:])])

            min_ranks = ranks.min(axis=0, initial=self._no_merge)
            done = min_ranks == self._no_merge
            symbols[offsets[words[done]] + positions] = tokens.compress(done, axis=1)
            n_tokens[words[done]] = length
            words, min_ranks, tokens, ranks = (
                a.compress(~done, -1) for a in (words, min_ranks, tokens, ranks)
            )
            if length > 1:
                tokens, ranks = self._merge(tokens, ranks, min_ranks)
        return symbols[concat_ranges(offsets[:-1], n_tokens)], lengths_to_offsets(
            n_tokens
        )

    def _merge(
        self, tokens: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray
    ) -> tuple:
        """Apply each column's lowest-rank merge and update the ranks of the two adjacent pairs."""
        before_merge = ranks != min_ranks
        for row in range(1, len(before_merge)):
            before_merge[row] &= before_merge[row - 1]
        merge_pos = before_merge.sum(axis=0, dtype=np.int16)
        tokens = tokens[1:] + before_merge * (tokens[:-1] - tokens[1:])
        ranks = ranks[1:] + before_merge[:-1] * (ranks[:-1] - ranks[1:])
        tokens[merge_pos, np.arange(len(min_ranks))] = self._merged[min_ranks]
        for pos in (merge_pos - 1, merge_pos):
            columns = np.flatnonzero((pos >= 0) & (pos < len(ranks)))
            pos = pos[columns]
            ranks[pos, columns] = self._rank_of(
                tokens[pos, columns], tokens[pos + 1, columns]
            )
        return tokens, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right).ravel()
        slots = _hash_to_slots(keys)
        ranks = self._ranks[slots]
        collisions = np.flatnonzero(
            (ranks != self._no_merge) & (self._pairs[ranks] != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._ranks[slots[collisions]]
            collisions = collisions[
                (probed_ranks != self._no_merge)
                & (self._pairs[probed_ranks] != keys[collisions])
            ]
        return ranks.reshape(left.shape)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _SLOT_BITS)).view(np.int64)
