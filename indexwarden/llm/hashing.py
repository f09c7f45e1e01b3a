"""Vectorized 64-bit hashing of words, word n-grams and byte windows over batches of texts."""

import numpy as np

from indexwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII A-Z, leaving other bytes unchanged."""
    return data | ((data - np.uint8(0x41) < 26).view(np.uint8) << 5)


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True values, split at text boundaries."""
    is_boundary = np.zeros(len(word_mask) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(word_mask[boundaries[:-1]])
    return boundaries[word_indices], boundaries[word_indices + 1]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return word hashes with per-text offsets."""
    starts, ends = find_word_spans(~is_space(data), offsets)
    return hash_spans(ascii_lower(data), starts, ends), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    windows = _uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_chunks)
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunks = (
        windows[starts[span_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    chunks = mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        chunks, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int, whole_if_shorter: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes in text order, with per-text offsets.

    With `whole_if_shorter`, a text of 1 to n - 1 words produces a single n-gram of all its words.
    """
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - n + 1, np.minimum(n_words, int(whole_if_shorter)))
    starts = concat_ranges(offsets[:-1], counts)
    text_lengths = np.repeat(n_words, counts)
    hashes = word_hashes[starts]
    for step in range(1, n):
        next_hashes = word_hashes.take(starts + step, mode="clip") * (
            step < text_lengths
        )
        hashes = mix64(hashes * GOLDEN_RATIO_64 + next_hashes)
    return hashes, lengths_to_offsets(counts)


def compute_rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling polynomial hash of the zero-padded `width`-byte window at each position.

    `width` must be at most 8 or a power of two. Each window's hash combines the hashes of its two
    halves, so NumPy can vectorize the computation over all positions.
    """
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    hashes = (
        _uint64_windows(padded) & _LOW_BYTE_MASKS[min(width, 8)]
    ) * GOLDEN_RATIO_64
    hashes ^= hashes >> 29
    current_width, factor = 8, int(GOLDEN_RATIO_64)
    while current_width < width:
        hashes = hashes[:-current_width] * np.uint64(factor) + hashes[current_width:]
        current_width = 2 * current_width
        factor = factor * factor % 2**64
    return hashes[: len(data)] * GOLDEN_RATIO_64


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
