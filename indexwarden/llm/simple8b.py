"""Simple-8b word-aligned encoding of unsigned integers.

Based on Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). The top four bits of a word
are a selector giving the count and bit width of the values packed into the other 60, lowest bits
first. One selector is an escape: a value wider than 60 bits takes two escape words, low half first.

Values are encoded in blocks that each start on a new word, so decoding can begin at any block and
encoding can be vectorized across blocks.
"""

import numpy as np

from indexwarden.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 512
ESCAPE = 15

# Values per word and bits per value for selectors 0 to 14, followed by the escape selector.
_VALUES_PER_WORD = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
_BIT_WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 32])

_PAYLOAD_BITS = 60
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values, returning the packed words and the word offset of each block."""
    values = values.astype(np.uint64)
    best_selectors = _find_densest_selectors(values)
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    offsets = lengths_to_offsets(1 + (selectors == ESCAPE))
    words = np.empty(offsets[-1], np.uint64)
    for selector in np.unique(selectors).tolist():
        indices = np.flatnonzero(selectors == selector)
        tag = np.uint64(selector << _PAYLOAD_BITS)
        slots = values[
            word_starts[indices] + np.arange(_VALUES_PER_WORD[selector])[:, None]
        ]
        if selector == ESCAPE:
            words[offsets[indices]] = tag | (slots[0] & _LOW_32_MASK)
            words[offsets[indices] + 1] = tag | (slots[0] >> 32)
        else:
            words[offsets[indices]] = tag | np.bitwise_or.reduce(
                slots << _bit_shifts(selector), axis=0
            )
    return words, offsets[:-1][word_starts % BLOCK_VALUES == 0]


def decode(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks, using one vectorized operation per selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _VALUES_PER_WORD[selectors]
    counts[np.flatnonzero(selectors == ESCAPE)[1::2]] = 0
    offsets = lengths_to_offsets(counts)
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.unique(selectors).tolist():
        indices = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            low, high = indices[::2], indices[1::2]
            values[offsets[low]] = (words[low] & _LOW_32_MASK) | (words[high] << 32)
        else:
            slots = offsets[indices] + np.arange(_VALUES_PER_WORD[selector])[:, None]
            mask = np.uint64((1 << int(_BIT_WIDTHS[selector])) - 1)
            values[slots] = (words[indices] >> _bit_shifts(selector)) & mask
    return values


def _bit_shifts(selector: int) -> np.ndarray:
    return (np.arange(_VALUES_PER_WORD[selector]) * _BIT_WIDTHS[selector]).astype(
        np.uint64
    )[:, None]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    n_blocks = -(-len(values) // BLOCK_VALUES)
    best_selectors = np.full((n_blocks, BLOCK_VALUES), ESCAPE, np.uint8)
    for selector in reversed(range(ESCAPE)):
        fits = np.zeros((n_blocks, BLOCK_VALUES), bool)
        fits.ravel()[: len(values)] = values < (1 << int(_BIT_WIDTHS[selector]))
        covered = 1
        while covered < _VALUES_PER_WORD[selector]:
            step = min(covered, _VALUES_PER_WORD[selector] - covered)
            fits = fits[:, :-step] & fits[:, step:]
            covered = covered + step
        if not fits.any():
            break
        # Values that fit a selector also fit all sparser ones, so decrementing ends at the densest.
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.ravel()[: len(values)]


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, packing all blocks greedily in lockstep."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + _VALUES_PER_WORD[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
