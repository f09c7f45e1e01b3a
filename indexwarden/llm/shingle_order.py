"""Shingle sets sorted in a global order, rarest first, and split into fragments by frequency.

The order depends on each shingle's document frequency. Shuffling one row per shingle and text would
move several times the corpus size, so texts are hash-partitioned into blocks of a few megabytes.
Each block sends every reducer (`counter`) one packed list of the shingles assigned to it, and the
reducer returns one byte per shingle. A block sends each shingle once, regardless of its frequency.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.documents import materialize_and_clean_shuffles, sanitized_text
from indexwarden.llm.hashing import hash_ngrams, hash_words

# A shingle's sort key holds this many bits of its hash in the low bits, and its fragment (the
# floored log2 of its document frequency) in the high bits.
HASH_BITS = 57

# Number of 64-bit words in a set's parity bitmap.
BITMAP_WORDS = 4

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_COUNTER = 4

_SHINGLE_SET_SCHEMA = (
    "text_key binary, set_id binary, size bigint, bitmap array<bigint>, "
    "segments array<array<bigint>>"
)


def text_key() -> Column:
    """Return the MD5 fingerprint of the text, treating null as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")


def ordered_sets(
    documents: DataFrame, n_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Build one ordered shingle set per distinct text. `n_bytes` is the total size of the texts.

    `set_id` is the set's fingerprint and `size` its cardinality. `segments` holds the shingles
    shared with other texts, in global order, with one list per fragment. Each flips one bit of
    `bitmap`. `segments` is empty if too few shingles are shared to reach the threshold.
    """
    n_blocks = n_bytes // _BLOCK_BYTES + 1
    n_counters = n_blocks // _BLOCKS_PER_COUNTER + 1
    build_block = partial(_ShingleBlock, width=width, n_counters=n_counters)

    def count_shingles(texts: pa.Table) -> pa.Table:
        return build_block(texts).questions()

    def build_ordered_sets(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        return build_block(texts).ordered_sets(frequencies, threshold)

    texts = documents.select(text_key(), sanitized_text())
    texts = texts.mapInArrow(
        _deduplicate_within_batches, "text_key binary, text string"
    )
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("text_key"), F.lit(n_blocks)))
    blocks = (
        blocks.repartition("block")
        .dropDuplicates(["block", "text_key"])
        .groupBy("block")
    )
    partial_counts = blocks.applyInArrow(
        count_shingles, "block bigint, counter bigint, keys binary, counts binary"
    )
    frequencies = partial_counts.groupBy("counter").applyInArrow(
        _aggregate_shingle_counts, "block bigint, counter bigint, fragments binary"
    )
    return materialize_and_clean_shuffles(
        blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
            build_ordered_sets, _SHINGLE_SET_SCHEMA
        ),
        "sets",
    )


class _ShingleBlock:
    """The shingle sets for one block of texts.

    Shingles are counted by a key made of their reducer id and 32 bits of their hash. A collision
    overestimates both frequencies, but consistently across blocks, so no similar pair is missed.
    """

    def __init__(self, texts: pa.Table, width: int, n_counters: int) -> None:
        self._texts = texts
        words = hash_words(*arrays.unpack_bytes(texts["text"].combine_chunks()))
        shingles, offsets = hash_ngrams(*words, width, whole_if_shorter=True)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        row_indices = arrays.offsets_to_row_indices(offsets)
        distinct_mask = arrays.is_run_start(row_indices, shingles)
        self._shingles = shingles[distinct_mask]
        self._owners = row_indices[distinct_mask]
        reducer_ids = (self._shingles >> 32) % np.uint64(n_counters)
        self._keys = (reducer_ids << 32 | self._shingles & np.uint64(0xFFFFFFFF)).view(
            np.int64
        )

    def questions(self) -> pa.Table:
        keys, counts = np.unique(self._keys, return_counts=True)
        group_starts = np.flatnonzero(arrays.is_run_start(keys >> 32))
        offsets = np.append(group_starts, len(keys))
        return pa.table(
            {
                "block": np.full(len(group_starts), self._texts["block"][0].as_py()),
                "counter": keys[group_starts] >> 32,
                "keys": arrays.pack_bytes(
                    keys.astype(np.uint32).view(np.uint8), 4 * offsets
                ),
                "counts": arrays.pack_bytes(
                    counts.astype(np.uint32).view(np.uint8), 4 * offsets
                ),
            }
        )

    def ordered_sets(self, frequencies: pa.Table, threshold: Fraction) -> pa.Table:
        n_texts = len(self._texts)
        offsets = arrays.row_indices_to_offsets(self._owners, n_texts)
        set_ids = [
            xxhash.xxh3_128_digest(self._shingles[a:b]) for a, b in pairwise(offsets)
        ]

        key_fragments, _ = arrays.unpack_bytes(
            frequencies.sort_by("counter")["fragments"].combine_chunks()
        )
        fragments = key_fragments[np.unique(self._keys, return_inverse=True)[1]].astype(
            np.uint64
        )
        n_shared = np.bincount(self._owners[fragments > 0], minlength=n_texts)
        is_candidate = (
            n_shared * threshold.denominator >= np.diff(offsets) * threshold.numerator
        )
        keep_mask = (fragments > 0) & is_candidate[self._owners]
        sort_keys = fragments[keep_mask] << HASH_BITS | self._shingles[keep_mask] >> (
            64 - HASH_BITS
        )
        row_indices = self._owners[keep_mask]
        sort_keys = sort_keys[np.lexsort((sort_keys, row_indices))].view(np.int64)

        bitmaps = np.zeros((n_texts, BITMAP_WORDS), np.int64)
        np.bitwise_xor.at(
            bitmaps,
            (row_indices, (sort_keys >> 6) % BITMAP_WORDS),
            1 << (sort_keys & 63),
        )
        segment_starts = np.flatnonzero(
            arrays.is_run_start(row_indices, sort_keys >> HASH_BITS)
        )
        segments = arrays.pack_lists(
            sort_keys, np.append(segment_starts, len(sort_keys))
        )
        return pa.table(
            {
                "text_key": self._texts["text_key"],
                "set_id": set_ids,
                "size": np.diff(offsets),
                "bitmap": arrays.pack_rows(bitmaps),
                "segments": arrays.pack_lists(
                    segments,
                    arrays.row_indices_to_offsets(row_indices[segment_starts], n_texts),
                ),
            }
        )


def _aggregate_shingle_counts(questions: pa.Table) -> pa.Table:
    """Sum one reducer's shingle counts across blocks and return the fragments for each block."""
    keys, offsets = arrays.unpack_bytes(questions["keys"].combine_chunks())
    counts, _ = arrays.unpack_bytes(questions["counts"].combine_chunks())
    _, codes = np.unique(keys.view(np.uint32), return_inverse=True)
    fragments = np.log2(np.bincount(codes, counts.view(np.uint32))).astype(np.uint8)
    packed_fragments = arrays.pack_bytes(fragments[codes], offsets // 4)
    return questions.select(["block", "counter"]).append_column(
        "fragments", packed_fragments
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate before the shuffle so that a heavily duplicated text does not skew its block."""
    for batch in filter(len, batches):
        codes = np.asarray(batch["text_key"].dictionary_encode().indices)
        yield batch.take(np.unique(codes, return_index=True)[1])
