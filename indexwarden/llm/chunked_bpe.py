"""Byte-level BPE encoding and decoding, with a cache of encoded content-defined chunks.

A rolling hash splits each text into chunks, so a repeated passage yields the same chunks regardless
of its position. Chunks are counted by fingerprint across the corpus. Cached chunks are encoded once
and broadcast to all tasks; cache misses are encoded locally.

A chunk boundary can fall inside a word, producing incorrect tokens. The text around each boundary
is therefore re-encoded in a window that doubles until, on both sides, the re-encoded tokens and the
chunk tokens agree on a word boundary that no token can cross. Between two such word boundaries the
re-encoded tokens match those of the full text, so the result is exact.

Documents are never shuffled, only fingerprints and one copy per task of each cached chunk.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.documents import doc_id, configure_arrow_batch_size, sanitized_text
from indexwarden.llm.hashing import compute_rolling_hashes
from indexwarden.llm.ranking import with_rank
from indexwarden.llm.word_encoder import (
    BroadcastTokenizer,
    WordEncoder,
    find_word_boundaries,
)

_HASH_WINDOW = 16
_INITIAL_WINDOW_RADIUS = 12
_NO_TOKEN = -1


@dataclass(frozen=True)
class ChunkingConfig:
    """Target chunk size and limits for the broadcast chunk cache.

    The cache holds the chunks that save the most encoding work, up to `max_shared` times
    `max_shared_bytes` of text. These limits affect the cache hit rate, never the output.
    """

    mean_bytes: int = 256
    max_shared: int = 50_000
    max_shared_bytes: int = 1_024


def encode_documents(
    documents: DataFrame, tokenizer_path: str, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids` and `decoded_sha256`.

    The ids match the `tokenizers` library's output without added special tokens. The digest is
    computed from the decoded text, so a round trip can be verified without storing texts twice.
    Null or empty text yields no ids, and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    token_bytes = tokenizer.token_bytes()
    texts = documents.select(doc_id(), sanitized_text())
    chunk_cache = spark.sparkContext.broadcast(
        build_chunk_cache(texts, tokenizer, config)
    )
    arrays.release_memory()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(
            tokenizer.encoder(), token_bytes, chunk_cache.value, config
        )
        for batch in arrays.iter_text_slices(batches):
            ids = encoder.encode(batch["text"])
            digests = [
                hashlib.sha256(t.encode()).hexdigest()
                for t in _decode_ids(ids, token_bytes)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded_sha256": digests}
            )

    return texts.mapInArrow(
        encode, "doc_id bigint, ids array<int>, decoded_sha256 string"
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, returning `doc_id` and `text`.

    Null ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = BroadcastTokenizer(encoded.sparkSession, tokenizer_path).token_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = list(_decode_ids(batch["ids"], token_bytes))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    return encoded.select(doc_id(), "ids").mapInArrow(
        decode, "doc_id bigint, text string"
    )


def build_chunk_cache(
    texts: DataFrame, tokenizer: BroadcastTokenizer, config: ChunkingConfig
) -> pa.Table:
    """Encode the top repeated chunks by bytes saved, once each; return `fingerprint` and `ids`."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks, fingerprints in _iter_chunk_batches(batches, config):
            yield pa.record_batch(
                {"fingerprint": fingerprints, "n_bytes": pc.binary_length(chunks)}
            )

    chunk_sizes = texts.select("text").mapInArrow(
        compute_fingerprints, "fingerprint binary, n_bytes int"
    )
    candidates = chunk_sizes.where(F.col("n_bytes") <= config.max_shared_bytes)
    candidates = candidates.groupBy("fingerprint", "n_bytes").count().where("count > 1")
    bytes_saved = (F.col("count") - 1) * F.col("n_bytes")
    ranked = with_rank(candidates, [bytes_saved.desc(), "fingerprint"])
    top_chunks = ranked.where(F.col("rank") < config.max_shared).select("fingerprint")
    cache_keys = set(top_chunks.toArrow()["fingerprint"].to_pylist())

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = set(cache_keys)
        for chunks, fingerprints in _iter_chunk_batches(batches, config):
            index_by_key = {
                key: i for i, key in enumerate(fingerprints) if key in unseen
            }
            unseen.difference_update(index_by_key)
            if index_by_key:
                matched_chunks = chunks.take(list(index_by_key.values()))
                yield pa.record_batch(
                    {"fingerprint": list(index_by_key), "text": matched_chunks}
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            ids = arrays.pack_lists(
                *tokenizer.encoder().encode(*arrays.unpack_bytes(batch["text"]))
            )
            yield pa.record_batch({"fingerprint": batch["fingerprint"], "ids": ids})

    chunks = texts.select("text").mapInArrow(
        extract_chunks, "fingerprint binary, text binary"
    )
    distinct_chunks = chunks.dropDuplicates(["fingerprint"])
    return distinct_chunks.mapInArrow(
        encode, "fingerprint binary, ids array<int>"
    ).toArrow()


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Return text boundaries plus character starts where the rolling hash is below a threshold."""
    candidates = np.flatnonzero(
        compute_rolling_hashes(data, _HASH_WINDOW) - np.uint64(1) < 2**64 // mean_bytes
    )
    return np.union1d(candidates[~_is_continuation_byte(data[candidates])], offsets)


class _ChunkEncoder:
    """Encodes texts chunk by chunk, indexing tokens by their starting byte offset."""

    def __init__(
        self,
        encoder: WordEncoder,
        token_bytes: pa.Array,
        cache: pa.Table,
        config: ChunkingConfig,
    ) -> None:
        self._words = encoder
        self._mean_bytes = config.mean_bytes
        self._token_lengths = np.asarray(pc.binary_length(token_bytes))
        self._shared_ids, self._shared_offsets = arrays.unpack_lists(cache["ids"])
        self._shared = {
            key: row for row, key in enumerate(cache["fingerprint"].to_pylist())
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.unpack_bytes(texts)
        bounds = find_chunk_boundaries(data, offsets, self._mean_bytes)
        token_at = self._chunk_tokens(data, bounds)
        self._repair_joins(token_at, data, offsets, bounds)
        starts = np.flatnonzero(token_at[:-1] != _NO_TOKEN)
        return arrays.pack_lists(token_at[starts], np.searchsorted(starts, offsets))

    def _chunk_tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        rows = np.array(
            [self._shared.get(key, -1) for key in _fingerprint_chunks(data, bounds)],
            int,
        )
        is_miss = rows < 0
        token_at = self._encode_spans(data, bounds[:-1][is_miss], bounds[1:][is_miss])
        cache_starts = self._shared_offsets[rows[~is_miss]]
        counts = self._shared_offsets[rows[~is_miss] + 1] - cache_starts
        cached_ids = self._shared_ids[arrays.concat_ranges(cache_starts, counts)]
        self._lay_out(
            token_at,
            cached_ids,
            arrays.lengths_to_offsets(counts),
            bounds[:-1][~is_miss],
        )
        return token_at

    def _repair_joins(
        self,
        token_at: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        is_word_boundary = find_word_boundaries(data, offsets)
        pending = bounds[~is_word_boundary[bounds]]
        radius = _INITIAL_WINDOW_RADIUS
        while len(pending):
            starts, ends = _get_boundary_windows(data, offsets, pending, radius)
            new_token_at = self._encode_spans(data, starts, ends)
            is_new_boundary = new_token_at != _NO_TOKEN
            is_new_boundary[ends] = True
            anchors = np.flatnonzero(
                is_word_boundary & is_new_boundary & (token_at != _NO_TOKEN)
            )
            anchors = np.concatenate([[-1], anchors, [len(data) + 1]])
            right = np.searchsorted(anchors, pending)
            window = np.searchsorted(ends, pending)
            is_resolved = (anchors[right - 1] >= starts[window]) & (
                anchors[right] <= ends[window]
            )
            end_idx = np.unique(right[is_resolved])
            repair_idx = arrays.concat_ranges(
                anchors[end_idx - 1], np.diff(anchors)[end_idx - 1]
            )
            token_at[repair_idx] = new_token_at[repair_idx]
            pending = pending[~is_resolved]
            radius = 2 * radius

    def _encode_spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode each span independently. A trailing sentinel marks the end as a boundary."""
        token_at = np.full(len(data) + 1, _NO_TOKEN, np.int32)
        token_at[-1] = 0
        spans = arrays.pack_spans(data, starts, ends)
        self._lay_out(
            token_at, *self._words.encode(*arrays.unpack_bytes(spans)), starts
        )
        return token_at

    def _lay_out(
        self,
        token_at: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        byte_offsets = arrays.lengths_to_offsets(self._token_lengths[ids])
        shifts = np.repeat(starts - byte_offsets[id_offsets[:-1]], np.diff(id_offsets))
        token_at[byte_offsets[:-1] + shifts] = ids


def _get_boundary_windows(
    data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return disjoint, character-aligned windows around chunk boundaries, each within one text."""
    row_indices = np.searchsorted(offsets, bounds) - 1
    starts = _align_to_char_starts(
        data, np.maximum(bounds - radius, offsets[row_indices])
    )
    ends = _align_to_char_starts(
        data, np.minimum(bounds + radius, offsets[row_indices + 1])
    )
    return arrays.merge_intervals(starts, ends, row_indices)[:2]


def _align_to_char_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        is_mid_char = _is_continuation_byte(data.take(positions, mode="clip")) & (
            positions < len(data)
        )
        positions = positions - is_mid_char
    return positions


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _fingerprint_chunks(data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in pairwise(bounds.tolist())
    ]


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch], config: ChunkingConfig
) -> Iterator[tuple[pa.BinaryArray, list[bytes]]]:
    for batch in arrays.iter_text_slices(batches):
        data, offsets = arrays.unpack_bytes(batch["text"])
        if len(data):
            bounds = find_chunk_boundaries(data, offsets, config.mean_bytes)
            yield arrays.pack_bytes(data, bounds), _fingerprint_chunks(data, bounds)


def _decode_ids(ids: pa.ListArray, token_bytes: pa.Array) -> Iterator[str]:
    flat_ids, offsets = arrays.unpack_lists(ids)
    data, token_offsets = arrays.unpack_bytes(token_bytes.take(flat_ids))
    for start, end in pairwise(token_offsets[offsets].tolist()):
        yield str(data[start:end], "utf-8", "replace")
