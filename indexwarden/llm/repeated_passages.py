"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

A *window* is a substring of `min_bytes` bytes. The corpus suffix array is built in shards,
partitioned so that identical windows always land in the same shard:

1. A window's *anchor* is its minimizer: the minimum rolling hash of its short substrings. Adjacent
   windows usually share an anchor and are shuffled together as one *chunk*.
2. Chunks whose anchor occurs only once contain no duplicates and are filtered out. Identical chunks
   are reduced to their first occurrence and a count, so even a very common passage is sorted once.
3. Chunks with the same anchor are suffix-sorted together. A suffix whose LPF reaches `min_bytes` is
   a later occurrence, and the source of that factor is marked as having a duplicate.

Skewed anchors, with too many windows to sort in one task, fall back to counting windows by 128-bit
fingerprint. This distributes them across all tasks and gives the same result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.documents import doc_id, materialize_and_clean_shuffles
from indexwarden.llm.hashing import compute_rolling_hashes, find_word_spans
from indexwarden.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from indexwarden.operators.frames import get_shuffle_partitions, union_all
from indexwarden.operators.joins import lookup

# Window states: unique, first of several occurrences, or a later occurrence.
_UNIQUE, _FIRST, _LATER = 0, 1, 2

_ROW_KEY = ["document", "variant"]
_RUN_SCHEMA = "document bigint, variant bigint, start bigint, n_windows bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start:bigint,end:bigint>>, kept binary, n_in_later_copies bigint"
)
_WINDOWS_PER_SORT = 1 << 13


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    max_sort_bytes: int = 100_000_000,
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least `min_bytes` UTF-8 bytes.

    `keep_first` keeps the first occurrence, by id and position; otherwise all are removed. Matches
    are found in the original input. They may overlap or occur within one text, but never span
    texts. `max_sort_bytes` limits the memory of one suffix sort and does not affect the result.

    Returns, per input row, `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (end
    exclusive), the `kept` bytes, which may be cut mid-character, and `n_in_later_copies`, the bytes
    removed if first occurrences are kept. Null text is treated as empty, and null ids sort last.
    Rows with the same id and text are duplicates, but none counts as later than another.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    texts = documents.select(
        doc_id(),
        F.coalesce(doc_id(), F.lit(2**63 - 1)).alias("document"),
        F.xxhash64("text").alias("variant"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    chunks = _find_candidate_chunks(texts, min_bytes)
    distinct_chunks = _deduplicate_chunks(
        chunks, texts, min_bytes, max_sort_bytes // min_bytes
    )
    # Windows in candidate chunks default to _LATER, unless overridden by _FIRST or _UNIQUE.
    runs = union_all(
        [
            chunks.select(
                *_ROW_KEY, "start", "n_windows", F.lit(_LATER).alias("state")
            ),
            _find_first_windows_by_suffix_array(
                distinct_chunks.where("not crowded"), min_bytes
            ),
            _find_first_windows_by_counting(
                distinct_chunks.where("crowded"), min_bytes
            ),
        ]
    )
    runs_agg = F.collect_set(F.struct("start", "n_windows", "state")).alias("runs")
    remove_spans = partial(
        _remove_duplicate_spans,
        min_bytes=min_bytes,
        least_state=_LATER if keep_first else _FIRST,
    )
    return texts.join(
        runs.groupBy(*_ROW_KEY).agg(runs_agg), _ROW_KEY, "left"
    ).mapInArrow(remove_spans, _RESULT_SCHEMA)


def _find_candidate_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return chunks, without their text, whose windows may recur in the same or another chunk."""
    schema = f"{_RUN_SCHEMA}, anchor bigint, content bigint, n_anchors bigint"
    chunks = texts.mapInArrow(partial(_pieces, min_bytes=min_bytes), schema)
    anchor_counts = chunks.groupBy("anchor").agg(F.sum("n_anchors").alias("n"))
    repeated_anchors = anchor_counts.where("n > 1").select("anchor")
    return materialize_and_clean_shuffles(
        lookup(chunks.drop("n_anchors"), repeated_anchors, ["anchor"], "left_semi"),
        "pieces",
    )


def _deduplicate_chunks(
    chunks: DataFrame, texts: DataFrame, min_bytes: int, max_windows: int
) -> DataFrame:
    """Keep each chunk's first occurrence, adding `text`, `copies` and the `crowded` skew flag."""
    first_chunks = chunks.groupBy("anchor", "content", "n_windows").agg(
        F.min(F.struct(*_ROW_KEY, "start")).alias("first"), F.count("*").alias("copies")
    )
    skew_flags = first_chunks.groupBy("anchor").agg(
        (F.sum("n_windows") > max_windows).alias("crowded")
    )
    chunk = F.struct("first.start", "n_windows", "anchor", "copies", "crowded")
    by_row = lookup(first_chunks, skew_flags, ["anchor"]).groupBy(
        "first.document", "first.variant"
    )
    texts_with_chunks = texts.join(
        by_row.agg(F.collect_list(chunk).alias("runs")), _ROW_KEY
    )

    def extract_chunk_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            data, offsets = arrays.unpack_bytes(batch["text"])
            runs, row_indices = _flatten_runs(batch)
            starts = offsets[row_indices] + runs["start"]
            ends = starts + runs["n_windows"] + min_bytes - 1
            runs["text"] = [
                data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in _ROW_KEY} | runs
            )

    schema = (
        f"{_RUN_SCHEMA}, anchor bigint, copies bigint, crowded boolean, text binary"
    )
    return materialize_and_clean_shuffles(
        texts_with_chunks.mapInArrow(extract_chunk_text, schema), "distinct-pieces"
    )


def _find_first_windows_by_suffix_array(chunks: DataFrame, min_bytes: int) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "anchor"):
            group_starts = np.flatnonzero(
                arrays.is_run_start(np.asarray(batch["anchor"]))
            )
            sizes = np.add.reduceat(np.asarray(batch["n_windows"]), group_starts)
            boundaries = np.append(group_starts, len(batch))
            for start, stop in arrays.split_by_size(sizes, _WINDOWS_PER_SORT):
                yield _find_first_windows(
                    batch[boundaries[start] : boundaries[stop]], min_bytes
                )

    shards = chunks.repartition(
        get_shuffle_partitions(chunks), "anchor"
    ).sortWithinPartitions("anchor")
    return shards.mapInArrow(process_partition, f"{_RUN_SCHEMA}, state int")


def _find_first_windows_by_counting(chunks: DataFrame, min_bytes: int) -> DataFrame:
    windows = chunks.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    )
    window_bytes = F.col("text").substr(
        (F.col("skip") + 1).cast("int"), F.lit(min_bytes)
    )
    position = F.struct(*_ROW_KEY, (F.col("start") + F.col("skip")).alias("start"))
    state = F.when(F.sum("copies") > 1, _FIRST).otherwise(_UNIQUE)
    first_windows = windows.groupBy(F.unhex(F.md5(window_bytes))).agg(
        F.min(position).alias("first"), state.alias("state")
    )
    return first_windows.select("first.*", F.lit(1).alias("n_windows"), "state")


def _pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    width = 1 << max(0, (min_bytes // 3).bit_length() - 1)
    hashes_per_window = min_bytes - width + 1
    for batch in arrays.iter_text_slices(batches):
        data, offsets = arrays.unpack_bytes(batch["text"])
        hashes = compute_rolling_hashes(data, width).view(np.int64)
        anchors = _sliding_minima(hashes, hashes_per_window)
        starts, lengths, row_indices = _find_anchor_runs(anchors, offsets, min_bytes)
        view, ends = memoryview(data), (starts + lengths + min_bytes - 1).tolist()
        content_hashes = [
            xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends)
        ]
        # Two windows in one chunk can be equal only if the anchor enters the sliding window again.
        entry_positions = np.flatnonzero(hashes[hashes_per_window - 1 :] == anchors)
        n_repeats = np.searchsorted(
            entry_positions, starts + lengths
        ) - np.searchsorted(entry_positions, starts + 1)
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_indices) for key in _ROW_KEY},
                "start": starts - offsets[row_indices],
                "n_windows": lengths,
                "anchor": anchors[starts],
                "content": np.array(content_hashes, np.uint64).view(np.int64),
                "n_anchors": 1 + n_repeats,
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor run's start, length and row, splitting long runs (e.g. periodic text)."""
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    run_starts = np.flatnonzero(arrays.is_run_start(anchors))
    boundaries = arrays.distinct(np.concatenate([run_starts, offsets, window_ends]))
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_parts = np.where(
        boundaries[:-1] < window_ends[row_indices],
        -(-np.diff(boundaries) // min_bytes),
        0,
    )
    run_indices = np.repeat(np.arange(len(n_parts)), n_parts)
    starts = boundaries[run_indices] + min_bytes * arrays.positions_in_run(
        arrays.is_run_start(run_indices)
    )
    return (
        starts,
        np.minimum(boundaries[run_indices + 1] - starts, min_bytes),
        row_indices[run_indices],
    )


def _find_first_windows(chunks: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return runs of windows with no earlier occurrence. Expects complete anchor groups."""
    chunks = chunks.sort_by([(key, "ascending") for key in (*_ROW_KEY, "start")])
    text, offsets = arrays.unpack_bytes(chunks["text"])
    n_windows = np.asarray(chunks["n_windows"])
    window_starts = arrays.concat_ranges(offsets[:-1], n_windows)
    lpf, sources = longest_previous_factors(
        *build_suffix_array(text, window_starts, min_bytes), min_bytes
    )

    chunk_indices = np.arange(len(chunks)).repeat(n_windows)
    states = np.where(np.asarray(chunks["copies"]) > 1, _FIRST, _UNIQUE).astype(
        np.int32
    )[chunk_indices]
    states[sources[lpf > 0]] = _FIRST
    states[lpf > 0] = _LATER
    run_starts = np.flatnonzero(arrays.is_run_start(chunk_indices, states))
    lengths = np.diff(run_starts, append=len(states))
    run_starts, lengths = (
        run_starts[states[run_starts] != _LATER],
        lengths[states[run_starts] != _LATER],
    )
    run_chunks = chunk_indices[run_starts]
    return pa.record_batch(
        {
            **{key: chunks[key].take(run_chunks) for key in _ROW_KEY},
            "start": np.asarray(chunks["start"])[run_chunks]
            + window_starts[run_starts]
            - offsets[run_chunks],
            "n_windows": lengths,
            "state": states[run_starts],
        }
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, least_state: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_slices(batches):
        data, offsets = arrays.unpack_bytes(batch["text"])
        runs, row_indices = _flatten_runs(batch)
        states = np.full(len(data), _UNIQUE, np.uint8)
        for state in (_LATER, _FIRST, _UNIQUE):
            lengths = runs["n_windows"] * (runs["state"] == state)
            states[
                arrays.concat_ranges(offsets[row_indices] + runs["start"], lengths)
            ] = state

        starts, ends, span_rows = _find_covered_spans(
            states >= least_state, offsets, min_bytes
        )
        span_offsets = arrays.row_indices_to_offsets(span_rows, len(batch))
        removed_before = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        kept_bytes = np.delete(data, arrays.concat_ranges(starts, ends - starts))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[span_rows], ends - offsets[span_rows]], ["start", "end"]
        )
        starts, ends, span_rows = _find_covered_spans(
            states == _LATER, offsets, min_bytes
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_before),
                "spans": arrays.pack_lists(spans, span_offsets),
                "kept": arrays.pack_bytes(kept_bytes, offsets - removed_before),
                "n_in_later_copies": np.bincount(
                    span_rows, ends - starts, len(batch)
                ).astype(np.int64),
            }
        )


def _find_covered_spans(
    window_mask: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the selected windows into maximal byte spans; return their starts, ends and rows."""
    starts, ends = find_word_spans(window_mask, offsets)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return arrays.merge_intervals(starts, ends + min_bytes - 1, row_indices)


def _flatten_runs(batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Flatten the `runs` column into one array per struct field, plus each run's row index."""
    runs = pa.RecordBatch.from_struct_array(pc.list_flatten(batch["runs"]))
    lengths = np.asarray(pc.list_value_length(batch["runs"]).fill_null(0))
    fields = {name: np.asarray(runs[name]) for name in runs.column_names}
    return fields, np.arange(len(batch)).repeat(lengths)
