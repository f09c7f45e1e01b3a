"""Quality-based data selection by importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a distribution over hashed word n-grams. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to weight.

The text is scanned twice and never shuffled: once to count n-grams, with each task emitting one
partial count per bucket, and once to compute weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.llm.arrays import (
    offsets_to_row_indices,
    iter_text_slices,
    unpack_bytes,
)
from indexwarden.llm.documents import doc_id, seeded_uniform, sanitized_text
from indexwarden.llm.hashing import hash_ngrams, hash_words
from indexwarden.llm.ranking import with_rank
from indexwarden.storage.scratch import materialize


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log(p_target / p_raw) for hashed n-grams of up to `max_order` words."""

    log_ratios: np.ndarray
    max_order: int


def fit_ratios(
    target: DataFrame,
    raw: DataFrame,
    n_buckets: int = 10_000,
    max_order: int = 2,
    smoothing: float = 16.0,
) -> NgramRatios:
    """Fit n-gram models to the full target and raw corpora and return their log probability ratios.

    The target model gets `smoothing` pseudo-counts per bucket on average, distributed according to
    the raw model. Buckets with little evidence therefore keep a log ratio near zero, and an empty
    target gives zero for every bucket.
    """
    raw_counts = _count_ngrams_by_bucket(raw, n_buckets, max_order) + 0.5
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        _count_ngrams_by_bucket(target, n_buckets, max_order)
        + smoothing * n_buckets * raw_probs
    )
    return NgramRatios(
        np.log(target_counts / target_counts.sum() / raw_probs), max_order
    )


def importance_weights(documents: DataFrame, ratios: NgramRatios) -> DataFrame:
    """Compute `n_ngrams` and `log_weight` per row, with `doc_id`. Both are 0 for null or blank text."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            buckets, row_indices = _hash_ngrams_to_buckets(
                batch["text"], len(ratios.log_ratios), ratios.max_order
            )
            log_weights = np.bincount(
                row_indices, ratios.log_ratios[buckets], len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_ngrams": np.bincount(row_indices, minlength=len(batch)),
                    "log_weight": log_weights.astype(np.float64),
                }
            )

    texts = documents.select(doc_id(), sanitized_text())
    return texts.mapInArrow(
        compute_weights, "doc_id bigint, n_ngrams bigint, log_weight double"
    )


def gumbel_top_k(
    weights: DataFrame, fraction: float, temperature: float = 1.0, seed: int = 0
) -> DataFrame:
    """Select `fraction` of the rows (rounded) by weighted sampling without replacement.

    Returns every row from `importance_weights` with a `sampling_key`, a 1-based `rank` and a
    `selected` flag. The noise is a hash of the seed and id, so results are deterministic; a
    temperature of 0 selects the highest weights. Rows without n-grams rank last, ties go to the
    smaller id, and duplicate rows are counted separately.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be between 0 and 1, not {fraction}")
    noise = -F.log(-F.log(seeded_uniform(seed, "doc_id")))
    keyed_df = weights.withColumn(
        "sampling_key", F.col("log_weight") + temperature * noise
    )
    keyed_df = materialize(keyed_df, "importance-weights")
    n_selected = round(fraction * keyed_df.count())
    sort_keys = [
        F.col("n_ngrams") == 0,
        F.desc("sampling_key"),
        F.asc_nulls_last("doc_id"),
    ]
    return with_rank(keyed_df, sort_keys).withColumns(
        {"rank": F.col("rank") + 1, "selected": F.col("rank") < n_selected}
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float,
    temperature: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Flag a fraction of the documents that matches the target distribution; see `gumbel_top_k`."""
    weights = importance_weights(documents, fit_ratios(target, documents))
    return gumbel_top_k(weights, fraction, temperature, seed)


def _hash_ngrams_to_buckets(
    texts: pa.Array, n_buckets: int, max_order: int
) -> tuple[np.ndarray, ...]:
    """Return the hash bucket and source row index of every n-gram."""
    hashed_words = hash_words(*unpack_bytes(texts))
    ngrams_by_order = [hash_ngrams(*hashed_words, n) for n in range(1, max_order + 1)]
    hashes = np.concatenate([hashes for hashes, _ in ngrams_by_order])
    row_indices = np.concatenate(
        [offsets_to_row_indices(offsets) for _, offsets in ngrams_by_order]
    )
    return (hashes % np.uint64(n_buckets)).view(np.int64), row_indices


def _count_ngrams_by_bucket(
    documents: DataFrame, n_buckets: int, max_order: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in iter_text_slices(batches):
            buckets, _ = _hash_ngrams_to_buckets(batch["text"], n_buckets, max_order)
            counts += np.bincount(buckets, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = documents.select(sanitized_text()).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(np.asarray(totals["bucket"]), np.asarray(totals["n"]), n_buckets)
