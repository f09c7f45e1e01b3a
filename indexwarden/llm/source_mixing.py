"""Weighted source mixing that meets target word counts exactly where whole documents allow.

A source's target is met by full passes over its documents plus one partial pass. For the partial
pass, documents are counted by exact length, a bounded knapsack determines how many of each length
add up to the remaining budget, and a seeded ordering selects the documents.

Planning shuffles only ids and lengths. Each source's knapsack takes one row per distinct length. A
source of W words has at most sqrt(2 W) of those, so the input is small even for a dominant source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.llm.documents import WORD_PATTERN, doc_id, row_key
from indexwarden.llm.ranking import with_rank
from indexwarden.operators.joins import join_null_safe
from indexwarden.storage.scratch import materialize

# Minimum word budget reserved for the knapsack; the rest is allocated proportionally.
KNAPSACK_WORDS = 1 << 15


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much each source contributes to a mix.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence of weights
    assigned round-robin to the sources in code point order, nulls last. A budget of `total_share`
    times the corpus word count is split by weight. Each source is capped at `max_passes` times its
    own word count, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share) < 0 or self.max_passes < 1:
            raise ValueError(
                "a recipe needs weights and a share of 0 or more, and 1 pass or more"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row appears in the mix. The result is deterministic.

    Returns, per input row, `doc_id`, `size` in words, its source's `source_size` and `target`, the
    words `taken`, `source`, `copies` and `row_key`. Each source's total is the closest sum to its
    target that the knapsack can reach. Null is treated as a regular source, text that is null or
    has no words has size 0 and is never selected, and duplicate rows are counted separately.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    source = F.col("source").cast("string")
    sizes = documents.select(
        doc_id(), source, size.alias("size"), row_key().alias("row_key")
    )
    seeded_hash = F.xxhash64(F.lit(config.seed), "row_key")
    ranked = with_rank(
        materialize(sizes, "sizes"), ["source", "size", seeded_hash, "row_key"]
    )
    length_counts = ranked.groupBy("source", "size").agg(
        F.count("*").alias("n_documents"), F.min("rank").alias("first_rank")
    )
    quotas = _compute_length_quotas(materialize(length_counts, "lengths"), config)
    in_partial_pass = (F.col("rank") < F.col("rank_limit")).cast("int")
    copies = F.when(F.col("size") > 0, F.col("passes") + in_partial_pass).otherwise(0)
    return join_null_safe(ranked, quotas, ["source", "size"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "row_key",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus, repeating each row with all its columns as `plan_mix` specifies.

    Among rows with the same id, text and source, one representative is used for all copies.
    """
    copy_counts = plan_mix(documents, config).where("copies > 0")
    copy_counts = copy_counts.groupBy(_source_row_key(F.col("row_key"))).agg(
        F.sum("copies").alias("copies")
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"), _source_row_key(row_key())
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    selected = keyed_rows.dropDuplicates(["source_row"]).join(copy_counts, "source_row")
    return selected.select("row", copy_number).select("row.*")


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to rows of `source` and `source_size`.

    Uses water-filling: a target is the source's weight times a shared scale factor, up to its cap.
    The factor increases until no more sources reach their cap. Only sums are sent to the driver.
    """
    sources = materialize(_with_weights(source_sizes, config.weights), "sources")
    cap = (F.col("source_size") * config.max_passes).cast("double")
    scale, prev_capped_words = 0.0, None
    while True:
        is_capped = F.col("weight") * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or capped_words == prev_capped_words:
            break
        budget = config.total_share * total_words - config.max_passes * capped_words
        scale = max(scale, budget / uncapped_weight)
        prev_capped_words = capped_words
    target = F.least(F.col("weight") * scale, cap)
    return sources.select("source", "source_size", target.alias("target"))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the document count per size that best fits the budget. `sizes` must be ascending.

    Most of a large budget is allocated proportionally across sizes, which preserves the length
    distribution with an error smaller than the longest document. The knapsack fills the remainder.
    """
    rng = np.random.default_rng(seed)
    proportional_budget = max(0, budget - KNAPSACK_WORDS - int(sizes[-1]))
    fraction = proportional_budget / max(1, int(sizes @ counts))
    base_counts = np.diff(
        np.floor(fraction * np.cumsum(counts) + rng.random()).astype(int), prepend=0
    )
    return base_counts + _bounded_knapsack(
        sizes, counts - base_counts, budget - int(sizes @ base_counts), rng
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve subset sum by dynamic programming, with binary splitting of counts (1, 2, 4, ...)."""
    limit = min(2 * budget, budget + int(sizes[-1]))
    items = []
    for size_index in np.flatnonzero(sizes):
        remaining = min(counts[size_index], limit // sizes[size_index])
        quantity = 1
        while remaining:
            items.append((size_index, min(quantity, remaining)))
            remaining = remaining - min(quantity, remaining)
            quantity = 2 * quantity
    rng.shuffle(items)

    reachable = np.zeros(limit + 1, bool)
    last_item = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for item_index, (size_index, quantity) in enumerate(items):
        if reachable[budget]:
            break
        n_words = sizes[size_index] * quantity
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        size_index, quantity = items[last_item[total]]
        selected_counts[size_index] += quantity
        total -= sizes[size_index] * quantity
    return selected_counts


def _compute_length_quotas(length_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the full `passes` and the partial pass's `rank_limit` for each source and size."""
    seed = config.seed

    def compute_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        target = group["target"][0].as_py()
        source_size = group["source_size"][0].as_py()
        passes, budget = divmod(round(target), max(source_size, 1))
        sizes = np.asarray(group["size"])
        counts = np.asarray(group["n_documents"])
        rank_limits = np.asarray(group["first_rank"]) + fit_budget(
            sizes, counts, budget, seed
        )
        columns = {
            name: group[name] for name in ("source", "size", "source_size", "target")
        }
        return pa.table(
            {
                **columns,
                "passes": np.full(len(group), passes),
                "rank_limit": rank_limits,
            }
        )

    source_size = F.sum(F.col("size") * F.col("n_documents")).alias("source_size")
    targets = compute_source_targets(
        length_counts.groupBy("source").agg(source_size), config
    )
    by_source = join_null_safe(length_counts, targets, ["source"]).groupBy("source")
    schema = (
        "source string, size bigint, source_size bigint, target double, "
        "passes bigint, rank_limit bigint"
    )
    return materialize(by_source.applyInArrow(compute_quotas, schema), "quotas")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_rank(sources, [F.asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _source_row_key(key: Column) -> Column:
    return F.concat_ws("/", key, "source").alias("source_row")
