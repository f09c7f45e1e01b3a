"""Set similarity join that uses MinHash LSH to avoid comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.operators.frames import union_all
from indexwarden.operators.joins import join_spread, lookup
from indexwarden.storage.scratch import materialize


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_similarity: float,
    n_bands: int = 18,
    rows_per_band: int = 5,
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` whose sets have Jaccard `similarity` >= `min_similarity`.

    Identical sets are deduplicated to one representative and always reported. Other candidate pairs
    come from MinHash bands (Broder, 1997) and are verified, so `n_shared` and `similarity` are
    exact. A pair with similarity s is missed with probability (1 - s ** rows_per_band) ** n_bands:
    with the defaults, 0.08% at 0.8 and one in ten million at 0.9.

    Sets are kept as one row per item and reduced to fixed-size sketches, so they can be any size.
    """
    items = (
        df.select(F.col(owner_col).alias("owner"), F.col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    items = materialize(items, "set-items")
    sketches = _compute_sketches(items, n_bands, rows_per_band)
    fingerprint_groups = sketches.groupBy("fingerprint").agg(
        F.min("owner").alias("model"), F.count("*").alias("n_copies")
    )
    owners = materialize(
        lookup(sketches, fingerprint_groups, ["fingerprint"]), "set-sketches"
    )
    unique_sets = owners.where(F.col("owner") == F.col("model"))

    similar = _verify_candidates(
        _find_candidate_pairs(unique_sets, min_similarity), items, min_similarity
    )
    identical = unique_sets.where(F.col("n_copies") > 1).select(
        F.col("model").alias("model_a"),
        F.col("model").alias("model_b"),
        F.col("size").alias("n_shared"),
        F.lit(1.0).alias("similarity"),
    )
    return _expand_to_owner_pairs(
        materialize(union_all([similar, identical]), "similar-models"), owners
    )


def _compute_sketches(items: DataFrame, n_bands: int, rows_per_band: int) -> DataFrame:
    """Compute each owner's set `size`, 128-bit `fingerprint` and one hash per MinHash band."""
    bands = [
        F.xxhash64(
            F.lit(band),
            *[
                F.expr(f"min(xxhash64({band}, {row}, item))")
                for row in range(rows_per_band)
            ],
        )
        for band in range(n_bands)
    ]
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(seed)
        for seed in ("high", "low")
    ]
    return items.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.struct(*hashes).alias("fingerprint"),
        F.array(*bands).alias("bands"),
    )


def _find_candidate_pairs(unique_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return distinct set pairs `a`, `b` that share a band hash and are close enough in size."""
    # If one extra item already puts a set below the threshold, it can only match identical sets.
    # Excluding these stops tiny sets that share one popular item from skewing an LSH bucket.
    allows_near_match = F.col("size") / (F.col("size") + 1) >= min_similarity
    banded = unique_sets.where(allows_near_match).select(
        F.struct("model", "size").alias("set"), F.explode("bands").alias("band")
    )
    pairs = join_spread(banded.toDF("a", "band"), banded.toDF("b", "band"), ["band"])
    size_ratio = F.least("a.size", "b.size") / F.greatest("a.size", "b.size")
    is_candidate = (F.col("a.model") < F.col("b.model")) & (
        size_ratio >= min_similarity
    )
    return pairs.where(is_candidate).select("a", "b").distinct()


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    pairs = candidates.select(
        F.col("a.model").alias("model_a"),
        F.col("b.model").alias("model_b"),
        (F.col("a.size") + F.col("b.size")).alias("both_sizes"),
    )
    return (
        pairs.join(items.withColumnRenamed("owner", "model_a"), "model_a")
        .join(items.withColumnRenamed("owner", "model_b"), ["model_b", "item"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_shared"))
        .withColumn(
            "similarity", F.col("n_shared") / (F.col("both_sizes") - F.col("n_shared"))
        )
        .where(F.col("similarity") >= min_similarity)
        .drop("both_sizes")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of representative sets into pairs of owners."""
    owners_a = owners.select(
        F.col("model").alias("model_a"), F.col("owner").alias("first")
    )
    owners_b = owners.select(
        F.col("model").alias("model_b"), F.col("owner").alias("second")
    )
    pairs = join_spread(
        join_spread(set_pairs, owners_a, ["model_a"]), owners_b, ["model_b"]
    )
    is_unique_pair = (F.col("model_a") != F.col("model_b")) | (
        F.col("first") < F.col("second")
    )
    return pairs.where(is_unique_pair).select(
        F.least("first", "second").alias("owner_a"),
        F.greatest("first", "second").alias("owner_b"),
        "n_shared",
        "similarity",
    )
