"""Exact Jaccard similarity join over word n-gram sets, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). The global shingle order is partitioned into fragments, which splits each set into segments.
A pair's overlap is counted per fragment, and the partial overlaps are then summed.

Overlap is only counted for candidate pairs that can reach the threshold. Candidates must share one
of their rarest shingles (prefix filter), have enough shingles after it (positional filter) and have
nearly identical bitmaps (bitmap filter). Identical sets are deduplicated before the join. A
*bucket* contains all sets that have a given shingle in their prefix.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms
a single shingle. Null or blank text has no shingles and never matches. Shingles are compared by
hash.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.llm.documents import doc_id, row_key, materialize_and_clean_shuffles
from indexwarden.llm.shingle_order import (
    BITMAP_WORDS,
    HASH_BITS,
    ordered_sets,
    text_key,
)
from indexwarden.operators.frames import get_shuffle_partitions, union_all
from indexwarden.operators.graphs import connected_components
from indexwarden.operators.joins import lookup
from indexwarden.storage.scratch import materialize

# Repeat hub matching while the mean number of unresolved pairs per bucket entry exceeds this limit.
_PAIRS_PER_ENTRY = 64

_SETS_PER_SLICE = 256


def cluster_similar_documents(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with similarity >= `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `group_size`
    for each row. Rows with duplicate ids count as separate documents, and null ids are ignored when
    choosing the component id.
    """
    assignments = _assign_groups(documents, width, threshold)
    groups = assignments.where(F.col("group").isNotNull()).groupBy("group")
    groups = groups.agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return lookup(assignments, groups, ["group"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("component_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
    )


def deduplicate_documents(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from `cluster_similar_documents`.

    Null and blank texts are retained. Rows with the same id and text are kept at most once.
    """
    assignments = _assign_groups(documents, width, threshold)
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    groups = assignments.groupBy(F.coalesce("group", F.col("row_key").cast("binary")))
    canonical_keys = groups.agg(F.min(sort_key)["row_key"].alias("row_key")).select(
        "row_key"
    )
    keyed_df = documents.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return (
        keyed_df.join(materialize_and_clean_shuffles(canonical_keys, "kept"), "row_key")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `other_id` and `similarity` for every similar pair of distinct sets.

    Documents with the same set are represented by their smallest id. A cluster of n near-duplicates
    has about n * n / 2 pairs, so prefer `cluster_similar_documents` unless the pairs are needed.
    """
    join = _SetSimilarityJoin(documents, width, threshold)
    canonical_ids = materialize(
        join.rows.groupBy("set_id").agg(F.min("doc_id").alias("id")), "names"
    )
    links = join.all_links()
    for side in ("one", "other"):
        links = links.join(canonical_ids.toDF(side, f"{side}_name"), side)
    return links.select(
        F.least("one_name", "other_name").alias("doc_id"),
        F.greatest("one_name", "other_name").alias("other_id"),
        "similarity",
    )


def _assign_groups(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return `doc_id`, `row_key`, `size` and `group` per row; `group` is null for empty sets."""
    join = _SetSimilarityJoin(documents, width, threshold)
    group = F.when(F.col("size") > 0, F.col("component")).alias("group")
    assignments = _with_component(join.rows, join.components())
    return materialize(assignments.select("doc_id", "row_key", "size", group), "groups")


class _SetSimilarityJoin:
    """Similarity self-join over the distinct shingle sets of a corpus."""

    def __init__(self, documents: DataFrame, width: int, threshold: float) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._num, self._den = ratio.as_integer_ratio()

        n_bytes = F.octet_length("text").alias("n_bytes")
        rows = documents.select(
            doc_id(), row_key().alias("row_key"), text_key(), n_bytes
        )
        rows = materialize(rows, "rows")
        text_sets = ordered_sets(
            documents, rows.agg(F.sum("n_bytes")).first()[0] or 0, width, ratio
        )
        self.rows = rows.join(
            text_sets.select("text_key", "set_id", "size"), "text_key"
        )

        sets = (
            text_sets.where(F.size("segments") > 0)
            .drop("text_key")
            .dropDuplicates(["set_id"])
        )
        self._sets = materialize_and_clean_shuffles(sets, "distinct-sets")

    def all_links(self) -> DataFrame:
        """Return every pair of sets (`one`, `other`) that meets the similarity threshold."""
        return self._links_among(
            self._undecided_pairs(
                _filter_multi_component_buckets(self._bucket_entries())
            )
        )

    def components(self) -> DataFrame:
        """Return the connected components of the sets, in the `connected_components` schema.

        Near-duplicates in a bucket are first linked to its hub, at one comparison per set. After
        that only cross-component candidate pairs can change the result, and all are verified.
        """
        entries, links = self._bucket_entries(), []
        while True:
            links.append(
                materialize_and_clean_shuffles(
                    self._links_among(self._hub_pairs(entries)), "links"
                )
            )
            components = connected_components(union_all(links), "one", "other")
            entries = _filter_multi_component_buckets(
                _with_component(entries, components)
            )
            pairs_per_entry = F.avg(
                F.col("bucket_size") * F.col("outsider").cast("int")
            )
            if (
                entries.agg(pairs_per_entry).first()[0] or 0
            ) <= _PAIRS_PER_ENTRY or links[-1].isEmpty():
                break
        links.append(
            materialize_and_clean_shuffles(
                self._links_among(self._undecided_pairs(entries)), "links"
            )
        )
        if links[-1].isEmpty():
            return components
        return connected_components(union_all(links), "one", "other")

    def _bucket_entries(self) -> DataFrame:
        """Return one row per set and prefix shingle; `remaining` counts it and later shingles."""
        sets = self._sets.withColumn("shared", F.flatten("segments"))
        sets = sets.withColumn("n_shared", F.size("shared"))
        min_overlap = F.expr(f"(size * {self._num} + {self._den - 1}) div {self._den}")
        prefix = F.slice("shared", 1, (F.col("n_shared") - min_overlap + 1).cast("int"))
        entries = sets.select(
            "set_id",
            "size",
            "n_shared",
            "bitmap",
            F.posexplode(prefix).alias("skipped", "shingle"),
        )
        remaining = F.col("n_shared") - F.col("skipped")
        initial_columns = {
            "remaining": remaining,
            "component": F.col("set_id"),
            "outsider": F.lit(True),
        }
        return entries.withColumns(initial_columns).drop("skipped")

    def _hub_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each set with its best hub: a bucket's `outsider` with the fewest rare shingles."""
        centrality = (F.col("remaining") / F.col("size")).alias("centrality")
        hub = F.max(F.struct(centrality, _entry_struct().alias("other"))).alias("hub")
        hubs = (
            entries.where("outsider")
            .groupBy("shingle")
            .agg(hub)
            .select("shingle", "hub.*")
        )
        pairs = lookup(
            entries.select("shingle", _entry_struct().alias("one")),
            hubs,
            ["shingle"],
            "inner",
        )
        best_pair = F.max(F.struct("centrality", _pair_struct().alias("pair"))).alias(
            "best"
        )
        return (
            pairs.where(self._may_link())
            .groupBy("one.set_id")
            .agg(best_pair)
            .select("best.pair.*")
        )

    def _undecided_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each `outsider` with the rest of its bucket, salting large buckets to limit skew."""
        n_salts = F.ceil(F.col("bucket_size") / _SETS_PER_SLICE)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("slice")
        salt = F.pmod(F.xxhash64("set_id"), n_salts).alias("slice")
        left_df = entries.where("outsider").select(
            "shingle", all_salts, _entry_struct().alias("one")
        )
        right_df = entries.select("shingle", salt, _entry_struct().alias("other"))
        left_df, right_df = (
            df.repartition(get_shuffle_partitions(df), "shingle", "slice")
            for df in (left_df, right_df)
        )
        pairs = left_df.join(right_df.hint("merge"), ["shingle", "slice"]).where(
            self._may_link()
        )
        return pairs.select(_pair_struct().alias("pair")).select("pair.*").distinct()

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep pairs meeting the threshold."""
        segments = self._sets.select("set_id", F.explode("segments").alias("segment"))
        fragment = F.shiftright(F.col("segment")[0], HASH_BITS)
        segments = segments.select("set_id", fragment, "segment")
        segment_pairs = pairs.join(
            segments.toDF("one", "fragment", "mine"), "one"
        ).join(segments.toDF("other", "fragment", "theirs"), ["other", "fragment"])
        overlap = F.sum(F.size(F.array_intersect("mine", "theirs"))).alias("overlap")
        pair_overlaps = segment_pairs.groupBy("one", "other", "sizes").agg(overlap)
        similarity = F.col("overlap") / (F.col("sizes") - F.col("overlap"))
        links = pair_overlaps.where(self._suffices(F.col("overlap"), F.col("sizes")))
        return links.select("one", "other", similarity.alias("similarity"))

    def _may_link(self) -> Column:
        """Check if `one` and `other` could form a new link with this as their first common shingle."""
        left, right = F.col("one"), F.col("other")
        hamming_distance = sum(
            F.bit_count(left["bitmap"][word].bitwiseXOR(right["bitmap"][word]))
            for word in range(BITMAP_WORDS)
        )
        bitmap_bound = F.shiftright(
            left["n_shared"] + right["n_shared"] - hamming_distance, 1
        )
        max_overlap = F.least(left["remaining"], right["remaining"], bitmap_bound).cast(
            "bigint"
        )
        is_cross_component = left["component"] != right["component"]
        return is_cross_component & self._suffices(
            max_overlap, left["size"] + right["size"]
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return overlap * self._den >= (total_size - overlap) * self._num


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.drop("component").join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep multi-component buckets, flagging entries outside the largest component as `outsider`."""
    component_counts = entries.groupBy("shingle", "component").count()
    buckets = component_counts.groupBy("shingle").agg(
        F.sum("count").alias("bucket_size"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    multi_component_buckets = buckets.where(
        F.col("bucket_size") > F.col("largest.count")
    )
    entries = lookup(
        entries.drop("bucket_size"), multi_component_buckets, ["shingle"], "inner"
    )
    entries = entries.withColumn(
        "outsider", F.col("component") != F.col("largest.component")
    )
    return materialize(entries.drop("largest"), "open-buckets")


def _entry_struct() -> Column:
    return F.struct("set_id", "component", "size", "n_shared", "remaining", "bitmap")


def _pair_struct() -> Column:
    id_columns = ("one.set_id", "other.set_id")
    total_size = (F.col("one.size") + F.col("other.size")).alias("sizes")
    return F.struct(
        F.least(*id_columns).alias("one"),
        F.greatest(*id_columns).alias("other"),
        total_size,
    )
