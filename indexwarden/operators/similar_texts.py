"""Exact similarity join for strings within Levenshtein distance 2, without a cross join.

Each reference string is split into `N_SEGMENTS` segments. Two edits affect at most two segments,
so the other segments also appear in the misspelt string at a small offset. A hash of that
remainder is the blocking key on which both sides are joined.

Strings with a long common suffix, such as 'International Holdings Ltd', share a remainder and skew
the join. These hot keys are split by applying the same blocking to the two segments that differ.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.operators.frames import estimate_task_count, union_all
from indexwarden.operators.joins import (
    ROWS_PER_SLICE,
    anti_join,
    join_spread,
    semi_join,
)
from indexwarden.storage.scratch import materialize

MAX_EDITS = 2
N_SEGMENTS = 8


def match_within_two_edits(
    query_df: DataFrame, query_col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Return distinct query/reference string pairs within two edits, with their `distance`.

    An edit inserts, deletes or replaces one code point.
    """
    pairs = find_candidate_pairs(
        query_df.select(query_col), reference_df.select(reference_col)
    )
    distance = F.levenshtein(query_col, reference_col, MAX_EDITS)
    return (
        pairs.withColumn("distance", distance).where(F.col("distance") >= 0).distinct()
    )


def find_candidate_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Generate candidate string pairs from two single-column DataFrames.

    The result is a superset of the pairs within two edits and may contain duplicates.
    """
    columns = [*query_df.columns, *reference_df.columns]
    identity_edits = [
        (first, second, 0, 0) for first, second in combinations(range(N_SEGMENTS), 2)
    ]
    edits = _enumerate_edits()
    initial_cols = {"remainder": F.lit(0), "growth": F.lit(None).cast("int")}
    probe_df, index_df = (
        materialize(df.dropna().distinct(), "texts").withColumns(
            {"part": F.col(name), **initial_cols}
        )
        for df, name in zip((query_df, reference_df), columns)
    )
    candidates = []
    while True:
        n_tasks = max(
            estimate_task_count(probe_df, len(edits)),
            estimate_task_count(index_df, len(identity_edits)),
        )
        probe_df = _hash_remainders(
            probe_df.repartition(n_tasks, *query_df.columns), edits
        )
        index_df = _hash_remainders(
            index_df.repartition(n_tasks, *reference_df.columns), identity_edits
        )
        hot_keys = materialize(_find_hot_remainders(index_df, n_tasks), "crowds")
        n_hot_keys, n_splittable = hot_keys.agg(
            F.count("*"), F.count_if("can_be_cut")
        ).first()
        splittable_keys = hot_keys.where("can_be_cut")
        joinable_df = (
            anti_join(index_df, splittable_keys, "remainder")
            if n_splittable
            else index_df
        )
        join = join_spread if n_hot_keys > n_splittable else DataFrame.join
        candidates.append(
            join(
                _force_shuffle_join(probe_df, n_tasks),
                _force_shuffle_join(joinable_df, n_tasks),
                ["remainder"],
            )
        )
        if not n_splittable:
            return union_all(pairs.select(*columns) for pairs in candidates)
        probe_df, index_df = (
            materialize(
                semi_join(df, splittable_keys, "remainder").distinct(), "crowded-texts"
            )
            for df in (probe_df, index_df)
        )


def _find_hot_remainders(index_df: DataFrame, n_tasks: int) -> DataFrame:
    """Return hot blocking keys, with `can_be_cut` flagging those that can be split further."""
    return (
        index_df.select("remainder", (F.length("part") > MAX_EDITS).alias("can_be_cut"))
        .repartition(n_tasks, "remainder")
        .groupBy("remainder")
        .agg(F.count("*").alias("n"), F.bool_or("can_be_cut").alias("can_be_cut"))
        .where(F.col("n") > ROWS_PER_SLICE)
    )


def _force_shuffle_join(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by the blocking key and hint a sort-merge join to prevent a broadcast.

    The planner estimates one key per string when there can be hundreds, so it would otherwise
    collect them all in a single process.
    """
    return df.drop("part", "growth").repartition(n_tasks, "remainder").hint("merge")


def _enumerate_edits() -> list[tuple[int, int, int, int]]:
    """List the edit patterns: two possibly edited segments and the length change of each.

    Two edits in one segment are covered by that segment and its neighbour, for which only the
    combined length change matters.
    """
    edits = []
    for first, second in combinations(range(N_SEGMENTS), 2):
        if second == first + 1:
            length_deltas = product(range(-MAX_EDITS, MAX_EDITS + 1), [0])
        else:
            length_deltas = product((-1, 0, 1), repeat=2)
        edits.extend((first, second, *deltas) for deltas in length_deltas)
    return edits


def _hash_remainders(
    df: DataFrame, edits: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Compute a blocking key for each row and edit pattern.

    Unedited segments of `part` are hashed into `remainder`; edited segments become the new `part`.
    The length change (`growth`) assumed at the first split lies entirely in the edited segments,
    so later splits only use patterns with the same length change.
    """
    text = F.col("part")
    patterns = F.inline(
        F.expr(f"array({', '.join(f'struct{edit}' for edit in edits)})")
    )
    exploded_df = df.select(
        "*", patterns.alias("first", "second", "first_growth", "second_growth")
    )
    first = F.col("first")
    second = F.col("second")
    shift = F.col("first_growth")
    length_delta = shift + F.col("second_growth")
    length = F.length(text) - length_delta

    def get_offset(segment: Column) -> Column:
        return (segment * length / N_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
        get_offset(second + 1) + length_delta,
        F.length(text),
    ]
    substrings = [
        text.substr(start + 1, end - start) for start, end in pairwise(offsets)
    ]
    blocking_key = F.xxhash64("remainder", length, first, second, *substrings[::2])
    adjacent_segments = text.substr(offsets[1] + 1, offsets[4] - offsets[1])
    edited_text = F.when(second == first + 1, adjacent_segments).otherwise(
        F.concat(*substrings[1::2])
    )
    return (
        exploded_df.where(F.coalesce("growth", length_delta) == length_delta)
        .withColumns(
            {"remainder": blocking_key, "part": edited_text, "growth": length_delta}
        )
        .select(*df.columns)
    )
