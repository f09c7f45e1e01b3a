"""Tests for the similarity joins, checked against brute-force pairwise comparison."""

import re
from functools import cache
from itertools import combinations
from random import Random
from string import ascii_lowercase

import duckdb

from indexwarden.operators.joins import ROWS_PER_SLICE
from indexwarden.operators.similar_sets import find_similar_sets
from indexwarden.operators.similar_texts import (
    find_candidate_pairs,
    match_within_two_edits,
)
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_rows_distributed


@cache
def edit_distance(a: str, b: str, budget: int = 3) -> int:
    """Return the Levenshtein distance between `a` and `b`, capped at `budget`."""
    if not a or not b or not budget:
        return min(len(a) + len(b), budget)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:], budget)
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(edit_distance(*pair, budget - 1) for pair in suffix_pairs)


def test_finds_all_pairs_within_two_edits(spark):
    rng, alphabet = Random(8), "abcé𝒳 "

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    reference_texts = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(30)] * 3
    }
    query_texts = {
        apply_random_edits(text) for text in sorted(reference_texts) for _ in range(8)
    }
    distances = (
        (a, b, edit_distance(a, b)) for a in query_texts for b in reference_texts
    )
    matches_df = match_within_two_edits(
        make_df(spark, [(text,) for text in [*query_texts, None]], "wanted string"),
        "wanted",
        make_df(
            spark,
            [(text,) for text in [*reference_texts, *reference_texts, None]],
            "known string",
        ),
        "known",
    )
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_similar_sets_have_exact_scores_and_high_recall(spark):
    rng = Random(9)
    sets = []
    for size in (1, 4, 5, 10, 20, 60, 300) * 3:
        base_items = rng.sample(range(2000), size)
        for fraction in (1, 1, 0.95, 0.9, 0.8, 0.6):
            sets.append(set(rng.sample(base_items, max(round(size * fraction), 1))))
    expected = {
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(range(len(sets)), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
    }

    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members_df = make_df(
        spark, [*rows, *rows[:50], (None, 1)], "config bigint, listing bigint"
    )
    actual = collect_sorted_rows(
        find_similar_sets(members_df, "config", "listing", 0.8)
    )
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_large_group_of_identical_sets_returns_all_pairs(spark):
    n_copies = 12 * ROWS_PER_SLICE
    rows = [(set_id, item) for set_id in range(n_copies + 1) for item in range(19)] + [
        (0, 19)
    ]
    pairs_df = find_similar_sets(
        make_df(spark, rows, "config int, listing int"), "config", "listing", 0.8
    )
    assert collect_sorted_rows(pairs_df.groupBy("similarity").count()) == [
        (0.95, n_copies),
        (1.0, n_copies * (n_copies - 1) // 2),
    ]
    assert_rows_distributed(pairs_df, n_copies * (n_copies + 1) // 2)


def generate_names_with_common_suffix(
    seed: int, n_names: int, alphabet: str, lengths: range
) -> list[tuple]:
    rng = Random(seed)
    prefixes = (
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n_names)
    )
    return [(f"{prefix} international holdings ltd",) for prefix in prefixes]


def test_long_common_suffix_does_not_produce_cartesian_product(spark):
    query_df, reference_df = (
        make_df(
            spark,
            generate_names_with_common_suffix(seed, 3000, ascii_lowercase, range(7, 8)),
            schema,
        )
        for seed, schema in enumerate(["a string", "b string"])
    )
    assert find_candidate_pairs(query_df, reference_df).count() < 3000**2 / 100


def test_rekeying_oversized_blocks_preserves_all_matches(spark):
    query_rows, reference_rows = (
        generate_names_with_common_suffix(seed, 300, "abc", range(6, 9))
        for seed in (1, 2)
    )
    reference_rows += [
        (f"abcab{chr(code)} international holdings ltd",) for code in range(33, 127)
    ]
    expected = duckdb.execute(
        """SELECT DISTINCT a, b, levenshtein(a, b) AS n
           FROM unnest(?) AS wanted(a), unnest(?) AS known(b) WHERE n <= 2 ORDER BY ALL""",
        [[name for (name,) in rows] for rows in (query_rows, reference_rows)],
    ).fetchall()
    match_args = (
        make_df(spark, query_rows, "a string"),
        "a",
        make_df(spark, reference_rows, "b string"),
        "b",
    )
    assert collect_sorted_rows(match_within_two_edits(*match_args)) == expected


def test_remainder_join_is_not_broadcast_for_small_inputs(spark):
    query_df, reference_df = (
        make_df(
            spark,
            generate_names_with_common_suffix(seed, 100, ascii_lowercase, range(7, 8)),
            schema,
        )
        for seed, schema in enumerate(["a string", "b string"])
    )
    pairs_df = find_candidate_pairs(query_df, reference_df)
    pairs_df.collect()
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+Join) \[remainder.*, Inner", plan)) == {"SortMergeJoin"}
