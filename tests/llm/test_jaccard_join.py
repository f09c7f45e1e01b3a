"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from indexwarden.llm import definitions, jaccard_join, queries, shingle_order
from indexwarden.llm.jaccard_join import (
    deduplicate_documents,
    cluster_similar_documents,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    component_members,
    create_documents_df,
    replace_random_words,
    generate_text,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[n : n + width]) for n in starts)


def expected_similarities(
    sets: list[frozenset], threshold: str
) -> dict[tuple[int, int], Fraction]:
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: score for pair, score in scores.items() if score >= Fraction(threshold)
    }


def expected_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    groups = component_members(len(rows), expected_similarities(sets, threshold))
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(s), min_id, len(g))
        for row, s, min_id, g in zip(rows, sets, component_ids, groups)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        replace_random_words(generate_text(n % 12, 60 + 25 * (n % 12)), n, n % 5)
        for n in range(120)
    ]
    chain_tokens = generate_text(50, 400).split()
    texts += [" ".join(chain_tokens[start : start + 200]) for start in range(0, 100, 8)]
    texts += [
        f"{generate_text(60, 80)} {generate_text(n, n % 12)}" for n in range(100, 130)
    ]
    texts += ["Two words", "two\tWORDS", "two words more", "É", "é"]
    texts += [
        generate_text(70, 20_000),
        replace_random_words(generate_text(70, 20_000), 1, 100),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8")])
def test_clusters_match_brute_force_across_many_blocks(
    spark, rows, monkeypatch, width, threshold
):
    monkeypatch.setattr(shingle_order, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "_SETS_PER_SLICE", 3)
    result_df = cluster_similar_documents(
        create_documents_df(spark, rows), width, float(threshold)
    )
    assert to_multiset(result_df) == to_multiset(
        expected_groups(rows, width, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    min_id_by_set = {shingles(text, 3): doc_id for doc_id, text in reversed(rows[:160])}
    ids = sorted(min_id_by_set.values())
    similarities = expected_similarities([shingles(rows[n][1], 3) for n in ids], "0.85")
    result_df = find_similar_pairs(create_documents_df(spark, rows[:160]), 3, 0.85)
    assert to_multiset(result_df) == to_multiset(
        (ids[a], ids[b], float(score)) for (a, b), score in similarities.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    ten_tokens = [f"a{n}" for n in range(10)]
    nine_tokens = [f"b{n}" for n in range(9)]
    rows = list(
        enumerate(
            " ".join(tokens)
            for tokens in (ten_tokens, ten_tokens[:9], nine_tokens, nine_tokens[:8])
        )
    )
    result_df = cluster_similar_documents(
        create_documents_df(spark, rows), 1, 0.9
    ).select("doc_id", "component_id")
    assert to_multiset(result_df) == to_multiset([(0, 0), (1, 0), (2, 2), (3, 3)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links_among = jaccard_join._SetSimilarityJoin._links_among

    def spy_links_among(join, pairs):
        pair_counts.append(pairs.count())
        return original_links_among(join, pairs)

    monkeypatch.setattr(
        jaccard_join._SetSimilarityJoin, "_links_among", spy_links_among
    )
    rows = [(n, replace_random_words(generate_text(1, 300), n, 1)) for n in range(1500)]
    result_df = cluster_similar_documents(create_documents_df(spark, rows)).select(
        "component_id", "group_size"
    )
    assert to_multiset(result_df) == {(0, 1500): 1500}
    assert sum(pair_counts) < 2 * len(rows)


def test_deduplication_keeps_first_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1, 100)),
        (3, replace_random_words(generate_text(1, 100), 1, 1)),
        (4, generate_text(2, 100)),
        *EDGE_CASE_ROWS,
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = deduplicate_documents(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        {tuple(row) for row in documents_df.collect() if row.doc_id != 5}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(create_documents_df(spark, [])).collect() == []


def test_jaccard_groups_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected_rows = connection.sql(definitions.JACCARD_GROUPS_SQL).fetchall()
    assert to_multiset(queries.jaccard_groups(spark, sample_dir)) == to_multiset(
        expected_rows
    )
