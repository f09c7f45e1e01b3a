"""Tests for per-source targets, knapsack budget fitting and corpus mixing."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexwarden.llm import queries
from indexwarden.llm.source_mixing import MixConfig, fit_budget, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_rows,
    words,
)


def summarise_plan_by_source(plan: list) -> dict[str | None, tuple[float, int]]:
    selected_words = Counter()
    for row in plan:
        selected_words[row.source] += row.taken
    return {row.source: (row.target, selected_words[row.source]) for row in plan}


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(counts_by_size, budget_fraction):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = int(budget_fraction * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ choice - budget) for choice in product(*map(range, counts + 1))
    )
    assert ((0 <= selected) & (selected <= counts)).all() and abs(
        sizes @ selected - budget
    ) == min_error


def test_fit_budget_meets_large_budget_exactly_and_samples_sizes_proportionally():
    sizes = np.arange(1, 3_000)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget and np.allclose(
        selected / counts, 1 / 3, atol=1e-3
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [
        (n, generate_text(n, 10), "B" if n < 1 else "a" if n < 14 else None)
        for n in range(20)
    ]
    plan = plan_mix(
        create_documents_df(spark, rows), MixConfig((3, 1, 2), 1.5, 2)
    ).collect()
    assert summarise_plan_by_source(plan) == {
        "B": (20, 20),
        "a": (160, 160),
        None: (120, 120),
    }


def test_plan_respects_named_weights_and_is_deterministic_per_seed(spark):
    rows = [
        (n, generate_text(n, 5 + n % 3), ("web", "code", "spam")[n % 10 // 4])
        for n in range(300)
    ]
    documents_df = create_documents_df(spark, rows)
    weights = {"web": 2, "code": 1}
    plan = plan_mix(documents_df, MixConfig(weights, 0.5)).collect()
    assert summarise_plan_by_source(plan) == {
        "web": (600, 600),
        "code": (300, 300),
        "spam": (0, 0),
    }
    assert to_multiset(
        plan_mix(documents_df.repartition(7), MixConfig(weights, 0.5))
    ) == to_multiset(plan)
    assert to_multiset(
        plan_mix(documents_df, MixConfig(weights, 0.5, seed=1))
    ) != to_multiset(plan)


def test_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(*row, "other") for row in EDGE_CASE_ROWS],
        (1, generate_text(1, 100_000), ""),
    ]
    documents_df = create_documents_df(spark, rows)
    plan = plan_mix(documents_df, queries.MIX_CONFIG).collect()
    mixed_df = mix_sources(documents_df, queries.MIX_CONFIG)
    assert to_multiset((r.doc_id, r["size"]) for r in plan) == to_multiset(
        (r[0], len(words(r[1]))) for r in rows
    )
    assert mixed_df.columns == documents_df.columns
    assert to_multiset(
        (row.doc_id, row.source, len(words(row.text))) for row in mixed_df.collect()
    ) == to_multiset(
        (row.doc_id, row.source, row["size"]) for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    plan_df = plan_mix(create_documents_df(spark, rows), queries.MIX_CONFIG).select(
        "target", "taken"
    )
    assert to_multiset(plan_df) == to_multiset([(0, 0)] * len(rows))


def test_source_mix_query_on_sample_data(spark, sample_dir):
    sizes = Counter()
    for source, text in sample_rows(sample_dir, "documents", "source", "text"):
        sizes[source] += len(words(text))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    plan = queries.source_mix(spark, sample_dir).collect()
    summary = summarise_plan_by_source(plan)
    words_per_weight = max(
        target / weights[source] for source, (target, _) in summary.items()
    )
    assert sum(target for target, _ in summary.values()) == pytest.approx(
        1.5 * sizes.total()
    )
    for source, (target, selected_words) in summary.items():
        assert target == pytest.approx(
            min(words_per_weight * weights[source], 2 * sizes[source])
        )
        subset_sum_bits = 1
        for size in (row["size"] for row in plan if row.source == source):
            subset_sum_bits |= subset_sum_bits << size
        remainder = round(target) % sizes[source]
        min_error = min(
            abs(n - remainder)
            for n in range(sizes[source] + 1)
            if subset_sum_bits >> n & 1
        )
        assert abs(selected_words - round(target)) == min_error
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in plan)
