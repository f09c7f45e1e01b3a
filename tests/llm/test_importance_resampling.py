"""Test importance weights against unhashed n-gram models, and the Gumbel top-k distribution."""

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from indexwarden.llm import queries
from indexwarden.llm.importance_resampling import (
    fit_ratios,
    gumbel_top_k,
    importance_weights,
    resample,
)
from indexwarden.llm.tables import is_held_out, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    words,
)


def ngrams(text: str) -> list[tuple]:
    tokens = words(text)
    return [*zip(tokens), *zip(tokens, tokens[1:])]


def test_weights_equal_log_ratio_of_target_and_raw_models(spark):
    rows = list(
        enumerate(
            ["The cat sat", "the cat ran far", "buy now buy now", "extraordinarily"]
        )
    )
    raw_counts, target_counts = (
        Counter(g for _, t in corpus for g in ngrams(t)) for corpus in (rows, rows[:2])
    )
    n_buckets, prior_weight = 1 << 20, 8

    def log_ratio(ngram: tuple) -> float:
        raw_prob = (raw_counts[ngram] + 0.5) / (raw_counts.total() + n_buckets / 2)
        return log(
            (target_counts[ngram] + prior_weight * raw_prob)
            / (target_counts.total() + prior_weight)
            / raw_prob
        )

    documents_df = create_documents_df(spark, rows)
    ratios = fit_ratios(
        documents_df.where("doc_id < 2"),
        documents_df,
        n_buckets,
        2,
        prior_weight / n_buckets,
    )
    for row in importance_weights(documents_df, ratios).collect():
        doc_ngrams = ngrams(rows[row.doc_id][1])
        assert row.n_ngrams == len(doc_ngrams)
        assert row.log_weight == pytest.approx(sum(map(log_ratio, doc_ngrams)))


def test_gumbel_sampling_selects_top_k_in_proportion_to_weights(spark):
    weights_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.lit(1).alias("n_ngrams"),
        (F.col("id") % 2 * log(3)).alias("log_weight"),
    )
    results = gumbel_top_k(weights_df, 0.025).orderBy(F.desc("sampling_key")).collect()
    assert [row["rank"] for row in results] == list(range(1, 40_001))
    assert [row.selected for row in results] == [True] * 1_000 + [False] * 39_000
    assert sum(row.doc_id % 2 for row in results[:1_000]) == pytest.approx(750, abs=45)
    assert to_multiset(gumbel_top_k(weights_df.repartition(5), 0.025)) == to_multiset(
        results
    )


def test_resample_handles_edge_case_rows_with_empty_target(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 250_000))]
    results = resample(
        create_documents_df(spark, rows), create_documents_df(spark, []), 0.5
    ).collect()
    assert to_multiset((row.doc_id, row.n_ngrams) for row in results) == to_multiset(
        (doc_id, len(ngrams(text))) for doc_id, text in rows
    )
    assert all(row.log_weight == pytest.approx(0, abs=1e-6) for row in results)
    assert [row.n_ngrams > 0 for row in results if row.selected] == [True] * 6


def test_resample_handles_empty_input(spark):
    assert (
        resample(
            create_documents_df(spark, []), create_documents_df(spark, []), 0.5
        ).collect()
        == []
    )


def test_resampling_favours_high_quality_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels").where(is_held_out())
    labelled_df = queries.quality_resampling(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    selection_rates = dict(
        labelled_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.4
