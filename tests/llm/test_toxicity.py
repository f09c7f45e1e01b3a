"""Tests for label models and toxicity classification on held-out labels. Insults are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from indexwarden.llm import queries
from indexwarden.llm.label_models import fit_correlated_label_model, fit_reliabilities
from indexwarden.llm.logistic import SparseRows, fit_logistic, sigmoid
from indexwarden.llm.tables import read_table
from indexwarden.llm.toxicity import (
    TrainingLimits,
    drop_toxic,
    fit_toxicity,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def test_em_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.6])
    classes = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, classes, -classes)
    votes *= rng.random(votes.shape) < 0.7
    reliabilities = fit_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_correlated_labelling_functions_are_detected_and_not_double_counted():
    rng = np.random.default_rng(2)
    is_toxic = rng.random((40_000, 1)) < 0.3
    votes = rng.random((40_000, 5)) < np.where(is_toxic, 0.7, 0.1)
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_correlated_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(1)
    )
    odds = 3 / 7 * np.where(patterns[:, :5], 7, 1 / 3).prod(axis=1)
    assert model.posterior(patterns) == pytest.approx(odds / (1 + odds), abs=0.06)
    assert model.accuracies == pytest.approx(0.75, abs=0.03)
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05


def test_classifier_recovers_weights_from_soft_labels():
    features = np.random.default_rng(3).standard_normal((500, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    examples = SparseRows(*np.nonzero(features), features.ravel(), features.shape)
    weights = fit_logistic(
        examples, sigmoid(features @ true_weights), np.ones(500), 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=0.01)


def test_classifier_trains_on_heuristic_labelling_functions_without_labels(spark):
    insults = [
        "you are such an IDIOT",
        "pathetic scum",
        "shut up, “moron”",
        "worthless trash",
    ]
    toxic_rows = [(n, f"{generate_text(n, 50)} {insults[n % 4]}") for n in range(40)]
    toxic_rows.append((40, f"{generate_text(40, 250_000)} stupid loser"))
    clean_rows = [
        (n, generate_text(n, 50) + "!!" * (n % 9 == 0)) for n in range(100, 400)
    ] + EDGE_CASE_ROWS
    documents_df = create_documents_df(spark, toxic_rows + clean_rows)
    assert to_multiset(
        drop_toxic(documents_df, fit_toxicity(documents_df))
    ) == to_multiset(create_documents_df(spark, clean_rows))


def test_lexicon_induction_is_robust_to_near_duplicates(spark):
    rare_words = " ".join(f"w{n}rare" for n in range(30))
    texts = [
        generate_text(n, 40) + f" grumbo{generate_text(n, 1)}" * (n % 8 == 0)
        for n in range(800)
    ]
    texts += [
        replace_random_words(f"{rare_words} {generate_text(1, 30)}", n, 1) + " grumbo"
        for n in range(40)
    ]
    labels = [(n, int("grumbo" in text)) for n, text in enumerate(texts) if n % 3]
    labels += [(None, 1), (1, None), (8, 0), (-5, 1)]
    labels = spark.createDataFrame(labels, ["doc_id", "toxic"])
    limits = TrainingLimits(sample_terms=20_000)
    model = fit_toxicity(
        create_documents_df(spark, list(enumerate(texts))), labels, limits=limits
    )
    unseen_rows = [(0, f"Grumboxx {generate_text(900, 500)}")]
    unseen_rows += [(n, f"{generate_text(n, 9)} w{n}rare") for n in range(1, 30)]
    flagged_rows = (
        score_documents(create_documents_df(spark, unseen_rows), model)
        .where("score >= 0.5")
        .collect()
    )
    assert 0 in {row.doc_id for row in flagged_rows} and len(flagged_rows) <= 2


def fit_model(spark, toxic_texts: list[str], clean_texts: list[str]):
    rows = list(enumerate(toxic_texts + clean_texts))
    labels = [(n, int(n < len(toxic_texts))) for n, _ in rows]
    labels = spark.createDataFrame(labels, ["doc_id", "toxic"])
    return fit_toxicity(create_documents_df(spark, rows), labels)


def induced_terms(model) -> set[str]:
    return {
        term
        for voter in model.voters
        if "induced" in voter.name
        for term in voter.terms
    }


@pytest.mark.parametrize(
    "n_words, n_copies, n_edits", [(6_000, 30, 0), (300, 1_000, 1)]
)
def test_duplicate_toxic_documents_do_not_mask_predictive_term(
    spark, n_words, n_copies, n_edits
):
    duplicated_text = " ".join(f"{n:04x}" for n in range(n_words))
    toxic_texts = [f"{generate_text(n, 100)} grumbo" for n in range(20)]
    toxic_texts += [
        replace_random_words(duplicated_text, n, n_edits) for n in range(n_copies)
    ]
    model = fit_model(
        spark, toxic_texts, [generate_text(n, 100) for n in range(100, 1_100)]
    )
    assert induced_terms(model) == {"grumbo"}
    unseen_df = create_documents_df(
        spark,
        [
            (0, f"{generate_text(50, 100)} grumbo"),
            (1, f"{generate_text(51, 100)} 002a"),
        ],
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, model).collect()] == [1]


def test_large_lexicon_includes_all_predictive_terms(spark):
    insults = [f"{n:04x}" for n in range(5_200)]
    rng = np.random.default_rng(4)
    toxic_doc_terms = [[] for _ in range(1_000)]
    for insult in insults:
        for n in rng.choice(len(toxic_doc_terms), 15, replace=False):
            toxic_doc_terms[n].append(insult)
    model = fit_model(
        spark,
        list(map(" ".join, toxic_doc_terms)),
        [generate_text(n, 100) for n in range(2_000)],
    )
    assert induced_terms(model) == set(insults)


def test_fits_and_scores_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_documents(empty_df, model).collect() == []
    filtered_df = drop_toxic(
        create_documents_df(spark, [(1, None), (2, "fine"), (3, "idiot")]), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_held_out_accuracy_on_larger_sample(spark, sample_dir):
    # The default sample holds out only six toxic documents, too few to measure recall.
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, larger_sample_dir).where("held_out")
    labelled_df = scores_df.join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
