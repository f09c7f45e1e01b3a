"""A weakly supervised toxicity classifier.

Based on Ratner et al., "Data Programming" (2016). Lexicon and regex labeling functions (LFs) vote
on every document. A generative label model, fitted to the votes of the whole corpus, estimates the
LFs' accuracies and correlations and assigns each document a posterior label. A linear classifier
over the votes and hashed terms of each text is then trained on those posteriors.

Gold labels are optional. When provided, they are used to induce additional lexicons and override
the posteriors of their documents. Scores depend only on the text. Only labelled or sampled texts
are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.documents import (
    doc_id,
    seeded_uniform,
    configure_arrow_batch_size,
    sanitized_text,
)
from indexwarden.llm.hashing import hash_spans
from indexwarden.llm.label_models import (
    CorrelatedLabelModel,
    fit_correlated_label_model,
)
from indexwarden.llm.logistic import SparseRows, fit_logistic, sigmoid
from indexwarden.llm.ranking import sample_by_hash
from indexwarden.llm.toxicity_voters import (
    MANUAL_LABELING_FUNCTIONS,
    Terms,
    LabelingFunction,
    apply_labeling_functions,
    induce_labeling_functions,
    extract_terms,
)

_TERM_BUCKETS = 1 << 18
_L2_PENALTY = 1.0

# Scaling up the vote and bias features reduces the effective L2 penalty on their weights.
_VOTE_FEATURE_SCALE = 4.0


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on training data size. Votes are always counted over the full corpus.

    At most `max_labels` gold labels are used, sampled by hash. Term weights are fitted on a
    sample of texts whose expected term count is at most `sample_terms`.
    """

    max_labels: int = 1_000_000
    sample_terms: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, fitted label model and classifier weights."""

    voters: tuple[LabelingFunction, ...]
    label_model: CorrelatedLabelModel
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that `text`, scored in full, is toxic. Nulls count as empty."""
        lfs, weights = self.voters, self.weights

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for start, stop in arrays.iter_text_spans(texts):
                terms = extract_terms(texts[start:stop])
                votes = apply_labeling_functions(lfs, texts[start:stop], terms)
                margins[start:stop] = (
                    _build_features(votes, terms.owners, _hash_terms_to_buckets(terms))
                    @ weights
                )
            return pa.array(sigmoid(margins))

        return toxicity(sanitized_text())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = MANUAL_LABELING_FUNCTIONS,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and optional `labels` with `doc_id` and `toxic` (0 or 1).

    Null or unmatched labels are ignored, and an id with conflicting labels is treated as toxic.
    Duplicate documents each contribute votes. For an empty corpus, the model falls back on the
    manual labeling functions.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(doc_id(), sanitized_text())
    if labels is None:
        texts = texts.withColumn("label", F.lit(None).cast("double"))
    else:
        texts = texts.join(
            F.broadcast(_limit_labels(labels, limits.max_labels)), "doc_id", "left"
        )
        lfs = (*lfs, *induce_labeling_functions(texts.where("label is not null"), lfs))

    votes, counts, gold_labels, n_terms = _count_vote_patterns(texts, lfs)
    is_abusive = np.array([lf.abusive for lf in lfs])
    initial_posterior = np.where(votes @ is_abusive, 0.9, 0.01)
    label_model = fit_correlated_label_model(
        votes, counts, gold_labels, initial_posterior
    )

    def get_targets(votes: np.ndarray, gold_labels: np.ndarray) -> np.ndarray:
        return np.where(
            np.isnan(gold_labels), label_model.posterior(votes), gold_labels
        )

    fraction = min(1.0, limits.sample_terms / max(n_terms, 1))
    sample_votes, sample_labels, features = _sample_training_data(texts, lfs, fraction)
    # Weighted vote patterns represent the unsampled documents. One synthetic one-hot pattern per
    # LF, plus as many all-zero patterns, regularise the weights where the corpus has no signal.
    prior_votes = np.eye(2 * len(lfs), len(lfs), dtype=bool)
    features = features.above(_build_features(np.vstack([votes, prior_votes])))
    arrays.release_memory()
    weights = fit_logistic(
        features,
        np.r_[
            get_targets(sample_votes, sample_labels),
            get_targets(votes, gold_labels),
            prior_votes @ is_abusive,
        ],
        np.r_[
            np.ones(len(sample_votes)),
            counts * (1 - fraction),
            np.ones(len(prior_votes)),
        ],
        _L2_PENALTY,
    )
    arrays.release_memory()
    return ToxicityModel(tuple(lfs), label_model, weights)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every row, including null and empty texts."""
    return documents.select(doc_id(), model.score().alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return documents.where(model.score() < threshold)


def _limit_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    label = F.max((F.col("toxic").cast("int") > 0).cast("double")).alias("label")
    labels_by_id = labels.groupBy(doc_id()).agg(label).dropna()
    return sample_by_hash(labels_by_id, "doc_id", max_labels)


def _count_vote_patterns(texts: DataFrame, lfs: Sequence[LabelingFunction]) -> tuple:
    """Return the distinct vote and label combinations, their counts, and the total term count."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            terms = extract_terms(batch["text"])
            votes = arrays.pack_rows(
                apply_labeling_functions(lfs, batch["text"], terms)
            )
            n_terms = np.bincount(terms.owners, minlength=len(batch))
            yield pa.record_batch(
                {"votes": votes, "label": batch["label"], "n_terms": n_terms}
            )

    doc_votes = texts.mapInArrow(
        compute_votes, "votes array<boolean>, label double, n_terms bigint"
    )
    agg_exprs = [F.count("*").alias("n"), F.sum("n_terms").alias("n_terms")]
    patterns = (
        doc_votes.groupBy("votes", "label")
        .agg(*agg_exprs)
        .orderBy("votes", "label")
        .toArrow()
    )
    votes, gold_labels = _extract_votes_and_labels(patterns, len(lfs))
    return (
        votes,
        np.asarray(patterns["n"]),
        gold_labels,
        int(np.sum(patterns["n_terms"])),
    )


def _sample_training_data(
    texts: DataFrame, lfs: Sequence[LabelingFunction], fraction: float
) -> tuple:
    """Sample a fraction of the distinct texts and return their votes, labels and features."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            terms = extract_terms(batch["text"])
            offsets = arrays.row_indices_to_offsets(terms.owners, len(batch))
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "votes": arrays.pack_rows(
                        apply_labeling_functions(lfs, batch["text"], terms)
                    ),
                    "label": batch["label"],
                    "buckets": arrays.pack_lists(
                        _hash_terms_to_buckets(terms), offsets
                    ),
                }
            )

    sampled_texts = texts.withColumn("draw", seeded_uniform(0, "text")).where(
        F.col("draw") < fraction
    )
    distinct_texts = sampled_texts.groupBy("draw", "text").agg(
        F.max("label").alias("label")
    )
    schema = "draw double, votes array<boolean>, label double, buckets array<int>"
    sample = distinct_texts.mapInArrow(featurize, schema).toArrow().sort_by("draw")
    arrays.release_memory()
    votes, gold_labels = _extract_votes_and_labels(sample, len(lfs))
    buckets, offsets = arrays.unpack_lists(sample["buckets"])
    return (
        votes,
        gold_labels,
        _build_features(votes, arrays.offsets_to_row_indices(offsets), buckets),
    )


def _extract_votes_and_labels(
    table: pa.Table, n_lfs: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = arrays.unpack_lists(table["votes"])[0].astype(bool).reshape(-1, n_lfs)
    return votes, np.asarray(table["label"].fill_null(np.nan))


def _hash_terms_to_buckets(terms: Terms) -> np.ndarray:
    data, offsets = arrays.unpack_bytes(terms.vocabulary)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    return (hashes % np.uint64(_TERM_BUCKETS)).astype(np.int32)[terms.codes]


def _build_features(
    votes: np.ndarray, term_rows: Sequence = (), buckets: Sequence = ()
) -> SparseRows:
    """Build sparse features: hashed terms (L2-normalised per text), then votes and a bias term."""
    term_rows = np.asarray(term_rows, int)
    buckets = np.asarray(buckets, np.int32)
    scales = np.bincount(term_rows).clip(min=1).astype(np.float32) ** -0.5
    vote_rows, vote_cols = np.nonzero(
        np.column_stack([votes, np.ones(len(votes), bool)])
    )
    return SparseRows(
        np.concatenate([term_rows, vote_rows], dtype=np.int32),
        np.concatenate([buckets, _TERM_BUCKETS + vote_cols], dtype=np.int32),
        np.concatenate(
            [scales[term_rows], np.full(len(vote_rows), _VOTE_FEATURE_SCALE)],
            dtype=np.float32,
        ),
        (len(votes), _TERM_BUCKETS + votes.shape[1] + 1),
    )
