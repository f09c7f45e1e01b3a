"""Personal data (PII) detection and masking by weak supervision, using Spark built-in functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus. The
resulting probabilistic labels train a logistic span classifier, which also uses a span's shape and
the words in and around it as features.

E-mail addresses, IP addresses, card numbers and international phone numbers that pass validation
are *base* spans and are always reported. The classifier adds spans of the other kinds. No Python
runs on the executors, and no text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from indexwarden.functions.logic import let
from indexwarden.llm import personal_data_labelers as labelers
from indexwarden.llm.documents import doc_id, sanitized_text
from indexwarden.llm.label_models import fit_reliabilities, weighted_vote
from indexwarden.llm.logistic import SparseRows, fit_logistic
from indexwarden.llm.spans import replace_spans, running
from indexwarden.operators.frames import with_column_evaluated_once
from indexwarden.storage.scratch import materialize

# Each kind has its own weights: one bias term and the rest for hashed features.
_WEIGHTS_PER_KIND = 256
_N_FEATURE_WEIGHTS = _WEIGHTS_PER_KIND * len(labelers.KINDS)
_L2_PENALTY = 1.0

# Scaling up the vote features weakens the L2 penalty on their weights.
_VOTE_FEATURE_SCALE = 4.0


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted span classifier: labeler `reliabilities`, feature weights and vote weights."""

    reliabilities: dict[str, float]
    feature_weights: tuple[float, ...]
    vote_weights: tuple[float, ...]

    def accepts(self, candidate: Column) -> Column:
        """Return whether a candidate is more likely than not to be personal data."""
        # Use one string literal, constant-folded into an array, to avoid thousands of calls.
        weights = F.split(
            F.lit(",".join(f"{weight:.4g}" for weight in self.feature_weights)), ","
        )
        weights = weights.cast("array<double>")
        margin = F.aggregate(
            _feature_indices(candidate), F.lit(0.0), lambda acc, i: acc + weights[i]
        )
        for vote, weight in zip(labelers.votes(candidate).values(), self.vote_weights):
            margin += vote * weight
        return margin > 0

    def spans(self, text: Column) -> Column:
        """Return spans as structs of `start`, `end`, `kind` and `is_base`, sorted by start and kind.

        Spans of different kinds may overlap, but a non-base span contained in an earlier span is
        dropped.
        """

        def to_span(candidate: Column) -> Column:
            fields = [candidate[name].alias(name) for name in ("start", "end", "kind")]
            is_base = (
                candidate["kind"].isin(*labelers.BASE_KIND_PATTERNS).alias("is_base")
            )
            return F.struct(
                fields[0], _kind_index(candidate).alias("order"), *fields[1:], is_base
            )

        def filter_spans(spans: Column, running_max_end: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return span["is_base"] | (
                    span["end"] > F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
                )

            return F.transform(
                F.filter(spans, should_keep), lambda span: span.dropFields("order")
            )

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                running(spans["end"], F.greatest),
                lambda running_max_end: filter_spans(spans, running_max_end),
            )

        base = F.filter(
            labelers.extract_base_candidates(text),
            lambda candidate: candidate["passes_check"],
        )
        contextual = F.filter(
            labelers.extract_contextual_candidates(text), self.accepts
        )
        return let(
            F.sort_array(F.transform(F.concat(base, contextual), to_span)),
            drop_nested_spans,
        )


def fit_span_classifier(
    documents: DataFrame, max_examples_per_pattern: int = 500
) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates and train the span classifier.

    Training uses at most `max_examples_per_pattern` distinct examples per kind and vote pattern.
    One synthetic example per labeler gives a sensible weight to labelers that never vote, so an
    empty corpus yields a plain weighted vote.
    """

    def extract_candidates(text: Column) -> Column:
        return F.concat(
            labelers.extract_base_candidates(text),
            labelers.extract_contextual_candidates(text),
        )

    candidate = F.col("candidate")
    votes = labelers.votes(candidate)
    examples = documents.select(
        F.explode(let(sanitized_text(), extract_candidates)).alias("candidate")
    )
    examples = examples.select(
        candidate["kind"].alias("kind"),
        F.array(*votes.values()).alias("votes"),
        _feature_indices(candidate).alias("features"),
    )
    examples = materialize(examples.groupBy(*examples.columns).count(), "span-examples")

    vote_patterns = sorted(
        examples.groupBy("votes").agg(F.sum("count").alias("n")).collect()
    )
    reliabilities = fit_reliabilities(
        np.reshape([row.votes for row in vote_patterns], (-1, len(votes))),
        np.array([row.n for row in vote_patterns]),
    )
    weights = _train(
        _sample_by_vote_pattern(examples, max_examples_per_pattern), reliabilities
    )
    return SpanClassifier(
        dict(zip(votes, reliabilities.tolist())),
        tuple(weights[:_N_FEATURE_WEIGHTS].tolist()),
        tuple((weights[_N_FEATURE_WEIGHTS:] * _VOTE_FEATURE_SCALE).tolist()),
    )


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's `doc_id` and the `spans` that `SpanClassifier.spans` finds in its full text.

    Null or empty text has no spans. Duplicate rows are preserved.
    """
    texts = documents.select(doc_id(), "text")
    return with_column_evaluated_once(
        texts, "spans", let(sanitized_text(), classifier.spans)
    ).drop("text")


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each personal data span in `text` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Text without spans, including null, is unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    masked = let(
        sanitized_text(),
        lambda text: replace_spans(text, classifier.spans(text), build_placeholder),
    )
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def _kind_index(candidate: Column) -> Column:
    return (F.array_position(F.lit(list(labelers.KINDS)), candidate["kind"]) - 1).cast(
        "int"
    )


def _feature_indices(candidate: Column) -> Column:
    """Return weight indices for a candidate's kind, shape, prefix, suffix and adjacent words."""
    shape = value = candidate["value"]
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, symbol)
    features = [
        F.left(shape, F.lit(12)),
        F.lower(F.left(value, F.lit(4))),
        F.lower(F.right(value, F.lit(3))),
        F.lower(F.regexp_extract(candidate["before"], r"(\p{L}++)\P{L}*+$", 1)),
        F.lower(F.regexp_extract(candidate["after"], r"\p{L}+", 0)),
    ]
    n_buckets = F.lit(_WEIGHTS_PER_KIND - 1)
    buckets = [
        F.pmod(F.hash(F.lit(i), feature), n_buckets) + 1
        for i, feature in enumerate(features)
    ]
    kind_offset = _kind_index(candidate) * _WEIGHTS_PER_KIND
    return let(
        kind_offset,
        lambda offset: F.array(offset, *[offset + bucket for bucket in buckets]),
    )


def _sample_by_vote_pattern(examples: DataFrame, max_per_pattern: int) -> list[Row]:
    """Sample one row of `votes` and `features` per hash bucket for each kind and vote pattern."""
    feature_hash = F.xxhash64("features")
    buckets = examples.groupBy(
        "kind", "votes", F.pmod(feature_hash, F.lit(max_per_pattern))
    )
    sample = buckets.agg(F.min_by("features", feature_hash).alias("features"))
    return sorted(sample.select("votes", "features").collect())


def _train(sample: list[Row], reliabilities: np.ndarray) -> np.ndarray:
    votes = np.array([*(row.votes for row in sample), *np.eye(len(reliabilities))])
    feature_indices = np.array([index for row in sample for index in row.features], int)
    feature_rows = np.array(
        [i for i, row in enumerate(sample) for _ in row.features], int
    )
    vote_rows, labeler_indices = np.nonzero(votes)
    design_matrix = SparseRows(
        np.append(feature_rows, vote_rows),
        np.append(feature_indices, _N_FEATURE_WEIGHTS + labeler_indices),
        np.append(
            np.ones(len(feature_indices)),
            _VOTE_FEATURE_SCALE * votes[vote_rows, labeler_indices],
        ),
        (len(votes), _N_FEATURE_WEIGHTS + len(reliabilities)),
    )
    posteriors = weighted_vote(votes, reliabilities)
    return fit_logistic(design_matrix, posteriors, np.ones(len(votes)), _L2_PENALTY)
