"""Lexicon and regex labeling functions (LFs) for the toxicity classifier.

A *term* is a lowercased word, or a word prefix followed by `*`. The manual LFs cover English.
Additional lexicon LFs are induced from labelled documents in any language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.documents import materialize_and_clean_shuffles
from indexwarden.llm.hashing import find_word_spans
from indexwarden.llm.jaccard_join import cluster_similar_documents
from indexwarden.storage.scratch import materialize


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires when a text contains any of `terms` or a match for the RE2 `pattern`.

    An LF with `abusive=False` detects a writing style that does not indicate toxicity on its own.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    abusive: bool = True


def _make_lexicon_lf(name: str, terms: str) -> LabelingFunction:
    return LabelingFunction(name, tuple(terms.split()))


# Lexicons of common English abuse by category, plus regexes for personal attacks and shouting.
MANUAL_LABELING_FUNCTIONS = (
    _make_lexicon_lf(
        "stupidity",
        "idiot* moron* stupid* imbecile imbeciles dimwit halfwit cretin dumbass",
    ),
    _make_lexicon_lf(
        "contempt",
        "loser losers pathetic worthless despicable lowlife scumbag jerk clown",
    ),
    _make_lexicon_lf(
        "disgust", "scum vermin filth subhuman disgusting repulsive trash"
    ),
    _make_lexicon_lf(
        "profanity", "fuck* shitty bullshit asshole assholes bitch* bastard bastards"
    ),
    LabelingFunction(
        "attack", pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste of)\b"
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:kill|hurt|strangle) you(?:rself)?\b|\bhope you die\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|drop dead|nobody likes you)\b",
    ),
    LabelingFunction(
        "masked",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|[i1]d[i1]0t|m0r[o0]n)",
    ),
    LabelingFunction("shouting", pattern=r"(?:[A-Z]{2,}[!,.]* ){4}", abusive=False),
    LabelingFunction("exclaiming", pattern=r"[!?]!", abusive=False),
)

_STEM_LENGTHS = (4, 5, 6, 7)

# Induced terms are tiered by precision: the fraction of documents containing them that are toxic.
_PRECISION_THRESHOLDS = (0.97, 0.9, 0.75)

# Two terms are considered to cover the same documents if this fraction of their MinHashes match.
_N_MINHASHES, _SAME_DOCUMENTS = 32, 0.7

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])


@dataclass(frozen=True)
class Terms:
    """Distinct terms per text: the text at row `owners[i]` contains `vocabulary[codes[i]]`."""

    vocabulary: pa.StringArray
    owners: np.ndarray
    codes: np.ndarray

    def are_in(self, lexicon: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the entries whose term is in `lexicon`."""
        return np.asarray(pc.is_in(self.vocabulary, pa.array(lexicon, pa.string())))[
            self.codes
        ]


def extract_terms(texts: pa.Array) -> Terms:
    """Extract the distinct alphanumeric words and their prefix stems from each text."""
    data, offsets = arrays.unpack_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    # Characters with these lead bytes are spaces, punctuation and symbols, with few exceptions.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    starts, ends = find_word_spans(in_word, offsets)
    words = arrays.pack_spans(data, starts, ends).cast(pa.string()).dictionary_encode()

    forms = [words.dictionary]
    lengths = np.asarray(pc.utf8_length(words.dictionary))
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words.dictionary, length, 2**31 - 1, "*")
        forms.append(pc.if_else(lengths >= length, stems, words.dictionary))
    terms = pa.concat_arrays(forms).dictionary_encode()
    row_indices = arrays.offsets_to_row_indices(np.searchsorted(starts, offsets))
    pairs = arrays.distinct(row_indices << 32 | np.asarray(words.indices))
    codes = np.asarray(terms.indices).reshape(len(forms), -1)[:, pairs & 0xFFFFFFFF]
    pairs = arrays.distinct((pairs >> 32 << 32 | codes).ravel())
    return Terms(terms.dictionary, pairs >> 32, pairs & 0xFFFFFFFF)


def apply_labeling_functions(
    lfs: Sequence[LabelingFunction], texts: pa.Array, terms: Terms
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labeling function."""
    votes = np.zeros((len(texts), len(lfs)), bool)
    in_lexicon = terms.are_in([term for lf in lfs for term in lf.terms])
    matched_terms = terms.vocabulary.take(terms.codes[in_lexicon])
    matches = Terms(
        matched_terms, terms.owners[in_lexicon], np.arange(len(matched_terms))
    )
    for lf_index, lf in enumerate(lfs):
        if lf.pattern:
            votes[:, lf_index] = pc.match_substring_regex(texts, lf.pattern)
        votes[matches.owners[matches.are_in(lf.terms)], lf_index] = True
    return votes


def induce_labeling_functions(
    labelled_docs: DataFrame, seed_lfs: Sequence[LabelingFunction]
) -> list[LabelingFunction]:
    """Induce lexicon LFs from `text` and `label` to cover the toxic rows that `seed_lfs` miss.

    Each group of exact or near duplicates counts as one document. Among terms that cover the same
    documents, only the most significant is kept; there is no cap on the number of terms. Within
    each precision tier, words and stems are each split round-robin across two LFs.
    """
    labelled_docs = _with_duplicate_groups(labelled_docs)
    significant_terms = _find_significant_terms(
        labelled_docs, [lf for lf in seed_lfs if lf.abusive]
    )
    if significant_terms is None:
        return []
    lexicons: dict[str, list[str]] = {}
    for term, precision in _iter_dissimilar_terms(
        _deduplicate_by_signature(significant_terms, labelled_docs)
    ):
        tier = next(
            threshold for threshold in _PRECISION_THRESHOLDS if precision >= threshold
        )
        term_type = "stems" if term.endswith("*") else "words"
        lexicons.setdefault(f"induced_{term_type}_{tier:.0%}", []).append(term)
    return [
        LabelingFunction(f"{name}_{split_index}", tuple(terms[split_index::2]))
        for name, terms in sorted(lexicons.items())
        for split_index in range(min(len(terms), 2))
    ]


def _with_duplicate_groups(labelled_docs: DataFrame) -> DataFrame:
    """Return `text` and `label` with a near-duplicate `group` id and a `has_copies` flag."""
    # Document ids may not be unique, so use the text hash as the key.
    texts = labelled_docs.select(F.xxhash64("text").alias("doc_id"), "text", "label")
    duplicates = (
        cluster_similar_documents(texts)
        .where("group_size > 1")
        .select("doc_id", "component_id")
    )
    return texts.join(
        materialize_and_clean_shuffles(duplicates.distinct(), "copies"),
        "doc_id",
        "left",
    ).select(
        "text",
        "label",
        F.coalesce("component_id", "doc_id").alias("group"),
        F.col("component_id").isNotNull().alias("has_copies"),
    )


def _count_terms(
    documents: DataFrame, seed_lfs: Sequence[LabelingFunction] = ()
) -> DataFrame:
    """Compute partial counts by `term` and `group` over the documents where no seed LF fires."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            terms = extract_terms(batch["text"])
            groups = batch["group"].dictionary_encode("encode")
            is_uncovered = ~apply_labeling_functions(
                seed_lfs, batch["text"], terms
            ).any(axis=1)[terms.owners]
            keys = (
                np.asarray(groups.indices, np.int64)[terms.owners] << 32 | terms.codes
            )
            toxic_keys = keys[
                is_uncovered & (np.asarray(batch["label"]) == 1)[terms.owners]
            ]
            keys, n = np.unique(keys[is_uncovered], return_counts=True)
            yield pa.record_batch(
                {
                    "term": terms.vocabulary.take(keys & 0xFFFFFFFF),
                    "group": groups.dictionary.take(keys >> 32),
                    "n": n,
                    "n_toxic": np.bincount(
                        np.searchsorted(keys, toxic_keys), minlength=len(keys)
                    ),
                }
            )

    schema = "term string, group bigint, n bigint, n_toxic bigint"
    return documents.select("text", "label", "group").mapInArrow(
        count_partition, schema
    )


def _find_significant_terms(
    labelled_docs: DataFrame, seed_lfs: list[LabelingFunction]
) -> DataFrame | None:
    """Find terms significantly associated with toxicity in documents where no seed LF fires.

    Returns `term`, `precision` and `evidence`. Evidence is the exponent of the Chernoff bound on a
    term's toxic document count. It must exceed the log of the number of terms tested, which limits
    expected false positives to about one. Duplicates in a group that contain a term count once,
    with their mean label. Returns None unless there are terms from both classes to test.
    """
    n = F.sum("n").alias("n")
    n_toxic = F.sum("n_toxic").alias("n_toxic")
    # Documents without duplicates are aggregated together under a null group.
    pooled_docs = labelled_docs.withColumn(
        "group", F.when(F.col("has_copies"), F.col("group"))
    )
    counts = (
        _count_terms(pooled_docs, seed_lfs).groupBy("term", "group").agg(n, n_toxic)
    )
    n_copies = F.when(F.col("group").isNull(), 1).otherwise(F.col("n"))
    counts = counts.withColumns(
        {name: F.col(name) / n_copies for name in ("n", "n_toxic")}
    )
    counts = materialize_and_clean_shuffles(
        counts.groupBy("term").agg(n, n_toxic).where("n > 2"), "term-counts"
    )
    n_tested, base_rate = counts.agg(
        F.count("*"), F.sum("n_toxic") / F.sum("n")
    ).first()
    if not n_tested or not 0 < base_rate < 1:
        return None
    precision = F.col("n_toxic") / F.col("n")
    n_clean = F.col("n") - F.col("n_toxic")
    evidence = F.col("n_toxic") * F.log(precision / base_rate)
    evidence += F.coalesce(
        n_clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    significant_terms = counts.where(
        (precision >= max(_PRECISION_THRESHOLDS[-1], base_rate))
        & (evidence > log(n_tested))
    )
    significant_terms = significant_terms.select(
        "term", precision.alias("precision"), evidence.alias("evidence")
    )
    return materialize(significant_terms, "telling-terms")


def _deduplicate_by_signature(
    significant_terms: DataFrame, labelled_docs: DataFrame
) -> pa.Table:
    """Keep one term per MinHash `signature` of its toxic groups, sorted by descending evidence."""
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "group")) for seed in range(_N_MINHASHES)
    ]
    occurrences = _count_terms(labelled_docs.where("label = 1")).join(
        significant_terms, "term"
    )
    signatures = occurrences.groupBy(*significant_terms.columns).agg(
        F.array(*minhashes).alias("signature")
    )
    # Break ties by preferring the most specific term.
    sort_keys = [
        -F.col("evidence"),
        F.col("term").endswith("*"),
        -F.length("term"),
        "term",
    ]
    best_terms = signatures.groupBy("signature").agg(
        F.min(F.struct(*sort_keys, "precision")).alias("best")
    )
    return (
        best_terms.orderBy("best")
        .select("best.term", "best.precision", "signature")
        .toArrow()
    )


def _iter_dissimilar_terms(candidates: pa.Table) -> Iterator[tuple[str, float]]:
    """Yield (term, precision), skipping terms with a signature similar to one already yielded."""
    signatures = arrays.unpack_lists(candidates["signature"])[0].reshape(
        -1, _N_MINHASHES
    )
    # LSH banding: similar signatures have fewer mismatches than bands, so one band must match.
    n_bands = _N_MINHASHES - ceil(_SAME_DOCUMENTS * _N_MINHASHES) + 1
    rows_by_band: dict[bytes, list[int]] = {}
    for row, signature in enumerate(signatures):
        bands = [
            signature[band_index::n_bands].tobytes() for band_index in range(n_bands)
        ]
        band_matches = signatures[
            list(
                {
                    other_row
                    for band in bands
                    for other_row in rows_by_band.get(band, ())
                }
            )
        ]
        if not ((band_matches == signature).mean(axis=1) >= _SAME_DOCUMENTS).any():
            for band in bands:
                rows_by_band.setdefault(band, []).append(row)
            yield candidates["term"][row].as_py(), candidates["precision"][row].as_py()
