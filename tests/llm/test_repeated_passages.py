"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from indexwarden.llm import queries
from indexwarden.llm.repeated_passages import remove_duplicate_substrings
from indexwarden.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
    sample_rows,
)


def brute_force_deduplicate(
    rows: list[tuple], length: int, keep_first: bool
) -> list[tuple]:
    """Return (doc_id, size, removed spans, kept bytes) per row. Rows must be in corpus order."""
    texts = [(text or "").encode() for _, text in rows]
    removal_masks = [bytearray(len(text)) for text in texts]
    first_seen = {}
    for row_idx, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            first = first_seen.setdefault(
                text[start : start + length], (row_idx, start)
            )
            if first != (row_idx, start):
                for mask_idx, offset in (
                    [(row_idx, start)] if keep_first else [(row_idx, start), first]
                ):
                    removal_masks[mask_idx][offset : offset + length] = b"\1" * length
    return [
        (
            doc_id,
            len(text),
            tuple(run.span() for run in re.finditer(b"\1+", mask)),
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
        )
        for (doc_id, _), text, mask in zip(rows, texts, removal_masks)
    ]


def found(result_df) -> list[tuple]:
    rows = result_df.collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in rows)
    return [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    passage = generate_text(1, 90)
    boundary_text = "".join(chr(0x41 + n * n % 53) + str(n) for n in range(99))
    texts = [
        f"{generate_text(n, n)} {passage[n % 7 :]} {generate_text(n + 50, 40 - n)}"
        for n in range(2, 40)
    ]
    texts += [replace_random_words(generate_text(99, 600), n, n) for n in range(6)] + [
        generate_text(99, 600)
    ]
    texts += [
        f"<{boundary_text[:200]}>",
        f"({boundary_text[:200]})",
        f"[{boundary_text[60:259]}]",
        f"!{boundary_text[60:259]}?",
    ]
    texts += [
        "a" * 201,
        "b" * 200,
        "c" * 5000,
        "xyz" * 900,
        f"{generate_text(77, 70)}|{generate_text(77, 70)}",
    ]
    texts += [
        generate_text(88, 90)[:150],
        generate_text(88, 90)[150:300],
        generate_text(88, 90)[:300],
        generate_text(66, 250_000),
    ]
    return list(enumerate(texts))


@given(st.text("ab", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    assert [text[n : n + depth] for n in suffix_array] == sorted(
        text[n : n + depth] for n in starts
    )
    for start, (length, source) in enumerate(
        zip(*longest_previous_factors(suffix_array, lcp))
    ):
        match_lengths = [
            n for n in range(1, depth + 1) if text.find(text[start : start + n]) < start
        ]
        assert length == max(match_lengths, default=0)
        assert (
            source < start
            and text[source : source + length] == text[start : start + length]
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("max_sort_bytes", [100_000_000, 40_000])
def test_deduplication_matches_brute_force_regardless_of_sort_limit(
    spark, rows, keep_first, max_sort_bytes
):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), 200, keep_first, max_sort_bytes
    )
    assert to_multiset(found(result_df)) == to_multiset(
        brute_force_deduplicate(rows, 200, keep_first)
    )


@pytest.mark.parametrize("length", [1, 7])
def test_deduplicates_edge_case_rows_with_short_windows(spark, length):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, EDGE_CASE_ROWS), length, keep_first=False
    )
    assert to_multiset(found(result_df)) == to_multiset(
        brute_force_deduplicate(EDGE_CASE_ROWS, length, keep_first=False)
    )


def test_null_ids_sort_last_and_identical_rows_tie_for_first_occurrence(spark):
    rows = [
        (None, "0123456789"),
        (7, "0123456789"),
        (7, "0123456789"),
        (8, "0123456789"),
    ]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), 10
    ).select("doc_id", "n_in_later_copies")
    assert to_multiset(result_df) == to_multiset([(None, 10), (7, 0), (7, 0), (8, 10)])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_on_sample_data(spark, sample_dir):
    expected = brute_force_deduplicate(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 200, False
    )
    assert to_multiset(
        queries.repeated_passages(spark, sample_dir).drop("n_in_later_copies")
    ) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected
    )
