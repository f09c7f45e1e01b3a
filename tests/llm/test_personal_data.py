"""Test PII detection: base spans against Python regexes, additional spans against explicit cases.

All names, numbers, addresses and credentials are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from indexwarden.llm import queries
from indexwarden.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_rows,
)


def is_valid_card_number(digits: str) -> bool:
    products = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in products) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}

MASKING_CASES = {
    "😀 To jo.doe@example.com or call +1 (202) 555-0143.": "😀 To [EMAIL] or call [PHONE].",
    "Dear Zorbo Quillan, card 4111 1111 1111 1111 ran out": "Dear [NAME], card [CARD] ran out",
    "as Maria Schmidt said, from 192.0.2.1": "as [NAME] said, from [IP]",
    "born on 1980-02-29, lives at 12 Elm Tree Road": "born on [BIRTH_DATE], lives at [ADDRESS]",
    "ssn 123-45-6789, phone: 555-0100": "ssn [NATIONAL_ID], phone: [LOCAL_PHONE]",
    "pay DE89 3704 0044 0532 0130 00 today": "pay [IBAN] today",
    "password=made0up1for2tests and on": "password=[SECRET] and on",
    "+4 111 111 111 1114": "[PHONE]",
}

NON_PII_TEXTS = [
    "The General Public License was adopted in New York on 2007-06-29.",
    "see order 555-0100, version 300.1.2.3 and commit 0123456789abcdef0123",
    "neither 4111 1111 1111 1112 nor 000-12-3456 nor Thtion Anre nor The The",
]


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        create_documents_df(
            spark, list(enumerate([*MASKING_CASES, *NON_PII_TEXTS] * 5))
        )
    )


def test_base_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(1)
    fragments = [*"01259.. -@+()a_é😀\n", "a@b.c", "1.2.", "255", "0256"]
    fragments += ["4111111111111111", "+1 202 555"]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(1_500)
    ] + EDGE_CASE_ROWS
    results = find_personal_data(create_documents_df(spark, rows), classifier).collect()
    assert to_multiset(
        (row.doc_id, *((s.kind, s.start, s.end) for s in row.spans if s.is_base))
        for row in results
    ) == to_multiset((doc_id, *find_reference_spans(text)) for doc_id, text in rows)


def test_masking_changes_only_personal_data(spark, classifier):
    rows = [*enumerate([*MASKING_CASES, *NON_PII_TEXTS]), *EDGE_CASE_ROWS]
    masked_df = mask_personal_data(create_documents_df(spark, rows), classifier)
    assert to_multiset(masked_df) == to_multiset(
        create_documents_df(spark, [(n, MASKING_CASES.get(t, t)) for n, t in rows])
    )
    assert not re.search(
        "Python|Arrow", masked_df._jdf.queryExecution().executedPlan().toString()
    )


def test_masking_handles_long_texts_and_repeated_characters(spark, classifier):
    filler = f" {generate_text(1, 5)} 😀 "
    repetitive_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @ +1" + "(" * 9_000,
    ]
    cases = {
        f"a@example.com{filler}" * 30_000: f"[EMAIL]{filler}" * 30_000,
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
        **{text: text for text in repetitive_texts},
    }
    masked_df = mask_personal_data(
        create_documents_df(spark, list(enumerate(cases))), classifier
    )
    assert to_multiset(masked_df.select("doc_id", "text")) == to_multiset(
        enumerate(cases.values())
    )


def test_empty_training_corpus_falls_back_to_unweighted_vote(spark):
    untrained_classifier = fit_span_classifier(create_documents_df(spark, []))
    assert (
        find_personal_data(
            create_documents_df(spark, []), untrained_classifier
        ).collect()
        == []
    )
    masked_df = mask_personal_data(
        create_documents_df(spark, list(enumerate(MASKING_CASES))), untrained_classifier
    )
    assert to_multiset(masked_df.select("doc_id", "text")) == to_multiset(
        enumerate(MASKING_CASES.values())
    )


def test_personal_data_query_matches_reference_on_sample_data(spark, sample_dir):
    text_by_id = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    results = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(text_by_id)
    for row in results:
        spans = find_reference_spans(text_by_id[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", text_by_id[row.doc_id])
        assert "secret" in row.spans or "password=" not in text_by_id[row.doc_id]
