"""All addresses, numbers and keys in this file are synthetic test data."""

from base64 import urlsafe_b64encode
from hashlib import sha256
from itertools import product
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitloom.llm import queries
from hitloom.llm.pii import SpanModel, fit_span_model, redact_personal_data
from hitloom.llm.pii_candidates import BASE_KINDS, propose
from hitloom.llm.pii_examples import generate_labelled_examples
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    generate_words,
    read_table_rows,
)

PII_FRAGMENTS = [
    *"a_@.1 -(\né",
    "b.c",
    "256",
    "0.00",
    "+1",
    "4111111111111111",
    "5550100",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        create_docs_df(
            spark,
            make_edge_case_docs()
            + [(seed, " ".join(generate_words(seed, 40))) for seed in range(200)],
        )
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert sorted(span[:3] for span in propose(text) if span.base) == sorted(
        find_base_pii_spans(text)
    )


def test_prefilter_does_not_drop_candidates():
    at_variants = [" at ", " AT ", " @ ", "@", "[at]", " ( At ) ", "{at} ", " "]
    dot_variants = [
        ".",
        " dot ",
        " DOT ",
        "[dot]",
        " [dot] ",
        " ( Dot ) ",
        "{dot} ",
        ". ",
    ]
    parts = product(
        ["kim", "line 1\nkim.lee"],
        at_variants,
        ["example", "-", "x" * 63],
        dot_variants,
        ["com", "co.uk\nlast line"],
    )
    texts = list(map("".join, parts))
    with patch(
        "hitloom.llm.pii_candidates._triggered_lines", lambda text: [(0, len(text))]
    ):
        unfiltered = list(map(propose, texts))
    assert sum(propose(text) != spans for text, spans in zip(texts, unfiltered)) == 0


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a-", "a@", "+1", "+1(", "a:1"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert propose(unit * 100_000 + " x@example.com")[-1].kind == "email"


def test_personal_data_keeps_base_spans_and_adds_none_for_plain_prose(spark, data_dir):
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_base_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(kind == base_kind for kind, *_ in spans) for base_kind in BASE_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert any(map(str.isdigit, texts[row.doc_id])) or row.spans == ",".join(
            serialized_spans
        )


def test_redaction_depends_on_format_and_context(spark, model):
    hex_string = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "😀 mail kim@example.com from 10.0.0.1 now": "😀 mail <EMAIL> from <IP> now",
        "write kim.lee [at] example [dot] org today": "write <EMAIL> today",
        "we are on (415) 555-0134 all week": "we are on <PHONE> all week",
        "please call 4155550134 tonight": "please call <PHONE> tonight",
        "their SSN: 123-45-6789 was lost": "their SSN: <NATIONAL_ID> was lost",
        "pay DE89 3704 0044 0532 0130 00 by May": "pay <IBAN> by May",
        f'set token = "{hex_string}" first': 'set token = "<SECRET>" first',
        "x 4111111111111111@example.com y": "x <EMAIL> y",
    }
    non_pii_texts = [
        "your order 4155550134 has left",
        f"see commit {hex_string} for it",
        "on 2024-03-15 at 10:30:45 it cost 1234.56",
    ]
    redactions |= dict(zip(non_pii_texts, non_pii_texts))
    rows = (
        redact_personal_data(create_docs_df(spark, list(enumerate(redactions))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(redactions.values())
    assert rows[0].pii_spans == [("email", 7, 22, True, 1.0), ("ip", 28, 36, True, 1.0)]


@pytest.mark.parametrize("address", ["kim at example.com", "kim at example [dot] com"])
def test_redacts_obfuscated_email_without_other_triggers_on_line(spark, model, address):
    assert (
        redact_personal_data(create_docs_df(spark, [(1, f"mail {address} now")]), model)
        .first()
        .text
        == "mail <EMAIL> now"
    )


@pytest.mark.parametrize("length", [257, 342, 100_000])
def test_long_secret_is_fully_redacted(spark, model, length):
    # Synthetic token, not a real credential.
    token = urlsafe_b64encode(Random(length).randbytes(length)).decode()[:length]
    row = redact_personal_data(
        create_docs_df(spark, [(1, f'set token = "{token}" first')]), model
    ).first()
    assert [span[:4] for span in row.pii_spans] == [("secret", 13, 13 + length, False)]
    assert row.text == 'set token = "<SECRET>" first'


def test_precision_and_recall_on_unseen_examples(spark, model):
    texts, labels = zip(
        *generate_labelled_examples(
            [" ".join(generate_words(seed, 30)) for seed in range(500, 600)],
            1500,
            seed=7,
        )
    )
    rows = redact_personal_data(
        create_docs_df(spark, list(enumerate(texts))), model
    ).collect()
    true_spans = {
        (doc_id, *span) for doc_id, spans in enumerate(labels) for span in spans
    }
    detected_spans = {
        (row.doc_id, *span[:3]): span.base for row in rows for span in row.pii_spans
    }
    model_spans = {span for span, is_base in detected_spans.items() if not is_base}
    assert len(true_spans & detected_spans.keys()) >= 0.93 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.95 * len(model_spans)


def test_handles_edge_case_docs_and_empty_input(spark, model):
    redacted_df = redact_personal_data(
        create_docs_df(spark, make_edge_case_docs()), model
    ).select("doc_id", "text", "pii_spans", "_redacted")
    assert in_order(redacted_df.collect()) == in_order(
        (*doc, [], "extra") for doc in make_edge_case_docs()
    )
    empty_df = create_docs_df(spark, [])
    assert (
        redact_personal_data(empty_df, fit_span_model(empty_df, examples=200)).collect()
        == []
    )


def test_fit_rejects_examples_without_candidates():
    with pytest.raises(ValueError, match="too few"):
        SpanModel.fit([("no numbers here", set())])
