"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import rows
from tiffin.llm import queries
from tiffin.llm.pii import PII_TYPES, detect_pii, redact_pii, find_pii_spans

FRAGMENTS = [
    *"@.+- a1٣",
    "a.b",
    "1.2",
    ".0255",
    "256",
    "4111 1111",
    "11111111",
    "(555)",
    " one ",
]


def reference_literal_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        return (
            sum(
                int(c)
                for n, digit in enumerate(extract_digits(match)[::-1])
                for c in str(digit << n % 2)
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (m.start(), n, m.end())
        for n, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(PII_TYPES[kind], start, end) for start, kind, end in sorted(matches)]


def test_sample_reports_literal_pii_without_obfuscated_false_positives(
    spark, sample, sample_texts
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        spans = reference_literal_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = ([span[0] for span in spans].count(kind) for kind in PII_TYPES)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert rows(queries.pii_report(spark, sample)) == expected


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_literal_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == reference_literal_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example [dot] com"),
        ("email", "kim(at)example.com"),
        ("email", "kim dot lee at mail dot example dot org"),
        ("email", "kim AT example.com"),
        ("email", "kim.lee at example.com"),
        ("email", "kim arroba ejemplo punto es"),
        ("email", "ｋｉｍ＠ехаmрlе．com"),
        ("email", "ﬁ\u200bn@exam\u00adple.com"),
        ("email", "kim [at] " + "h1." * 300 + "com"),
        ("email", "kim." + "e" * 300 + " at example.com"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "192 punto 0 punto 2 punto 7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "four one one one " + "1111 " * 2 + "one-one-one-one"),
        ("card", "４１１１–１１１１–１１１１–１１１１"),
        ("phone", "plus one five five five zero one zero nine nine nine nine"),
        ("phone", "+49 drei null fünf fünf fünf null eins zwei drei"),
        ("phone", "+١ ٥٥٥\u00a0٠١٠ ٩٩٩٩"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    text = f"🙂 ﬃ\u200b seven point plan: {disguise}\u200b, thanks"
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_pii_spans(text)
    ]
    assert actual == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        *(
            "look at example.com",
            "meet at noon. Bring one or two",
            "the dot com years",
            "v1.2.3",
        ),
        *("index.html at example.com", "html5 at w3.org", "1 point 2 point 3 point 4"),
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "run",
    [
        "a",
        "7",
        "1 ",
        "a.",
        "a@",
        "+1",
        "x at ",
        "x dot ",
        "at dot ",
        "1 point ",
        "one ",
    ],
)
def test_detects_pii_after_long_repetitive_input(run):
    text = run * 100_000 + "; kim@example.com"
    assert find_pii_spans(text)[-1] == ("email", len(text) - 15, len(text), False)


def test_redaction_changes_only_pii(spark):
    texts = [
        "Mail kim [at] example [dot] com or 192.0.2.7@example.com, é",
        "+1 555 010 9999",
        "+1 555 010 9999",
    ]
    docs_df = create_documents_df(
        spark,
        [*zip([1, None, None], texts, strict=True), *enumerate(EDGE_CASE_TEXTS, 2)],
    )
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (None, "<PHONE>"),
        (None, "<PHONE>"),
        (1, "Mail <EMAIL> or <EMAIL>, é"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    assert rows(redacted_df, "doc_id", "text") == expected
    kinds = rows(detect_pii(docs_df).filter("doc_id < 3"), "doc_id", "spans.kind")
    assert kinds == [(1, ["email", "email", "ip"]), (2, [])]


def test_redacts_adjacent_numeric_identifiers(spark):
    docs_df = create_documents_df(
        spark, [(1, "+1 (555) 010-9999 4111111111111111 192.0.2.7 in 2024 12 times")]
    )
    assert rows(redact_pii(docs_df), "text") == [
        ("<PHONE> <CARD> <IP> in 2024 12 times",)
    ]


def test_empty_table(spark):
    assert rows(detect_pii(create_documents_df(spark, []))) == []
