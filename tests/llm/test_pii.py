"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents
from tickshelf.llm.pii import (
    _REWRITE_RULES,
    _detect_spans_batch,
    detect_pii,
    redact_spans,
)


def detect_spans(text):
    return _detect_spans_batch(["other [dot] text", text])[1]


def reference_plain_spans(text):
    """Find unobfuscated PII spans using simple reference regexes."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(x - 9 * (x > 9) for x in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.-+ (1é😀７\u200b",
    "b.c",
    "1.2",
    "256",
    "007",
    "4111 1111",
    "11111111",
]
TEXT_FRAGMENTS += [
    "[at]",
    " at ",
    " dot ",
    "one",
    "plus",
    "&#64;",
    "%40",
    "O",
    " a b",
    " un",
    "double ",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_plain_spans_match_reference_implementation(text):
    spans = detect_spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_plain_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_rewrite_rule_triggers_have_no_false_negatives(text):
    for rule in _REWRITE_RULES:
        assert rule.apply(text)[0] == text or rule.triggered_by([text]) == [0]


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example(.)co(dot)uk"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jо＠ехаmple．cоm"),
        ("email", "ﬁ\u200bona@exam\u00adple.oﬀ"),
        ("email", "jo.doe at mail.example.com"),
        ("email", "jo AT example.com"),
        ("email", "jo77 at example.com"),
        ("email", "&#106;o&#x40;example&period;com"),
        ("email", "jo%40example%2Ecom"),
        ("email", "j o @ e x a m p l e . c o m"),
        ("email", "jo (ät) example punkt de"),
        ("email", "jo arobase mail point example point fr"),
        ("email", "jo arroba example punto es"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "l92.O.2.I7"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111-1111 one one one one"),
        ("card", "４１１１\xa0１１１１–١١١١ 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one five five five zero one zero zero one two three"),
        ("card", "4lll 1111 11I1 111l"),
        ("phone", "+1 (555) zero one zero-0123"),
        ("phone", "plus one triple five oh one double oh one two three"),
        ("phone", "+1 555 null eins null null eins zwei fünf"),
        ("phone", "+1 555 zéro-un-zéro 0123"),
        ("phone", "+1 cinco, cinco, cinco 010 0123"),
    ],
)
def test_obfuscated_span_offsets_map_to_original_text(kind, disguise):
    prefix = "😀 ﬁve\u200b two [dot], "
    spans = detect_spans(f"{prefix}{disguise}\u200b, nine…")
    assert spans == [(kind, len(prefix), len(prefix + disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or meet at one of the two dot matrix printers.",
        "SEE US AT EXAMPLE.COM in 2023 at example.com, e.g. at 10.30 or in v2 at 3.50",
        "Version 1.2.3 costs 1,250.00 plus 20 percent; someone atoned.",
        "We met at some point in the hall, oh, at the point of sale &amp; left with 40%.",
        "Parts I.I.I.I and l.o.l.o; un 4111 1111 1111 1112 dos; +1 555 010 un deux",
        "999.1.1.1 and 4111 1111 1111 1112 and +1 555",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert detect_spans(text) == []


def test_detection_and_redaction_handle_edge_cases(spark):
    fragments = (
        "a",
        "1",
        "a@",
        "1.",
        "+1",
        " at a",
        "one ",
        "b ",
        "O-",
        "&",
        "un, ",
        "double ",
    )
    long_text = " ".join(fragment * 100_000 for fragment in fragments)
    expected = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "😀 jo[dot]doe@example.com, 192.0.2.1!": "😀 <email>, <ip>!",
        "call +1 555 010 0123": "call <phone>",
    }
    rows = [(None, text) for text in expected] * 2
    result = detect_pii(documents(spark, rows))
    result = result.withColumn("safe", redact_spans(col("text"), col("pii"))).collect()
    assert_extra_columns_preserved(result)
    assert [row.safe for row in result] == [*expected.values()] * 2

    trailing_span = (
        detect_pii(documents(spark, {1: f"{long_text}, jo@example.com"})).first().pii[0]
    )
    assert tuple(trailing_span) == (
        "email",
        len(long_text) + 2,
        len(long_text) + 16,
        False,
    )
