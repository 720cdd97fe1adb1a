"""PII detection for e-mail and IP addresses and card and phone numbers, including obfuscated ones.

The detectors first run on the raw text. A chain of rewrite rules then normalizes HTML and URL
escapes, homoglyphs, spaced-out characters, and digits, "at" and "dot" spelled out in English,
German, French or Spanish, with each rule recording the offsets of its edits. The detectors run
again on the normalized text, and their spans are mapped back to offsets in the source text.
"""

import html
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from tickshelf.llm.words import map_chunks

PII_TYPES = ("email", "ip", "card", "phone")

_Span = tuple[str, int, int, bool]
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

# Each pattern starts at a rare character and never restarts within a run, so matching is linear.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
_HOMOGLYPHS = dict(
    zip(
        "аеіјорсѕухԁһӏАВЕІЈКМНОРСЅТХ" "αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。",
        "aeijopcsyxdhlABEIJKMHOPCSTX" "aivopABEZHIKMNOPTYX" "------.",
        strict=True,
    )
)
# Letters used as look-alikes for digits within a number.
_LETTER_DIGITS = str.maketrans("OoIl", "0011")

# Words for the digits 0 to 9, by language.
_DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
}
_DIGITS = {"oh": "0"} | {
    word: str(digit)
    for words in _DIGIT_NAMES.values()
    for digit, word in enumerate(words)
}


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column of detected spans, sorted in ``PII_TYPES`` order and then by offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``disguised`` flag for obfuscated matches. Unobfuscated spans of each type are the leftmost
    non-overlapping matches. IP addresses need octets of at most 255, cards 16 to 19 digits that
    pass the Luhn check, and phone numbers a plus sign and 8 to 15 digits; invalid matches are
    dropped entirely. Obfuscated spans may overlap unobfuscated ones. Null or empty texts have no
    spans.

    Each row is scanned independently and in full without a shuffle, including duplicates and rows
    with a null id. An existing ``pii`` column is overwritten and other columns pass through. Empty
    input produces empty output.
    """

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans_batch(texts.fill_null("").to_pylist()), pa.list_(_SPAN_TYPE)
        )

    @arrow_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def scan(texts: pa.Array) -> pa.Array:
        return map_chunks(scan_chunk, texts)

    return docs.withColumn("pii", scan("text"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``<email>``. Overlapping spans share one tag."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = substring(text, acc.done + 1, span.start - acc.done)
        segment = when(
            span.start >= acc.done, format_string("%s<%s>", prefix, span.kind)
        )
        return struct(
            concat_ws("", acc.text, segment).alias("text"),
            greatest(acc.done, span.end).alias("done"),
        )

    sorted_spans = array_sort(spans, lambda left, right: left.start - right.start)
    return aggregate(
        sorted_spans,
        struct(lit("").alias("text"), lit(0).alias("done")),
        redact_span,
        lambda acc: concat(acc.text, substr(text, acc.done + 1)),
    )


@dataclass(frozen=True)
class _OffsetMap:
    """Offsets of length-changing edits in both the source and the rewritten text."""

    sources: list[tuple[int, int]]
    starts: list[int]
    ends: list[int]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in the rewritten text back to offsets in the source text."""
        if (edit := bisect_right(self.starts, start) - 1) >= 0:
            offset = start - self.ends[edit]
            start = (
                self.sources[edit][0] if offset < 0 else self.sources[edit][1] + offset
            )
        if (edit := bisect_left(self.starts, end) - 1) >= 0:
            end = self.sources[edit][1] + max(0, end - self.ends[edit])
        return start, end


@dataclass(frozen=True)
class _RewriteRule:
    """A regex substitution that tracks offset changes.

    Attributes:
        trigger: Simpler prefilter regex that matches every text the rule would change. Arrow
            evaluates it over a batch many times faster than Python evaluates the full pattern.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]
    trigger: str

    def triggered_by(self, texts: list[str]) -> list[int]:
        """Return the indices of the texts that match the prefilter."""
        mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self.trigger
        )
        return pc.indices_nonzero(mask).to_pylist()

    def apply(self, text: str) -> tuple[str, _OffsetMap]:
        """Return the rewritten text and an offset map back to the input."""
        alignment = _OffsetMap([], [], [])
        length_delta = 0

        def rewrite(match: re.Match) -> str:
            nonlocal length_delta
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                alignment.sources.append(match.span())
                alignment.starts.append(match.start() + length_delta)
                length_delta += len(replacement) - len(match[0])
                alignment.ends.append(match.end() + length_delta)
            return replacement

        return self.pattern.sub(rewrite, text), alignment


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _digit_words_to_digits(match: re.Match) -> str:
    return "".join(
        _DIGITS.get(word, word) for word in re.findall(r"\w+", match[0].lower())
    )


def _expand_repeated_digit(match: re.Match) -> str:
    return " ".join([match[2]] * (2 if match[1].lower() == "double" else 3))


def _letters_to_digits(match: re.Match) -> str:
    return (
        match[0].translate(_LETTER_DIGITS) if re.search("[0-9]", match[0]) else match[0]
    )


def _normalize_french_domain(match: re.Match) -> str:
    return "@" + ".".join(match[0].split()[1::2])


def _normalize_at_before_domain(match: re.Match) -> str:
    """Replace "at" with "@" if it is uppercase after lowercase, or follows a likely local part."""
    prefix = match.string[max(0, match.start() - 64) : match.start()]
    local_part = prefix[len(prefix.rstrip(_EMAIL_LOCAL_CHARS)) :]
    case_differs = match[0].isupper() and local_part.islower()
    return (
        "@"
        if case_differs or re.search(r"[A-Za-z]{2}(?:[._]\w|[0-9])", local_part)
        else match[0]
    )


def _make_rewrite_rule(
    pattern: str,
    replacement: str | Callable[[re.Match], str],
    *,
    trigger: str | None = None,
) -> _RewriteRule:
    return _RewriteRule(
        re.compile(pattern, re.ASCII | re.IGNORECASE),
        replacement if callable(replacement) else lambda _: replacement,
        f"(?i){trigger or pattern}",
    )


# Exclude accented Latin letters, which are common and need no normalization.
_UNUSUAL_CHARACTER = r"(?-i:[^\x00-\x7f\xc0-ɏ])"
_ENGLISH_DIGIT = rf"(?:{'|'.join(_DIGIT_NAMES['en'])})\b"
_ANY_DIGIT = rf"(?:{'|'.join(_DIGITS)})\b"
_LOOKALIKE_DIGITS = r"(?-i:[0-9OoIl]++)\b"
_DOT = r"(?: ?[\[({<] ?(?:dot|punkt|point|punto|\.) ?[\])}>] ?| (?:dot|punkt|punto) |_dot_)"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_PLAIN_DOMAIN = rf"(?:{_DOMAIN_LABEL}\.){{1,4}}[a-z]{{2,24}}\b(?![\w.%+-]{{0,64}}@)"

_CHARACTER_RULES = (
    _make_rewrite_rule(r"&#?[a-z0-9]{2,8};", lambda match: html.unescape(match[0])),
    _make_rewrite_rule("%(?:40|2b|2e)", lambda match: unquote(match[0])),
    _make_rewrite_rule(_UNUSUAL_CHARACTER, _normalize_character),
    _make_rewrite_rule(
        r" (?<=\b\w )[\w@.+-](?: [\w@.+-](?!\w)){4,}+",
        lambda match: match[0].replace(" ", ""),
        trigger=r"( [\w@.+-]){5}",
    ),
)
_NUMBER_RULES = (
    _make_rewrite_rule(
        rf"\b{_LOOKALIKE_DIGITS}(?:[.-]{_LOOKALIKE_DIGITS})*+",
        _letters_to_digits,
        trigger="[0-9][.-]?[oil]|[oil][.-]?[0-9]",
    ),
    _make_rewrite_rule(rf"\b(double|triple) ({_ANY_DIGIT})", _expand_repeated_digit),
    # "Un", "dos" and "oh" are common words, so require 3+ digit words with the same separator.
    _make_rewrite_rule(
        rf"\b{_ANY_DIGIT}(, | |-){_ANY_DIGIT}(?:\1{_ANY_DIGIT})++",
        _digit_words_to_digits,
        trigger=f"{_ANY_DIGIT}(,?[ -]{_ANY_DIGIT}){{2}}",
    ),
    _make_rewrite_rule(
        rf"\b{_ENGLISH_DIGIT}(?:[ -](?:{_ENGLISH_DIGIT}|[0-9]++\b))*+",
        _digit_words_to_digits,
        trigger=rf"\b{_ENGLISH_DIGIT}",
    ),
    _make_rewrite_rule(r"plus(?<![a-z]plus) ?(?=[0-9])", "+", trigger="plus ?[0-9]"),
)
_SYMBOL_RULES = (
    _make_rewrite_rule(
        r" ?[\[({<] ?(?:at|ät|arobase|arroba|@) ?[\])}>] ?|_at_| (?:@|arroba) ", "@"
    ),
    # A bare "point" is a common word, so rewrite it only after "arobase" (French for "@").
    _make_rewrite_rule(
        rf" arobase {_DOMAIN_LABEL}(?: point {_DOMAIN_LABEL})*+",
        _normalize_french_domain,
        trigger="arobase",
    ),
    # A bare "at" is a common word, so this rule requires an obfuscated domain after it.
    _make_rewrite_rule(
        rf" at (?=(?:{_DOMAIN_LABEL}\.){{0,4}}{_DOMAIN_LABEL}{_DOT}[a-z])",
        "@",
        trigger=_DOT,
    ),
    _make_rewrite_rule(
        f" at (?={_PLAIN_DOMAIN})",
        _normalize_at_before_domain,
        trigger=r" at [\w-]+\.[\w-]",
    ),
    _make_rewrite_rule(_DOT, "."),
)
_REWRITE_RULES = (*_CHARACTER_RULES, *_NUMBER_RULES, *_SYMBOL_RULES)


def _detect_spans_batch(texts: list[str]) -> list[list[_Span]]:
    normalized_texts = list(texts)
    alignments = [[] for _ in texts]
    for rule in _REWRITE_RULES:
        for index in rule.triggered_by(normalized_texts):
            normalized_texts[index], alignment = rule.apply(normalized_texts[index])
            alignments[index].append(alignment)
    return list(map(_detect_source_spans, texts, normalized_texts, alignments))


def _detect_source_spans(
    text: str, outcome: str, alignments: list[_OffsetMap]
) -> list[_Span]:
    plain_spans = set(_detect(text))
    all_spans = set(plain_spans)
    for kind, start, end in _detect(outcome) if outcome != text else ():
        for alignment in reversed(alignments):
            start, end = alignment.source_span(start, end)
        all_spans.add((kind, start, end))
    sorted_spans = sorted(
        all_spans, key=lambda span: (PII_TYPES.index(span[0]), *span[1:])
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    min_start = 0
    for match in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield "email", start, match.end()
        min_start = match.end() if start < match.start() else match.start()
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        digits = [int(character) for character in match[0] if character.isdigit()]
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
