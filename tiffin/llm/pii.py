"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text, and again after transducers have normalized it. Spans from the
second pass are mapped back through every rewrite, so redaction covers the entire obfuscated value and
leaves the surrounding text unchanged. Each row is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tiffin.llm.tasks import ship_package
from tiffin.llm.transducers import (
    DEFAULT_TRANSDUCERS,
    Edit,
    Rewrite,
    Transducer,
    adjoining_numbers,
)


class Span(NamedTuple):
    """A PII match with code point offsets, end exclusive. ``disguised`` is true if found only after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """A regex and a validator for its leftmost non-overlapping matches.

    A match rejected by ``accepts`` is dropped without retrying a shorter one.
    """

    pattern: regex.Pattern
    accepts: Callable[[str], bool] = bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# If a match fails at the start of a character run, it fails anywhere in it. The patterns skip the run to stay linear.
DETECTORS = {
    "email": Detector(
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ),
    "ip": Detector(regex.compile(r"[0-9]+(?:\.[0-9]+){0,3}"), _is_ip_address),
    "card": Detector(regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card_number),
    "phone": Detector(regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number),
}
PII_TYPES = tuple(DETECTORS)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def detect_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``spans`` from :func:`find_pii_spans` for each row. Null text has no spans."""
    return _map_text_column(
        docs.select("doc_id", "text"),
        "spans",
        lambda text: find_pii_spans(text or "", transducers),
        _SPANS_TYPE,
    )


def redact_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS
) -> DataFrame:
    """Replace PII in the ``text`` column with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``.

    Adjacent numbers that the detectors would otherwise miss are also split. Overlapping spans are merged
    into one placeholder with the first span's type. Null text stays null.
    """

    def redact_text(text: str | None) -> str | None:
        return (
            text
            and Rewrite(
                text,
                _build_redaction_edits(
                    find_pii_spans(text, [*transducers, adjoining_numbers])
                ),
            ).text
        )

    return _map_text_column(docs, "text", redact_text, pa.string())


def find_pii_spans(
    text: str, transducers: Sequence[Transducer] = DEFAULT_TRANSDUCERS
) -> list[Span]:
    """Return the PII spans found in the original or normalized text, sorted by start, kind and end."""
    raw_matches = set(_detect(text))
    normalized, rewrites = text, []
    for transducer in transducers:
        rewrites.append(Rewrite(normalized, transducer(normalized)))
        normalized = rewrites[-1].text
    normalized_matches = set(_detect(normalized)) if normalized != text else set()
    for rewrite in reversed(rewrites):
        normalized_matches = {
            (kind, *rewrite.source_span(start, end))
            for kind, start, end in normalized_matches
        }
    spans = (
        Span(*match, disguised=match not in raw_matches)
        for match in raw_matches | normalized_matches
    )
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _build_redaction_edits(spans: Iterable[Span]) -> list[Edit]:
    edits: list[Edit] = []
    for span in spans:
        if edits and span.start < edits[-1][1]:
            start, end, placeholder = edits.pop()
            edits.append((start, max(end, span.end), placeholder))
        else:
            edits.append((span.start, span.end, f"<{span.kind.upper()}>"))
    return edits


def _map_text_column(
    docs: DataFrame,
    output_col: str,
    func: Callable[[str | None], object],
    return_type: pa.DataType,
) -> DataFrame:
    """Apply ``func`` to the ``text`` column with an Arrow UDF and store the result in ``output_col``."""

    @F.arrow_udf(from_arrow_type(return_type))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    ship_package(docs.sparkSession)
    return docs.withColumn(output_col, scan_texts("text"))
