"""Normalise obfuscated identifiers while tracking each character's offset in the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise

# The start offset, end offset and replacement text of a span.
Edit = tuple[int, int, str]
# Produces ordered, non-overlapping edits for a text.
Transducer = Callable[[str], Iterable[Edit]]

# ASCII look-alikes that Unicode normalisation does not map to ASCII: Cyrillic, Greek, then punctuation.
HOMOGLYPH_MAP = {
    **dict(
        zip("аеіјкорсѕухАВЕІЈКМНОРСЅТУХ", "aeijkopcsyxABEIJKMHOPCSTYX", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("·。｡−", "...-", strict=True)),
}
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Words for "@" and "." in the same languages.
AT_NAMES = "at|ät|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"
# Common file extensions and top-level domains, used to distinguish "index.html" from a handle such as "kim.lee".
NAME_SUFFIXES = "com|css|csv|docx?|exe|gif|html?|jpe?g|js|json|md|net|org|pdf|php|png|py|txt|xlsx?|xml|zip"

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_INITIALS = "".join(sorted({name[0] for name in _DIGIT_BY_NAME}))
_DIGIT_NAME = re.compile(
    rf"\b(?=[{_DIGIT_INITIALS}])(?:{'|'.join(_DIGIT_BY_NAME)})\b", re.IGNORECASE
)
_PLUS = re.compile(r"\bplus ?\Z", re.IGNORECASE)
_NUMBER = re.compile(r"[0-9][0-9.]*")
_WHOLE_NUMBER = re.compile(r"[0-9]{14}|(?:[0-9]+\.){3}[0-9]")
_NOT_ASCII = re.compile(r"[^\x00-\x7f\xc0-\xff]")


def _bracketed_pattern(names: str) -> str:
    return rf" ?[\[({{<] ?(?:{names}) ?[\])}}>] ?"


_DOT = re.compile(
    rf"(?<=[a-z0-9])(?:{_bracketed_pattern(DOT_NAMES + '|[.]')}| (?:{DOT_NAMES}) )(?=[a-z0-9])",
    re.IGNORECASE,
)
_HOST = rf"(?:[a-z0-9-]++(?:\.|{_DOT.pattern}))+[a-z]{{2,}}\b"
_AT = re.compile(
    rf"(?<=[a-z0-9])(?:{_bracketed_pattern(AT_NAMES + '|@')}| @ | (?P<word>{AT_NAMES}) )(?=(?P<host>{_HOST}))",
    re.IGNORECASE,
)
_HANDLE = re.compile(rf"[a-z][._](?!(?:{NAME_SUFFIXES})\Z)[a-z0-9]++\Z", re.IGNORECASE)
_SPELLED_DOT_NUMBER = re.compile(
    r"(?<![0-9])[0-9]++(?: (?:punkt|point|punto) [0-9]++)++", re.IGNORECASE
)


class Rewrite:
    """An edited ``text`` with an offset mapping back to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        parts, cursor, shift = [], 0, 0
        self._starts, self._edits = [0], [(0, 0, 0)]
        for start, end, replacement in edits:
            parts += [source[cursor:start], replacement]
            self._starts.append(start + shift)
            self._edits.append((start, end, len(replacement)))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        self.text = "".join([*parts, source[cursor:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the edited text to the smallest source span that covers it."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit_idx = bisect_right(self._starts, position) - 1
        start, end, length = self._edits[edit_idx]
        offset_after_edit = position - self._starts[edit_idx] - length
        return (
            (start, end)
            if offset_after_edit < 0
            else (end + offset_after_edit, end + offset_after_edit + 1)
        )


def homoglyphs(text: str) -> Iterator[Edit]:
    """Convert look-alike letters, digits, dashes and spaces to ASCII, and drop invisible characters."""
    for match in _NOT_ASCII.finditer(text):
        if (normalized := _normalize_character(match[0])) != match[0]:
            yield *match.span(), normalized


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals and a leading "plus" to "+", removing separators between digits."""
    previous_end = 0
    for match in _DIGIT_NAME.finditer(text):
        digit = _DIGIT_BY_NAME.get(match[0].lower())
        start = match.start()
        if digit is None:
            continue
        if previous_end and text[previous_end:start] in (" ", "-"):
            start = previous_end
        elif plus := _PLUS.search(text, max(start - len("plus "), 0), start):
            start, digit = plus.start(), f"+{digit}"
        yield start, match.end(), digit
        previous_end = match.end()


def at_signs(text: str) -> Iterator[Edit]:
    """Replace "[at]" and its variants with "@" when followed by a hostname.

    The bare word also occurs in ordinary prose, as in "look at example.com". It is replaced only if it is
    uppercase and the host is not, it follows a two-part handle, or the host contains an obfuscated dot.
    """
    for match in _AT.finditer(text):
        word = match["word"]
        host = match["host"]
        start = match.start()
        if (
            not word
            or (word.isupper() and not host.isupper())
            or _DOT.search(host)
            or _HANDLE.search(text, text.rfind(" ", 0, start) + 1, start)
        ):
            yield start, match.end(), "@"


def dots(text: str) -> Iterator[Edit]:
    """Replace "[dot]", "[.]", " dot " and their variants with "." between letters or digits.

    Numbers joined by a bare "point", as in "1 point 2", are treated as prose unless one has at least three digits.
    """
    matches = list(_DOT.finditer(text))
    prose_numbers = (
        number
        for number in _SPELLED_DOT_NUMBER.finditer(text if matches else "")
        if not re.search("[0-9]{3}", number[0])
    )
    prose_positions = {
        position for number in prose_numbers for position in range(*number.span())
    }
    return (
        (*match.span(), ".")
        for match in matches
        if match.start() not in prose_positions
    )


def adjoining_numbers(text: str) -> Iterator[Edit]:
    """Replace a single space between two numbers with ";" if either is card-number length or has three dots."""
    for left, right in pairwise(_NUMBER.finditer(text)):
        if text[left.end() : right.start()] == " " and any(
            _WHOLE_NUMBER.match(number[0]) for number in (left, right)
        ):
            yield left.end(), right.start(), ";"


@cache
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalized = HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return {"Cf": "", "Pd": "-"}.get(
        category, normalized if normalized.isascii() else character
    )


DEFAULT_TRANSDUCERS: tuple[Transducer, ...] = (
    homoglyphs,
    spelled_digits,
    at_signs,
    dots,
)
