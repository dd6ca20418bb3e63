"""Tokenize HTML into tags and text spans, each labelled with its page zone. Tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Token zones: inside the main container (CORE), outside a heuristically chosen container (NEAR), outside an
# explicitly marked article (BESIDE), or in boilerplate such as a menu or an advert (FURNITURE).
CORE = "core"
NEAR = "near"
BESIDE = "beside"
FURNITURE = "furniture"

# HTML tag names grouped by behaviour. Every non-inline tag is a text block boundary.
_INLINE_TAGS = frozenset(
    """a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i img input ins kbd label mark
    nobr object q rp rt ruby s samp select small span strike strong sub sup svg time tt u var video wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form menu nav object search select svg template video".split()
)
_BLOCK_KINDS = {
    "h1": "title",
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(["blockquote", "br", "p", "pre"], "paragraph"),
    **dict.fromkeys(["dd", "dl", "dt", "li", "ol", "ul"], "list"),
}
# Keywords in class names, ids and roles that commonly identify boilerplate, page headers and article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies dialog footer mainmenu mainnav menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar sidenav signup social sponsor sponsored
    submenu subnav subscribe topnav widget""".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

# Every alternative can also terminate at the end of the input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\b[^>]*+>?|\Z)
        |(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*+")
# Python rejects integer strings with thousands of digits. Eight digits are enough to exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]++|[A-Z]++")
# Match a single-digit suffix, as in "sidebar2". Names with more digits may be generated and contain "ad" by chance.
_LABEL_NUMBER_PATTERN = re.compile(r"(?<=[a-z])[0-9]\b")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|(?<!-)visibility\s*+:\s*+hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag or, if ``text`` is set, the text between two tags. A tag that is not ``inline`` ends a block."""

    zone: str
    kind: str
    text: str | None
    inline: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    kind: str = "other"
    is_marked: bool = False
    in_marked: bool = False
    is_header: bool = False
    is_furniture: bool = False
    has_title: bool = False
    words: int = 0


class Page:
    """A parsed HTML page. Comments, scripts, styles and similar content produce no tokens."""

    def __init__(self, markup: str) -> None:
        self._current = _Element("")
        self._open = Counter()
        self._elements = [self._current]
        self._pieces: list[tuple[_Element, str | None]] = []
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            if match["closes"]:
                self._close(match["name"].lower())
            elif match["name"]:
                self._begin(match["name"].lower(), match["attributes"])
        self._add_text(markup[position:])
        self._spread_furniture()
        self._article = self._marked_article()

    @property
    def marks_its_article(self) -> bool:
        return self._article is not None

    def tokens(self, use_semantic_markup: bool = True) -> list[Token]:
        """Return all tokens in document order. The core zone is the marked article, or else the densest container.

        The article's header is part of the core zone even when it is a sibling of that container.
        """
        article = self._article if use_semantic_markup else None
        core = article or self._densest()
        zones = {None: BESIDE if article else NEAR}
        for element in self._elements:
            is_core = element is core or (
                element.is_header
                and not element.in_marked
                and element.parent is core.parent
            )
            zones[element] = (
                FURNITURE
                if element.is_furniture
                else CORE if is_core else zones[element.parent]
            )
        return [
            Token(zones[element], element.kind, text, element.name in _INLINE_TAGS)
            for element, text in self._pieces
        ]

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(
                (
                    self._current,
                    html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text)),
                )
            )
            self._current.words += (
                0 if self._current.kind == "link" else len(raw_text.split())
            )

    def _begin(self, name: str, attributes: str) -> None:
        if self._open["p"] and name not in _INLINE_TAGS and name != "br":
            self._close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and name == self._current.name:
            self._close(name)
        parent = self._current
        labels = (
            _extract_labels(attributes)
            if attributes and name not in ("html", "body")
            else set()
        )
        inherits_kind = name in _INLINE_TAGS or parent.kind == "link"
        kind = (
            "link"
            if name == "a"
            else parent.kind if inherits_kind else _BLOCK_KINDS.get(name, "other")
        )
        element = _Element(
            name,
            parent,
            kind,
            name in ("article", "main") or "=main" in labels,
            has_title=name == "h1",
        )
        element.in_marked = element.is_marked or parent.in_marked
        element.is_header = name == "header" or not labels.isdisjoint(_HEADER_WORDS)
        element.is_furniture = (
            name in _BOILERPLATE_TAGS
            or "=furniture" in labels
            or (
                not labels.isdisjoint(_BOILERPLATE_WORDS)
                and not self._open["pre"]
                and not self._open["code"]
            )
            or (
                element.is_header
                and not element.in_marked
                and labels.isdisjoint(_ARTICLE_WORDS)
            )
        )
        self._elements.append(element)
        self._pieces.append((element, None))
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            self._current = element
            self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, along with its unclosed descendants."""
        target_open_count = self._open[name] - 1
        while 0 <= target_open_count < self._open[name]:
            self._pieces.append((self._current, None))
            self._open[self._current.name] -= 1
            self._current = self._current.parent

    def _spread_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting wrappers that hold the title and most words."""
        word_counts = self._words_within()
        for element in reversed(self._elements[1:]):
            element.parent.has_title |= element.has_title
        for element in self._unnamed_furniture(word_counts):
            element.is_furniture = True
        for element in self._elements[1:]:
            is_wrapper = element.has_title and element.name in (
                "article",
                "div",
                "form",
                "main",
                "section",
            )
            is_wrapper = (
                is_wrapper and 2 * word_counts[element] > word_counts[self._elements[0]]
            )
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not is_wrapper
            )
            element.words = 0 if element.is_furniture else element.words

    def _unnamed_furniture(self, word_counts: Counter) -> Iterator[_Element]:
        """Yield link-only lists in a main region, and replies (untitled articles nested in a longer article)."""
        articles, prose_counts = {None: None}, Counter()
        for element in self._elements:
            article = articles[element] = (
                element if element.name == "article" else articles[element.parent]
            )
            if article and element.kind not in ("title", "heading"):
                prose_counts[article] += element.words
            elif (
                element.name in ("ol", "ul")
                and element.in_marked
                and not word_counts[element]
            ):
                yield element
        yield from (
            inner
            for inner in prose_counts
            if not inner.has_title
            and prose_counts[inner] < prose_counts[articles[inner.parent]]
        )

    def _words_within(self) -> Counter:
        word_counts = Counter()
        for element in reversed(self._elements):
            word_counts[element] += element.words
            word_counts[element.parent] += word_counts[element]
        return word_counts

    def _marked_article(self) -> _Element | None:
        """Return the best marked element, skipping teasers (no title and under a quarter of the page's words)."""
        word_counts = self._words_within()
        marked = (
            element
            for element in self._elements
            if element.is_marked and not element.is_furniture
        )
        candidates = (
            element
            for element in marked
            if element.has_title
            or 4 * word_counts[element] >= word_counts[self._elements[0]]
        )
        return max(
            candidates,
            key=lambda e: (e.has_title, e.name == "article", word_counts[e]),
            default=None,
        )

    def _densest(self) -> _Element:
        """Return the container with the most words in its own paragraphs, counting child containers at half weight.

        In the title's container, a single-paragraph wrapper counts as a paragraph rather than a container.
        """
        containers = {}
        scores = Counter()
        wrappers = self._paragraph_wrappers()
        title_parents = {
            element.parent for element in self._elements if element.name == "h1"
        }
        for element in self._elements:
            is_paragraph = (
                element in wrappers and containers.get(element.parent) in title_parents
            )
            is_container = (
                element.name not in _INLINE_TAGS
                and element.name not in _BLOCK_KINDS
                and not is_paragraph
            )
            container = containers[element] = (
                element if is_container else containers[element.parent]
            )
            scores[container] += element.words
            scores[containers.get(container.parent)] += element.words / 2
        return max(self._elements, key=scores.__getitem__)

    def _paragraph_wrappers(self) -> set[_Element]:
        """Return the elements whose words all belong to a single paragraph."""
        word_counts = self._words_within()
        wrappers = set()
        for element in reversed(self._elements[1:]):
            if (element.name == "p" or element in wrappers) and word_counts[
                element
            ] == word_counts[element.parent]:
                wrappers.add(element.parent)
        return wrappers


def _extract_labels(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, plus ``=main`` or ``=furniture`` where applicable."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    label_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    labels = {
        word.lower()
        for word in _LABEL_WORD_PATTERN.findall(
            _LABEL_NUMBER_PATTERN.sub("", label_text)
        )
    }
    if values.get("role") == "main" or values.get("itemprop") == "articleBody":
        labels.add("=main")
    if (
        "hidden" in values
        or values.get("role") == "search"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        labels.add("=furniture")
    return labels
