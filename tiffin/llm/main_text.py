"""Extract the article from web pages as the maximum-scoring subsequence of their tokens.

Words score above zero and tags below. Scores are learned from labelled pages, based on how often tokens with the
same features belong to the article. A single linear scan then finds the contiguous region with the highest sum.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.html_tokens import BESIDE, CORE, FURNITURE, NEAR, Page, Token
from tiffin.llm.tasks import Batches, map_batches, rebatch_by_bytes

# A token's features: whether it is a tag, its zone, and its block kind.
Feature = tuple[bool, str, str]

# Prior probability that a token in each zone belongs to the article.
_ZONE_PRIORS = {CORE: 0.99, NEAR: 0.4, BESIDE: 0.01, FURNITURE: 0.01}
# The prior's pseudo-count, and the minimum weight it keeps at any sample size, since unseen sites may differ.
_PRIOR_TOKENS, _PRIOR_SAY = 10, 0.25
_BLOCK_BYTES = 4 << 20
_COUNTS_SCHEMA = (
    "is_tag boolean, zone string, kind string, in_article boolean, tokens bigint"
)


@dataclass(frozen=True)
class Weights:
    """In-article and total counts of labelled tokens for each feature."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def score(self, is_tag: bool, zone: str, kind: str) -> float:
        """Return the probability of belonging to the article for a word, or the log probability for a tag."""
        prior, (article_count, total_count) = _ZONE_PRIORS[zone], self.counts.get(
            (is_tag, zone, kind), (0, 0)
        )
        probability = _PRIOR_SAY * prior + (1 - _PRIOR_SAY) * (
            article_count + _PRIOR_TOKENS * prior
        ) / (total_count + _PRIOR_TOKENS)
        return math.log(probability) if is_tag else probability


def label_by_markup(pages: DataFrame, sample_size: int = 5000) -> DataFrame:
    """Sample about ``sample_size`` pages by id and return ``html`` and ``text`` for those with a marked article.

    This is a substitute for manual labels. Articles are marked by ``<article>``, ``<main>`` or equivalent roles.
    """
    sampled_pages = pages.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < sample_size
    )
    return map_batches(
        sampled_pages.select(_html_or_empty()),
        _label_batches,
        "html string, text string",
    )


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit weights on pages whose ``text`` holds the article blocks of their ``html``, one per line.

    Rows with a null text are ignored, and duplicate rows count each time. With no labels, only the priors apply.
    """
    counts = map_batches(
        labelled_df.filter("text IS NOT NULL").select(_html_or_empty(), "text"),
        _count_features,
        _COUNTS_SCHEMA,
    )
    totals = counts.groupBy("is_tag", "zone", "kind").agg(
        F.expr("sum(IF(in_article, tokens, 0))"), F.sum("tokens")
    )
    return Weights(
        {
            (is_tag, zone, kind): (in_article, total)
            for is_tag, zone, kind, in_article, total in totals.collect()
        }
    )


def extract_main_text(
    pages: DataFrame,
    weights: Weights,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols`` and the article ``text`` extracted from ``html`` for every row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Boilerplate inside the best region, such as an advert between paragraphs, is dropped. A page that
    is null, empty or all boilerplate yields an empty string. Ties go to the first region. Pages are never
    truncated, and time and memory are linear in page length.
    """
    schema = pages.select(*passthrough_cols, F.lit("").alias("text")).schema.toDDL()
    return map_batches(
        pages.select(*passthrough_cols, _html_or_empty()),
        partial(_extract_batches, weights),
        schema,
    )


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray as a slice (Kadane's algorithm), empty if no sum is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum < 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, position + 1)
    return region


def _html_or_empty() -> Column:
    return F.coalesce("html", F.lit("")).alias("html")


def _token_size(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _drop_nested_boilerplate(tokens: Sequence[Token]) -> list[Token]:
    """Collapse each boilerplate run in the core zone to one tag, so a long menu or form cannot split the article."""
    core_positions = [
        position for position, token in enumerate(tokens) if token.zone == CORE
    ] or [0]
    retained = list(tokens[: core_positions[0]])
    for is_boilerplate, run in itertools.groupby(
        tokens[core_positions[0] : core_positions[-1]],
        lambda token: token.zone == FURNITURE,
    ):
        retained += (
            [Token(CORE, "inset", None, next(run).inline)] if is_boilerplate else run
        )
    return [*retained, *tokens[core_positions[-1] :]]


def _iter_blocks(tokens: Sequence[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token positions and whitespace-normalized text of each block with non-boilerplate words."""
    boundaries = [
        position
        for position, token in enumerate(tokens)
        if token.text is None and not token.inline
    ]
    for prev_end, end in itertools.pairwise([-1, *boundaries, len(tokens)]):
        fragments = [
            token.text
            for token in tokens[prev_end + 1 : end]
            if token.text and token.zone != FURNITURE
        ]
        if words := "".join(fragments).split():
            yield range(prev_end + 1, end), " ".join(words)


def _tokens_to_text(tokens: Sequence[Token]) -> str:
    return "\n".join(text for _, text in _iter_blocks(tokens))


def _extract_batches(weights: Weights, batches: Batches) -> Iterator[pa.RecordBatch]:
    score = cache(weights.score)

    def extract_text(markup: str) -> str:
        tokens = _drop_nested_boilerplate(Page(markup).tokens())
        scores = (
            score(token.text is None, token.zone, token.kind) * _token_size(token)
            for token in tokens
        )
        return _tokens_to_text(tokens[find_max_sum_region(scores)])

    for pages in rebatch_by_bytes(batches, _BLOCK_BYTES, "html"):
        texts = pa.array(map(extract_text, pages["html"].to_pylist()), pa.string())
        yield pages.drop_columns("html").append_column("text", texts)


def _label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    def extract_marked_text(page: Page) -> str | None:
        article_tokens = [
            token
            for token in _drop_nested_boilerplate(page.tokens())
            if token.zone == CORE
        ]
        return _tokens_to_text(article_tokens) if page.marks_its_article else None

    for pages in rebatch_by_bytes(batches, _BLOCK_BYTES, "html"):
        texts = pa.array(
            (extract_marked_text(Page(markup)) for markup in pages["html"].to_pylist()),
            pa.string(),
        )
        yield pages.append_column("text", texts).drop_null()


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count tokens by feature and label. Marked pages are also counted as unmarked, to generalize to unmarked pages."""
    counts = Counter()
    for pages in rebatch_by_bytes(batches, _BLOCK_BYTES, "html"):
        for markup, text in zip(*pages.to_pydict().values(), strict=True):
            page = Page(markup)
            labelled_lines = {" ".join(line.split()) for line in text.split("\n")}
            for use_semantic_markup in {False, page.marks_its_article}:
                tokens = _drop_nested_boilerplate(page.tokens(use_semantic_markup))
                article_positions = range(len(tokens))[
                    _find_labelled_region(tokens, labelled_lines)
                ]
                for position, token in enumerate(tokens):
                    counts[
                        token.text is None,
                        token.zone,
                        token.kind,
                        position in article_positions,
                    ] += _token_size(token)
    if counts:
        column_names = [column.split()[0] for column in _COUNTS_SCHEMA.split(",")]
        yield pa.record_batch(
            [*map(list, zip(*counts, strict=True)), list(counts.values())], column_names
        )


def _find_labelled_region(tokens: Sequence[Token], labelled_lines: set[str]) -> slice:
    """Return the region that best matches the labelled lines, including the core zone's tags at both ends."""
    match_scores = [0.001 if token.zone == CORE else -0.001 for token in tokens]
    for positions, text in _iter_blocks(tokens):
        for position in positions:
            match_scores[position] = _token_size(tokens[position]) * (
                1 if text in labelled_lines else -1
            )
    return find_max_sum_region(match_scores)
