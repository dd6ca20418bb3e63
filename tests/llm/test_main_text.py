"""Tests for main text extraction on synthetic HTML pages with known article text."""

import html
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import create_df, normalize_rows, rows
from tiffin.llm.html_tokens import NEAR, Page
from tiffin.llm.main_text import (
    Weights,
    find_max_sum_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from tiffin.llm.queries import page_texts, read_table

MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><div class="cookie-notice"><p>{0}</p></div><main><article>
        <header><h1>{title}</h1></header>{first}<div class="ad-slot">{1}</div><form>{menu}</form>{rest}</article>
        <section id="comments"><article><p>{2} {2} {2} {2}</p></article></section></main><aside><p>{3}</aside>""",
    "named": """<body class="has-sidebar"><div id="topMenu">{menu}</div><div class="page with-sidebar"><div>
        <h1>{title}</h1>{first}<div class="advert"><p>{0}</p></div>{rest}</div><div class="sidebar"><p>{1}</p></div>
        <div class="comment-list"><p>{2} {2} {2}</p></div></div><div class="site_footer">{3}</div>""",
    "bare": """<div class="x1"><div>{0}</div></div><div class="x2">{menu}</div><div class="x3"><h1>{title}</h1>
        <div class="x4">{first}{rest}</div></div><div class="x5"><div><a href="/u">Reader</a><p>{1}</p></div>
        <div><a href="/v">Reader</a><p>{2}</p></div></div><div class="x6">{menu}{3}</div>""",
}


def generate_page(layout, seed):
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)
    title, *blocks = (
        generate_text((seed, n), rng.randint(20, 60) if n else 7)
        for n in range(rng.randint(3, 8))
    )
    first, *rest = (f"<p>{block}</p>" for block in [*blocks, "End."])
    boilerplate = (
        generate_text((seed, "other", n), rng.randint(5, 25)) for n in range(4)
    )
    markup = LAYOUTS[layout].format(
        *boilerplate, menu=MENU_HTML, title=title, first=first, rest="".join(rest)
    )
    return markup, "\n".join([title, *blocks, "End."])


def create_pages_df(spark, html_pages):
    pages_df = create_df(
        spark,
        "page_id bigint, url string, html string",
        [(n, None, markup) for n, markup in enumerate(html_pages)],
    )
    return pages_df.withColumns(
        {name: F.lit("clash") for name in ("text", "zone", "kind", "tokens")}
    )


def extract_texts(spark, html_pages, weights):
    return [
        text
        for _, _, text in rows(
            extract_main_text(create_pages_df(spark, html_pages), weights)
        )
    ]


@pytest.fixture(scope="module")
def weights(spark):
    labelled_pages = [
        generate_page(layout, seed) for layout in LAYOUTS for seed in range(30)
    ]
    return fit_weights(
        create_df(
            spark,
            "html string, text string",
            [*labelled_pages, (None, ""), ("<p>a", None)],
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    sums = {
        (start, end): sum(scores[start:end])
        for start, end in itertools.combinations(range(len(scores) + 1), 2)
    }
    max_sum = max([0, *sums.values()])
    region = find_max_sum_region(scores)
    assert (region.start, region.stop) == (
        min(bounds for bounds in sums if sums[bounds] == max_sum) if max_sum else (0, 0)
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<p",
                "<a ",
                "<!--",
                "<article>",
                "</p>",
                "<nav>",
                "='",
                "&",
                "x ",
            ]
        )
    )
)
def test_tokenizer_accepts_malformed_html(fragments):
    Page("".join(fragments)).tokens()


def test_learned_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weights.score(*feature) < 0) == feature[0] and weights.score(*feature)
        for feature in weights.counts
    )
    assert weights.score(False, NEAR, "title") > 5 * weights.score(False, NEAR, "link")


def test_learned_weights_outperform_priors_on_held_out_pages(spark, weights):
    html_pages, expected = zip(
        *(generate_page(layout, seed) for layout in LAYOUTS for seed in range(100, 140))
    )
    assert extract_texts(spark, html_pages, weights) == list(expected)
    assert extract_texts(spark, html_pages, Weights()) != list(expected)


def test_derives_training_labels_from_semantic_markup(spark):
    semantic_pages, non_semantic_pages = (
        [generate_page(layout, seed) for seed in range(20)]
        for layout in ("semantic", "named")
    )
    labelled_df = label_by_markup(
        create_pages_df(
            spark, [markup for markup, _ in semantic_pages + non_semantic_pages]
        )
    )
    assert rows(labelled_df) == sorted(semantic_pages)
    assert extract_texts(
        spark, [markup for markup, _ in non_semantic_pages], fit_weights(labelled_df)
    ) == [text for _, text in non_semantic_pages]


def test_handles_tags_html_entities_and_whitespace(spark, weights):
    expected = {
        "<article><p> a\t\n b&nbsp;c </p><p> </p><P>d<BR>e": "a b c\nd\ne",
        "<article><p>un<b>bro</b>ken, <a href='/?a>b'>linked</a> <i>text</i>.": "unbroken, linked text.",
        "<article><p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy 1 < 2 &nosuch;": "<p> &amp; é🙂 © 1 < 2 &nosuch;",
        "<title>T</title><p>one<script>'</p><p>no'</script> two<!-- <p>no --><style>p{}</style>": "one two",
        "<article><h2>A</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article><p>no": "A\nb\nc\nd\ne",
        "<article>one<div hidden>no</div>two <span class=ad>no</span>three<button>no</button>": "one\ntwo three",
        "<form><nav>no</nav><div><h1>Wrapped</h1><p>in a form</div></form>": "Wrapped\nin a form",
        "<article><pre><span class=comment># kept</span></pre><p>cut off <a href='": "# kept\ncut off",
        "no markup at all": "no markup at all",
        f"<nav>{MENU_HTML}</nav><article></article><footer>only furniture</footer>": "",
        "": "",
        None: "",
    }
    assert (
        dict(zip(expected, extract_texts(spark, expected, weights), strict=True))
        == expected
    )


def test_parses_long_deeply_nested_and_adversarial_pages_without_truncation(
    spark, weights
):
    blocks = [generate_text(n, 10) for n in range(20_000)]
    long_page = "<article>" + "".join(f"<p><b>{block}" for block in blocks)
    adversarial_pages = [
        "<div>" * 50_000 + "deep" + "</span>" * 50_000,
        "kept" + "<a b='" * 50_001,
        "kept" + "<!--" * 50_000,
    ]
    adversarial_pages.append("&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";")
    assert extract_texts(spark, [long_page, *adversarial_pages], weights) == [
        "\n".join(blocks),
        "deep",
        "kept",
        "kept",
        "A �",
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    pages_df = create_pages_df(spark, ["<p>twice"]).withColumn(
        "page_id", F.lit(None).cast("bigint")
    )
    assert (
        rows(extract_main_text(pages_df.union(pages_df), Weights()))
        == [(None, None, "twice")] * 2
    )
    empty_df = create_pages_df(spark, [])
    assert (
        rows(extract_main_text(empty_df, fit_weights(label_by_markup(empty_df)))) == []
    )


def test_extracts_full_articles_from_sample_pages(spark, sample):
    def extract_expected_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = (
        (
            page["page_id"],
            page["url"],
            text := extract_expected_text(page["html"]),
            len(text),
        )
        for page in pages
    )
    assert rows(page_texts(spark, sample)) == normalize_rows(expected)


# Synthetic pages with layouts not seen in the training data. All contain the same article.
ARTICLE_BLOCKS = [
    "Tides of the bay",
    *(
        f"Part {n} tells how the water rises and falls again. " * 4 + "End."
        for n in range(4)
    ),
]
TITLE = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
PARTS = [f"<p>{part}</p>" for part in ARTICLE_BLOCKS[1:]]
OPENING = "".join(PARTS[:2])
CLOSING = "".join(PARTS[2:])
COMMENT_HTML = "<p>I sailed there last summer and saw nothing of the kind at all.</p>"
RELATED_LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Another story about the sea</a></li>" for n in range(4)
)
UNSEEN_LAYOUTS = {
    "replies as inner articles": f"<article>{TITLE}{OPENING}{CLOSING}<article>{COMMENT_HTML}</article></article>",
    "names run together": f"<main>{TITLE}{OPENING}<div id=ad2>Buy</div>{CLOSING}<ol class=commentlist>{COMMENT_HTML}</ol>",
    "fallbacks": f"<article>{TITLE}{OPENING}<video>No player found</video><object>No plugin</object>{CLOSING}</article>",
    "invisible": f"<article>{TITLE}{OPENING}<p style='VISIBILITY: hidden'>Unseen</p>{CLOSING}</article>",
    "search box": f"<main><div role=search><label>Find a story</label><input></div>{TITLE}{OPENING}{CLOSING}</main>",
    "own header": f"<div><div class=post-header>{TITLE}</div><div class=post-body>{OPENING}{CLOSING}</div></div>",
    "links in main": f"<main><ul>{RELATED_LINKS_HTML}</ul><div>{TITLE}{OPENING}{CLOSING}</div><ul>{RELATED_LINKS_HTML}</ul></main>",
    "wrapped parts": f"<ul>{RELATED_LINKS_HTML}</ul><div>{TITLE}{''.join(f'<div><div>{part}</div></div>' for part in PARTS)}</div>",
}


def test_generalizes_to_unseen_layouts(spark, sample):
    weights = fit_weights(label_by_markup(read_table(spark, sample, "pages")))
    pages_df = create_df(spark, "layout string, html string", UNSEEN_LAYOUTS.items())
    assert dict(
        rows(extract_main_text(pages_df, weights, ["layout"]))
    ) == dict.fromkeys(UNSEEN_LAYOUTS, "\n".join(ARTICLE_BLOCKS))


def test_preserves_article_content_resembling_boilerplate(spark, weights):
    expected = {
        f"<article>{TITLE}<article>{OPENING}{CLOSING}</article></article>": ARTICLE_BLOCKS,
        f"<main><article>{TITLE}{OPENING}{CLOSING}<ul>{RELATED_LINKS_HTML}</ul>": [
            *ARTICLE_BLOCKS,
            *["Another story about the sea"] * 4,
        ],
        "<article><p id=ad42>one<p style='backface-visibility: hidden'>two <video>no</video> 3": [
            "one",
            "two 3",
        ],
    }
    assert extract_texts(spark, expected, weights) == [
        "\n".join(blocks) for blocks in expected.values()
    ]
