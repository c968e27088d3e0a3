"""Tests for leaf block parsing, CRF decoding against brute force, and held-out extraction. All pages are synthetic."""

import random
import time
from itertools import pairwise, product

import numpy as np
import pytest

from parcelvoice.llm.crf import Crf, fit_crf
from parcelvoice.llm.html_blocks import Page
from parcelvoice.llm.html_extraction import (
    extract_block_features,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from parcelvoice.session import create_small_df
from tests.llm.corpus import (
    assert_columns_passed_through,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "html string, main_text string"


def page(seed, semantic=True, paragraphs=None):
    rng = random.Random(seed)

    def random_text(max_words):
        return generate_text(rng.random(), rng.randint(2, max_words))

    def render_region(tag, css_class, content):
        return (
            f"<{tag}>{content}</{tag}>"
            if semantic
            else f'<div class="{css_class}">{content}</div>'
        )

    headline = random_text(6)
    body = [f"{random_text(60)}." for _ in range(paragraphs or rng.randint(1, 6))]
    ads = (
        f'<div class="ad">{random_text(9)}</div>' * (rng.random() < 0.2) for _ in body
    )
    regions = [
        render_region("nav", "menu", f'<a href="/">{random_text(2)}</a>'),
        render_region(
            "article",
            "story",
            f"<h1>{headline}</h1>"
            + "".join(f"<p>{paragraph}</p>{ad}" for paragraph, ad in zip(body, ads)),
        ),
        f'<div id="comments"><h3>{random_text(2)}</h3><p>{random_text(80)}.</p></div>'
        * rng.randint(0, 1),
        render_region("aside", "sidebar", f"<p>{random_text(40)}.</p>")
        * rng.randint(0, 1),
        render_region("footer", "footer", f"&copy; {random_text(9)}"),
    ]
    return f"<title>{headline}</title><body>{''.join(regions)}</body>", "\n".join(
        [headline, *body]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        create_small_df(
            spark,
            [*map(page, range(80)), (None, ""), ("<p>unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>bo</b>ld\n move<br>on<P>next", ["a bold move on", "next"]),
        ("<p>next</div> &amp;lt; &#233;&nbsp;</p>tail", ["next &lt; é", "tail"]),
        (
            '<script>x="</p><p>"</SCRIPT ><style>p{}</style><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        (
            "<p title='a>b' class=it's>1 < 2 <svg/>and<svg><text>no</text></svg> 3<4",
            ["1 < 2 and 3<4"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>g<hr>h<a href='",
            list("abcdefgh"),
        ),
        ("kept<script>never closed", ["kept"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=[
        "inline",
        "references",
        "unshown",
        "brackets",
        "implied ends",
        "unclosed",
        "long number",
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <svg><svg/><svg></svg><text>no</text></svg>b", ["a b"]),
        ("<template><template></template><p>no</p></template><p>yes", ["yes"]),
        (
            '<p>a <span class="sr-only">no <span>no</span> no</span>b<i style="display: none">no</i>',
            ["a b"],
        ),
        (
            '<p>a <span class="overflow-hidden">b</span> <input hidden><a href="/hidden">c</a>',
            ["a b c"],
        ),
        ("<p>a<span hidden>never closed<p>b</span> c", ["a", "b c"]),
        (
            "<p>let <math><mi>x</mi><annotation>{\\displaystyle x}</annotation></math> be",
            ["let x be"],
        ),
    ],
    ids=[
        "nested drawings",
        "nested templates",
        "hidden words",
        "shown words",
        "unclosed",
        "formula",
    ],
)
def test_excludes_hidden_content(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_page_title_ignores_svg_title():
    assert Page("<svg><title>Logo</title></svg><title>News</title>").title == "News"


@pytest.mark.parametrize(
    "html, names",
    [
        ('<div class="body has-ads overflow-hidden tag-social">x', ("body",)),
        ('<div class="sr-only">x', ("hidden",)),
        (
            '<div aria-label="Advertisement" data-testid="topSlot">x',
            ("advertisement", "top", "slot"),
        ),
        ('<div aria-label="How to share a ferry">x', ()),
        ("<ad-slot>x</ad-slot>", ("ad", "slot")),
        ('<h2 id="legal-questions">Legal questions</h2>', ()),
        ('<div id="search-for-sites"><h2>Search for sites</h2>x', ()),
        ('<div id="related-posts"><h2>Related posts</h2>x', ("related", "posts")),
    ],
)
def test_element_names_only_include_tokens_describing_its_role(html, names):
    assert Page(html).blocks[-1].element.names == names


def test_block_inherits_inline_element_names_only_when_fully_wrapped():
    html = '<p><span class="ad">a <span>b</span> c</span> <p><span class="ad">d</span> e <user-name>f</user-name> g'
    assert [(block.text, block.names) for block in Page(html).blocks] == [
        ("a b c", ("ad",)),
        ("d e f g", ()),
    ]


@pytest.mark.parametrize(
    "heading, opens",
    [("3 Comments", True), ("Kommentare (2)", True), ("Comments fly", False)],
)
def test_detects_comment_section_from_heading(heading, opens):
    block_features = extract_block_features(
        Page(f"<h1>Title</h1><p>Story.<h3>{heading}</h3><p>More.")
    )
    assert ["comments" in features for features in block_features] == [
        False,
        False,
        opens,
        opens,
    ]


def test_unclosed_link_ends_with_parent_element():
    assert [
        block.link_chars for block in Page('<nav><a href="/">home</nav><p>text').blocks
    ] == [4, 0]


@pytest.mark.parametrize(
    "piece",
    ["<div class=a>x", "<a b='", "<!--", "<script ", "<", "</div>", "<svg a=b/>"],
)
def test_pathological_pages_take_linear_time(piece):
    start_time = time.process_time()
    extract_block_features(Page(piece * 30_000))
    assert time.process_time() - start_time < 5


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(8)
    weights = np.vstack([rng.normal(size=(4, 3)), np.zeros(3)])
    crf = Crf(dict(zip("abcd", range(4))), weights, rng.normal(size=(4, 3)))
    sequences = [
        [list(rng.choice(list("abcde"), 2)) for _ in range(length)]
        for length in [0, 1, 2, 5, 0, 6, 3] * 5
    ]

    def score_path(sequence, path):
        emission_score = sum(
            weights["abcde".index(feature), state]
            for features, state in zip(sequence, path)
            for feature in features
        )
        return emission_score + sum(
            crf.transitions[transition] for transition in pairwise([3, *path])
        )

    for sequence, path in zip(sequences, crf.decode(sequences), strict=True):
        best_score = max(
            score_path(sequence, candidate)
            for candidate in product(range(3), repeat=len(sequence))
        )
        assert score_path(sequence, path) == pytest.approx(best_score)


def test_crf_transitions_resolve_ambiguous_positions():
    sequences = [[[start], ["same"], ["same"], ["same"]] for start in "abab"]
    crf = fit_crf(sequences, [[state] * 4 for state in (0, 1, 0, 1)], 2)
    assert [path.tolist() for path in crf.decode(sequences[:2])] == [[0] * 4, [1] * 4]


def test_derives_labels_from_semantic_markup(spark):
    semantic_pages = list(map(page, range(30)))
    pages_df = create_small_df(
        spark,
        [*semantic_pages, *semantic_pages[:3], page(99, semantic=False), (None, None)],
        LABELLED_SCHEMA,
    )
    assert_same_rows(label_by_markup(pages_df), semantic_pages)


@pytest.mark.parametrize("semantic", [True, False])
def test_held_out_pages_are_extracted_exactly(spark, model, semantic):
    pages_df = create_small_df(
        spark, [page(seed, semantic) for seed in range(100, 200)], LABELLED_SCHEMA
    )
    assert extract_main_text(pages_df, model).filter("text = main_text").count() >= 98


def test_handles_edge_case_pages(spark, model):
    records = [
        (None, ""),
        ("", ""),
        ("<script>x</script>", ""),
        page(1, paragraphs=5_000),
        page(2),
        page(2),
    ]
    pages_df = with_clashing_columns(
        create_small_df(spark, records, LABELLED_SCHEMA)
    ).selectExpr("*", "1 AS text")
    result_df = extract_main_text(pages_df, model)
    assert_same_rows(result_df.select("html", "text"), records)
    assert_columns_passed_through(result_df)


def test_handles_empty_input(spark, model):
    empty_df = create_small_df(spark, [], LABELLED_SCHEMA)
    assert extract_main_text(empty_df, model).collect() == []
    assert (
        extract_main_text(
            create_small_df(spark, [page(1)], LABELLED_SCHEMA),
            train_extractor(empty_df),
        )
        .first()
        .text
        == ""
    )
