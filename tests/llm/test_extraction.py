"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from priceloom.llm.extraction import (
    find_max_subarray,
    fit_extraction,
    fit_token_weights,
    with_main_text,
)
from priceloom.llm.markup import LINK_WORDS, WORDS
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    create_df,
    with_colliding_columns,
)

PAGES_SCHEMA = "page_id long, html string"
UNTRAINED_WEIGHTS = fit_token_weights(Counter())


def make_site_page(seed, wrapper):
    """Return a page's HTML and expected main text. Its boilerplate has no semantic tags or class names."""
    menu = "".join(
        f"<div><a href='/{word}'>{word}</a></div>"
        for word in generate_text(seed, 8).split()
    )
    blocks = [
        generate_text(seed + 100, 4),
        generate_text(seed + 200, 60),
        generate_text(seed + 300, 45),
        "Bye.",
    ]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    page = f"<body>{menu}<div>Buy it now</div><{wrapper}>{body}</{wrapper}><div>Small print here</div>{menu}</body>"
    return page, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    pages = [(seed, make_site_page(seed, "article")[0]) for seed in range(40)]
    return fit_extraction(
        create_df(spark, [*pages, (40, None), (41, "<p>unlabelled</p>")], PAGES_SCHEMA)
    )


@given(st.lists(st.integers(-9, 9), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    subarrays = (
        scores[first:last]
        for last in range(len(scores) + 1)
        for first in range(last + 1)
    )
    assert sum(scores[start:end]) == max(map(sum, subarrays))


def test_learned_weights_are_positive_for_words_and_negative_for_tags(model):
    assert all(
        (weight > 0) == (kind in (WORDS, LINK_WORDS))
        for (kind, _), weight in model.weights.items()
    )
    div_key = ("<div>", "unmarked")
    paragraph_key = ("<p>", "unmarked")
    assert (
        model.weights[div_key]
        < UNTRAINED_WEIGHTS.weights[div_key]
        < model.weights[paragraph_key]
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_extracts_unseen_pages_with_and_without_semantic_markup(spark, model, wrapper):
    pages = [make_site_page(seed, wrapper) for seed in range(1000, 1030)] + [
        (None, ""),
        ("", ""),
    ]
    pages_df = with_colliding_columns(
        create_df(
            spark,
            [(page_id, page) for page_id, (page, _) in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    rows = sorted(with_main_text(pages_df, model).collect())
    assert [row.text for row in rows] == [text for _, text in pages]
    assert_colliding_columns_preserved(rows[0])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just   some\n text", "just some text"),
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&#x4E2D; &am 1 < 2</p>",
            "a <b> &amp; é中 &am 1 < 2",
        ),
        ("<P>un<B>broken<br>line<p>next one", "unbroken line\n\nnext one"),
        (
            '<title>T</title><script>x="</p>"</script><style>p{}</style><p title="a>b">kept<!-- <p>no --></p>',
            "kept",
        ),
        ("<p>kept</p><script>never closed <p>lost", "kept"),
        ("<nav>only a menu</nav>", ""),
        ("<article><p class=ad>Buy<p>Real text</article>", "Real text"),
        (
            "<div class='has-sidebar'><main><p>Story</p></main><div>"
            + "chatter " * 300,
            "Story",
        ),
        (
            "<header>Site</header><div id='cookie-bar'>We use cookies</div><article><header><h1>Big title</h1></header>"
            "<p>One.</p><aside><ul><li><a>x</a><li><a>y</a></ul></aside><ul><li>Two<li>Three</ul><form>Sign up</form>"
            "<p>End.</p><section class='comments'><article>First! "
            + "more " * 99
            + "</article></section></article>",
            "Big title\n\nOne.\n\nTwo\n\nThree\n\nEnd.",
        ),
    ],
)
def test_markup_edge_cases(model, page, text):
    assert model.main_text(page) == UNTRAINED_WEIGHTS.main_text(page) == text


@pytest.mark.parametrize(
    "shred", ["<", "<a ", "<a b='", "<!--", "<div>", "</b>", "<script>", "<b class=x>"]
)
def test_pathological_markup_is_parsed_in_linear_time(shred):
    assert UNTRAINED_WEIGHTS.main_text("<p>start</p>" + shred * 50_000).startswith(
        "start"
    )


def test_long_article_is_not_truncated(model):
    blocks = [generate_text(seed, 50) for seed in range(4000)]
    assert model.main_text("<article><p>" + "<p>".join(blocks)) == "\n\n".join(blocks)


def test_empty_input(spark):
    pages_df = create_df(spark, [], PAGES_SCHEMA)
    assert fit_extraction(pages_df) == UNTRAINED_WEIGHTS
    assert with_main_text(pages_df, UNTRAINED_WEIGHTS).collect() == []
