"""Tests for main text extraction. All HTML pages are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import fields
from tastemesh.llm.dom import parse_pages
from tastemesh.llm.extraction import extract_main_text, train_extractor
from tastemesh.llm.starter.pages import generate_labelled_pages
from tests.helpers import rows, table
from tests.llm.corpus import with_conflicting_columns

ARTICLE_PARAGRAPHS = [
    "Otters return to the Lenne",
    "After forty years, otters have been seen again on the river, as volunteers confirmed today.",
    "Nobody expected it.",
    "What changed",
    "Cleaner water & fewer weirs brought back the fish, and the otters followed them upstream.",
]
ARTICLE_HTML = """<h1>Otters return to the Lenne</h1>
    <p>After forty   years, <a href="/otters">otters</a> have been seen again on the river,<br>as
    volun<b>teers</b> confirmed today.<p>Nobody expected it.</p><script>show("</p>")</script>{}
    <h2>What changed</h2><!-- <p>draft</p> -->
    <p>Cleaner water &amp; fewer weirs brought back the fish, and the otters followed them
    upstream."""
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/shop">Shop</a></ul>'
READER_COMMENT = "I walked along that river every day as a child and never once saw one, so I doubt it."
EMBED_TAGS = [
    ["svg", "svg", "path"],
    ["video", "object", "a"],
    ["select", "option"],
    ["iframe"],
]
PAGE_LAYOUTS = [
    f"""<header><h1>Valley Post</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>
        {ARTICLE_HTML.format('<div class="ad">Buy boots that last a lifetime.</div>')}</article>
        <section id="comments"><p>{READER_COMMENT * 5}</p></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>&copy; Valley Post</footer>""",
    f"""<div class="cookie-bar">We use cookies. <button>Fine</button></div>
        <div id="menu">{NAV_LINKS_HTML}</div><div class="post">{ARTICLE_HTML.format("")}</div>
        <div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div>
        <form><label>Your address</label><input></form>""",
    f"""<div class="k1">{NAV_LINKS_HTML}</div><div class="k2"><div class="k3">{ARTICLE_HTML.format("")}</div>
        <div class="k4">{f'<div class="k5"><b>Reader</b><p>{READER_COMMENT}</p></div>' * 3}</div></div>
        <div class="k6">All rights reserved.</div>""",
    f"""<div class="layout with-sidebar">{NAV_LINKS_HTML}<article class="post comments-open">
        {ARTICLE_HTML.format("")}</article><aside><article><p>{READER_COMMENT}</p></article></aside></div>""",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML.format('')}<tr><td>&copy; Valley Post</table>",
]


def extract_texts(spark, pages, model=None):
    df = with_conflicting_columns(
        table(spark, "html string", [(html,) for html in pages]), "text"
    )
    return [text for (text,) in rows(extract_main_text(df, model), "text")]


def word_f1(actual, expected):
    pairs = [
        (Counter(a.split()), Counter(b.split()))
        for a, b in zip(actual, expected, strict=True)
    ]
    return sum(2 * (a & b).total() for a, b in pairs) / sum(
        (a + b).total() for a, b in pairs
    )


def test_extracts_same_article_from_every_layout(spark):
    pages = [
        f"<title>{ARTICLE_PARAGRAPHS[0]} - Valley Post</title><body>{body}"
        for body in PAGE_LAYOUTS
    ]
    assert extract_texts(spark, pages) == ["\n".join(ARTICLE_PARAGRAPHS)] * len(
        PAGE_LAYOUTS
    )


def test_malformed_and_hidden_markup_does_not_affect_extracted_text(spark):
    snippets = [
        '<div><video src="a.mp4"></div>',
        "<!--><!--->",
        "<svg><svg><text>inner</text></svg><text>outer</text></svg>",
        "<svg><foreignObject><p>A label that is part of a drawing.</p></foreignObject><g>",
        f"<p hidden>{READER_COMMENT}<p><span style='display: none'>{READER_COMMENT}</span></p>",
        "<select><option>One<option>Two",
    ]
    header = '<header><a href="/"><svg><path d="M0 0"></a></header>'
    pages = [
        f"<title>Otters<body>{header}<article>{ARTICLE_HTML.format(s)}</article>"
        for s in snippets
    ]
    assert extract_texts(spark, pages) == ["\n".join(ARTICLE_PARAGRAPHS)] * len(pages)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(EMBED_TAGS), st.sets(st.integers(0, 2))), max_size=6
    )
)
def test_unclosed_embedded_elements_do_not_drop_paragraphs(embeds):
    parts = []
    for i, (tags, omitted) in enumerate(embeds):
        start_tags = "".join(f"<{tag}>" for tag in tags)
        end_tags = "".join(
            f"</{tag}>" for n, tag in enumerate(tags[::-1]) if n not in omitted
        )
        parts.append(f"<figure>{start_tags}unseen{end_tags}</figure><p>Paragraph {i}")
    actual = filter(None, parse_pages(["".join(parts)]).texts)
    assert list(actual) == [f"Paragraph {i}" for i in range(len(embeds))]


def test_default_model_meets_f1_threshold_on_held_out_pages(spark):
    pages, expected = zip(*generate_labelled_pages(200, seed=77))
    assert word_f1(extract_texts(spark, pages), expected) > 0.98


def test_trains_extractor_from_labelled_pages(spark):
    labelled_df = table(
        spark, "html string, text string", [*generate_labelled_pages(90, 1), (None, "")]
    )
    pages, expected = zip(*generate_labelled_pages(50, seed=2))
    assert (
        word_f1(extract_texts(spark, pages, train_extractor(labelled_df, 80)), expected)
        > 0.93
    )
    with pytest.raises(ValueError):
        train_extractor(labelled_df.limit(0))


def test_handles_edge_case_pages_and_empty_input(spark):
    paragraphs = [
        f"Paragraph number {i} goes on for a while, as they do." for i in range(5000)
    ]
    article = f"<article><h1>Long</h1><p>{'<p>'.join(paragraphs)}</article>"
    pages = [
        None,
        "",
        "<script>only()</script>",
        "</p></div><",
        "<div>" * 3000,
        article,
        article,
    ]
    actual = extract_texts(spark, pages)
    assert actual[:3] == ["", "", ""] and actual[4] == ""
    assert actual[5] == actual[6] == "\n".join(["Long", *paragraphs])
    assert extract_texts(spark, [None]) == [""] and extract_texts(spark, []) == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>&\"'=/![]-; \x00a#", "<p", "</", "<svg>", "&#" + "9" * 5000]
        )
    )
)
def test_parser_accepts_arbitrary_input(parts):
    trees = parse_pages(["".join(parts)])
    assert (trees.parent[1:] < np.arange(1, len(trees.parent))).all()


def test_message_passing_on_tree_gives_exact_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 3])
    children = np.arange(1, 6)
    depths = np.array([1, 1, 2, 2, 3])
    potentials = fields.Potentials(rng.normal(size=(3, 6)), rng.normal(size=(1, 3, 3)))
    expected = np.zeros((3, 6))
    for states in map(np.array, product(range(3), repeat=6)):
        score = potentials.unary[states, range(6)].sum()
        score += potentials.pair[0, states[parents], states[children]].sum()
        expected[states, range(6)] += np.exp(score)
    field = fields.RandomField(
        [(np.arange(6), 6)], fields.group_edges_by_stage(0, parents, children, depths)
    )
    assert fields.compute_marginals(field, potentials) == pytest.approx(
        expected / expected.sum(axis=0)
    )
