"""Test main-text extraction on the sample pages and on synthetic pages with layouts unseen in training."""

import html
import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from reachmill.llm import queries
from reachmill.llm.html.extraction import (
    NodeClassifier,
    extract_main_text,
    fit_node_model,
)
from reachmill.llm.html.forest import DomForest
from reachmill.llm.html.layouts import example_page
from reachmill.operators.scaling import create_local_table
from tests.support import assert_rows_equal, collect_sorted_rows

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = (
    "After two winters of repairs the harbour took in its first ships on Monday, and the town came to watch. "
    * 3
)
SECOND_PARAGRAPH = "The mayor promised that the new wall would outlast the old one, which had stood since the last great flood."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY_HTML}"
STORY_TEXT = f"{TITLE} {FIRST_PARAGRAPH}Yes. {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "Contact us")
)
USER_COMMENT_HTML = "<p>I grew up beside that harbour and never thought that I would see ships in it again, what a fine day.</p>"
COPYRIGHT_NOTICE = "Copyright the publisher. All rights reserved."

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Tide</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{STORY}
        <footer>Filed under ports</footer></article><section id="comments"><h2>Comments</h2>
        <article>{USER_COMMENT_HTML * 9}</article></section></main><aside>{USER_COMMENT_HTML}</aside><footer>{COPYRIGHT_NOTICE}</footer>""",
    "named": f"""<div id="cookieBanner">We use cookies to improve this site.</div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post-content">{STORY}<div class="ad">Buy boats now</div></div>
        <div class="sidebar">{USER_COMMENT_HTML}</div><div class="comments">{USER_COMMENT_HTML * 3}</div></div>
        <div id=footer>{COPYRIGHT_NOTICE}</div>""",
    "anonymous": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2"><div class="x3">{STORY}</div>
        <div class="x4"><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div><div class="x5"><h3>3 replies</h3>
        {f'<div><a href="/u">reader</a>{USER_COMMENT_HTML}</div>' * 3}</div></div><div class="x6">{COPYRIGHT_NOTICE}</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{STORY}<tr><td colspan=2>{COPYRIGHT_NOTICE}</table>",
    "page-wide form": f"<form><nav>{NAV_LINKS_HTML}</nav><div id=content>{STORY}</div><footer>{COPYRIGHT_NOTICE}</footer></form>",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><aside>{USER_COMMENT_HTML}</aside><p>Yes.</p>
        <form><label>Your address</label><input></form><p>{SECOND_PARAGRAPH}<span class="share">Share this</span></p>
        <div class="comment-list">{USER_COMMENT_HTML * 4}</div></article>""",
    "split": f"""<nav>{NAV_LINKS_HTML}</nav><div><div class="a"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div class="promo">Buy boats</div><div class="a"><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div>
        <footer>{COPYRIGHT_NOTICE}</footer>""",
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div><b>{TITLE}</b><br>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}</div><div>{COPYRIGHT_NOTICE}</div>",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_node_model(queries.read_table(spark, data_dir, "pages"))


@pytest.fixture(scope="module")
def extract(model):
    classifier = NodeClassifier.of(model)

    def extract_texts(*pages):
        forest = DomForest(pages)
        return forest.page_texts(forest.decode(classifier.margins(forest.features())))

    return extract_texts


def extract_visible_text(page):
    forest = DomForest([page])
    return forest.page_texts(np.ones(len(forest.index), bool))[0]


def test_query_extracts_article_from_held_out_pages(
    spark, data_root, model, monkeypatch
):
    def extract_article_text(page):
        article_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    held_out_dir = str(data_root / "sf0.1")
    monkeypatch.setattr(queries, "fit_node_model", lambda pages: model)
    pages = [
        (*row[:2], extract_article_text(row[2]))
        for row in collect_sorted_rows(queries.read_table(spark, held_out_dir, "pages"))
    ]
    assert_rows_equal(
        queries.page_texts(spark, held_out_dir),
        [(*page, len(page[2])) for page in pages],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_text_from_unseen_layouts(extract, layout):
    assert extract(
        f"<!DOCTYPE html><html><head><title>News</title><body>{LAYOUTS[layout]}"
    ) == [STORY_TEXT]


def test_classifier_is_accurate_on_unseen_example_pages(model):
    forest = DomForest(map(example_page, range(50_000, 50_300)))
    predictions = forest.decode(NodeClassifier.of(model).margins(forest.features()))
    weights = list(map(len, forest.texts))
    assert np.average(predictions == forest.labels()[0], weights=weights) > 0.98


def test_exported_trees_match_model_raw_predictions(model):
    features = DomForest([LAYOUTS["semantic"]]).features()
    expected = [model.predictRaw(Vectors.dense(node))[1] for node in features.T]
    assert NodeClassifier.of(model).margins(features) == pytest.approx(expected)


def test_decoding_never_keeps_node_without_its_ancestors():
    forest = DomForest(["<div><p>sure</p></div><div><p>plausible</p></div>"])
    assert forest.page_texts(forest.decode(np.array([-9.0, -1, 2, 2, -5, 1, 1]))) == [
        "sure"
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&eacute;&nbsp;x\n\t y", "a&b <i> éé\xa0x y"),
        (
            "un<b>bro<i>ken</b></i><br>line<div>block</div>tail",
            "unbroken line block tail",
        ),
        (
            '<script>if (a<b) x = "</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            '<p hidden>no<p>yes<p style="display: none">no</p></div></span><button>no</button>',
            "yes",
        ),
        ("<![if odd]>a<![CDATA[b]]><svg><title>no</title></svg> c", "a c"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"a&#{'9' * 5_000};b&#xD800;", "a\ufffdb\ufffd"),
        ("a < b" + "<a " * 50_000, "a < b"),
        ("R&D &amp", "R&D &"),
    ],
    ids=[
        "references",
        "inline",
        "unseen",
        "hidden",
        "foreign",
        "deep",
        "impossible",
        "cut tag",
        "cut reference",
    ],
)
def test_visible_text_matches_browser_rendering(page, text):
    assert extract_visible_text(page) == text


def test_edge_cases_and_empty_input(spark, model):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{f'<p>{SECOND_PARAGRAPH}' * 12_000}"
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, STORY, None),
        (2, STORY, None),
        (3, long_page, None),
    ]
    pages = create_local_table(spark, rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, STORY_TEXT),
        (2, STORY_TEXT),
        (3, TITLE + f" {SECOND_PARAGRAPH}" * 12_000),
    ]
    assert_rows_equal(extract_main_text(pages, model).drop("html"), expected)
    assert extract_main_text(pages.limit(0), model).collect() == []
    assert (
        fit_node_model(pages.limit(0), example_pages=8, trees=1, depth=1).getNumTrees
        == 1
    )
