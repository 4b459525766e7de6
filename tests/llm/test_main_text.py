"""Tests for main text extraction from HTML. All pages, including malformed ones, are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm.main_text import (
    cluster_threshold,
    gaussian_smoothing,
    extract_main_text,
    with_main_text,
)
from tests.llm.corpus import (
    collect_column_by_doc_id,
    create_documents_df,
    property_test_settings,
    generate_text,
)


def generate_paragraph(seed, num_words=60):
    return " ".join(generate_text(seed, num_words).split())


TEXT_BLOCKS = [
    "A title",
    generate_paragraph(1),
    "Yes.",
    "A heading",
    generate_paragraph(2),
    "The end.",
]
HTML_BLOCKS = [
    f"<{tag}>{text}</{tag}>" for tag, text in zip("h1 p p h2 p p".split(), TEXT_BLOCKS)
]
TITLE = HTML_BLOCKS[0]
BODY = "".join(HTML_BLOCKS[1:])
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_paragraph(10 + n, 90)}</p></div>"
    for n in range(4)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article><header>{TITLE}<p>By me</p>
        </header>{BODY}<footer>Tags</footer></article><section id="comments">{COMMENTS_HTML}</section>
        </main><aside>{generate_paragraph(3)}</aside><footer>{generate_paragraph(4)}</footer>""",
    "classes": f"""<div class="cookie-notice">{generate_paragraph(3)}</div><div class="page with-sidebar">
        <div class="post">{TITLE}<div class="text">{BODY}</div></div>
        <div id="leftSidebar">{generate_paragraph(4, 30)}</div></div>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div>{TITLE}{BODY}</div><div>{NAV_LINKS_HTML}</div>
        <div><span>All</span> <span>rights</span> <span>reserved</span></div>""",
    "generated names": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="c3ad9f">{TITLE}{BODY}</div>
        <div class="q7">{COMMENTS_HTML}</div>""",
    "unmarked comments": f"""<div>{TITLE}{BODY}</div>
        <div>{"".join(f"<p>{generate_paragraph(20 + n)}</p>" for n in range(5))}</div>""",
    "comments after a section": f"<div><section>{TITLE}{BODY}</section><div>{COMMENTS_HTML}</div></div>",
    "comments under a heading": f"<div>{TITLE}{BODY}<h3>4 Comments</h3>{COMMENTS_HTML}</div>",
    "comments as articles": f"<div>{TITLE}{BODY}</div>{COMMENTS_HTML.replace('div', 'article')}",
    "own header": f"""<div id="header"><h1>Site</h1></div>
        <div class="post-header">{TITLE}<p>By me</p></div><div class="post-body">{BODY}</div>""",
    "paragraphs as divs": f"""<div>{NAV_LINKS_HTML}</div><div>{TITLE}
        {"".join(f'<div class="{text[0]}">{text}</div>' for text in TEXT_BLOCKS[1:])}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{TITLE}{BODY}<tr><td><i>Since</i> <b>1999</b></table>",
    "page in a form": f"<form>{NAV_LINKS_HTML}<div>{TITLE}{BODY}</div><input><button>Go</button></form>",
    "sections": f"""<div><section>{"".join(HTML_BLOCKS[:3])}</section><div class="ad">{generate_paragraph(3)}</div>
        <section>{"".join(HTML_BLOCKS[3:])}</section></div>""",
    "interruptions": f"""<article>{"".join(HTML_BLOCKS[:3])}<form>Subscribe <input></form>{NAV_LINKS_HTML}
        <div style="display: none">{generate_paragraph(3)}</div><script>var a = "</p>";</script>
        <!-- <p>note</p> -->{"".join(HTML_BLOCKS[3:])}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == TEXT_BLOCKS


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{0}{1}<section>{2}</section><section>{3}</section></main>",
        "<main>{0}<section>{1}<section>{2}</section></section><section>{3}</section></main>",
        "<div><section>{0}{1}<section>{2}</section></section><section>{3}</section></div>",
        "<div>{0}<div class=lead>{1}</div><div class=text>{2}</div><div class=end>{3}</div></div>",
        "<main>{0}{1}<aside>{1}</aside><div>{2}</div>{3}<div id=comments>{2}</div></main>",
        "{0}<main>{1}<section>{2}</section>{3}</main>",
        "{0}{1}<section>{2}</section>{3}",
    ],
)
def test_keeps_text_around_top_scoring_region_and_drops_unmarked_comments(layout):
    sections = [
        [generate_paragraph(30)],
        [generate_paragraph(31 + n) for n in range(12)],
        [generate_paragraph(50), "The end."],
    ]
    html_sections = [
        "".join(f"<p>{text}</p>" for text in section) for section in sections
    ]
    page = f"<body>{NAV_LINKS_HTML}{layout.format(TITLE, *html_sections)}<div>{COMMENTS_HTML}</div>"
    assert extract_main_text(page).split("\n") == ["A title", *sum(sections, [])]


def test_decodes_html_entities_and_does_not_split_on_inline_tags():
    page = "<article><p><b>Fish &amp;\n\t ch<i>ip</i>s<br>&lt;p&gt; &#233;<p><a href=x>So</a>?"
    assert extract_main_text(page) == "Fish & chips\n<p> é\nSo?"


def test_gaussian_smoothing_preserves_constant_and_spreads_impulse():
    assert gaussian_smoothing(np.full(4, 2.0), 1) == pytest.approx([2] * 4)
    assert gaussian_smoothing(np.eye(13)[6], 1)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )


def test_cluster_threshold_is_half_the_mean_of_dense_lines():
    assert cluster_threshold(np.array([0, 1, 1, 4, 6, 8.0])) == 3


@property_test_settings
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b> </b> <br/> <svg/> <h1> <article>
            </body> <script> <!-- <![x[ <? &#x < > word""".split()
        )
    )
)
def test_malformed_html_does_not_raise(tokens):
    assert "\n\n" not in extract_main_text("".join(tokens))


def test_with_main_text_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        NAV_LINKS_HTML: "",
        "just words": "just words",
        "<div>" * 20_000 + "deep": "deep",
        "<p>again and again</p>" * 20_000: "\n".join(["again and again"] * 20_000),
    }
    pages_df = create_documents_df(spark, list(expected_by_html) * 2).selectExpr(
        "doc_id", "text AS html", "0 AS text"
    )
    assert (
        collect_column_by_doc_id(with_main_text(pages_df), "text")
        == list(expected_by_html.values()) * 2
    )
    assert with_main_text(pages_df.limit(0)).isEmpty()
