"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.html_text import extract_main_text, main_text
from reelmart.llm.tables import read_table
from tests.compare import assert_same_rows, get_query_plan, rows

FIRST_PARAGRAPH = "The first paragraph is long enough to count, has commas, and goes on for a good while yet."
SECOND_PARAGRAPH = "A second one follows, as second ones do, and it is hardly any shorter than the first was."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NOISE = (
    "<p>Noise, noise, noise, and more noise, which is much longer than the article is.</p>"
    * 9
)
LINKS = (
    '<li><a href="/x">A link with a long, long, long text that is no article</a>' * 20
)
READER_COMMENT = (
    "<div><b>A reader</b><p>Well, well, that is what I have always said.</p></div>"
)
TAGS = "<p> </p> <a </a> <li> <td> </div> <div>".split()


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Short stray words</div>",
        f"<header><h1>Site</h1></header><main>{BODY}</main><aside>{NOISE}</aside><footer>{NOISE}",
        f'<div class="post">{BODY}</div><div id="userComments">{NOISE}</div>',
        f"<article>{BODY}</article><section class=comments><article>{NOISE}</article></section>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy</div><form>Sign up<button>Go</button></form>"
        f"<p hidden>x<p style='display: none'>y<ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</article>",
        f'<div role="dialog">{NOISE}</div><div class="layout has-sidebar"><div>{BODY}</div></div>',
        f"<form><nav>Home</nav><main>{BODY}</main></form>",
        f'<div><div class="part"><p>{FIRST_PARAGRAPH}</div><div>{LINKS}</div><div class="part"><p>{SECOND_PARAGRAPH}</div>',
        f"<article><section><p>{FIRST_PARAGRAPH}</section><div><div><p>{SECOND_PARAGRAPH}</div></div></article><p>Legal",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</table>",
        f'<title>T</title><script>a="</p><p>x"</script><style>p{{}}</style>'
        f"<!-- <p>c --><![x]>{BODY}",
        "<div>" * 20_000 + BODY,
        f"<div>{BODY}</div><div>{READER_COMMENT * 3}</div><div class=commentbox>{NOISE}</div>",
        f"<main><div class=intro><p>{FIRST_PARAGRAPH}</div><div class=story><p>{SECOND_PARAGRAPH}</div></main>",
        f"<table><tr><td>Site<tr><td>{BODY}<tr><td>All rights reserved by the owners.</table>",
    ],
    ids=range(16),
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<article><header><h1> Caf&eacute; &amp;&#x1F600; </h1></header>"
        "<p><b>un<i>closed</i>\n\t bold<br>line<p>&lt;p&gt; <a href=x>link</a></b>."
        "<ul><li>one<li>two</ul>tail<table><tr><td>a<td>b</table><p> </article>"
    )
    assert (
        main_text(page)
        == "Café &😀\nunclosed bold line\n<p> link.\none\ntwo\ntail\na\nb"
    )


@given(st.lists(st.sampled_from([*"<>/&#;![] x9", *TAGS])))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_by_html = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "😀": "😀",
        f"&#{'9' * 5000};": "\ufffd",
    }
    text_by_html[BODY * 10_000] = "\n".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000
    )
    schema = "page_id bigint, `a.b` string, text string, n_chars string, html string"
    pages_df = spark.createDataFrame(
        [(None, "kept", "", "", page) for page in text_by_html] * 2, schema
    )
    expected = [(None, "kept", text, len(text)) for text in text_by_html.values()]
    assert_same_rows(extract_main_text(pages_df), expected * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in rows(read_table(spark, sample_dir, "pages")):
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    assert_same_rows(result_df, expected)
