"""Tests that HTML extraction returns the article text without boilerplate. The inline pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.html.consensus import extract_main_text
from quayside.llm.html.page import Page
from quayside.llm.jobs import page_texts
from tests.helpers import assert_same_rows
from tests.llm.corpus import prose, read_sample_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
BODY = prose(1, 60)
HTML_FRAGMENTS = [
    *"<>/=\"'&#;x9 ",
    "<p>",
    "</div>",
    "<div ",
    "<!--",
    "<a>",
    "<li>",
    "<script>",
    "</b>",
]
PATHOLOGICAL_HTML = [
    "<div>x",
    "<a ",
    "<b>x",
    "<ul><li>x",
    "&#99999",
    "<i><div></b>",
    '<p a="',
    "<div><a>",
    "<article>x",
]


def main_text(markup):
    page = Page(markup)
    return (
        page.text_at(container.path()) if (container := page.best_container()) else ""
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain  text", "plain text"),
        (
            "<P>a &amp;lt; b&nbsp;&#x263A; 1 < 2<P>un<b>closed<br>line",
            "a &lt; b ☺ 1 < 2\nunclosed\nline",
        ),
        (
            "<title>t</title><script>'</p><p>'</script><!-- <p>c --><p title='a>b'>text<style>p{}</style>",
            "text",
        ),
        ("<nav><a>menu</a></nav><footer>small print</footer>", ""),
        (
            f"<article><header><h1>Title</h1><p>by me</header><p>{BODY}<footer>tags</footer></article>",
            f"Title\n{BODY}",
        ),
        (
            f"<article><p>{BODY}<div class='ad-slot'>buy</div><p><a>link</a><form>mail</form></article>",
            f"{BODY}\nlink",
        ),
        (
            f"<main><article>short</article><div id=comments><article>{BODY}</article></div></main>",
            "short",
        ),
        (
            f"<form><div class='sidebar-on'><h1>Hi</h1>{BODY}<div class=sidebar>x</div></div></form>",
            f"Hi\n{BODY}",
        ),
        (
            f"<div>menu</div><article><section>{BODY}</section><section>end</section></article>",
            f"{BODY}\nend",
        ),
        (
            "<article><ul><li>a<li hidden>b<li>c</ul><table><tr><td>d<td>e</table></article>",
            "a\nc\nd\ne",
        ),
        (
            f"<div><h1>Title</h1>\n<div class=entry>{BODY}</div></div><div>said a reader</div>",
            f"Title\n{BODY}",
        ),
        (
            f"<div class=c1>{BODY}<ul>{'<li><a>more</a> |' * 3}</ul></div><div class=c2>{BODY[:99]}</div>",
            BODY,
        ),
        (
            f"<div class=text>{BODY}</div><div class=x>buy</div><div class=text>end</div>",
            f"{BODY}\nend",
        ),
        (
            f"<article class='post has-comments'><h2>Title</h2>{BODY}</article>",
            f"Title\n{BODY}",
        ),
        (f"<div><a>{BODY}</a></div><div>{BODY[:200]}x</div>", f"{BODY[:200]}x"),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert main_text(markup) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("part", PATHOLOGICAL_HTML)
def test_parses_pathological_markup_in_linear_time(part):
    start_time = time.process_time()
    main_text("<b>" + part * 20_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_host_consensus_path_corrects_misleading_page(spark, max_broadcast_bytes):
    def make_page(page_id, article, sidebar):
        return f"<div class='left'>{sidebar}</div><nav>menu</nav><div class='item-{page_id} box'><p>{article}</div>"

    rows = [
        (
            page_id,
            f"https://www.a.example/{page_id}",
            make_page(page_id, prose(page_id, 80), "hi"),
        )
        for page_id in range(9)
    ]
    expected = [(page_id, prose(page_id, 80)) for page_id in range(9)]
    edge_cases = [
        ((9, "HTTP://A.example:80/9", make_page(9, "Short.", BODY)), "Short."),
        ((10, "http://b.example/", make_page(10, "Short.", BODY)), BODY),
        (
            (11, "http://a.example/other", "<article>Another template.</article>"),
            "Another template.",
        ),
        *[((None, None, f"<p>{prose(2, 30_000)}"), prose(2, 30_000))] * 2,
        ((12, "http://a.example/", None), ""),
        ((13, "not a url", ""), ""),
    ]
    pages_df = table(spark, rows + [row for row, _ in edge_cases], PAGES_SCHEMA)
    result_df = extract_main_text(pages_df, max_broadcast_bytes=max_broadcast_bytes)
    assert_same_rows(
        result_df.select("page_id", "text"),
        expected + [(row[0], text) for row, text in edge_cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, samples):
    data_dir, expected = f"{samples}/sf0.1", []
    for page_id, url, markup in read_sample_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, data_dir).drop("path"), expected)
