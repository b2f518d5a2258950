import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineweave.llm import html_extraction, jobs
from lineweave.llm.html_containers import Page
from tests.llm.corpora import prose

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <a> </a> <li> <td> <svg> </svg> < > ' = &#1 x".split(),
    "<p hidden>",
]
BODY, OTHER = prose(1, 90), prose(2, 30)


def on_its_own(html: str) -> str:
    page = Page(html)
    return page.text_of(filter(None, [page.best_container()]))


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;\n  b&#x21;&nbsp;<i>c</i>d<br>e<p>1 < 2 &lt;p&gt;",
            "a & b! cd\ne\n1 < 2 <p>",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">kept<style>p{}',
            "kept",
        ),
        (
            "<nav><a href=/>home</a></nav><div class=cookie-notice>accept</div><footer>legal</footer>",
            "",
        ),
        (
            f"<article><header><h1>Title</h1></header><div><p>{BODY}</div></article><aside>{OTHER}",
            f"Title\n{BODY}",
        ),
        (
            f"<main><p>{BODY}<div class='inlineAd'>buy</div><p hidden>x<p>Short.<form>y</form></main>",
            f"{BODY}\nShort.",
        ),
        (
            f"<div><p>{BODY}<ul><li>one<li>two</ul><ul><li><a>a</a><li><a>b</a></ul></div>",
            f"{BODY}\none\ntwo",
        ),
        (
            f"<form><div class=sidebar-left><div><h1>T</h1><p>{BODY}</div><nav>x</nav></div></form>",
            f"T\n{BODY}",
        ),
        (
            f"<table><tr><td><a>menu</a><td>{BODY}<br>{BODY}<td>{OTHER}</table>",
            f"{BODY}\n{BODY}",
        ),
        (
            f"<article><p>{OTHER}</article><section id=comments><article><p>{BODY}</article></section>",
            OTHER,
        ),
        ("<div>" * 30_000 + "deep", "deep"),
        ("no markup at all", "no markup at all"),
    ],
    ids=range(11),
)
def test_extracts_main_text_from_single_page(html, text):
    assert on_its_own(html) == text


@pytest.mark.parametrize(
    "lead",
    ["<a name=top>", "<a id='top'/>", "<!-->", "<!-- x --!>", "<script>x</script y>"],
)
def test_extracts_article_after_malformed_markup(lead):
    assert (
        on_its_own(f"{lead}<article><p>{BODY}<p>{OTHER}</article><!-- end -->")
        == f"{BODY}\n{OTHER}"
    )


def test_unmatched_end_tags_insert_line_breaks():
    assert on_its_own("<article>one</p>two</br>three</article>") == "one\ntwo\nthree"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><article><header><h2>Title</h2></header><p>{BODY}</article>",
        f"<article><section><header><h3>Title</h3></header><p>{BODY}</section></article>",
        f"<article><h2 class=section-header>Title</h2><p>{BODY}</article>",
        f"<div class=post><div class=post-header><h1>Title</h1></div><div><p>{BODY}</div></div><footer>x</footer>",
    ],
    ids=range(4),
)
def test_preserves_article_headers(html):
    assert on_its_own(html) == f"Title\n{BODY}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<div role=alert>We use cookies</div>",
        "<div class=ad1>buy</div><div id=sidebar2>more</div>",
        "<ol class=commentlist><li>agreed</ol>",
        "<section id=comments><h1>Comments</h1><p>agreed</section>",
        "<h3 class=comments-header>Two replies</h3>",
        "<span hidden data-path=/a/>unseen</span>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        on_its_own(
            f"<article class=css-ad93f><h1>Title</h1><p>{BODY}</p>{furniture}</article>"
        )
        == f"Title\n{BODY}"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = on_its_own("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def make_article_page(
    page_id: int, article_words: int, comment_words: int
) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with non-semantic class names."""
    paragraphs = [prose(10 * page_id + i, article_words) for i in range(2)]
    article = f"<div class='x1 entry-{page_id}'><p>{'<p>'.join(paragraphs)}</div>"
    comments = f"<div class=y2><p>{prose(-page_id, comment_words)}<p>agreed</div>"
    return f"<body><div id=page>{article}{comments}</div>", "\n".join(paragraphs)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_level_voting_selects_article_on_comment_heavy_pages(
    spark, broadcast_bytes
):
    article_pages = [
        make_article_page(page_id, *((3, 200) if page_id < 2 else (100, 10)))
        for page_id in range(10)
    ]
    assert on_its_own(article_pages[0][0]) != article_pages[0][1]
    rows = [
        (page_id, f"https://user@News.example:8080/{page_id}", html)
        for page_id, (html, _) in enumerate(article_pages)
    ]
    edge_case_rows = [
        (10, "http://news.example", f"<main><p>{BODY}"),
        (11, None, "<p>x"),
        (12, "", None),
        (12, "", None),
    ]
    pages = spark.createDataFrame([*rows, *edge_case_rows, (None, "::", "")], SCHEMA)
    pages = pages.selectExpr("*", "1 AS host", "2 AS text", "3 AS paths")
    actual = (
        html_extraction.extract_main_text(pages, broadcast_bytes=broadcast_bytes)
        .orderBy("page_id")
        .drop("url")
        .collect()
    )
    expected = [
        (page_id, text, True) for page_id, (_, text) in enumerate(article_pages)
    ]
    assert actual == [
        (None, "", False),
        *expected,
        (10, BODY, False),
        (11, "x", False),
        *[(12, "", False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        html_extraction.extract_main_text(spark.createDataFrame([], SCHEMA)).collect()
        == []
    )


def test_job_extracts_all_sample_articles(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted(
        row[:4] for row in jobs.main_texts(spark, sample_dir).collect()
    ) == sorted(expected)
