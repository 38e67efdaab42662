"""Test article extraction on synthetic page layouts, including per-host consensus overrides."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storylake.llm import queries
from storylake.llm.html_extraction import extract_main_text
from storylake.llm.html_scoring import Page
from tests.llm.corpus import index_by_first_column, pages, generate_prose

BODY = "<h1>Title</h1><p>First part.</p><p>Second <a href='/x'>part</a>.</p>"
ARTICLE = "Title First part. Second part."
TAG_OR_CHARACTER = r"</?(p|b|a|h1|h2|li|td|tr|div|span|svg|header)/?>|[x <>&\"=]"
NOISE = generate_prose(1, 80)
MENU = "<a href=/a>Home</a> | <a href=/b>About us</a> | <a href=/c>Contact</a>"


def extract_single_page(page):
    parsed = Page(page)
    return parsed.text(parsed.best_path())


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main>{BODY}</main><footer>{NOISE}",
        f"<div id=top-menu>{MENU}</div><div class=x>{BODY}</div><div class=sideBar-widget>{NOISE}",
        f"<div>{MENU}</div><div>{BODY}</div><div>Made by hand</div>",
        f"<div class=row><div class=col-8>{BODY}</div><div class=col-4><p>{generate_prose(3, 12)}</div>",
        f"<div>{BODY}</div><div><p>{generate_prose(3, 6)}<p>{generate_prose(4, 6)}</div>",
        "<div class=post><div class=post-header><h1>Title</h1></div><p>First part.<p>Second part.",
        "<section id=part-1><h2>Title</h2><p>First part.</section><section id=part-2>Second part.",
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td class=footer>{NOISE}</table>",
        f"<form id=page><div class='sidebar-layout'><article>{BODY}</article></div></form>",
        f"<div class='page has-sidebar'><div class='post tag-social'>{BODY}</div><aside>{NOISE}",
        f"<article>{BODY}</article><section id=comments><article><p>{NOISE}</article></section>",
        f"<article>{BODY}<div class=ad>Buy</div><form>Mail<button>Go</button></form></article>",
        f"<article>{BODY}<ul><li>{MENU}</ul><p hidden>No<div style='display: none'>No</div>",
        f"<div class=cookie-notice><p>{NOISE}</div><div role=navigation>{NOISE}</div><div>{BODY}",
        f"<title>T</title><style>p{{}}</style><script>a='</p><p>'</script><!-- <p>x -->{BODY}<!--",
        "<article><header><h1>Title</h1><p>By me</header><p>First part.<p>Second part.</article>",
        "<div><h1>Title</h1><div class=s1><p>First part.</div><div class=s2><p>Second part.",
        '<ARTICLE x="a>b"><H1>Title</H2><P><B>First<BR>part.<P>Sec</B>ond\n <i>part</i>.</div>',
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_single_page(page) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&#x41; &copy &am 1 < 2",
            "a <b> &amp; éA © &am 1 < 2",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (
            "<article>a<ul><li>b<li>c<ol><li>d</ol></ul>e<table><tr><td>f<td>g",
            "a b c d e f g",
        ),
        (
            "<article><p><a href=x>A link</a><pre><span class=comment># c</span></pre>",
            "A link # c",
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{NOISE}</footer>", ""),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "huge references",
        "blocks",
        "links and code",
        "no article",
        "nesting",
    ],
)
def test_text_extraction_rules(page, text):
    assert extract_single_page(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.from_regex(TAG_OR_CHARACTER, fullmatch=True)))
def test_parses_malformed_html_and_normalizes_whitespace(parts):
    text = extract_single_page("".join(parts))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_host_consensus_overrides_page_scoring_for_short_articles(
    spark, broadcast_bytes
):
    def make_page(n, article):
        return f"<div class='box b-{n}'><p>{article}</div><div class=blurb><p>{generate_prose(2, 20)}</div>"

    articles = {n: generate_prose(n, 300) for n in range(30)} | {30: "Brief.", 31: ""}
    rows = [
        (n, f"https://User@A.test/{n}", make_page(n, text))
        for n, text in articles.items()
    ]
    rows += [
        (40, "https://a.test/other", BODY),
        (41, "https://b.test/", make_page(0, "Brief.")),
    ]
    result_df = extract_main_text(pages(spark, rows), broadcast_bytes=broadcast_bytes)
    expected = {n: (text, True) for n, text in articles.items()}
    expected |= {40: (ARTICLE, False), 41: (generate_prose(2, 20), False)}
    assert (
        index_by_first_column(result_df.select("page_id", "text", "by_consensus"))
        == expected
    )


def test_preserves_all_edge_case_rows(spark, odd_texts):
    long_text = odd_texts[-1]
    rows = [(None, None, BODY), *[(1, "no url", None)] * 2, (2, "", f"<p>{long_text}")]
    result = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in result] == [ARTICLE, "", "", long_text]
    assert extract_main_text(pages(spark, [])).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    expected = {}
    for page_id, url, page in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.search(r"(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        expected[page_id] = (url, text, len(text))
    result_df = queries.page_main_text(spark, sample_dir)
    assert (
        index_by_first_column(result_df.select("page_id", "url", "text", "n_chars"))
        == expected
    )
