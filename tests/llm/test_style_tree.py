"""Test main-text extraction on synthetic sites with known article text."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.page_outline import outline_page
from riskloom.llm.page_pruning import NodeImportance, extract_article_text
from riskloom.llm.style_tree import (
    NOISE_RATIO,
    build_style_tree,
    extract_main_text,
    outline_pages,
)
from tests.llm.support import PAGE_SCHEMA, generate_text, table

MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> </h2> <li> <td> <nav> <main> <![x <a </b> x &# < <svg>".split()
LINKS = "".join(f'<a href="/{n}">{generate_text(n, 2)}</a> ' for n in range(8))
# Markup identifies the boilerplate in the first three layouts. In the rest, only repetition across pages does.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{title}{first}<aside>{other}</aside>"
    "{rest}</article><section id='comments'><article><p>{other} {other}</article></section></main><footer>{other}",
    "named": "<div id='topMenu'>{links}</div><div class='page has-sidebar'><div class='post post-{n}'>{title}<div "
    "class='body'>{first}<div class='ad-slot'>{other}</div>{rest}</div></div><div class='sidebar'>{other}</div></div>",
    "form": "<form><div class='cookie-notice'>{fixed}</div><div>{title}{first}{rest}</div><button>Send</button></form>",
    "opaque": "<div class='qa'>{fixed} {fixed}</div><div class='qb'>{title}{first}<div class='qc'>{fixed}</div>{rest}"
    "</div><div class='qd'><div class='qe'><p>{other}<p>{n}</div><div class='qe'><p>{other}<p>{n}</div></div>",
    "table": "<table><tr><td>{fixed} {fixed}<td>{title}{first}{rest}<td>{links}<tr><td>{fixed}</table>",
    "numbered": "<div class='c1'>{links}</div><div class='c2'>{title}</div><div class='c3ad4'>{first}{rest}</div>"
    "<div class='c5'><p>{n} likes<p>reader {n} wrote this</div><div class='c6'>{fixed}</div>",
    "flat": "<p>{fixed}</p>{title}{first}{rest}<p>{fixed} end</p>",
    "sections": "<div class='x'><h1>Site</h1>{fixed}</div><div>{title}<section>{first}</section><section>{rest}",
}


def make_page(layout, page_number):
    title, *paragraphs = (
        generate_text(f"{layout} {page_number} {n}", 25 if n else 5)
        for n in range(3 + page_number % 3)
    )
    markup = LAYOUTS[layout].format(
        n=page_number,
        links=LINKS,
        fixed=generate_text(layout, 120),
        other=generate_text(f"other {page_number}", 60),
        title=f"<h1>{title}</h1>",
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
    )
    return markup, " ".join([title, *paragraphs])


def extract_single_page_text(markup):
    branches, blocks = outline_page("site", markup)
    return extract_article_text(
        branches,
        blocks,
        {branch.node: NodeImportance(1, 0, 1, 0) for branch in branches},
        NOISE_RATIO,
    )


def collect_main_texts(spark, rows):
    pages = table(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], PAGE_SCHEMA
    )
    pages = pages.withColumns(dict.fromkeys(["text", "site", "layout"], lit(0)))
    return [row.text for row in extract_main_text(pages).orderBy("page_id").collect()]


def test_extracts_exact_article_from_every_layout(spark):
    cases = [
        (f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(9)
    ]
    assert collect_main_texts(spark, [case[:2] for case in cases]) == [
        article for _, _, article in cases
    ]


@pytest.mark.parametrize("layout", ["opaque", "table", "flat"])
def test_unmarked_boilerplate_is_not_detected_from_a_single_page(layout):
    markup, article = make_page(layout, 0)
    assert extract_single_page_text(markup) != article


def test_locates_short_article_using_site_layout(spark):
    articles = [generate_text(n, 400 if n else 2) for n in range(6)]
    markup = [
        f"<div id=x>{generate_text(100 + n, 40)}</div><div id=y>{text}</div>"
        for n, text in enumerate(articles)
    ]
    assert (
        collect_main_texts(spark, [("http://a.example", page) for page in markup])
        == articles
    )


def test_node_importance_equals_entropy_across_host_pages(spark):
    urls = ["http://a.example/1", "https://user@A.example:8080/2?x", "//a.example#3"]
    pages = table(
        spark,
        [
            (n, url, f"<div id=x>same</div><div id=y>{n}</div>")
            for n, url in enumerate(urls)
        ],
        PAGE_SCHEMA,
    )
    tree = {
        row.node: row[1:] for row in build_style_tree(outline_pages(pages)).collect()
    }
    _, constant_branch, varying_branch = outline_page(
        "a.example", "<div id=x></div><div id=y></div>"
    )[0]
    assert len(tree) == 3
    assert tree[constant_branch.node] == pytest.approx((1, 0, 1 - math.log(3, 4), 4))
    assert tree[varying_branch.node] == pytest.approx((1, 0, 1, 1))


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a&amp;b &lt;i&gt; &#x1F642; &eacute;</p>", "a&b <i> 🙂 é"),
        ("<p> one\n\t two<br>three <b>fo</b>ur</p><p>five", "one two three four five"),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>x<span hidden>y</span>",
            "x",
        ),
        ("<nav><a href=/>home</a></nav><footer>legal</footer>", ""),
        (
            "<nav><a href=/>home</a><article><h1>title</h1><p>never closed</article>",
            "title never closed",
        ),
        (
            "<article><header><h1>t</h1></header><pre>x <span class=comment># y</span></pre></article>",
            "t x # y",
        ),
        (
            "<div><p>long text</p><table><tr><td>a<td><a href=/>b</a></table><ul><li>c</ul></div>",
            "long text a b c",
        ),
        ("no markup at all", "no markup at all"),
    ],
)
def test_extracts_text_from_markup(markup, text):
    assert extract_single_page_text(markup) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    (markup, article), long_text = make_page("semantic", 1), generate_text(1, 300_000)
    cases = [
        (None, markup, article),
        ("not a url", markup, article),
        ("http://x.example", None, ""),
        ("", "", ""),
    ]
    cases += [("http://copies.example", markup, article)] * 30
    cases += [
        ("http://long.example", f"<p>{long_text}", long_text),
        ("http://deep.example", "<div>" * 20_000 + "deep", "deep"),
    ]
    assert collect_main_texts(spark, [case[:2] for case in cases]) == [
        text for _, _, text in cases
    ]
    assert (
        extract_main_text(
            table(spark, [(None, None, "<p>é🙂")] * 2, PAGE_SCHEMA)
        ).collect()
        == [(None, None, "é🙂", 2)] * 2
    )
    assert collect_main_texts(spark, []) == []


def test_extracts_articles_from_full_corpus(spark, small_folder):
    expected = {}
    for row in pq.read_table(f"{small_folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        expected[row["page_id"]] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert {
        row.page_id: row.text
        for row in queries.extract_page_articles(spark, small_folder).collect()
    } == expected
