import html
import re

import pyarrow.parquet as pq
import pytest

from tastemap.llm import queries
from tastemap.llm.html_blocks import HtmlBlockParser, Zone
from tastemap.llm.main_text import extract_main_text
from tastemap.sources.tables import create_small_table, table_path
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import rows, sample_data

BOILERPLATE_NOTICE = (
    "All of this site is made up for the test and belongs to nobody at all."
)


def pages(spark, data):
    return with_conflicting_columns(
        create_small_table(spark, data, "page_id long, url string, html string")
    )


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    body = "<div><i>Tell a friend</i></div>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    return f"<html><body><div><ul><li>Home<li>News<li>Shop</ul></div>{body}<div>{BOILERPLATE_NOTICE}</div>"


@pytest.mark.parametrize("shard_bytes", [10**7, 1000])
def test_detects_per_host_boilerplate_from_frequency_alone(spark, shard_bytes):
    articles = {
        i: (generate_text(i, 30), generate_text(1000 + i, 20)) for i in range(300)
    }
    articles |= {i: (generate_text(i, 30), generate_text(5000, 60)) for i in range(4)}
    data = [
        (i, f"https://Big.example.org:8/{i}", make_non_semantic_page(*a))
        for i, a in articles.items()
    ]
    data += [
        (400 + i, "http://big.example.org/", make_non_semantic_page(*articles[9]))
        for i in range(99)
    ]
    data += [(600, "http://other.example.org/", f"<p>{BOILERPLATE_NOTICE}<p>0")]
    data += [(601, "http://other.example.org/b", "<h2>Unrelated</h2>")]

    actual = extract_main_text(pages(spark, data), shard_bytes=shard_bytes)
    expected = {i: "\n\n".join(article) for i, article in articles.items()}
    expected |= {400 + i: expected[9] for i in range(99)}
    expected |= {600: f"{BOILERPLATE_NOTICE}\n\n0", 601: "Unrelated"}
    assert dict(rows(actual, "page_id", "text")) == expected


def test_removes_section_notice_by_exact_count_across_shards_of_large_host(spark):
    common, rare, duplicated, banner = (
        generate_text(-seed, 30) for seed in range(9001, 9005)
    )
    articles = {i: [generate_text(i, 20)] for i in range(3000)}
    articles |= {i: [generate_text(i, 20), rare] for i in range(100, 199)}
    articles |= {i: [f"{duplicated} edit{i}"] for i in range(200, 320)}
    notices = {i: [common] for i in range(100)} | {i: [banner] for i in range(200, 900)}
    bodies = [
        make_non_semantic_page(*articles[i], *notices.get(i, [])) for i in articles
    ]
    data = [
        (i, f"http://example.org/{i}", body)
        for i, body in enumerate([*bodies, bodies[100]])
    ]

    actual = dict(
        rows(extract_main_text(pages(spark, data), shard_bytes=1000), "page_id", "text")
    )
    assert sum(common in text for text in actual.values()) == 0
    assert actual == {
        i: "\n\n".join(a) for i, a in (articles | {3000: articles[100]}).items()
    }


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_page(i):
        quote = f"<p>{generate_text(77, 60)}" if i < 5 else ""
        return f"<div>{generate_text(-i, 9)}</div><article><p>{generate_text(i, 20)}{quote}<p>{BOILERPLATE_NOTICE}</article>"

    data = [(i, f"http://example.org/{i}", make_page(i)) for i in range(1, 11)]
    actual = dict(rows(extract_main_text(pages(spark, data)), "page_id", "text"))
    assert (actual[1], actual[9]) == (
        f"{generate_text(1, 20)}\n\n{generate_text(77, 60)}",
        generate_text(9, 20),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    data = [
        (1, None, None),
        (2, "no host", "<p>caf&eacute; &#x1D11E;"),
        (3, "http://a.example/", ""),
        (4, "http://a.example/", "<div>" * 5000 + long_text + "</span>" * 5000),
        *[(5, "http://b.example/", "<p>twice")] * 2,
        (None, "http://b.example/", "<p>nameless"),
        (6, "http://c.example/", None),
        (7, "http://c.example/", None),
    ]
    assert rows(
        extract_main_text(pages(spark, data)), "page_id", "text", "n_chars"
    ) == [
        (1, "", 0),
        (2, "café 𝄞", 6),
        (3, "", 0),
        (4, long_text, len(long_text)),
        (5, "twice", 5),
        (6, "", 0),
        (7, "", 0),
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a<b>b</b> c<br>d\n e<p>1 < 2 &amp;amp;", ["ab c d e", "1 < 2 &amp;"]),
        (
            "<script>var t='</p>x'</script><!-- <p>no --><p title='a>b'>yes<style>p{}",
            ["yes"],
        ),
        (
            "<nav>a</nav><div class='top-ad'>b</div><form>c</form><p class=download>d",
            ["d"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar>a<span hidden>b</span>c</div>",
            ["ac"],
        ),
        (
            "<article><header><h1>a</h1>b</header>c<div id=comments><article>d",
            ["a", "c"],
        ),
        (
            "<ul><li><a href=x>menu</a><li>text with <a href=y>a</a> link</ul>",
            ["text with a link"],
        ),
    ],
)
def test_parser_extracts_content_blocks(page, expected):
    assert [
        b.text for b in HtmlBlockParser().blocks(page) if b.zone != Zone.CHROME
    ] == expected


def test_extracts_article_text_from_sample_pages(spark):
    data_dir = sample_data("sf0.01")
    expected = {}
    for page in pq.read_table(table_path(data_dir, "pages")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    assert (
        dict(rows(queries.page_texts(spark, data_dir), "page_id", "text")) == expected
    )
