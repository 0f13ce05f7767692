"""Test repeat detection against brute-force n-gram counts, and extraction on synthetic sites."""

import html
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import queries
from rainledger.llm.html_blocks import FURNITURE, read_blocks
from rainledger.llm.html_extraction import extract_main_text
from rainledger.llm.suffix_array import count_pages_sharing_run, sort_suffixes
from tests.builders import collect_row_counts, collect_rows
from tests.llm.conftest import PAGES_SCHEMA
from tests.llm.corpus import documents, generate_random_text
from tests.traffic import task_traffic


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=15), max_size=5), st.integers(1, 7)
)
def test_suffix_array_finds_all_ngrams_shared_across_pages(pages, ngram_size):
    pages_by_ngram, expected = defaultdict(set), []
    for page_id, page in enumerate(pages):
        for start in range(len(page) - ngram_size + 1):
            pages_by_ngram[tuple(page[start : start + ngram_size])].add(page_id)
    for page in pages:
        for position in range(len(page)):
            starts = range(max(position - ngram_size + 1, 0), position + 1)
            ngrams = (page[start : start + ngram_size] for start in starts)
            expected.append(
                max(1, *(len(pages_by_ngram[tuple(ngram)]) for ngram in ngrams))
            )

    flat_tokens = sum(pages, [])
    tokens = np.array(flat_tokens, int)
    page_ids = np.array([n for n, p in enumerate(pages) for _ in p], int)
    assert list(count_pages_sharing_run(tokens, page_ids, ngram_size)) == expected
    prefixes = [
        flat_tokens[start : start + ngram_size]
        for start in sort_suffixes(tokens, ngram_size)[0]
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p> a&amp;b\n <b>&#233;</b>c&nbsp;&lt;p&gt;<p>d<br>e",
            ["a&b éc <p>", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            '<p class="ad">buy<p>a<ul><li id="menu">m<li>b</ul><div hidden>h</div>',
            ["a", "b"],
        ),
        (
            '<header>h</header><div class="has-sidebar">a <span class="share">s</span></div>',
            ["a"],
        ),
        ("<div><a>Home</a> | <a>Shop</a></div>see <a>this</a> page", ["see this page"]),
        (
            '<article><header>t</header>a<div id="comments"><article>c</article></div>b',
            [*"tab"],
        ),
        ("</div></p><![bad]>a < b" + "<div>" * 20_000, ["a < b"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_edge_case_markup(markup, expected):
    assert [text for text, zone in read_blocks(markup) if zone != FURNITURE] == expected


@pytest.mark.parametrize("shard_bytes", [2**22, 40_000])
def test_removes_repeated_boilerplate_without_markup_hints(
    spark, as_if_large, shard_bytes
):
    articles = {
        n: [generate_random_text(f"{n} {k}", 40) for k in range(3)] for n in range(120)
    }
    articles[1] = articles[0]
    articles[3] = [*articles[2], "a line added to a copy"]
    rows = []
    for n, paragraphs in articles.items():
        host = "large" if n < 118 else "small"
        blocks = [
            "Home",
            generate_random_text(host, 12),
            paragraphs[0],
            generate_random_text(f"{host} advert {n // 60}", 12),
        ]
        blocks += [*paragraphs[1:], f"{generate_random_text(host + 'foot', 15)} {n}"]
        rows.append(
            (
                n,
                f"https://www.{host}.example/{n}",
                "".join(f"<div>{b}</div>" for b in blocks),
            )
        )
    extracted_df = extract_main_text(
        documents(spark, rows, PAGES_SCHEMA), shard_bytes=shard_bytes
    )
    assert sorted(
        collect_rows(extracted_df.select("page_id", "text", "marked_chars"))
    ) == [(n, "\n".join(paragraphs), 0) for n, paragraphs in articles.items()]


@pytest.mark.parametrize("shard_bytes", [6_000, 300])
def test_sharding_does_not_change_result(spark, shard_bytes):
    notice, quotation, slogan = (
        generate_random_text(seed, 20) for seed in ("notice", "quotation", "slogan")
    )
    pages = [
        (f"<p>{generate_random_text(n, 40)}<p>{notice}", generate_random_text(n, 40))
        for n in range(3)
    ]
    # Of 24 distinct pages, the slogan appears on exactly half and the quotation on one fewer.
    for n in range(3, 23):
        content_blocks = [generate_random_text(n, 40), *[quotation] * (n < 14)]
        blocks = [*content_blocks, *[slogan] * (n > 10)]
        pages.append(
            (f"<article><p>{'<p>'.join(blocks)}</article>", "\n".join(content_blocks))
        )
    pages += [pages[3]] * 12 + [(None, "")] * 3
    rows = [(n, f"http://a.example/{n}", markup) for n, (markup, _) in enumerate(pages)]
    rows.append((len(rows), "http://b.example", pages[0][0]))

    pages_df = documents(spark, rows, PAGES_SCHEMA)
    sharded_rows = sorted(
        collect_rows(extract_main_text(pages_df, shard_bytes=shard_bytes))
    )
    assert [row[2] for row in sharded_rows] == [
        *(t for _, t in pages),
        f"{generate_random_text(0, 40)}\n{notice}",
    ]
    assert sharded_rows == sorted(collect_rows(extract_main_text(pages_df)))


def test_large_host_pages_are_shuffled_once(spark):
    rows = [
        (n, f"http://a.example/{n}", f"<p>{generate_random_text(n, 20)}")
        for n in range(600)
    ]
    with task_traffic(spark) as metrics:
        extracted_rows = collect_rows(
            extract_main_text(documents(spark, rows, PAGES_SCHEMA), shard_bytes=40_000)
        )
    assert [row[2] for row in sorted(extracted_rows)] == [
        generate_random_text(n, 20) for n in range(600)
    ]
    # Each page is shuffled once and its digest twice: to group duplicates, then back to its shard.
    assert metrics["rows_shuffled"] < 4 * len(rows)


def test_removes_only_site_wide_boilerplate_within_articles(spark):
    notice = generate_random_text("notice", 20)
    quotation = generate_random_text("quotation", 60)
    articles = [
        [generate_random_text(n, 30), *[quotation] * (n < 3)] for n in range(10)
    ]
    bodies = (
        f"<article><p>{'<p>'.join(texts)}<p>{notice}</article>" for texts in articles
    )
    rows = [
        (n, "http://a.example", body + generate_random_text(n + 99, 9))
        for n, body in enumerate(bodies)
    ]
    extracted_rows = sorted(
        collect_rows(extract_main_text(documents(spark, rows, PAGES_SCHEMA)))
    )
    assert [row[2] for row in extracted_rows] == list(map("\n".join, articles))


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_random_text(0, 100_000)
    pages = [
        (1, "http://a.example", None, ""),
        (2, None, "", ""),
        (None, "no url", "plain", "plain"),
        (4, "http://b.example", "<nav>only a menu</nav>", ""),
        *[(5, "http://c.example", f"<p>{long_text}", long_text)] * 6,
    ]
    extracted_df = extract_main_text(documents(spark, pages, PAGES_SCHEMA)).select(
        "page_id", "url", "text"
    )
    assert collect_row_counts(extracted_df) == Counter(
        (n, url, text) for n, url, _, text in pages
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*?)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        sorted(row[:4] for row in collect_rows(queries.page_texts(spark, sample_dir)))
        == expected
    )
