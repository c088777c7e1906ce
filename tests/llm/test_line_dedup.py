"""Test per-site boilerplate line removal."""

from collections import Counter
from html.parser import HTMLParser
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fluxloom.llm import frames, queries
from fluxloom.llm.line_dedup import BoilerplateConfig, extract_host, strip_boilerplate
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    preserves_colliding_columns,
    get_executed_plan,
    add_colliding_columns,
    write_tables,
)


def run_strip_boilerplate(docs, config):
    return strip_boilerplate(docs, F.col("source"), F.col("doc_id"), config)


def reference_strip_boilerplate(docs, config):
    def get_distinct_lines(text):
        return {line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")} - {""}

    page_counts = Counter(row[3] for row in docs)
    line_counts = Counter(
        (row[3], line) for row in docs for line in get_distinct_lines(row[1])
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if n >= config.min_pages and n / page_counts[key[0]] > config.max_share
    }
    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if (site, line.strip()) not in boilerplate
            ),
        )
        for doc_id, text, _, site, _ in docs
    ]


def test_removes_line_only_from_sites_where_it_exceeds_max_share(spark):
    docs = [
        make_document(
            n, f"menu\nbody {n}\n\n menu\r" if n < 3 else f"body {n}", source="a"
        )
        for n in range(5)
    ]
    docs += [
        make_document(n, f"menu\nbody {n}" if n < 13 else None, source="b")
        for n in range(10, 16)
    ]
    docs += [make_document(n, "menu\nmenu\nmenu", source="c") for n in (20, 21)]
    texts = dict(
        run_strip_boilerplate(make_dataframe(spark, docs), BoilerplateConfig(0.5))
        .select("doc_id", "text")
        .collect()
    )
    assert (texts[0], texts[10], texts[15], texts[20]) == (
        "body 0\n",
        "menu\nbody 10",
        None,
        "menu\nmenu\nmenu",
    )


def test_counting_duplicate_pages_once_preserves_content_and_removes_boilerplate(spark):
    docs = [
        make_document(n, f"menu\nbody {n}" if n < 3 else f"body {n}") for n in range(5)
    ]
    docs = make_dataframe(
        spark,
        docs
        + [make_document(n, "much\ncopied" + " " * (n % 2)) for n in range(10, 30)],
    )
    for copies_count_once, expected in (
        (False, ("menu\nbody 0", "")),
        (True, ("body 0", "much\ncopied")),
    ):
        texts = dict(
            run_strip_boilerplate(
                docs, BoilerplateConfig(copies_count_once=copies_count_once)
            )
            .select("doc_id", "text")
            .collect()
        )
        assert len(texts) == 25 and (texts[0], texts[10]) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_edge_case_rows_match_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng, config = Random(5), BoilerplateConfig()
    texts = [
        "\n".join(f"line {int(rng.paretovariate(0.6))}" for _ in range(6))
        for _ in range(150)
    ]
    docs = [
        make_document(n, text, source=rng.choice(["a", "a", "b", None]))
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    long_text = "\n".join(map(str, range(30_000)))
    docs += [
        docs[0],
        *(
            make_document(None, long_text + suffix, source="long")
            for suffix in ("", "", "\nown")
        ),
    ]
    result = run_strip_boilerplate(
        add_colliding_columns(make_dataframe(spark, docs)), config
    )
    rows = result.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        reference_strip_boilerplate(docs, config)
    )
    assert preserves_colliding_columns(rows) and "Python" not in get_executed_plan(
        result
    )


def test_pages_are_grouped_by_host_and_split_on_block_elements(spark, tmp_path):
    pages = [
        (
            n,
            f"https://News.example.org:443/{n}",
            f"<nav>Home</nav><P>Story <b>{n}</b></P>",
        )
        for n in range(3)
    ]
    pages += [(3, "http://other.example.org/", "<nav>Home</nav>"), (4, None, None)]
    rows = sorted(
        queries.site_boilerplate(spark, write_tables(tmp_path, pages=pages)).collect()
    )
    assert [tuple(rows[n]) for n in (0, 3, 4)] == [
        (0, "news.example.org", "Story 0", 2, 1, 3, 2 / 3),
        (3, "other.example.org", "Home", 1, 0, 1, 2.0),
        (4, None, None, 0, 0, 1, 2.0),
    ]


def strip_html_pages(spark, table_dir, htmls):
    pages = [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows = sorted(
        queries.site_boilerplate(spark, write_tables(table_dir, pages=pages)).collect()
    )
    return [row.text for row in rows]


def test_line_matching_ignores_markup(spark, tmp_path):
    ads = [
        '<div title="a > b">Buy now</div>',
        "<p><b>Buy</b> now<!-- <i>1 -->",
        '<li>Buy now<script>"</p>"</script>',
    ]
    stories = [f"<article><p>1 < {n} > 0</p><br></article>" for n in range(3)]
    assert strip_html_pages(spark, tmp_path, map(str.__add__, ads, stories)) == [
        f"1 < {n} > 0" for n in range(3)
    ]


def test_removes_rotating_ads_and_preserves_duplicate_pages(spark, tmp_path):
    stories = [f"<p>Story {n}</p>" for n in range(240)]
    duplicates = [f'{"<br>" * (n % 2)}<p id="{n}">Much copied</p>' for n in range(100)]
    stories_with_ads = [
        f"<div>Offer {n % 60}</div>{story}" for n, story in enumerate(stories)
    ]
    expected = [f"Story {n}" for n in range(240)] + ["Much copied"] * 100
    assert strip_html_pages(spark, tmp_path, stories_with_ads + duplicates) == expected


def test_strips_multiline_scripts_styles_comments_and_tags(spark, tmp_path):
    hidden_markup = "<script>var id={0};\ntrack('<p>');</script>\n<style>\np {{}}</style><!--\n<p>old {0}</p>\n--><a\nid={0}>"
    htmls = [
        f"{hidden_markup.format(n)}<p>Story {n}</p><script>\nnever closed {n}"
        for n in range(4)
    ]
    assert strip_html_pages(spark, tmp_path, htmls) == [f"Story {n}" for n in range(4)]


class VisibleTextParser(HTMLParser):
    BLOCKS = "address article aside blockquote body br dd div dt footer header li main nav p pre section tr".split()

    def __init__(self, html):
        super().__init__()
        self.text = ""
        self.feed(html.replace("&", "&amp;"))
        self.close()
        self.lines = [
            content
            for line in self.text.split("\n")
            if (content := line.strip(" \t\r\x0b\x0c"))
        ]

    def handle_starttag(self, tag, _=None):
        self.text += "\n" * (
            tag in self.BLOCKS or tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        )

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data


def test_job_matches_html_parser_reference(spark, sample_tables):
    tables = str(Path(sample_tables).with_name("sf0.01"))
    pages = pq.read_table(f"{tables}/pages.parquet").to_pylist()
    parsed_pages = {
        page["page_id"]: (
            urlsplit(page["url"]).hostname,
            VisibleTextParser(page["html"]).lines,
        )
        for page in pages
    }
    distinct_pages = {
        (host, tuple(dict.fromkeys(lines))) for host, lines in parsed_pages.values()
    }
    page_counts = Counter(host for host, _ in distinct_pages)
    line_counts = Counter(
        (host, line) for host, lines in distinct_pages for line in lines
    )
    rows = queries.site_boilerplate(spark, tables).collect()
    for row in rows:
        host, lines = parsed_pages[row.page_id]
        expected = [
            line
            for line in lines
            if line_counts[host, line] < 3
            or line_counts[host, line] <= page_counts[host] / 100
        ]
        assert [
            line.strip(" \t\r") for line in row.text.split("\n") if line
        ] == expected and row.site_pages == page_counts[host]
    assert len(rows) == len(pages) and any(row.n_dropped_lines for row in rows)


def test_extract_host_handles_edge_case_urls(spark):
    hosts = {
        "//user@A.example?x=//b": "a.example",
        "http://[::1]:80/a b": "[::1]",
        "no url": None,
        "file:///x": None,
    }
    assert list(
        spark.range(1).select(*(extract_host(F.lit(url)) for url in hosts)).first()
    ) == list(hosts.values())


def test_empty_input_returns_no_rows(spark):
    assert (
        run_strip_boilerplate(make_dataframe(spark, []), BoilerplateConfig()).collect()
        == []
    )
