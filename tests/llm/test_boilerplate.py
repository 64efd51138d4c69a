import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barrelbook.llm.boilerplate import extract_page_text, strip_boilerplate
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, with_clashing_columns
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id long, host string, text string"


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_drops_lines_by_per_host_page_frequency(request, session):
    rng = random.Random(3)
    lines = ["", "menu", " menu\r", "Menu", *(f"line {n}" for n in range(12))]
    hosts = ["huge"] * 200 + ["small"] * 10 + ["tiny"] * 2 + [None] * 5
    rows = [
        (n, host, "\n".join(rng.choices(lines, k=5))) for n, host in enumerate(hosts)
    ]
    rows += [*rows[:3], (0, "huge", "menu\n" * 50_000)]
    rows += [(None, "huge", text) for text in EDGE_CASE_TEXTS]

    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in {line.strip() for line in (text or "").split("\n")}
        if host and line
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= 3 and n > pages_per_host[key[0]] * 0.3
    }
    expected = []
    for page_id, host, text in rows:
        page_lines = text.split("\n") if text else []
        content_lines = [
            line for line in page_lines if (host, line.strip()) not in boilerplate
        ]
        expected.append(
            (
                page_id,
                host,
                "\n".join(content_lines),
                len(page_lines),
                len(page_lines) - len(content_lines),
            )
        )
    assert {("huge", "menu")} < boilerplate and len(boilerplate) < 20

    pages = create_df(request.getfixturevalue(session), PAGES_SCHEMA, rows)
    assert_rows(strip_boilerplate(pages, max_share=0.3, min_pages=3), expected)


def test_preserves_extra_columns(spark):
    pages = with_clashing_columns(create_df(spark, PAGES_SCHEMA, [(1, "a", "x\ny")]))
    cleaned = strip_boilerplate(
        pages.withColumns({"n_lines": F.lit("old"), "cleaned": F.lit(1)})
    )
    assert cleaned.columns == [*pages.columns, "n_lines", "cleaned", "n_dropped"]
    assert_rows(
        cleaned.select("text", "row", "n_lines", "cleaned"), [("x\ny", "row", 2, 1)]
    )


def test_extracts_host_and_visible_text(spark):
    html = (
        '<!DOCTYPE html><script>var t="</p>";</script><style>p{}</style>'
        '<UL><li><a href="/">Home</a>'
        "</li></UL><!-- <p>ad</p> --><p>1 < 2 &amp;\n <b>bo</b>ld<br>&lt;p&gt;<script>cut off"
    )
    pages = [
        (1, "HTTPS://user@Blog.Example.org:8080/a?b=//c", html),
        (2, "not a link", None),
        (None, None, "<" * 100_000),
    ]
    assert_rows(
        extract_page_text(create_df(spark, SCHEMAS["pages"], pages)),
        [(1, "blog.example.org", "Home\n1 < 2 & bold\n<p>"), (2, None, ""), pages[2]],
    )
