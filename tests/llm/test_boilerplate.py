"""Tests for per-host boilerplate line removal. All URLs are synthetic."""

import random
from collections import Counter

from econlake.llm import boilerplate
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import frame, rows

PAGE_SCHEMA = "page_id long, url string, text string"


def test_drop_boilerplate_matches_brute_force(spark):
    rng = random.Random(0)
    line_pool = [f"line {n}" for n in range(40)]
    weights = [1 / (1 + n) for n in range(40)]
    hosts = rng.choices(
        ["hot", *(f"site{n}" for n in range(25))], [12, *[1] * 25], k=300
    )
    sampled_lines = [rng.choices(line_pool, weights, k=rng.randrange(6)) for _ in hosts]
    texts = [
        [rng.choice([line, line, f" {line}\r", ""]) for line in lines]
        for lines in sampled_lines
    ]

    pages_per_host = Counter(hosts)
    line_counts = Counter(
        (host, line)
        for host, lines in zip(hosts, texts)
        for line in set(map(str.strip, lines)) - {""}
    )
    frequent_lines = {
        key
        for key, count in line_counts.items()
        if count >= 2 and count / pages_per_host[key[0]] > 0.25
    }
    retained_lines = [
        [line for line in lines if (host, line.strip()) not in frequent_lines]
        for host, lines in zip(hosts, texts)
    ]

    input_rows = [
        (n, f"https://{host}.example/{n}", "\n".join(texts[n]))
        for n, host in enumerate(hosts)
    ]
    cleaned_df = boilerplate.drop_boilerplate(
        frame(spark, PAGE_SCHEMA, input_rows).repartition(4), max_share=0.25
    )
    expected = [
        (n, "\n".join(lines), len(texts[n]) - len(lines))
        for n, lines in enumerate(retained_lines)
    ]
    assert rows(cleaned_df, "page_id", "text", "n_dropped") == expected
    assert 20 < len(frequent_lines) < len(line_counts)


def test_keeps_lines_at_threshold_or_on_another_host(spark):
    texts = ["over\nat"] * 3 + ["over\nonce\nonce\nonce\nonce"] + [None] * 6
    input_rows = [(n, "http://a.example", text) for n, text in enumerate(texts)] + [
        (10, "http://b.example", "over")
    ]
    pages_df = frame(spark, PAGE_SCHEMA, input_rows)
    cleaned = rows(
        boilerplate.drop_boilerplate(pages_df, max_share=0.3),
        "page_id",
        "text",
        "n_lines",
    )
    assert [row[1:] for row in cleaned] == [
        *[("at", 2)] * 3,
        (texts[3][5:], 5),
        *[(None, 0)] * 6,
        ("over", 1),
    ]


def test_drops_only_shared_lines_on_two_page_host(spark):
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(n, "http://a.example", f"menu\nown {n}") for n in range(2)],
    )
    assert rows(boilerplate.drop_boilerplate(pages_df), "text") == [
        ("own 0",),
        ("own 1",),
    ]


def test_extract_host(spark):
    expected_hosts = {
        "HTTPS://user@WWW.Site.example.:8080/a?b#c": "site.example",
        "//blog.site.example?to=http://other.example": "blog.site.example",
        "http://site.example/a b|c@d": "site.example",
        "http://[::1]:80/": "[::1]",
        "/relative": None,
        "file:///here": None,
        None: None,
    }
    urls_df = frame(spark, "url string", [(url,) for url in expected_hosts])
    assert (
        dict(rows(urls_df.select("url", boilerplate.extract_host("url"))))
        == expected_hosts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(map(str, range(100_000)))
    input_rows = [(None, "http://a.example", long_text)] * 2 + [
        (1, "http://a.example", f"{long_text}\nown")
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGE_SCHEMA, [*input_rows, *[(2, None, "x")] * 3, (3, "", "")]),
        "host",
        "places",
    )
    cleaned = boilerplate.drop_boilerplate(pages_df).toArrow()
    assert rows(cleaned, "page_id", "host", "text", "n_dropped") == [
        *[(None, "a.example", "", 100_000)] * 2,
        (1, "a.example", "own", 100_000),
        *[(2, None, "x", 0)] * 3,
        (3, None, "", 0),
    ]
    assert_conflicting_columns_preserved(cleaned)
    assert rows(boilerplate.drop_boilerplate(pages_df.limit(0))) == []
