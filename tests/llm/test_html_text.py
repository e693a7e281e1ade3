"""Tests for main text extraction across page layouts. All pages, including malformed ones, are synthetic."""

import random
from fractions import Fraction

import pytest

from econlake.llm import html_text
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import frame, rows

FIRST_PARAGRAPH = "The harvest came early this year, and prices, which had risen all spring, fell again within a single week."
SECOND_PARAGRAPH = "Millers, bakers and brewers all gained, though the growers, as ever, complained to anyone who would listen."
UNRELATED_PARAGRAPH = "Something else entirely is said here, at some length, with commas, clauses, asides, and still more words."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, with a long, long title, number {n}</a>'
    for n in range(12)
)

PAGES = {
    "semantic tags": (
        f"<html><head><title>T</title><style>p {{}}</style><script>'</p><p>'</script></head><body><header>{UNRELATED_PARAGRAPH}"
        f"</header><nav><ul>{LINKS}</ul></nav><article><h1>Title</h1>{BODY}<aside><p>{UNRELATED_PARAGRAPH}</aside></article>"
        f"<form><p>{UNRELATED_PARAGRAPH}</p></form><footer>{UNRELATED_PARAGRAPH}</footer>",
        f"Title\n{ARTICLE}",
    ),
    "class names": (
        f'<div id="siteHeader">{UNRELATED_PARAGRAPH}</div><div class="page has-sidebar"><div class="post tag-cookies">{BODY}'
        f'<div class="ad-slot">{UNRELATED_PARAGRAPH}</div></div><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</div></div>'
        f'<p class="cookie_notice">{UNRELATED_PARAGRAPH}',
        ARTICLE,
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights reserved.</div>",
        ARTICLE,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        ARTICLE,
    ),
    "comments outweigh the article": (
        f'<article><p>Short.</article><section id="comments">{f"<article><p>{UNRELATED_PARAGRAPH}</article>" * 20}</section>',
        "Short.",
    ),
    "comments without hints": (
        f'<div class="a">{BODY * 3}</div><div>{f"<div><p>{UNRELATED_PARAGRAPH}</div>" * 5}',
        "\n".join([ARTICLE] * 3),
    ),
    "sibling parts": (
        f'<div><h2>Head</h2><div class="part">{BODY}{BODY}</div><div><ul>{LINKS}</ul></div><div class="part"><p>End.',
        f"Head\n{ARTICLE}\n{ARTICLE}\nEnd.",
    ),
    "uneven sections": (
        f"<article><section>{BODY * 9}</section><section><p>End.",
        f"{ARTICLE}\n" * 9 + "End.",
    ),
    "menu inside the article": (f"<article>{BODY}<ul>{LINKS}</ul></article>", ARTICLE),
    "a form around everything": (
        f'<form><div class="sidebar-left"><main>{BODY}</main></div></form>',
        ARTICLE,
    ),
    "misleading names around the article": (
        f'<div class="content-sidebar-wrap"><article class="post comments-open"><h1>Title</h1>{BODY}</article>'
        f'<div class="sidebar"><article><h2>Teaser</h2><p>{UNRELATED_PARAGRAPH * 9}</article></div></div>',
        f"Title\n{ARTICLE}",
    ),
    "misleading names around a post": (
        f'<div class="content-sidebar-wrap"><div class="post"><h1>Title</h1>{BODY}</div>'
        f'<div class="sidebar"><p>{UNRELATED_PARAGRAPH * 9}</div></div>',
        f"Title\n{ARTICLE}",
    ),
    "a masthead with a content box": (
        f'<div class="masthead"><div class="content"><h1>Site</h1><p>{UNRELATED_PARAGRAPH * 9}</div></div><div>{BODY}</div>',
        ARTICLE,
    ),
    "sections named like furniture": (
        f'<article>{BODY}<section id="discussion"><h2>Talk</h2><p>{FIRST_PARAGRAPH}</section><div class="share">{UNRELATED_PARAGRAPH}</div>'
        f'<section id="related-work"><div><p>{SECOND_PARAGRAPH}</section><section id="social-protection"><p>{FIRST_PARAGRAPH}</section>'
        f'<div class="related"><p>{UNRELATED_PARAGRAPH}<ul>{LINKS}</div><div class="comments">{f"<p>{UNRELATED_PARAGRAPH}" * 9}</div></article>',
        f"{ARTICLE}\nTalk\n{ARTICLE}\n{FIRST_PARAGRAPH}",
    ),
    "names inside a sentence or on a row": (
        f'<div>{BODY}<span class="ad">Buy!</span><p>It rose to <span class="share-price">42</span> by <b class="alert">'
        'noon</b>.<table><tr class="header"><td>Year<tr><td>2020',
        f"{ARTICLE}\nIt rose to 42 by noon.\nYear\n2020",
    ),
    "a misnamed wrapper and no headline": (
        f'<div class="content-sidebar-wrap"><article><h2>Title</h2>{BODY}</article></div><div>All rights reserved.',
        f"Title\n{ARTICLE}",
    ),
    "two headlines": (
        f'<h1>Site</h1><article class="post comments-open"><h1>Title</h1>{BODY}',
        f"Title\n{ARTICLE}",
    ),
    "an empty title in a picture": (
        f"<svg><title /></svg><article>{BODY}</article>",
        ARTICLE,
    ),
    "an unclosed header": (
        f"<header><h1>Site</h1><ul>{LINKS}</ul><article>{BODY}</article><footer>{UNRELATED_PARAGRAPH}",
        ARTICLE,
    ),
    "a form around a plain page": (
        f"<form><div><ul>{LINKS}</ul></div><div>{BODY}</div></form>",
        ARTICLE,
    ),
    "nothing but an advert": (
        f'<div class="ad"><p>{UNRELATED_PARAGRAPH}</div><article></article>',
        "",
    ),
    "a tie": (
        f"<div><div><p>One, two.</div></div><div><ul>{LINKS}</ul></div><div><div><p>Six, ten.",
        "One, two.",
    ),
    "padded number": (f"<p>a&#{'0' * 5_000}66;", "aB"),
    "lists, quotes and cells": (
        f"<div>{BODY}<ul><li>a<li>b<ol><li>c</ol></ul><blockquote>d</blockquote><table><tr><th>e<td>f</table></div>",
        f"{ARTICLE}\na\nb\nc\nd\ne\nf",
    ),
    "inline markup": (
        '<p> un<b>brok</b>en \n\t<a href="/">link</a>&nbsp;&lt;p&gt; &amp;amp; &#x1D6FD;&eacute;<!-- no --> 1 < 2 &am',
        "unbroken link <p> &amp; 𝛽é 1 < 2 &am",
    ),
    "hidden parts": (
        f'<div>{BODY}<p hidden>{UNRELATED_PARAGRAPH}<p style="display: none">{UNRELATED_PARAGRAPH}</p><noscript>{UNRELATED_PARAGRAPH}',
        ARTICLE,
    ),
    "broken markup": (
        f"</div><![odd]><article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></article><footer>{UNRELATED_PARAGRAPH}",
        ARTICLE,
    ),
    "oddly closed comments": (
        f"<div><!--><p>{FIRST_PARAGRAPH}<!---><!-- {UNRELATED_PARAGRAPH} --!><p>{SECOND_PARAGRAPH}</div>",
        ARTICLE,
    ),
    "stray end tags": (
        f"<div>{FIRST_PARAGRAPH}</p>{SECOND_PARAGRAPH}</br>End.</div>",
        f"{ARTICLE}\nEnd.",
    ),
    "unclosed link": (
        f'<p><a href="/1">One <a href="/2">two</a> {FIRST_PARAGRAPH}',
        f"One two {FIRST_PARAGRAPH}",
    ),
    "fallbacks": (
        f"<div>{BODY}<object>{UNRELATED_PARAGRAPH}</object><noembed>{UNRELATED_PARAGRAPH}</noembed><datalist><option>{UNRELATED_PARAGRAPH}",
        ARTICLE,
    ),
    "hidden in capitals": (
        f'<div>{BODY}<p style="DISPLAY:\tNONE">{UNRELATED_PARAGRAPH}',
        ARTICLE,
    ),
    "bare text": ("just text", "just text"),
    "no article": (
        f"<nav>{UNRELATED_PARAGRAPH}</nav><footer>{UNRELATED_PARAGRAPH}</footer>",
        "",
    ),
    "only links": (f"<ul>{LINKS}</ul>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "endless number": (f"<p>a&#{'9' * 5_000};", "a�"),
    "very deep": ("<div><span>" * 20_000 + BODY + "</p>" * 20_000, ARTICLE),
    "very long": (f"<div>{BODY * 20_000}</div>", "\n".join([ARTICLE] * 20_000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = frame(
        spark,
        "name string, html string",
        [(name, html) for name, (html, _) in PAGES.items()],
    )
    return {
        name: values
        for name, *values in rows(
            html_text.extract_main_text(pages_df), "name", "text", "n_chars"
        )
    }


@pytest.mark.parametrize("name", PAGES)
def test_extract_main_text(extracted, name):
    assert extracted[name] == [PAGES[name][1], len(PAGES[name][1])]


def test_best_container_matches_recursive_scorer_on_random_trees():
    """Each tree is a list of subtrees and paragraphs, where a paragraph is a `(text, is_link)` tuple."""
    rng, tie_count = random.Random(1), 0

    def generate_tree(depth: int) -> list:
        texts = rng.choices(
            ["Yes.", FIRST_PARAGRAPH, UNRELATED_PARAGRAPH * 4], k=rng.randint(1, 3)
        )
        return [
            (
                generate_tree(depth - 1)
                if rng.random() < depth / 6
                else (text, rng.random() < 0.2)
            )
            for text in texts
        ]

    def render_html(node: list | tuple) -> str:
        if isinstance(node, list):
            return f"<div>{''.join(map(render_html, node))}</div>"
        return f"<p><a href=x>{node[0]}</a></p>" if node[1] else f"<p>{node[0]}</p>"

    def flatten_paragraphs(tree: list, level: int = 0) -> list[tuple]:
        return sum(
            (
                (
                    flatten_paragraphs(node, level + 1)
                    if isinstance(node, list)
                    else [(*node, level)]
                )
                for node in tree
            ),
            [],
        )

    def score_containers(tree: list) -> list[Fraction]:
        score, total_chars, non_link_chars = 0, 0, 0
        for text, is_link, level in flatten_paragraphs(tree):
            paragraph_score = (
                min(Fraction(len(text), 25), 1)
                + min(len(text) // 100, 3)
                + text.count(",")
            )
            score += (
                paragraph_score / Fraction([1, 2, 6, 9, 12][level]) if level < 5 else 0
            )
            total_chars = total_chars + len(text)
            non_link_chars = non_link_chars + (0 if is_link else len(text))
        return sum(
            (score_containers(node) for node in tree if isinstance(node, list)),
            [score * Fraction(non_link_chars, total_chars)],
        )

    for _ in range(400):
        body = generate_tree(6)
        page, expected = html_text._ParsedPage(
            "".join(map(render_html, body))
        ), score_containers(body)
        containers = [
            element for element in page.elements if element.tag in ("body", "div")
        ]
        assert containers.index(html_text._find_best_container(page)) == expected.index(
            max(expected)
        )
        tie_count += expected.count(max(expected)) > 1
    assert tie_count > 20


def test_extract_visible_text_keeps_navigation_and_drops_scripts(spark):
    pages_df = frame(
        spark,
        "html string",
        [("<title>t</title><nav><a href=x>Home</a></nav><script>s</script><p>Body",)],
    )
    assert rows(html_text.extract_visible_text(pages_df), "text") == [("Home\nBody",)]


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = frame(spark, "html binary", [(b"<p>caf\xe9",)]).selectExpr(
        "CAST(html AS string)"
    )
    assert rows(html_text.extract_main_text(pages_df), "text") == [
        ("caf\N{REPLACEMENT CHARACTER}",)
    ]


def test_malformed_html_yields_non_empty_whitespace_normalized_lines(spark):
    rng = random.Random(0)
    tags = "p div li td tr table article main nav form a b script br h1 body".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        *'<>&"\n\0',
        "<![",
        "<!--",
        "-->",
        "<?",
    ]
    fragments += [
        "<span class=ad>",
        "<a href>",
        "<div class>",
        "<div/>",
        *["some, words "] * 15,
    ]
    pages_df = frame(
        spark,
        "html string",
        [("".join(rng.choices(fragments, k=40)),) for _ in range(1_500)],
    )
    lines = [
        line
        for (text,) in rows(html_text.extract_main_text(pages_df), "text")
        if text
        for line in text.split("\n")
    ]
    assert len(lines) > 1_000
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        frame(
            spark, "page_id long, url string, html string", [(None, None, "<p>a")] * 2
        ),
        "text",
    )
    result = html_text.extract_main_text(pages_df).toArrow()
    assert (
        rows(result, "page_id", "url", "text", "n_chars") == [(None, None, "a", 1)] * 2
    )
    assert_conflicting_columns_preserved(result)
    assert rows(html_text.extract_main_text(pages_df.limit(0))) == []
