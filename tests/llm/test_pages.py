"""Tests for main-text extraction. All sites, articles and reader comments are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache
from html import unescape
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scorebook.llm.article import extract_main_lines
from scorebook.llm.corpus import read_corpus
from scorebook.llm.markup import Outline
from scorebook.llm.pages import (
    longest_common_subsequence,
    extract_main_text,
    page_main_texts,
)
from tests.builders import make_df, values
from tests.llm.samples import generate_text

LINES = st.lists(st.integers(0, 4), max_size=20)
TAGS = '<p> </p> <div> </div> <b> </b> <li> <a> <h1> <article> <nav> <br> <script> <!-- <td <button> > " = &'.split()


def make_pages_df(rows: list[tuple]):
    df = make_df(
        "page_id long, url string, html string",
        [dict(zip(("page_id", "url", "html"), row)) for row in rows],
    )
    return df.withColumns(
        {name: lit(1) for name in ("text", "host", "shared", "block", "previous")}
    )


@settings(deadline=None)
@given(LINES, LINES)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    pairs = longest_common_subsequence(np.array(left), np.array(right))
    assert len(pairs) == lcs_length(0, 0) and all(left[i] == right[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp;\n <b>b</b>c &#233;&lt;i&gt;</p><p> </p>1 < 2",
            ["a & bc é<i>", "1 < 2"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script ><style>p{}</style><!-- <p>c</p> --><p title="a>b">d',
            ["d"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p><b>e<br><p>f",
            list("abcdef"),
        ),
        (
            "<header><h1>Site</h1></header><p>a<button>Like</button></p><form><p>b</p></form><p hidden>c</p>",
            ["a"],
        ),
        (
            '<article><header><h1>a</h1><p>by b</p></header><p>c</p><div class="adSlot">d</div></article>e',
            ["a", "c"],
        ),
        (
            '<div class="has-sidebar"><h1>a</h1><p>b c d</p><div id="sidebar">e</div></div>',
            ["a", "b c d"],
        ),
        (
            '<article>a</article><div class="comments"><article>b c d e f g</article></div>',
            ["a"],
        ),
        (
            "<div>x</div><div><h1>a</h1><div><p>b c d</p><p><a>e</a></p></div></div><div>y</div>",
            ["a", "b c d", "e"],
        ),
        ("<table><tr><td><p>x<p>y<td><h1>a</h1><p>b c d</table>", ["a", "b c d"]),
        (
            "<h1>a</h1><section><h2>b</h2><p>c c c</p></section><section><p>d<p>e</section>x",
            ["a", "b", "c c c", *"de"],
        ),
        (
            "<div><h1>a</h1><p>b c</p></div><div><div><p>Ann</p><p>a longer comment</p></div></div>",
            ["a", "b c"],
        ),
        (
            "<div><h1>a</h1><ul><li>b<li>c</ul><ul><li><a>x</a><li><a>y</a></ul></div>",
            list("abc"),
        ),
        ("<p>cut off <a hre", ["cut off"]),
        (
            '<article><p>at <span class="share-price">42</span> <i class="comment">now</i></article>',
            ["at 42 now"],
        ),
        (
            '<article class="post tag-social"><h2>a</h2><p>b</p></article><div>c</div>',
            ["a", "b"],
        ),
        (
            '<article><p>a</p><section id="related-work"><h2 id="social-history">b</h2><p>c</article>',
            list("abc"),
        ),
        (
            '<div><h2 id="comments">a</h2><p>b</p><section id="related-work"><p>c<p>d</section></div>',
            list("abcd"),
        ),
        (
            "<article><p>a</p><ul><li><a>b</a></ul><table><tr><td><a>c</a></table></article>",
            list("abc"),
        ),
        (
            '<p>a</p><p>b</p><div class="acme-footer">a much longer footer</div>',
            ["a", "b"],
        ),
    ],
)
def test_page_without_neighbour_uses_markup_heuristics(html, expected):
    assert extract_main_lines(Outline(html), set()) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from([*TAGS, "x", " "])), st.sets(st.integers(0, 5)))
def test_handles_malformed_html(fragments, shared_indices):
    assert all(
        line and line == line.strip()
        for line in extract_main_lines(Outline("".join(fragments)), shared_indices)
    )


def test_page_diff_removes_unmarked_template_and_keeps_shared_article_lines(spark):
    def make_flat_html(section: str, seed: int) -> str:
        return f"<p>Welcome to {section}</p><p>{generate_text(30, seed)}</p><p>More from {section}</p><p>{generate_text(9, -seed)}"

    def make_article_html(*lines: str) -> str:
        body = "".join(f"<p>{line}</p>" for line in lines)
        return f'<div>Our site</div><article>{body}<div class="x7">Tell your friends</div></article>'

    long_article_lines = [generate_text(3, i) for i in range(20_000)]
    sections = dict(enumerate(["sport", "arts"] * 6, 1))
    rows = [
        *(
            (
                page_id,
                f"https://Flat.test/{name}/{page_id}",
                make_flat_html(name, page_id),
            )
            for page_id, name in sections.items()
        ),
        (20, "http://blog.test/a", make_article_html("Same title", "first")),
        (21, "http://blog.test:80/b?page=2", make_article_html("Same title", "second")),
        (22, "http://blog.test/c#top", make_article_html(*long_article_lines)),
        (30, "http://copies.test/a", "<nav>Menu</nav><p>copied</p>"),
        (31, "http://copies.test/a", "<nav>Menu</nav><p>copied</p>"),
        *[
            (40, None, "<p>no url</p>"),
            (41, "", ""),
            (42, "http://empty.test/", None),
            (None, "x", "no id"),
        ],
        *[
            (43, "?", "<p>twice</p>"),
            (43, "?", "<p>twice</p>"),
            (44, "deep", "<div>" * 5000 + "deep"),
        ],
    ]
    expected = {
        page_id: f"{generate_text(30, page_id)}\n{generate_text(9, -page_id)}"
        for page_id in sections
    }
    expected |= {
        20: "Same title\nfirst",
        21: "Same title\nsecond",
        22: "\n".join(long_article_lines),
        30: "copied",
        31: "copied",
    }
    expected |= {40: "no url", 41: "", 42: "", 43: "twice", 44: "deep"}
    actual = values(
        extract_main_text(make_pages_df(rows)), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in expected.items()]


def test_unmarked_boilerplate_removal_matches_nearest_page_diff(spark):
    rng, pages_by_host = random.Random(4), {}
    for page_id in range(60):
        host = f"site{page_id % 3}.test"
        section = rng.choice(["arts", "news/local", "news/world", "sport"])
        content_lines = [generate_text(30, f"{page_id} {i}") for i in range(3)]
        lines = [
            f"{host} {section}",
            content_lines[0],
            f"More {section}",
            *content_lines[1:],
            "We use cookies.",
            f"Copyright {host}",
        ]
        pages_by_host.setdefault(host, []).append(
            (f"/{section}/{rng.randrange(10**6)}", page_id, lines)
        )

    rows, expected = [], []
    for host, pages in pages_by_host.items():
        pages.sort()
        for pos, (path, page_id, lines) in enumerate(pages):
            neighbours = [
                page for page in pages[max(pos - 1, 0) : pos + 2] if page[1] != page_id
            ]
            _, _, template = max(
                neighbours, key=lambda page: len(commonprefix([path, page[0]]))
            )
            rows.append(
                (
                    page_id,
                    f"http://{host}{path}",
                    f"<div class=content><p>{'<p>'.join(lines)}</div>",
                )
            )
            expected.append(
                (page_id, "\n".join(line for line in lines if line not in template))
            )
            assert (
                extract_main_lines(Outline(rows[-1][2]), set()) == lines
                and "cookies" not in expected[-1][1]
            )
    assert values(extract_main_text(make_pages_df(rows)), "page_id", "text") == sorted(
        expected
    )


def test_near_duplicate_neighbour_is_not_treated_as_template():
    lines = [generate_text(30, i) for i in range(6)]
    assert (
        extract_main_lines(
            Outline(f"<div>Our site</div><div><p>{'<p>'.join(lines)}</div>"),
            set(range(6)),
        )
        == lines
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df([])).isEmpty()


def test_extracts_article_text_from_corpus_pages(spark, medium_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = values(read_corpus(spark, medium_dir, "pages"), "page_id", "url", "html")
    actual = values(page_main_texts(spark, medium_dir), "page_id", "url", "text")
    assert actual == [
        (page_id, url, extract_article_text(html)) for page_id, url, html in pages
    ]
