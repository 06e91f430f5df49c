"""Tests for HTML text extraction. All pages, including their ads, comments and malformed markup, are synthetic."""

from functools import cache

import hypothesis
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from restframe.llm.extraction import extract_text, longest_common_subsequence
from restframe.llm.page_lines import extract_page_lines
from tests.llm.made_up import prose
from tests.support.tables import collect_sorted

sequences = st.lists(st.integers(0, 4), max_size=25)


@hypothesis.settings(deadline=None, database=None)
@given(sequences, sequences)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return (
            lcs_length(i + 1, j + 1) + 1
            if a[i] == b[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    left, right = longest_common_subsequence(
        np.array(a, np.uint64), np.array(b, np.uint64)
    )
    assert len(left) == lcs_length(0, 0) and [a[i] for i in left] == [
        b[j] for j in right
    ]
    assert (np.diff(left) > 0).all() and (np.diff(right) > 0).all()


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>one\n <b>tw</b>o<br>three&nbsp;&#x26;&eacute; &lt;p&gt;<p>1 < 2",
            ["one two three &é <p>", "1 < 2"],
        ),
        (
            '<script>"</p>"</script><!-- <p>no --><style>p{}</style><p title="a > b">yes<svg/></p>',
            ["yes"],
        ),
        (
            "<header>Site</header><nav>Menu</nav><div>text</div><form>Join</form><footer>©</footer>",
            ["text"],
        ),
        (
            '<div class="has-sidebar">text<div id="cookie-notice">OK?</div><p hidden>no</div>',
            ["text"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/a">About</a></div><p>See <a href="/x">this</a>.',
            ["See this."],
        ),
        (
            "<div>Teaser</div><article><header><h1>Title</h1></header><li>a<li>b</article>",
            ["Title", "a", "b"],
        ),
        (
            '<main><p>text</p><div class="comments"><article>Me too</article></div></main><p>End',
            ["text"],
        ),
        ('<p>before <span class="ad">Buy!</span> after</i></p>', ["before after"]),
    ],
)
def test_extracts_candidate_content_lines_from_markup(markup, expected):
    assert [
        line.text for line in extract_page_lines(markup) if line.possible
    ] == expected


def test_page_diffing_removes_boilerplate_without_semantic_markup(spark, settings):
    def make_page(host, section, *paragraphs):
        blocks = [
            f"Welcome to {host}",
            f"More from {section}",
            *paragraphs,
            f"Tell us about {section}",
            "Imprint",
        ]
        return "".join(f"<div>{block}</div>" for block in blocks)

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = []
    for host, section, n_pages in (
        ("big", "news", 60),
        ("big", "sport", 2),
        ("small", "news", 2),
    ):
        for n in range(n_pages):
            paragraphs = prose(f"{host}{section}{n}", 30), prose(
                f"{n}{host}{section}", 9
            )
            url = f"{'http' if n % 2 else 'HTTPS'}://{host}.example/{section}/{n}#top"
            rows.append(
                (url, make_page(host, section, *paragraphs), "\n\n".join(paragraphs))
            )
    mirrored_page = "<p>The same article</p><p>twice</p>", "The same article\n\ntwice"
    rows += [
        ("http://m.example/a", *mirrored_page),
        ("http://m.example/a?ref=b", *mirrored_page),
        (None, *mirrored_page),
        rows[0],
    ]
    for n in (1, 2):
        article = f"<article><p>{prose(n)}</p><p>A shared quotation</p><div>Print this</div></article>"
        rows.append(
            (f"http://marked.example/{n}", article, f"{prose(n)}\n\nA shared quotation")
        )

    pages_df = spark.createDataFrame(
        rows, "url string, html string, shared string"
    ).selectExpr("*", "1 AS text")
    assert collect_sorted(extract_text(pages_df), "shared", "text") == sorted(
        (row[2], row[2]) for row in rows
    )
