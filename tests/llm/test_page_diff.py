"""Tests for diff-based boilerplate removal on synthetic sites.

Line alignment is checked against the standard dynamic-programming LCS algorithm.
"""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazeline.llm.html_lines import LineRole, extract_page_lines
from hazeline.llm.page_diff import longest_common_subsequence, extract_main_text
from hazeline.llm.queries import page_texts

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINES = st.lists(st.integers(0, 4), max_size=40)


def build_plain_page(section, *lines):
    """Build a page with no semantic markup to distinguish the template from the article."""
    blocks = [
        f"Welcome to the {section} pages of this site, updated daily",
        *lines,
        "Goodbye",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def build_article_page(lines):
    return f"<article><p>{'<p>'.join(lines)}</article>"


def collect_main_texts(pages_df):
    return {row.page_id: row.text for row in extract_main_text(pages_df).collect()}


@given(LINES, LINES)
def test_alignment_is_longest_common_subsequence(lines, other_lines):
    lcs_lengths = [0] * (len(other_lines) + 1)
    for line in lines:
        prev_lengths = list(lcs_lengths)
        for n, other_line in enumerate(other_lines):
            lcs_lengths[n + 1] = (
                prev_lengths[n] + 1
                if line == other_line
                else max(prev_lengths[n + 1], lcs_lengths[n])
            )
    indices = longest_common_subsequence(lines, other_lines)
    remaining = iter(other_lines)
    assert len(indices) == lcs_lengths[-1] and indices == sorted(set(indices))
    assert all(lines[index] in remaining for index in indices)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<title>x</title><style>x</style><script>'</p>'</script><p>a", ["a"]),
        ("<p>a &amp;\n b<b>c<br>d<p>&#233;", ["a & bc d", "é"]),
        (
            "<div id=ads>x<article><h1>a</h1><h2 id=search>b</h2><p class=ad>x<p>c",
            ["a", "b", "c"],
        ),
        (
            "<nav><li>x</nav><div class='sideAd'>x</div><p>a<footer>x</footer><!-- x -->",
            ["a"],
        ),
        (
            "x<article><header><h1>a</h1>x</header>b<article>x</article></article>x",
            ["a", "b"],
        ),
        (
            "<ul><li class=promo>x<li>a<li><a href=/>x</a></ul><p hidden>x<p>b",
            ["a", "b"],
        ),
        (
            "<form><div class=has-sidebar><main>a<div id=comments>x</div></main>x</form>",
            ["a"],
        ),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless number"),
        ("<![odd]>a < b</i><div>c", ["a < b", "c"]),
    ],
)
def test_detects_boilerplate_from_markup(markup, expected):
    assert [
        text for text, role in extract_page_lines(markup) if role != LineRole.FURNITURE
    ] == expected


@pytest.mark.parametrize("slices", [1, 17])
def test_removes_section_templates_regardless_of_partitioning(table, settings, slices):
    settings({"spark.sql.shuffle.partitions": str(slices)})
    host_sections = [("a", "news")] * 40 + [("a", "sport")] * 20 + [("b", "news")] * 2
    rows = [
        (
            n,
            f"http://{host}/{section}/{n}",
            build_plain_page(section, f"Story {n}", "Share", f"End {n}"),
        )
        for n, (host, section) in enumerate(host_sections)
    ]
    assert collect_main_texts(table(PAGES_SCHEMA, rows)) == {
        n: f"Story {n}\n\nEnd {n}" for n in range(len(host_sections))
    }


def test_preserves_article_when_adjacent_pages_are_duplicates(table):
    stories = [
        "First story",
        "Second story",
        "Second story",
        "Second story",
        "Third story",
    ]
    rows = [
        (n, f"http://a/{n}", build_plain_page("news", story))
        for n, story in enumerate(stories)
    ]
    assert collect_main_texts(table(PAGES_SCHEMA, rows)) == dict(enumerate(stories))


def test_preserves_quote_and_removes_sitewide_notice_in_article_tag(table):
    bodies = {
        n: [f"The story of day {n}", *["A saying"] * (n in (3, 4))] for n in range(9)
    }
    rows = [
        (
            n,
            f"http://a/{n}",
            f"<article><p>{'<p>'.join(body)}<p>Please donate</article>",
        )
        for n, body in bodies.items()
    ]
    actual = collect_main_texts(table(PAGES_SCHEMA, rows))
    assert [actual[n] for n in range(1, 8)] == [
        "\n\n".join(bodies[n]) for n in range(1, 8)
    ]


def test_preserves_article_when_near_duplicates_dominate_host(table):
    story = ["The title", "How it all began", "How it went on", "How it ended"]
    bodies = {
        f"{host}/story?v={n}": [*story, f"Edit {n}"] for host in "ab" for n in range(40)
    }
    bodies |= {f"a/other/{n}": [f"Other story {n}"] for n in range(3)}
    bodies |= {
        f"c/{n}": [*story[: n % 4], f"Edit {n}", *story[n % 4 + 1 :]] for n in range(12)
    }
    rows = [
        (n, f"http://{url}", build_article_page(body))
        for n, (url, body) in enumerate(bodies.items())
    ]
    assert collect_main_texts(table(PAGES_SCHEMA, rows)) == dict(
        enumerate(map("\n\n".join, bodies.values()))
    )


def test_preserves_shared_passage_and_removes_section_wide_notice(table):
    notice = "Please donate, as these sections live on the gifts of those who read them"
    rows, expected = [], {}
    for n in range(10, 70):
        section = ["news", "sport", "arts"][(n - 10) // 20]
        body = [
            f"Title {n}",
            f"Story {n}",
            f"End {n}",
            *["A saying"] * (n < 20 or n % 5 == 0),
        ]
        page = build_article_page(body + [notice] * (section != "arts"))
        rows.append((n, f"http://a/{section}/{n // 10}/{n}", page))
        expected[n] = "\n\n".join(body)
    assert collect_main_texts(table(PAGES_SCHEMA, rows)) == expected


@pytest.mark.parametrize("slices", [1, 17])
def test_diffs_every_page_in_long_run_of_duplicates(table, settings, slices):
    settings({"spark.sql.shuffle.partitions": str(slices)})
    stories = {f"a/m?v={n}": "Copied" for n in range(30)}
    stories |= {f"b/m/?v={n}": "Copied" for n in range(3)}
    stories |= {f"{host}/{path}": f"Story {path}" for host in "ab" for path in "az"}
    rows = [
        (n, f"http://{url}", build_plain_page("news", stories[url]))
        for n, url in enumerate(stories)
    ]
    assert collect_main_texts(table(PAGES_SCHEMA, rows)) == dict(
        enumerate(stories.values())
    )


@pytest.mark.parametrize("slices", [1, 17])
def test_finds_comparison_page_beyond_long_run_of_near_duplicates(
    table, settings, slices
):
    settings({"spark.sql.shuffle.partitions": str(slices)})
    story = ["The title", "How it all began", "How it ended"]
    bodies = {f"a/m?v={n}": [*story, f"Edit {n}"] for n in range(30)}
    bodies |= {f"c/index?id={n}": [f"Story {n}"] for n in range(12)}
    bodies |= {"b/m/25": story, **{f"{host}/z": ["Another story"] for host in "abc"}}
    pages = {f"b/m/{n}": [*story, f"Edit {n}"] for n in range(10, 40)} | bodies
    rows = [
        (0, f"http://{url}", build_plain_page("news", *body))
        for url, body in pages.items()
    ]
    actual = {
        row.url: row.text
        for row in extract_main_text(table(PAGES_SCHEMA, rows)).collect()
    }
    assert {url: actual[f"http://{url}"].split("\n\n") for url in bodies} == bodies


def test_returns_one_row_per_input_row_for_edge_cases(table):
    unique_lines = [[f"{side} {n}" for n in range(5000)] for side in ("left", "right")]
    long_pages = [
        "".join(f"<p>{line}<p>rule" for line in lines) for lines in unique_lines
    ]
    rows = [
        (None, None, None),
        (1, "http://alone/", ""),
        (2, None, "<p>same<p>😀"),
        (3, "no scheme", "<p>same<p>other"),
        *5 * [(4, "http://twice/", "<p>again")],
        *[(5 + n, f"http://long/{n}", page) for n, page in enumerate(long_pages)],
    ]
    pages_df = table(
        f"{PAGES_SCHEMA}, key string, text string", [(*row, "x", "x") for row in rows]
    )
    expected = [
        "",
        "",
        "same\n\n😀",
        "same\n\nother",
        *5 * ["again"],
        *map("\n\n".join, unique_lines),
    ]
    assert Counter(row[:4] for row in extract_main_text(pages_df).collect()) == Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected)
    )


def test_empty_input_returns_no_rows(table):
    assert collect_main_texts(table(PAGES_SCHEMA, [])) == {}


def test_page_texts_extracts_article_from_every_page(spark, corpus_dir, corpus_sql):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        normalised = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, normalised))

    expected = {
        page_id: extract_article(page)
        for page_id, page in corpus_sql("SELECT page_id, html FROM pages")
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, corpus_dir).collect()
    } == expected
