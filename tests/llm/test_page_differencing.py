"""Test main-text extraction on synthetic sites."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, add_conflicting_columns, prose
from weirwatch.llm.html_lines import FURNITURE, extract_text_lines
from weirwatch.llm.page_differencing import extract_main_text, find_shared_lines
from weirwatch.session import create_local_df

PAGES_SCHEMA = "page_id long, url string, html string"
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_non_semantic_page(site: str, text: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [f"Welcome to {site}", *text.split("\n"), "Follow us", f"Made by {site}"]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, rows) -> list[str]:
    pages_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], PAGES_SCHEMA
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df.repartition(3)).collect())
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><script>a='</p>x'</script><style>p{}</style><!-- c -->seen",
            ["seen"],
        ),
        (
            "<p>a &amp; b&#33; &lt;i&gt;\n\t c&nbsp;d<p><b>un</b>closed<br>next",
            ["a & b! <i> c d", "unclosed", "next"],
        ),
        (
            "<header>h</header><nav>n</nav>body<aside>s</aside><form>f</form><footer>f",
            ["body"],
        ),
        (
            "<div class='cookieNotice'>c</div><div class='has-sidebar shadow'>x</div>",
            ["x"],
        ),
        (
            "<article><header><h1>T</h1></header><p>x<div id='comments'><p>c</div></article>y",
            ["T", "x"],
        ),
        ("<main><p>x</main><aside><article><p>teaser</article></aside>", ["x"]),
        (
            "<div class='post-header'>T</div>long story<article>ad",
            ["T", "long story", "ad"],
        ),
        (
            "<form><nav>n</nav><article><p>x</p><div class='ad'>buy</div></article></form>",
            ["x"],
        ),
        (
            "<ul><li><a href='/'>Home</a><li>Read <a href='/x'>it</a> here</ul>",
            ["Read it here"],
        ),
        (
            "<p>a <span class='ad'>buy</span> b<span hidden>no</span></p></div></b>",
            ["a b"],
        ),
        ("<p class='ad'>buy<p>x<![odd[ y ]]>", ["x"]),
    ],
)
def test_extracts_content_from_markup_alone(html, expected):
    assert [
        line for line, role in zip(*extract_text_lines(html)) if role != FURNITURE
    ] == expected


@deterministic_settings
@given(
    st.lists(
        st.sampled_from([*"<>/!&#[]-;=' x", "p", "script", "article", "&#99999999999;"])
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_text_lines("".join(fragments))[0]
    )


@deterministic_settings
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_shared_lines_are_a_longest_common_subsequence(lines, other_lines):
    lengths = [0] * (len(other_lines) + 1)
    for line in lines:
        prev_lengths = list(lengths)
        for j, other_line in enumerate(other_lines):
            lengths[j + 1] = max(
                lengths[j], prev_lengths[j + 1], prev_lengths[j] + (line == other_line)
            )
    shared_indices = sorted(find_shared_lines(lines, other_lines))
    remaining = iter(other_lines)
    assert len(shared_indices) == lengths[-1]
    assert all(lines[index] in remaining for index in shared_indices)


def test_differencing_removes_per_site_boilerplate(spark):
    sites = ["big.example" if i % 3 else f"s{i % 15}.example" for i in range(300)]
    rows = [
        (f"https://{s}/a/{i}#top", make_non_semantic_page(s, prose(i)))
        for i, s in enumerate(sites)
    ]
    assert extract_texts(spark, rows) == [prose(i) for i in range(300)]


def test_compares_pages_within_section_and_skips_duplicates(spark):
    rows = [
        ("http://a.example/news/1", make_non_semantic_page("news", "one")),
        ("https://A.example:443/news/2", make_non_semantic_page("news", "two")),
        ("http://a.example/shop/1", make_non_semantic_page("shop", "three")),
        ("http://a.example/shop/2", make_non_semantic_page("shop", "four")),
        ("http://b.example/1", "<p>same</p>"),
        ("http://b.example/1?print", "<p>same</p>"),
        ("http://c.example/1", "<p>same</p><p>alone</p>"),
        (
            "http://d.example/1",
            "<article><p>quote<p>five</p><div>Tell a friend</div></article>",
        ),
        (
            "http://d.example/2",
            "<article><p>quote<p>six</p><div>Tell a friend</div></article>",
        ),
    ]
    assert extract_texts(spark, rows) == [
        *["one", "two", "three", "four", "same", "same"],
        *["same\nalone", "quote\nfive", "quote\nsix"],
    ]


@pytest.mark.parametrize("n_copies", [3, 300])
def test_removes_boilerplate_from_all_consecutive_duplicates(spark, n_copies):
    rows, expected = [], []
    for duplicated_page, site in enumerate(["a.example", "b.example", "c.example"]):
        for page in range(3):
            for i in range(n_copies if page == duplicated_page else 1):
                html = (
                    f"<nav>Visitor {i}</nav>{make_non_semantic_page(site, prose(page))}"
                )
                rows.append((f"http://{site}/news/{page}?utm_source={i // 2}", html))
                expected.append(prose(page))
    assert extract_texts(spark, rows) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(1, n_lines=5_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, None, "<p>no address<p>two", "no address\ntwo"),
        (None, None, "<p>no address<p>none", "no address\nnone"),
        (3, "not a url", "", ""),
        *[(4, "http://b.example/", "<p>twice", "twice")] * 2,
        (
            5,
            "http://c.example/5",
            "<i>" * 5_000 + make_non_semantic_page("c", long_text),
            long_text,
        ),
        (6, "http://c.example/6", make_non_semantic_page("c", "short"), "short"),
    ]
    pages_df = add_conflicting_columns(
        create_local_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    actual = extract_main_text(pages_df).select("page_id", "url", "text").collect()
    assert to_multiset(actual) == to_multiset(
        (i, url, text) for i, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
