import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.alignment import longest_common_subsequence
from trackside.llm.html_lines import parse_page_lines
from trackside.llm.page_text import (
    extract_main_text,
    extract_main_lines,
    page_main_text,
)
from trackside.llm.tables import load

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_plain_page(site: str, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup, so the article can only be found by diffing pages."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome to {site}</div><div>{article}</div><div><p>Owned by {site}</p></div>"


def extract_lines(page: str, *neighbours: str) -> list[str]:
    return extract_main_lines(parse_page_lines(page), map(parse_page_lines, neighbours))


@settings(max_examples=500, deadline=None)
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[i] in remaining for i in indices)
    assert len(indices) == lcs_length(left, right)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/!-[]&#;="? a', "<p>", "</p>", "<li>", "<svg>", "</b>", "<![", "&#x"]
        )
    )
)
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_lines("".join(fragments))
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp; b&#33; &eacute;&nbsp;\n c<br>d<b>e</b>", ["a & b! é c de"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            ["a"],
        ),
        ("<p><b>a<br><p>b</p>c<ul><li>d<li>e</ul></div>", ["a", "b", "c", "d", "e"]),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<p hidden>x</p><p style='display: none'>y<p>a <span class=ad>buy</span>b",
            ["a b"],
        ),
        (
            "<article><header><h1>t</h1></header><p>a<div id=userComments><p>c</div></article>x",
            ["t", "a"],
        ),
        (
            "<div class='page has-sidebar'><p>the text<div class=side-menu>m</div></div>",
            ["the text"],
        ),
        (
            "<h1>title</h1><div><a href=/>Home</a></div><div class=post>the text</div>",
            ["title", "the text"],
        ),
        (
            "<article><p>see</p><p><a href=/x>this link</a></p></article>",
            ["see", "this link"],
        ),
        (
            "<form><div class=sidebar-left><nav>n</nav><article><h1>t</h1><p>a",
            ["t", "a"],
        ),
        (
            "<article><h1>t</h1>a<article>reply</article></article><article>teaser",
            ["t", "a"],
        ),
        (
            "<div>buy</div><div><div><h1>t</h1></div><div>the long text</div></div>said",
            ["t", "the long text"],
        ),
        ("<nav>a page</nav><footer>without an article</footer>", []),
    ],
)
def test_extracts_main_lines_from_markup_without_neighbours(page, expected):
    assert extract_lines(page) == expected


def test_shared_lines_are_removed_unless_inside_article():
    article = [random_text(1, 30), "A saying that both quote.", random_text(2, 30)]
    page = make_plain_page("x", article)
    neighbour = make_plain_page(
        "x", [random_text(3, 30), article[1], random_text(4, 30)]
    )
    assert extract_lines(page) != article
    assert extract_lines(page, neighbour) == article
    assert (
        extract_lines(
            page, "", page, make_plain_page("x", [*article, "more"]), neighbour
        )
        == article
    )


def test_second_neighbour_preserves_coincidentally_shared_last_line():
    endings = [["A saying that two quote.", "Tell a friend"]] * 2 + [["Tell a friend"]]
    pages = [
        make_plain_page("x", [random_text(seed, 30), *ending])
        for seed, ending in enumerate(endings)
    ]
    assert extract_lines(*pages) == [random_text(0, 30), "A saying that two quote."]


def test_article_republished_with_different_ads_is_preserved():
    def make_page(article_seed: int, ad_seed: int) -> str:
        body = (
            f"<div><h1>t{article_seed}</h1><p>{random_text(article_seed, 40)}</p></div>"
        )
        return f"<div>Welcome</div>{body}<div>{random_text(ad_seed, 15)}</div>"

    assert extract_lines(make_page(1, 7), make_page(1, 8), make_page(2, 9)) == [
        "t1",
        random_text(1, 40),
    ]


def test_boilerplate_inside_article_tag_is_removed():
    page, neighbour = (
        f"<article><h1>t{n}</h1><div>Tell a friend</div><p>{random_text(n, 9)}"
        for n in (1, 2)
    )
    assert extract_lines(page, neighbour) == ["t1", random_text(1, 9)]


def test_main_text_matches_article_content_on_sample(spark, sample):
    expected = []
    for page in load(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_tuples(page_main_text(spark, sample)) == sort_rows(expected)


@pytest.mark.parametrize("n_ranges", ["1", "5", "40"])
def test_pages_are_paired_by_section_across_partition_boundaries(
    spark, configure, n_ranges
):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    rows = []
    for page_id in range(126):
        host = "big.example" if page_id < 100 else f"h{page_id // 2}.example"
        section = page_id // 2
        url = f"{['http', 'https'][page_id % 2]}://{host.upper() if page_id % 3 else host}"
        page = make_plain_page(
            f"section {section}",
            [random_text(page_id, 20), random_text(-page_id - 500, 20)],
        )
        rows.append((page_id, f"{url}/s{section}/{page_id}?from={-page_id}", page))
    texts = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    expected = [
        (n, f"{random_text(n, 20)}\n\n{random_text(-n - 500, 20)}") for n in range(126)
    ]
    assert collect_sorted_tuples(texts, "page_id", "text") == sort_rows(expected)


def test_extracts_text_for_every_edge_case_row(spark):
    long_article = [random_text(seed, 5) for seed in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (None, None, "<p>no names 😀", "no names 😀"),
        (3, "not a url \x00[", "plain words", "plain words"),
        *[(4, "http://b.example/", "<p>twice</p>", "twice")] * 2,
        (
            5,
            "http://c.example/long",
            make_plain_page("c", long_article),
            "\n\n".join(long_article),
        ),
        (
            6,
            "http://c.example/short",
            make_plain_page("c", [random_text(1, 9)]),
            random_text(1, 9),
        ),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert collect_sorted_tuples(
        extract_main_text(pages.selectExpr("*", "1 AS text"))
    ) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).isEmpty()
