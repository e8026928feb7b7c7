"""Test wrapper induction on small synthetic sites."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.wrappers import extract_main_text, extract_site_texts
from tests.llm.corpora import to_multiset, make_near_duplicate, prose
from tests.llm.sites import LAYOUTS, make_site_page

HTML_FRAGMENTS = (
    "< > </ <p> </p> <div> </div> <![ <!-- & &#x a <svg> ] <article>".split()
)


def make_article(seed):
    return [
        prose(seed, 5),
        *(prose(1000 * seed + n + 1, 30) for n in range(1 + seed % 4)),
    ]


def to_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def make_unlabelled_page(seed):
    """Build a page with no semantic tags or attributes that identify its boilerplate."""
    alert = "<div>Closed on holidays</div>" * (seed % 3 == 0)
    return (
        f"<html><body>{alert}<div>The Daily Nonsense</div><div>{prose(9000 + seed % 2, 40)}</div>"
        f"<div>{to_html(make_article(seed))}<p>Thanks for reading!<div>Offer {seed % 2}</div>"
        f"</div><ul><li><a href='/{seed}'>{prose(7000 + seed, 6)}</a></ul>"
        f"<div>{prose(8000, 300)}</div>"
    )


def test_detects_constant_and_rotating_nodes_as_boilerplate():
    actual = extract_site_texts([make_unlabelled_page(seed) for seed in range(1, 13)])
    assert actual == ["\n\n".join(make_article(seed)) for seed in range(1, 13)]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_pages", [3, 40])
def test_extracts_main_text_for_each_layout(layout, n_pages):
    pages, expected = zip(*(make_site_page(layout, seed) for seed in range(n_pages)))
    assert extract_site_texts(pages) == list(expected)


def test_removes_labelled_boilerplate_from_single_page():
    page = """<title>T</title><script>var a="</p>"</script><form><header><h1>Site</h1></header>
        <nav>Home</nav><div class="with-sidebar"><div class="cookieBanner">We use cookies</div>
        <article><header><h1>Fish &amp; chips</h1></header><!-- note -->
        <p><b>Hot\n and <i>fresh</i>,<br>dai<span>ly</span><button>Like</button> &#8364;5
        <p hidden>no
        <ul><li>cod<li><a href=/h>had</a>dock and more</ul><div class=ad-slot>Buy</div>
        <form><label>Mail</label></form><section id=comments><p>First!</section></article>
        <aside>More</aside></div><footer>&copy;</footer></form>"""
    blocks = ["Fish & chips", "Hot and fresh, daily €5", "cod", "haddock and more"]
    assert extract_site_texts([page]) == ["\n\n".join(blocks)]


def test_excludes_unlabelled_comments_from_main_text():
    pages = [
        f"<div><div>{to_html(make_article(n))}</div><div><div><p>{prose(500 + n, 150)}"
        for n in range(1, 6)
    ]
    assert extract_site_texts(pages) == [
        "\n\n".join(make_article(n)) for n in range(1, 6)
    ]


def test_near_duplicate_articles_are_not_boilerplate():
    versions = [
        [*make_article(3)[:-1], make_near_duplicate(make_article(3)[-1], n, n % 4)]
        for n in range(12)
    ]
    pages = [f"<article>{to_html(blocks)}</article>" for blocks in versions]
    assert extract_site_texts(pages) == ["\n\n".join(blocks) for blocks in versions]


def test_preserves_all_text_in_very_deep_and_wide_pages():
    blocks = [[f"{page} {n}" for n in range(3000)] for page in "abcd"]
    wide_pages = [
        "".join(f"<div>{block}</div>" for block in page) for page in blocks[:2]
    ]
    deep_pages = ["".join(f"<div>{block}" for block in page) for page in blocks[2:]]
    actual = extract_site_texts(
        [f"<article>{html}" for html in wide_pages + deep_pages]
    )
    assert actual == list(map("\n\n".join, blocks))


def make_long_page(seed, n_paragraphs, depth):
    """Return (HTML, main text) for a page with synthetic comments, a footer and no <article>."""
    blocks = [
        prose(seed, 5),
        *(prose(10_000 * seed + n, 30) for n in range(n_paragraphs)),
    ]
    body = "".join(f"<div>{block}</div>" for block in blocks[1:])
    comments = f"<div><h3>Comments</h3><div>{prose(500 + seed, 40)}</div></div>"
    html = f"{'<div>' * depth}<h1>{blocks[0]}</h1>{body}{comments}<footer>Page {seed}</footer>"
    return html, "\n\n".join(blocks)


@pytest.mark.parametrize("n_pages", [1, 10])
@pytest.mark.parametrize(
    "width, depth", [(60, 1), (500, 1), (3, 70), (3, 3000), (100, 100)]
)
def test_excludes_trailing_comments_from_wide_and_deep_pages(width, depth, n_pages):
    pages, expected = zip(
        *(make_long_page(n + 1, width + n % 4, depth) for n in range(n_pages))
    )
    assert extract_site_texts(pages) == list(expected)


@pytest.mark.parametrize("width", [41, 200])
def test_classifies_final_paragraphs_separately_from_trailing_boilerplate(width):
    pages, expected = zip(*(make_long_page(n + 1, width + n % 4, 1) for n in range(10)))
    boilerplate = (
        f"<div>{prose(8000, 2000)}</div><div><a href=/>{prose(8001, 2000)}</a></div>"
    )
    assert extract_site_texts([html + boilerplate for html in pages]) == list(expected)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=4))
def test_handles_malformed_html(pages):
    assert len(extract_site_texts(pages)) == len(pages)


def test_cohort_splitting_does_not_isolate_pages(table):
    boilerplate = f"<p>{prose(8000, 300)}"
    rows = [
        (n, "//big.example", f"<div>{to_html(make_article(n))}{boilerplate}")
        for n in range(1, 22)
    ]
    pages_df = table(rows, "page_id long, url string, html string")
    expected = [(n, url, "\n\n".join(make_article(n))) for n, url, _ in rows]
    assert to_multiset(extract_main_text(pages_df, cohort_chars=1)) == to_multiset(
        expected
    )


def test_handles_skewed_hosts_and_edge_case_rows(table):
    hosts = "https://news.example.org", "http://me@NEWS.example.org:80"
    rows = [(n, f"{hosts[n % 2]}/{n}", make_unlabelled_page(n)) for n in range(1, 150)]
    expected = [(n, url, "\n\n".join(make_article(n))) for n, url, _ in rows]
    edge_cases = [
        (200, None, "alone"),
        (201, "", "alone"),
        (202, "//a.example", None),
        (None, None, ""),
    ]
    rows += [rows[0], *edge_cases]
    expected += [expected[0], *((n, url, text or "") for n, url, text in edge_cases)]
    schema = "page_id long, url string, html string"
    assert to_multiset(
        extract_main_text(table(rows, schema), cohort_pages=40)
    ) == to_multiset(expected)
    assert extract_main_text(table([], schema)).collect() == []


@pytest.mark.parametrize(
    "extra", ["", "<script>seen({0})</script><aside>Visitor {0}</aside>"]
)
def test_detects_boilerplate_despite_many_duplicate_pages(table, extra):
    page_seeds = list(enumerate([*range(1, 13), *[1] * 5000]))
    rows = [
        (page_id, "//a.example", make_unlabelled_page(seed) + extra.format(page_id))
        for page_id, seed in page_seeds
    ]
    result_df = extract_main_text(table(rows, "page_id long, url string, html string"))
    expected = [
        (page_id, "//a.example", "\n\n".join(make_article(seed)))
        for page_id, seed in page_seeds
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_counts_boilerplate_across_all_cohorts_of_a_host(table, as_if_large):
    sites = {
        layout: [make_site_page(layout, n) for n in range(40)] for layout in LAYOUTS
    }
    sites["unlabelled"] = [
        (make_unlabelled_page(n), "\n\n".join(make_article(n))) for n in range(1, 13)
    ]
    cases = [
        (n, f"//{host}.example", *page)
        for host in sites
        for n, page in enumerate(sites[host])
    ]
    pages_df = table(
        [case[:3] for case in cases], "page_id long, url string, html string"
    )
    expected = [(n, url, text) for n, url, _, text in cases]
    assert to_multiset(extract_main_text(pages_df, cohort_pages=1)) == to_multiset(
        expected
    )


def test_duplicate_article_pairs_on_large_host_are_not_rotating_boilerplate(table):
    blocks = [
        (prose(n // 2, 5), prose(1000 + n // 2, 60), f"Seen {n} times")
        for n in range(300)
    ]
    pages = [
        "<div><h1>{}</h1><div>{}</div><p>{}</div>".format(*page) for page in blocks
    ]
    expected = list(map("\n\n".join, blocks))
    assert extract_site_texts(pages) == expected
    rows = [(n, "//a.example", html) for n, html in enumerate(pages)]
    result_df = extract_main_text(table(rows, "page_id long, url string, html string"))
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        enumerate(expected)
    )
