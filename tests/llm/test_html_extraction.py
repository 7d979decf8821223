"""Tests for main-text extraction from semantic and non-semantic HTML. All sites and pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import html_extraction
from holdfast.llm.boilerplate import main_content_mask
from holdfast.llm.html_extraction import extract_main_text
from holdfast.llm.markup import PageReader
from holdfast.llm.suffix_array import count_ngram_owners, suffix_array
from tests.llm.support import random_words, text, with_conflicting_columns
from tests.support import collect_by_key, make_df


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def extract_site_pages(spark, site_pages, host="one.example"):
    rows = [
        (page_id, f"https://{host}/{page_id}", page)
        for page_id, page in enumerate(site_pages)
    ]
    text_by_page_id = collect_by_key(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )
    return [text_by_page_id[page_id] for page_id in range(len(site_pages))]


def make_non_semantic_page(page_id, paragraphs):
    """Build a non-semantic page with long fixed boilerplate, a rotating in-article ad and a user comment."""
    title, first_paragraph, *other_paragraphs = paragraphs
    body = f"<p>{first_paragraph}</p><div class=b>{text(900 + page_id % 4, 12)}</div>{''.join(f'<p>{paragraph}' for paragraph in other_paragraphs)}"
    return (
        f"<div class=a><h1>Daily Example</h1></div><div><h1>{title}</h1><div class=c>{body}<p>Read on</div></div>"
        f"<div class=d><p>{text(2_000 + page_id, 30)}</div><div class=e>{text(990, 300)} page {page_id}</div>"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp; b&#33; &lt;i&gt;&nbsp;\n c</p><P>un<b>broken</B><br>d",
            "a & b! <i> c unbroken d",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->1 < 2<img alt="a>b">',
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>s</aside><form><p>f</form><footer>f",
            "kept",
        ),
        (
            "<div class='cookie-bar'><p>c</div><div id=commentlist>r</div><div class=has-sidebar>kept</div>",
            "kept",
        ),
        (
            "<p hidden>h<p style='display: none'>s<p>one <span class=ad>buy</span>two",
            "one two",
        ),
        (
            "<p>out<main><p>in<ul><li><a href=/>Home</a><li><a href=/>About</a></ul></main>",
            "in",
        ),
        (
            "<p>out<article><header><h1>Title</h1>By me</header>Body<article>reply</article></article>",
            "Title Body",
        ),
        (
            "<article>a long teaser text</article><form><article><h1><a>Title</a></h1>b</article></form>",
            "Title b",
        ),
        (
            "<form><nav>n</nav><h1>Title</h1><p>The whole page</form>",
            "Title The whole page",
        ),
        pytest.param(
            f"<article><p>a <a>long link</a>&#{'9' * 9_000};",
            "a long link\ufffd",
            id="endless reference",
        ),
        (
            "<div class=comments><article>reply</article></div><table><tr><td>a<td>b<tr><td>c</table>",
            "a b c",
        ),
        (
            "<pre><code>x <span class=comment># why</span></code></pre></b></div>cut <a href='",
            "x # why cut",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</i>" * 20_000 + "<" * 20_000,
            "deep" + "<" * 20_000,
            id="deep",
        ),
    ],
)
def test_parses_html_like_browser_and_excludes_boilerplate(page, expected):
    assert PageReader().read(page).text == expected


@pytest.fixture(params=["whole", "sharded"])
def either_way(request, monkeypatch):
    """Run a test both unsharded and with thresholds that split a 240-page host into four shards."""
    if request.param == "sharded":
        monkeypatch.setattr(html_extraction, "SHARD_BYTES", 1)
        monkeypatch.setattr(html_extraction, "SHARD_PAGES", 60)


@pytest.mark.usefixtures("either_way")
def test_removes_repeated_boilerplate_but_keeps_shared_passages_and_duplicate_articles(
    spark,
):
    articles = [
        [text(-n, 5), text(n, 40), text(500 if n % 10 == 0 else 1_000 + n, 25)]
        for n in range(1, 237)
    ]
    articles += [
        articles[3],
        articles[3],
        [*articles[4], "Updated."],
        ["Long", text(700, 50_000)],
    ]
    site_pages = [
        make_non_semantic_page(page_id, paragraphs)
        for page_id, paragraphs in enumerate(articles)
    ]
    assert extract_site_pages(spark, site_pages) == [
        " ".join(paragraphs) for paragraphs in articles
    ]


@pytest.mark.usefixtures("either_way")
def test_counts_repeats_across_all_pages_of_host(spark):
    snippets = [
        text(500 + n // 5, 9) if n < 120 else text(600 + n // 4, 9) for n in range(240)
    ]
    snippets += [text(1_000 + n, 9) for n in range(20)]
    site_pages = [
        f"<div><p>{text(n, 40)}</p><div>{snippet}</div></div>"
        for n, snippet in enumerate(snippets)
    ]
    assert [
        snippet in extracted
        for snippet, extracted in zip(snippets, extract_site_pages(spark, site_pages))
    ] == [False] * 240 + [True] * 20


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("size", [20, 600])
def test_removes_ad_shared_by_two_pages_regardless_of_host_size(spark, size):
    site_pages = [
        f"<div><p>{text(n, 40)}</p><div>{text(1_000 + n // 2, 9)}</div></div>"
        for n in range(size)
    ]
    assert extract_site_pages(spark, site_pages) == [text(n, 40) for n in range(size)]


@pytest.mark.usefixtures("either_way")
def test_ignores_repeats_across_hosts_and_among_pages_without_host(spark):
    urls = ["https://a.example/"] * 120 + ["https://b.example/"] * 120 + [None] * 240
    page_parts = [(text(n, 40), text(1_000 + n % 120, 9)) for n in range(len(urls))]
    rows = [
        (n, url, "<div><p>{}</p><div>{}</div></div>".format(*page_parts[n]))
        for n, url in enumerate(urls)
    ]
    assert collect_by_key(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == dict(enumerate(map(" ".join, page_parts)))


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(("carriers", "staying"), [(143, 143), (144, 0)])
def test_removes_notice_from_semantic_articles_at_site_wide_threshold(
    spark, carriers, staying
):
    site_pages = [
        f"<article><p>{text(n, 40)}<p>{text(999, 9) * (n < carriers)}</article>"
        for n in range(240)
    ]
    assert (
        sum(
            text(999, 9) in extracted
            for extracted in extract_site_pages(spark, site_pages)
        )
        == staying
    )


@pytest.mark.usefixtures("either_way")
def test_compares_single_non_semantic_page_against_all_semantic_articles(spark):
    site_pages = [
        f"<article><p>{text(n, 40)}<p>{text(1_000 + n, 9)}</article>"
        for n in range(240)
    ]
    site_pages.append(
        f"<div><p>{text(999, 90)}</p>{''.join(f'<div>{text(1_000 + n, 9)}</div>' for n in range(8))}</div>"
    )
    assert extract_site_pages(spark, site_pages) == [
        *[f"{text(n, 40)} {text(1_000 + n, 9)}" for n in range(240)],
        text(999, 90),
    ]


@pytest.mark.usefixtures("either_way")
def test_handles_empty_shards_caused_by_exact_duplicates(spark):
    result_df = extract_main_text(
        pages(spark, [(1, "https://one.example/", f"<p>{text(1, 20)}")] * 240)
    )
    assert [row.text for row in result_df.collect()] == [text(1, 20)] * 240


@pytest.mark.parametrize(
    "page",
    [
        "<div class=a>{other}</div><div class=b><section><p>{0}<p>{1}</section><blockquote>{2}</blockquote></div>",
        "<div><div class=a>{0}</div><div class=b>{1}</div><div class=c>{2}</div><div><p>{other}</div></div>",
        "<table><tr><td class=a>{other}<td class=b><h2>{0}</h2><p>{1}<ul><li>{2}</ul></table>",
        "<div><article>{other}</article></div><div class=a><p>{0}<p>{1}<p>{2}</div>",
        "<h1>{0}</h1><div class=a><p>{1}<p>{2}</div><div class=b>" + "<p>{other}" * 9,
    ],
)
def test_detects_main_content_of_single_page_from_layout(page):
    paragraphs = text(1, 8), text(2, 60), text(3, 12)
    parsed_page = PageReader().read(page.format(*paragraphs, other=text(4, 15)))
    content_mask = main_content_mask(
        parsed_page, np.ones(sum(parsed_page.sizes), int), host_pages=1
    )
    assert " ".join(np.array(parsed_page.text.split())[content_mask]) == " ".join(
        paragraphs
    )


def test_removes_inline_site_wide_notice_but_keeps_text_shared_by_two_articles(spark):
    site_pages = [
        f"<article><p>{text(n, 30)} end{n} {text(99, 10)} on{n} {text(50 + n, 9)}</article>"
        for n in range(10)
    ]
    assert extract_site_pages(spark, site_pages) == [
        f"{text(n, 30)} end{n} on{n} {text(50 + n, 9)}" for n in range(10)
    ]
    assert all(
        text(99, 10) in extracted
        for extracted in extract_site_pages(spark, site_pages[:2])
    )


def test_preserves_near_duplicates_and_strips_long_boilerplate_from_short_texts(spark):
    near_duplicates = [
        " ".join(
            [
                *random_words(1, 200)[: 10 * n],
                f"edit{n}",
                *random_words(1, 200)[10 * n :],
            ]
        )
        for n in range(20)
    ]
    assert (
        extract_site_pages(
            spark, [f"<article><p>{body}</article>" for body in near_duplicates]
        )
        == near_duplicates
    )
    short_texts = [text(n, 10) for n in range(4)]
    assert (
        extract_site_pages(
            spark,
            [f"<p>{text(98, 90)}<p>{body}<p>{text(99, 90)}" for body in short_texts],
        )
        == short_texts
    )


def test_distributes_pages_without_id_or_url_across_all_shards(spark):
    schema = "host string, host_pages long, shards long, page_id long, url string, text string"
    pages_df = make_df(
        spark,
        schema,
        [("", 200, 4, None, None, f"<p>{text(n, 9)}") for n in range(200)],
    )
    shard_sizes = collect_by_key(
        html_extraction._parse_and_shard_pages(pages_df).groupBy("shard").count(),
        "shard",
        "count",
    )
    assert len(shard_sizes) == 4 and max(shard_sizes.values()) < 80


def test_handles_edge_case_rows_and_empty_input(spark):
    shared_html = f"<p>{text(1, 20)}</p><p>😀</p>"
    rows = [(1, "http://a.example/", shared_html)] * 2 + [
        (2, "http://b.example/", shared_html + "more"),
        (None, None, shared_html + "x"),
    ]
    rows += [
        (3, None, shared_html + "y"),
        (4, "http://c.example/", None),
        (5, "not a url", ""),
        (6, "", "<nav>only</nav>"),
    ]
    result_rows = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    shared_text = f"{text(1, 20)} 😀"
    assert [row.text for row in result_rows] == [
        f"{shared_text} x",
        shared_text,
        shared_text,
        f"{shared_text} more",
        f"{shared_text} y",
        "",
        "",
        "",
    ]
    assert all(row.n_chars == len(row.text) for row in result_rows)
    assert extract_main_text(pages(spark, [])).count() == 0


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4))
def test_suffix_array_and_ngram_owner_counts_match_brute_force(tokens, length):
    positions = range(len(tokens))
    token_array = np.array(tokens, np.uint64)
    assert suffix_array(token_array).tolist() == sorted(
        positions, key=lambda i: tokens[i:]
    )
    expected = [
        len(
            {
                j // 7
                for j in positions
                if tokens[i : i + length] == tokens[j : j + length]
            }
        )
        for i in positions
    ]
    assert (
        count_ngram_owners(token_array, np.arange(len(tokens)) // 7, length).tolist()
        == expected
    )
