"""Tests for HTML main text extraction. All pages are synthetic."""

import math

import pytest

from tests.llm.corpora import collect_sorted_by_id, add_conflicting_columns, prose
from wishlens.llm.html_outline import outline
from wishlens.llm.style_tree import extract_main_text, build_site_style_trees


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(
            2
        )
    )


def make_article_blocks(index):
    return [f"Title {index}", "About the author", " ".join(prose(index, 30))]


def make_non_semantic_page(index):
    """Build a page whose boilerplate cannot be identified from its markup alone."""
    title, heading, body = make_article_blocks(index)
    return (
        "<div><p>Welcome to our site<p>Free shipping</div>"
        f"<div><h1>{title}</h1><div>Tell your friends</div><h2>{heading}</h2><p>{body}</div>"
        f"<div>All rights reserved by the owners of this site and their heirs<p>{index}</div>"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "plain &lt;b&gt; &amp;amp; &#x1F600;&nbsp; 1 < 2",
            ["plain <b> &amp; 😀 1 < 2"],
        ),
        pytest.param(
            "&#" + "9" * 5000 + ";",
            ["\N{REPLACEMENT CHARACTER}"],
            id="endless reference",
        ),
        (
            "<P>one\n <b>tw</b>o<br>three<p><i>four<li>five<li>six",
            ["one two", "three", "four", "five", "six"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<div class='top-ad'>a</div><div class=shadow>text</div><div id=userComments><p>c</div>",
            ["text"],
        ),
        (
            "<div class='page has-sidebar'><h2 id=related>T</h2><pre>x <i class=comment># y</i>",
            ["T", "x # y"],
        ),
        ("<p>a <span hidden>b</span><button>c</button>d<svg/>e", ["a de"]),
        (
            "<div>beside</div><article><header><h1>T</h1></header>x<footer>f</footer></article>",
            ["T", "x"],
        ),
        (
            "<form><div class=sidebar-layout><main>text</main><div class=sidebar>s</div></div></form>",
            ["text"],
        ),
        (
            "<div>the story itself</div><aside><article><h1>teaser</h1></article></aside>",
            ["the story itself"],
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>More</a></ul><p>see <a href=/b>this</a> here",
            ["see this here"],
        ),
        ("</div></p>stray<div <p>x</div><a href='never closed", ["stray", "x"]),
    ],
)
def test_extracts_content_blocks_from_markup_alone(markup, expected):
    page = outline(markup, "host")
    assert [
        text for branch, text in page.blocks if page.weights[branch] >= 0.3
    ] == expected


def test_entropy_removes_boilerplate_only_when_repeated_within_host(spark):
    rows = [
        (index, f"https://Big.example:80/{index}", make_non_semantic_page(index))
        for index in range(20)
    ]
    rows += [
        (100 + copy_index, "http://big.example/copy", make_non_semantic_page(0))
        for copy_index in range(200)
    ]
    rows += [(999, "https://lone.example/", make_non_semantic_page(1))]
    *large_host_pages, single_page = collect_sorted_by_id(
        extract_main_text(pages(spark, rows))
    )
    assert [row.text for row in large_host_pages] == [
        "\n".join(make_article_blocks(index)) for index in [*range(20), *[0] * 200]
    ]
    assert single_page.text.startswith("Welcome to our site\nFree shipping\nTitle 1")


def test_drops_small_sibling_of_main_branch_even_if_its_text_varies(spark):
    def make_page(index):
        title, _, body = make_article_blocks(index)
        return f"<div><div>Buy {index}</div></div><div><div><h1>{title}</h1></div><div>{body}</div></div>"

    actual = collect_sorted_by_id(
        extract_main_text(
            pages(spark, [(index, "//host/", make_page(index)) for index in range(5)])
        )
    )
    assert [row.text.split("\n") for row in actual] == [
        make_article_blocks(index)[::2] for index in range(5)
    ]


def test_entropy_overrides_article_tag_on_multi_page_hosts(spark):
    def make_page(index):
        title, heading, body = make_article_blocks(index)
        return (
            f"<div>Welcome to our site</div><h1>{title}</h1><p>Lead {index}<p>Free shipping"
            f"<article><h2>{heading}</h2><p>{body}<p>Reprints need our consent</article>"
        )

    rows = [
        *((index, "//big/", make_page(index)) for index in range(20)),
        (99, "//lone/", make_page(0)),
    ]
    *large_host_pages, single_page = (
        row.text.split("\n")
        for row in collect_sorted_by_id(extract_main_text(pages(spark, rows)))
    )
    assert large_host_pages == [
        [f"Title {index}", f"Lead {index}", *make_article_blocks(index)[1:]]
        for index in range(20)
    ]
    assert single_page == [*make_article_blocks(0)[1:], "Reprints need our consent"]


def test_importance_combines_presentation_and_content_scores(spark):
    markups = [
        f"<div id=fixed>same</div><div id=shape>{'<p>' * (n % 2)}</div><div id=own>{n}</div>"
        for n in range(4)
    ]
    trees_df = build_site_style_trees(
        pages(spark, [(n, "//host/", markup) for n, markup in enumerate(markups)])
    )
    nodes = {
        row.label: (row.pages, row.presentation, row.content, row.importance)
        for row in trees_df.collect()
    }
    assert nodes["div.fixed"] == pytest.approx(
        (4, 0, 1 - math.log(4, 5), 1 - math.log(4, 5))
    )
    assert nodes["div.shape"] == pytest.approx((4, math.log(2, 5), 0, math.log(2, 5)))
    assert nodes["div.own"] == pytest.approx((4, 0, 1, 1))


def test_handles_edge_case_pages(spark):
    long_text = " ".join(prose(0, 200_000))
    rows = [
        (1, "https://a.example/", None),
        (2, "https://a.example/", ""),
        (3, None, "<p>no url 😀"),
        (4, "not a url", "<div>" * 5000 + "deep"),
        (5, "https://b.example/", f"<article>{long_text}"),
        (None, "https://c.example/", "<p>twice"),
        (None, "https://c.example/", "<p>twice"),
    ]
    texts = ["", "", "no url 😀", "deep", long_text, "twice", "twice"]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert collect_sorted_by_id(extract_main_text(pages(spark, rows))) == expected
