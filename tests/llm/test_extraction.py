"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chronowave.llm import extraction
from chronowave.llm.extraction import (
    BoilerplateConfig,
    _extract_host_texts,
    extract_main_text,
)
from chronowave.llm.markup import Page, parse_page
from chronowave.sources.tables import create_local_df
from tests.llm.corpora import to_multiset, text

MENU_HTML = (
    "<a href='/'>Home</a> <a href='/news'>News</a> <a href='/about'>About us</a>"
)
COOKIE_NOTICE = "We use cookies to give you the very best experience on our site."
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1><p>Posted {unique}</p></header>{body}<aside>{unique}</aside><p>{notice}</p>
        <section id="comments"><article>{comment}</article></section></article></main>
        <form><label>{unique}</label></form><footer>{unique}</footer>""",
    "named": """<body class="sidebar"><form><div class="page has-sidebar"><div id="mainNav">{menu}
        </div><div class="post"><h1>{title}</h1><div class="entry">{body}<div class="ad-slot">
        {unique}</div></div></div><div class="comment-list"><p>{comment}</p></div></div></form>""",
    "bare": """<div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{body}</div>
        <div><a href="/other">{unique}</a></div><div>All rights reserved by the site</div>""",
    "flat": "<p>{menu}<p>{notice}<h1>{title}</h1>{body}<p>All rights reserved by the site",
}


def make_article_blocks(article_id):
    """Return an article's text blocks. Every third article has the same quotation in the middle."""
    quotation = [text("quotation", 20)] * (article_id % 3 == 0)
    return [
        text(f"title {article_id}", 6),
        text(article_id, 60),
        *quotation,
        text(f"end {article_id}", 40),
    ]


def page(layout, page_id, story=None):
    title, *paragraphs = make_article_blocks(page_id if story is None else story)
    return LAYOUTS[layout].format(
        menu=MENU_HTML,
        notice=COOKIE_NOTICE,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        unique=text(f"unique {page_id}", 8),
        comment=text(f"comment {page_id}", 150),
    )


def make_pages_df(spark, rows):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns({"host": lit(1), "shard": lit("x"), "text": lit("y")})


def test_extracts_articles_from_every_layout_when_hosts_are_sharded(spark):
    keys = [(page_id, layout) for layout in LAYOUTS for page_id in range(90)]
    rows = [
        (n, f"https://{layout}.example.org/{n}", page(layout, n)) for n, layout in keys
    ]
    result_df = extract_main_text(
        make_pages_df(spark, rows), BoilerplateConfig(shard_bytes=30 * 4_096)
    )
    assert to_multiset(result_df) == to_multiset(
        (n, url, "\n".join(make_article_blocks(n))) for n, url, _ in rows
    )


@pytest.mark.parametrize("shard_bytes, huge", [(1_024, False), (4 * 4_096, True)])
def test_sharded_extraction_matches_unsharded_extraction(
    spark, as_if_huge, shard_bytes, huge
):
    if huge:
        as_if_huge()
    footer = f"<p>{text('rare footer', 12)}"
    plain_pages = [
        "<h1>{}</h1><p>{}<p>{}".format(*make_article_blocks(3 * n + 1))
        for n in range(20)
    ]
    pages_by_host = {
        "rare-footer": [html + footer * (n < 2) for n, html in enumerate(plain_pages)],
        "notice": [page("semantic", n) for n in range(8)],
        "equal-tokens": [f"<!-- {n} -->{plain_pages[0]}{footer}" for n in range(12)]
        + plain_pages[1:3],
        "one-article": [page("named", n, story=1) for n in range(8)],
        "mostly-one": [page("named", n, story=max(n, 15)) for n in range(20)],
        "odd": [None, "", "<p>", "short", "short", "a b c d e f g"],
    }
    rows, expected = [], []
    for host, html_pages in pages_by_host.items():
        texts = _extract_host_texts(
            [parse_page(html or "") for html in html_pages], BoilerplateConfig()
        )
        rows += [
            (n, f"https://{host}.example", html) for n, html in enumerate(html_pages)
        ]
        expected += [
            (n, f"https://{host}.example", main_text)
            for n, main_text in enumerate(texts)
        ]
    result_df = extract_main_text(
        make_pages_df(spark, rows), BoilerplateConfig(shard_bytes=shard_bytes)
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert expected[0][2] == "\n".join(make_article_blocks(1))


@pytest.mark.parametrize("size", [0, 1, 200_000])
def test_packed_window_counts_round_trip_and_are_smaller_than_raw_hashes(size):
    window_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, size)
    page_counts = 1 + (window_hashes % 100 == 0) * 2**40
    packed = pa.table(
        extraction._pack_counts(window_hashes, page_counts, "bucket", window_hashes % 2)
    )
    assert sorted(zip(*extraction._unpack_counts(packed))) == sorted(
        zip(window_hashes, page_counts)
    )
    assert packed.nbytes < 8 * size + 100


def test_windows_unique_to_a_shard_shuffle_under_two_bytes_each():
    serialized_pages = [
        parse_page(f"<p>{text(seed, 500)}").to_bytes() for seed in range(400)
    ]
    shard_table = pa.Table.from_pylist(
        [dict(host=1, shard=0, shards=2, page=payload) for payload in serialized_pages]
    )
    fingerprints = extraction._shard_fingerprints(shard_table, BoilerplateConfig())
    counts = extraction._count_shard_windows(
        shard_table, fingerprints.slice(0, 0), BoilerplateConfig()
    )
    assert sum(fingerprints["size"].to_pylist()) > 190_000
    assert fingerprints.nbytes + counts.nbytes < 2 * 190_000


@pytest.mark.parametrize(
    "html", ["", "<p>", "é<br>中", *(page(name, 3) for name in LAYOUTS)], ids=len
)
def test_page_serialization_round_trips(html):
    assert repr(Page.from_bytes(parse_page(html).to_bytes())) == repr(parse_page(html))


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    parsed_pages = [parse_page(page("flat", page_id)) for page_id in (1, 2)]
    assert (
        COOKIE_NOTICE in _extract_host_texts(parsed_pages[:1], BoilerplateConfig())[0]
    )
    assert _extract_host_texts(parsed_pages, BoilerplateConfig()) == [
        "\n".join(make_article_blocks(page_id)) for page_id in (1, 2)
    ]


@pytest.mark.parametrize("stories", [[1, 1, 1, 2, 3, 4, 5, 6], [1] * 8])
@pytest.mark.parametrize("layout", ["named", "bare"])
def test_keeps_article_duplicated_within_host(layout, stories):
    parsed_pages = [
        parse_page(page(layout, page_id, story))
        for page_id, story in enumerate(stories)
    ]
    assert _extract_host_texts(parsed_pages, BoilerplateConfig()) == [
        "\n".join(make_article_blocks(story)) for story in stories
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a&amp;b &lt;i&gt;\n &#233;&#x4e2d;&nbsp;c</p>", ["a&b <i> é中 c"]),
        ("<P>un<b>bro</B>ken<br>next<p>last", ["unbroken", "next", "last"]),
        (
            '<script>t="</p><p>x"</script><style>p{}</style><!-- <p>y --><title>z</title>a',
            ["a"],
        ),
        (
            "<p title='a > b'>1 < 2</p></div><p hidden>x<p class='a hidden b'>y",
            ["1 < 2", "y"],
        ),
        (
            "<ul><li>a<li>b</ul><svg><text>c</text></svg><svg/>d<script>cut",
            ["a", "b", "d"],
        ),
        ("a &#" + "9" * 5_000 + "; <a href='cut", ["a �"]),
    ],
    ids=["references", "inline", "unshown", "attributes", "unclosed", "cut off"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert parse_page(html).texts == blocks


HTML_FRAGMENTS = "<p> </p> <article> </article> <h1> <header> <li> <a> <> < > <br/> & x y <div id=ad>".split()


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS)).map(" ".join), min_size=1, max_size=6
    )
)
def test_extracted_text_is_subsequence_of_page_blocks(html_pages):
    parsed_pages = list(map(parse_page, html_pages))
    for parsed_page, extracted in zip(
        parsed_pages,
        _extract_host_texts(parsed_pages, BoilerplateConfig()),
        strict=True,
    ):
        remaining_blocks = iter(parsed_page.texts)
        assert all(line in remaining_blocks for line in extracted.splitlines())


@pytest.mark.parametrize("present", [True, False])
def test_handles_edge_case_rows_and_empty_table(spark, present):
    long_text = text("long", 50_000)
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "::", "just text", "just text"),
    ]
    rows += [(3, "http://a.example/x", f"<article>{long_text}", long_text)] * 2
    rows += [(4, "http://b.example", "<div>" * 20_000 + "deep", "deep")]
    result_df = extract_main_text(
        make_pages_df(spark, [row[:3] for row in rows * present])
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, main_text) for page_id, url, _, main_text in rows * present
    )
