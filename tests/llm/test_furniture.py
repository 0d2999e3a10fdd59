"""Tests for separating articles from boilerplate without class-name hints. All pages are synthetic."""

import pytest

from chronowave.llm.extraction import BoilerplateConfig, _extract_host_texts
from chronowave.llm.furniture import content_block_mask
from chronowave.llm.markup import parse_page
from tests.llm.corpora import text

MENU_HTML = "<div><a href='/'>Home</a> <a href='/news'>News</a> <a href='/about'>About us</a></div>"
FOOTER_HTML = f"<div><p>{text('small print', 25)}</p></div>"
LAYOUTS = {
    "posts outweigh the article": "<div><h1>{title}</h1>{body}</div><div>{posts}</div>",
    "teasers outweigh the article": "<div id=a><h1>{title}</h1>{body}</div><div>{teasers}</div>",
    "posts in main": "<main><div><h1>{title}</h1>{body}</div><div>{posts}</div></main>",
    "posts in the article": "<article><h1>{title}</h1>{body}<h3>Your views</h3>{posts}</article>",
    "nested article": "<article><h1>{title}</h1>{body}<article>{essay}</article></article>",
    "longer article beside": "<article><h1>{title}</h1>{body}</article><article>{essay}</article>",
    "titled comments": "<h1>{title}</h1>{body}<h2>1 Comment</h2><p>{essay}</p>",
    "link box": "<article><h1>{title}</h1>{body}<div><h3>Read on</h3>{links}</div></article>",
    "advert label": "<article><h1>{title}</h1><div>Advertisement</div>{body}</article>",
    "headline apart": "<div><div id=a><h1>{title}</h1></div><div id=b>{body}</div></div>",
    "second-level headline": "<div><h2>{title}</h2><div>{body}</div></div>",
    "headline in a header": "<article><header><h2>{title}</h2></header>{body}</article>",
    "form around all": "<form><div><h2>{title}</h2>{body}</div></form>",
    "wrapper named sidebar": "<div class=sidebar-left><article><h2>{title}</h2>{body}</article></div>",
}


def make_article_blocks(article_id):
    return [
        text(f"title {article_id}", 6),
        *(text(f"part {article_id} {n}", 40) for n in range(4)),
    ]


def page(layout, page_id):
    def render_items(template, n_words):
        return "".join(
            template.format(text(f"{template} {page_id} {n}", n_words))
            for n in range(12)
        )

    title, *paragraphs = make_article_blocks(page_id)
    content_html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        posts=render_items(
            "<div><div>A reader wrote on 3 May:</div><p>{}</p></div>", 30
        ),
        teasers=render_items("<div><p>{}</p></div>", 30),
        links=render_items("<p><a href='/other'>{}</a></p>", 6),
        essay=text(f"essay {page_id}", 400),
    )
    return MENU_HTML + content_html + FOOTER_HTML


@pytest.mark.parametrize("n_pages", [1, 3, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, n_pages):
    parsed_pages = [parse_page(page(layout, page_id)) for page_id in range(n_pages)]
    assert _extract_host_texts(parsed_pages, BoilerplateConfig()) == [
        "\n".join(make_article_blocks(n)) for n in range(n_pages)
    ]


@pytest.mark.parametrize(
    "html",
    [
        "<h1>Syntax</h1><h2>Comments</h2><p>They start with #.<h2>Strings</h2><p>Quoted.",
        "<h1>Talk</h1><div><p>The mayor said:</p><p>It will be built.</p></div><p>It was not.",
        "<h1>Soup</h1><div><p>Step 1<p>Boil.</div><div><p>Step 2<p>Stir.</div>",
        "<article><h1>Live</h1><article>Kick-off.</article><article>Goal.</article></article>",
        "<h1>Media</h1><h2>Advertisement</h2><p>It pays for most of them.",
        "<section><h2>Tools</h2><p><a>One</a><p><a>Two</a><p>Both are free.</section>",
    ],
    ids=[
        "section on comments",
        "quotation",
        "steps",
        "live report",
        "subheading",
        "cited links",
    ],
)
def test_keeps_article_text_that_resembles_boilerplate(html):
    assert all(content_block_mask(parse_page(html)))


def test_keeps_shorter_sections_after_introduction():
    blocks = [
        text("title", 6),
        text("introduction", 80),
        *(text(n, 60) for n in range(3)),
    ]
    sections = "".join(f"<section><p>{block}</p></section>" for block in blocks[2:])
    html = f"{MENU_HTML}<div><div><h1>{blocks[0]}</h1><p>{blocks[1]}</p></div>{sections}</div>{FOOTER_HTML}"
    assert _extract_host_texts([parse_page(html)], BoilerplateConfig()) == [
        "\n".join(blocks)
    ]


def test_misnested_inline_tags_do_not_split_blocks_or_expose_hidden_text():
    html = "<font><p>un</font>broken</p><p><span hidden><span>a</span>b</span>c"
    assert parse_page(html).texts == ["unbroken", "c"]
