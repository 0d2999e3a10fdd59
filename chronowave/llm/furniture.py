"""Detect boilerplate using only the markup and text of a single page.

Host-level repeat detection misses adverts, teasers and user comments that appear on only one page.
Most are identified by their tags and class names, and the rest by their wording or structure.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

from chronowave.llm.markup import HEADINGS, Element, Page

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate tags and keywords that sites also use for a wrapper around the whole page.
_LAYOUT_NAMES = frozenset(["form", "sidebar", "widget"])
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_QUALIFIED_NAMES = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]+")

# Patterns matched against whole blocks in English, German, French and Spanish: titles of comment or
# teaser sections, the first or last line of a user post, and advert labels.
_TRAILING_SECTION_TITLE = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"|\d+ responses?|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|you (?:may|might) also like)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_USER_POST_MARKER = re.compile(
    r".*\b(?:wrote|says|said|replied|commented|schrieb|sagt|a écrit|escribió|dijo|dice)\b.*:"
    r"|.*\d \w+ ago|reply|antworten|répondre|responder",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)
_MAX_CUE_LENGTH = 80


def content_block_mask(page: Page) -> list[bool]:
    """Return a mask that is true for each block outside all boilerplate ranges."""
    depth_deltas = [0] * (len(page.texts) + 1)
    for detector in (
        _find_named_boilerplate,
        _find_trailing_sections,
        _find_link_boxes,
        _find_user_posts,
        _find_nested_articles,
        _find_advert_labels,
    ):
        for start, end in detector(page):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


class ElementStarts:
    """Sorted start block indices of a collection of elements, for range queries."""

    def __init__(self, elements: Iterable[Element]):
        self._blocks = sorted(element.first for element in elements)

    def __len__(self) -> int:
        return len(self._blocks)

    def count(self, start: int, end: int) -> int:
        """Return the number of elements that begin within ``start:end``."""
        return bisect_left(self._blocks, end) - bisect_left(self._blocks, start)

    def earliest(self, start: int, end: int) -> int | None:
        """Return the first start index within ``start:end``, or ``None`` if there is none."""
        return (
            self._blocks[bisect_left(self._blocks, start)]
            if self.count(start, end)
            else None
        )


def _find_named_boilerplate(page: Page) -> Iterator[tuple[int, int]]:
    """Yield ranges marked as boilerplate by tag or attribute, excluding page wrappers and headlines."""
    cum_lengths = list(accumulate(map(len, page.texts), initial=0))
    landmarks = ElementStarts(page.tagged("h1", "main"))
    fallback_landmarks = ElementStarts(page.tagged("h2", "article"))
    headings = ElementStarts(page.tagged(*HEADINGS))
    for element in page.elements:
        if not (names := _get_boilerplate_names(element)):
            continue
        start = element.first
        end = element.last
        headline = None
        if landmarks:
            contains_article = landmarks.count(start, end) > 0
        else:
            contains_article = (
                names <= _LAYOUT_NAMES
                and fallback_landmarks.count(start, end) == len(fallback_landmarks) > 0
            )
        if (
            contains_article
            and 2 * (cum_lengths[end] - cum_lengths[start]) > cum_lengths[-1]
        ):
            continue
        if names == {"header"} and element.parent.tag not in ("", "html", "body"):
            headline = landmarks.earliest(start, end)
            if headline is None and element.parent.tag in (
                "article",
                "main",
                "section",
            ):
                headline = headings.earliest(start, end)
        yield from (
            [(start, end)]
            if headline is None
            else [(start, headline), (headline + 1, end)]
        )


def _get_boilerplate_names(element: Element) -> set[str]:
    names = {element.tag} & _BOILERPLATE_TAGS
    if element.attributes and element.tag not in ("html", "body", "main"):
        attribute_text = _QUALIFIED_NAMES.sub(
            "", " ".join(_NAME_ATTRIBUTES.findall(element.attributes))
        )
        names |= _BOILERPLATE_NAMES.intersection(
            map(str.lower, _NAME_WORDS.findall(attribute_text))
        )
    return names


def _find_trailing_sections(page: Page) -> Iterator[tuple[int, int]]:
    """Yield ranges from a title such as "Comments" to the end of its parent, unless the article resumes."""
    subheadings = page.tagged(*HEADINGS[1:])
    titles = {
        heading
        for heading in subheadings
        if _matches_cue(page.texts[heading.first], _TRAILING_SECTION_TITLE)
    }
    if not titles:
        return
    other_headings = {
        tag: ElementStarts(set(page.tagged(tag)) - titles) for tag in HEADINGS
    }
    for title in titles:
        span = title.first, title.parent.last
        if not any(
            starts.count(*span)
            for tag, starts in other_headings.items()
            if tag <= title.tag
        ):
            yield span


def _find_link_boxes(page: Page) -> Iterator[tuple[int, int]]:
    """Yield the ranges of elements that contain only a subheading and multiple links."""
    cum_links = list(accumulate(page.is_links, initial=0))
    for title in page.tagged(*HEADINGS[1:]):
        box = title.parent
        n_links = cum_links[box.last] - cum_links[title.last]
        if (
            box.first == title.first
            and box.tag != "article"
            and n_links == box.last - title.last > 1
        ):
            yield box.first, box.last


def _find_user_posts(page: Page) -> Iterator[tuple[int, int]]:
    """Return the ranges of sibling elements that each start or end with a user post marker."""
    threads = defaultdict(list)
    for post in page.tagged("article", "div", "li"):
        boundary_texts = page.texts[post.first], page.texts[post.last - 1]
        if post.last - post.first > 1 and any(
            _matches_cue(text, _USER_POST_MARKER) for text in boundary_texts
        ):
            threads[post.parent, post.tag].append(post)
    return _include_thread_titles(
        page, [posts for posts in threads.values() if len(posts) > 1]
    )


def _find_nested_articles(page: Page) -> Iterator[tuple[int, int]]:
    """Yield the ranges of articles nested in one that has its own headline and text.

    By HTML convention, such nested articles represent comments.
    """
    if len(page.tagged("article")) < 2:
        return
    enclosing = {None: None}
    nested = defaultdict(list)
    for element in reversed(page.elements):
        outer = enclosing[element.parent]
        enclosing[element] = element if element.tag == "article" else outer
        if outer and element.tag == "article":
            nested[outer].append(element)
    headlines = ElementStarts(page.tagged("h1"))
    for outer, posts in list(nested.items()):
        headline = headlines.earliest(outer.first, posts[-1].first)
        if headline is None or posts[-1].first - headline <= 2:
            del nested[outer]
    yield from _include_thread_titles(page, [posts[::-1] for posts in nested.values()])


def _include_thread_titles(
    page: Page, threads: list[list[Element]]
) -> Iterator[tuple[int, int]]:
    """Yield the ranges of each thread's posts and any subheading directly above them.

    Elements that contain a headline are not treated as posts.
    """
    if not threads:
        return
    headlines = ElementStarts(page.tagged("h1"))
    titles = ElementStarts(page.tagged(*HEADINGS[1:]))
    for posts in threads:
        spans = [(post.first, post.last) for post in posts]
        spans = [span for span in spans if not headlines.count(*span)]
        yield from spans
        if spans and titles.count(*(title_span := (spans[0][0] - 1, spans[0][0]))):
            yield title_span


def _find_advert_labels(page: Page) -> Iterator[tuple[int, int]]:
    """Yield the ranges of blocks that contain only a label such as "Advertisement".

    Headings are not checked, since advertising may be the topic of the text.
    """
    for element in page.tagged("div", "p"):
        if element.last - element.first == 1 and _matches_cue(
            page.texts[element.first], _ADVERT_LABEL
        ):
            yield element.first, element.last


def _matches_cue(text: str, pattern: re.Pattern) -> bool:
    return len(text) <= _MAX_CUE_LENGTH and pattern.fullmatch(text) is not None
