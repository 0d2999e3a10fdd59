"""Extract the main text of web pages by detecting content repeated across the pages of a host.

The token streams (tags and words) of a host's pages are concatenated and indexed by a suffix array.
Its intervals identify long repeated substrings, and each token is assigned the maximum number of
distinct pages that share a substring covering it. Text shared by most pages is treated as the
host's template and removed. The remaining unique runs locate the article.

Repetition alone is not sufficient, since an advert may appear once and an article may be duplicated.
Boilerplate detected by per-page heuristics is therefore also removed (see
:mod:`chronowave.llm.furniture`), and repeated text inside the article is kept unless it belongs to
the template.

A host too large for one suffix array is partitioned into shards, and token window counts are summed
across them. Every page is thus compared with its whole host, regardless of partitioning. Most
windows occur in only one shard, so the shards first compare short fingerprints and exchange full
hashes and counts only for windows whose fingerprint also occurs in another shard.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from chronowave.functions.hashing import random_bucket
from chronowave.llm.common import arrays
from chronowave.llm.common.documents import clean_text
from chronowave.llm.common.suffixes import SuffixArray
from chronowave.llm.common.tasks import Columns, map_groups, map_texts
from chronowave.llm.common.words import hash_strings, split_on_whitespace
from chronowave.llm.furniture import ElementStarts, content_block_mask
from chronowave.llm.markup import Element, Page, parse_page
from chronowave.operators.distribution import join_lookup

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_MIN_PAGE_BYTES = 4_096
_COVERED_SHARE = 0.8
_CONTAINER_TAGS = frozenset(
    ["", *"article body center div form html main section td".split()]
)
# Blocks such as a summary and a date may appear between a headline and its article.
_MAX_LEAD_BLOCKS = 3
_SHARD_KEY = ["host", "shard"]
# Non-negative buckets hold window data; negative buckets hold page-level data.
_COUNTS_SCHEMA = (
    "host long, shard long, bucket long, size long, windows binary, holders binary"
)
_PARSED_SCHEMA = (
    "host long, shard long, shards long, page_id long, url string, page binary"
)
_WORDS_SCHEMA = "host long, shard long, words long, template_words long"
_TEXTS_SCHEMA = "page_id long, url string, text string"
# A fingerprint space of this size gives a collision rate of a few percent of windows.
_FINGERPRINTS_PER_SHARD = 2**23
_FINGERPRINTS_PER_BUCKET = 4 * _FINGERPRINTS_PER_SHARD
# A window's rank and page count within a shard are packed into one integer: rank * unit + count.
_RANK_UNIT = 2**32


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for detecting a host's template.

    A repeated substring must span at least ``least_tokens`` tags and words. It belongs to the
    template if it occurs in at least ``least_pages`` distinct pages and at least ``least_share`` of
    the host's distinct pages. A host with more than ``shard_bytes`` of HTML is randomly partitioned
    into shards of about that size, each with its own suffix array. Sharding bounds the work per task
    and does not affect the result.
    """

    least_tokens: int = 6
    least_pages: int = 5
    least_share: float = 0.8
    shard_bytes: int = 2 * 2**20


class _HostCounts(NamedTuple):
    """Host-wide page counts for the windows that one shard has in common with other shards.

    Each window is identified by the rank of its hash within that shard. The rank after the last
    window holds the host's total number of distinct pages.
    """

    ranks: np.ndarray
    holders: np.ndarray


def extract_main_text(
    pages: DataFrame, boilerplate: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main text of each page.

    Takes ``page_id``, ``url`` and ``html`` columns and returns ``page_id``, ``url`` and ``text``.
    The text has one line per block, in page order; it is empty if the HTML is null or has no
    article. Pages without a host are compared with each other. IDs may be null or duplicated, and
    pages with identical tokens are counted once.
    """
    host = lower(regexp_extract(clean_text("url"), _HOST_PATTERN, 1))
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        clean_text("html").alias("html"),
        xxhash64(host).alias("host"),
    )
    host_bytes = F.sum(greatest(octet_length("html"), lit(_MIN_PAGE_BYTES)))
    shard_counts = pages.groupBy("host").agg(
        ceil(host_bytes / boilerplate.shard_bytes).alias("shards")
    )
    shard = zeroifnull(random_bucket(col("shards"), "page_id", "url", "html"))
    sharded_pages = join_lookup(
        pages, shard_counts.filter("shards > 1"), ["host"]
    ).withColumn("shard", shard)

    def extract(rows: pa.RecordBatch) -> Columns:
        texts = _extract_host_texts(
            [parse_page(html) for html in rows["html"].to_pylist()], boilerplate
        )
        return {"page_id": rows["page_id"], "url": rows["url"], "text": texts}

    small_host_texts = map_groups(
        sharded_pages.filter("shards IS NULL"), ["host"], extract, _TEXTS_SCHEMA
    )
    return small_host_texts.unionByName(
        _extract_sharded_texts(sharded_pages.filter("shards > 1"), boilerplate)
    )


def _extract_sharded_texts(
    sharded_pages: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Extract text for multi-shard hosts, matching :func:`_extract_host_texts` on the whole host."""
    # All passes below belong to one query plan, so they reuse the same shuffle of the parsed pages.
    parsed = map_texts(
        sharded_pages.withColumnRenamed("html", "text"), _parse_pages, _PARSED_SCHEMA
    )
    shards = parsed.groupBy(*_SHARD_KEY)

    def cogroup_shards(
        side_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = shards.cogroup(side_df.groupBy(*_SHARD_KEY))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(rows, side_rows, config), schema
        )

    fingerprints = shards.applyInArrow(
        lambda rows: _shard_fingerprints(rows, config), _COUNTS_SCHEMA
    )
    shared = map_groups(
        fingerprints, ["host", "bucket"], _find_shared_fingerprints, _COUNTS_SCHEMA
    )
    counts = cogroup_shards(shared, _count_shard_windows, _COUNTS_SCHEMA)
    totals = map_groups(counts, ["host", "bucket"], _sum_bucket_counts, _COUNTS_SCHEMA)

    host_sums = (
        F.sum(name).over(Window.partitionBy("host"))
        for name in ("template_words", "words")
    )
    word_counts = cogroup_shards(totals, _count_shard_words, _WORDS_SCHEMA)
    host_flags = word_counts.select(
        *_SHARD_KEY, _is_single_article_host(*host_sums).alias("one_article")
    )
    totals = totals.unionByName(host_flags, allowMissingColumns=True)
    return cogroup_shards(totals, _extract_shard_texts, _TEXTS_SCHEMA)


def _parse_pages(rows: pa.RecordBatch) -> Columns:
    pages = [parse_page(html).to_bytes() for html in rows["text"].to_pylist()]
    return {**dict(zip(rows.schema.names, rows.columns)), "page": pages}


def _deserialize_pages(rows: pa.Table) -> list[Page]:
    return list(map(Page.from_bytes, rows["page"].to_pylist()))


def _shard_fingerprints(rows: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Return a shard's distinct window fingerprints and page hashes, grouped by bucket."""
    streams = _token_streams(_deserialize_pages(rows)).unique()
    n_shards = rows["shards"][0].as_py()
    tokenized = split_on_whitespace(streams)
    _, windows, _ = _hash_windows(
        tokenized.hashes(), tokenized.bounds, config.least_tokens
    )
    fingerprints = np.sort(_to_fingerprints(windows, n_shards))
    page_hashes = hash_strings(streams).view(np.int64)
    fingerprints = fingerprints[arrays.run_start_mask(fingerprints)]
    buckets = (
        np.append(fingerprints, ~_to_fingerprints(page_hashes, n_shards))
        // _FINGERPRINTS_PER_BUCKET
    )
    fingerprints = np.append(fingerprints, page_hashes)
    return pa.table(
        _pack_counts(
            fingerprints,
            np.zeros_like(fingerprints),
            "bucket",
            buckets,
            **_get_shard_key(rows),
        )
    )


def _to_fingerprints(windows: np.ndarray, n_shards: int) -> np.ndarray:
    """Truncate each hash to a fingerprint whose range grows with the host's shard count."""
    divisor = 2**64 // (n_shards * _FINGERPRINTS_PER_SHARD) + 1
    return (windows.view(np.uint64) // divisor).view(np.int64)


def _get_shard_key(rows: pa.Table) -> dict[str, int]:
    return {name: rows[name][0].as_py() for name in _SHARD_KEY}


def _find_shared_fingerprints(rows: pa.RecordBatch) -> Columns:
    """Return, for each shard, its fingerprints in this bucket that also occur in another shard.

    A duplicate page's hash is returned to every shard containing it except the lowest-numbered one,
    so that only that shard counts the page.
    """
    fingerprints, zero_counts = _unpack_counts(rows)
    shards = np.repeat(rows["shard"].to_numpy(), rows["size"].to_numpy())
    _, inverse, n_shards = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    emit_mask = n_shards[inverse] > 1
    host = rows["host"][0].as_py()
    bucket = rows["bucket"][0].as_py()
    if bucket < 0:
        first_shards = np.full(len(n_shards), shards.max())
        np.minimum.at(first_shards, inverse, shards)
        emit_mask = shards > first_shards[inverse]
    return _pack_counts(
        fingerprints[emit_mask],
        zero_counts[emit_mask],
        "shard",
        shards[emit_mask],
        host=host,
        bucket=bucket,
    )


def _count_shard_windows(
    rows: pa.Table, matches: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Count a shard's distinct pages containing each window that has a shared fingerprint.

    ``matches`` holds the shared fingerprints and the hashes of pages counted by an earlier shard.
    """
    streams = _token_streams(_deserialize_pages(rows)).unique()
    tokenized = split_on_whitespace(streams)
    _, windows, bounds = _hash_windows(
        tokenized.hashes(), tokenized.bounds, config.least_tokens
    )
    windows, bounds = arrays.distinct_by_segment(windows, bounds)
    is_page_bucket = matches["bucket"].to_numpy() < 0
    (duplicates, _), (shared, _) = _unpack_counts(
        matches.filter(is_page_bucket)
    ), _unpack_counts(matches.filter(~is_page_bucket))
    is_counted = ~np.isin(hash_strings(streams).view(np.int64), duplicates)
    windows, inverse = np.unique(windows, return_inverse=True)
    page_counts = np.bincount(
        inverse[is_counted[arrays.segment_ids(bounds)]], minlength=len(windows)
    )
    fingerprints = _to_fingerprints(windows, rows["shards"][0].as_py())
    ranks = np.append(
        np.flatnonzero(pc.is_in(fingerprints, pa.array(shared))), len(windows)
    )
    packed_counts = ranks * _RANK_UNIT + np.append(page_counts, is_counted.sum())[ranks]
    windows = np.append(windows, 0)
    buckets = np.append(fingerprints // _FINGERPRINTS_PER_BUCKET, -1)
    return pa.table(
        _pack_counts(
            windows[ranks],
            packed_counts,
            "bucket",
            buckets[ranks],
            **_get_shard_key(rows),
        )
    )


def _sum_bucket_counts(rows: pa.RecordBatch) -> Columns:
    """Sum a bucket's counts and return, by shard and rank, the totals a shard cannot compute locally."""
    windows, packed_counts = _unpack_counts(rows)
    ranks, page_counts = np.divmod(packed_counts, _RANK_UNIT)
    shards = np.repeat(rows["shard"].to_numpy(), rows["size"].to_numpy())
    _, inverse, n_shards = np.unique(windows, return_inverse=True, return_counts=True)
    totals = np.bincount(inverse, page_counts).astype(np.int64)[inverse]
    emit_mask = (n_shards[inverse] > 1) & (totals > 1)
    host = rows["host"][0].as_py()
    bucket = rows["bucket"][0].as_py()
    return _pack_counts(
        ranks[emit_mask],
        totals[emit_mask],
        "shard",
        shards[emit_mask],
        host=host,
        bucket=bucket,
    )


def _pack_counts(
    windows: np.ndarray,
    holders: np.ndarray,
    key: str,
    key_values: np.ndarray,
    **constants: int,
) -> Columns:
    """Pack ``windows`` and their ``holders`` counts into one row per distinct value of column ``key``.

    Both arrays are compressed; the window hashes are sorted and delta-encoded first.
    """
    order = np.lexsort((windows, key_values))
    key_values, sizes = np.unique(key_values, return_counts=True)
    groups = [
        order[start:end] for start, end in pairwise(arrays.sizes_to_bounds(sizes))
    ]
    deltas = (np.diff(windows[group], prepend=0) for group in groups)
    return {
        **{
            name: np.full(len(key_values), value, np.int64)
            for name, value in constants.items()
        },
        key: key_values,
        "size": sizes,
        "windows": pa.array(map(arrays.compressed, deltas), pa.binary()),
        "holders": pa.array(
            (arrays.compressed(holders[group]) for group in groups), pa.binary()
        ),
    }


def _unpack_counts(counts: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    counts = counts.filter(counts["size"].is_valid())
    deltas, page_counts = (
        map(arrays.decompressed, counts[name].to_pylist(), counts["size"].to_pylist())
        for name in ("windows", "holders")
    )
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *map(np.cumsum, deltas)]), np.concatenate(
        [empty, *page_counts]
    )


def _count_shard_words(
    rows: pa.Table, totals: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Count the words in a shard's articles, and how many of them are in template blocks."""
    host_counts = _HostCounts(*_unpack_counts(totals))
    word_counts, keep_mask, in_template = _classify_blocks(
        _deserialize_pages(rows), config, host_counts
    )
    sums = {
        "words": word_counts[keep_mask].sum(),
        "template_words": word_counts[keep_mask & in_template].sum(),
    }
    return pa.Table.from_pylist([_get_shard_key(rows) | sums])


def _extract_shard_texts(
    rows: pa.Table, host_stats: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Extract each page's text using the host-wide totals and the host's ``one_article`` flag."""
    host_counts = _HostCounts(*_unpack_counts(host_stats))
    pages = _deserialize_pages(rows)
    _, keep_mask, in_template = _classify_blocks(pages, config, host_counts)
    if not pc.any(host_stats["one_article"]).as_py():
        keep_mask &= ~in_template
    texts = pa.array(_join_kept_blocks(pages, keep_mask), pa.string())
    return rows.select(["page_id", "url"]).append_column("text", texts)


def _extract_host_texts(pages: list[Page], config: BoilerplateConfig) -> list[str]:
    word_counts, keep_mask, in_template = _classify_blocks(pages, config)
    if not _is_single_article_host(
        word_counts[keep_mask & in_template].sum(), word_counts[keep_mask].sum()
    ):
        keep_mask &= ~in_template
    return _join_kept_blocks(pages, keep_mask)


def _is_single_article_host(
    template_words: int | Column, total_words: int | Column
) -> bool | Column:
    """Return whether nearly all article text is classified as template, implying copies of one article."""
    return template_words >= _COVERED_SHARE * total_words


def _classify_blocks(
    pages: list[Page], config: BoilerplateConfig, host_counts: _HostCounts | None = None
) -> tuple[np.ndarray, ...]:
    """Return per-block word counts, an article mask and a template mask."""
    word_counts, unique_words, in_template = _measure_block_repeats(
        pages, config, host_counts
    )
    keep_mask = np.zeros(len(word_counts), bool)
    for page, (start, end) in zip(pages, pairwise(_block_bounds(pages)), strict=True):
        if page.texts:
            keep_mask[start:end] = _article_block_mask(
                page, unique_words[start:end].tolist()
            )
    return word_counts, keep_mask, in_template


def _block_bounds(pages: list[Page]) -> np.ndarray:
    return arrays.sizes_to_bounds([len(page.texts) for page in pages])


def _join_kept_blocks(pages: list[Page], keep_mask: np.ndarray) -> list[str]:
    return [
        "\n".join(compress(page.texts, keep_mask[start:end]))
        for page, (start, end) in zip(
            pages, pairwise(_block_bounds(pages)), strict=True
        )
    ]


def _token_streams(pages: list[Page]) -> pa.Array:
    """Return each page's tags and words as one string, terminated by an end-of-page sentinel."""
    streams = (
        " ".join(
            f"<{' <'.join(tags)} {text}"
            for tags, text in zip(page.tags_before, page.texts)
        )
        for page in pages
    )
    return pa.array([f"{stream} <" for stream in streams])


def _hash_windows(
    tokens: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return window start offsets, hashes and per-stream bounds, excluding end-of-page sentinels."""
    starts, bounds = arrays.window_starts(bounds, width + 1)
    return starts, arrays.sliding_reduce(tokens, width)[starts].view(np.int64), bounds


def _measure_block_repeats(
    pages: list[Page], config: BoilerplateConfig, host_counts: _HostCounts | None
) -> tuple[np.ndarray, ...]:
    """Return per-block word counts, unique word counts and a template mask.

    A word shared by n pages contributes 1/n to the unique word count.
    """
    page_counts, starts, n_distinct = _count_sharing_pages(
        _token_streams(pages), config.least_tokens, host_counts
    )
    word_counts = np.array(
        [text.count(" ") + 1 for page in pages for text in page.texts], np.int64
    )
    tag_counts = np.array(
        [len(tags) or 1 for page in pages for tags in page.tags_before], np.int64
    )
    block_bounds = _block_bounds(pages)
    ends = arrays.sizes_to_bounds(word_counts + tag_counts)
    ends = ends[1:] + np.repeat(starts - ends[block_bounds[:-1]], np.diff(block_bounds))
    page_counts = page_counts[arrays.concat_ranges(ends - word_counts, word_counts)]
    bounds = arrays.sizes_to_bounds(word_counts)

    min_pages = max(config.least_pages, config.least_share * n_distinct)
    template_words = arrays.segment_sums(page_counts >= min_pages, bounds)
    return (
        word_counts,
        arrays.segment_sums(1 / page_counts, bounds),
        template_words >= _COVERED_SHARE * word_counts,
    )


def _count_sharing_pages(
    streams: pa.Array, width: int, host_counts: _HostCounts | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """For each token of the distinct streams, find the maximum page count of any substring covering it.

    Also returns each stream's start offset and the number of distinct streams. If ``host_counts`` is
    given, the streams are one shard of a host and all counts are host-wide.
    """
    encoded = streams.dictionary_encode()
    tokenized = split_on_whitespace(encoded.dictionary)
    tokens = tokenized.hashes()
    n_distinct = len(encoded.dictionary)
    tokens[tokenized.bounds[1:] - 1] = np.arange(
        n_distinct
    )  # Unique sentinels stop repeats from spanning pages.
    interval_ids = SuffixArray(tokens, width).interval
    page_counts = np.bincount(
        arrays.distinct_by_segment(interval_ids, tokenized.bounds)[0]
    )[interval_ids]
    if host_counts is not None:
        starts, windows, _ = _hash_windows(tokens, tokenized.bounds, width)
        windows, ranks = np.unique(windows, return_inverse=True)
        totals = np.zeros(len(windows) + 1, np.int64)
        totals[host_counts.ranks] = host_counts.holders
        page_counts[starts] = np.maximum(page_counts[starts], totals[ranks])
        n_distinct = max(n_distinct, totals[-1])
    max_page_counts = arrays.sliding_reduce(
        np.pad(page_counts, (width - 1, 0)), width, np.maximum
    )
    return max_page_counts, tokenized.bounds[encoded.indices.to_numpy()], n_distinct


def _article_block_mask(page: Page, unique_words: list[float]) -> list[bool]:
    """Return a mask of the non-boilerplate blocks in the element containing the page's unique text."""
    keep_mask = content_block_mask(page)
    unique_words = [count * keep for count, keep in zip(unique_words, keep_mask)]
    weights = (
        count / (1 + 9 * is_link) for count, is_link in zip(unique_words, page.is_links)
    )
    cum_weights = list(accumulate(weights, initial=0))
    headlines = ElementStarts(
        element for element in page.tagged("h1") if keep_mask[element.first]
    )
    article = _find_declared_article(page, cum_weights, headlines)
    if article is None:
        article = _infer_article(page, cum_weights, headlines)
        keep_mask = [
            keep and not is_link for keep, is_link in zip(keep_mask, page.is_links)
        ]
    article_blocks = range(article.first, article.last)
    if article.tag != "article":
        article_blocks = _trim_repeated_blocks(page, article_blocks, unique_words)
    if not headlines.count(article.first, article.last):
        article_blocks = _extend_to_headline(page, article_blocks, unique_words)
    return [keep and i in article_blocks for i, keep in enumerate(keep_mask)]


def _element_weight(element: Element, cum_weights: list[float]) -> float:
    return cum_weights[element.last] - cum_weights[element.first]


def _find_declared_article(
    page: Page, cum_weights: list[float], headlines: ElementStarts
) -> Element | None:
    """Return the best ``<article>`` or ``<main>`` element, ranked by headline presence, then unique text.

    Elements with less than a tenth of the page's unique text are skipped as teasers.
    """

    def score(element: Element) -> tuple[bool, float]:
        return headlines.count(element.first, element.last - 1) > 0, _element_weight(
            element, cum_weights
        )

    for tag in ("article", "main"):
        candidates = [
            elem
            for elem in page.tagged(tag)
            if 10 * _element_weight(elem, cum_weights) >= cum_weights[-1]
        ]
        if candidates:
            return max(candidates, key=score)
    return None


def _infer_article(
    page: Page, cum_weights: list[float], headlines: ElementStarts
) -> Element:
    """Return the smallest container with over half of the unique text.

    The result is widened to its parent if siblings hold the headline or similar content.

    Comments or teasers can collectively outweigh an article, so a lower-weight container is
    preferred if it has a headline and directly contains more unique text than any other.
    """
    article = _find_heaviest_container(page, cum_weights)
    has_headline = headlines.count(article.first, article.last - 1) > 0
    if not has_headline or 2 * _element_weight(article, cum_weights) > cum_weights[-1]:
        candidates = (
            element
            for element in page.elements
            if 2 * _element_weight(element, cum_weights) > cum_weights[-1]
        )
        article = next(candidates, page.elements[-1])
    while article.tag not in _CONTAINER_TAGS:
        article = article.parent
    siblings = [elem for elem in page.elements if elem.parent is article.parent]
    siblings = [
        elem
        for elem in siblings
        if elem is not article and _element_weight(elem, cum_weights)
    ]
    section_weight = sum(
        _element_weight(sibling, cum_weights)
        for sibling in siblings
        if sibling.tag == "section"
    )
    for sibling in siblings:
        same_markup = (sibling.tag, sibling.attributes) == (
            article.tag,
            article.attributes,
        )
        is_headline = sibling.tag in ("h1", "header") and sibling.first < article.first
        if is_headline or (
            same_markup and (sibling.tag == "section" or sibling.attributes)
        ):
            return article.parent
    return (
        article.parent
        if section_weight > _element_weight(article, cum_weights)
        else article
    )


def _find_heaviest_container(page: Page, cum_weights: list[float]) -> Element:
    """Return the container with the most unique text, excluding text in nested containers."""
    direct_weights = {}
    nested_weights = defaultdict(float)
    for element in page.elements:
        if element.tag in _CONTAINER_TAGS:
            direct_weights[element] = (
                _element_weight(element, cum_weights) - nested_weights[element]
            )
        nested_weights[element.parent] += nested_weights[element] + direct_weights.get(
            element, 0
        )
    return max(direct_weights, key=direct_weights.get)


def _extend_to_headline(page: Page, blocks: range, unique_words: list[float]) -> range:
    """Extend the range to a headline just above it, if the headline is comparably unique."""

    def unique_ratio(span: range) -> float:
        return sum(unique_words[i] for i in span) / sum(
            page.texts[i].count(" ") + 1 for i in span
        )

    for heading in reversed(page.tagged("h1", "h2")):
        if not 0 <= blocks.start - heading.last <= _MAX_LEAD_BLOCKS:
            continue
        # A subheading followed by other text is the title of that text, not of the article.
        is_title = heading.tag == "h1" or heading.last == blocks.start
        is_unique = 3 * unique_ratio(
            range(heading.first, heading.last)
        ) > 2 * unique_ratio(blocks)
        if (
            is_title
            and is_unique
            and not any(page.is_links[heading.first : blocks.start])
        ):
            return range(heading.first, blocks.stop)
        break
    return blocks


def _trim_repeated_blocks(
    page: Page, blocks: range, unique_words: list[float]
) -> range:
    """Trim repeated blocks from both ends, unless the page itself is mostly duplicated content."""
    unique_blocks = [
        i for i in blocks if 3 * unique_words[i] > 2 * (page.texts[i].count(" ") + 1)
    ]
    if 2 * sum(unique_words[i] for i in unique_blocks) <= sum(
        unique_words[i] for i in blocks
    ):
        return blocks
    return range(unique_blocks[0], unique_blocks[-1] + 1)
