"""Redact PII, along with correlated terms that could re-identify it.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in
the corpus. Masking an entity is not enough if a nearby name still identifies it. Following Sánchez
and Batet, "C-sanitized" (2016), an entity ``c`` has information content ``IC(c) = -log p(c)``, of
which a term ``t`` discloses ``PMI(c, t) = log(p(c, t) / (p(c) p(t)))``. Probabilities are fractions
of all documents. In a document that mentions an entity, each term that reaches the disclosure
threshold is generalised to its kind or removed. Documents without entities are left unchanged.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    ln,
    xxhash64,
)

from chronowave.llm.common import arrays
from chronowave.llm.common.bitmap import broadcast_bitmap, might_contain
from chronowave.llm.common.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_key_and_text,
    take_row_keys,
    clean_text,
    join_results,
)
from chronowave.llm.common.tasks import Columns, map_texts, text_slices
from chronowave.llm.common.words import split_lowercase_terms, hash_strings
from chronowave.operators.distribution import broadcast_if_small
from chronowave.sources.workspace import checkpoint


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


# Maps each entity kind to a cheap prefilter regex, the full pattern, and a validator for matches.
# The lookbehinds do not affect the results; they stop a failed search from restarting at every
# character of a long run.
_ENTITY_DETECTORS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"[0-9]\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": ("(?:[0-9][ -]?){16}", r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
ENTITY_KINDS = tuple(_ENTITY_DETECTORS)
TERM_KIND = "term"
_TERMS_PER_PARTIAL_COUNT = 2**18
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term reveals an entity.

    A term must disclose at least ``1 / alpha`` of the entity's information content, so 1 flags only
    terms that never occur without the entity and higher values flag more. A term co-occurs with an
    entity if it appears anywhere in the same document. ``least_texts`` is the minimum number of
    distinct texts in which they must co-occur; without it, every rare word would appear to reveal
    any entity in its document.
    """

    alpha: float = 1.1
    least_texts: int = 3


def find_personal_data(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return the ``doc_id``, sanitised ``text`` and redacted ``spans`` of each input row.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as code point offsets into the
    input. Spans are ordered by kind, entities before terms, and spans of different kinds may
    overlap. A null text stays null and has no spans. IDs may be null or duplicated.
    """
    sanitised = _sanitise_documents(docs.select("doc_id", "text"), disclosure)
    return sanitised.select("document.doc_id", "document.text", "spans")


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact ``text`` as in :func:`find_personal_data`, preserving all rows and columns."""
    return _sanitise_documents(docs, disclosure).select("document.*")


def _sanitise_documents(docs: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    docs_with_terms = join_results(
        docs, _find_revealing_terms(select_key_and_text(docs), disclosure)
    )
    schema = (
        "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
    )
    redacted = arrow_udf(_redact_texts, schema)(clean_text("document.text"), "terms")
    text = coalesce("found.text", "document.text")
    return docs_with_terms.withColumn("found", redacted).select(
        col("document").withField("text", text).alias("document"), "found.spans"
    )


def _find_revealing_terms(texts: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    """Return the ``terms`` that reveal each document's entities, omitting documents with none."""
    texts = texts.withColumn("version", xxhash64("text"))
    schema = f"{ROW_KEY_SCHEMA}, version long, entity long"
    mentions = checkpoint(map_texts(texts, _extract_mentions, schema))
    versions = mentions.groupBy("entity", "version").agg(count("*").alias("copies"))

    def count_with_min_support(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        # The input has one row per key and distinct text, so both counts allow partial aggregation.
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias(count_col), count("*").alias("n_texts")
        )
        return checkpoint(
            counts.filter(col("n_texts") >= disclosure.least_texts).drop("n_texts")
        )

    entities = broadcast_if_small(
        count_with_min_support(versions, ["entity"], "n_entity")
    )
    mentions = mentions.join(entities, "entity")
    versions = checkpoint(versions.join(entities, "entity"))
    cooccurrences = _distinct_terms_by_version(texts, versions).join(
        versions, "version"
    )
    cooccurrences = cooccurrences.withColumn("term", explode("terms"))
    pair_counts = count_with_min_support(
        cooccurrences, ["entity", "n_entity", "term"], "n_both"
    )

    information_content = ln(texts.count() / col("n_entity"))
    pmi = information_content + ln(col("n_both") / col("n_term"))
    revealing_pairs = checkpoint(
        pair_counts.join(
            broadcast_if_small(_document_frequencies(texts, pair_counts)), "term"
        )
        .filter((pmi > 0) & (pmi >= information_content / disclosure.alpha))
        .select("entity", "term")
    )
    return (
        _term_occurrences(texts, revealing_pairs)
        .join(broadcast_if_small(revealing_pairs), "term")
        .join(mentions, [*ROW_KEY, "entity"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(collect_set("term").alias("terms"))
    )


def _distinct_terms_by_version(
    texts: DataFrame, target_versions: DataFrame
) -> DataFrame:
    """Return one row per target ``version`` (text hash), with its distinct ``terms``."""
    bitmap = broadcast_bitmap(target_versions, "version")

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(might_contain(bitmap, batch["version"].to_numpy()))
        words = split_lowercase_terms(batch["text"])
        terms = arrays.distinct_by_segment(words.hashes().view(np.int64), words.bounds)
        return {"version": batch["version"], "terms": arrays.to_list_array(*terms)}

    version_terms = map_texts(
        texts.select("version", "text"),
        extract_terms,
        "version long, terms array<long>",
    )
    return version_terms.dropDuplicates(["version"])


def _document_frequencies(texts: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Count the documents containing each target term, pre-aggregating within each partition."""
    bitmap = broadcast_bitmap(target_terms, "term")

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        columns = (
            np.fromiter(values, np.int64) for values in (counts, counts.values())
        )
        return pa.record_batch(list(columns), ["term", "n_term"])

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for column in (batch["text"] for batch in batches):
            for row_slice in text_slices(column):
                counts.update(
                    _filter_terms_by_bitmap(column[row_slice], bitmap)[0].tolist()
                )
                if len(counts) >= _TERMS_PER_PARTIAL_COUNT:
                    yield to_record_batch(counts)
                    counts.clear()
        yield to_record_batch(counts)

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term long, n_term long"
    )
    return checkpoint(
        partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))
    )


def _term_occurrences(texts: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Return the target terms found in each document that may mention an entity."""
    bitmap = broadcast_bitmap(target_terms, "term")

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(_may_contain_entity(batch["text"]))
        terms, bounds = _filter_terms_by_bitmap(batch["text"], bitmap)
        return {**take_row_keys(batch, arrays.segment_ids(bounds)), "term": terms}

    return map_texts(texts, extract_terms, f"term long, {ROW_KEY_SCHEMA}")


def _filter_terms_by_bitmap(
    texts: pa.Array, bitmap: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes that pass the bitmap filter, with segment bounds."""
    words = split_lowercase_terms(texts)
    terms = words.hashes().view(np.int64)
    mask = might_contain(bitmap, terms)
    bounds = arrays.sizes_to_bounds(arrays.segment_sums(mask, words.bounds))
    return arrays.distinct_by_segment(terms[mask], bounds)


def _may_contain_entity(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, "[0-9@]")


def _find_entity_spans(texts: pa.Array) -> dict[int, list[_Span]]:
    """Map row indices to the valid leftmost matches of each kind, omitting rows with none."""
    candidate_rows = np.flatnonzero(_may_contain_entity(texts))
    texts = texts.take(candidate_rows)
    spans_by_row = {}
    for kind, (prefilter, pattern, is_valid) in _ENTITY_DETECTORS.items():
        find_matches = regex.compile(pattern).finditer
        for i in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            for match in find_matches(texts[i].as_py()):
                if is_valid(match[0]):
                    spans_by_row.setdefault(int(candidate_rows[i]), []).append(
                        _Span(kind, *match.span())
                    )
    return spans_by_row


def _extract_mentions(batch: pa.RecordBatch) -> Columns:
    """Return one row per document and distinct entity."""
    rows, entity_keys = [], []
    for row, spans in _find_entity_spans(batch["text"]).items():
        text = batch["text"][row].as_py()
        row_entity_keys = {_normalise_entity(text, span) for span in spans}
        rows += [row] * len(row_entity_keys)
        entity_keys += row_entity_keys

    rows = np.array(rows, np.int64)
    return {
        **take_row_keys(batch, rows),
        "version": batch["version"].take(rows),
        "entity": hash_strings(pa.array(entity_keys, pa.string())).view(np.int64),
    }


def _normalise_entity(text: str, span: _Span) -> str:
    """Return a canonical key for an entity, ignoring case and number formatting."""
    value = text[span.start : span.end].lower()
    is_number = span.kind in ("card", "phone")
    return span.kind + ("".join(filter(str.isdigit, value)) if is_number else value)


def _non_entity_mask(
    starts: np.ndarray, ends: np.ndarray, spans: Iterable[_Span]
) -> np.ndarray:
    """Return a mask of the terms that do not overlap any entity span."""
    mask = np.ones(len(starts), bool)
    for span in spans:
        mask[
            np.searchsorted(ends, span.start, "right") : np.searchsorted(
                starts, span.end
            )
        ] = False
    return mask


def _redact_texts(texts: pa.Array, revealing_terms: pa.Array) -> pa.Array:
    """Return each redacted text and its spans. The text is null if nothing was redacted."""
    spans_by_row = _find_entity_spans(texts)
    spans = [spans_by_row.get(row, []) for row in range(len(texts))]
    redacted = [None] * len(texts)
    for row, row_spans in spans_by_row.items():
        if revealing_terms[row].is_valid:
            words = split_lowercase_terms(texts[row : row + 1])
            starts, ends = words.character_spans()
            mask = np.isin(
                words.hashes().view(np.int64), revealing_terms[row].values.to_numpy()
            )
            mask &= _non_entity_mask(starts, ends, row_spans)
            row_spans += [
                _Span(TERM_KIND, *offsets)
                for offsets in np.column_stack((starts, ends))[mask].tolist()
            ]
        redacted[row] = _replace_spans(texts[row].as_py(), row_spans)
    columns = [pa.array(redacted, pa.string()), pa.array(spans, _SPANS_TYPE)]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])


def _replace_spans(text: str, spans: Iterable[_Span]) -> str:
    """Replace spans with placeholders. Overlapping spans merge and use the first placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                _get_placeholder(span.kind, text[span.start : span.end]),
            ]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _get_placeholder(kind: str, value: str) -> str:
    """Return a typed placeholder for entities, numbers and names, or ``[REMOVED]`` otherwise."""
    if kind != TERM_KIND:
        return f"[{kind.upper()}]"
    return (
        "[NUMBER]" if value.isdigit() else "[NAME]" if value.istitle() else "[REMOVED]"
    )
