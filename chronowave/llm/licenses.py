"""Detect licenses in text with ordered signature rules, using only built-in Spark functions.

Texts are prefiltered by intersecting their words with the rule keywords, so most skip regex
matching entirely. Each match becomes a row with a word span, and a per-document window suppresses
spans contained in another of equal or higher priority. For example, "CC BY-NC-SA" is not also
reported as "CC BY-NC". Only the spans are shuffled, never the texts.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    flatten,
    from_json,
    inline_outer,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from chronowave.functions.barrier import evaluate_once
from chronowave.llm.common.documents import clean_text
from chronowave.llm.license_rules import BASE_RULES, RULES, Rule

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<rule_idx: int, label: string, pattern: string, priority: int, confidence: double>"
_DOCUMENT_KEY = ["doc_id", "n_words", "row_idx"]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate the detections of :func:`find_licenses` into one row per input row.

    Returns ``doc_id``, ``n_words``, the base phrase count ``n_base``, the start positions of the
    first and last base phrase (``first_word`` and ``last_word``, null if none), ``base_labels`` and
    all ``labels`` (both sorted and comma-separated), and the maximum confidence as ``score`` (0 if
    none). Null or empty text has zero words. IDs may be null or duplicated.
    """
    is_base = col("is_base")

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    matches_by_doc = _find_unsuppressed_matches(docs, rules).groupBy(*_DOCUMENT_KEY)
    return matches_by_doc.agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start"))).alias("first_word"),
        F.max(when(is_base, col("start"))).alias("last_word"),
        concat_distinct(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        zeroifnull(F.max("confidence")).alias("score"),
    ).drop("row_idx")


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per license detection.

    The columns are ``doc_id``, ``label``, ``start``, ``end``, ``confidence`` and ``is_base``.
    Positions are zero-based word offsets, with ``end`` exclusive. Words are delimited by any
    non-alphanumeric ASCII character. Ties between identical spans of equal priority go to the
    earlier rule. Base phrases are never suppressed.
    """
    detections = _find_unsuppressed_matches(docs, rules).filter(
        col("label").isNotNull()
    )
    return detections.select("doc_id", "label", "start", "end", "confidence", "is_base")


def _find_unsuppressed_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return unsuppressed matches. A document with no matches gets one row with null match fields."""
    matches = _match_rules(docs, [*BASE_RULES, *rules])
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", desc("end"), desc("priority"), "rule_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_end = lit(None)
    for priority in sorted({rule.priority for rule in rules}):
        max_end = F.max(when(col("priority") >= priority, col("end"))).over(
            preceding_window
        )
        max_preceding_end = when(col("priority") == priority, max_end).otherwise(
            max_preceding_end
        )
    flagged_matches = matches.withColumns(
        {
            "is_base": col("rule_idx") < len(BASE_RULES),
            "contained": coalesce(max_preceding_end >= col("end"), lit(False)),
        }
    )
    return flagged_matches.filter(col("is_base") | ~col("contained"))


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules whose keyword is in the text and return each match with ``start`` and ``end``."""
    rules_by_keyword = defaultdict(list)
    for idx, rule in enumerate(rules):
        word_regex = f" (?:{rule.pattern})(?= )"
        rules_by_keyword[rule.keyword].append(
            rule._asdict() | {"rule_idx": idx, "pattern": word_regex}
        )
    rule_map = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )

    words = array_remove(split(lower(clean_text()), _SEPARATORS), "")
    keywords = array_intersect("words", map_keys(rule_map))
    normalized_docs = (
        docs.select("doc_id", evaluate_once(words).alias("words"))
        .withColumn("keywords", evaluate_once(keywords))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            monotonically_increasing_id().alias("row_idx"),
            "keywords",
            when(size("keywords") > 0, concat_ws(" ", lit(""), "words", lit(""))).alias(
                "spaced"
            ),
        )
    )
    candidate_rules = flatten(transform("keywords", lambda keyword: rule_map[keyword]))
    offsets = flatten(
        transform(candidate_rules, lambda rule: _match_offsets(col("spaced"), rule))
    )
    # row_idx can change when a task is retried, so it must not be part of the partitioning key.
    matches = normalized_docs.select(*_DOCUMENT_KEY, inline_outer(offsets)).repartition(
        "doc_id", "n_words"
    )
    end = F.sum("advance").over(
        Window.partitionBy(*_DOCUMENT_KEY, "rule.rule_idx").orderBy("match_idx")
    )
    return matches.select(
        *_DOCUMENT_KEY, "rule.*", (end - col("length")).alias("start"), end.alias("end")
    )


def _match_offsets(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's matches with their ``length`` and ``advance``, both measured in words.

    ``advance`` is the distance from the end of the previous match to the end of this one. Every
    word is preceded by exactly one space, so the space count equals the word count.
    """

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def build_match_struct(pair: Column, match_idx: Column) -> Column:
        length = count_words(pair["match"])
        return struct(
            rule.dropFields("pattern").alias("rule"),
            match_idx.alias("match_idx"),
            length.alias("length"),
            (count_words(pair["gap"]) + length).alias("advance"),
        )

    pairs = zip_with(
        split(normalized_text, rule["pattern"]),
        regexp_extract_all(normalized_text, rule["pattern"], 0),
        lambda gap, match: struct(gap.alias("gap"), match.alias("match")),
    )
    return transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )
