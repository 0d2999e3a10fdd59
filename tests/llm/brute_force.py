"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BASE_LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_duplicates(docs, shingle_size):
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in docs:
        words = words_of((text or "").translate(_LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles_by_doc[doc_id] = shingles = {
            tuple(words[i : i + shingle_size]) for i in starts
        }
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingles_by_doc[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = find_connected_components(shingles_by_doc, edges)
    return [
        (doc_id, len(shingles_by_doc[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def top_k_inner_products(queries, vectors, k):
    ids = [vec_id for vec_id, _ in vectors]
    matrix = np.array([v for _, v in vectors], object)
    rows = []
    for query_id, query in queries:
        scores = zip(-(matrix @ np.array(query, object)), ids, strict=True)
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def quantize_vectors(rows):
    return [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def detect_base_licenses(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    matches = [
        (i, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in _BASE_LICENSE_PHRASES.items()
        )
        for i, word in enumerate(words)
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def entity_spans(text):
    def is_valid_entity(entity_type, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        if entity_type == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        if entity_type == "card":
            luhn_terms = [
                digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))
            ]
            return (
                16 <= len(digits) <= 19
                and sum(x // 10 + x % 10 for x in luhn_terms) % 10 == 0
            )
        return entity_type == "email" or 8 <= len(digits) <= 15

    return [
        (entity_type, *match.span())
        for entity_type, pattern in _ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_entity(entity_type, match[0])
    ]


def remove_repeated_spans(docs, window_size):
    def hash_windows(words):
        return [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        window_hash for _, text in docs for window_hash in hash_windows(words_of(text))
    )
    rows = []
    for doc_id, text in docs:
        words = words_of(text)
        removal_mask = [False] * len(words)
        for i, window_hash in enumerate(hash_windows(words)):
            if counts[window_hash] > 1:
                removal_mask[i : i + window_size] = [True] * window_size
        cleaned_text = " ".join(
            word
            for word, is_removed in zip(words, removal_mask, strict=True)
            if not is_removed
        )
        rows.append((doc_id, len(words), sum(removal_mask), cleaned_text))
    return rows
