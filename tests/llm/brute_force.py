"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def overlaps(
    documents: Iterable[Sequence], benchmark: Iterable[Sequence]
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in benchmark:
        item_words = words(text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    rows = []
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in documents:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        rows.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
            )
        )
    return rows


def fingerprint(text: str | None) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, 1) if tokens else 0)
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def simhash_groups(documents: Iterable[Sequence]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in documents}
    cluster_ids = components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ),
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in fingerprints
    ]


def without_repeated_lines(documents: Sequence[Sequence]) -> list[tuple]:
    """Deduplicate lines across documents and return rows of (doc_id, all lines, retained lines)."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    first_doc_by_line: dict[str, int | None] = {}
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in documents]
    for doc_id, lines in sorted(doc_lines, key=lambda row: (row[0] is None, row[0])):
        for line in lines:
            first_doc_by_line.setdefault(normalize(line), doc_id)
    return [
        (
            doc_id,
            lines,
            [
                line
                for line in lines
                if len(normalize(line)) < 10
                or first_doc_by_line[normalize(line)] == doc_id
            ],
        )
        for doc_id, lines in doc_lines
    ]


def firm_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in rules
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
