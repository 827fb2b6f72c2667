"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def ngrams(items: list, width: int) -> list[tuple]:
    return [tuple(items[pos : pos + width]) for pos in range(len(items) - width + 1)]


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def dropped_lines(
    rows, min_chars: int, min_documents: int, keep_fn
) -> dict[tuple, list[int]]:
    keys = {
        row: [x.strip(" \t\n\v\f\r") for x in lower(row[1]).split("\n")] for row in rows
    }
    doc_ids_by_key = defaultdict(set)
    for row in rows:
        for key in keys[row]:
            doc_ids_by_key[key].add(rank(row[0]))
    canonical_ids = {
        key: keep_fn(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    return {
        row: [
            n
            for n, key in enumerate(keys[row])
            if key in canonical_ids and canonical_ids[key] != rank(row[0])
        ]
        for row in rows
    }


def removed_words(rows, width: int) -> dict[tuple, set[int]]:
    first_doc_ids = {}
    removed = {row: set() for row in rows}
    for row in sorted(removed, key=lambda row: rank(row[0])):
        for pos, ngram in enumerate(ngrams(words(row[1]), width)):
            if first_doc_ids.setdefault(ngram, rank(row[0])) < rank(row[0]):
                removed[row].update(range(pos, pos + width))
    return removed


def simhash(text: str | None, width: int = 3) -> int:
    tokens = words(lower(text))
    shingles = ngrams(tokens, min(width, len(tokens))) if tokens else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, is_adjacent) -> dict:
    """Map each node to its connected component."""
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            component, frontier = {node}, [node]
            while frontier:
                current = frontier.pop()
                neighbors = {
                    other
                    for other in nodes
                    if other not in component and is_adjacent(current, other)
                }
                component |= neighbors
                frontier += neighbors
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def repeated_word_positions(tokens: list[str], width: int) -> set[int]:
    windows = ngrams(tokens, width)
    counts = Counter(windows)
    return {
        pos + i
        for pos, ngram in enumerate(windows)
        if counts[ngram] > 1
        for i in range(width)
    }


def longest_repeat(tokens: list[str]) -> int:
    return max(
        (n for n in range(1, len(tokens)) if repeated_word_positions(tokens, n)),
        default=0,
    )


def contamination(
    text, items, width, containment, shingle_words
) -> tuple[set[int], set]:
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    shingle_positions = defaultdict(list)
    for size in range(1, shingle_words + 1):
        for pos, shingle in enumerate(ngrams(tokens, size)):
            shingle_positions[shingle].append(pos)
    for item_id, item in items:
        item = tokenize(item)
        for window in ngrams(item, min(width or len(item), len(item))) if item else []:
            shingles = ngrams(window, min(shingle_words, len(window)))
            match_counts = Counter(
                pos - i
                for i, shingle in enumerate(shingles)
                for pos in shingle_positions[shingle]
            )
            for start, count in match_counts.items():
                in_bounds = 0 <= start <= len(tokens) - len(window)
                if in_bounds and count / len(shingles) >= containment:
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return hit_positions, matched_ids - {None}


def allocate_targets(sizes: dict, weights: dict, max_rate: float = 3) -> dict:
    result, remaining_budget, uncapped_sources = {}, sum(sizes.values()), set(sizes)
    while uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        over_limit = {
            source
            for source in uncapped_sources
            if allocations[source] > max_rate * sizes[source]
        }
        if not over_limit:
            return result | allocations
        result |= {source: max_rate * sizes[source] for source in over_limit}
        remaining_budget -= sum(result[source] for source in over_limit)
        uncapped_sources -= over_limit
    return result
