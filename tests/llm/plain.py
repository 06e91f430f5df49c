"""Naive reference implementations of the corpus operators, used to compute expected test results."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def basic_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(texts, width):
    """Return {id: (shingle count, smallest id in its component)} using all-pairs comparison."""
    shingle_sets = {key: shingles(text, width) for key, text in texts.items()}

    def is_near_duplicate(a, b):
        return (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        )

    roots = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return {key: (len(shingle_sets[key]), roots[key]) for key in shingle_sets}


def find_repeated_spans(texts, length):
    """Return, for each text, the byte spans covered by repeated windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def find_nearest_neighbors(vectors, query_ids, k):
    """Return each query's k nearest neighbors in {id: vector} as {query id: [(id, cosine similarity), ...]}."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float64)
    norms = np.linalg.norm(points, axis=1)
    neighbors = {}
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], np.float64)
        cosines = (points * query_vector).sum(axis=1) / (
            norms * np.linalg.norm(query_vector)
        )
        ranked = [
            row for row in np.lexsort([ids, -cosines])[: k + 1] if ids[row] != query_id
        ]
        neighbors[query_id] = [
            (int(ids[row]), float(cosines[row])) for row in ranked[:k]
        ]
    return neighbors


def compute_mix_targets(source_sizes):
    """Allocate targets by cycling weights 5, 2, 1, capping each at 3x its source size and redistributing the excess."""
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining, uncapped = sum(source_sizes.values()) - sum(capped.values()), [
            name for name in names if name not in capped
        ]
        targets = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        newly_capped = {
            name: 3.0 * source_sizes[name]
            for name in uncapped
            if targets[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def group_by_key(rows, key):
    grouped = defaultdict(list)
    for value, group in groupby(rows, lambda row: row[key]):
        grouped[value].extend(group)
    return grouped
