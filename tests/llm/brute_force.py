"""Brute-force reference implementations of the corpus operators, processing one text or pair at a time."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_measures(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text, width=3):
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        words[i : i + width]
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def hamming_groups(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def cosine_groups(rows, threshold=0.98):
    """Given (id, vector, label) rows, map each id to its degree and the smallest id in its connected component."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        node: (degree, component_ids[node])
        for node, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


def mix_targets(sizes, weights, share=1.0, max_epochs=3):
    targets, budget = {}, share * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        allocations = {
            source: (budget - sum(targets.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped


def maximal_segments(scores, offset=0):
    """Find the segment with the highest positive score, preferring the shortest on ties, and recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(len(scores) + 1), 2)
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, score)
    return [
        *maximal_segments(scores[:start], offset),
        best_segment,
        *maximal_segments(scores[end:], offset + end),
    ]


def best_fit_fills(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(size)
        else:
            bin_loads[bin_loads.index(best_load)] += size
    return sorted(bin_loads)


def match_url_rule(url, rules):
    """Return the URL's host and path, the longest matching rule, and its verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(0, None, "allow"))[1:]
