"""Brute-force reference implementations of the operators, over (id, text) rows."""

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def ascii_lower(text):
    return text.encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id):
    return (doc_id is None, doc_id)


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def intervals(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def repeated_passages(rows, width):
    counts = Counter(
        window for _, text in rows for window in windows(split_words(text), width)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i for i, window in enumerate(windows(words, width)) if counts[window] > 1
        ]
        removed = {start + i for start in starts for i in range(width)}
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), intervals(removed), kept_text


def later_copies(rows, width):
    def corpus_sort_key(doc):
        return id_order(doc[0]), (xxh64_intdigest(doc[1], 42) + 2**63) % 2**64

    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = set()
    results = {}
    for doc_id, data in sorted(set(docs), key=corpus_sort_key):
        removed = set()
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed.update(range(start, start + width))
            seen.add(data[start : start + width])
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results[doc_id, data] = (
            doc_id,
            len(data),
            len(removed),
            intervals(removed),
            kept_bytes,
        )
    return [results[doc] for doc in docs]


def fingerprint(text, shingle_words=4):
    words = split_words(ascii_lower(text or ""))
    shingles = windows(words, min(shingle_words, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def close_pairs(hashes, max_dist):
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_dist
    ]


def near_duplicates(rows, max_dist=4):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, close_pairs(set(fingerprints), max_dist)
    )
    for (doc_id, _), doc_fp in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), fp in zip(rows, fingerprints)
            if fp in components[doc_fp]
        ]
        yield doc_id, doc_fp, min(ids, key=id_order)


def repeated_lines(rows, min_chars=10):
    def dedup_key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(dedup_key(line)) < min_chars
            or first_ids.setdefault(dedup_key(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def contamination(rows, items, width=10):
    ngram_index = {}
    for item_id, text in items:
        if words := normalized_words(text):
            for ngram in windows(words, min(width, len(words))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        item_ids = sorted(
            matched_ids, key=lambda item_id: (item_id is not None, item_id)
        )
        yield doc_id, len(words), len(hit_positions), item_ids, bool(hit_positions)


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 5))
    starts = [i for i, window in enumerate(windows(words, 5)) if counts[window] > 1]
    repeats = len({start + i for start in starts for i in range(5)})
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    capped = {}
    while active := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in active
        )
        over_cap = [
            source
            for source in active
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in active}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped
