"""Brute-force Python reference implementations of the corpus operators."""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeats(
    texts: Mapping[int, str | None], min_length: int, keep_first: bool
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicate substrings and return each document's removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    removal_masks = {doc_id: bytearray(len(data)) for doc_id, data in encoded.items()}
    first_seen: dict[bytes, tuple[int, int]] = {}
    for doc_id, data in encoded.items():
        for start in range(len(data) - min_length + 1):
            first = first_seen.setdefault(
                data[start : start + min_length], (doc_id, start)
            )
            if first != (doc_id, start):
                for match_id, offset in (
                    [(doc_id, start)] if keep_first else [(doc_id, start), first]
                ):
                    removal_masks[match_id][offset : offset + min_length] = (
                        b"\1" * min_length
                    )
    return {
        doc_id: (
            [run.span() for run in re.finditer(b"\1+", removal_masks[doc_id])],
            bytes(
                byte
                for byte, is_removed in zip(data, removal_masks[doc_id])
                if not is_removed
            ),
        )
        for doc_id, data in encoded.items()
    }


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = _WORD.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def similarity_clusters(
    texts: Mapping[int, str | None], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple[int, int, int]]:
    """Return each document's ID, shingle count and the lowest ID in its connected component."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    min_similarity = Fraction(str(threshold))
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            union_size = len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            if (
                other_id not in clusters[doc_id]
                and overlap >= min_similarity * union_size
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def similar_pairs(
    texts: Mapping[int, str], threshold: float
) -> list[tuple[int, int, float]]:
    """Return the lowest IDs and Jaccard similarity of distinct text pairs meeting the threshold."""
    min_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    sets = {
        doc_id: doc_shingles
        for text, doc_id in min_ids.items()
        if (doc_shingles := shingles(text))
    }
    scored_pairs = (
        (
            left,
            right,
            Fraction(len(sets[left] & sets[right]), len(sets[left] | sets[right])),
        )
        for left, right in itertools.combinations(sorted(sets), 2)
    )
    return [
        (*ids, float(jaccard))
        for *ids, jaccard in scored_pairs
        if jaccard >= Fraction(str(threshold))
    ]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    words = _WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if _WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
