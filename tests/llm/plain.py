"""Brute-force reference implementations of the operators."""

import re

import numpy as np
import xxhash


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_component_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum id in each id's connected component. `adjacency` must be symmetric."""
    min_ids = np.array(ids)
    while (
        (neighbor_min := np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1))
        < min_ids
    ).any():
        min_ids = np.minimum(min_ids, neighbor_min)
    return min_ids.tolist()


def within_hamming_distance(fingerprints: list[int], radius: int) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def phrase_matches(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int, int]]:
    """Return (start, end, distance) for each match. Terms may shift right by up to `slop` words."""
    matches, indexed_words = [], set(enumerate(words))
    for start in range(-slop, len(words)):
        offsets = [
            next(
                (
                    offset
                    for offset in range(slop + 1)
                    if (pos + offset, term) in indexed_words
                ),
                None,
            )
            for pos, term in enumerate(phrase, start)
        ]
        if None not in offsets and 0 in offsets:
            end = max(pos + offset for pos, offset in enumerate(offsets, start)) + 1
            matches.append((start, end, max(offsets)))
    return matches
