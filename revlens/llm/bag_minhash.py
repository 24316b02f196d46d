"""BagMinHash signatures of word-shingle multisets (Ertl, 2018), vectorised over documents.

Weights are whole counts. The weight axis of every element is cut into the blocks [0, 1),
[1, 2), [2, 4), [4, 8) and so on; each block has its own Poisson process whose points carry an
arrival time, a weight position and a signature slot, all derived from the element and block
alone. A document takes the points whose position lies below its element's count, and each slot
keeps its earliest arrival. Two documents share a slot's arrival with a probability equal to
their weighted Jaccard similarity. A process stops once it has passed the latest arrival of the
document's slots, so most elements cost a single point.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each value (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(words: np.ndarray, lengths: np.ndarray, size: int):
    """Documents, distinct shingles and their counts, from concatenated word hashes.

    A document of fewer than ``size`` words has one shingle, made of all its words.
    """
    words = words.astype(np.uint64, copy=False)
    document = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = np.flatnonzero(position <= np.maximum(lengths[document] - size, 0))
    document, left = document[starts], (lengths[document] - position)[starts]
    shingle = np.zeros(len(starts), np.uint64)
    for j in range(size):
        word = words[np.minimum(starts + j, len(words) - 1)]
        shingle = mix(shingle + np.where(left > j, word, np.uint64(0)) + _GOLDEN)
    order = np.lexsort((shingle, document))
    document, shingle = document[order], shingle[order]
    first = np.ones(len(order), bool)
    first[1:] = (document[1:] != document[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(first)
    return document[at], shingle[at], np.diff(np.append(at, len(order)))


def signatures(document, element, count, documents: int, slots: int) -> np.ndarray:
    """Earliest arrival times, one row per document and one column per slot."""
    arrivals = np.full(documents * slots, np.inf)
    parts, low, width, block = [], 0, 1, 0
    while (taken := np.flatnonzero(count > low)).size:
        seed = mix(element[taken] + mix(np.full(1, block, np.uint64)))
        parts.append((document[taken], seed, count[taken] - low, np.full(len(taken), width)))
        low, block = low + width, block + 1
        width = max(1, low)
    if not parts:
        return arrivals.reshape(documents, slots)
    doc, seed, room, width = (np.concatenate(x) for x in zip(*parts, strict=True))
    time, latest, burst = np.zeros(len(doc)), np.full(documents, np.inf), 1
    while doc.size:
        seeds = seed[:, None] + np.arange(1, burst + 1, dtype=np.uint64) * _GOLDEN
        draw = mix(seeds)
        gaps = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        times = time[:, None] + np.cumsum(gaps, axis=1) / width[:, None]
        place = mix(draw ^ _GOLDEN)
        slot = (place % np.uint64(slots)).astype(np.int64) + doc[:, None] * slots
        within = (place >> np.uint64(32)).astype(np.int64) % width[:, None] < room[:, None]
        within &= times < latest[doc][:, None]
        np.minimum.at(arrivals, slot[within], times[within])
        latest = arrivals.reshape(documents, slots).max(axis=1)
        going = times[:, -1] < latest[doc]
        doc, seed, room, width, time = (
            x[going] for x in (doc, seeds[:, -1], room, width, times[:, -1]))
        burst = min(2 * burst, 32)
    return arrivals.reshape(documents, slots)


def bands(arrivals: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring slots; keys of two bands never mix."""
    bits = arrivals.view(np.uint64).reshape(len(arrivals), -1, rows)
    key = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for j in range(rows):
        key = mix(key * _GOLDEN + bits[:, :, j])
    return key.view(np.int64)


def overlap(first: tuple, second: tuple) -> float:
    """Weighted Jaccard similarity of two multisets given as sorted shingles and counts."""
    (a, n), (b, m) = first, second
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int(np.minimum(n, m[at])[b[at] == a].sum())
    return both / (int(n.sum()) + int(m.sum()) - both)
