"""Signatures of shingle sets that make similar sets meet, by partitioning the universe of shingles.

Two sets with a Jaccard similarity of at least s differ in at most (1/s - 1) n shingles, n being the
size of the smaller.  All shingles are dealt into segments by their hash.  Of more segments than
differences, similar sets agree in one completely; of more than half as many, in one up to a shingle.
Whole segments are cheap to register, segments with one shingle deleted are fuller and so more selective.

If others register all segments, a set is free in what it looks up: a whole segment counts for one, a
segment with deletions for two, and the sum must exceed the differences.  Sets that have little in common
meet in segments with few shingles left, so these are looked up whole, or not at all.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from barlake.llm.textblocks import RangeHashes, mixed, word_bounds

#: Words in a shingle, and the similarity of linked documents in percent.
SHINGLE = 5
PERCENT = 80
#: Each size band reaches up to this many times the size it starts from.
BAND = 1.5
#: Segments of a band beyond those its largest sets register.
SPARE = 1.25

#: Shingles from which a segment is looked up with deletions.
SELECTIVE = 4

#: Words of 64 bits in the sketch of a set.
SKETCH = 16

#: Bits of a shingle's hash; the others number the texts of a block.
BITS = 50
MOST_TEXTS = (1 << (64 - BITS)) - 1

_TOKEN = np.uint64((1 << BITS) - 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def most_differences(size: np.ndarray | int) -> np.ndarray | int:
    """The largest symmetric difference of a set of ``size`` and a similar set."""
    return size * (100 - PERCENT) // PERCENT


@lru_cache(maxsize=1)
def bands() -> np.ndarray:
    """Smallest set size of every band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, at most ``MOST_TEXTS``: sorted hashes and the texts'
    offsets in them.

    Letters A-Z count in lower case.  A text with fewer words than a shingle has one of all its words;
    one without words has none.
    """
    docs = len(offsets) - 1
    starts, ends, words = word_bounds(data, offsets)
    whole = RangeHashes(RangeHashes(_LOWER[data]).of(starts, ends))
    doc = np.repeat(np.arange(docs), np.diff(words))
    shingles = whole.grams(SHINGLE)
    inside = np.arange(len(shingles)) + SHINGLE <= words[1:][doc[: len(shingles)]]
    short = np.flatnonzero((np.diff(words) > 0) & (np.diff(words) < SHINGLE))
    values = np.concatenate([shingles[inside], whole.of(words[short], words[short + 1])])
    owner = np.concatenate([doc[: len(shingles)][inside], short]).astype(np.uint64)
    packed = np.sort((owner << np.uint64(BITS)) | (values & _TOKEN))
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    bounds = np.searchsorted(packed, np.arange(docs + 1, dtype=np.uint64) << np.uint64(BITS))
    return packed & _TOKEN, bounds


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit digest per set."""
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    return mixed(totals[bounds[1:]] - totals[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def parities(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """256 bits per set in four words: whether an odd number of its shingles falls on the bit.

    Each shingle that only one of two sets has changes one bit, so the sets differ in at least as many
    shingles as bits.
    """
    place = mixed(shingles + np.uint64(1)) >> np.uint64(56)
    bit = np.uint64(1) << (place & np.uint64(63))
    out = []
    for word in range(4):
        running = np.bitwise_xor.accumulate(np.concatenate([np.zeros(1, np.uint64), np.where(place >> np.uint64(6) == word, bit, np.uint64(0))]))
        out.append(running[bounds[1:]] ^ running[bounds[:-1]])
    return out


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The same over ``SKETCH`` words per set, as one row each; this also tells apart sets that differ in hundreds of shingles."""
    place = mixed(shingles + np.uint64(2)) >> np.uint64(32)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.zeros((len(bounds) - 1) * SKETCH, np.uint64)
    np.bitwise_xor.at(out, owner * SKETCH + ((place >> np.uint64(6)) % np.uint64(SKETCH)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return out.reshape(-1, SKETCH)


def _allotted(fullness: np.ndarray, first: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """What each segment counts for, 0 to 2, so that the segments of every set count for ``needed``.

    The segments of a set stand together from ``first`` on, the fullest first.
    """
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(fullness))))
    worth = np.where(fullness >= SELECTIVE, 2, 1)
    worth[(np.add.reduceat(worth, first) < needed)[owner]] = 2
    before = np.cumsum(worth) - worth
    return np.clip(needed[owner] - (before - before[first][owner]), 0, worth)


def signatures(
    shingles: np.ndarray, bounds: np.ndarray, deletions: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments of each set: the set's index, a key of the segment's band, number and shingles, and
    whether the set looks the key up.  Of two similar sets each looks up a key that the other has.

    By default these are whole segments, and a set only has those that it looks up, one more than can
    differ.  With ``deletions`` there are half as many, twice as full, also with each of their shingles deleted.
    """
    size = np.diff(bounds)
    own = np.searchsorted(bands(), size, "right") - 1
    owners, keys, asked = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for above in (0, 1):
        # a set also registers in the next band if a similar larger set can lie there
        band = own + above
        joined = np.flatnonzero((size > 0) & (size * 100 // PERCENT >= bands()[band]))
        if not len(joined):
            continue
        most = most_differences(bands()[band[joined] + 1] - 1)
        segments = (SPARE * (most // 2 + 1 if deletions else most + 1)).astype(np.int64)
        sizes = size[joined]
        member = np.repeat(np.arange(len(joined)), sizes)
        token = mixed(shingles[np.repeat(bounds[joined] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(member))])
        first = np.cumsum(segments) - segments
        high = np.uint64(32)
        segment = first[member] + ((token >> high) * segments[member].astype(np.uint64) >> high).astype(np.int64)
        owner = np.repeat(np.arange(len(joined)), segments)
        place = mixed((np.arange(len(owner)) - first[owner]).astype(np.uint64) + (band[joined][owner].astype(np.uint64) << high))
        shares = mixed(token)
        total = np.zeros(len(owner), np.uint64)
        np.add.at(total, segment, shares)
        key = mixed(total + place)
        fullness = np.minimum(np.bincount(segment, minlength=len(owner)), 255).astype(np.uint64)
        # the fullest segments of each set first, ties in the order of the keys
        order = np.argsort((owner.astype(np.uint64) << np.uint64(40)) | ((np.uint64(255) - fullness) << high) | (key >> high))
        rank = np.arange(len(order)) - first[owner[order]]
        if deletions:
            allotted = np.zeros(len(owner), np.int64)
            allotted[order] = _allotted(fullness[order].astype(np.int64), first, most_differences(sizes) + 1)
            owners += [joined[owner], joined[member]]
            keys += [key, mixed(total[segment] - shares + place[segment])]
            asked += [allotted > 0, allotted[segment] > 1]
            continue
        taken = order[rank <= most_differences(sizes)[owner[order]]]
        owners.append(joined[owner[taken]])
        keys.append(key[taken])
        asked.append(np.ones(len(taken), bool))
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(asked)
