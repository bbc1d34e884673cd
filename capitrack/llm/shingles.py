"""Word hashes, shingle sets and SuperMinHash signatures of whole texts, computed with numpy.

Texts are hashed as the UTF-8 bytes that Arrow hands to a task, many documents at
a time, so no Python object is made per word.  Equal words have equal 64-bit
hashes; two different words or shingles collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACE_BYTES = (0x20, *range(0x09, 0x0E))
SLICE_BYTES = 1 << 20  # documents are hashed in groups of about this many bytes, which stay in cache
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache
def _byte_codes(separators: tuple[int, ...], fold_case: bool) -> np.ndarray:
    """A random odd code per byte, 0 for separators; with ``fold_case`` A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=U64) * U64(_ODD)) | U64(1)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


_powers = np.ones((2, 1), U64)


def _power_table(n: int) -> np.ndarray:
    """Powers of an odd constant and of its inverse modulo 2**64, for exponents below ``n``."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers = np.ones((2, size), U64)
        for row, base in zip(_powers, (_ODD, _ODD_INVERSE), strict=True):
            row[1:] = U64(base)
            np.multiply.accumulate(row, out=row)
    return _powers


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of about SLICE_BYTES; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = SPACE_BYTES,
                fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the slice in order, and each document's bounds in them.

    A word is a longest run of bytes that are no separators, with A-Z read as a-z unless ``fold_case`` is off.
    """
    codes = _byte_codes(separators, fold_case)[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a document's first byte never continues the previous document
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, U64), bounds
    powers = _power_table(len(data))
    sums = np.add.reduceat(codes * powers[0, :len(data)], starts)  # separators add nothing
    return mix(sums * powers[1, starts]), bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles of ``width`` words, sorted, and their bounds.

    A document with fewer words, but not none, has its whole sequence as one shingle.
    """
    weights = mix(np.arange(1, width + 1, dtype=U64)) | U64(1)
    n = max(0, len(hashes) - width + 1)
    grams = np.zeros(n, U64)
    for i in range(width):
        grams += hashes[i:i + n] * weights[i]
    grams = mix(grams)
    sets, sizes = [], np.zeros(len(bounds), np.int64)
    for d, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b - a >= width:
            own = np.sort(grams[a:b - width + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + U64(b - a))
        else:
            continue
        sets.append(own)
        sizes[d + 1] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, U64)), np.cumsum(sizes)


def superminhash(items: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One SuperMinHash signature of ``slots`` values per document; ``slots`` must be prime.

    Every item ranks all slots by a permutation of its own and offers the slot at rank
    ``j`` the value ``j`` plus a random fraction; a slot keeps its least offer.  An item so
    offers low values to different slots, which lowers the variance against independent
    hashes.  Offers of rank ``j`` cannot beat a slot filled at a lower rank, so a document
    stops at the first rank at which all its slots are filled: after about one or two
    hashes per item on long texts.  The permutation is ``(a + j * b) mod slots`` with ``a``
    and ``b`` drawn by the item: any two slots get every pair of ranks equally often, which
    is all that the estimate's mean and variance depend on.  Empty sets keep the greatest value.
    """
    docs = len(bounds) - 1
    signature = np.full(docs * slots, ~U64(0))
    owner = np.repeat(np.arange(docs), np.diff(bounds))
    slot = (mix(items ^ U64(_ODD)) >> U64(33)).astype(np.int64)
    step = 1 + (slot // slots) % (slots - 1)
    slot %= slots
    for rank in range(slots):
        fraction = mix(items + U64((rank + 1) * _ODD % (1 << 64))) >> U64(8)
        np.minimum.at(signature, owner * slots + slot, fraction | (U64(rank) << U64(56)))
        open_ = (signature.reshape(docs, slots) == ~U64(0)).any(axis=1)
        keep = open_[owner]
        if not keep.any():
            break
        items, owner, slot, step = items[keep], owner[keep], slot[keep], step[keep]
        slot = (slot + step) % slots
    return signature.reshape(docs, slots)
