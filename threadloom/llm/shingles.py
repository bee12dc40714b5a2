"""Hashes of word shingles, computed for many texts at once in numpy.

A word is a run of letters and digits; bytes beyond ASCII count as letters, and case is
ignored. Word hashes are polynomials over bytes, read off running sums, so the cost is
a few array operations per byte and no loop over words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20
HASH_BITS = 48
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slabs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The bytes of ``texts``, without nulls, some whole texts at a time.

    Yields the first and the end text of a slab, its bytes, and where each text begins
    in them, closed by their number.
    """
    data = texts.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLAB_BYTES, "right")) - 1)
        end = min(end, len(texts), first + (1 << (64 - HASH_BITS)))
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hashed_words(
    data: np.ndarray, edges: np.ndarray, word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that ``word_byte`` marks, none across an edge.

    ``edges`` are where each stretch of ``data`` begins, closed by its size. Returns per
    word its stretch, start, end and hash.
    """
    n = len(data)
    is_word = word_byte[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[edges] = True
    before = np.append(False, is_word)[:n] & ~edge[:n]
    after = np.append(is_word, False)[1:] & ~edge[1:]
    start, end = np.flatnonzero(is_word & ~before), np.flatnonzero(is_word & ~after) + 1
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers(_BASE, n), dtype=np.uint64))
    word = mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), n)[start])
    return np.searchsorted(edges, start, "right") - 1, start, end, word


def runs_of_words(word: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, whatever text they belong to."""
    n = len(word)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(word * _powers(_BASE, n), dtype=np.uint64))
    return mix((sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 1 << 64), n)[: n - size + 1])


def weighted_shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, a slab of texts at a time.

    Yields the slab's first and end text, then one entry per distinct shingle: its text's
    place in the slab, its hash of 48 bits and how often it occurs. A text shorter than
    ``words`` words has one shingle, all of it; one without a word has none.
    """
    for first, end, data, edges in slabs(pc.utf8_lower(pc.fill_null(texts, ""))):
        owner, _, _, word = hashed_words(data, edges, WORD_BYTE)
        # Shingle i starts at word i; words beyond the end of its text add nothing.
        many = len(word)
        total = np.zeros(many, dtype=np.uint64)
        for k in range(min(words, many)):
            same = owner[k:] == owner[: many - k]
            total[: many - k] += np.where(same, mix(word[k:] + np.uint64(k)), np.uint64(0))
        last = np.append(owner, -1)[np.minimum(np.arange(many) + words - 1, many)]
        whole = (last == owner) | (np.append(-1, owner)[:many] != owner)
        keys = (owner[whole].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(total[whole]) >> np.uint64(64 - HASH_BITS))
        keys.sort()
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
        distinct = keys[new]
        yield (
            first, end, (distinct >> np.uint64(HASH_BITS)).astype(np.int64),
            distinct & np.uint64((1 << HASH_BITS) - 1), np.diff(np.append(new, len(keys))),
        )
