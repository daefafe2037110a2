"""Word hashes of whole texts, computed for many documents at once.

A word is a run of characters other than space and U+0009 to U+000D. All of these
are single bytes in UTF-8, so words are found and hashed on the encoded bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # working arrays take about 40 bytes for each byte of a block
LONG_WORD = 64  # bytes beyond which regular patterns could make two words equal in a sum of powers

_RANDOM = np.random.default_rng(20240917)
_EXACT = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def _segments(text: bytes) -> Iterator[bytes]:
    """Parts of a long text, cut only at white space."""
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES - 1
        if end < len(text):
            while end > start and not _SPACE[text[end]]:
                end -= 1
            if end == start:  # one word longer than a block
                end += BLOCK_BYTES - 1
                while end < len(text) and not _SPACE[text[end]]:
                    end += 1
        yield text[start:end]
        start = end


@dataclass
class Block:
    """The words of a few whole texts, or of a part of one long text."""

    first: int  # index of the first text
    data: bytes
    starts: np.ndarray  # where each word starts and ends in ``data``
    ends: np.ndarray
    hashes: np.ndarray
    at: np.ndarray  # each text's first word, and at last the number of words


def _hashed(first: int, texts: list[bytes], fold: bool) -> Block:
    data = b"\n".join(texts)
    b = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[b], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    n = len(b)
    up, down = (_UP, _DOWN) if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[b] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[i]:ends[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word.lower() if fold else word, digest_size=8).digest(), "little")
    begins = np.cumsum([0] + [len(x) + 1 for x in texts])
    return Block(first, data, starts, ends, hashes, np.searchsorted(starts, begins))


def word_blocks(texts: list[bytes], fold: bool = False) -> Iterator[Block]:
    """All words of the texts, in order. ``fold`` takes A-Z as a-z."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
            size += len(texts[last]) + 1
            last += 1
        if last == first + 1 and size > BLOCK_BYTES:
            yield from (_hashed(first, [x], fold) for x in _segments(texts[first]))
        else:
            yield _hashed(first, texts[first:last], fold)
        first = last


def word_hashes(texts: list[bytes], fold: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: the first one's index, their word hashes, and where each one's words begin.

    The third array has one entry more than the run has texts.
    """
    for first, blocks in groupby(word_blocks(texts, fold), lambda x: x.first):
        found = list(blocks)
        if len(found) == 1:
            yield first, found[0].hashes, found[0].at
        else:
            hashes = np.concatenate([x.hashes for x in found])
            yield first, hashes, np.array([0, len(hashes)])


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = out * _STEP + hashes[i:len(hashes) - n + 1 + i]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each, at least one row."""
    if not batch.num_rows:
        return
    from pyarrow import compute as pc
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
