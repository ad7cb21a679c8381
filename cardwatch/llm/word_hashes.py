"""Hashes of words and word shingles for whole Arrow columns of text, in numpy.

Words are maximal runs of bytes outside a separator set.  A word's hash is a
polynomial over random 64-bit byte values, computed for all words of a block at
once and then mixed, so no Python object is made per word.  Texts of any length
are read whole, in blocks of about ``BLOCK`` bytes that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: bytes) -> np.ndarray:
    """One random value per byte; A-Z share those of a-z and separators are 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


_VALUES = _byte_values(WHITESPACE)
_POWERS = np.cumprod(np.full(1 << 16, _BASE))


def _powers(length: int) -> np.ndarray:
    global _POWERS
    if length > len(_POWERS):
        _POWERS = np.cumprod(np.full(2 * length, _BASE))
    return _POWERS


def _hash_block(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; texts start at ``firsts``."""
    values = _VALUES[data]
    inside = values != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = firsts[firsts < len(data)]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), at
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    # Trailing separators count as 0, so only powers inside words matter.
    place[~inside[at[0]:]] = 0
    return mix(np.add.reduceat(values[at[0]:] * _powers(int(place.max()) + 1)[place],
                               at - at[0])), at


def _texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of a column of texts; a null text has no bytes."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Whole texts in order, in blocks: bytes, first row, and where each row's text begins.

    A text over ``BLOCK`` bytes comes as several blocks of its own, cut at separators.
    """
    if not len(texts):
        return
    offsets, data = _texts(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        begin, end = int(offsets[row]), int(offsets[last])
        if end - begin <= BLOCK:
            yield data[begin:end], row, offsets[row:last] - begin
        else:
            for part in _cut_long(data[begin:end]):
                yield part, row, np.zeros(1, np.int64)
        row = last


def _cut_long(data: np.ndarray) -> Iterator[np.ndarray]:
    begin = 0
    while begin < len(data):
        end, step = min(begin + BLOCK, len(data)), BLOCK
        while end < len(data):  # move the cut to the next separator
            gaps = np.flatnonzero(_VALUES[data[end:end + step]] == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end, step = min(end + step, len(data)), 2 * step
        yield data[begin:end]
        begin = end


def _hashed_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of whole texts, many texts at a time, with the bounds of each text's words."""
    for row, blocks in groupby(text_blocks(texts), lambda block: block[1]):
        blocks = [(*_hash_block(data, firsts), firsts) for data, _, firsts in blocks]
        if len(blocks) == 1:
            hashes, at, firsts = blocks[0]
            yield hashes, np.append(np.searchsorted(at, firsts), len(hashes))
        else:
            hashes = np.concatenate([block[0] for block in blocks])
            yield hashes, np.array([0, len(hashes)])


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        total = mix(total * _BASE + words[k:k + len(total)])
    return total


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct hashes of its runs of ``size`` words.

    With fewer words the whole sequence is one shingle; without words there is none.
    """
    for words, bounds in _hashed_blocks(texts):
        runs = _runs(words, size)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= size:
                own = np.sort(runs[begin:end - size + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield _runs(words[begin:end], end - begin) if end > begin else words[:0]
