"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are runs of characters other than space and the controls 9 to 13, with
A-Z lowered. A text's shingles are its distinct runs of ``width`` words; a
text with fewer words has one shingle, the whole sequence; a text without
words has none. Hashes are 64 bits wide, so two different shingles of one
comparison agree with a chance of about 1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Texts are hashed together until they reach this many bytes.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts laid end to end in ``data``, and each text's first word.

    ``ends`` holds where each text ends; the second result has one entry more
    than there are texts.
    """
    inside = ~_SEPARATOR[data]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends) + 1, np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[0] = cut[ends] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:-1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * _powers(_BASE, len(data)), out=total[1:])
    words = mix((total[stop] - total[start]) * _powers(_INVERSE, len(data))[start])
    return words, np.concatenate([[0], np.searchsorted(start, ends)])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of successive texts, laid end to end: first row, bytes, and where each text ends.

    NULL has no bytes. A text is never cut, so a long one makes a long block.
    """
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i + 1 : j + 1] - offsets[i]
        i = j


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (null: none), in order."""
    factors = mix(np.arange(1000, 1000 + width, dtype=np.uint64)) | np.uint64(1)
    for _, data, ends in text_blocks(texts):
        words, first = word_hashes(data, ends)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs += words[k : k + n] * factors[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if a == b:
                yield np.zeros(0, np.uint64)
            elif b - a < width:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.unique(runs[a : b - width + 1])
