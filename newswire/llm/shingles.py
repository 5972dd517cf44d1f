"""Hashed word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLANK = np.ones(256, dtype=np.int8)
BLANK[[0x20, *range(0x09, 0x0E)]] = 0
# Keeps the first 0 .. 8 bytes of a little-endian number.
KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
RUN_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit bijection that spreads every input bit (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` start, and a hash of each, with A-Z lower-cased.

    Words are read eight bytes at a time, all words at once.
    """
    text = text.lower()
    edge = np.diff(BLANK[np.frombuffer(text, dtype=np.uint8)], prepend=np.int8(0), append=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    eights = np.ndarray((len(text) + 1,), "<u8", buffer=text + bytes(8), strides=(1,))
    left = end - start
    hashes = left.astype(np.uint64)
    rest, at = np.arange(len(start)), start
    while len(rest):
        hashes[rest] = mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) + (eights[at] & KEEP[np.minimum(left, 8)]))
        longer = left > 8
        rest, at, left = rest[longer], at[longer] + 8, left[longer] - 8
    return start, hashes


def runs(texts: list[str | None]) -> Iterator[list[bytes]]:
    """``texts`` as UTF-8 (null: empty), in runs of about ``RUN_BYTES``."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        run.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(run[-1])
        if size >= RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def shingle_sets(texts: list[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives one hash of them all, one without words none.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for run in runs(texts):
        start, words = word_hashes(b"\n".join(run))
        total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            total += words[k:k + len(total)] * weights[k]
        bounds = np.searchsorted(start, np.cumsum([0] + [len(t) + 1 for t in run]))
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= width:
                found = np.sort(total[a:b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield (words[a:b] * weights[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
            else:
                yield words[:0]
