"""Hashes of words and word sequences, computed for many texts at once with numpy.

Words are runs without ASCII white space, taken from UTF-8 bytes; A-Z are lower-cased.
A word's hash is the sum of one random number per byte and place (tabulation hashing),
mixed to 64 bits, so different words share a hash with chance about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LOWER = bytes(range(256)).lower()
_PLACES = 64
_TABLE = np.random.default_rng(20240701).integers(0, 2**64, (_PLACES, 256), dtype=np.uint64)
#: Odd factor for places beyond the table, and for the order of words in a sequence.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[str | None], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in runs of about ``size`` bytes, each with the place of its first text."""
    first, run, total = 0, [], 0
    for i, text in enumerate(texts):
        run.append((text or "").encode("utf-8", "surrogatepass"))
        total += len(run[-1])
        if total >= size:
            yield first, run
            first, run, total = i + 1, [], 0
    if run:
        yield first, run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin (one more at the end)."""
    data = np.frombuffer((b" ".join(texts) + b" ").translate(_LOWER), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    starts = np.concatenate(([0], edge)) if inside[0] else edge
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    gaps = np.diff(np.concatenate((starts, [len(data)])))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    part = _TABLE[place % _PLACES, data[starts[0]:]]
    far = place >= _PLACES
    if far.any():
        part[far] = mix(part[far] + (place[far] // _PLACES).astype(np.uint64) * _FACTOR)
    part[~inside[starts[0]:]] = 0
    return mix(np.add.reduceat(part, starts - starts[0])), bounds


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; empty if there are fewer."""
    if len(words) < n:
        return words[:0]
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * _FACTOR + words[i : len(words) - n + 1 + i]
    return mix(total)


def shingle_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word shingles; a shorter text has one, an empty one none."""
    words, bounds = word_hashes(texts)
    if not len(words):
        yield from (words for _ in texts)
        return
    runs = sequence_hashes(words, n)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(runs[a : b - n + 1] if b - a >= n else sequence_hashes(words[a:b], b - a) if b > a else words[:0])
