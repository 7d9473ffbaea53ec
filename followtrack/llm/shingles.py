"""Distinct word shingles of whole texts as sorted 64-bit hashes, computed with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
_SEGMENT = 1 << 20
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 2**63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SEGMENT + 1), _powers(pow(_BASE, -1, 1 << 64), _SEGMENT + 1)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word in ``text`` (bytes that end with a blank) and the word's hash."""
    up, down = _UP, _DOWN
    starts, hashes, at = [], [], 0
    while at < len(text):
        end = min(len(text), at + _SEGMENT)
        if end < len(text):  # cut behind the last blank, or behind the next if a word is longer
            back = np.flatnonzero(_BLANK[text[at:end]])
            end = at + int(back[-1]) + 1 if len(back) else end + int(_BLANK[text[end:]].argmax()) + 1
        part = text[at:end]
        if len(part) >= len(up):
            up, down = _powers(_BASE, len(part) + 1), _powers(pow(_BASE, -1, 1 << 64), len(part) + 1)
        blank = _BLANK[part]
        edge = np.flatnonzero(np.diff(blank, prepend=True))
        first, last = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * up[: len(part)])])
        starts.append(first + at)
        hashes.append(mix((total[last] - total[first]) * down[first]))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles.  A text of fewer words
    has its whole word sequence as one shingle; one without words has none."""
    raw = texts.cast(pa.binary()).to_pylist()
    if not raw:
        return []
    joined = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
    bounds = np.cumsum([0, *(len(t) + 1 for t in raw)])
    starts, words = word_hashes(joined)
    edges = np.searchsorted(starts, bounds)
    n = max(0, len(words) - WORDS + 1)
    full = np.full(n, _PLACE[WORDS] * np.uint64(WORDS))
    for i in range(WORDS):
        full += words[i : i + n] * _PLACE[i]
    full = mix(full)
    out = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if b - a >= WORDS:
            out.append(np.unique(full[a : b - WORDS + 1]))
        elif b > a:
            short = _PLACE[WORDS] * np.uint64(b - a) + (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64)
            out.append(mix(np.atleast_1d(short)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def packed_lists(sets: list[np.ndarray]) -> pa.Array:
    """The sets as an Arrow list of signed 64-bit integers."""
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
