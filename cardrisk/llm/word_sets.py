"""Sets of word shingles as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 20
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _STEP))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, words being divided by blanks, tabs and line ends."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        if end < len(data):  # cut long texts at a blank
            gaps = np.flatnonzero(_BLANK[data[at:end]])
            if not len(gaps):
                rest = np.flatnonzero(_BLANK[data[end:]])
                end = end + int(rest[0]) if len(rest) else len(data)
            else:
                end = at + int(gaps[-1]) + 1
        found.append(_words(data[at:end]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _words(data: np.ndarray) -> np.ndarray:
    blank = _BLANK[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
        np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    longest = int((ends - starts).max())
    powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _STEP))
    values = _BYTES[data] * powers[np.minimum(place, len(powers) - 1)]
    values[blank] = 0
    return mix(np.add.reduceat(values, starts))


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of ``length`` words in a row. A shorter text has one, of all its words; no words, none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(length, len(words))
    h = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        h = mix(h * _STEP + words[i : len(words) - n + 1 + i])
    return np.unique(h)


def set_hash(items: np.ndarray) -> int:
    """A signed 64-bit number that equal sets share."""
    return int(mix(np.array([np.add.reduce(mix(items + _STEP)) + np.uint64(len(items))], dtype=np.uint64)).view(np.int64)[0])
