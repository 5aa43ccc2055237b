"""Hashed text features, computed with numpy for a batch of texts at a time.

A text becomes streams of bucket numbers: one stream per character n-gram
length and, if asked for, one for words and one for word pairs. N-grams may
start or end with the blank around a word but never reach across one, so a
long text can be cut at blanks without changing its features. Bucket 0 is
reserved for "no feature"; its weight must stay zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PIECE_CHARS = 1 << 16
_BLANK = np.zeros(0x3001, dtype=bool)
_BLANK[[0, 9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x2028, 0x2029, 0x3000]] = True
_MULT = np.uint32(0x9E3779B1)


def _mix(h: np.ndarray, bits: int) -> np.ndarray:
    """Spread 32-bit hashes over 1 .. 2**bits - 1."""
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return np.maximum((h * _MULT) >> np.uint32(32 - bits), 1).astype(np.int32)


@dataclass(frozen=True)
class Features:
    """Which streams to compute. ``bits``: log2 of the number of buckets."""

    chars: tuple[int, ...] = (1, 2, 3, 4)
    words: bool = False
    lower: bool = True
    bits: int = 16

    def streams(self, text: str) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
        """Streams of ``text``, whose parts are divided by NUL: each stream has bucket
        numbers and the index at which each part begins. Also the number of parts."""
        cp = np.frombuffer((text + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.flatnonzero(cp == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        blank = _BLANK[np.minimum(cp, 0x3000)] & ((cp <= 0x3000))
        code = np.where(blank, np.uint32(32), cp)
        out = []
        h = code * np.uint32(1)
        inner = np.zeros(len(cp), dtype=bool)
        for n in range(1, max(self.chars, default=0) + 1):
            if n > 1:
                h = h * np.uint32(0x01000193)
                h[: 1 - n] += code[n - 1 :]
            if n > 2:  # the characters between the first and the last must not be blank
                inner[: 2 - n] |= blank[n - 2 :]
            if n in self.chars:
                b = _mix(h + np.uint32(n * 0x51ED27 & 0xFFFFFFFF), self.bits)
                b[inner | (blank if n < 3 else blank & np.roll(blank, 1 - n))] = 0
                if n > 1:
                    b[1 - n :] = 0
                out.append((b, starts))
        if self.words:
            out += self._words(code, blank, starts)
        return out, len(starts)

    def _words(self, code: np.ndarray, blank: np.ndarray, starts: np.ndarray) -> list:
        first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        if not len(first):
            return []
        place = np.arange(len(code), dtype=np.uint32) - np.repeat(
            np.concatenate([[0], first]).astype(np.uint32), np.diff(np.concatenate([[0], first, [len(code)]])))
        char = (code + np.uint32(7)) * (place * np.uint32(0x2C1B3C6D) | np.uint32(1))
        char ^= char >> np.uint32(13)
        char *= ~blank
        word = np.add.reduceat(char, first, dtype=np.uint32)
        at = np.searchsorted(first, starts)
        # Every word gets a bucket; a pair of equal words in a row shares one, whatever the word.
        pair = word[:-1] * np.uint32(31) + word[1:]
        pair[word[:-1] == word[1:]] = 77
        pair = np.concatenate([_mix(pair, self.bits), [0]]).astype(np.int32)
        last = at[1:] - 1
        pair[last[last >= 0]] = 0  # no pair reaches into the next text
        return [(np.append(_mix(word, self.bits), np.int32(0)), at), (np.append(pair, np.int32(0)), at)]

    def batches(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, list]]:
        """(index of the text that each part belongs to, streams) with at most about
        ``PIECE_CHARS`` characters at a time; longer texts are cut at blanks."""
        held: list[str] = []
        owner: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            text = (text or "").replace("\0", " ")
            text = text.lower() if self.lower else text
            for part in _cut(text):
                if held and size + len(part) > PIECE_CHARS:
                    yield np.array(owner), self.streams("\0".join(held))[0]
                    held, owner, size = [], [], 0
                held.append(part)
                owner.append(i)
                size += len(part) + 1
        if held:
            yield np.array(owner), self.streams("\0".join(held))[0]

    def sums(self, texts: list[str | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the summed rows of ``weights`` over its features, and their number."""
        total = np.zeros((len(texts), weights.shape[1]))
        columns = [np.ascontiguousarray(w) for w in weights.T]
        count = np.zeros(len(texts))
        for owner, streams in self.batches(texts):
            for buckets, starts in streams:
                for c, column in enumerate(columns):
                    np.add.at(total[:, c], owner, _by_part(column.take(buckets.astype(np.int64), mode="clip"), starts))
                np.add.at(count, owner, _by_part(buckets > 0, starts))
        return total, count

    def counts(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text: its distinct buckets and how often each occurs."""
        held = -1
        parts: list[np.ndarray] = []

        def done() -> tuple[np.ndarray, np.ndarray]:
            b, n = np.unique(np.concatenate(parts), return_counts=True)
            return (b[1:], n[1:]) if len(b) and b[0] == 0 else (b, n)

        for owner, streams in self.batches(texts):
            for k, i in enumerate(owner):
                if i != held and parts:
                    yield done()
                    parts = []
                held = i
                for buckets, starts in streams:
                    parts.append(buckets[starts[k] : starts[k + 1] if k + 1 < len(starts) else len(buckets)])
                if not streams:
                    parts.append(np.zeros(0, dtype=np.int32))
        if parts:
            yield done()


def _by_part(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values from each start to the next, 0 where a part is empty."""
    total = np.add.reduceat(np.append(values, values.dtype.type(0)), starts, dtype=np.float64)
    total[np.diff(np.append(starts, len(values))) == 0] = 0
    return total


def _cut(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PIECE_CHARS:
        end = text.rfind(" ", at + 1, at + PIECE_CHARS)
        end = end if end > 0 else at + PIECE_CHARS
        yield text[at:end]
        at = end
    yield text[at:]
