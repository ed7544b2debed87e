"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes outside space, tab, newline, vertical tab, form feed and carriage
return, which is ``[^\\x20\\x09-\\x0D]+`` on code points, as no multi-byte character holds such bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text turned into arrays at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Texts:
    """Some texts end to end. ``data``: their bytes; ``starts``: where each begins, and the end."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """Words of some texts. ``start`` and ``end``: byte positions; ``first``: each text's first word, and the end."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(column: pa.Array, size: int = PIECE_BYTES, most: int = 1 << 30) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive rows (from, to, texts) of a string column, about ``size`` bytes and at most ``most`` rows each; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        to = min(to, row + most)
        yield row, to, Texts(data[at[row] : at[to]], at[row : to + 1] - at[row])
        row = to


def find_words(texts: Texts) -> Words:
    inside = ~_SPACE[texts.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    begins = texts.starts[:-1][np.diff(texts.starts) > 0]
    before[begins] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[begins[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, texts.starts))


def fold_table(kept: Callable[[str], bool]) -> np.ndarray:
    """For each code point of the basic plane: its lower-case form, or a space for what isn't kept."""
    chars = [chr(c) for c in range(1 << 16)]
    return np.array([ord(c.lower()[0]) if kept(c) else 32 for c in chars], np.uint32)


def code_points(texts: Texts, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded code points of all texts, and where each text begins, and the end. Those beyond the basic plane stay."""
    code = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    at = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.starts]
    return np.where(code < 1 << 16, fold[np.minimum(code, (1 << 16) - 1)], code), at


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a public 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2 to the 64; kept for the next call."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


class SpanHashes:
    """64-bit hashes of spans of ``data``, equal for equal bytes wherever they stand.

    Running sums of byte times power give every span's polynomial in one subtraction; dividing by the power of its
    first byte (multiplying by the inverse) makes it independent of the place.
    """

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER if lower else slice(None)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(data) + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The polynomials before mixing: as distinct, cheaper, but uneven in their low bits."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of some spans of bytes, without regard to A to Z or a to z if ``lower``."""
    return SpanHashes(data, lower)(start, end)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that stay within a text, and each text's first run, and the end.

    A text with some words but fewer than ``width`` gives all of them as one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    out = length.astype(np.uint64)
    for k in range(width):
        there = k < length
        word = hashes[np.where(there, begin + k, begin)]
        out = np.where(there, mix(out * np.uint64(_BASE) + word), out)
    return out, at


def distinct(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in rising order, and each text's first, and the end."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(at)))
