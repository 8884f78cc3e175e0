"""Vectorised words of a batch of texts, as 64-bit hashes.

A word is a run of bytes other than the ASCII white space space, tab, line feed,
vertical tab, form feed and carriage return; ``A`` to ``Z`` count as lower case. The
helpers work on an Arrow column's own buffer, in windows of bounded size, so no
Python string is made and memory does not follow the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 20  # bytes hashed at once; only a longer single word exceeds it
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _byte_codes() -> np.ndarray:
    byte = np.arange(256)
    lower = np.where((byte >= ord("A")) & (byte <= ord("Z")), byte + 32, byte)
    return mix(lower.astype(np.uint64) + np.uint64(1))


def _is_space() -> np.ndarray:
    byte = np.arange(256)
    return (byte == 32) | ((byte >= 9) & (byte <= 13))


def _is_mark() -> np.ndarray:
    letter_or_digit = np.char.isalnum(np.array([chr(b) for b in range(128)]))
    return np.concatenate([~letter_or_digit, np.zeros(128, bool)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of each text (null counts as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


class Words:
    """The words of a batch: hashes, byte spans, and the words of text i at rows[i]:rows[i+1]."""

    def __init__(self, texts: pa.Array, split_marks: bool = False):
        """``split_marks``: words also end at ASCII punctuation, which then counts as space."""
        self.data, offsets = text_bytes(texts)
        space, codes = _is_space() | (split_marks & _is_mark()), _byte_codes()
        hashes, starts, ends = [], [], []
        size = len(self.data)
        powers, inverse = _powers(_BASE, 0), _powers(_INVERSE, 0)
        at = 0
        while at < size:
            stop = self._cut(at, offsets, space)
            part = self.data[at:stop]
            inside = ~space[part]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop)] - at
            first[edges] = inside[edges]
            last = np.zeros(len(part) + 1, bool)
            last[1:] = inside
            last[1:-1] &= ~inside[1:] | first[1:]
            begin, end = np.flatnonzero(first), np.flatnonzero(last)
            if len(part) > len(powers):
                powers, inverse = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(codes[part] * powers[: len(part)], out=sums[1:])
            hashes.append(mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64)))
            starts.append(begin + at)
            ends.append(end + at)
            at = stop
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        self.rows = np.searchsorted(self.starts, offsets)

    def _cut(self, at: int, offsets: np.ndarray, space: np.ndarray) -> int:
        """Where the window from ``at`` ends: after a text, or else after a white space."""
        size, width = len(self.data), WINDOW
        if at + width >= size:
            return size
        text_end = offsets[np.searchsorted(offsets, at + width, "right") - 1]
        if text_end > at:
            return int(text_end)
        while at + width < size:
            gaps = np.flatnonzero(space[self.data[at : at + width]])
            if len(gaps):
                return at + int(gaps[-1]) + 1
            width *= 2
        return size

    def texts(self, which: np.ndarray) -> list[str]:
        """The given words as written; none is empty."""
        sizes = self.ends[which] - self.starts[which] + 1
        ends = np.cumsum(sizes)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[which] - ends + sizes, sizes)
        taken[ends - 1] = 0
        out = self.data[taken]
        out[ends - 1] = ord(" ")
        return out[:-1].tobytes().decode("utf-8", "replace").split(" ") if len(which) else []


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, as sorted hashes.

    A text of fewer words has its whole sequence as its one shingle; a text without
    words has none.
    """
    found = Words(texts)
    hashes, rows = found.hashes, found.rows
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - words + 1)
    rolled = np.zeros(count, np.uint64)
    for k, weight in enumerate(weights):
        rolled += hashes[k : k + count] * weight
    rolled = mix(rolled)
    out = []
    for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - begin >= words:
            out.append(np.unique(rolled[begin : end - words + 1]))
        elif end > begin:
            total = np.uint64(end - begin)
            for k in range(end - begin):
                total = total + hashes[begin + k : begin + k + 1] * weights[k]
            out.append(mix(total))
        else:
            out.append(hashes[:0])
    return out
