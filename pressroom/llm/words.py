"""Words of Arrow text batches as NumPy arrays, without a Python loop over words.

A batch of texts is one buffer of UTF-8 bytes. Comparing bytes with their
neighbours finds the borders of words, and eight bytes at a time are mixed into
a 64-bit name for each word. Equal words have equal names in every task, which
lets Spark join and count them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Text bytes handled at once inside a task. A longer single text is handled alone.
PIECE_BYTES = 1 << 17

U64 = np.uint64
#: Keeps the first 0 to 8 bytes of a little-endian value.
KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input moves every bit of the output."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def spaced(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words that ASCII white space divides."""
    return (data != 32) & ((data - np.uint8(9)) > 4)


def alnum(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased text belong to words of letters, digits and all beyond ASCII."""
    return ((data - np.uint8(97)) < 26) | (data >= 128) | ((data - np.uint8(48)) < 10)


class Words(NamedTuple):
    """The words of some texts in order. ``first[i]:first[i+1]`` are those of text i."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n+1 offsets of the texts in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes as they are."""
    return data + np.uint8(32) * ((data - np.uint8(65)) < 26)


def name_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit name for the bytes of each span."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = data
    eights = np.ndarray(len(data) + 1, U64, padded, strides=(1,))
    sizes = ends - starts
    with np.errstate(over="ignore"):
        names = mix((eights[starts] & KEEP[np.minimum(sizes, 8)]) + (sizes + seed).astype(U64) * U64(0x9E3779B97F4A7C15))
        at, more = 8, np.flatnonzero(sizes > 8)
        while len(more):
            left = sizes[more] - at
            names[more] = mix(names[more] * U64(3) + (eights[starts[more] + at] & KEEP[np.minimum(left, 8)]))
            more, at = more[left > 8], at + 8
    return names


def split_words(texts: pa.Array, belongs: Callable = spaced, lower: bool = False, seed: int = 0) -> Words:
    """Find and name the words of every text."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lowered(data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = belongs(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(name_spans(data, starts, ends, seed), starts, ends, np.searchsorted(starts, offsets), data)


def join_words(words: Words, stay: np.ndarray | None = None) -> tuple[bytes, np.ndarray]:
    """All words that stay, one space after each, and the place of every old byte in them.

    The bytes from the place of one word's start to the place of a later word's end
    are the words between them joined by single spaces.
    """
    starts, ends = (words.starts, words.ends) if stay is None else (words.starts[stay], words.ends[stay])
    change = np.zeros(len(words.data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    after = ends[ends < len(words.data)]
    gaps = after[~inside[after]]
    data = words.data.copy()
    data[gaps] = 32
    inside[gaps] = True
    return data[inside].tobytes(), np.append(0, np.cumsum(inside))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, and one row at least."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def per_piece(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
              size: int = PIECE_BYTES) -> DataFrame:
    """Apply ``rows`` to bounded pieces of ``df``, whose texts are in column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=size):
            made = rows(piece)
            if made is not None and made.num_rows:
                yield made

    return df.mapInArrow(run, schema)
