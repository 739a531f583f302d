"""Words and shingles of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of bytes outside a set of ASCII separators, so words of any UTF-8
text come out whole. Each word gets a 64-bit hash of its bytes with A-Z lower-cased;
equal words have equal hashes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 bytes, true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: ASCII white space.
SPACES = separators((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection of 64-bit integers that spreads every bit."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C55
#: A random value for each byte; capital letters share that of their small letter.
BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
CASED_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
#: A multiplier for each word of a shingle.
WORD_FACTORS = mix(np.arange(1000, 1000 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, for 2^bits positions."""
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full((1 << bits) - 1, x, np.uint64))])
        for x in (BASE, pow(BASE, -1, 1 << 64))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of each byte span. The spans are in order of their start and may overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(starts, low + SLICE_BYTES)))
        high = int(ends[at:to].max())
        power, inverse = _powers(max(16, int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s])
        at = to
    return out


@dataclass
class Words:
    """Words of several texts in order; text i has those from first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Words:
    """Word spans of the texts that lie one after another in `data`, text i from offsets[i]."""
    inside = ~separator[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of up to five words; fewer words make one run."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    runs = len(hashes) - length + 1
    total = np.zeros(runs, np.uint64)
    for k, factor in enumerate(WORD_FACTORS[:length]):
        total += hashes[k : k + runs] * factor
    return np.unique(mix(total))


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows of about `size` bytes, or one longer row.

    Yields first row, end row, the bytes, and where each text begins and the last ends.
    NULL counts as empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
