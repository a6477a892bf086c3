"""Vectorised word scanning: texts stay in their UTF-8 column buffer and are
split, folded and hashed with array operations instead of row by row."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 2 << 20
SLICE = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Reproducible odd 64-bit multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def folding_table(separators: bytes) -> np.ndarray:
    """Byte to folded byte: A-Z become a-z, ``separators`` become 0. The zero
    byte itself, where it is no separator, takes an unused UTF-8 byte."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words end at spaces, tabs and line ends only.
SPACED = folding_table(bytes([*range(9, 14), 32]))
#: Words are runs of a-z, 0-9 and anything outside ASCII.
ALPHANUMERIC = folding_table(bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))

_CHARACTERS = odd_constants(256, 1)


@dataclass
class Words:
    """Every word of some texts: hash, first byte and byte after the last;
    text ``i`` holds words ``offsets[i]`` up to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``size`` bytes: (first
    row, row after the last, bytes, row offsets into them). NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def scan_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Find and hash the words of texts laid end to end; memory beyond the
    result is bounded, however long a text is."""
    parts, at, size = [], 0, len(data)
    while at < size:
        end = min(size, at + BLOCK)
        while end < size and table[data[end]]:
            gaps = np.flatnonzero(table[data[end : end + 4096]] == 0)
            end = end + int(gaps[0]) if len(gaps) else min(size, end + 4096)
        parts.append(_scan_block(data, bounds, table, at, end))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def _scan_block(data, bounds, table, at, end):
    folded = table[data[at:end]]
    inside = folded != 0
    edges = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end)] - at
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = folded[inside]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    hashes = np.add.reduceat(_CHARACTERS[letters] * np.cumprod(powers)[place], first)
    return mix(hashes), starts + at, ends + at


def shingle_sets(words: Words, size: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted, as hashes laid
    end to end, and their offsets. A text of fewer words has its whole sequence
    as its only shingle; a text without words has none."""
    factors = odd_constants(size + 1, seed)
    count = len(words.hashes) - size + 1
    rolled = np.zeros(max(0, count), np.uint64)
    for j in range(size):
        rolled += words.hashes[j : j + len(rolled)] * factors[j]
    rolled = mix(rolled)
    sets = []
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if last - first >= size:
            sets.append(np.unique(rolled[first : last - size + 1]))
        elif last > first:
            short = (words.hashes[first:last] * factors[: last - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + factors[size:] * np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), offsets
