"""Words of whole texts as 64-bit hashes, computed for all texts of an Arrow column at once.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, with A to Z in lower case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a word may span any number of windows.
WINDOW = 1 << 20
BASE = 0x9E3779B97F4A7C15


def is_space(data: np.ndarray) -> np.ndarray:
    # Unsigned bytes below 9 wrap around to large ones. Comparisons are several times as fast as a lookup table.
    return (data == 32) | (data - np.uint8(9) < 5)


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z in lower case, plus one, as 64-bit integers."""
    capital = data - np.uint8(65) < 26
    return (data + capital.view(np.uint8) * np.uint8(32)).astype(np.uint64) + np.uint64(1)


def column_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last. Null texts are empty."""
    texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def in_chunks(texts: pa.StringArray, size: int = 4 << 20) -> Iterator[tuple[int, pa.StringArray]]:
    """Slices of at most ``size`` bytes, or of one longer text, each with the position of its first text."""
    bounds, first = column_bytes(texts)[1], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, texts[first:last]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@functools.lru_cache(maxsize=2)
def powers(base: int) -> np.ndarray:
    steps = np.full(WINDOW, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, hash of its last two bytes from 0 to 255, first word of each text and the end of the last).

    A word's hash is that of the polynomial of its bytes, taken from running sums of the bytes
    times powers of a base, and so doesn't depend on where the word stands.
    """
    data, bounds = column_bytes(texts)
    inverse = pow(BASE, -1, 1 << 64)
    places, begins, sums_before, sums_after, endings, sum_so_far = [], [], [], [], [], np.zeros(1, np.uint64)
    for begin in range(0, len(data), WINDOW):
        end = min(begin + WINDOW, len(data))
        inside = np.zeros(end - begin + 2, bool)
        around = ~is_space(data[max(begin - 1, 0) : end + 1])
        inside[begin == 0 :][: len(around)] = around
        cut = np.zeros(end - begin + 1, bool)
        cut[bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, end, side="right")] - begin] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:]))
        scale = np.full(1, pow(BASE, begin, 1 << 64), np.uint64)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.multiply(lowered(data[begin:end]), powers(BASE)[: end - begin], out=sums[1:])
        np.cumsum(sums, out=sums)
        sums_before.append(sums[first] * scale + sum_so_far)
        begins.append(powers(inverse)[first] * np.full(1, pow(inverse, begin, 1 << 64), np.uint64))
        sums_after.append(sums[last + 1] * scale + sum_so_far)
        sum_so_far = sums[-1:] * scale + sum_so_far
        at = last + begin
        endings.append((lowered(data[at]) * np.uint64(37) + lowered(data[np.maximum(at - 1, 0)])) & np.uint64(255))
        places.append(first + begin)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.uint8), np.zeros(len(bounds), np.int64)
    hashes = mix((np.concatenate(sums_after) - np.concatenate(sums_before)) * np.concatenate(begins))
    return hashes, np.concatenate(endings).astype(np.uint8), np.searchsorted(np.concatenate(places), bounds)
