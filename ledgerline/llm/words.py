"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Texts are cut at ASCII separators, so the cut can be made on UTF-8 bytes:
no byte of a longer character is ever an ASCII byte. A-Z count as a-z. Each
function handles a whole Arrow batch with numpy; nothing runs per word in
Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(
    1, 1 << 63, 256, dtype=np.uint64
) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]

# Bytes of text handled at once; bounds the temporary arrays of a task.
BLOCK_BYTES = 1 << 20

# Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _block_factors() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_MULTIPLIER, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def _position_factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Only those of a block are kept; a longer word needs more for a moment."""
    if count <= BLOCK_BYTES + 1:
        return _block_factors()
    return _powers(_MULTIPLIER, count), _powers(_INVERSE, count)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins (one more
    offset than texts). A null text counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if buffers[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items that take about ``size`` together; a
    larger item is a range of its own."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about BLOCK_BYTES bytes each; a
    longer text is a range of its own."""
    return ranges(text_bytes(texts)[1], BLOCK_BYTES)


def _pieces(inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK_BYTES bytes that cut no word."""
    first = 0
    while first < len(inside):
        last = min(first + BLOCK_BYTES, len(inside))
        while last < len(inside) and inside[last]:
            ahead = inside[last : last + BLOCK_BYTES]
            last += len(ahead) if ahead.all() else int(ahead.argmin())
        yield first, last
        first = last


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and per text the index of its first word
    (one more than texts). Equal words have equal hashes. Long texts are read
    in pieces, so little more is held than their bytes and the hashes."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    begins = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    places, hashes = [], []
    for low, high in _pieces(inside):
        within = inside[low:high]
        starts, ends = within.copy(), within.copy()
        starts[1:] &= ~within[:-1]
        ends[:-1] &= ~within[1:]
        # A word also begins and ends with its text.
        cuts = begins[np.searchsorted(begins, low, "right") : np.searchsorted(begins, high)] - low
        starts[cuts], ends[cuts - 1] = within[cuts], within[cuts - 1]
        first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _position_factors(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * down[: high - low], out=sums[1:])
        hashes.append(mix((sums[end] - sums[first]) * up[first]))
        places.append(first + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def runs(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` neighbouring words within a text, and
    the text each belongs to. A text with fewer words, but not none, gives
    one run of all its words."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(hashes), np.uint64)
    reach = np.minimum(counts, length)[owner]
    position = np.arange(len(hashes)) - bounds[:-1][owner]
    for step in range(length):
        factor = np.uint64(pow(int(_MULTIPLIER), step + 1, 1 << 64))
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[: len(hashes) - step] = hashes[step:]
        total += np.where(step < reach, shifted * factor, np.uint64(0))
    complete = position + reach <= counts[owner]
    return mix(total[complete] + reach[complete].astype(np.uint64)), owner[complete]
