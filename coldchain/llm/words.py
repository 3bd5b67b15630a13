"""Vectorised word hashing over Arrow text columns.

Tasks cut their texts into words with numpy, a megabyte at a time, instead of one Python call per
word. A word is a run of bytes that a 256-entry table marks as word bytes; its hash is a polynomial
over its bytes (upper-case A-Z read as lower case), so any run of text is hashed in constant time
from prefix sums. Hashes have 64 bits; callers compare runs of several words, so a false match
needs all their bits to collide.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Words end at ASCII white space.
SPACED = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_ODD = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_ODD, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes that ``run_hashes`` reads at once.
_BLOCK = (1 << 20) - 1


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Values of bytes in hashes, as they are and with A-Z read as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED = EXACT[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_ODD, _INVERSE):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(n - 1).bit_length()))


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it


def release_memory() -> None:
    """Give memory that isn't in use back to the system.

    Python workers live on after their task, beside those of other stages, and would keep it.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_blocks(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``block_bytes``.

    Yields (first row, row after the last, bytes, offsets within them). NULL reads as empty. A
    text longer than the block makes a block of its own.
    """
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    release_memory()


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts at ``offsets`` in ``data``; no word crosses from one text to the next."""
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = word_bytes[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return Words(run_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """Hashes of the byte runs ``starts:ends``, from prefix sums over all of ``data``."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """``span_hashes`` of runs that are in order and don't overlap, made block by block.

    Memory is bounded by the block, however long the texts are.
    """
    power, inverse = _powers(_BLOCK + 1)
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + _BLOCK, side="right"))
        if last <= first:  # one run is longer than a block
            total = 0
            for at in range(base, ends[first], _BLOCK):
                part = data[at : min(at + _BLOCK, ends[first])]
                total += int((codes[part] * power[: len(part)]).sum()) * pow(_ODD, int(at - base), 1 << 64)
            out[first] = total & 0xFFFFFFFFFFFFFFFF
            first += 1
            continue
        part = data[base : ends[last - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * power[: len(part)], out=sums[1:])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * inverse[at]
        first = last
    return mix(out)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each text's bounds among them.

    A text of fewer words, but not none, has one run: all of its words.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n = len(hashes)
    rolled = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
    for i in range(width if len(rolled) else 0):
        rolled = rolled * _STEP + hashes[i : i + len(rolled)]
    rolled = mix(rolled)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(made)))
    text = np.repeat(np.arange(len(counts)), made)
    at = bounds[text] + np.arange(len(text)) - out_bounds[text]
    out = np.zeros(len(text), dtype=np.uint64)
    whole = counts[text] >= width
    out[whole] = rolled[at[whole]]
    for i in np.flatnonzero(~whole):
        value = np.uint64(0)
        for h in hashes[bounds[text[i]] : bounds[text[i] + 1]].tolist():
            value = np.uint64((int(value) * int(_STEP) + h) & 0xFFFFFFFFFFFFFFFF)
        out[i] = mix(np.array([value + np.uint64(counts[text[i]])]))[0]
    return out, out_bounds
