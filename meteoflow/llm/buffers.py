"""Whole texts as numpy byte buffers: word boundaries, rolling hashes and window anchors without a Python object per word.

Arrow hands a batch of texts over as one contiguous UTF-8 buffer, so every helper here works on many
texts in a few vectorised passes. Batches are cut into slices of a quarter megabyte to bound memory; a
longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])


def byte_class(members: bytes, inverted: bool = False) -> np.ndarray:
    """A 256-entry membership table for bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return ~table if inverted else table


def lower_ascii() -> np.ndarray:
    """A 256-entry table that maps A-Z to a-z and leaves other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)), bounds


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes together; every range holds at least one text."""
    at, last = 0, len(bounds) - 1
    while at < last:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, min(to, last)
        at = min(to, last)


def word_bounds(data: np.ndarray, bounds: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words in `data`, and for each text the index of its first word (one entry more at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = members[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(step: int) -> np.ndarray:
        out = np.full(size, step, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_STEP), run(pow(_STEP, -1, 2**64))


class RollingHash:
    """Hashes of any range of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        self.powers, self.inverses = _powers(1 << max(16, int(len(codes)).bit_length()))
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Of each range of `length` codes, by its start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverses[:count] + np.uint64(length)) if count else np.zeros(0, np.uint64)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return RollingHash(_BYTE_CODES[data]).of(starts, ends)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - span :]) if width > span else out


def anchored_runs(rolling: RollingHash, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Groups each text's windows into runs that share an anchor.

    A window's anchor is the leftmost of its `gram`-long pieces with the smallest hash. It depends on the
    window's content alone, so equal windows always have equal anchors, wherever they stand. Per run:
    text (index), first (window start in the whole sequence), count (of windows), anchor and span (hashes
    of the anchor and of all that the run's windows cover).
    """
    grams, total = rolling.every(gram), len(rolling.sums) - 1
    names = ("text", "first", "count", "anchor", "span")
    if total < window:
        return {k: np.zeros(0, np.int64 if k in names[:3] else np.uint64) for k in names}
    low = np.uint64((1 << int(total).bit_length()) - 1)
    at = _sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & low
    steps, long = np.zeros(len(at) + 1, dtype=np.int32), np.diff(bounds) >= window
    steps[bounds[:-1][long]] += 1
    steps[bounds[1:][long] - window + 1] -= 1
    valid = np.zeros(len(at) + 2, dtype=bool)
    valid[1:-1] = np.cumsum(steps[:-1]) > 0
    change = np.ones(len(at) + 1, dtype=bool)
    change[1:-1] = at[1:] != at[:-1]
    first = np.flatnonzero(valid[1:-1] & (~valid[:-2] | change[:-1]))
    last = np.flatnonzero(valid[1:-1] & (~valid[2:] | change[1:]))
    return {
        "text": np.searchsorted(bounds, first, "right") - 1,
        "first": first,
        "count": last - first + 1,
        "anchor": grams[at[first].astype(np.int64)],
        "span": rolling.of(first, last + window),
    }
