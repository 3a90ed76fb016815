"""Numpy kernels over Arrow batches of texts: words, word hashes and shingles of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so memory stays flat whatever a batch holds. A Python worker
# keeps some 100 times as much for its arrays, also between tasks.
SLICE_BYTES = 512 << 10
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240607)
BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class _Powers:
    """Powers of the hash multiplier and of its inverse modulo 2^64, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(MULTIPLIER, n)
            self.down = _powers(pow(MULTIPLIER, -1, 1 << 64), n)
        return self.up, self.down


POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums of byte values times powers; `span_hash` gets the hash of any span from them."""
    up, _ = POWERS.get(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = POWERS.get(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Texts:
    """Some rows of a batch: their bytes end to end, `offsets` between them, and the rows' numbers in the batch."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, null as empty, in slices of about `limit` bytes (one longer text alone)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, n)
        yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text where its words begin in those lists (one more entry than texts)."""
    full = ~IS_SPACE[texts.data]
    n = len(full)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.empty(n, dtype=bool)
    before[:1] = False
    before[1:] = full[:-1]
    starts = np.flatnonzero(full & (~before | edge[:n]))
    after = np.empty(n, dtype=bool)
    after[-1:] = False
    after[:-1] = full[1:]
    ends = np.flatnonzero(full & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def word_hashes(texts: Texts, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, with A-Z in lower case if asked, and where each text's words begin."""
    starts, ends, at = words(texts)
    return span_hash(prefix_hash(LOWER[texts.data] if lower else texts.data), starts, ends), at


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of `values` over each text's stretch between the entries of `at`."""
    sums = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[at])


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has one hash, that of all its words; a text without words has none.
    """
    hashes, at = word_hashes(texts)
    factors = mix(np.arange(1, width + 2, dtype=np.uint64) * np.uint64(MULTIPLIER)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            found = np.sort(runs[a:b - width + 1])
            new = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            out.append(found[new])
        elif b > a:
            terms = np.append(hashes[a:b] * factors[:b - a], factors[width:] * np.uint64(b - a))
            out.append(mix(terms.sum(dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
