"""Vectorized views of an Arrow text column and of its words, for code that runs inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from plumbline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
    segment_sums,
)

# Tables that give each byte a class. A token is a run of bytes of one class other than zero.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(bytes([byte]).isalpha() or byte > 127 for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    2 if bytes([byte]).isalnum() or byte > 127 else NON_SPACE[byte]
    for byte in range(256)
)

LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sliding_uint64(data: bytes) -> np.ndarray:
    """The next eight bytes at each position and at the end, as little-endian integers."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def compute_fingerprints(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """128-bit hashes of substrings, as two rows of halves."""
    bounds = zip(starts.tolist(), ends.tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


class Tokens(NamedTuple):
    """Byte ranges in ``data``; those from ``offsets[i]`` to ``offsets[i + 1]`` are of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.LargeStringArray:
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each token."""
        loads = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(loads[self.starts] & LEADING_BYTE_MASKS[np.minimum(sizes, 8)])
        long = np.flatnonzero(sizes > 8)
        chunks = (sizes[long] - 1) // 8
        skipped = concat_ranges(1, chunks) * 8
        token = np.repeat(long, chunks)
        rest = loads[self.starts[token] + skipped]
        rest &= LEADING_BYTE_MASKS[np.minimum(sizes[token] - skipped, 8)]
        rest = mix64(mix64(rest) + skipped.view(np.uint64))
        hashes[long] += segment_sums(rest, sizes_to_offsets(chunks), np.uint64)
        return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64


class Texts(NamedTuple):
    """The UTF-8 bytes of several texts, and the offsets at which each begins."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def lower(self) -> "Texts":
        """With A to Z in lower case."""
        return self._replace(data=self.data.lower())

    def runs(self, classes: np.ndarray) -> Tokens:
        """The runs of one non-zero class within each text, given the class of every byte."""
        opens = np.append(run_start_mask(classes), True)
        opens[self.offsets] = True
        edges = np.flatnonzero(opens)
        kept = np.flatnonzero(classes[edges[:-1]] != 0)
        starts = edges[kept]
        return Tokens(
            self.data, starts, edges[kept + 1], np.searchsorted(starts, self.offsets)
        )

    def tokens(self, table: bytes = NON_SPACE) -> Tokens:
        return self.runs(np.frombuffer(self.data.translate(table), np.uint8))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cuts rows of these sizes into runs that exceed the limit by at most their last row."""
    edges = run_offsets(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, edges, edges[1:])
