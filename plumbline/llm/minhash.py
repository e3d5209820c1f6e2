"""Column functions for computing word shingles and MinHash signatures."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from plumbline.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from plumbline.llm.texts import Texts

SKETCH_SCHEMA = "content binary, n_shingles bigint, signature array<smallint>"
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Shingler:
    """Builds ASCII-lowercased shingles of ``words`` words; a shorter text yields one shingle."""

    words: int

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Texts.of(texts).lower().tokens()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = np.repeat(words.offsets[1:], shingle_counts)
        word_hashes = words.hashes()
        shingle_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.words):
            next_hashes = word_hashes.take(starts + offset, mode="clip") * (
                starts + offset < ends
            )
            shingle_hashes = mix64(shingle_hashes + next_hashes)
        return map(np.unique, np.split(shingle_hashes, np.cumsum(shingle_counts)[:-1]))

    def hashes(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as 64-bit hashes."""
        shingle_sets = list(self._hashed_sets(texts))
        return make_list_array(
            sizes_to_offsets(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )

    def sketches(self, texts: pa.Array, length: int) -> pa.Array:
        """Return each shingle set's 128-bit digest, size, and ``length`` 16-bit MinHash values."""
        # Multiply-add-shift hashing: a universal family on 64-bit keys, given odd multipliers.
        seeds = mix64(np.arange(1, 2 * length + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        multipliers = seeds[:length, None] | 1
        addends = seeds[length:, None]
        min_hashes = np.full((len(texts), length), np.iinfo(np.uint64).max)
        digests, shingle_counts = [], []
        for row_min_hashes, shingles in zip(min_hashes, self._hashed_sets(texts)):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch_hashes = (
                    multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                batch_hashes += addends
                np.minimum(row_min_hashes, batch_hashes.min(axis=1), out=row_min_hashes)
            digests.append(xxhash.xxh3_128_digest(shingles))
            shingle_counts.append(len(shingles))
        signatures = mix64(min_hashes >> 16).astype(np.int16).ravel()
        return make_struct_array(
            content=pa.array(digests),
            n_shingles=pa.array(shingle_counts),
            signature=make_list_array(np.arange(len(texts) + 1) * length, signatures),
        )

    def _full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def shared(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Count the shingles common to each pair of texts, comparing words rather than hashes."""
        pairs = zip(left.cast(pa.binary()), right.cast(pa.binary()))
        counts = [
            len(self._full_set(a.as_py()) & self._full_set(b.as_py())) for a, b in pairs
        ]
        return pa.array(counts, pa.int64())
