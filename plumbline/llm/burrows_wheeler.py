"""Builds per-shard Burrows-Wheeler transforms (BWTs) and merges them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), the pass in which two
rows diverge gives their longest common prefix (LCP), and later passes skip resolved rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from plumbline.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask
from plumbline.llm.texts import Texts, sliding_uint64


def _singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs of length one."""
    return is_run_start & np.append(is_run_start[1:], True)


def compute_suffix_ranks(data: bytes) -> np.ndarray:
    """Rank all suffixes lexicographically by prefix doubling, including the empty suffix."""
    slots = np.arange(len(data) + 1)
    # Each key is seven data bytes plus a length byte, so shorter suffixes sort first.
    keys = sliding_uint64(data).byteswap() >> 8 << 8 | np.minimum(slots[::-1], 7).view(
        np.uint64
    )
    ranks = np.empty_like(slots)
    tied = slots
    prefix_length = 7
    while len(slots):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
        unresolved = ~_singleton_mask(is_run_start)
        slots, tied = slots[unresolved], tied[unresolved]
        keys = ranks[tied] << 32 | ranks[tied + prefix_length]
        prefix_length *= 2
    return ranks


class Transform(NamedTuple):
    """The BWT of concatenated strings. Rows correspond to suffixes in sorted order."""

    symbols: bytes
    """The byte preceding each suffix. Omits the full-text row, which has no preceding byte."""
    whole_row: int
    sizes: Sequence[int]
    end_rows: Sequence[int]
    """For each string, the row of the suffix that starts immediately after it."""

    @classmethod
    def of(cls, strings: Texts) -> "Transform":
        ranks = compute_suffix_ranks(strings.data)
        symbols = np.empty(len(ranks), np.uint8)
        symbols[ranks[1:]] = np.frombuffer(strings.data, np.uint8)
        symbols = np.delete(symbols, ranks[0]).tobytes()
        return cls(
            symbols, ranks[0], np.diff(strings.offsets), ranks[strings.offsets[1:]]
        )


class _Shards:
    """Concatenated BWTs, with rows and text positions indexed globally across shards."""

    def __init__(self, transforms: Sequence[Transform]):
        bases = sizes_to_offsets([len(bwt.symbols) + 1 for bwt in transforms])
        symbols, lf_mappings = [], []
        for base, bwt in zip(bases, transforms):
            shard_symbols = np.frombuffer(bwt.symbols, np.uint8)
            rows = np.empty(len(shard_symbols), np.int32)
            rows[np.argsort(shard_symbols, kind="stable")] = (
                np.arange(len(shard_symbols)) + base + 1
            )
            symbols.append(np.insert(shard_symbols, bwt.whole_row, 0))
            lf_mappings.append(np.insert(rows, bwt.whole_row, base))
        self.symbols = np.concatenate(symbols)
        self.longer = np.concatenate(lf_mappings)
        """The last-to-first (LF) mapping: the row of the suffix that is one byte longer."""
        self.sizes = np.concatenate([bwt.sizes for bwt in transforms])
        self.end_rows = np.concatenate(
            [np.add(t.end_rows, b) for b, t in zip(bases, transforms)]
        )

    def rows_before_ends(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows of each string's last ``counts`` positions in order, end inclusive."""
        result = np.empty(counts.sum(), np.int32)
        rows = self.end_rows
        end_indices = np.cumsum(counts) - 1
        for step in range(counts.max(initial=0)):
            active = counts > step
            rows = rows[active]
            end_indices = end_indices[active]
            counts = counts[active]
            result[end_indices - step] = rows
            rows = self.longer[rows]
        return result


class SortedWindows(NamedTuple):
    """All substrings of a fixed length, ordered by string index and start offset."""

    strings: np.ndarray
    starts: np.ndarray
    shared: np.ndarray
    """Length in bytes of the longest suffix that each window shares with another window."""


def merge_transforms(transforms: Sequence[Transform], length: int) -> SortedWindows:
    """Interleave the shards' rows until they are sorted by their first ``length`` bytes.

    The interleave starts as a single interval of the suffixes that follow a window, in shard order.
    Each pass stably sorts them by symbol and follows the LF mapping to the suffixes one byte
    longer. After h passes they are sorted by h bytes, and each interval holds suffixes with a
    common h-byte prefix. This needs neither suffix comparisons nor the original text. Suffixes that
    still share an interval after the last pass start with a duplicate window.
    """
    shards = _Shards(transforms)
    counts = np.maximum(shards.sizes - length + 1, 0)
    rows = shards.rows_before_ends(counts)
    windows = np.argsort(rows).astype(np.int32)
    rows, intervals = rows[windows], np.zeros(len(rows), np.int32)
    match_lengths = np.full(len(rows), length, np.int32)
    for prefix_length in range(length):
        symbols = shards.symbols.take(rows)
        order = np.argsort(symbols, kind="stable")
        is_run_start = run_start_mask(symbols.take(order), intervals.take(order))
        resolved = _singleton_mask(is_run_start)
        match_lengths[windows.take(order[resolved])] = prefix_length
        order = order[~resolved]
        intervals = np.cumsum(is_run_start[~resolved], dtype=np.int32)
        rows = shards.longer.take(rows.take(order))
        windows = windows.take(order)
        if not len(rows):
            break
    return SortedWindows(
        np.repeat(np.arange(len(counts)), counts),
        concat_ranges(0, counts),
        match_lengths,
    )
