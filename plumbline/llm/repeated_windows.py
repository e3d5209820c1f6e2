"""Removes passages that occurred earlier in the corpus, with a count-min sketch as prefilter.

The sketch has one shard per corpus block, so it scales with the corpus and is never broadcast.
A window's hash determines its shard and a 32-bit probe, from which its counters in that shard are
derived. A block's local sketch is almost empty, so it is shuffled in sparse form, as its probes.

1. Each block builds a sparse sketch of its windows.
2. Each shard merges the blocks' sketches and reports which probes have an estimated count of two
   or more. The sketch never underestimates, so there are no false negatives.
3. Blocks compute 128-bit fingerprints for only those windows and emit the first occurrence of each.
   The top 32 bits select the receiver, and only the other 96 are shuffled.
4. Candidates are grouped by fingerprint, at most one per block, and all but the earliest are
   returned to their blocks as duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumbline.llm.arrays import (
    interval_mask,
    make_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from plumbline.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    process_messages,
    pack_messages,
    packed_schema,
    unpack_messages,
)
from plumbline.llm.texts import Texts, Tokens, compute_fingerprints

_PROBES_SCHEMA = packed_schema(probe="int")
_BITMAP_SCHEMA = packed_schema(bits="tinyint")
_CANDIDATES_SCHEMA = packed_schema(
    high="int", low="bigint", doc_id="bigint", start="int", later="boolean"
)
_STARTS_SCHEMA = packed_schema(start="int")
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, text string"


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 20,
    sketch_depth: int = 3,
    counters_per_window: float = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that duplicates an earlier window.

    Returns doc_id, n_words, n_removed and text (the remaining words joined by single spaces). Words
    are split on ASCII whitespace, and duplicates are detected on the original input. Windows are
    ordered by document id, then by position. Null ids sort last, different texts with the same id
    are ordered by hash, and duplicate rows count as one document and all get the same result. Null
    and empty texts have no words, and long texts are never truncated. Other columns are ignored,
    and empty input returns no rows.

    The sketch's depth and width affect only performance: by default about 1% of the unique windows
    reach the exact deduplication step.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    blocks = BlockedCorpus(docs, block_bytes)
    steps = _WindowDedupSteps(
        window_words, blocks.count, sketch_depth, counters_per_window
    )
    bitmaps = process_messages(
        blocks.apply(steps.sketch, _PROBES_SCHEMA), steps.estimate, _BITMAP_SCHEMA
    )
    candidates = blocks.apply_with(bitmaps, steps.fingerprint, _CANDIDATES_SCHEMA)
    return blocks.per_document(
        process_messages(candidates, steps.group, _STARTS_SCHEMA),
        steps.cut,
        _RESULT_SCHEMA,
    )


def count_min_estimate(probes: np.ndarray, depth: int, width: int) -> np.ndarray:
    """Build a count-min sketch of 32-bit probes and return the estimated count of each."""
    estimates = np.full(len(probes), len(probes))
    for row in range(depth):
        hashes = mix64(probes.view(np.uint32) + np.uint64(row << 32))
        buckets = ((hashes >> 32) * width >> 32).view(np.int64)
        np.minimum(estimates, np.bincount(buckets)[buckets], out=estimates)
    return estimates


def _sort_and_cap_repeats(sketch_keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two copies of each, to limit skew from frequent windows."""
    sketch_keys = np.sort(sketch_keys)
    return np.concatenate(
        [sketch_keys[:2], sketch_keys[2:][sketch_keys[2:] != sketch_keys[:-2]]]
    )


def _bitmap_layout(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's bit position and each byte's group id, with groups byte-aligned."""
    offsets = run_offsets(run_start_mask(group_ids))
    sizes = (np.diff(offsets) + 7) // 8
    return concat_ranges(8 * sizes_to_offsets(sizes)[:-1], np.diff(offsets)), group_ids[
        offsets[:-1]
    ].repeat(sizes)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(make_list_array(offsets, words.cast(pa.string())), " ")


def _duplicate_mask(
    high: np.ndarray, low: np.ndarray, *order_by: np.ndarray
) -> np.ndarray:
    """Flag all but the first occurrence of each fingerprint, by ``order_by`` and then position."""
    order = np.lexsort([*reversed(order_by), low, high])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~run_start_mask(high[order], low[order])
    return is_duplicate


@dataclass(frozen=True)
class _WindowDedupSteps:
    window_words: int
    slices: int
    depth: int
    counters_per_window: float

    def _windows(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and sketch key (high 32 bits: shard, low: probe)."""
        counts = np.maximum(np.diff(words.offsets) - self.window_words + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        prefix_sums = np.insert(np.cumsum(words.hashes()), 0, 0)
        hashes = mix64(prefix_sums[starts + self.window_words] - prefix_sums[starts])
        return starts, (hashes % np.uint64(self.slices << 32)).view(np.int64)

    def sketch(self, block: Block) -> pa.Table:
        sketch_keys = _sort_and_cap_repeats(self._windows(block.texts.tokens())[1])
        return pack_messages(
            block.number, sketch_keys >> 32, probe=sketch_keys.astype(np.int32)
        )

    def estimate(self, shard_id: int, sketches: pa.Table) -> pa.Table:
        """Return a bitmap to each block, flagging the probes that may be duplicates."""
        senders, probes = unpack_messages(sketches)
        bit_positions, receivers = _bitmap_layout(senders)
        width = int(len(probes) * self.counters_per_window) + 1
        repeated = np.zeros(8 * len(receivers), bool)
        repeated[bit_positions] = count_min_estimate(probes, self.depth, width) > 1
        return pack_messages(
            shard_id, receivers, bits=np.packbits(repeated).view(np.int8)
        )

    def fingerprint(self, block: Block, bitmaps: pa.Table) -> pa.Table:
        words = block.texts.tokens()
        starts, sketch_keys = self._windows(words)
        queried_keys, (_, bits) = _sort_and_cap_repeats(sketch_keys), unpack_messages(
            bitmaps.sort_by("sender")
        )
        repeated = np.unpackbits(bits.view(np.uint8)).view(bool)[
            _bitmap_layout(queried_keys >> 32)[0]
        ]
        starts = starts[
            np.asarray(pc.is_in(sketch_keys, pa.array(queried_keys[repeated])))
        ]

        joined_text = Texts.of(
            _join_words(words.strings(), words.offsets[[0, -1]])
        ).data
        byte_offsets = sizes_to_offsets(words.ends - words.starts + 1)
        high, low = compute_fingerprints(
            joined_text,
            byte_offsets[starts],
            byte_offsets[starts + self.window_words] - 1,
        )
        is_duplicate = _duplicate_mask(high, low)
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return pack_messages(
            block.number,
            # Duplicates already found within this block need no cross-block comparison.
            np.where(is_duplicate, block.number, (high >> 32) % self.slices),
            high=np.where(is_duplicate, 0, high).astype(np.int32),
            low=np.where(is_duplicate, 0, low),
            doc_id=doc_ids[np.searchsorted(words.offsets, starts, "right") - 1],
            start=starts.astype(np.int32),
            later=is_duplicate,
        )

    def group(self, shard_id: int, candidates: pa.Table) -> pa.Table:
        senders, high, low, doc_ids, starts, is_duplicate = unpack_messages(candidates)
        is_duplicate = is_duplicate | _duplicate_mask(high, low, doc_ids, senders)
        return pack_messages(
            shard_id, senders[is_duplicate], start=starts[is_duplicate]
        )

    def cut(self, block: Block, duplicates: pa.Table) -> dict:
        words = block.texts.tokens()
        _, starts = unpack_messages(duplicates)
        keep_mask = ~interval_mask(
            starts, starts + self.window_words, len(words.starts)
        )
        n_words = np.diff(words.offsets)
        n_kept = segment_sums(keep_mask, words.offsets)
        text = _join_words(words.strings().filter(keep_mask), sizes_to_offsets(n_kept))
        return {"n_words": n_words, "n_removed": n_words - n_kept, "text": text}
