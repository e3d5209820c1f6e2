"""Remove long duplicate byte substrings by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one Spark job per byte of the match length, so suffixes
are first partitioned by content. In each window of ``min_bytes``, a hash selects one long substring
as the anchor; identical windows have identical anchors. Consecutive windows with the same anchor
form a segment.

1. Count anchors. A segment with a unique anchor contains no duplicates.
2. Deduplicate segments by 128-bit fingerprint. Identical segments are duplicates in full.
3. Shuffle distinct segments that share an anchor to the same bucket. Compute each shard's BWT in a
   separate task, then merge the bucket's BWTs to find duplicate windows.
4. For hot anchors, too frequent for one bucket, split segments into windows and repeat step 2.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumbline.llm.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    make_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    run_totals,
    make_struct_array,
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
from plumbline.llm.burrows_wheeler import Transform, merge_transforms
from plumbline.llm.texts import (
    LEADING_BYTE_MASKS,
    Texts,
    sliding_uint64,
    compute_fingerprints,
)

SHARDS_PER_BUCKET = 4

_ANCHORS_SCHEMA = packed_schema(anchor="bigint", total="bigint")
_CONTENTS_SCHEMA = packed_schema(
    high="bigint",
    low="bigint",
    copies="bigint",
    start="int",
    end="int",
    anchor="bigint",
    total="bigint",
)
_VARIANTS_SCHEMA = packed_schema(
    start="int", end="int", anchor="bigint", crowded="boolean"
)
_SEGMENTS_SCHEMA = "bucket bigint, shard bigint, block int, start int, content binary"
_TRANSFORMS_SCHEMA = (
    "bucket bigint, symbols binary, whole_row bigint, sizes array<bigint>, end_rows array<bigint>, "
    "block array<int>, start array<int>"
)
_SPANS_SCHEMA = packed_schema(start="int", end="int")
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    max_anchor_count: int = 8192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Returns doc_id, n_bytes, spans (maximal removed ranges, end exclusive) and kept (the remaining
    bytes, which may start or end mid-character). All occurrences are removed, including overlapping
    ones within a document, so ids have no effect and may be null or duplicated; duplicate rows
    match each other. Matches never cross document boundaries. Null and empty texts have no bytes,
    and long texts are not truncated. Other columns are ignored, and empty input returns no rows.

    ``max_anchor_count`` and ``block_bytes`` control partitioning and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    blocks = BlockedCorpus(docs, block_bytes)
    steps = _ByteDedupSteps(min_bytes, blocks.count, max_anchor_count)
    frequent_anchors = process_messages(
        blocks.apply(steps.count_anchors, _ANCHORS_SCHEMA),
        _find_frequent_anchors,
        _ANCHORS_SCHEMA,
    )
    contents = blocks.apply_with(
        frequent_anchors, steps.fingerprint_segments, _CONTENTS_SCHEMA
    )
    variants = process_messages(contents, steps.choose_variants, _VARIANTS_SCHEMA)
    bwt_spans = (
        blocks.apply_with(variants, steps.deal_segments, _SEGMENTS_SCHEMA)
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, _TRANSFORMS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda shards: _merge_bucket(shards, min_bytes), _SPANS_SCHEMA)
    )
    hot_windows = blocks.apply_with(
        variants, steps.fingerprint_crowded_windows, _CONTENTS_SCHEMA
    )
    duplicate_spans = process_messages(
        contents, _find_duplicate_spans, _SPANS_SCHEMA
    ).union(process_messages(hot_windows, _find_duplicate_spans, _SPANS_SCHEMA))
    return blocks.per_document(
        bwt_spans.union(duplicate_spans), _remove_spans, _RESULT_SCHEMA
    )


class _Segments(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    copies: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class _ByteDedupSteps:
    min_bytes: int
    blocks: int
    max_anchor_count: int

    def _segments(self, block: Block) -> _Segments:
        """Split a block into segments of consecutive windows that share an anchor.

        The anchor starts at the minimizer: the position in the window's first third where the next
        few bytes have the lowest hash.
        """
        num_candidates = self.min_bytes // 3 + 1
        anchor_bytes = self.min_bytes - num_candidates + 1
        data, offsets = block.texts
        keys = sliding_uint64(data) & LEADING_BYTE_MASKS[min(anchor_bytes, 8)]
        keys *= GOLDEN_RATIO_64
        # Store the 1-based position in the low 32 bits so the minimum key also gives its position.
        keys.view(np.uint32)[::2] = np.arange(1, len(keys) + 1, dtype=np.uint32)
        keys = _sliding_minimum(keys, num_candidates)[: len(data)]
        minimizers = np.zeros(len(data), np.uint32)
        minimizers[: len(keys)] = keys
        tail_lengths = np.minimum(np.diff(offsets), self.min_bytes - 1)
        minimizers[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = 0

        runs = block.texts.runs(minimizers)
        anchor_starts = minimizers[runs.starts] - 1
        anchors = compute_fingerprints(
            data, anchor_starts, anchor_starts + anchor_bytes
        )[0]
        copies = block.copies[parent_indices(runs.offsets)]
        return _Segments(runs.starts, runs.ends + self.min_bytes - 1, anchors, copies)

    def count_anchors(self, block: Block) -> pa.Table:
        segments = self._segments(block)
        anchors, inverse = np.unique(segments.anchors, return_inverse=True)
        totals = np.bincount(inverse, segments.copies).astype(np.int64)
        return pack_messages(
            block.number, anchors % self.blocks, anchor=anchors, total=totals
        )

    def _by_content(
        self, block: Block, segments: _Segments, totals: np.ndarray
    ) -> pa.Table:
        """Partition the distinct segments by fingerprint, each with its occurrence count."""
        high, low = compute_fingerprints(
            block.texts.data, segments.starts, segments.ends
        )
        order = np.lexsort([low, high])
        high, low = high[order], low[order]
        is_first = run_start_mask(high, low)
        # Later occurrences are known duplicates, so they stay in their block and carry no anchor.
        return pack_messages(
            block.number,
            np.where(is_first, high % self.blocks, block.number),
            high=high * is_first,
            low=low * is_first,
            copies=run_totals(segments.copies[order], is_first),
            start=segments.starts[order].astype(np.int32),
            end=segments.ends[order].astype(np.int32),
            anchor=segments.anchors[order] * is_first,
            total=totals[order] * is_first,
        )

    def fingerprint_segments(
        self, block: Block, frequent_anchors: pa.Table
    ) -> pa.Table:
        segments = self._segments(block)
        _, anchors, totals = unpack_messages(frequent_anchors)
        anchor_indices = (
            pc.index_in(segments.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
        )
        candidates = _Segments(*(column[anchor_indices >= 0] for column in segments))
        return self._by_content(
            block, candidates, totals[anchor_indices[anchor_indices >= 0]]
        )

    def choose_variants(self, number: int, contents: pa.Table) -> pa.Table:
        """Select one copy of each segment whose anchor also occurs in a different segment."""
        is_first, copies, source_blocks, starts, ends, anchors, totals = (
            _group_by_content(contents)
        )
        is_variant = is_first & (copies < totals)
        return pack_messages(
            number,
            source_blocks[is_variant],
            start=starts[is_variant],
            end=ends[is_variant],
            anchor=anchors[is_variant],
            crowded=totals[is_variant] > self.max_anchor_count,
        )

    def deal_segments(self, block: Block, variants: pa.Table) -> pa.Table:
        _, starts, ends, anchors, is_hot = unpack_messages(variants)
        starts, ends, anchors = starts[~is_hot], ends[~is_hot], anchors[~is_hot]
        contents = [block.texts.data[start:end] for start, end in zip(starts, ends)]
        shard_hashes = mix64(starts.astype(np.uint64) + (block.number << 32)).view(
            np.int64
        )
        columns = {
            "bucket": anchors % (2 * self.blocks),
            "shard": shard_hashes % SHARDS_PER_BUCKET,
            "block": np.full_like(starts, block.number),
            "start": starts,
            "content": pa.array(contents, pa.binary()),
        }
        return pa.table(columns)

    def fingerprint_crowded_windows(self, block: Block, variants: pa.Table) -> pa.Table:
        _, starts, ends, _, is_hot = unpack_messages(variants)
        starts = concat_ranges(
            starts[is_hot], (ends - starts)[is_hot] - self.min_bytes + 1
        )
        zeros = np.zeros_like(starts)
        windows = _Segments(
            starts, starts + self.min_bytes, anchors=zeros, copies=zeros + 1
        )
        return self._by_content(block, windows, totals=zeros)


def _find_frequent_anchors(number: int, counts: pa.Table) -> pa.Table:
    source_blocks, anchors, totals = unpack_messages(counts)
    _, inverse = np.unique(anchors, return_inverse=True)
    totals = np.bincount(inverse, totals).astype(np.int64)[inverse]
    is_repeated = totals > 1
    return pack_messages(
        number,
        source_blocks[is_repeated],
        anchor=anchors[is_repeated],
        total=totals[is_repeated],
    )


def _group_by_content(contents: pa.Table) -> list[np.ndarray]:
    """Sort by fingerprint and return a first-in-group mask, group totals and the other columns."""
    source_blocks, high, low, copies, *other_columns = unpack_messages(contents)
    # Vary which block sorts first for each fingerprint to avoid skewing the work toward one block.
    order = np.lexsort([mix64((low + source_blocks).view(np.uint64)), low, high])
    is_first = run_start_mask(high[order], low[order])
    return [
        is_first,
        run_totals(copies[order], is_first),
        *(column[order] for column in (source_blocks, *other_columns)),
    ]


def _find_duplicate_spans(number: int, contents: pa.Table) -> pa.Table:
    _, copies, source_blocks, starts, ends, *_ = _group_by_content(contents)
    return pack_messages(
        number,
        source_blocks[copies > 1],
        start=starts[copies > 1],
        end=ends[copies > 1],
    )


def _transform_shard(segments: pa.Table) -> pa.Table:
    transform = Transform.of(Texts.of(segments["content"].combine_chunks()))
    locations = {name: segments[name].to_numpy() for name in ("block", "start")}
    row = {"bucket": segments["bucket"][0].as_py(), **transform._asdict(), **locations}
    return pa.Table.from_pylist([row])


def _merge_bucket(shards: pa.Table, min_bytes: int) -> pa.Table:
    transforms = [
        Transform(**row) for row in shards.select(Transform._fields).to_pylist()
    ]
    windows = merge_transforms(transforms, min_bytes)
    is_repeated = windows.shared == min_bytes
    runs = run_offsets(run_start_mask(windows.strings, is_repeated))
    run_starts = runs[:-1][is_repeated[runs[:-1]]]
    run_lengths = np.diff(runs)[is_repeated[runs[:-1]]]
    blocks, starts = (
        pc.list_flatten(shards[name]).to_numpy() for name in ("block", "start")
    )
    segment_indices = windows.strings[run_starts]
    starts = (starts[segment_indices] + windows.starts[run_starts]).astype(np.int32)
    ends = (starts + run_lengths + min_bytes - 1).astype(np.int32)
    return pack_messages(
        shards["bucket"][0].as_py(), blocks[segment_indices], start=starts, end=ends
    )


def _remove_spans(block: Block, spans: pa.Table) -> dict:
    data, offsets = block.texts
    _, starts, ends = unpack_messages(spans)
    is_removed = interval_mask(starts, ends, len(data))
    runs = block.texts.runs(is_removed)
    doc_starts = offsets[parent_indices(runs.offsets)]
    output_offsets = sizes_to_offsets(
        np.diff(offsets) - segment_sums(runs.ends - runs.starts, runs.offsets)
    )
    buffers = [
        None,
        pa.py_buffer(output_offsets),
        pa.py_buffer(np.frombuffer(data, np.uint8)[~is_removed]),
    ]
    return {
        "n_bytes": np.diff(offsets),
        "spans": make_list_array(
            runs.offsets,
            make_struct_array(
                start=runs.starts - doc_starts, end=runs.ends - doc_starts
            ),
        ),
        "kept": pa.Array.from_buffers(
            pa.large_binary(), len(output_offsets) - 1, buffers
        ).cast(pa.binary()),
    }
