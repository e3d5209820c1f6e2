"""Partitions documents into evenly sized blocks for operators that scan every word or byte.

A block's content and order are deterministic across recomputation, so an offset within a block is a
stable reference into the corpus. Messages between blocks are shuffled as arrays, one row per
(sender, receiver) pair, because one row per word would be several times the size of the corpus.
All steps of a query reuse the same shuffle of the texts.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from plumbline.llm.arrays import make_list_array, run_offsets, run_start_mask
from plumbline.llm.documents import document_id, sanitized_text
from plumbline.llm.texts import Texts

BLOCK_BYTES = 3 * 2**20
ROW_OVERHEAD_BYTES = 32


class Block(NamedTuple):
    """Deduplicated rows sorted by id (nulls last), with the occurrence count of each."""

    number: int
    doc_ids: pa.Array
    copies: np.ndarray
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        sort_keys = [(name, "ascending") for name in ("doc_id", "draw", "text")]
        rows = rows.sort_by(sort_keys).combine_chunks().to_batches()[0]
        texts = Texts.of(rows["text"])
        return cls(
            rows["block"][0].as_py(), rows["doc_id"], rows["copies"].to_numpy(), texts
        )


class BlockedCorpus:
    """A corpus partitioned by hash range of (id, text), to spread duplicate texts across blocks."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        df = docs.select(document_id(docs), sanitized_text(docs).alias("text"))
        total_bytes = (
            df.select(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(total_bytes / block_bytes), 2 * parallelism)
        row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 32)
        self._rows = (
            df.withColumn("block", shiftright(row_hash * self.count, 32).cast("int"))
            .repartition("block")
            .groupBy("block", "doc_id", "text")
            .agg(count("*").alias("copies"))
            .withColumn("draw", row_hash)
        )

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block.of(rows)), schema
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``messages`` on ``block`` and apply ``func`` to each group."""
        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, received: func(Block.of(rows), received), schema
        )

    def per_document(
        self, messages: DataFrame, func: Callable[[Block, pa.Table], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` per block and return each input row's id with its computed columns."""

        def process_block(block: Block, received: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "copies": block.copies,
                    **func(block, received),
                }
            )

        results = self.apply_with(
            messages, process_block, f"doc_id bigint, copies bigint, {schema}"
        )
        exploded = results.withColumn("copies", explode(sequence(lit(1), "copies")))
        return exploded.drop("copies")


def pack_messages(
    sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack values into one row per receiving block: (block, sender, one array per column)."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int32)
    offsets = run_offsets(run_start_mask(receivers))
    receivers = receivers[offsets[:-1]]
    arrays = {
        name: make_list_array(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {"block": receivers, "sender": np.full_like(receivers, sender), **arrays}
    )


def packed_schema(**types: str) -> str:
    array_fields = ", ".join(f"{name} array<{dtype}>" for name, dtype in types.items())
    return f"block int, sender int, {array_fields}"


def unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Flatten packed messages into the sender of each value, followed by one array per column."""
    arrays = messages.columns[2:]
    senders = np.repeat(
        messages["sender"].to_numpy(), pc.list_value_length(arrays[0]).to_numpy()
    )
    return [senders, *(pc.list_flatten(array).to_numpy() for array in arrays)]


def process_messages(
    messages: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each receiving block's messages, without reading the block's texts."""
    return messages.groupBy("block").applyInArrow(
        lambda key, received: func(key[0].as_py(), received), schema
    )
