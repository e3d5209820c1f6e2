"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from plumbline.llm.texts import chunk_slices
from plumbline.operators.joins import MAX_BROADCAST_ROWS
from plumbline.session import new_scratch_path

CHUNK_BYTES = 2**20

# Extra rows so that sampling variance does not leave a very small sample below its target size.
_OVERSAMPLE_ROWS = 32


def sanitized_text(docs: DataFrame) -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(docs["text"].cast("string"), lit("")))


def document_id(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def document_key(docs: DataFrame) -> Column:
    """Return a composite key of doc_id and text hash.

    The key distinguishes documents with null or duplicate ids. Duplicate rows share a key.
    """
    return struct(document_id(docs), xxhash64(sanitized_text(docs)).alias("text_hash"))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded chunks of whole, non-null texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(pc.binary_length(texts).to_numpy(), portion_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    Like a checkpoint, this survives executor loss, but it is also compressed, supports column
    pruning, and gives the planner accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key, for joining back to a DataFrame whose keys may be skewed.

    Adaptive query execution splits a skewed key only if both join sides come directly from a
    shuffle. Grouping by a struct prevents the join from reusing the aggregate's partitioning.
    """
    aggregated = df.groupBy(struct(key).alias("group")).agg(*aggregates)
    return aggregated.select("group.*", *aggregated.columns[1:])


def filter_by_keys(docs: DataFrame, keys: DataFrame, listed: bool) -> DataFrame:
    """Keep rows whose ``document_key`` is in ``keys.key`` if ``listed``; otherwise drop them."""
    keys = stage_to_storage(keys.select("key").distinct())
    right = broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys
    return docs.join(
        right, document_key(docs) == right["key"], "semi" if listed else "anti"
    )


def sample_texts(
    docs: DataFrame, stratum: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct texts for model fitting, up to ``max_rows`` and ``max_bytes`` per stratum.

    Sampling is hash-based, so it is independent of partitioning and of how often a text is
    duplicated. Texts that exceed the remaining byte budget are skipped, not truncated. The caller
    must bound the number of strata. Rows with a null stratum are excluded.
    """
    df = (
        docs.select(stratum.alias("stratum"), sanitized_text(docs).alias("text"))
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
        .filter(col("size").between(1, max_bytes))
    )
    counts = df.groupBy("stratum").agg(approx_count_distinct("draw").alias("count"))
    # Hashes are uniform, so this threshold keeps the lowest ones: about twice the target row count.
    is_candidate = (col("draw") / 2.0**64 + 0.5) * col(
        "count"
    ) <= 2 * max_rows + _OVERSAMPLE_ROWS
    candidates = stage_to_storage(
        df.join(broadcast(counts), "stratum")
        .filter(is_candidate)
        .drop("count")
        .distinct()
    )

    def select_within_budget(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("draw")
        indices = []
        remaining_bytes = max_bytes
        for index, size in enumerate(texts["size"].to_pylist()):
            if size <= remaining_bytes and len(indices) < max_rows:
                indices.append(index)
                remaining_bytes -= size
        return texts.take(pa.array(indices, pa.int64()))

    sizes = candidates.drop("text")
    selected = sizes.groupBy("stratum").applyInArrow(select_within_budget, sizes.schema)
    sample = candidates.join(broadcast(selected), sizes.columns, "semi")
    return sample.toArrow().sort_by([("draw", "ascending"), ("stratum", "ascending")])
