"""Run each corpus operator on a directory of Parquet tables, replacing large outputs with hashes."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    element_at,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from plumbline.llm import sentence_pieces
from plumbline.llm.decontamination import find_contamination
from plumbline.llm.language_id import fit_language_model, identify_languages
from plumbline.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from plumbline.llm.neighbours import VectorIndex
from plumbline.llm.personal_data import find_personal_data, fit_personal_data_model
from plumbline.llm.quality import resample
from plumbline.llm.repeated_bytes import remove_repeated_bytes
from plumbline.llm.repeated_windows import remove_repeated_windows
from plumbline.llm.token_counts import count_tokens, read_vocabulary
from plumbline.sources.tables import load, repartition_small_input


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_input(load(spark, sf_dir, "documents"))


def _sha256_of_ids(ids: str) -> Column:
    @arrow_udf("string")
    def hash_token_ids(rows: pa.Array) -> pa.Array:
        arrays = (row.values.to_numpy().astype("<u4") for row in rows)
        return pa.array(
            [hashlib.sha256(array).hexdigest() for array in arrays], pa.string()
        )

    return hash_token_ids(ids)


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    return count_tokens(
        _load_documents(spark, sf_dir), read_vocabulary(get_tokenizer_path())
    )


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether it was sampled as high-quality."""
    return resample(_load_documents(spark, sf_dir), load(spark, sf_dir, "labels"))


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, token id and decoded text hashes, and bytes spanned."""
    sentence_pieces.use_small_batches(spark)
    model_path = get_tokenizer_path()
    return sentence_pieces.encode(_load_documents(spark, sf_dir), model_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256_of_ids("ids").alias("ids_sha256"),
        sha2(sentence_pieces.decode("ids", model_path), 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - element_at("offsets", 1)).alias("n_bytes_spanned"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 80% on four-word shingles."""
    return find_near_duplicate_groups(
        _load_documents(spark, sf_dir), SimilarityConfig(shingle_words=4)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pattern match counts and hash, plus all PII spans as a string."""

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(matches, lambda span: span.kind == kind)
        return size(kind_matches).cast("bigint").alias(f"n_{kind}")

    model = fit_personal_data_model(load(spark, sf_dir, "documents"))
    matches = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(_load_documents(spark, sf_dir), model).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(matches), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of them from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(load(spark, sf_dir, "documents").filter(~held_out))
    return identify_languages(_load_documents(spark, sf_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        greatest(size("spans") - 1, lit(0)).alias("n_switches"),
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of those with an id divisible by 100."""
    embeddings = load(spark, sf_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0)
    )


def repeated_window_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 20-word windows, keeping the first occurrence."""
    return remove_repeated_windows(load(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination_df = find_contamination(
        _load_documents(spark, sf_dir), load(spark, sf_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
