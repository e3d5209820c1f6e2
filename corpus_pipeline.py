"""Preprocess and tokenize the documents in a data directory for model training.

Each stage consumes the full output of the previous stage. All stages process text without
truncation, identify rows by ID and text together (so IDs may be null or duplicated), pass
unreferenced columns through unchanged, and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from plumbline.llm import sentence_pieces
from plumbline.llm.decontamination import drop_contaminated
from plumbline.llm.documents import stage_to_storage
from plumbline.llm.near_duplicates import drop_near_duplicates
from plumbline.llm.personal_data import fit_personal_data_model, mask_personal_data
from plumbline.llm.quality import keep_resampled
from plumbline.llm.queries import get_tokenizer_path
from plumbline.session import get_spark_session
from plumbline.sources.tables import load, repartition_small_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled good and non-toxic. Drop null and blank texts."""
    return keep_resampled(docs, load(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group, plus all rows without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute n_chars. Null texts stay null."""
    masked = mask_personal_data(docs, fit_personal_data_model(docs))
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return only doc_id, ids, offsets, n_tokens and decoded text, treating null text as empty."""
    encoded = sentence_pieces.round_trip(docs, get_tokenizer_path())
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", "offsets", n_tokens, "text")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each to shared storage, and return the final output."""
    docs = repartition_small_input(load(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(get_spark_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
