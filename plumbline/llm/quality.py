"""Select documents that resemble a target set using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on documents labelled
high-quality and non-toxic, and one on the whole corpus. Their likelihood ratio is a document's
importance weight. Taking the top k log weights after adding Gumbel noise gives a weighted sample
without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from plumbline.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    mix64,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from plumbline.llm.documents import (
    CHUNK_BYTES,
    document_id,
    document_key,
    filter_by_keys,
    aggregate_by_key,
    stage_to_storage,
    make_text_udf,
    sanitized_text,
)
from plumbline.llm.near_duplicates import get_group_keys
from plumbline.llm.texts import WORDS_AND_PUNCTUATION, Texts, chunk_slices
from plumbline.operators.joins import MAX_BROADCAST_ROWS
from plumbline.operators.order_statistics import values_at_ranks

MAX_LABELS = 100_000
BUCKET_BITS = 18
NUM_BUCKETS = 2 * 2**BUCKET_BITS
PSEUDO_COUNT = 10
# Normalize weights to this many tokens, or long documents would dominate both extremes.
PASSAGE_TOKENS = 128
# A word whose document frequency is this many times higher in toxic than in target documents
# gets a near-zero target probability.
TOXIC_ODDS = 8
TOXIC_LOG_RATIO = -50.0

# Duplicates share one vote. Scaling the shares to integers makes their sum order-independent.
_VOTE_SCALE = 2**32
_BUCKETS_PER_ROW = 1024
_STATISTICS = _RAW, _TARGET, _TARGET_DOCUMENTS, _TOXIC_DOCUMENTS = range(4)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram ending at it, plus per-text offsets."""
    tokens = Texts.of(texts).tokens(WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes()
    prev_hashes = np.insert(hashes, 0, 0)
    prev_hashes[tokens.offsets] = 0
    # All bigrams of two identical tokens share a bucket, so repetition shows even for rare words.
    bigrams = mix64(prev_hashes[:-1] * GOLDEN_RATIO_64 + hashes) * (
        prev_hashes[:-1] != hashes
    )
    buckets = (np.stack([hashes, bigrams]) >> 64 - BUCKET_BITS).view(np.int64)
    buckets[1] += 2**BUCKET_BITS
    return buckets, tokens.offsets


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(_STATISTICS), NUM_BUCKETS), np.int64)
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            buckets, offsets = _hash_ngrams(batch["text"][chunk])
            doc_indices = parent_indices(offsets)
            is_target, is_toxic = (
                np.asarray(flags[chunk])[doc_indices] for flags in batch.columns[1:3]
            )
            votes = batch["vote"][chunk].to_numpy()
            np.add.at(counts[_RAW], buckets.ravel(), 1)
            np.add.at(counts[_TARGET], buckets.compress(is_target, axis=1).ravel(), 1)
            for statistic, mask in (
                (_TARGET_DOCUMENTS, is_target),
                (_TOXIC_DOCUMENTS, is_toxic),
            ):
                doc_word_pairs = np.sort(
                    doc_indices[mask] * NUM_BUCKETS + buckets[0][mask]
                )
                pair_docs, pair_words = np.divmod(
                    doc_word_pairs[run_start_mask(doc_word_pairs)], NUM_BUCKETS
                )
                np.add.at(counts[statistic], pair_words, votes[pair_docs])
    offsets = np.arange(0, counts.size + 1, _BUCKETS_PER_ROW * len(_STATISTICS))
    part_ids = np.arange(len(offsets) - 1)
    yield pa.record_batch(
        {"part": part_ids, "counts": make_list_array(offsets, counts.T.ravel())}
    )


def _sum_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        b["counts"].flatten().to_numpy().reshape(len(b), -1).sum(axis=0)
        for b in batches
    )
    yield pa.record_batch({"part": [key[0].as_py()], "counts": [total]})


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, is_target: Column, is_toxic: Column, doc_weight: Column
    ) -> "ImportanceModel":
        """Count all n-grams in the corpus in one pass, shuffling only per-partition totals.

        Each row contributes ``doc_weight`` to the document frequencies used to find toxic words.
        """
        training_df = docs.select(
            sanitized_text(docs).alias("text"),
            is_target.eqNullSafe(True).alias("target"),
            is_toxic.eqNullSafe(True).alias("toxic"),
            coalesce(floor(doc_weight * _VOTE_SCALE), lit(0)).alias("vote"),
        )
        schema = "part bigint, counts array<bigint>"
        partial_counts = training_df.mapInArrow(_count_partition, schema).groupBy(
            "part"
        )
        table = (
            partial_counts.applyInArrow(_sum_counts, schema).toArrow().sort_by("part")
        )
        counts = (
            pc.list_flatten(table["counts"]).to_numpy().reshape(-1, len(_STATISTICS)).T
        )
        if not counts[_TARGET].any():
            return cls(np.zeros(NUM_BUCKETS, np.float32))
        counts = counts.astype(float)
        counts[[_TARGET_DOCUMENTS, _TOXIC_DOCUMENTS]] /= _VOTE_SCALE

        def get_expected_counts(statistic: int, baseline: int) -> np.ndarray:
            return counts[baseline] * (counts[statistic].sum() / counts[baseline].sum())

        # Both models use the same additive smoothing, so rare n-grams get a ratio close to one.
        ratios = (counts[_TARGET] + PSEUDO_COUNT) / (
            get_expected_counts(_TARGET, _RAW) + PSEUDO_COUNT
        )
        expected_toxic = get_expected_counts(_TOXIC_DOCUMENTS, _TARGET_DOCUMENTS) + 0.5
        is_toxic_word = counts[_TOXIC_DOCUMENTS] > TOXIC_ODDS * expected_toxic
        return cls(
            np.where(is_toxic_word, TOXIC_LOG_RATIO, np.log(ratios)).astype(np.float32)
        )

    def log_weights(self, texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_ngrams(texts)
        totals = segment_sums(self.log_ratios[buckets].sum(axis=0), offsets, float)
        token_counts = np.diff(offsets)
        return pa.array(
            PASSAGE_TOKENS * totals / np.maximum(token_counts, 1),
            mask=token_counts == 0,
        )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, log_weight and a selected flag that marks a sample of ``size`` rows.

    ``labels`` has doc_id and the 0/1 columns quality and toxic; at most ``max_labels`` ids are
    used. Three quarters train the target model. The rest are held out to find the weight threshold
    that best separates target from non-target documents, and ``size`` defaults to the number of
    rows above it. Exact and near duplicates with the same label count once, both for choosing the
    threshold and for identifying toxic words.

    Null and blank texts have a null weight and are never selected; other texts are scored in full.
    The noise is a hash of id and text, so duplicate rows tie and are selected together, even if
    that exceeds ``size``. Labels with a missing id or value are ignored, and conflicts resolve to
    the worst label. Without labels, every scored row is selected. Other columns are ignored, and
    empty input returns no rows.
    """
    scored_df = _score_and_sample(docs, labels, size, max_labels, seed)
    return scored_df.select("key.doc_id", "log_weight", "selected")


def keep_resampled(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``resample``, with all columns unchanged."""
    scored_df = _score_and_sample(docs, labels, size, max_labels, seed)
    return filter_by_keys(docs, scored_df.filter(~col("selected")), listed=False)


def _score_and_sample(
    docs: DataFrame, labels: DataFrame, size: int | None, max_labels: int, seed: int
) -> DataFrame:
    doc_labels = broadcast(_sample_labels(labels, max_labels))
    joined_df = docs.select(document_id(docs), "text").join(
        doc_labels, "doc_id", "left"
    )
    duplicate_groups = _group_labelled_duplicates(joined_df, doc_labels)
    is_train = ~col("held_out")
    model = ImportanceModel.fit(
        joined_df.withColumn("key", document_key(joined_df)).join(
            duplicate_groups, "key", "left"
        ),
        col("wanted") & is_train,
        col("toxic") & is_train,
        col("share"),
    )
    log_weight = make_text_udf(model.log_weights, "double")(
        sanitized_text(joined_df)
    ).alias("log_weight")
    scored_df = stage_to_storage(
        joined_df.select(
            document_key(joined_df).alias("key"), log_weight, "wanted", "held_out"
        )
    )
    if size is None:
        size = scored_df.filter(
            col("log_weight") >= _find_weight_threshold(scored_df, duplicate_groups)
        ).count()

    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2.0**52
    gumbel_score = ((col("log_weight") - log(-log(uniform))) * 2.0**44).cast("bigint")
    (cutoff,) = values_at_ranks(
        scored_df, gumbel_score, lambda count: [max(count - size, 0) + 1]
    )
    return scored_df.withColumn("selected", (gumbel_score >= cutoff).eqNullSafe(True))


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return (doc_id, toxic, wanted, held_out) for up to ``max_labels`` hash-sampled documents."""
    is_toxic = F.max(labels["toxic"].cast("int")).eqNullSafe(1)
    is_target = (F.min(labels["quality"].cast("int")) == 1) & ~is_toxic
    doc_labels = labels.groupBy(document_id(labels)).agg(
        is_toxic.alias("toxic"), is_target.alias("wanted")
    )
    doc_labels = stage_to_storage(doc_labels.dropna())
    id_hash = xxhash64("doc_id")
    if doc_labels.count() > max_labels:
        (cutoff,) = values_at_ranks(doc_labels, id_hash, lambda _: [max_labels])
        doc_labels = doc_labels.filter(id_hash <= cutoff)
    return doc_labels.withColumn("held_out", pmod(id_hash, 4) == 0)


def _group_labelled_duplicates(docs: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Return (key, group, share) for labelled rows, where the shares of a group's rows sum to one.

    A group contains near duplicates with the same labels and the same split (training or held-out).
    """
    keys = get_group_keys(docs.filter(isnotnull("wanted")))
    group = struct("group", "wanted", "toxic", "held_out").alias("group")
    keys = stage_to_storage(
        keys.join(doc_labels, col("key.doc_id") == col("doc_id")).select("key", group)
    )
    shares = aggregate_by_key(keys, "group", (1 / F.count("*")).alias("share"))
    duplicate_groups = stage_to_storage(keys.distinct().join(shares, "group"))
    return (
        broadcast(duplicate_groups)
        if duplicate_groups.count() <= MAX_BROADCAST_ROWS
        else duplicate_groups
    )


def _find_weight_threshold(scored_df: DataFrame, duplicate_groups: DataFrame) -> float:
    """Return the log weight threshold that minimizes classification errors on the held-out set.

    The threshold is the midpoint between two adjacent weights. Ties go to the widest gap.
    """
    held_out = (
        scored_df.filter(col("held_out") & isnotnull("log_weight"))
        .join(duplicate_groups, "key")
        .groupBy("key.doc_id", "wanted")
        .agg(F.max(struct("log_weight", "group")).alias("best"))
        .select("wanted", "best.*")
        .groupBy("group", "wanted")
        .agg(F.max("log_weight").alias("log_weight"))
        .toArrow()
        .sort_by([("log_weight", "ascending"), ("wanted", "descending")])
    )
    weights = held_out["log_weight"].to_numpy()
    is_target = held_out["wanted"].to_numpy()
    if is_target.all() or not is_target.any():
        return -np.inf
    errors = np.insert(np.cumsum(np.where(is_target, 1, -1)), 0, 0)[:-1]
    prev_weights = np.insert(weights, 0, -np.inf)[:-1]
    best_idx = np.lexsort([prev_weights - weights, errors])[0]
    return float(prev_weights[best_idx] + weights[best_idx]) / 2
