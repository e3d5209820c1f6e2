"""Near-duplicate document detection using MinHash LSH and connected components.

Documents with identical shingle sets collapse into one node. Nodes whose signatures match in a band
share a bucket. Candidate pairs are generated in two passes to avoid an all-pairs join per bucket:

1. Each node is compared with the most central node of its bucket, which resolves most buckets.
2. For buckets that still span multiple components, an exact prefix filter finds every remaining
   pair that could merge two of them.

Candidates are filtered by signature similarity, then verified against their full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
    zip_with,
)

from plumbline.llm.components import connected_components
from plumbline.llm.documents import (
    document_key,
    filter_by_keys,
    aggregate_by_key,
    stage_to_storage,
    make_text_udf,
    sanitized_text,
)
from plumbline.llm.minhash import SKETCH_SCHEMA, Shingler

# Still verify pairs whose MinHash estimate is up to this many standard deviations below threshold.
SIGNATURE_MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two documents match if their Jaccard similarity is at least ``percent``.

    With the default bands, LSH misses a pair at exactly 80% about once in twenty million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingle_words, bands and rows_per_band must be positive")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def minima(self) -> int:
        return self.bands * self.rows_per_band

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def plausible(self, left_sig: Column, right_sig: Column) -> Column:
        threshold = self.percent / 100
        stddev = math.sqrt(self.minima * threshold * (1 - threshold))
        n_matches = F.size(
            array_remove(zip_with(left_sig, right_sig, lambda a, b: a == b), False)
        )
        return n_matches >= self.minima * threshold - SIGNATURE_MARGIN * stddev


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the group's smallest id) and kept for each row.

    Null, empty and blank texts have no shingles and never match. Texts are never truncated.
    ``kept`` is true when doc_id equals component_id, so it is also true for every duplicate of such
    a row. component_id is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    groups = _groups(docs, similarity)
    return groups.select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, choosing the smallest id and keeping all columns.

    Rows without words are not grouped and are always retained.
    """
    duplicates = stage_to_storage(
        _groups(docs, similarity).filter(col("n_rows") > 1).select("key", "first")
    )
    canonical_docs = filter_by_keys(
        docs, duplicates.select(col("first").alias("key")), listed=True
    )
    deduplicated = canonical_docs.groupBy(document_key(canonical_docs)).agg(
        first(struct("*")).alias("row")
    )
    return filter_by_keys(docs, duplicates, listed=False).union(
        deduplicated.select("row.*")
    )


def get_group_keys(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``document_key`` as ``key`` and its group's canonical key as ``group``."""
    return _groups(docs, similarity).select("key", col("first").alias("group"))


def _groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and n_shingles, with its group's canonical key (first) and n_rows."""
    shingler = Shingler(similarity.shingle_words)
    sketch_udf = make_text_udf(
        partial(shingler.sketches, length=similarity.minima), SKETCH_SCHEMA
    )
    texts = docs.select(
        document_key(docs).alias("key"), sanitized_text(docs).alias("text")
    )
    sketches = stage_to_storage(
        texts.select("key", sketch_udf("text").alias("sketch")).select(
            "key", "sketch.*"
        )
    )

    canonical_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    nodes = stage_to_storage(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("content", "n_shingles")
        .agg(
            canonical_key.alias("key"),
            count("*").alias("n_rows"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    assignments = nodes.join(
        _find_components(nodes, texts, similarity), "node", "left"
    ).select(
        "content", "key", "n_rows", coalesce("component", "node").alias("component")
    )
    component_stats = aggregate_by_key(
        assignments,
        "component",
        canonical_key.alias("first"),
        F.sum("n_rows").alias("total"),
    )
    groups = assignments.join(component_stats, "component").select(
        "content", "first", "total"
    )
    return sketches.join(groups, "content", "left").select(
        "key",
        "n_shingles",
        coalesce("first", "key").alias("first"),
        coalesce("total", lit(1)).alias("n_rows"),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _get_bucket_members(nodes, similarity)
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = candidates.join(texts, "key").select(
        "node", "n_shingles", "signature", "text"
    )
    candidates = stage_to_storage(candidates.dropDuplicates(["node"]))

    centre_pairs = stage_to_storage(_pair_with_centres(members))
    components = connected_components(
        _verify_pairs(centre_pairs, candidates, similarity)
    )
    unresolved = _find_unresolved_nodes(members, components)
    if unresolved.isEmpty():
        return components
    prefix_pairs = _find_pairs_by_prefix(
        candidates.join(unresolved, "node"), similarity
    )
    new_edges = _verify_pairs(
        prefix_pairs.join(centre_pairs, ["node", "other"], "anti"),
        candidates,
        similarity,
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (bucket, node, size) for LSH buckets with more than one node."""
    band_size = similarity.rows_per_band
    buckets = [
        xxhash64(lit(band), F.slice("signature", band * band_size + 1, band_size))
        for band in range(similarity.bands)
    ]
    members = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    bucket_sizes = aggregate_by_key(members, "bucket", count("*").alias("size")).filter(
        col("size") > 1
    )
    return stage_to_storage(members.join(bucket_sizes, "bucket"))


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each node with its bucket's centre: the node with the most collisions across bands."""
    collision_counts = members.join(
        aggregate_by_key(members, "node", F.sum("size").alias("mates")), "node"
    )
    centres = aggregate_by_key(
        collision_counts,
        "bucket",
        max_by("node", struct("mates", "node")).alias("other"),
    )
    pairs = members.join(centres, "bucket").select("node", "other")
    return pairs.filter(col("node") != col("other")).distinct()


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, component) for buckets with unchecked pairs and more than one component."""
    assignments = members.filter(col("size") > 2).join(components, "node", "left")
    assignments = assignments.withColumn("component", coalesce("component", "node"))
    bucket_flags = aggregate_by_key(
        assignments, "bucket", (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = assignments.join(bucket_flags.filter("mixed"), "bucket")
    return stage_to_storage(unresolved.select("node", "component").distinct())


def _find_pairs_by_prefix(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all cross-component candidate pairs that pass the prefix filter.

    With shingles sorted by descending frequency, the overlap of two sets is bounded by the position
    of their rarest shared shingle in either set. Boilerplate quoted by many unrelated documents
    sorts too early to generate pairs, and nodes already in the same component are never paired.
    """
    shingle_udf = make_text_udf(
        Shingler(similarity.shingle_words).hashes, "array<bigint>"
    )
    postings = nodes.select(
        "node", "component", "n_shingles", explode(shingle_udf("text")).alias("shingle")
    )
    frequencies = aggregate_by_key(
        postings, "shingle", count("*").alias("count")
    ).filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    size = col("n_shingles")
    position = col("place")
    prefixes = stage_to_storage(
        postings.join(frequencies, "shingle")
        .withColumn("place", row_number().over(frequency_window).cast("bigint"))
        .filter(similarity.reached(position, size, position))
    )
    shingle_stats = aggregate_by_key(
        prefixes,
        "shingle",
        F.min("n_shingles").alias("smallest"),
        approx_percentile("component", 0.5, 100).alias("main"),
    )
    prefixes = stage_to_storage(
        prefixes.join(shingle_stats, "shingle").filter(
            similarity.reached(position, size, col("smallest"))
        )
    )
    # If a shingle has a majority component, the median identifies it. Every cross-component pair
    # has a node outside that component, so it can be excluded from the left side of the self-join.
    left = prefixes.filter(col("component") != col("main")).alias("a")
    right = prefixes.alias("b")
    can_meet_threshold = similarity.reached(
        least("a.place", "b.place"), col("a.n_shingles"), col("b.n_shingles")
    )
    return (
        left.join(right, "shingle")
        .filter((col("a.component") != col("b.component")) & can_meet_threshold)
        .select(
            least("a.node", "b.node").alias("node"),
            greatest("a.node", "b.node").alias("other"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (node, other) pairs that pass the signature filter and the exact Jaccard check."""
    shingler = Shingler(similarity.shingle_words)

    @arrow_udf("bigint")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        return shingler.shared(left, right)

    def join_node_columns(df: DataFrame, *columns: str) -> DataFrame:
        right = nodes.select(col("node").alias("other"), struct(*columns).alias("b"))
        left = nodes.select("node", struct(*columns).alias("a"))
        return df.select("node", "other").join(right, "other").join(left, "node")

    candidate_pairs = join_node_columns(pairs, "signature").filter(
        similarity.plausible(col("a.signature"), col("b.signature"))
    )
    verified_pairs = join_node_columns(candidate_pairs, "n_shingles", "text").filter(
        similarity.reached(
            count_overlap("a.text", "b.text"), col("a.n_shingles"), col("b.n_shingles")
        )
    )
    return stage_to_storage(verified_pairs.select("node", "other"))
