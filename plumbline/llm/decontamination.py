"""Detects benchmark contamination in documents with a prefix-filtered set join in pure Spark SQL.

A benchmark window is a set of shingles, each at a known offset. A document can contain the window
only if it contains every shingle, so a single shingle is enough as the join key, and the rarest one
in the corpus is used. Its offset gives the window's candidate position in the document. If that
span is within bounds, the words are compared to verify the match.

The benchmark is broadcast in batches based on its estimated size, so corpus text is never shuffled.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from plumbline.llm.documents import (
    document_key,
    filter_by_keys,
    stage_to_storage,
    sanitized_text,
)

# Words consist of digits, letters and any non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
SHINGLE_WORDS = 2
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_WORD = 48


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's doc_id, n_words, n_hit (words in a benchmark window) and sorted item_ids.

    ``benchmark`` has item_id and text. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. Matching is case-insensitive for ASCII letters only. Null
    and empty texts have no words in either input, and long texts are never truncated. Item ids are
    deduplicated; an item with a null id counts towards n_hit but is not listed. Rows with null or
    duplicate doc ids are each evaluated on their own text. Other columns are ignored. An empty
    benchmark matches nothing, and an empty corpus returns no rows.
    """
    windows = _windows(benchmark, window_words)
    hits = stage_to_storage(_find_occurrences(docs, windows, max_broadcast_bytes))
    preceding = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = col("end") - greatest("start", F.max("end").over(preceding))
    coverage = (
        hits.select("key", greatest(added_coverage, lit(0)).alias("fresh"))
        .groupBy("key")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    matched_items = (
        hits.select("key", "window")
        .distinct()
        .join(windows.select("window", "item_id"), "window")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_words = size(_split_words(sanitized_text(docs))).cast("bigint")
    return (
        docs.select(document_key(docs).alias("key"), n_words.alias("n_words"))
        .join(coverage.join(matched_items, "key"), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, with columns unchanged."""
    hits = _find_occurrences(
        docs, _windows(benchmark, window_words), MAX_BROADCAST_BYTES
    )
    return filter_by_keys(docs, hits, listed=False)


def _split_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters.

    Separators are mapped to spaces first, because splitting on a single character is several times
    faster than matching a character class.
    """
    spaces = " " * len(SEPARATORS)
    normalized = translate(
        text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (item_id, words, window) rows, where window is a digest of the words."""
    items = benchmark.select(
        "item_id", _split_words(sanitized_text(benchmark)).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return stage_to_storage(
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), window_words).alias("words"))
        .distinct()
        .withColumn("window", unhex(sha2(array_join("words", " "), 256)))
    )


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its hash and position."""
    # The outer explode stops the optimizer from adding a non-empty filter that re-splits each text.
    exploded = df.select("*", posexplode_outer("words").alias("place", "word"))
    next_words = [get("words", col("place") + offset) for offset in range(1, width)]
    exploded = exploded.filter(col("place") + width <= size("words"))
    return exploded.withColumn("shingle", xxhash64("word", *next_words))


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return (key, window, start, end) for each occurrence of a window in a document."""
    corpus = docs.select(
        document_key(docs).alias("key"),
        _split_words(sanitized_text(docs)).alias("words"),
    )
    windows = windows.select("window", "words").distinct()
    width = least(size("words"), lit(SHINGLE_WORDS))
    window_bytes = octet_length(array_join("words", "")) + _BYTES_PER_WORD * size(
        "words"
    )
    bytes_by_width = dict(
        windows.groupBy(width).agg(F.sum(window_bytes)).collect()
    ) or {SHINGLE_WORDS: 1}
    matches = []
    for shingle_words, total_bytes in bytes_by_width.items():
        n_batches = math.ceil(total_bytes / max_broadcast_bytes)
        shingles = _with_shingles(corpus, shingle_words)
        for batch in range(n_batches):
            in_batch = (width == shingle_words) & (
                pmod(xxhash64("window"), n_batches) == batch
            )
            matches.append(
                _match_windows(
                    shingles, _with_shingles(windows.filter(in_batch), shingle_words)
                )
            )
    return reduce(DataFrame.union, matches)


def _match_windows(corpus: DataFrame, windows: DataFrame) -> DataFrame:
    """Broadcast join a batch of windows to the corpus on the rarest shingle and verify matches."""
    benchmark_shingles = broadcast(windows.select("shingle").distinct())
    counts = corpus.join(benchmark_shingles, "shingle").groupBy("shingle").count()
    sort_key = struct(
        coalesce("count", lit(0)), "shingle", col("place").alias("offset")
    )
    prefixes = (
        windows.join(counts, "shingle", "left")
        .groupBy("window", col("words").alias("passage"))
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "passage", "rarest.shingle", "rarest.offset")
    )
    start = col("place") - col("offset")
    length = size("passage")
    in_bounds = (start >= 0) & (start + length <= size("words"))
    return (
        corpus.join(broadcast(prefixes), "shingle")
        .filter(when(in_bounds, F.slice("words", start + 1, length) == col("passage")))
        .select("key", "window", start.alias("start"), (start + length).alias("end"))
    )
