"""Approximate nearest neighbour search using an IVF index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are partitioned into
cells of bounded size to spread dense clusters across tasks, and each cell processes queries in
blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    explode_outer,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from plumbline.functions.columns import typed_literal
from plumbline.llm.arrays import sizes_to_offsets
from plumbline.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Cell,
    to_column_blocks,
    make_random_rotation,
)
from plumbline.session import materialize

MAX_LISTS = 2048
CELL_VALUES = 2**17
QUERIES_PER_BLOCK = 256
_ROWS_AT_ONCE = 1024
_KMEANS_STEPS = 10
_CALIBRATION_QUERIES = 256

_CELL_SCHEMA = (
    "cell bigint, ids array<bigint>, blocks array<double>, originals array<double>"
)
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = df["embedding"].cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    df = df.filter(
        df["vec_id"].isNotNull() & is_finite & exists(vector, lambda v: v != 0)
    )
    return df.select(
        df["vec_id"].cast("bigint").alias("vec_id"), vector.alias("vector")
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, dimensions)


def _relative_squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, up to a per-row additive constant."""
    return np.square(targets).sum(axis=1) - 2 * vectors @ targets.T


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_ROWS_AT_ONCE, len(vectors), _ROWS_AT_ONCE))
    return np.concatenate(
        [
            _relative_squared_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _kmeans(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(np.unique(sample, axis=0))[:n_clusters]
    for _ in range(_KMEANS_STEPS):
        _, cluster_ids = np.unique(
            _nearest_centroids(sample, centroids), return_inverse=True
        )
        cluster_sums = np.column_stack(
            [np.bincount(cluster_ids, values) for values in sample.T]
        )
        centroids = cluster_sums / np.bincount(cluster_ids)[:, None]
    return centroids


def _list_cell_range(cells_per_list: np.ndarray) -> list[Column]:
    """Return columns for the first cell id and the cell count of each row's ``list``."""
    lookup_tables = sizes_to_offsets(cells_per_list), cells_per_list
    return [
        typed_literal(table.tolist(), "array<bigint>")[col("list")]
        for table in lookup_tables
    ]


def _pack_cell(table: pa.Table, rotation: np.ndarray) -> pa.Table:
    originals = _to_matrix(table["vector"], len(rotation))
    cell = Cell(
        table["vec_id"].to_numpy(), to_column_blocks(originals @ rotation), originals
    )
    arrays = {name: [values.ravel()] for name, values in cell._asdict().items()}
    return pa.table({"cell": table["cell"][:1], **arrays})


def _scan_cells(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, k: int, margin: float
) -> Iterator[pa.RecordBatch]:
    """Yield up to k matches per query for each input row (one cell and one block of queries)."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids, blocks, originals = (row[name].values.to_numpy() for name in Cell._fields)
        blocks = blocks.reshape(-1, len(ids), BLOCK_DIMENSIONS)
        cell = Cell(ids, blocks, originals.reshape(len(ids), -1))
        query_ids, vectors, radii = row["queries"].values.flatten()
        query_ids = query_ids.to_numpy()
        vectors = _to_matrix(vectors, len(rotation))
        matches = []
        rotated_vectors = (vectors @ rotation).reshape(
            len(vectors), -1, BLOCK_DIMENSIONS
        )
        for query_id, vector, rotated_vector, radius in zip(
            query_ids, vectors, rotated_vectors, radii.to_numpy()
        ):
            candidates = cell.survivors(
                query_id, vector, rotated_vector, radius, k, margin
            )
            matches.append(cell.nearest(candidates, vector, k))
        neighbours, scores = zip(*matches)
        query_ids = query_ids.repeat(list(map(len, scores)))
        columns = [query_ids, np.concatenate(neighbours), np.concatenate(scores)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index over a DataFrame with vec_id and embedding columns.

    Rows are excluded from indexing and querying if the id is null, or if the vector is null, is all
    zeros, has a null or non-finite component, or does not have the most common length. Rows with
    duplicate ids are indexed separately, but only the smallest vector per id is used as a query.
    Other columns are ignored, and empty input produces an index that returns no matches.
    """

    cells: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    cells_per_list: np.ndarray
    sample: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, max_sample: int = 32_768, cell_values: int = CELL_VALUES
    ) -> "VectorIndex":
        """Fit the centroids on at most ``max_sample`` vectors, and index every valid row."""
        vectors = _select_valid_vectors(df)
        rng = np.random.default_rng(0)
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dimensions, n_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 1)
        vectors = vectors.filter(F.size("vector") == dimensions)
        sample_key = pmod(xxhash64("vec_id", "vector"), n_vectors)
        sample_table = (
            vectors.filter(sample_key < max_sample)
            .orderBy(sample_key, "vec_id")
            .limit(max_sample)
            .toArrow()
        )
        sample = (
            _to_matrix(sample_table["vector"], dimensions)
            if len(sample_table)
            else np.zeros((1, dimensions))
        )
        centroids = _kmeans(sample, min(math.isqrt(n_vectors) // 2 + 1, MAX_LISTS), rng)
        rotation = make_random_rotation(dimensions, rng)

        @arrow_udf("bigint")
        def assign_list(column: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centroids(_to_matrix(column, dimensions), centroids)
            )

        assignment_columns = {
            "list": assign_list("vector"),
            "row": monotonically_increasing_id(),
        }
        assignments = materialize(vectors.withColumns(assignment_columns))
        list_sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in assignments.groupBy("list").count().collect():
            list_sizes[list_id] = size
        cells_per_list = -(-list_sizes * dimensions // cell_values)
        first_cell, n_cells = _list_cell_range(cells_per_list)
        cells = (
            assignments.withColumn("cell", first_cell + pmod(xxhash64("row"), n_cells))
            .groupBy("cell")
            .applyInArrow(lambda table: _pack_cell(table, rotation), _CELL_SCHEMA)
        )
        return cls(
            materialize(cells), rotation, centroids, list_sizes, cells_per_list, sample
        )

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97, margin: float = 2.1
    ) -> DataFrame:
        """Return each query's approximate k nearest neighbours as (query_id, rank, vec_id, score).

        The query's own id is excluded. score is the Euclidean distance between the original
        vectors, with ties broken by smallest id. The number of probed lists is calibrated to reach
        the target ``recall`` on the sample. The nearest list is scanned first and sets the search
        radius for the rest. A larger ``margin`` makes pruning more conservative. With ``recall=1``
        and ``margin=math.inf``, the search is exhaustive.
        """
        valid_queries = materialize(
            _select_valid_vectors(queries)
            .filter(F.size("vector") == len(self.rotation))
            .groupBy(col("vec_id").alias("query_id"))
            .agg(F.min("vector").alias("vector"))
        )
        n_blocks = valid_queries.count() // QUERIES_PER_BLOCK + 1
        valid_queries = valid_queries.withColumn(
            "lists", self._probed_lists(self._probes(k, recall), k)
        )
        first_cell, n_cells = _list_cell_range(self.cells_per_list)
        scan_cells = partial(_scan_cells, rotation=self.rotation, k=k, margin=margin)

        def scan_lists(df: DataFrame, lists_col: str, radius: Column) -> DataFrame:
            query = struct("query_id", "vector", radius.alias("radius"))
            query_blocks = (
                df.withColumn("list", explode_outer(lists_col))
                .groupBy("list", pmod(xxhash64("query_id"), n_blocks))
                .agg(collect_list(query).alias("queries"))
                .select(
                    explode(sequence(first_cell, first_cell + n_cells - 1)).alias(
                        "cell"
                    ),
                    "queries",
                )
            )
            return self.cells.join(query_blocks, "cell").mapInArrow(
                scan_cells, _MATCH_SCHEMA
            )

        initial_matches = materialize(
            _select_top_k(scan_lists(valid_queries, "lists.nearest", lit(math.inf)), k)
        )
        queries_with_radius = valid_queries.join(
            initial_matches.filter(col("rank") == k), "query_id", "left"
        )
        additional_matches = scan_lists(
            queries_with_radius, "lists.others", coalesce("score", lit(math.inf))
        )
        return _select_top_k(initial_matches.drop("rank").union(additional_matches), k)

    def measure_recall(
        self, queries: DataFrame, k: int = 10, **search_kwargs: float
    ) -> float:
        """Return the recall@k of ``search`` with these settings against an exhaustive search."""
        approximate = (
            self.search(queries, k, **search_kwargs)
            .select("query_id", "vec_id")
            .distinct()
        )
        exact = self.search(queries, k, recall=1, margin=math.inf)
        joined = exact.join(
            approximate.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
        )
        hits, total = joined.select(count("hit"), count("*")).first()
        return hits / total if total else 1.0

    def _probes(self, k: int, recall: float) -> int:
        if recall >= 1 or len(self.sample) <= k:
            return len(self.centroids)
        queries = self.sample[:_CALIBRATION_QUERIES]
        list_ranks = (
            _relative_squared_distances(queries, self.centroids)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        list_ids = _nearest_centroids(self.sample, self.centroids)
        required_probes = []
        for query_idx, (distances, ranks) in enumerate(
            zip(_relative_squared_distances(queries, self.sample), list_ranks)
        ):
            distances[query_idx] = np.inf
            required_probes.append(
                ranks[list_ids[np.argpartition(distances, k)[:k]]] + 1
            )
        return math.ceil(np.quantile(required_probes, recall))

    def _probed_lists(self, n_probes: int, k: int) -> Column:
        """Select each query's ``n_probes`` nearest lists, adding more to cover k + 1 vectors."""
        nonempty_lists = np.flatnonzero(self.list_sizes)
        centroids = self.centroids[nonempty_lists]
        list_sizes = self.list_sizes[nonempty_lists]

        def select_lists(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(
                _relative_squared_distances(vector, centroids), kind="stable"
            )
            n_lists = max(
                n_probes, np.searchsorted(np.cumsum(list_sizes[order]), k + 1) + 1
            )
            return nonempty_lists[order[:1]], nonempty_lists[order[1:n_lists]]

        @arrow_udf("nearest array<int>, others array<int>")
        def select_lists_udf(column: pa.Array) -> pa.Array:
            result_type = pa.struct(
                dict.fromkeys(["nearest", "others"], pa.list_(pa.int32()))
            )
            return pa.array(
                list(map(select_lists, _to_matrix(column, centroids.shape[1]))),
                result_type,
            )

        return select_lists_udf("vector")
