import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from plumbline.llm.dimension_scan import Cell, to_column_blocks, make_random_rotation
from plumbline.llm.neighbours import VectorIndex
from tests.llm.corpus import make_documents_df


def make_embeddings_df(spark, rows):
    return make_documents_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(vectors, query_id, k=10):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    nearest = sorted((d, n) for n, d in enumerate(distances) if n != query_id)[:k]
    return [(query_id, rank, n, d) for rank, (d, n) in enumerate(nearest, 1)]


def test_recall_when_one_third_of_vectors_are_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 40))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, 1000, cell_values=4000)
    queries_df = df.filter("vec_id % 10 = 0")
    actual = sorted(map(tuple, index.search(queries_df).collect()))
    exact = [
        row
        for query_id in range(0, 3000, 10)
        for row in brute_force_neighbours(vectors, query_id)
    ]

    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in exact if row[0] % 3 == 0
    ]
    assert all(
        d == pytest.approx(math.dist(vectors[q], vectors[n])) for q, _, n, d in actual
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in exact}) / len(
        exact
    )
    assert 0.93 < recall == index.measure_recall(queries_df)
    assert index.cells.select(F.max(size("ids"))).first()[0] < 200


def test_scan_prunes_most_candidates_and_keeps_nearest_neighbours():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 8)) @ rng.normal(size=(8, 90))
    cell = Cell(
        np.arange(2000),
        to_column_blocks(vectors @ make_random_rotation(90, rng)),
        vectors,
    )
    candidates = cell.survivors(0, vectors[0], cell.blocks[:, 0], math.inf, 10, 2.1)
    assert {row[2] for row in brute_force_neighbours(vectors, 0)} <= set(candidates)
    assert len(candidates) < 100


def test_search_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(
    spark,
):
    valid_rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (3, [1.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    actual = sorted(VectorIndex.build(df).search(df).collect())
    assert [row for row in actual if row.query_id == 1] == [
        (1, 1, 2, 5),
        (1, 2, 2, 5),
        (1, 3, 3, 5),
    ]
    assert [row[::2] for row in actual[3:]] == [(2, 3), (2, 1), (3, 2), (3, 2), (3, 1)]


def test_empty_table(spark):
    index = VectorIndex.build(make_embeddings_df(spark, []))
    assert index.search(make_embeddings_df(spark, [(1, [1.0])])).collect() == []
