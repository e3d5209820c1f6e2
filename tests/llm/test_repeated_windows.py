import random

import numpy as np
import pytest

from plumbline.llm.repeated_windows import count_min_estimate, remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    mutate_text,
    generate_text,
)


def brute_force_repeated_windows(rows, size):
    words_by_row = {row: (row[1] or "").encode().split() for row in rows}
    seen, results = set(), {}
    for row in sorted(words_by_row, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = words_by_row[row], set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        deduplicated = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results[row] = (row[0], len(words), len(removed), deduplicated.decode())
    return [results[row] for row in rows]


def test_deduplicates_passages_keeping_first_occurrence(spark):
    passage = generate_text(1, 60)
    rows = [
        (n, f"{generate_text(100 + n, n)}\n{passage}\t{generate_text(200 + n, 25)}")
        for n in range(40, 0, -1)
    ]
    rows += [
        (50, generate_text(2, 300)),
        (51, generate_text(2, 300)),
        (49, mutate_text(generate_text(2, 300), 3, 6)),
    ]
    rows += [
        (60, "echo " * 50),
        (61, passage.upper()),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    actual = remove_repeated_windows(make_documents_df(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(brute_force_repeated_windows(rows, 20))
    n_removed = {row.doc_id: row.n_removed for row in actual}
    assert (n_removed[1], n_removed[2], n_removed[51], n_removed[60]) == (
        0,
        60,
        300,
        49,
    )


@pytest.mark.parametrize("size, counters", [(1, 4), (6, 4), (6, 0.01)])
def test_result_is_independent_of_sketch_collision_rate(spark, size, counters):
    rng = random.Random(size)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for n in range(100)]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_repeated_windows(
        docs_df, size, counters_per_window=counters, block_bytes=200
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_repeated_windows(rows, size)
    )


def test_duplicate_doc_ids_keep_one_copy_of_shared_passage(spark):
    rows = [(1, f"one {generate_text(1, 30)}"), (1, f"two {generate_text(1, 30)}")]
    actual = remove_repeated_windows(make_documents_df(spark, rows)).collect()
    assert sorted(row.n_removed for row in actual) == [0, 30]


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    probes = np.random.default_rng(0).integers(-(2**31), 2**31, 50_000).astype(np.int32)
    probes = np.concatenate([probes, probes[:500]])
    _, inverse, counts = np.unique(probes, return_inverse=True, return_counts=True)
    estimates = count_min_estimate(probes, 3, 4 * len(probes))
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.02


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeated_windows(
        make_documents_df(spark, [(1, generate_text(1, 30)), (2, generate_text(1, 30))])
    )
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_empty_table(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []
