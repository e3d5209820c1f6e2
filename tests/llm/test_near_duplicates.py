import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from plumbline.llm.components import connected_components
from plumbline.llm.minhash import Shingler
from plumbline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from plumbline.sources.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    mutate_text,
    generate_text,
)


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [make_shingles(text, shingle_size) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    for i, component in find_connected_components(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        yield rows[i][0], len(shingle_sets[i]), min_doc_id, min_doc_id == rows[i][0]


def test_near_duplicate_groups_match_brute_force(spark):
    base = generate_text(1, 200)
    passage = generate_text(2, 100)
    words = generate_text(3, 700).split()
    # Near-duplicates around the similarity threshold, documents sharing a passage, and a
    # transitive chain whose first and last documents do not overlap.
    rows = [(n, mutate_text(base, n, 2 + n % 6)) for n in range(120)]
    rows += [(200 + n, f"{passage} {generate_text(200 + n, 8 + n)}") for n in range(80)]
    rows += [(400 - n, " ".join(words[9 * n : 9 * n + 100])) for n in range(60)]
    rows += [
        (500, "Two WORDS"),
        (501, "two\nwords"),
        (502, "two words more"),
        (503, "SOLO"),
    ]
    rows += [
        (510, "a b c d e f g"),
        (511, "a b c d e f g h"),
        (512, "É x"),
        (513, "é x"),
    ]
    rows += EDGE_CASE_ROWS
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=4)
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_near_duplicates(rows, 4))
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [component_ids[n] for n in (400, 501, 502, 511, 513)] == [
        341,
        500,
        502,
        510,
        513,
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, mutate_text(text, 1, 1)),
        (2, mutate_text(text, 1, 1)),
        (None, text),
        (4, text),
    ]
    rows += [(3, generate_text(2, 50)), (6, ""), (7, None), (7, None)]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        [rows[1], *rows[5:]]
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [generate_text(1, 2000), mutate_text(generate_text(1, 2000), 1, 100)]
    first, second = (make_shingles(text, 5) for text in texts)
    signatures = (
        Shingler(5).sketches(pa.array(texts), 2048).field("signature").to_pylist()
    )
    assert (
        abs(np.equal(*signatures).mean() - len(first & second) / len(first | second))
        < 0.04
    )


def test_connected_components_handle_paths_stars_self_loops_and_nulls(spark):
    path = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(100, 600)),
        (701, 700),
        (700, 701),
    ]
    ignored_edges = [(800, 800), (801, None), (None, None)]
    actual_df = connected_components(
        create_dataframe(spark, edges + ignored_edges, "a bigint, b bigint")
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        (node, min(members)) for node, members in components.items()
    )
