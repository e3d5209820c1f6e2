import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.burrows_wheeler import (
    Transform,
    merge_transforms,
    compute_suffix_ranks,
)
from plumbline.llm.repeated_bytes import remove_repeated_bytes
from plumbline.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    mutate_text,
    generate_text,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)
SHARD = st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=3)


def brute_force_repeated_bytes(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + size] for i in range(len(text) - size + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4))
def test_suffix_ranks_match_naive_sort(data, repeats):
    data *= repeats
    expected = sorted(range(len(data) + 1), key=lambda start: data[start:])
    assert np.argsort(compute_suffix_ranks(data)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(SHARD, min_size=1, max_size=4), st.integers(1, 8))
def test_merge_finds_longest_common_suffix_per_window(shards, length):
    actual = merge_transforms(
        [Transform.of(Texts.of(pa.array(shard))) for shard in shards], length
    )
    strings = [string for shard in shards for string in shard]
    positions = [
        (n, i) for n, s in enumerate(strings) for i in range(len(s) - length + 1)
    ]
    reversed_windows = [strings[n][i : i + length][::-1] for n, i in positions]
    suffix_lengths = [
        max(
            (
                len(commonprefix([a, b]))
                for j, b in enumerate(reversed_windows)
                if j != i
            ),
            default=0,
        )
        for i, a in enumerate(reversed_windows)
    ]
    assert list(zip(actual.strings, actual.starts)) == positions
    assert actual.shared.tolist() == suffix_lengths


@pytest.mark.parametrize("max_anchor_count", [8192, 5])
def test_removes_all_occurrences_of_long_repeated_substrings(spark, max_anchor_count):
    passage = generate_text(1, 120)
    letters = "".join(random.Random(0).choices("abcdefgh", k=1300))
    rows = [
        (n, f"{generate_text(100 + n, 3 * n)} {passage} {generate_text(200 + n, 50)}")
        for n in range(30)
    ]
    rows += [
        (40, generate_text(2, 900)),
        (41, generate_text(2, 900)),
        (42, mutate_text(generate_text(2, 900), 3, 9)),
    ]
    rows += [(50, f"<{letters[:400]}>"), (51, f"[{letters[:400]}]")]
    rows += [(52, f"<{letters[400:799]}>"), (53, f"[{letters[400:799]}]")]
    rows += [(54, letters[800:1050]), (55, letters[1050:]), (56, letters[800:])]
    rows += [(60, "tick tock " * 41), (61, "y" * 400), *EDGE_CASE_ROWS]
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), 400, max_anchor_count
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_repeated_bytes(rows, 400))
    spans = {row.doc_id: row.spans for row in actual}
    assert (spans[50], spans[52], spans[56], spans[61]) == ([(1, 401)], [], [], [])


@pytest.mark.parametrize("size, max_anchor_count", [(1, 10), (13, 12), (24, 1000)])
def test_dense_overlapping_repeats(spark, size, max_anchor_count):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("aé", k=rng.randrange(90)))) for n in range(80)]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), size, max_anchor_count, block_bytes=300
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_repeated_bytes(rows, size)
    )


def test_empty_table(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
