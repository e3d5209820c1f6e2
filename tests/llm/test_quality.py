import pytest
from pyspark.sql.functions import avg, col

from plumbline.llm.quality import keep_resampled, resample
from plumbline.sources.tables import load
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

# Synthetic data: all-caps and repeated words simulate low quality, and "grobble" is a toxic term.
HIGH_QUALITY_ROWS = [(n, generate_text(n, 150)) for n in range(400)]
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in range(400, 440)
]
LOW_QUALITY_ROWS += [(n, f"{generate_text(n, 1)} " * 150) for n in range(440, 480)]
TOXIC_ROWS = [
    (n, " grobble ".join(generate_text(10 * n + i, 30) for i in range(5)))
    for n in range(480, 560)
]
LABELS = [
    (doc_id, quality, toxic)
    for rows, quality, toxic in (
        (HIGH_QUALITY_ROWS, 1, 0),
        (LOW_QUALITY_ROWS, 0, 0),
        (TOXIC_ROWS, 1, 1),
    )
    for doc_id, _ in rows[::2]
]


def labels(spark, rows):
    return make_documents_df(spark, rows, "doc_id bigint, quality int, toxic int")


def test_drops_low_quality_and_toxic_documents_with_or_without_labels(spark):
    docs_df = make_documents_df(
        spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + TOXIC_ROWS
    )
    edge_case_labels = [
        (None, 1, 0),
        (1, None, None),
        (400, 1, None),
        (2, 1, 0),
        (10**6, 0, 0),
    ]
    filtered_df = keep_resampled(
        docs_df, labels(spark, LABELS + edge_case_labels), max_labels=250
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text").collect()) == to_multiset(
        HIGH_QUALITY_ROWS
    )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_heavily_duplicated_toxic_text_does_not_penalize_benign_words(spark, ending):
    # Synthetic data: some high-quality texts share a benign word with the duplicated toxic text.
    clean_rows = [
        (n, text + " lighthouse and" * 8 * (n % 25 == 1))
        for n, text in HIGH_QUALITY_ROWS
    ]
    duplicates = [
        (n, f"{TOXIC_ROWS[0][1]} lighthouse{ending.format(n)}")
        for n in range(1000, 1280)
    ]
    labels_df = labels(spark, LABELS + [(n, 1, 1) for n, _ in duplicates if n % 5 < 2])
    filtered_df = keep_resampled(
        make_documents_df(
            spark, clean_rows + LOW_QUALITY_ROWS + TOXIC_ROWS + duplicates
        ),
        labels_df,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n, _ in clean_rows
    ]


def test_sample_has_requested_size_and_is_deterministic_per_seed(spark):
    docs_df = make_documents_df(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    labels_df = labels(spark, LABELS)

    def sample_ids(df, seed):
        rows = resample(df, labels_df, 100, seed=seed).collect()
        return {row.doc_id for row in rows if row.selected}

    baseline = sample_ids(docs_df, 0)
    repartitioned = sample_ids(docs_df.repartition(3), 0)
    reseeded = sample_ids(docs_df, 1)
    assert len(baseline) == len(reseeded) == 100
    assert baseline == repartitioned != reseeded
    assert max(baseline | reseeded) < 400


def test_selects_all_non_blank_texts_when_labels_are_empty(spark):
    actual = resample(
        make_documents_df(spark, EDGE_CASE_ROWS), labels(spark, [])
    ).collect()
    has_tokens = [
        (doc_id, bool(text and text.strip())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, 0.0 if selected else None, selected) for doc_id, selected in has_tokens
    )


def test_empty_table(spark):
    assert resample(make_documents_df(spark, []), labels(spark, LABELS)).collect() == []


def test_accuracy_on_held_out_labels(spark, medium_data):
    docs_df = load(spark, medium_data, "documents")
    labels_df = load(spark, medium_data, "labels")
    is_held_out = col("doc_id") % 4 == 1
    eval_df = resample(docs_df, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    is_correct = col("selected") == ((col("quality") == 1) & (col("toxic") == 0))
    assert eval_df.select(avg(is_correct.cast("int"))).first()[0] == pytest.approx(
        1, abs=0.05
    )
