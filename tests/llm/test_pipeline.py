import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from plumbline.llm.documents import stage_to_storage
from plumbline.sources.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.llm.test_quality import (
    HIGH_QUALITY_ROWS,
    LOW_QUALITY_ROWS,
    LABELS,
    TOXIC_ROWS,
)

QUESTION = generate_text(7000, 25)
# The email address is synthetic test data.
TEXT_WITH_EMAIL = (
    f"{generate_text(7001, 200)} ann@example.org {generate_text(7002, 200)}"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    injected_rows = [
        (1000, HIGH_QUALITY_ROWS[1][1]),
        (1001, mutate_text(HIGH_QUALITY_ROWS[3][1], 1, 1)),
        (1002, TEXT_WITH_EMAIL),
    ]
    injected_rows += [(1003, f"{generate_text(7003, 100)} {QUESTION}")]
    docs_df = make_documents_df(
        spark,
        [
            *HIGH_QUALITY_ROWS,
            *LOW_QUALITY_ROWS,
            *TOXIC_ROWS,
            *injected_rows,
            *EDGE_CASE_ROWS,
        ],
    )
    tables = {
        "documents": docs_df.withColumn("n_chars", lit(None).cast("bigint")),
        "labels": create_dataframe(
            spark, LABELS, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_dataframe(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_pipeline_drops_or_masks_bad_documents_and_preserves_clean_ones(spark, folder):
    actual = corpus_pipeline.run(spark, folder).collect()
    regular_rows = [
        (row.doc_id, row.text) for row in actual if row.doc_id in range(9000)
    ]
    assert to_multiset(regular_rows) == to_multiset(
        [
            *HIGH_QUALITY_ROWS,
            (1002, TEXT_WITH_EMAIL.replace("ann@example.org", "[EMAIL]")),
        ]
    )
    doc_ids = [row.doc_id for row in actual]
    assert [doc_ids.count(n) for n in (9001, 9002, 9006, 9008, 9009)] == [0, 0, 1, 1, 2]
    assert all(row.n_tokens == len(row.ids) == len(row.offsets) - 1 for row in actual)


def test_masking_recomputes_n_chars_and_keeps_null_texts(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    masked_df = corpus_pipeline.mask_personal(spark, docs_df, folder)
    assert masked_df.dtypes == docs_df.dtypes
    rows = masked_df.collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_empty_table_preserves_schema_until_last_stage(spark, folder):
    empty_df = docs_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == empty_df.dtypes
        docs_df = stage_to_storage(stage(spark, docs_df, folder))
        assert docs_df.isEmpty()
