import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from plumbline.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm import test_personal_data, test_repeated_bytes
from tests.llm.corpus import to_multiset


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def read_document_column(data_dir, column="text"):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "repeated_window_removal", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, medium_data, name):
    actual_df = getattr(queries, name)(spark, medium_data)
    assert_matches_sql(actual_df, getattr(queries_sql, name.upper()), medium_data)


def test_round_trip_digests(spark, small_data):
    tokenizer = SentencePieceProcessor(model_file=queries.get_tokenizer_path())
    expected = []
    for doc_id, text in read_document_column(small_data):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            tokenizer.decode(ids)
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert to_multiset(
        queries.sentence_piece_round_trip(spark, small_data).collect()
    ) == to_multiset(expected)


def test_repeated_byte_digests(spark, small_data):
    expected = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in test_repeated_bytes.brute_force_repeated_bytes(
            read_document_column(small_data), 400
        )
    ]
    assert to_multiset(
        queries.repeated_byte_removal(spark, small_data).collect()
    ) == to_multiset(expected)


def test_personal_data_digests(spark, small_data):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_data).collect()
    }
    for doc_id, text in read_document_column(small_data):
        spans = [
            ":".join(map(str, span))
            for span in test_personal_data.find_reference_matches(text)
        ]
        counts = [
            "".join(spans).count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(",".join(spans)))
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_language_detection_accuracy_on_held_out_documents(spark, medium_data):
    expected = dict(read_document_column(medium_data, "lang"))
    actual = (
        queries.language_predictions(spark, medium_data).filter("held_out").collect()
    )
    assert {row.doc_id for row in actual} == {
        n for n in expected if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == expected[row.doc_id] for row in actual) > 0.95 * len(
        actual
    )


@pytest.mark.parametrize(
    "query", [queries.word_piece_counts, queries.quality_resampling]
)
def test_query_returns_one_row_per_document(spark, small_data, query):
    actual = query(spark, small_data).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        dict(read_document_column(small_data))
    )


def test_every_hundredth_embedding_has_ten_neighbours(spark, medium_data):
    vec_ids = pq.read_table(f"{medium_data}/embeddings.parquet")["vec_id"].to_pylist()
    actual_df = queries.nearest_embeddings(spark, medium_data)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    expected = [(n, rank) for n in vec_ids if n % 100 == 0 for rank in range(1, 11)]
    assert to_multiset(actual_df.select("query_id", "rank").collect()) == to_multiset(
        expected
    )
