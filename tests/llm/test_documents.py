from collections import Counter

from pyspark.sql.functions import col, lit

from plumbline.llm.documents import sample_texts
from tests.llm.corpus import make_documents_df, generate_text


def test_duplicate_and_empty_texts_do_not_reduce_sample_size(spark):
    # Synthetic data with two strata. The second contains only duplicates of one text.
    texts = [generate_text(n, 10) for n in range(300)] + [
        generate_text(0, 10),
        "",
        None,
    ] * 1000
    rows = [(0, text) for text in texts] + [(1, generate_text(1, 10))] * 3000
    sample = sample_texts(make_documents_df(spark, rows), col("doc_id"), 20, 10**6)
    distinct_sample = sample_texts(
        make_documents_df(spark, list(set(rows))), col("doc_id"), 20, 10**6
    )
    assert Counter(sample["stratum"].to_pylist()) == {0: 20, 1: 1}
    assert sample["text"].to_pylist() == distinct_sample["text"].to_pylist()


def test_sampling_skips_texts_exceeding_size_budget(spark):
    short = [f"s{n}" for n in range(10, 40)]
    long = [f"{n}" * 300 for n in range(10, 40)]
    docs_df = make_documents_df(spark, list(enumerate(short + long)))
    texts = sample_texts(docs_df, lit(0), 100, 1000)["text"].to_pylist()
    assert sorted(map(len, texts)) == [3] * 30 + [600]
