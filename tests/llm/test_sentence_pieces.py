from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from plumbline.llm.queries import get_tokenizer_path
from plumbline.llm.sentence_pieces import Encoder, decode, encode, round_trip
from plumbline.sources.frames import create_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df

# Spaces, combining marks, ligatures, full-width and half-width forms, jamo and control characters.
EDGE_CASE_TEXT = st.text("aeA  \t\n 　▁̣́̈¨ﬁ㍿Ａｶﾞ각\x00\x01​🙂")


def make_model_variant(rules, squeeze=False, suffix=False, byte_fallback=True):
    """Return the serialized tokenizer model with the given normalization options."""
    parse = sentencepiece_model_pb2.ModelProto.FromString
    model = parse(Path(get_tokenizer_path()).read_bytes())
    if rules:
        compiled = parse(
            SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            compiled.normalizer_spec.precompiled_charsmap
        )
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    model.trainer_spec.treat_whitespace_as_suffix = suffix
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


@pytest.mark.parametrize(
    "options",
    [
        {"rules": None},
        {"rules": "nfkc_cf"},
        {"rules": "nmt_nfkc", "squeeze": True},
        {"rules": "nfkc", "squeeze": True, "suffix": True, "byte_fallback": False},
    ],
)
def test_token_ids_and_byte_spans_match_sentencepiece(options):
    model = make_model_variant(**options)
    encoder = Encoder(model)
    processor = SentencePieceProcessor(model_proto=model)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=4))
    def assert_matches_sentencepiece(texts):
        encoded = encoder([text.encode() for text in texts])
        for text, (ids, offsets) in zip(texts, encoded, strict=True):
            pieces = processor.encode_as_proto(text).pieces
            assert ids.tolist() == processor.encode(text, add_bos=True, add_eos=True)
            assert list(zip(offsets[1:-2], offsets[2:-1])) == [
                (p.begin, p.end) for p in pieces
            ]

    assert_matches_sentencepiece()


def test_encodes_and_decodes_full_documents(spark):
    path = get_tokenizer_path()
    processor = SentencePieceProcessor(model_file=path)
    rows = [(1, "  Two  spaces,\ttab and <s> as text\n"), *EDGE_CASE_ROWS]
    actual = (
        encode(make_documents_df(spark, rows), path)
        .withColumn("text", decode("ids", path))
        .collect()
    )
    expected = []
    for doc_id, text in rows:
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        expected.append(
            (doc_id, ids, processor.decode(ids), len((text or "").encode()))
        )
    assert to_multiset(
        (r.doc_id, r.ids, r.text, r.offsets[-1]) for r in actual
    ) == to_multiset(expected)
    assert all(len(row.offsets) == len(row.ids) + 1 for row in actual)
    assert to_multiset(
        round_trip(make_documents_df(spark, rows), path).collect()
    ) == to_multiset(actual)


def test_decodes_null_and_empty_arrays(spark):
    ids_df = create_dataframe(spark, [(None,), ([],), ([None, 1],)], "ids array<int>")
    assert ids_df.select(decode("ids", get_tokenizer_path())).collect() == [
        (None,),
        ("",),
        ("",),
    ]


@pytest.mark.parametrize("operator", [encode, round_trip])
def test_empty_table(spark, operator):
    assert operator(make_documents_df(spark, []), get_tokenizer_path()).collect() == []
