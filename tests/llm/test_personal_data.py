import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    mask_personal_data,
)
from plumbline.llm.personal_patterns import pattern_spans
from plumbline.llm.planted_mentions import generate_annotated_examples
from plumbline.llm.skip_chain import propagate_beliefs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

# All names, addresses and numbers in this file are synthetic test data.
CONTACT_TEXT = "Écrivez 🙂 ann.lee@example.org, 10.0.0.255, 4111 1111 1111 1111 or +1 (202) 555-0143."
FRAGMENTS = [*"a@._+-( )0é", "255", "256", "a.b", "1.2.", "+1202", "4111111111111111"]


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(d) * (1 + index % 2)) for index, d in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_reference_matches(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda m, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, d: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m, d: 16 <= len(d) <= 19 and is_luhn_valid(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


def generate_sentences(seed):
    return " ".join(
        f"{generate_text(100 * seed + n, 12).capitalize()}." for n in range(20)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(
        make_documents_df(spark, [(n, generate_sentences(n)) for n in range(150)])
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_patterns_match_reference_implementation(text):
    assert pattern_spans(text) == find_reference_matches(text)


def test_patterns_take_linear_time_on_very_long_words():
    text = (
        "a" * 10**6 + " " + "7" * 10**6 + ".1.1 " + "9" * 10**4 + ".1.1.1 x@example.org"
    )
    assert [span.kind for span in pattern_spans(text)] == ["email"]


@pytest.mark.parametrize(
    "skips, tolerance", [([[0], [3]], 1e-5), ([[0, 1], [2, 3]], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 4))
    potentials = rng.normal(size=(2, 3, 3)) / 2
    edges = [np.array([[0, 2], [1, 3]]), np.array(skips)]
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            table[*labels[nodes]].sum() for table, nodes in zip(potentials, edges)
        )
        exact[labels, range(4)] += np.exp(
            scores[labels, range(4)].sum() + pairwise_score
        )
    beliefs, _ = propagate_beliefs(scores, edges, potentials)
    np.testing.assert_allclose(beliefs, exact / exact.sum(axis=0), atol=tolerance)


def test_context_cue_masks_all_name_mentions_in_same_document_only(model):
    filler = generate_text(1, 500)
    texts = [
        f"lo Zorvath {filler} {cue} Zorvath {filler} Zorvath, Quill"
        for cue in ("Dr.", "lo")
    ]
    masked = model.masked(pa.array(texts)).to_pylist()
    assert masked == [texts[0].replace("Zorvath", "[NAME]"), texts[1]]


def test_precision_and_recall_on_unseen_documents(model):
    clean_texts = [generate_sentences(n) for n in range(1000, 1100)]
    texts, annotations = zip(*generate_annotated_examples(clean_texts, 100_000))
    expected = {(n, *span) for n, spans in enumerate(annotations) for span in spans}
    rows = enumerate(model.spans(pa.array(texts)).to_pylist())
    actual = {
        (n, span["kind"], span["start"], span["end"])
        for n, spans in rows
        for span in spans
    }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))
    assert model.masked(pa.array(clean_texts)).to_pylist() == clean_texts


def test_spans_use_code_point_offsets_and_are_empty_for_edge_case_rows(spark, model):
    rows = [
        (1, CONTACT_TEXT),
        (2, f"{generate_text(2, 30_000)} {CONTACT_TEXT}"),
        *EDGE_CASE_ROWS,
    ]
    actual = find_personal_data(make_documents_df(spark, rows), model).collect()
    expected = [
        (n, [(*span, True) for span in find_reference_matches(text or "")])
        for n, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_masking_keeps_all_rows_and_columns(spark, model):
    docs_df = make_documents_df(
        spark, [(1, CONTACT_TEXT), (2, "at root@10.0.0.1 now"), *EDGE_CASE_ROWS]
    )
    masked_df = mask_personal_data(docs_df, model)
    expected = [
        (1, "Écrivez 🙂 [EMAIL], [IP], [CARD] or [PHONE]."),
        (2, "at [EMAIL] now"),
    ]
    assert masked_df.columns == docs_df.columns
    assert to_multiset(masked_df.select("doc_id", "text").collect()) == to_multiset(
        expected + EDGE_CASE_ROWS
    )


def test_model_fitted_on_empty_table_uses_only_patterns(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_personal_data_model(empty_df)
    assert find_personal_data(empty_df, model).collect() == []
    assert model.masked(pa.array(["Dr. Quill, 10.0.0.1"])).to_pylist() == [
        "Dr. Quill, [IP]"
    ]
