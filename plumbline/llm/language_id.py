"""Word-level language identification with a linear-chain CRF, supporting code-switched text.

Only document-level labels are available, so transitions are learned from synthetic code-switched
sequences, built by concatenating runs of words from documents in different languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumbline.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    make_struct_array,
    segment_sums,
)
from plumbline.llm.chain_crf import Adam, ChainCrf, Features, forward_backward
from plumbline.llm.documents import (
    document_id,
    sample_texts,
    make_text_udf,
    sanitized_text,
)
from plumbline.llm.texts import (
    LEADING_BYTE_MASKS,
    LETTERS,
    Texts,
    Tokens,
    sliding_uint64,
)

UNDETERMINED = "und"
BUCKET_BITS = 16
AFFIX_BYTES = (1, 2, 3, 5)
NGRAM_BYTES = 3
# Minimum total count, and minimum fraction in one language, for a word to enter the lexicon.
LEXICON_COUNT, LEXICON_SHARE = 5, 0.8

_MEAN_RUN_WORDS = 16
_SEQUENCE_WORDS = 48
_BATCH_SEQUENCES = 96
_STEPS = 100
_RATE = 0.15
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


def _extract_words(texts: Texts) -> tuple[Tokens, pa.Array, np.ndarray]:
    """Return tokens containing a letter, a lowercased vocabulary, and each token's index in it."""
    tokens = texts.tokens(LETTERS)
    encoded = tokens.strings().dictionary_encode()
    vocab = pc.utf8_lower(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    valid_idx = np.flatnonzero(
        np.asarray(pc.match_substring_regex(vocab, r"\pL"))[word_ids]
    )
    offsets = np.searchsorted(valid_idx, tokens.offsets)
    return (
        Tokens(tokens.data, tokens.starts[valid_idx], tokens.ends[valid_idx], offsets),
        vocab,
        word_ids[valid_idx],
    )


@dataclass(frozen=True)
class Lexicon:
    words: pa.Array
    languages: np.ndarray

    @classmethod
    def count(
        cls, vocab: pa.Array, word_ids: np.ndarray, labels: np.ndarray
    ) -> "Lexicon":
        encoded = vocab.dictionary_encode()
        word_ids = encoded.indices.to_numpy()[word_ids].astype(np.int64)
        pairs, counts = np.unique(word_ids << 32 | labels, return_counts=True)
        totals = np.bincount(word_ids)[pairs >> 32]
        entries = pairs[(totals >= LEXICON_COUNT) & (counts >= LEXICON_SHARE * totals)]
        return cls(encoded.dictionary.take(entries >> 32), entries.astype(np.int32))

    def features(self, vocab: pa.Array) -> Features:
        """Build hashed features from each word's lexicon entry, affixes and byte n-grams."""

        def hash_to_bucket(values: np.ndarray, template_id: int) -> np.ndarray:
            return (values + (template_id << 48)) * GOLDEN_RATIO_64 >> 64 - BUCKET_BITS

        data, bounds = Texts.of(vocab)
        windows = sliding_uint64(data)
        word_lengths = np.diff(bounds)
        lexicon_idx = (
            pc.index_in(vocab, self.words).fill_null(len(self.words)).to_numpy()
        )
        fixed_features = [
            np.append(self.languages + 1, 0).astype(np.uint64)[lexicon_idx]
        ]
        for length in AFFIX_BYTES:
            affix_len = np.minimum(word_lengths, length)
            fixed_features += [
                windows[pos] & LEADING_BYTE_MASKS[affix_len]
                for pos in (bounds[:-1], bounds[1:] - affix_len)
            ]
        ngram_counts = np.maximum(word_lengths - NGRAM_BYTES + 1, 0)
        offsets = sizes_to_offsets(ngram_counts + len(fixed_features))
        buckets = np.empty(offsets[-1], np.int64)
        for template_id, values in enumerate(fixed_features):
            buckets[offsets[:-1] + template_id] = hash_to_bucket(values, template_id)
        ngrams = (
            windows[concat_ranges(bounds[:-1], ngram_counts)]
            & LEADING_BYTE_MASKS[NGRAM_BYTES]
        )
        buckets[concat_ranges(offsets[:-1] + len(fixed_features), ngram_counts)] = (
            hash_to_bucket(ngrams, len(fixed_features))
        )
        return Features(buckets, offsets)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: Lexicon
    crf: ChainCrf

    def label(self, column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        words, vocab, word_ids = _extract_words(texts)
        scores = self.crf.scores(self.lexicon.features(vocab)).take(word_ids, axis=0)
        marginals, _ = forward_backward(scores, words.offsets, self.crf.transitions)
        word_counts = np.diff(words.offsets)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        lang_fractions = (
            segment_sums(marginals, words.offsets, float)
            / np.maximum(word_counts, 1)[:, None]
        )

        labels = marginals.argmax(axis=1)
        doc_idx = parent_indices(words.offsets)
        runs = run_offsets(run_start_mask(labels, doc_idx))
        first_idx = runs[:-1]
        last_idx = runs[1:] - 1
        doc_starts = texts.offsets[doc_idx[runs[:-1]]]
        spans = make_struct_array(
            start=words.starts[first_idx] - doc_starts,
            end=words.ends[last_idx] - doc_starts,
            lang=lang_codes.take(labels[first_idx]),
        )
        return make_struct_array(
            lang_pred=lang_codes.take(
                np.where(
                    word_counts, lang_fractions.argmax(axis=1), len(self.languages)
                )
            ),
            score=np.minimum(lang_fractions.max(axis=1), 1),
            spans=make_list_array(np.searchsorted(first_idx, words.offsets), spans),
        )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 1000,
    max_bytes: int = 2**22,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit on the text and lang columns, sampling at most ``max_rows`` full texts per language.

    ``max_bytes`` is split evenly across languages. Rows with a null lang or no words are ignored,
    and a model with no training data predicts ``und`` for every text. Raises ``ValueError`` if lang
    has more than ``max_languages`` distinct values, which suggests invalid input.
    """
    n_languages = docs.select("lang").dropna().distinct().count()
    if n_languages > max_languages:
        raise ValueError(
            f"lang has {n_languages} distinct values; max_languages is {max_languages}"
        )
    sample = sample_texts(
        docs, docs["lang"].cast("string"), max_rows, max_bytes // max(n_languages, 1)
    )
    words, vocab, word_ids = _extract_words(Texts.of(sample["text"].combine_chunks()))
    word_counts = np.diff(words.offsets)
    languages, labels = np.unique(
        sample["stratum"].to_numpy()[word_counts > 0], return_inverse=True
    )
    labels = np.repeat(labels, word_counts[word_counts > 0])
    lexicon = Lexicon.count(vocab, word_ids, labels)
    n_labels = max(len(languages), 1)
    crf = ChainCrf(
        np.zeros((n_labels, 2**BUCKET_BITS), "f4"), np.zeros((n_labels, n_labels), "f4")
    )
    if len(languages) > 1:
        order = np.argsort(labels, kind="stable")
        _train(crf, lexicon.features(vocab), word_ids[order], labels[order])
    return LanguageModel(languages.tolist() or [UNDETERMINED], lexicon, crf)


def _train(
    crf: ChainCrf, features: Features, word_ids: np.ndarray, labels: np.ndarray
) -> None:
    """Train on code-switched sequences sampled from running text, which must be sorted by label."""
    optimizer = Adam([crf.weights, crf.transitions], _RATE, _STEPS)
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    sequence_offsets = np.arange(_BATCH_SEQUENCES + 1) * _SEQUENCE_WORDS
    for _ in range(_STEPS):
        run_ids = np.cumsum(rng.random(sequence_offsets[-1]) < 1 / _MEAN_RUN_WORDS)
        batch_labels = rng.integers(len(label_counts), size=run_ids[-1] + 1)[run_ids]
        positions = rng.integers(len(labels), size=run_ids[-1] + 1)[
            run_ids
        ] + np.arange(len(run_ids))
        batch_word_ids = word_ids[
            sizes_to_offsets(label_counts)[batch_labels]
            + positions % label_counts[batch_labels]
        ]
        optimizer.step(
            crf.gradients(features.take(batch_word_ids), batch_labels, sequence_offsets)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and spans per row, predicted from text without a shuffle.

    lang_pred is the language with the largest expected fraction of words, and score is that
    fraction. Ties are broken by language name. spans holds the byte ranges of single-language runs.
    Null texts and texts without letters get ``und`` with score 0. Texts are never truncated. Null
    and duplicate ids get no special handling, other columns are ignored, and empty input returns
    no rows.
    """
    # Memory per batch scales with the number of words times the number of languages.
    predict_udf = make_text_udf(
        model.label,
        _PREDICTION_SCHEMA,
        portion_bytes=2**24 // (len(model.languages) + 4),
    )
    predictions = docs.select(
        document_id(docs), predict_udf(sanitized_text(docs)).alias("labelled")
    )
    return predictions.select("doc_id", "labelled.*")
