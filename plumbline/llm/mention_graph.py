"""Builds the token graph used to label PII in texts.

Nodes are candidate mention tokens: those containing an uppercase letter, a digit or an at sign.
All other tokens are treated as ordinary (non-PII) and are used only as context.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, segment_sums
from plumbline.llm.personal_patterns import PII_KINDS, Span
from plumbline.llm.skip_chain import Graph
from plumbline.llm.texts import Texts, Tokens

LABELS = ("ordinary", *PII_KINDS)

_CANDIDATE_PATTERN = r"[\p{Lu}0-9@]|\[at\]"
_OPENING = "\"'[<«“‘¿¡"
_CLOSING = string.punctuation.replace(")", "") + "»”’"
# Words are similar if they share the same leading run of letters or, without one, the same digits.
_SIMILARITY_KEY_PATTERN = r"^(\pL+).*|\D"
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_SENTENCE_ENDS = np.frombuffer(b".!?:", np.uint8)


def _hash_strings(strings: Texts) -> np.ndarray:
    data, offsets = strings
    return Tokens(data, offsets[:-1], offsets[1:], offsets).hashes()


def _combine_hashes(*columns: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64) + GOLDEN_RATIO_64)
    return hashes


def _compute_word_shapes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashed shape (its character-class runs) and its digit count."""
    data, offsets = Texts.of(pc.replace_substring_regex(words, r"\p{Lu}+", "A"))
    char_classes = np.frombuffer(data.translate(_SHAPE_TABLE), np.uint8)
    runs = Texts(data, offsets).runs(char_classes)
    shapes = _hash_strings(Texts(char_classes[runs.starts].tobytes(), runs.offsets))
    return shapes, segment_sums(char_classes == ord("0"), offsets)


class Mentions:
    """Graph nodes for a batch of texts, with code point offsets from the start of the batch."""

    def __init__(self, texts: pa.Array, known_spans: Sequence[Sequence[Span]]):
        tokens = Texts.of(texts).tokens()
        encoded = tokens.strings().dictionary_encode()
        is_candidate = np.asarray(
            pc.match_substring_regex(encoded.dictionary, _CANDIDATE_PATTERN)
        )
        is_node = is_candidate[encoded.indices.to_numpy()]
        nodes = np.flatnonzero(is_node)
        word_ids = (np.cumsum(is_candidate) - 1)[encoded.indices.to_numpy()[nodes]]
        words = encoded.dictionary.filter(is_candidate)
        rtrimmed = pc.utf8_rtrim(words, _CLOSING)
        trimmed = pc.utf8_ltrim(rtrimmed, _OPENING)
        raw_len, rtrimmed_len, trimmed_len = (
            pc.utf8_length(w).to_numpy()[word_ids] for w in (words, rtrimmed, trimmed)
        )

        data = np.frombuffer(tokens.data, np.uint8)
        n_continuation_bytes = np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), tokens.starts[nodes]
        )
        self.bases = np.insert(np.cumsum(pc.utf8_length(texts).to_numpy()), 0, 0)
        self.texts = np.searchsorted(tokens.offsets, nodes, "right") - 1
        self.ends = tokens.starts[nodes] - n_continuation_bytes + rtrimmed_len
        self.starts = self.ends - trimmed_len

        token_hashes = tokens._replace(data=tokens.data.lower()).hashes()

        def get_context(values: np.ndarray, offset: int) -> np.ndarray:
            idx = nodes + offset
            in_bounds = (idx >= tokens.offsets[self.texts]) & (
                idx < tokens.offsets[self.texts + 1]
            )
            return values.take(idx, mode="clip") * in_bounds

        lowercased = pc.utf8_lower(trimmed)
        word_hashes = _hash_strings(Texts.of(lowercased))[word_ids]
        similarity_keys = _hash_strings(
            Texts.of(
                pc.replace_substring_regex(lowercased, _SIMILARITY_KEY_PATTERN, r"\1")
            )
        )[word_ids]
        shape, digit_counts = (
            column[word_ids] for column in _compute_word_shapes(trimmed)
        )
        follows_node = get_context(is_node, -1) & (
            similarity_keys != np.roll(similarity_keys, 1)
        )
        self.continues = follows_node & ~np.roll(raw_len > rtrimmed_len, 1)
        """Whether each node follows a dissimilar node, separated only by whitespace."""
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.uint64), np.diff(tokens.offsets)
        )
        seen_as_non_candidate = pc.is_in(
            word_hashes + text_idx[nodes], pa.array((token_hashes + text_idx)[~is_node])
        )
        mid_sentence = get_context(~np.isin(data[tokens.ends - 1], _SENTENCE_ENDS), -1)
        # Cue words precede the first token of a name but apply to all of its tokens.
        run_start = np.maximum.accumulate(np.arange(len(nodes)) * ~self.continues)
        cue_hashes = [
            get_context(token_hashes, offset)[run_start] for offset in (-1, -2)
        ]
        templates = [
            [shape],
            [shape, digit_counts],
            [shape, mid_sentence, np.asarray(seen_as_non_candidate)],
            [shape, np.roll(shape, 1) * follows_node],
            [shape, np.roll(shape * follows_node, -1)],
            [self.labels(known_spans)],
            [word_hashes],
            [get_context(token_hashes, -1)],
            [get_context(token_hashes, -1), shape],
            [get_context(token_hashes, -1), get_context(token_hashes, -2)],
            cue_hashes[:1],
            cue_hashes,
            [word_hashes[run_start], self.continues],
        ]
        features = [
            _combine_hashes(*template, np.full(len(nodes), i))
            for i, template in enumerate(templates)
        ]
        chain_targets = [
            np.flatnonzero(mask)
            for mask in (self.continues, follows_node & ~self.continues)
        ]
        groups = np.unique(
            similarity_keys + text_idx[nodes], return_index=True, return_inverse=True
        )
        self.first_similar = groups[1][groups[2]]
        """For each node, the index of the first similar node in the same text."""
        # Linking to the first occurrence keeps similar nodes within two hops without all-pairs edges.
        repeat_idx = np.flatnonzero(self.first_similar < np.arange(len(nodes)))
        self.chain = Graph(
            np.array(features), [np.array([idx - 1, idx]) for idx in chain_targets]
        )
        skip_edges = np.array([self.first_similar[repeat_idx], repeat_idx])
        self.graph = self.chain._replace(edges=[*self.chain.edges, skip_edges])

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each node's label, taken from the last overlapping span in its text."""
        rows = [
            (LABELS.index(span.kind), text_offset + span.start, text_offset + span.end)
            for text_offset, text_spans in zip(self.bases, spans)
            for span in text_spans
        ]
        span_labels, starts, ends = np.array(rows, np.int64).reshape(-1, 3).T
        first_nodes = np.searchsorted(self.ends, starts, "right")
        node_counts = np.searchsorted(self.starts, ends) - first_nodes
        labels = np.zeros(len(self.starts), np.int64)
        labels[concat_ranges(first_nodes, node_counts)] = np.repeat(
            span_labels, node_counts
        )
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Return the spans for each text, merging adjacent nodes with the same label."""
        spans_by_text: list[list[Span]] = [[] for _ in self.bases[1:]]
        for node in np.flatnonzero(labels):
            text_spans = spans_by_text[self.texts[node]]
            text_offset = self.bases[self.texts[node]]
            extends_previous = self.continues[node] and labels[node - 1] == labels[node]
            start = (
                text_spans.pop().start
                if extends_previous
                else int(self.starts[node] - text_offset)
            )
            text_spans.append(
                Span(LABELS[labels[node]], start, int(self.ends[node] - text_offset))
            )
        return spans_by_text
