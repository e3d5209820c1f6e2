"""Counts WordPiece tokens in linear time, without materializing them (Song et al., 2021)."""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from plumbline.llm.arrays import make_struct_array, segment_sums
from plumbline.llm.documents import document_id, make_text_udf, sanitized_text
from plumbline.llm.texts import Texts

CONTINUATION_PREFIX = "##"
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Words are split on whitespace, and each punctuation mark or ASCII symbol is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a local tokenizer file, with continuation pieces prefixed by ``##``.

    Supports plain text with one piece per line, WordPiece tokenizer JSON, and SentencePiece
    ``.model`` files, where pieces without a leading space marker are treated as continuations.
    """
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        return [
            piece[1:] if piece.startswith(_WORD_START) else CONTINUATION_PREFIX + piece
            for piece in model.id_to_piece(ids)
            if piece.strip(_WORD_START)
        ]
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return content.split()
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(
            f"{path} does not mark continuing pieces with {CONTINUATION_PREFIX}"
        )
    return list(model["vocab"])


class LongestMatchTrie:
    """A vocabulary trie with failure links, for greedy matching without backtracking.

    A state's failure link is the state reached by greedily popping pieces off the front of its text
    until the remainder is in the trie again. ``pops`` holds the number of pieces popped.
    """

    START, CONTINUE = 0, 1

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in vocabulary}
        self.failure: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([self.START, self.CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self.failure[state], self.pops[state] = self.CONTINUE, 1
                    continue
                link = self.failure[parent]
                pops = self.pops[parent]
                while link is not None and character not in self.edges[link]:
                    link, pops = self.failure[link], pops + self.pops[link]
                if link is not None:
                    self.failure[state], self.pops[state] = (
                        self.edges[link][character],
                        pops,
                    )

    def _insert(self, piece: str) -> int:
        state = self.CONTINUE if piece.startswith(CONTINUATION_PREFIX) else self.START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            state = self.edges[state].setdefault(character, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state

    def pieces(self, word: str) -> int:
        """Count the word's pieces under greedy matching. Return zero if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        state, count = self.START, 0
        for character in word:
            while character not in edges[state]:
                state, count = failure[state], count + pops[state]
                if state is None:
                    return 0
            state = edges[state][character]
        while state != self.CONTINUE:
            state, count = failure[state], count + pops[state]
            if state is None:
                return 0
        return count


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return doc_id, n_words, n_tokens and n_unknown for each row, without a shuffle.

    Matching is case-sensitive. A word that cannot be tokenized counts as one unknown token. Texts
    and words are never truncated, and null and empty texts have zero counts. Rows with null or
    duplicate ids are counted normally, other columns are ignored, and empty input returns no rows.
    """
    trie = LongestMatchTrie(vocabulary)

    def count_chunk_tokens(chunk: str) -> tuple[int, int, int]:
        counts = list(
            map(trie.pieces, [chunk] if chunk.isalnum() else _WORD.findall(chunk))
        )
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        chunks = Texts.of(texts).tokens()
        distinct = chunks.strings().dictionary_encode()
        counts = np.fromiter(
            map(count_chunk_tokens, distinct.dictionary.to_pylist()), (np.int32, 3)
        )
        n_words, n_tokens, n_unknown = segment_sums(
            counts[distinct.indices.to_numpy()], chunks.offsets
        ).T
        return make_struct_array(
            n_words=n_words, n_tokens=n_tokens, n_unknown=n_unknown
        )

    counts = make_text_udf(count_batch_tokens, _COUNTS_SCHEMA, portion_bytes=2**23)(
        sanitized_text(docs)
    )
    return docs.select(document_id(docs), counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
