"""Detect and mask personal data (PII) using regex patterns and a skip-chain CRF.

The CRF labels names, as well as addresses and numbers in formats the patterns miss. Skip edges link
similar tokens within a document, so a name identified by one context cue is detected at every
occurrence.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from plumbline.llm.documents import (
    document_id,
    sample_texts,
    make_text_udf,
    sanitized_text,
)
from plumbline.llm.mention_graph import LABELS, Mentions
from plumbline.llm.personal_patterns import PII_KINDS, Span, pattern_spans
from plumbline.llm.planted_mentions import generate_annotated_examples
from plumbline.llm.skip_chain import SkipChainCrf

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "by_pattern": pa.bool_(),
}


@dataclass(frozen=True)
class PersonalDataModel:
    crf: SkipChainCrf
    min_belief: float = 0.6

    @classmethod
    def from_examples(
        cls, examples: Iterable[tuple[str, Sequence[Span]]]
    ) -> "PersonalDataModel":
        """Train on (text, spans) examples, adding pattern matches to the annotated spans."""
        examples = list(examples)
        regex_spans = [pattern_spans(text) for text, _ in examples]
        mentions = Mentions(
            pa.array([text for text, _ in examples], pa.string()), regex_spans
        )
        labels = mentions.labels(
            [
                [*annotated, *matched]
                for (_, annotated), matched in zip(examples, regex_spans)
            ]
        )
        return cls(SkipChainCrf.fit(mentions.graph, labels, len(LABELS)))

    def _found(self, texts: pa.Array) -> Iterable[tuple[str, list[Span], list[Span]]]:
        """Return (text, pattern spans, additional CRF spans) for each text."""
        text_list = texts.to_pylist()
        regex_spans = list(map(pattern_spans, text_list))
        mentions = Mentions(texts, regex_spans)
        beliefs = self.crf.beliefs(mentions.graph)
        # Skip edges propagate evidence, but repetition alone must not count as evidence.
        has_local_evidence = self.crf.beliefs(mentions.chain)[0] <= 1 - self.min_belief
        accepted = np.isin(
            mentions.first_similar, mentions.first_similar[has_local_evidence]
        )
        accepted &= (beliefs.max(axis=0) >= self.min_belief) & (
            mentions.labels(regex_spans) == 0
        )
        return zip(
            text_list,
            regex_spans,
            mentions.spans(np.where(accepted, beliefs.argmax(axis=0), 0)),
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        rows = [
            sorted(
                [(*span, True) for span in regex_spans]
                + [(*span, False) for span in crf_spans],
                key=lambda span: (PII_KINDS.index(span[0]), span[1]),
            )
            for _, regex_spans, crf_spans in self._found(texts)
        ]
        return pa.array(rows, pa.list_(pa.struct(_SPAN_FIELDS)))

    def masked(self, texts: pa.Array) -> pa.Array:
        rows = [
            _mask_spans(text, regex_spans + crf_spans)
            for text, regex_spans, crf_spans in self._found(texts)
        ]
        return pa.array(rows, pa.string())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def fit_personal_data_model(
    docs: DataFrame, max_rows: int = 1000, max_bytes: int = 2**18
) -> PersonalDataModel:
    """Train on a sample of whole texts with synthetic PII mentions injected.

    The sample is capped at ``max_rows`` rows and ``max_bytes`` bytes. With no training text, the
    model detects only pattern matches.
    """
    sample = sample_texts(docs, lit(0), max_rows, max_bytes)["text"].to_pylist()
    return PersonalDataModel.from_examples(
        generate_annotated_examples(sample, max_bytes)
    )


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return doc_id and PII spans (kind, start, end, by_pattern) for each row, without a shuffle.

    Offsets are in code points. Spans are sorted by kind, in ``PII_KINDS`` order, then by start.
    Null and empty texts have no spans, and long texts are not truncated. Null or duplicate ids get
    no special handling, other columns are ignored, and empty input returns no rows.
    """
    spans = make_text_udf(model.spans, _SPANS_SCHEMA)(sanitized_text(docs))
    return docs.select(document_id(docs), spans.alias("spans"))


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each PII span in the text column with a tag such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's tag.
    Null text stays null.
    """
    masked = make_text_udf(model.masked, "string")(sanitized_text(docs))
    return docs.withColumn("text", when(docs["text"].isNotNull(), masked))
