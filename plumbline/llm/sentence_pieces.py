"""SentencePiece encoding and decoding, tracking each piece's byte span in the original text.

This module normalizes texts and records their alignment. The sentencepiece library, with its own
normalizer disabled, only segments the normalized text. Piece boundaries are then mapped back to
offsets in the original.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plumbline.llm.arrays import make_list_array, sizes_to_offsets, concat_ranges
from plumbline.llm.documents import CHUNK_BYTES, document_id, sanitized_text
from plumbline.llm.normalization import (
    SPACE_MARK,
    AlignedText,
    CharacterMap,
    Normalizer,
)
from plumbline.llm.texts import LEADING_BYTE_MASKS, Tokens, sliding_uint64, chunk_slices

ENCODED_SCHEMA = "doc_id bigint, ids array<int>, offsets array<int>"
ARROW_BATCH_BYTES = 2**22


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batch size for jobs that pass ids to a second Python worker, as ``decode`` does."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


class Encoder:
    def __init__(self, serialized_model: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        options = model.normalizer_spec
        if options.precompiled_charsmap and any(
            p.type == p.USER_DEFINED for p in model.pieces
        ):
            raise ValueError(
                "user-defined symbols are supported only without a character map"
            )
        self.normalize = Normalizer(
            CharacterMap(options.precompiled_charsmap),
            add_space=options.add_dummy_prefix,
            space_as_suffix=model.trainer_spec.treat_whitespace_as_suffix,
            squeeze_spaces=options.remove_extra_whitespaces,
            mark_spaces=options.escape_whitespaces,
        )
        options.precompiled_charsmap = b""
        options.add_dummy_prefix = options.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.sizes = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        space_mark = SPACE_MARK.decode()
        trainer_spec = model.trainer_spec
        self.words_are_independent = (
            trainer_spec.model_type == trainer_spec.BPE
            and trainer_spec.byte_fallback
            and not any(
                space_mark in piece.piece.lstrip(space_mark) for piece in model.pieces
            )
        )
        self.begin, self.end = self.segmenter.bos_id(), self.segmenter.eos_id()
        if min(self.begin, self.end) < 0:
            raise ValueError("the model has no begin or no end id")

    def __call__(self, texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's token ids, including BOS and EOS, and ``len(ids) + 1`` offsets."""
        aligned = list(map(self.normalize, texts))
        return list(
            map(self._projected, aligned, self._segmented([a.text for a in aligned]))
        )

    def _segmented(self, texts: list[bytes]) -> list[np.ndarray]:
        """Tokenize each distinct word once, or whole texts if words are not independent."""
        data = b"".join(texts)
        offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.words_are_independent:
            prefixes = sliding_uint64(data) & LEADING_BYTE_MASKS[len(SPACE_MARK)]
            space_positions = np.flatnonzero(
                prefixes == int.from_bytes(SPACE_MARK, "little")
            )
            is_boundary[
                space_positions[1:][np.diff(space_positions) > len(SPACE_MARK)]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Tokens(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )
        distinct = words.strings().dictionary_encode()
        pieces = self.segmenter.encode(distinct.dictionary.to_pylist(), num_threads=1)
        counts = np.fromiter(map(len, pieces), np.int64)
        word_indices = distinct.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(pieces), np.int32)
        ids = ids[
            concat_ranges(sizes_to_offsets(counts)[word_indices], counts[word_indices])
        ]
        return np.split(
            ids, sizes_to_offsets(counts[word_indices])[words.offsets[1:-1]]
        )

    def _projected(
        self, aligned: AlignedText, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        normalized, source_offsets = aligned
        sizes = self.sizes[ids]
        if self.segmenter.unk_id() in ids:
            pieces = self.segmenter.encode_as_pieces(normalized.decode())
            sizes = [len(piece.encode()) for piece in pieces]
        offsets = source_offsets[sizes_to_offsets(sizes)]
        return (
            np.concatenate([[self.begin], ids, [self.end]], dtype=np.int32),
            np.concatenate([offsets[:1], offsets, offsets[-1:]], dtype=np.int32),
        )


def _to_list_array(rows: tuple[np.ndarray, ...]) -> pa.Array:
    return make_list_array(sizes_to_offsets(list(map(len, rows))), np.concatenate(rows))


def _select_binary_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_id(docs), sanitized_text(docs).cast("binary").alias("text")
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            encoded = zip(*encoder(batch["text"][chunk].to_pylist()))
            columns = [batch["doc_id"][chunk], *map(_to_list_array, encoded)]
            yield pa.record_batch(columns, ["doc_id", "ids", "offsets"])


def _decode_rows(decoder: SentencePieceProcessor, rows: pa.Array) -> pa.Array:
    def decode_row(row: pa.ListScalar) -> str | None:
        if not row.is_valid:
            return None
        return decoder.decode(row.values.drop_null().to_numpy().tolist()) or ""

    return pa.array(map(decode_row, rows), pa.string(), size=len(rows))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row into doc_id, ids and offsets using a local model file, without a shuffle.

    Piece i spans the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]`` of the original text.
    BOS and EOS have empty spans. If one character produces several pieces, the last one gets the
    character's span. Null or empty texts produce only BOS and EOS, and long texts are never
    truncated. Rows with null or duplicate document ids are encoded normally, other columns are
    ignored, and empty input returns no rows.
    """
    model = Path(model_path).read_bytes()
    return _select_binary_text(docs).mapInArrow(
        partial(_encode_batches, model=model), ENCODED_SCHEMA
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode each array of token ids to text, skipping BOS and EOS. Null arrays return null."""
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            partial(_decode_rows, SentencePieceProcessor(model_proto=model)), batches
        )

    return decoded(ids)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Return the output of ``encode`` with the decoded ids added as a ``text`` column.

    Both steps run in one Python worker, whereas chaining ``encode`` and ``decode`` uses two per task.
    """
    model = Path(model_path).read_bytes()

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in _encode_batches(batches, model):
            yield batch.append_column("text", _decode_rows(decoder, batch["ids"]))

    return _select_binary_text(docs).mapInArrow(
        encode_and_decode, f"{ENCODED_SCHEMA}, text string"
    )
