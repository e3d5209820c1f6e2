"""Minimal synthetic ONNX models for tests, encoded directly in the protobuf wire format."""

import struct
from collections.abc import Mapping

_DOUBLE = 11
_INT_ATTRIBUTE = 2
_IR_VERSION = 8
_OPSET = 17


def _encode_varint(value: int) -> bytes:
    low_bits, high_bits = value & 0x7F, value >> 7
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return _encode_varint(field_number << 3) + _encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(payload))
            + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def _encode_value_info(name: str) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "rows"))), (1, _encode_message((1, 1)))
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, _DOUBLE), (2, shape)))))
    )


def make_linear_model(weights: Mapping[str, float]) -> bytes:
    """Return a serialized ONNX model that predicts the weighted sum of the named columns."""
    axis = _encode_message((1, "axis"), (3, 1), (20, _INT_ATTRIBUTE))
    packed_weights = struct.pack(f"<{len(weights)}d", *weights.values())
    graph = _encode_message(
        (
            1,
            _encode_message(
                *((1, name) for name in weights), (2, "all"), (4, "Concat"), (5, axis)
            ),
        ),
        (1, _encode_message((1, "all"), (1, "weights"), (2, "price"), (4, "MatMul"))),
        (2, "linear"),
        (
            5,
            _encode_message(
                (1, len(weights)),
                (1, 1),
                (2, _DOUBLE),
                (8, "weights"),
                (9, packed_weights),
            ),
        ),
        *((11, _encode_value_info(name)) for name in weights),
        (12, _encode_value_info("price")),
    )
    return _encode_message(
        (1, _IR_VERSION), (7, graph), (8, _encode_message((2, _OPSET)))
    )
