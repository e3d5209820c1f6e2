"""Fuzz event decoding with corrupted messages and compare it to a pure-Python reference."""

import json
import random
import re
from datetime import datetime

from plumbline.events import decoding
from plumbline.fields import NUMERIC_FIELDS, PROFILE_FIELDS, TAG_FIELDS
from tests.builders import ABSENT, with_overrides, make_event, make_messages_df
from tests.comparing import collect_dicts

MUTATION_VALUES = [
    ABSENT,
    None,
    "",
    " 7.5 ",
    "7,5",
    "NaN",
    "Infinity",
    0,
    -3,
    1e-7,
    True,
    [],
    [1],
    {},
    {"a": 1},
]
INSERTED_BYTES = [
    b'"',
    b"'",
    b",",
    b"}",
    b"]",
    b"{",
    b"\\",
    b"\t",
    b" ",
    b"0",
    b"NaN",
    b"\xff",
    b"//",
]
DECIMAL = re.compile(r" *-?\d+(\.\d+)? *")
ISO_TIME = re.compile(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?")


def make_mutated_event(rng: random.Random) -> bytes:
    event = make_event(extra={"unknown": ["text", 1.5]})
    for section in rng.sample(
        ["model", "prediction_tags", "features"], rng.randrange(3)
    ):
        name = rng.choice(list(event[section]))
        event[section] = with_overrides(
            event[section], **{name: rng.choice(MUTATION_VALUES)}
        )
    if rng.random() < 0.4:
        event = with_overrides(
            event, **{rng.choice(list(event)): rng.choice(MUTATION_VALUES)}
        )
    payload = json.dumps(event).encode()
    position = rng.choice([0, len(payload), *rng.sample(range(len(payload)), 8)])
    return (
        payload[:position]
        + rng.choice(INSERTED_BYTES + [b""] * 15)
        + payload[position:]
    )


def refuse(constant: str):
    raise ValueError(constant)


def is_number(value) -> bool:
    return (
        type(value) in (int, float)
        or isinstance(value, str)
        and bool(DECIMAL.fullmatch(value))
    )


def is_valid_timestamp(value) -> bool:
    try:
        return value in (None, "") or bool(
            ISO_TIME.fullmatch(value) and datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        return False


def expected_rejection_reason(value: bytes) -> str | None:
    try:
        event = json.loads(value.decode(), parse_constant=refuse)
    except ValueError:
        return "malformed"
    features, tags = event.get("features"), event.get("prediction_tags")
    if not isinstance(features, dict) or not features:
        return "no_features"
    if not features.keys() >= set(PROFILE_FIELDS):
        return "missing_features"
    tags = tags if isinstance(tags, dict) else {}
    tag_values = [tags[name] for name in TAG_FIELDS if tags.get(name) is not None]
    if not all(
        map(is_number, [*tag_values, *(features[name] for name in NUMERIC_FIELDS)])
    ):
        return "not_numeric"
    return None if is_valid_timestamp(event.get("event_timestamp")) else "bad_timestamp"


def test_rejection_reasons_and_numeric_fields_match_python_reference(spark):
    rng = random.Random(11)
    payloads = [make_mutated_event(rng) for _ in range(6000)]
    for row in collect_dicts(decoding.decode(make_messages_df(spark, *payloads))):
        payload = payloads[row["msg_offset"]]
        assert row["reason"] == expected_rejection_reason(payload), payload
        if row["reason"] is None:
            features = json.loads(payload)["features"]
            assert [row[name] for name in NUMERIC_FIELDS] == [
                float(features[name]) for name in NUMERIC_FIELDS
            ]
