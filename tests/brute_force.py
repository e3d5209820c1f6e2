"""Single-machine reference implementations used to verify the distributed computations."""

import json
import math

import numpy as np
import pandas as pd

from plumbline.events.layout import DEFAULTS, ENVELOPE_FIELDS, NUMBER_FIELDS, SECTIONS
from plumbline.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS


def encode(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    indicators = [
        df[name] == category
        for name in CATEGORICAL_FIELDS
        for category in sorted(set(train_df[name]))[1:]
    ]
    train_numeric = train_df[list(NUMERIC_FIELDS)]
    std = train_numeric.std(ddof=0).where(train_numeric.nunique() > 1, 1.0)
    return np.column_stack(
        [*indicators, (df[list(NUMERIC_FIELDS)] - train_numeric.mean()) / std]
    ).astype(float)


def ridge_weights(df: pd.DataFrame, alpha: float) -> np.ndarray:
    """Return the intercept then the coefficients, using least squares with added penalty rows."""
    design = np.column_stack([np.ones(len(df)), encode(df, df)])
    penalty = np.sqrt(alpha) * np.eye(design.shape[1])[1:]
    targets = np.append(df.price, np.zeros(len(penalty)))
    return np.linalg.lstsq(np.vstack([design, penalty]), targets, rcond=1e-10)[0]


def ridge_predictions(
    df: pd.DataFrame, train_df: pd.DataFrame, alpha: float
) -> np.ndarray:
    weights = ridge_weights(train_df, alpha)
    return weights[0] + encode(df, train_df) @ weights[1:]


def greedy_tree_fit(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int = 1
) -> np.ndarray:
    """Fit a regression tree by trying every split of every feature and return its fitted values."""
    splits = [column <= value for column in features.T for value in np.unique(column)]
    splits = [
        mask for mask in splits if min(mask.sum(), (~mask).sum()) >= min_leaf_size
    ]
    fitted = np.full(len(labels), labels.mean())
    if max_depth and splits:
        best = min(
            splits,
            key=lambda mask: sum(labels[m].var() * m.sum() for m in (mask, ~mask)),
        )
        for mask in (best, ~best):
            fitted[mask] = greedy_tree_fit(
                features[mask], labels[mask], max_depth - 1, min_leaf_size
            )
    return fitted


def wasserstein(reference: np.ndarray, current: np.ndarray) -> float:
    points = np.sort(np.concatenate([reference, current]))
    cdfs = [
        np.searchsorted(np.sort(sample), points[:-1], "right") / len(sample)
        for sample in (reference, current)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]) @ np.diff(points))


def normalize_posted_event(message: dict) -> dict | None:
    """Parse a posted event and apply defaults. Return None if the event is invalid."""
    defaults = DEFAULTS | {
        "event_id": "{msg_partition}-{msg_offset}".format(**message),
        "event_timestamp": message["broker_time"].strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
    }

    def parse_field(values: dict, name: str):
        value = values.get(name, defaults.get(name))
        if name in NUMBER_FIELDS:
            is_valid = not isinstance(value, bool) and math.isfinite(
                value := float(value)
            )
        else:
            nullable = name in ("model_version", "model_alias", "property_type_label")
            is_valid = isinstance(value, str) or (nullable and value is None)
        if not is_valid:
            raise ValueError(name)
        return value

    try:
        payload = json.loads(message["msg_value"].decode())
        sections = {
            s: {name: parse_field(payload[s], name) for name in names}
            for s, names in SECTIONS.items()
        }
        return {name: parse_field(payload, name) for name in ENVELOPE_FIELDS} | sections
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
