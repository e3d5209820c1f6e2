"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plumbline.sources.frames import create_dataframe

SYLLABLES = "ka lo mi nu pe ra si to vu we zé ño".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key block copies draw words window start end count size node component shingle score spans "
    "sketch first row stratum label n_words n_tokens kept selected log_weight offsets ids"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "solo"),
    (9005, "ÉCOLE École naïve 日本語のテキスト 🙂🙂 a\x00b \x1f ▁ ﬁn"),
    (9006, generate_text(9006, 30_000)),
    (9007, "x" * 3000),
    (9008, generate_text(9008, 90)),
    (9008, generate_text(9008, 90)),
    (9009, generate_text(9009, 40)),
    (9009, generate_text(9010, 40)),
    (None, generate_text(9011, 40)),
    (None, None),
    (-(2**62), generate_text(9012, 40)),
]


def make_documents_df(
    spark, rows: Iterable, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns to check that operators handle name collisions."""
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return create_dataframe(spark, rows, schema).withColumns(extra_columns)


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
