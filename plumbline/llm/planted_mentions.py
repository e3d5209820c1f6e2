"""Generate annotated training data by injecting synthetic PII into plain text.

Each mention appears once after a context cue and is repeated elsewhere without one, which trains
the skip edges. Negative examples (decoys) look similar but never follow a cue, so capitalization
or digits alone are not learned as PII.
"""

import random
import re
from collections.abc import Iterator, Sequence
from itertools import cycle

from plumbline.llm.personal_patterns import Span

# Context cues that precede a mention in English, German, French and Spanish.
CUES = {
    "name": (
        *(
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Dear",
            "Name:",
            "my name is",
            "signed by",
        ),
        *("Herr", "Frau", "ich heiße", "Monsieur", "Madame", "je m'appelle"),
        *("Señor", "Señora", "me llamo"),
    ),
    "phone": ("Tel.", "Phone:", "call", "fax", "Telefon", "téléphone", "teléfono"),
    "card": ("card", "Karte", "carte", "tarjeta", ""),
    "email": ("Email:", "write to", ""),
    "ip": ("IP", "host", ""),
}
# Template placeholders: # is a digit, X a hex digit, w a word and W a capitalized word.
TEMPLATES = {
    "name": ("W", "W W", "W W", "W W W", "W W-W"),
    "phone": (
        "###-###-####",
        "(###) ###-####",
        "###-####",
        "0## #######",
        "+## ### ######",
    ),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "email": ("w.w@w.org", "w##@w.com", "w[at]w.net", "w.w[at]w.com"),
    "ip": ("1#.##.1##.#", "XXXX:XXX:XXXX::XX", "XXXX:XXXX:X:X:XXXX:XXXX:XXX:XXXX"),
}
NEGATIVE_TEMPLATES = (
    *TEMPLATES["name"] * 2,
    *(
        "W W W W W",
        "###-####",
        "###-###-####",
        "####",
        "#.#",
        "##.##.####",
        "X" * 32,
        "w=XXXXXXXX",
    ),
)
# Partial cues precede negative examples so the model does not treat them as full cues.
_PARTIAL_CUES = ("",) * 12 + tuple(
    cue.split()[-1] for cues in CUES.values() for cue in cues if " " in cue
)
_WEIGHTED_KINDS = (
    ("name",) * 8 + ("phone",) * 3 + ("card", "email", "ip") + (None,) * 12
)
_WORDS_PER_MENTION = 20
# Ordinary words repeat far more often than names, so repetition must not raise their PII score.
_MENTION_REPEATS = (0, 1, 2, 3)
_DECOY_REPEATS = (0, 1, 2, 3) * 8 + (10, 25)


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    samplers = {
        "#": lambda: rng.choice("0123456789"),
        "X": lambda: rng.choice("0123456789abcdef"),
        "w": lambda: rng.choice(words),
        "W": lambda: rng.choice(words).capitalize(),
    }
    return "".join(samplers[char]() if char in samplers else char for char in template)


def _inject_mentions(
    text: str, words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    word_starts = [0, *(space.end() for space in re.finditer(r"\s+", text))]
    insertions = []
    for kind in rng.choices(
        _WEIGHTED_KINDS, k=len(word_starts) // _WORDS_PER_MENTION + 1
    ):
        value = _fill_template(
            rng.choice(TEMPLATES[kind] if kind else NEGATIVE_TEMPLATES), words, rng
        )
        insertions.append(
            (
                rng.choice(word_starts),
                rng.choice(CUES.get(kind, _PARTIAL_CUES)),
                value,
                kind,
            )
        )
        variants = [value, *value.split()] if value.istitle() else [value]
        for _ in range(rng.choice(_MENTION_REPEATS if kind else _DECOY_REPEATS)):
            insertions.append((rng.choice(word_starts), "", rng.choice(variants), kind))

    result, spans, cursor = "", [], 0
    for offset, cue, value, kind in sorted(
        insertions, key=lambda insertion: insertion[0]
    ):
        result = result + text[cursor:offset] + (cue and f"{cue} ")
        cursor = offset
        if kind:
            spans.append(Span(kind, len(result), len(result) + len(value)))
        result += value + rng.choice([" ", " ", ", ", ". "])
    return result + text[cursor:], spans


def generate_annotated_examples(
    texts: Sequence[str], min_length: int
) -> Iterator[tuple[str, list[Span]]]:
    """Cycle through the texts, injecting mentions, until ``min_length`` characters are yielded."""
    rng = random.Random(0)
    words = sorted(
        {word.lower() for text in texts for word in re.findall(r"[^\W\d_]{3,12}", text)}
    )
    # Pad the vocabulary with random words so the model does not memorize names from a small sample.
    words += ["".join(rng.choices("aeioubdklmnrst", k=6)) for _ in range(5000)]
    for text in cycle(texts):
        example = _inject_mentions(text, words, rng)
        yield example
        if (min_length := min_length - len(example[0])) <= 0:
            return
