"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Input column names that could collide with the columns the operators use internally.
CONFLICTING_COLUMN_NAMES = "score kept shard slot row count rank source size start term words ids held_out".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentence_lengths = [10] * (words // 10) + [words % 10] * (words % 10 > 0)
    return " ".join(
        " ".join(random_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


LONG_TEXT = prose(0, 120_000)
# Expected text per doc_id after EDGE_CASE_ROWS is cleaned and deduplicated.
EDGE_CASE_TEXTS = {
    -(1 << 63): prose(1),
    1: "",
    2: "",
    3: " \t\n\v\f\r",
    4: prose(1),
    5: "Zwölf Ärzte, 検索 🚀\x00 İ\xa0x " * 20,
    6: LONG_TEXT,
    7: "z" * 70_000,
    (1 << 63) - 1: "One",
}
EDGE_CASE_ROWS = [
    *(
        (doc_id, None if doc_id == 1 else text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ),
    (4, prose(1)),
    (5, "A lesser text under the same id"),
    (5, None),
    (None, "A text without an id"),
    (None, None),
]
