"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, keep_id string, label string"


def sentence(seed: int, words: int) -> str:
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(2, 6))) for _ in range(words))


def documents(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with further columns whose names the operators also make."""
    rows = [(i, text, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 4}" if (i or 0) % 5 else None, "x", "y", "z") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, empty, null, very long and repeated rows."""
    base, passage = sentence(1, 120), sentence(2, 60)
    near = base.split()
    near[60] = "changed"
    long = sentence(3, 60_000)
    return [
        (1, base), (2, base.replace(" ", "  \n")), (3, " ".join(near)), (4, base.upper()), (5, None), (6, ""), (7, " \t\n"),
        (8, "one two"), (9, "One  two"), (10, sentence(4, 30) + " " + passage + " " + sentence(5, 30)), (11, passage + " " + sentence(6, 40)),
        (12, long), (13, "é" * 3000), (14, "same " * 300), (15, sentence(7, 49)), (16, sentence(7, 49)), (17, sentence(7, 50)), (18, sentence(7, 50)),
        (19, "a  b  c <|endoftext|> d  \n"), (None, base), (None, sentence(8, 70)), (20, sentence(9, 80)), (20, sentence(9, 80)),
    ]
