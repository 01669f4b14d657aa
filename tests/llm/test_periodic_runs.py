"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

from stakelens.llm.periodic_runs import periodic_runs, runs_of
from tests.llm.texts import WORD, documents, odd_texts


def plain_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_text(draw: random.Random) -> str:
    words: list[str] = []
    for _ in range(draw.randint(1, 5)):
        unit = draw.choices(["a", "b", "cc", "Cc", "é", "f"], k=draw.randint(1, 12))
        words += unit * draw.randint(1, 7) + unit[: draw.randint(0, len(unit))]
    return "".join(word + draw.choice([" ", "\n", " \t "]) for word in words)


def test_runs_of_short_sequences():
    draw = random.Random(3)
    for _ in range(400):
        words = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(0, 40))
        for least, times in ((2, 2), (6, 3)):
            assert runs_of(words, least, times) == plain_runs(words, least, times)


def test_documents(spark):
    draw = random.Random(4)
    line = "one two three "
    texts = odd_texts() + [(k, periodic_text(draw)) for k in range(100, 160)]
    texts += [(200, line * 8), (201, line * 8 + "one"), (202, "one two three " * 7), (203, "ab " * 30_000)]
    rows = periodic_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_id = dict(texts)
    for row in rows:
        if row.doc_id is None or row.doc_id == 203 or len(by_id[row.doc_id] or "") > 100_000:
            continue
        words = WORD.findall(by_id[row.doc_id] or "")
        runs = plain_runs(words, 24, 3)
        kept = [word for k, word in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs and row.collapsed == " ".join(kept)
    found = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in found[201].runs] == [(0, 25, 3)] and not found[202].runs
    assert [tuple(r) for r in found[203].runs] == [(0, 30_000, 1)] and found[203].collapsed == "ab"


def test_no_documents(spark):
    assert periodic_runs(documents(spark, [])).collect() == []
