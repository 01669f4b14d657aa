"""The corpus operators against plain versions of what they compute, on small and odd documents."""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakelens.llm import (
    exact_dedup,
    license_scan,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sentencepiece_lattice,
    substring_dedup,
    token_counts,
    transcripts,
    words,
)
from tests.conftest import data_dir
from tests.llm.texts import SCHEMA, WORD, documents, odd_texts, sentence


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_documents(spark):
    return documents(spark, odd_texts()).cache()


def known(rows) -> dict:
    return {r.doc_id: r for r in rows if r.doc_id is not None}


def texts_by_id() -> dict[int, str]:
    return {i: text or "" for i, text in odd_texts() if i is not None}


def test_exact_duplicates(odd_documents):
    rows = exact_dedup.exact_duplicates(odd_documents).collect()
    assert len(rows) == len(odd_texts())
    groups: dict[str, list] = {}
    for i, text in odd_texts():
        groups.setdefault(exact_content(text), []).append(i)
    for row in rows:
        if row.doc_id is not None:
            content = exact_content(texts_by_id()[row.doc_id])
            members = groups[content]
            smallest = min(i for i in members if i is not None)
            assert (row.keep_id, row.group_size, row.kept) == (smallest, len(members), row.doc_id == smallest)
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def exact_content(text: str | None) -> str:
    import re

    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def shingles(text: str) -> set:
    words = WORD.findall(text.translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(sets: dict[int, set]) -> dict[int, int]:
    reach = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and reach[a] > reach[b]:
                    reach[a], changed = reach[b], True
    return reach


def test_near_duplicates(spark, odd_documents):
    got = known(near_dedup.near_duplicates(odd_documents).collect())
    sets = {i: shingles(text) for i, text in texts_by_id().items()}
    expected = components(sets)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), c, i == c) for i, c in expected.items()
    }


def test_near_duplicates_in_a_chain_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    texts = {}
    for group in range(3):
        words = sentence(100 + group, 100).split()
        for step in range(12):
            words[(7 * step) % 100] = f"new{group}x{step}"
            texts[100 * group + (step * 5) % 12] = " ".join(words)
    got = known(near_dedup.near_duplicates(documents(spark, list(texts.items()))).collect())
    assert {i: r.component_id for i, r in got.items()} == components({i: shingles(t) for i, t in texts.items()})


@pytest.mark.parametrize("window,first", [(50, 25), (9, 3)])
def test_repeated_passages(spark, odd_documents, monkeypatch, window, first):
    lengths = substring_dedup.window_lengths(window, first)
    monkeypatch.setattr(substring_dedup, "window_lengths", lambda _: lengths)
    got = known(substring_dedup.remove_repeated_passages(odd_documents, window).collect())
    seen: dict[tuple, int] = {}
    for i, text in sorted(texts_by_id().items()):
        words = WORD.findall(text)
        covered = [False] * len(words)
        for p in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[p : p + window]), i) < i:
                covered[p : p + window] = [True] * window
        kept = " ".join(w for w, c in zip(words, covered) if not c)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(covered)), i
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_token_counts(odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = known(token_counts.token_counts(odd_documents, tokenizer_file("byte_bpe_50k.json")).collect())
    for i, text in texts_by_id().items():
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len(text.encode()), count, count > 1024)


def test_sentencepiece_equals_the_library(odd_documents):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = known(sentencepiece_lattice.encode_documents(odd_documents, sentencepiece_lattice.Pieces.load(path)).collect())
    for i, text in texts_by_id().items():
        assert got[i].ids == model.encode(text), i
        assert got[i].round_trip


def test_unbroken_text_and_rows_without_an_id(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model, pieces = SentencePieceProcessor(model_file=path), sentencepiece_lattice.Pieces.load(path)
    long = ["-" * 100_000, "=-" * 3000, "a" * 5001 + " b", "x" + "é漢" * 900 + "__" * 700, "ab" * 257 + "the" * 200]
    texts = long + [f"{sentence(k, 40)} own{k}" for k in range(20)] + ["", None]
    rows = sentencepiece_lattice.encode_documents(documents(spark, [(None, text) for text in texts * 2]), pieces).collect()
    assert sorted(r.ids for r in rows) == sorted([model.encode(text or "") for text in texts] * 2)
    assert all(r.round_trip for r in rows)
    for text in long + [sentence(1, 5).replace(" ", "")]:
        word = "▁" + text.replace(" ", "▁")
        assert pieces.merge(word) == model.encode(text)


def test_stretches_that_repeat_are_split_once():
    pieces = sentencepiece_lattice.Pieces.load(tokenizer_file("piece_bpe_32k.model"))
    taken = []

    class Split:
        def findall(self, text: str) -> list[str]:
            taken.append(len(text))
            return pieces.split.findall(text)

    texts = [f"{sentence(k % 3, 40)}  \n\n  a▁b ▁ c\td {'-' * 60}\n" for k in range(600)] + ["", " ", "\n", "  \n", "▁"]
    found, counts = sentencepiece_lattice._split(replace(pieces, split=Split()), pa.array(texts, pa.large_string()))
    whole = [pieces.words("▁" + text.replace(" ", "▁")) if text else [] for text in texts]
    assert found.dictionary_decode().to_pylist() == [word for text in whole for word in text]
    assert counts.tolist() == [len(text) for text in whole]
    assert 50 * sum(taken) < sum(map(len, texts))


def test_hashing_many_strings_keeps_little_memory(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    strings = pa.array([f"string {k}" for k in range(400_000)], pa.large_string())
    hashes = words.string_hashes(strings)
    assert len(set(hashes.tolist())) == len(strings)
    assert all(words.string_hashes(strings.slice(k, 1))[0] == hashes[k] for k in range(0, len(strings), 9999))
    assert max(map(len, words._powers.values())) <= words.SLICE_BYTES + 1


def test_each_estimate_joins_the_rows_twice(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(quality_rules, "saved", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or rows)
    shares = ", ".join(f"id / 100 as {name}" for name in quality_rules.SPREADS)
    rows = spark.range(100).selectExpr("'a' as group", "id as n_words", *shares.split(", "))
    assert len(quality_rules.robust_estimates(rows, steps=1).collect()) == 1
    assert [plan.count("Join Inner") for plan in plans] == [2]


def test_quality_counts(odd_documents):
    rows = known(quality_rules.quality_verdicts(odd_documents).collect())
    assert (rows[14].n_words, rows[14].n_repeat_words, rows[14].base_failed, rows[14].kept) == (300, 300, True, False)
    assert (rows[5].n_words, rows[5].base_failed) == (0, True)
    assert rows[13].word_chars == 3000
    assert rows[1].n_repeat_words == 0 and rows[1].kept


def test_repeated_lines_and_outliers(spark):
    texts = [(i, sentence(i, 60 + i % 40)) for i in range(300)]
    texts += [(1000, "\n".join(["a b", "c", "a b", "", "", "c", "c d"] + sentence(5, 30).split())), (1001, " ".join(w + "###" for w in sentence(6, 80).split()))]
    rows = known(quality_rules.quality_verdicts(documents(spark, texts)).collect())
    assert rows[1000].n_dup_lines == 2
    assert rows[1001].n_symbols == 240 and not rows[1001].base_failed and not rows[1001].kept
    assert all(rows[i].kept for i in range(300))


def test_other_sources_leave_a_verdict_alone(spark):
    schema = "doc_id long, text string, lang string, source string"
    own = [(i, sentence(i, 60) + (" ###$$$" * 20 if i % 9 == 0 else ""), "en", "small") for i in range(40)]
    others = [(1000 + i, sentence(i, 30) + " # # #" * 5, "en", "other") for i in range(300)]
    alone, among = [
        {r.doc_id: (r.kept, r.distance) for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, schema)).where("doc_id < 1000").collect()}
        for rows in (own, own + others)
    ]
    assert {i: kept for i, (kept, _) in alone.items()} == {i: kept for i, (kept, _) in among.items()}
    assert all(among[i][1] == pytest.approx(distance) for i, (_, distance) in alone.items() if distance is not None)


def test_mix_reaches_targets(spark):
    texts = [(i, sentence(i, 20)) for i in range(1, 400)]
    rows = mixing.mix_sources(documents(spark, texts), (3, 1, 2))
    named = rows.join(documents(spark, texts).select("doc_id", "source"), "doc_id")
    sources = named.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 40 for r in sources)
    assert rows.where("taken > 2 * size").count() == 0
    assert abs(sum(r.target for r in sources) - 1.5 * 20 * 399) < 1e-6
    assert sorted(rows.collect()) == sorted(mixing.mix_sources(documents(spark, texts), (3, 1, 2)).collect())


def test_classifier_on_held_out_documents(spark):
    documents_ = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    scores = quality_classifier.quality_scores(documents_, quality_classifier.fit(documents_, labels, sample=1500))
    judged = scores.where("held_out").join(labels, "doc_id")
    assert judged.where("predicted = quality").count() >= 0.95 * judged.count()


def test_licenses(spark):
    mit = dict(license_scan.LICENSES[:1])["MIT"]
    texts = [(1, "Copyright (c) 2020 Someone\n\n" + mit.replace("\n", " \r\n  ").upper()), (2, "Some text.\nReleased under the MIT licence!\nMore."), (3, mit + " changed"), (4, None)]
    rows = known(license_scan.scan_licenses(documents(spark, texts)).collect())
    assert [(rows[i].license, rows[i].notices) for i in (1, 2, 3, 4)] == [("MIT", []), (None, ["MIT"]), (None, []), (None, [])]


def test_whole_license_files_and_wrapped_headers(spark):
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    gnu = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
"""
    tag = "// SPDX-License-Identifier: "
    stating = {apache: ["Apache-2.0"], gnu: ["GPL-3.0-or-later"], tag + "BSD-3-Clause": ["BSD-3-Clause"], tag + "GPL-2.0+ OR MIT": ["GPL-2.0-or-later", "MIT"]}
    mit = dict(license_scan.LICENSES[:1])["MIT"]
    whole = [("MIT", "MIT License\n\nCopyright (c) 2020 Someone\nAll rights reserved.\n\n" + mit)]
    folder = Path(license_scan.__file__).parent / "licenses"
    whole += [(file.parent.name, file.read_text()) for file in sorted(folder.glob("*/*.txt"))]
    bsd = (folder / "BSD-3-Clause" / "1.txt").read_text()
    whole.append(("BSD-3-Clause", "BSD 3-Clause License\n\n" + bsd.replace("the University", "Some Company").replace("REGENTS", "COPYRIGHT HOLDERS")))
    whole.append(("Apache-2.0", (folder / "Apache-2.0" / "1.txt").read_text().replace("[yyyy] [name of copyright owner]", "2020 Someone")))
    texts = [text for _, text in whole] + [f"First line.\n{text}\nLast line." for text in stating]
    rows = known(license_scan.scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    assert [rows[i].license for i in range(len(whole))] == [name for name, _ in whole]
    assert [rows[len(whole) + i].notices for i in range(len(stating))] == list(stating.values())
    assert {name for name, _ in whole} > {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "CC0-1.0", "CC-BY-SA-4.0"}


def test_speakers_over_blocks(spark, monkeypatch):
    # Made-up chat turns; every fourth turn has no marker.
    turns = [(c, t, ["user", "assistant"][t % 2]) for c in range(6) for t in range(20)]
    lines = [
        (c, 2 * t + k, ("" if k or t % 4 == 3 else ["Q: ", "A: "][t % 2]) + sentence(t + c, 5 if role == "user" else 40), role, k == 0)
        for c, t, role in turns for k in range(1 + t % 2)
    ]
    table = spark.createDataFrame(lines, "conv_id long, line_no long, line string, role string, opens_turn boolean")
    model = transcripts.fit_speakers(table)
    whole = sorted(transcripts.format_transcripts(table.drop("role", "opens_turn"), model).collect())
    monkeypatch.setattr(transcripts, "BLOCK", 8)
    assert sorted(transcripts.format_transcripts(table.drop("role", "opens_turn"), model).collect()) == whole
    roles = {(c, n): role for c, n, _, role, _ in lines}
    assert sum(r.role == roles[r.conv_id, r.line_no] for r in whole) >= 0.95 * len(whole)
    text = "".join(r.rendered for r in whole if r.conv_id == 0)
    assert text.startswith("<|im_start|>user\n") and text.endswith("<|im_end|>\n") and "Q: " not in text


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pieces = sentencepiece_lattice.Pieces.load(tokenizer_file("piece_bpe_32k.model"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        exact_dedup.exact_duplicates(empty),
        near_dedup.near_duplicates(empty),
        substring_dedup.remove_repeated_passages(empty),
        token_counts.token_counts(empty, tokenizer_file("byte_bpe_50k.json")),
        sentencepiece_lattice.encode_documents(empty, pieces),
        quality_rules.quality_verdicts(empty),
        mixing.mix_sources(empty),
        quality_classifier.quality_scores(empty, quality_classifier.fit(empty, labels)),
        license_scan.scan_licenses(empty),
        transcripts.format_transcripts(empty.select(F.col("doc_id").alias("conv_id"), F.col("doc_id").alias("line_no"), F.col("text").alias("line")), transcripts.fit_speakers(spark.createDataFrame([], "conv_id long, line_no long, line string, role string, opens_turn boolean"))),
    ):
        assert result.collect() == []
