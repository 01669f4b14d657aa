"""Stages of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stakelens.llm.mixing import mix_sources
from tests.llm.texts import documents, sentence


def test_mix_takes_documents_without_an_id(spark):
    docs = documents(spark, [(i if i % 3 else None, sentence(i, 20)) for i in range(1, 200)])
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(row.doc_id is None for row in mixed.collect())
    planned = Counter()
    for row in mix_sources(docs).collect():
        planned[row.doc_id is None] += row.copies
    assert taken == planned and taken[True] > 0


def test_the_order_of_the_mix_reaches_the_encoded_corpus(spark, tmp_path):
    rows = [(i, sentence(i, 20), "en", f"s{min(i % 10, 3)}") for i in range(1, 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plan = {r.doc_id: r for r in mix_sources(docs).collect()}
    corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("position").collect()
    order = [r.doc_id for r in encoded]
    assert Counter(order) == Counter({i: r.copies for i, r in plan.items() if r.copies})
    # Until the first source runs out, each stretch has the sources in their target shares.
    total = sum({s: plan[i].target for i, _, _, s in rows}.values())
    source = {i: (s, plan[i].target / total) for i, _, _, s in rows}
    for start in range(0, 1500, 300):
        stretch = Counter(source[i] for i in order[start : start + 300])
        assert len(stretch) == 4 and all(abs(n / 300 - share) < 0.03 for (_, share), n in stretch.items())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_and_mix_stages_take_odd_rows(spark, tmp_path, name, stage):
    # The texts are made up for the test; the extra columns bear names that the stages use themselves.
    text = "the river carries boats past the old mill while children watch from the bridge and wave at them"
    rows = [(1, text), (1, text), (2, text), (3, None), (4, ""), (5, f"{text} again"), (None, text), (None, None), (6, text.replace("river", "canal"))]
    schema = "doc_id long, text string, source string, lang string, kept boolean, place long, copies int"
    made = [(key, body, "web", "en", False, 7, 3) for key, body in rows]
    for folder, part in (("some", made), ("none", [])):
        path = str(tmp_path / folder)
        spark.createDataFrame(part, schema).write.parquet(path)
        docs = spark.read.parquet(path)
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        found = {tuple(r) for r in result.collect()}
        assert found <= set(made)
        assert bool(found) == bool(part)
