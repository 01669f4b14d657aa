"""Remove passages that an earlier document already has, found by windows of doubling length."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.tables import map_texts, saved
from stakelens.llm.words import split_words, window_hashes, window_starts, word_hashes


def window_lengths(window: int, first: int = 25) -> list[int]:
    """The lengths at which windows are compared: ``first``, doubled until ``window`` is reached."""
    lengths = [min(first, (window + 1) // 2)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _per_text(values: np.ndarray, text: np.ndarray, texts: int) -> list[np.ndarray]:
    bounds = np.searchsorted(text, np.arange(texts + 1))
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _profiles(lengths: list[int]):
    """Word count, digest of the word sequence and the anchors of each text.

    A window of the second length is anchored at the least hash among the
    windows of the first length inside it. Equal windows have equal anchors,
    so it is enough to look for repeats among anchors, about one word in
    thirteen.
    """
    first, second = lengths[:2]

    def run(texts: pa.Array) -> dict[str, list]:
        words = split_words(texts)
        hashes = window_hashes(word_hashes(words), first)
        inside = second - first + 1
        anchors = [np.zeros(0, np.uint64)] * len(texts)
        if len(hashes) >= inside:
            least = np.lib.stride_tricks.sliding_window_view(hashes, inside).min(axis=1)
            whole = window_starts(words.first, second)[: len(least)]
            anchors = _per_text(least[whole], words.text_of_word()[: len(least)][whole], len(texts))
        data = words.data.tobytes()
        digests = [sha256(b" ".join(data[a:b].split())).hexdigest() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        return {"n_words": words.counts, "words_sha256": digests, "hits": [x.view(np.int64) for x in anchors]}

    return run


def _covered_windows(text: pa.Array, hits: np.ndarray, length: int, longer: int, sampled: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``longer`` words that may repeat, since their windows of ``length`` words do."""
    words = split_words(text)
    hashes = word_hashes(words)
    short, long = window_hashes(hashes, length), window_hashes(hashes, longer)
    if not len(long):
        return long, long
    hit = np.isin(short, hits)
    if sampled:
        sums = np.concatenate([[0], np.cumsum(hit)])
        possible = sums[longer - length + 1 :][: len(long)] > sums[: len(long)]
    else:
        possible = hit[: len(long)] & hit[longer - length :][: len(long)]
    check = window_hashes(word_hashes(words, seed=1), longer)
    found, first = np.unique(long[possible], return_index=True)
    return found, check[possible][first]


def _extend(length: int, longer: int, sampled: bool):
    def run(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.large_string())
            for row in range(len(batch)):
                hits = np.asarray(batch.column("hits")[row].values).view(np.uint64)
                found, check = _covered_windows(texts.slice(row, 1), hits, length, longer, sampled)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), ids[row].as_py(), np.int64)), pa.array(found.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32))],
                    names=["doc_id", "hash", "check"],
                )

    return run


def _without(window: int):
    """Drop the words that windows with the given hashes cover."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            removed, digests = [], []
            for row in range(len(batch)):
                words = split_words(texts.slice(row, 1))
                hashes = window_hashes(word_hashes(words), window)
                starts = np.flatnonzero(np.isin(hashes, np.asarray(batch.column("hits")[row].values).view(np.uint64)))
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                change[starts] += 1
                change[starts + window] -= 1
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                data = words.data.tobytes()
                removed.append(len(words.starts) - len(kept))
                digests.append(sha256(b" ".join([data[words.starts[i] : words.ends[i]] for i in kept])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "removed", "digest"],
            )

    return run


def _repeated(windows: DataFrame, keys: list[str], last: bool) -> DataFrame:
    """For each document its windows that repeat; at the last length those that a smaller doc_id has too."""
    shared = windows.groupBy(*keys).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    found = windows.join(shared, keys)
    if last:
        found = found.where("low < doc_id")
    return found.groupBy("doc_id").agg(F.collect_list("hash").alias("hits"))


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also stand in a document with a smaller doc_id.

    Windows of one length that repeat in different documents are the only
    ones extended to twice the length, until the window is reached or none is
    left. Documents with the same words are compared once; all but the first
    lose every word if they have a whole window.

    Words are runs of anything but ASCII white space and are compared
    unchanged. Returns one row per row of ``documents``: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words joined by
    single spaces. Null and empty texts have no words. A row without a doc_id
    keeps its words and takes none from others. Rows that repeat a doc_id
    should have its text; they get the same result. Other columns are
    ignored; an empty table gives an empty result.
    """
    lengths = window_lengths(window)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    profiles = saved(map_texts(texts, _profiles(lengths), "n_words long, words_sha256 string, hits array<long>"))
    firsts = profiles.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"))
    known = profiles.join(firsts, "words_sha256")

    anchors = known.where("doc_id = first_id and size(hits) > 0").select("doc_id", F.explode("hits").alias("hash"))
    hits = _repeated(anchors, ["hash"], last=False)
    rows = saved(texts.join(hits, "doc_id"))
    for step, (length, longer) in enumerate(zip(lengths[:-1], lengths[1:])):
        windows = rows.mapInArrow(_extend(length, longer, sampled=step == 0), "doc_id long, hash long, check int")
        hits = _repeated(windows, ["hash", "check"], last=longer == window)
        rows = saved(rows.drop("hits").join(hits, "doc_id"))
        if longer < window and rows.isEmpty():
            break
    changed = rows.mapInArrow(_without(window), "doc_id long, removed long, digest string").dropDuplicates(["doc_id"])

    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    return known.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("digest", "words_sha256")).alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document of the ``documents`` table without passages of 50 words seen before."""
    return remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
