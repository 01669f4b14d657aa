"""Near duplicates: MinHash signatures joined by their Hamming distance, links confirmed on full shingle sets.

A text's signature is the low 16 bits of 64 minimum hashes of its shingle
set. Two sets of similarity 0.75 differ in 16 of the 64 places on average; 31
or fewer differ but for about one pair in 100,000. The signature is cut into
16 chunks of 4 places, so of at most 31 differences some chunk has at most
one. Leaving out each place of each chunk in turn gives 64 keys of 3 places,
and every pair of signatures within the distance shares one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.tables import map_texts, saved
from stakelens.llm.words import mix, split_words, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 75  # per cent
PLACES = 64
CHUNK = 4
MOST_DIFFERENT = 2 * (PLACES // CHUNK) - 1

# Members of a key are compared in blocks of this many, pairs of blocks being
# dealt to different tasks; small keys are handed over together, about
# BUCKET rows at a time.
BLOCK = 512
BUCKET = 1024

_MULTIPLIERS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice."""
    words = split_words(texts)
    hashes = word_hashes(words, lower=True)
    shingles = window_hashes(hashes, SHINGLE)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= SHINGLE:
            yield np.unique(shingles[start : end - SHINGLE + 1])
        elif end > start:
            whole = hashes[start]
            for value in hashes[start + 1 : end]:
                whole = mix(np.array([whole ^ (value << np.uint64(1))]))[0]
            yield np.array([whole], dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (least >> np.uint64(20)).astype("<u2").tobytes()


def signatures(texts: pa.Array) -> dict[str, list]:
    """Set size, signature and a 128-bit name of each text's shingle set."""
    made: dict[str, list] = {"n_shingles": [], "signature": [], "set_id": []}
    for shingles in shingle_sets(texts):
        made["n_shingles"].append(len(shingles))
        made["signature"].append(_signature(shingles))
        sums = np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5BF03635)).sum()], dtype=np.uint64)
        made["set_id"].append(sums.tobytes())
    return made


def _keys() -> Column:
    """The keys of a signature: each chunk, leaving out each of its places."""
    keys = []
    for slot in range(PLACES):
        chunk, out = slot // CHUNK * CHUNK, slot % CHUNK
        left = F.substring("signature", 2 * chunk + 1, 2 * out)
        right = F.substring("signature", 2 * (chunk + out + 1) + 1, 2 * (CHUNK - 1 - out))
        keys.append(F.struct(F.lit(slot).alias("slot"), F.xxhash64(F.lit(slot), left, right).alias("key")))
    return F.array(*keys)


def _similar(left: np.ndarray, right: np.ndarray) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= SIMILARITY * (len(left) + len(right) - shared)


def _confirm(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        sets = zip(batch.column("left_set").to_pylist(), batch.column("right_set").to_pylist())
        linked = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in sets]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _close_pairs(signature: np.ndarray, sizes: np.ndarray, group: np.ndarray, slot: int, row: int, others: np.ndarray) -> np.ndarray:
    """Which ``others`` may be linked with ``row``, belong to another group, and share no earlier key with it."""
    least, most = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
    others = others[(group[others] != group[row]) & (100 * least >= SIMILARITY * most)]
    same = signature[others] == signature[row]
    near = PLACES - same.sum(axis=1) <= MOST_DIFFERENT
    others, same = others[near], same[near]
    if not len(others):
        return others
    chunks = same.reshape(len(others), PLACES // CHUNK, CHUNK)
    short = chunks.sum(axis=2)
    # The key that leaves out a place is shared if the other places of the chunk are.
    shared = ((short[:, :, None] - chunks) == CHUNK - 1).reshape(len(others), PLACES)
    return others[shared.argmax(axis=1) == slot]


def _possible_links(frame: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of sorted block pairs, each with the rows of its pair of blocks that it may be linked with."""
    signature = np.frombuffer(b"".join(frame["signature"]), dtype="<u2").reshape(len(frame), PLACES)
    sizes, group, block, slot, first, second = (
        frame[name].to_numpy() for name in ("n_shingles", "group", "block", "slot", "first_block", "second_block")
    )
    new = (frame[_BLOCKS].to_numpy()[1:] != frame[_BLOCKS].to_numpy()[:-1]).any(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(frame)]])
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start < 2:
            continue
        places = np.arange(start, end)
        for row in places:
            if first[row] == second[row]:
                others = places[row - start + 1 :]
            elif block[row] == first[row]:
                others = places[block[start:end] != block[row]]
            else:
                continue
            close = _close_pairs(signature, sizes, group, slot[row], row, others)
            if len(close):
                yield row, close


def _rows_with_partner(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(_BLOCKS, ignore_index=True)
    found = np.zeros(len(frame), dtype=bool)
    for row, close in _possible_links(frame):
        found[row] = True
        found[close] = True
    return frame.loc[found, PAIRED]


def _links_in_blocks(frame: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between groups; those that join nothing new among these rows are left out."""
    frame = frame.sort_values(_BLOCKS, ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
    ids, group = frame["doc_id"].to_numpy(), frame["group"].to_numpy().copy()
    links = []
    for row, close in _possible_links(frame):
        for other in close:
            if group[row] != group[other] and _similar(sets[row], sets[other]):
                links.append((ids[row], ids[other]))
                group[group == group[other]] = group[row]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


PAIRED = ["bucket", "key", "slot", "first_block", "second_block", "block", "doc_id", "group", "n_shingles", "signature"]
_PAIRED_TYPES = "bucket int, key long, slot int, first_block int, second_block int, block int, doc_id long, group long, n_shingles long, signature binary"
_BLOCKS = ["key", "slot", "first_block", "second_block"]


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``doc_id, component_id``.

    Every round points all neighbours of an id at the smallest among them and
    follows the pointers once more, so chains shorten by half each time; it
    ends when no pointer changes.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("doc_id") == F.col("a"), "left").select(
            "doc_id", F.col("label").alias("old"), F.least("label", "near").alias("lower")
        )
        ahead = lower.select(F.col("doc_id").alias("lower"), F.col("lower").alias("ahead"))
        stepped = saved(lower.join(ahead, "lower", "left").select("doc_id", "old", F.least("lower", "ahead").alias("label")))
        labels = stepped.select("doc_id", "label")
        if stepped.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component_id")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a similarity of 0.75 or more.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of one to four words has one shingle, the whole; a null text or one
    without words has none and is linked with nothing.

    Texts with equal sets are one from the start. Each of the others is first
    compared with the smallest document of every key it has, which settles
    large groups with few comparisons. Keys whose members are then still in
    different groups are compared completely, in pairs of blocks, so no link
    between groups is missed and none is stored that joins nothing new.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links, itself
    included) and ``kept`` (doc_id = component_id). A row without a doc_id is
    linked with nothing, has a null component_id and is kept. Rows that repeat
    a doc_id are one document of the group. Other columns are ignored; an
    empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    profiles = saved(map_texts(texts, signatures, "n_shingles long, signature binary, set_id binary"))
    named = profiles.where("doc_id is not null and n_shingles > 0")
    copies = named.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    singles = named.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("row")).select("row.*")

    keyed = singles.select("doc_id", F.explode(_keys()).alias("slot")).select("doc_id", "slot.slot", "slot.key")
    centres = keyed.groupBy("slot", "key").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = saved(keyed.join(centres, ["slot", "key"]))

    wanted = members.select("doc_id").distinct()
    sets = saved(
        map_texts(
            texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]),
            lambda part: {"shingles": [shingles.tobytes() for shingles in shingle_sets(part)]},
            "shingles binary",
        )
    )
    known = singles.join(wanted, "doc_id")

    def side(name: str, signature: str, size: str) -> DataFrame:
        return known.select(F.col("doc_id").alias(name), F.col("signature").alias(signature), F.col("n_shingles").alias(size))

    # Each document with the smallest document of its keys.
    symbols = [F.when(F.substring("left", 2 * i + 1, 2) != F.substring("right", 2 * i + 1, 2), 1).otherwise(0) for i in range(PLACES)]
    near = (
        members.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
        .join(side("a", "left", "left_size"), "a")
        .join(side("b", "right", "right_size"), "b")
        .where(100 * F.least("left_size", "right_size") >= SIMILARITY * F.greatest("left_size", "right_size"))
        .where(reduce(Column.__add__, symbols) <= MOST_DIFFERENT)
        .select("a", "b")
    )
    with_sets = near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set")), "b"
    )
    star = saved(with_sets.mapInArrow(_confirm, "a long, b long"))
    groups = components(star)

    # Keys that still hold several groups, in pairs of blocks.
    grouped = members.join(groups, "doc_id", "left").select(
        "slot", "key", "doc_id", "members", F.coalesce("component_id", "doc_id").alias("group")
    )
    mixed = grouped.groupBy("slot", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.col("block")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(own, i).alias("first_block"), F.greatest(own, i).alias("second_block"))))
    open_rows = (
        grouped.join(mixed.select("slot", "key"), ["slot", "key"])
        .join(singles, "doc_id")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("pair", pair)
        .select("key", "slot", "pair.first_block", "pair.second_block", "block", "doc_id", "group", "n_shingles", "signature")
        .withColumn("bucket", F.pmod(F.xxhash64(*_BLOCKS), F.lit(members.count() // BUCKET + 1)).cast("int"))
    )
    paired = saved(open_rows.groupBy("bucket").applyInPandas(_rows_with_partner, _PAIRED_TYPES))
    rest = paired.join(sets, "doc_id").groupBy("bucket").applyInPandas(_links_in_blocks, "a long, b long")
    joined = components(star.union(rest))

    reached = copies.join(joined.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return (
        profiles.join(reached, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
