"""Quality rules: text statistics that lie far from what their language and source usually have."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.tables import map_texts, saved
from stakelens.llm.words import byte_sums, mix, range_hashes, split_words, window_hashes, window_starts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SALTS = 32

# The statistics of a text that are compared, and for each the spread that is
# ordinary in any group of texts however alike the rest of the group is.
SPREADS = {"word_length": 0.6, "symbols": 0.05, "capitals": 0.05, "punctuation": 0.05, "repeats": 0.1, "line_repeats": 0.2}

# Pairs of statistics, each once: products and precisions are the same both ways round.
PAIRS = list(combinations_with_replacement(range(len(SPREADS)), 2))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of a slice of texts; words are runs of anything but ASCII white space."""
    words = split_words(texts)
    data = words.data
    sums = byte_sums(words)
    counts = words.counts

    def table(characters: bytes) -> np.ndarray:
        marks = np.zeros(256, dtype=bool)
        marks[list(characters)] = True
        return marks[data]

    punctuation = bytes(c for c in range(33, 127) if not chr(c).isalnum())

    # Words inside windows that the text holds more than once.
    windows = window_hashes(range_hashes(sums, words.starts, words.ends), REPEAT_WINDOW)
    inside = np.flatnonzero(window_starts(words.first, REPEAT_WINDOW)[: len(windows)])
    text_keys = mix(np.arange(1, len(counts) + 1, dtype=np.uint64))
    keys = windows[inside] ^ np.repeat(text_keys, counts)[inside]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words.starts) + 1, dtype=np.int32)
    covered[inside[repeated]] += 1
    np.add.at(covered, inside[repeated] + REPEAT_WINDOW, -1)

    # Lines with a word that equal an earlier line of the text.
    starts = np.union1d(words.bounds[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 10)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(words.bounds, starts, side="right") - 1
    lines = range_hashes(sums, starts, ends) ^ text_keys[text]
    order = np.argsort(lines)
    again = order[1:][lines[order][1:] == lines[order][:-1]]

    return {
        "n_words": counts,
        "word_chars": words.bytes_where(words.solid & ((data & 0xC0) != 0x80)),
        "n_symbols": words.bytes_where(table(SYMBOLS)),
        "n_dup_lines": np.bincount(text[again], minlength=len(counts)),
        "n_repeat_words": words.words_where(np.cumsum(covered[:-1]) > 0),
        "n_capitals": words.bytes_where((data >= 65) & (data <= 90)),
        "n_punctuation": words.bytes_where(table(punctuation)),
        "n_lines": np.bincount(text, minlength=len(counts)),
    }


STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_punctuation long, n_lines long"


def _shares() -> dict[str, Column]:
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "punctuation": F.sqrt(F.col("n_punctuation") / chars),
        "repeats": F.col("n_repeat_words") / words,
        "line_repeats": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def _distance(centre: str, precision: str) -> Column:
    """Squared Mahalanobis distance; short texts vary more, so their deviations count less."""
    off = [F.col(name) - F.col(centre)[i] for i, name in enumerate(SPREADS)]
    total = sum((off[i] * off[j] * F.col(precision)[k] for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))
    return total * F.col("n_words") / (F.col("n_words") + 50)


def _precisions(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn sums and sums of products of each group into its centre and inverse covariance.

    The latter is given by ``PAIRS``; a pair of two statistics stands for both its entries.
    """
    floor = np.diag(np.square(list(SPREADS.values())))
    rows, columns = np.array(PAIRS).T
    for frame in groups:
        centres, precisions = [], []
        for count, sums, products in zip(frame["count"], frame["sums"], frame["products"]):
            centre = np.asarray(sums) / count
            spread = np.zeros_like(floor)
            spread[rows, columns] = spread[columns, rows] = np.asarray(products) / count
            inverse = np.linalg.inv(spread - np.outer(centre, centre) + floor)
            centres.append(centre.tolist())
            precisions.append((inverse[rows, columns] * np.where(rows == columns, 1, 2)).tolist())
        yield pd.DataFrame({"group": frame["group"], "centre": centres, "precision": precisions})


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row to the row of its group; a group's rows are spread over ``SALTS`` tasks."""
    spread = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(spread, ["group", "salt"])


def robust_estimates(rows: DataFrame, share: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``group``: ``group, centre, precision``.

    Starts from the medians and repeats the concentration step: measure all
    rows, take the nearest ``share`` of each group, estimate again. Only sums
    over groups are gathered, so a group may have any number of rows.
    """
    names = list(SPREADS)
    diagonal = [F.lit(1 / SPREADS[names[i]] ** 2 if i == j else 0.0) for i, j in PAIRS]
    estimates = rows.groupBy("group").agg(
        F.array(*[F.percentile_approx(name, 0.5, 1000) for name in names]).alias("centre"),
        F.array(*diagonal).alias("precision"),
    )
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*names), F.lit(SALTS)).cast("int"))
    distance = _distance("centre", "precision")
    for _ in range(steps):
        limits = _with_group(salted, estimates).groupBy("group").agg(
            F.first("centre").alias("centre"), F.first("precision").alias("precision"),
            F.percentile_approx(distance, share, 1000).alias("limit"),
        )
        nearest = _with_group(salted, limits).where(distance <= F.col("limit"))
        sums = nearest.groupBy("group").agg(
            F.count(F.lit(1)).alias("count"),
            F.array(*[F.sum(name) for name in names]).alias("sums"),
            F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in PAIRS]).alias("products"),
        )
        estimates = saved(sums.mapInPandas(_precisions, "group string, centre array<double>, precision array<double>"))
    return estimates


def quality_verdicts(documents: DataFrame, cutoff: float = 20.0) -> DataFrame:
    """Judge every document by its whole text.

    A text fails at once with fewer than 10 words, or if over 20% of its words
    lie in 5-word windows that it holds more than once. The others are
    compared with their language and source: a text whose statistics lie
    beyond ``cutoff`` (squared Mahalanobis distance from the robust centre) is
    an outlier. Each language and source has estimates of its own, however
    few texts it has, so a verdict doesn't depend on other sources. Ordinary
    spreads are added to those of the group; the texts of a small group so are
    outliers only if they are far apart.

    Returns one row per row of ``documents``: ``doc_id``, the counts,
    ``base_failed``, ``distance`` (null if base_failed) and ``kept``. A null
    or empty text has no words and fails. Null languages and sources form
    groups like any other; rows that repeat a doc_id are judged each on its
    own. Other columns are ignored; an empty table gives an empty result.
    """
    group = F.concat_ws("\n", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in ("lang", "source")])
    rows = documents.select("doc_id", group.alias("group"), F.col("text").cast("string").alias("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = saved(map_texts(rows, text_statistics, STATISTICS).withColumn("base_failed", failed))
    judged = counted.withColumns(_shares())
    estimates = robust_estimates(judged.where("not base_failed").select("group", "n_words", *SPREADS))
    return (
        judged.join(estimates, "group", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), _distance("centre", "precision")))
        .withColumn("kept", F.coalesce(~F.col("base_failed") & (F.col("distance") <= cutoff), F.lit(False)))
    )


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
