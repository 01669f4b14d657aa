"""Hard negatives: items of another label that score almost as high with an anchor as its positives.

Anchors meet all items in blocks. Within a block the anchors hang in a
spanning tree of short edges. An item's score with a child anchor differs from
that with its parent by at most the length of the edge times the length of the
item, so only items whose bounds reach into the wanted window are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakelens.llm.tables import saved

# Items and anchors of a block, about.
ITEMS, ANCHORS = 8192, 512


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of an Arrow list column, filled up with zeros to the longest or to ``width``."""
    column = vectors.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten(), np.float64)
    width = max(width, int(sizes.max(initial=0)))
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def spanning_tree(vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Prim's tree of least total length from row 0: ``(row, parent, length of the edge)``, parents first."""
    nearest = np.full(len(vectors), np.inf)
    parent = np.zeros(len(vectors), np.int64)
    left = np.ones(len(vectors), bool)
    row = 0
    for _ in range(len(vectors)):
        yield row, int(parent[row]), float(nearest[row])
        left[row] = False
        far = np.sqrt(((vectors - vectors[row]) ** 2).sum(axis=1))
        closer = left & (far < nearest)
        nearest[closer], parent[closer] = far[closer], row
        row = int(np.where(left, nearest, np.inf).argmin())


def tree_scores(
    anchors: np.ndarray, items: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the items that may be wanted, with their scores: ``(anchor, item places, scores)``.

    ``wanted`` gets an anchor with a lower and an upper bound for each item's
    score and tells which items to score. The bounds of the others are handed
    on to the children, wider by each edge.
    """
    lengths = np.sqrt((items**2).sum(axis=1)) * (1 + 1e-9)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    tree = list(spanning_tree(anchors))
    children = np.bincount([parent for _, parent, _ in tree[1:]], minlength=len(anchors))
    for row, parent, edge in tree:
        if row == parent or not bounds:
            low = high = items @ anchors[row]
            places = np.flatnonzero(wanted(row, low, high))
        else:
            slack = edge * (1 + 1e-9) * lengths
            low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            places = np.flatnonzero(wanted(row, low, high))
            low[places] = high[places] = items[places] @ anchors[row]
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        if children[row]:
            bounds[row] = low, high
        yield row, places, low[places]


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` by falling score, then id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:count]]


def _rows(names: list[str], parts: list[tuple]) -> pa.Table:
    columns = [np.concatenate([np.broadcast_to(part[k], len(part[-1])) for part in parts]) if parts else np.zeros(0) for k in range(len(names))]
    return pa.table({name: pa.array(column.astype(np.int64)) for name, column in zip(names, columns)})


def _positives(count: int):
    def run(anchors: pa.Table, items: pa.Table) -> pa.Table:
        parts = []
        if len(anchors) and len(items):
            vectors = _matrix(items["vector"])
            base = _matrix(anchors["vector"], vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, base.shape[1] - vectors.shape[1])))
            ids, labels, own, own_label = (np.asarray(t[c]) for t, c in ((items, "id"), (items, "label"), (anchors, "id"), (anchors, "label")))

            def wanted(row: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == own_label[row]) & (ids != own[row])
                if same.sum() > count:
                    return same & (high >= np.partition(low[same], -count)[-count])
                return same

            for row, places, scores in tree_scores(base, vectors, wanted):
                best = _first(scores, ids[places], count)
                parts.append((own[row], scores[best], ids[places][best]))
        return _rows(["anchor_id", "positive_score", "positive_id"], parts)

    return run


def _negatives(count: int, least: int, most: int):
    def run(anchors: pa.Table, items: pa.Table) -> pa.Table:
        parts = []
        if len(anchors) and len(items):
            vectors = _matrix(items["vector"])
            base = _matrix(anchors["vector"], vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, base.shape[1] - vectors.shape[1])))
            ids, labels, own, own_label = (np.asarray(t[c]) for t, c in ((items, "id"), (items, "label"), (anchors, "id"), (anchors, "label")))
            positives = [np.array(scores, np.float64) for scores in anchors["positives"].to_pylist()]

            def wanted(row: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                bottom, top = least * positives[row], most * positives[row]
                reach = [(100 * high >= a) & (100 * low <= b) for a, b in zip(bottom, top) if a <= b]
                return (labels != own_label[row]) & np.any(reach, axis=0) if reach else np.zeros(len(ids), bool)

            for row, places, scores in tree_scores(base, vectors, wanted):
                for positive in positives[row]:
                    inside = np.flatnonzero((100 * scores >= least * positive) & (100 * scores <= most * positive))
                    best = inside[_first(scores[inside], ids[places][inside], count)]
                    parts.append((own[row], positive, scores[best], ids[places][best]))
        return _rows(["anchor_id", "positive_score", "negative_score", "negative_id"], parts)

    return run


def _first_rows(rows: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    items: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """The best-scoring items of other labels within ``least`` to ``most`` per cent of a positive's score.

    ``items`` has ``id long, label long, vector array<double>`` with whole
    numbers, whose inner products stay below 2^53; ``anchors`` has the ``id``
    of those to mine for. A score is the inner product with the anchor; equal
    scores go by the smaller id. The positives of an anchor are the
    best-scoring other items of its label.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, with ``rank`` from 1 for each anchor and positive.
    Items with a null id, label or vector, or with a component that is null
    or not finite, take no part. Of rows that repeat an id the one with the
    smallest label and vector counts. Shorter vectors are filled up with
    zeros. Anchors without positives, or positives without negatives in the
    window, give no rows, and so do empty tables. Other columns are ignored.
    """
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = items.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(~broken)
    known = saved(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("item")).select("id", "item.*"))
    chosen = saved(known.join(anchors.select("id").distinct(), "id", "left_semi"))
    item_blocks, anchor_blocks = known.count() // ITEMS + 1, chosen.count() // ANCHORS + 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row once for every block of the other side."""
        number = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")
        return rows.withColumn(own, number).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def meet(rows: DataFrame, function, made: str) -> DataFrame:
        left = dealt(rows, "anchors", anchor_blocks, "items", item_blocks).groupBy("anchors", "items")
        right = dealt(known, "items", item_blocks, "anchors", anchor_blocks).groupBy("anchors", "items")
        return left.cogroup(right).applyInArrow(function, made)

    found = meet(chosen, _positives(positives), "anchor_id long, positive_score long, positive_id long")
    best = saved(_first_rows(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives"))
    mined = meet(
        chosen.join(windows, "id"), _negatives(negatives, least, most),
        "anchor_id long, positive_score long, negative_score long, negative_id long",
    )
    ranked = _first_rows(mined, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
