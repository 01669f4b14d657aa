"""Find passages that repeat themselves: runs of words with a period, such as a line printed again and again.

A text's runs come from the longest common extensions of its suffixes. Suffix
trees of the words and of the reversed words give each extension as the depth
of a lowest common ancestor. The longest Lyndon word that begins at a place is
the root of a run that can hold it, in one of two orders of the words; its
extension to both sides is the run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.tables import map_texts
from stakelens.llm.words import Words, mix, split_words, window_hashes, window_starts, word_hashes

# A run has at least this many words, and this many times its period.
LEAST_WORDS = 24
LEAST_PERIODS = 3


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive numbers, with an Euler tour for lowest common ancestors."""

    def __init__(self, sequence: list[int], symbols: int):
        self.text = [*sequence, 0]  # 0 ends the sequence and is the smallest
        self.symbols = symbols + 1
        self._build()
        self.tour, self.visits, self.ranks = self._walk(smallest_first=True)

    def _build(self) -> None:
        text, symbols, size = self.text, self.symbols, len(self.text)
        self.start, self.end, self.children = start, end, children = [0], [0], {}
        link = [0]
        node = edge = length = waiting = 0  # where the longest suffix stands that isn't a leaf yet
        for place, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = place
                key = node * symbols + text[edge]
                below = children.get(key)
                if below is None:
                    children[key] = len(start)
                    start.append(place), end.append(size), link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[below]
                    span = end[below] - first
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(start)
                    start.append(first), end.append(first + length), link.append(0)
                    start.append(place), end.append(size), link.append(0)
                    start[below] = first + length
                    children[key] = fork
                    children[fork * symbols + symbol] = fork + 1
                    children[fork * symbols + text[first + length]] = below
                    if unlinked:
                        link[unlinked] = fork
                    unlinked = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - waiting + 1

    def _walk(self, smallest_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Depths along the Euler tour, where each suffix stands in it, and the rank of each suffix.

        With ``smallest_first`` false the order of the symbols is reversed,
        but for the end of the sequence.
        """
        size = len(self.text)
        keys = np.fromiter(self.children, np.int64, len(self.children))
        below = np.fromiter(self.children.values(), np.int64, len(keys))
        parent, symbol = keys // self.symbols, keys % self.symbols
        order = np.lexsort((-symbol if smallest_first else np.where(symbol > 0, symbol, self.symbols), parent))
        bounds = np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()
        below = below[order].tolist()
        length = (np.array(self.end) - np.array(self.start)).tolist()
        depth = [0] * len(length)
        tour, visits, leaves = [], [0] * size, []
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:  # back from a child
                tour.append(depth[~node])
                continue
            here = depth[node]
            first, last = bounds[node], bounds[node + 1]
            if first == last:
                visits[size - here] = len(tour)
                leaves.append(size - here)
            tour.append(here)
            for child in below[first:last]:  # the last comes off the stack first
                depth[child] = here + length[child]
                stack.append(~node)
                stack.append(child)
        ranks = np.empty(size, np.int64)
        ranks[leaves] = np.arange(size)
        return np.array(tour, np.int32), np.array(visits), ranks

    def reversed_ranks(self) -> np.ndarray:
        """Ranks of the suffixes when the order of the symbols is reversed."""
        return self._walk(smallest_first=False)[2]

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How far the suffixes at ``left`` and ``right`` agree: the least depth between their visits.

        The minima over stretches of 1, 2, 4, ... steps are made one after the
        other, so memory stays in proportion to the text.
        """
        a, b = self.visits[left], self.visits[right]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a + 1)[1] - 1
        result = np.zeros(len(a), np.int64)
        least = self.tour
        for k in range(int(level.max(initial=-1)) + 1):
            chosen = np.flatnonzero(level == k)
            result[chosen] = np.minimum(least[a[chosen]], least[b[chosen] - (1 << k) + 1])
            least = np.minimum(least[: -(1 << k)], least[1 << k :])
        return result


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each suffix the place of the next one that is smaller; the last is the empty suffix."""
    after, open_places = [0] * len(ranks), []
    for place, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            after[open_places.pop()] = place
        open_places.append(place)
    return np.array(after[:-1], np.int64)


def runs_of(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of words as ``(start, length, period)``, by start and period."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words), 1)}
    sequence = [numbers[word] for word in words]
    size = len(sequence)
    forward, backward = SuffixTree(sequence, len(numbers)), SuffixTree(sequence[::-1], len(numbers))
    found = set()
    places = np.arange(size)
    for ranks in (forward.ranks, forward.reversed_ranks()):
        root_end = _next_smaller(ranks.tolist())
        period = root_end - places
        # The reversed text continues a place to the left; size is its empty suffix.
        start = places - backward.common(size - places, size - root_end)
        length = root_end + forward.common(places, root_end) - start
        good = (length >= least_words) & (length >= least_periods * period)
        found.update(zip(start[good].tolist(), length[good].tolist(), period[good].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: Words, least_words: int, least_periods: int) -> np.ndarray:
    """First and last word (exclusive) of the stretches outside of which no run can be.

    A run that is moved by its period agrees with itself on most of its
    length. So windows of that size that come again nearby cover it whole,
    and a stretch of such windows is at least as long as the run.
    """
    window = least_words - least_words // least_periods
    hashes = window_hashes(word_hashes(words), window)
    text = words.text_of_word()
    own = np.flatnonzero(window_starts(words.first, window)[: len(hashes)])
    keys = hashes[own] ^ mix(text[own].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    left, right = own[order[:-1][again]], own[order[1:][again]]
    while True:
        change = np.zeros(len(words.starts) + 1, np.int64)
        for places in (left, right):
            np.add.at(change, places, 1)
            np.add.at(change, places + window, -1)
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        # Texts that follow each other have stretches of their own.
        cut = words.first[1:-1]
        border = np.flatnonzero(covered[1:] != covered[:-1])
        inner = cut[covered[cut] & covered[cut + 1]] if len(cut) else cut
        bounds = np.sort(np.concatenate([border, np.unique(inner), np.unique(inner)])).reshape(-1, 2)
        near = least_periods * (right - left) <= np.diff(bounds)[np.searchsorted(bounds[:, 0], left, side="right") - 1, 0] if len(left) else left > 0
        if near.all():
            return bounds
        left, right = left[near], right[near]


def _collapse(least_words: int, least_periods: int):
    def run(texts: pa.Array) -> dict[str, list]:
        words = split_words(texts)
        data = words.data.tobytes()
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for first, last in _stretches(words, least_words, least_periods):
            row = int(np.searchsorted(words.first, first, side="right")) - 1
            before = first - words.first[row]
            parts = [data[a:b] for a, b in zip(words.starts[first:last].tolist(), words.ends[first:last].tolist())]
            runs[row] += [(int(start + before), length, period) for start, length, period in runs_of(parts, least_words, least_periods)]
        collapsed = []
        for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            kept = data[a:b].split()
            if runs[row]:
                keep = np.ones(len(kept), bool)
                for start, length, period in runs[row]:
                    keep[start + period : start + length] = False
                kept = [kept[k] for k in np.flatnonzero(keep)]
            collapsed.append(b" ".join(kept).decode())
        columns = {name: [np.array([r[k] for r in rows], np.int64) for rows in runs] for k, name in enumerate(("start", "length", "period"))}
        return {"n_words": words.counts, **columns, "collapsed": collapsed}

    return run


def periodic_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The runs of each text, and the text with one period of each.

    Words are runs of anything but ASCII white space, numbered from 0. A run
    is a stretch of at least ``least_words`` words and ``least_periods``
    times its smallest period that no neighbouring word continues.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``,
    ``runs`` (an array of ``start, length, period``, by start and period) and
    ``collapsed``: the words that no run holds after its first period, joined
    by single spaces. Null and empty texts have no words and no runs; their
    ``collapsed`` is empty. Rows without a doc_id or that repeat one are
    treated like all others. Other columns are ignored; an empty table gives
    an empty result. A task needs some 500 bytes of memory for each word of
    the longest stretch that repeats itself.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    made = "n_words long, start array<long>, length array<long>, period array<long>, collapsed string"
    return map_texts(texts, _collapse(least_words, least_periods), made).select(
        "doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed"
    )
