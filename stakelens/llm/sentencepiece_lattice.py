"""SentencePiece encoding as a relation of words and pieces, and decoding.

Pieces never span a space that follows another character, so a text is a
sequence of words, each with the spaces in front of it. Every word is
encoded by a lattice: its substrings up to the longest piece are joined to the
piece table, the matches of a word are its edges, and a higher-order aggregate
folds them into the word's pieces. This is done once for frequent words and
once a text for its others. Between the steps a text is a row of word numbers.

The models are of the BPE kind, whose result is not the path of the highest
total score: pieces are merged in the order of their scores. The fold takes
the edges of the lattice in that order.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.words import SLICE_BYTES, string_bytes, string_hashes, text_slices

SPACE = "▁"

# So many of the most frequent words are encoded once and then looked up in
# memory. They have at most LONG_WORD characters, which bounds the table.
FREQUENT = 500_000

# A task adds up its word counts when it holds so many, and passes them on if
# more than half of them are of different words.
COUNTED = 1_000_000

# Word numbers that are turned into pieces at a time.
NUMBERS = 500_000

# A longer word is encoded in parts, cut where no piece can span.
LONG_WORD = 48

# The lattice of a word grows with the square of its length. What is longer
# than this without such a cut, as a line of dashes, is merged step by step.
UNBROKEN = 512


def word_pattern(pairs: frozenset[str]) -> re.Pattern:
    """Matches the words of a text, given all pairs of neighbours that pieces contain.

    A new line is in no piece, so it is a word of its own. A mark begins a new
    word unless some piece joins it to a letter like the one before; digits
    are apart if no piece has them next to anything. This leaves far fewer
    different words.
    """
    joining = {pair[0] for pair in pairs if re.fullmatch(rf"\w[^\w{SPACE}]", pair)} | {"_"}
    joint = "".join(map(re.escape, sorted(joining)))
    digits = "" if any(re.search("[0-9]", pair) for pair in pairs) else "0-9"
    letter, mark = rf"[^\W{digits}{joint}]", rf"(?:[^\w{SPACE}\n]|[{joint}])"
    word = rf"{SPACE}*{mark}*{letter}+(?:[{joint}]{mark}*{letter}*)*|{SPACE}*{mark}+|{SPACE}+|\n"
    return re.compile(word + ("|[0-9]+" if digits else ""))


@dataclass
class Pieces:
    """The piece table of a model: texts and scores by id, and the ids of single bytes."""

    names: list[str]
    scores: list[float]
    bytes_from: int
    unused: frozenset[int]
    pairs: frozenset[str]
    split: re.Pattern
    raw: pa.Array
    _known: dict[str, tuple[float, int]] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = SentencePieceProcessor(model_proto=file.read())
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        special = frozenset(i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pairs = frozenset(name[k : k + 2] for i, name in enumerate(names) if i not in special for k in range(len(name) - 1))
        first = names.index("<0x00>")
        raw = [bytes([i - first]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        return cls(names, [model.get_score(i) for i in ids], first, special, pairs, word_pattern(pairs), pa.array(raw, pa.large_binary()))

    def words(self, text: str) -> list[str]:
        """The words of a text in which spaces are marked."""
        words = self.split.findall(text)
        if max(map(len, words), default=0) <= LONG_WORD:
            return words
        return [part for word in words for part in (self._parts(word) if len(word) > LONG_WORD else [word])]

    def _parts(self, word: str) -> Iterator[str]:
        start = 0
        for end in range(1, len(word)):
            if word[end - 1 : end + 1] not in self.pairs:
                yield word[start:end]
                start = end
        yield word[start:]

    def decode(self, ids: np.ndarray) -> str:
        """The text that a sequence of piece ids stands for."""
        return b"".join(self.raw.take(pa.array(ids)).to_pylist()).decode("utf-8", "replace")[1:]

    def merge(self, word: str) -> list[int]:
        """The piece ids of one unbroken word, found by merging neighbours in the order of the scores."""
        if not self._known:
            self._known.update((name, (-self.scores[i], i)) for i, name in enumerate(self.names) if i not in self.unused)
        ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
        queue = [(self._known[word[k : k + 2]][0], k, k + 2) for k in range(len(word) - 1) if word[k : k + 2] in self._known]
        heapq.heapify(queue)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue  # one of the two has been merged with another
            ends[start], ends[middle] = end, 0
            neighbours = [(before[start], end)] if start else []
            if end < len(word):
                before[end] = start
                neighbours.append((start, ends[end]))
            for left, right in neighbours:
                if word[left:right] in self._known:
                    heapq.heappush(queue, (self._known[word[left:right]][0], left, right))
        ids, start = [], 0
        while start < len(word):
            piece = word[start : ends[start]]
            ids += [self._known[piece][1]] if piece in self._known else [self.bytes_from + byte for byte in piece.encode()]
            start = ends[start]
        return ids


class Edges:
    """Edges of a lattice as single numbers, which sort in merge order.

    From the top: rank of the piece, end of the edge, its length, piece id.
    Among equal ranks the leftmost merge comes first, and what it makes
    possible right after it.
    """

    def __init__(self, pieces: Pieces):
        self.usable = [i for i in range(len(pieces.names)) if i not in pieces.unused]
        self.pieces = pieces
        self.longest = max(len(pieces.names[i]) for i in self.usable)
        self.id_bits = len(pieces.names).bit_length()
        self.end_from = self.id_bits + self.longest.bit_length()
        self.rank_from = 63 - self.id_bits

    def table(self, spark: SparkSession) -> DataFrame:
        """The piece table: ``piece`` and its ``edge`` with an end of 0."""
        scores = self.pieces.scores
        ranks = {score: rank for rank, score in enumerate(sorted({scores[i] for i in self.usable}, reverse=True))}
        names = [(self.pieces.names[i], i) for i in self.usable]
        rows = [(name, ranks[scores[i]] << self.rank_from | len(name) << self.id_bits | i) for name, i in names]
        return spark.createDataFrame(rows, "piece string, edge long")

    def id(self, edge: Column) -> Column:
        return edge.bitwiseAND(F.lit((1 << self.id_bits) - 1)).cast("int")

    def without_rank(self, edge: Column) -> Column:
        return edge.bitwiseAND(F.lit((1 << self.rank_from) - 1))

    def size(self, edge: Column) -> Column:
        return F.shiftright(edge, self.id_bits).bitwiseAND(F.lit((1 << self.end_from - self.id_bits) - 1)).cast("int")

    def end(self, edge: Column) -> Column:
        return F.shiftright(self.without_rank(edge), self.end_from).cast("int")

    def start_place(self, borders: Column, edge: Column) -> Column:
        """Where the start of the edge stands among the borders, from 1; 0 if it is none."""
        return F.array_position(borders, self.end(edge) - self.size(edge)).cast("int")

    def fold(self, edges: Column, length: Column) -> Column:
        """Merge the characters of a word along its sorted edges; gives the start of each piece and the end.

        An edge is taken if both its ends still are borders with one border between.
        """

        def merge(borders: Column, edge: Column) -> Column:
            place = self.start_place(borders, edge)
            fits = (place > 0) & F.get(borders, place + 1).eqNullSafe(self.end(edge))
            return F.when(fits, F.array_remove(borders, F.get(borders, place))).otherwise(borders)

        return F.aggregate(F.filter(edges, lambda edge: self.size(edge) > 1), F.sequence(F.lit(0), length), merge)


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the piece ``ids`` of each row's ``word``; an empty word has none.

    Characters that are no piece become the pieces of their UTF-8 bytes.
    """
    lattice = Edges(pieces)
    length = F.length("word")
    # Numbered rows come to the grouping in its order, which makes its sort cheap.
    numbered = words.select(F.monotonically_increasing_id().alias("number"), "*")
    starts = numbered.select("*", F.explode(F.sequence(F.lit(0), F.greatest(length, F.lit(1)) - 1)).alias("start"))
    last = F.greatest(F.least(F.col("start") + lattice.longest, length), F.col("start") + 1)
    parts = starts.select("*", F.explode(F.sequence(F.col("start") + 1, last)).alias("end"))
    parts = parts.withColumn("piece", F.substr("word", F.col("start") + 1, F.col("end") - F.col("start")))
    edge = F.col("edge") + F.shiftleft(F.col("end").cast("long"), lattice.end_from)
    folded = (
        parts.join(F.broadcast(lattice.table(words.sparkSession)), "piece", "left")
        .where("edge is not null or end = 1")  # the first character keeps a word without edges
        .groupBy(*numbered.columns)
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
        .withColumn("borders", lattice.fold(F.col("edges"), length))
    )

    def taken(edge: Column) -> Column:
        place = lattice.start_place(F.col("borders"), edge)
        return (place > 0) & F.get("borders", place).eqNullSafe(lattice.end(edge))

    path = F.sort_array(F.transform(F.filter("edges", taken), lattice.without_rank))

    def ids(start: Column) -> Column:
        found = F.filter("path", lambda edge: lattice.end(edge) - lattice.size(edge) == start)
        raw = F.hex(F.encode(F.substr("word", start + 1, F.lit(1)), "utf-8"))
        byte = F.transform(
            F.sequence(F.lit(1), F.length(raw) - 1, F.lit(2)),
            lambda k: F.conv(F.substr(raw, k, F.lit(2)), 16, 10).cast("int") + pieces.bytes_from,
        )
        return F.when(F.size(found) > 0, F.transform(found, lattice.id)).otherwise(byte)

    complete = F.size("path") == F.size("borders") - 1
    with_bytes = F.flatten(F.transform(F.slice("borders", F.lit(1), F.size("borders") - 1), ids))
    return folded.withColumn("path", path).select(
        *words.columns, F.when(complete, F.transform("path", lattice.id)).otherwise(with_bytes).alias("ids")
    )


class WordTable:
    """Words whose places are looked up many at a time in Arrow columns."""

    def __init__(self, words: pa.Array):
        hashes = string_hashes(words)
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes, self.words = hashes[self.order], words

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the table; -1 if it isn't there."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        places = self.order[np.minimum(np.searchsorted(self.hashes, string_hashes(words)), len(self.hashes) - 1)]
        return np.where(np.asarray(pc.equal(self.words.take(pa.array(places)), words)), places, -1)


def _stretches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Stretches of a slice of texts that no word leaves, and how many each text has.

    A text is taken as the model sees it, with a space in front. A stretch
    begins with a new line or with the spaces that follow another character.
    """
    one, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(one, pc.replace_substring(texts, SPACE, " "), none)
    bounds, data = string_bytes(pc.if_else(pc.equal(texts, none), none, spaced))
    space = data == 32
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (space[1:] & ~space[:-1]) | (data[1:] == 10)
    begins[bounds] = True
    cuts = np.flatnonzero(begins)
    stretches = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return stretches.dictionary_encode(), np.diff(np.searchsorted(cuts, bounds))


def _split(pieces: Pieces, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a slice of texts, one after the other, and how many each text has.

    Most stretches come again and again, so each is split only once.
    """
    stretches, counts = _stretches(texts)
    distinct, which = stretches.dictionary, np.asarray(stretches.indices)
    # A new line keeps spaces at the end of a stretch apart from those of the next.
    mark = pc.if_else(pc.ends_with(distinct, " "), pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    marked = pc.binary_join_element_wise(distinct, mark, pa.scalar("", pa.large_string()))
    words = pa.array(pieces.words(string_bytes(marked)[1].tobytes().decode().replace(" ", SPACE)), pa.large_string())
    ends = np.cumsum(np.asarray(pc.utf8_length(marked)))
    starts = ends - np.asarray(pc.utf8_length(marked))
    word_ends = np.cumsum(np.asarray(pc.utf8_length(words)))
    first = np.searchsorted(word_ends, starts, side="right")
    sizes = np.searchsorted(word_ends, starts + np.asarray(pc.utf8_length(distinct)), side="right") - first

    flat = words.dictionary_encode()
    places = _gather(np.asarray(flat.indices), first[which], sizes[which])
    before = np.concatenate([[0], np.cumsum(sizes[which])])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.DictionaryArray.from_arrays(pa.array(places, pa.int32()), flat.dictionary), np.diff(before)


def _broken(words: pa.Array) -> np.ndarray:
    """Which words are short enough for a lattice."""
    return np.asarray(pc.less_equal(pc.utf8_length(words), UNBROKEN))


def _count_words(pieces: Pieces):
    def added(counts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("uses", "sum")])
        return sums.select(["word", "uses_sum"]).rename_columns(["word", "uses"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                words, _ = _split(pieces, texts)
                uses = np.bincount(np.asarray(words.indices), minlength=len(words.dictionary))
                waiting.append(pa.table({"word": words.dictionary.cast(pa.string()), "uses": uses}).filter(pa.array(_broken(words.dictionary))))
                if sum(map(len, waiting)) > COUNTED:
                    waiting = [added(waiting)]
                    if len(waiting[0]) > COUNTED // 2:
                        yield from waiting.pop().to_batches()
        if waiting:
            yield from added(waiting).to_batches()

    return run


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _digest(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


def _pack(numbers: np.ndarray) -> bytes:
    """Compress small numbers, all their lowest bytes first."""
    return pa.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(packed, 4 * count, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, count).T).view("<i4").ravel()


def _number_slice(pieces: Pieces, frequent: WordTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """The word numbers of some texts, where each text starts in them, and its own words.

    First come the numbers of frequent words, then those of the pieces, then
    those of the text's own words, from 1. A word too long for a lattice
    stands as its pieces.
    """
    words, counts = _split(pieces, texts)
    known, broken = frequent.find(words.dictionary), _broken(words.dictionary)
    place, row = np.asarray(words.indices), np.repeat(np.arange(len(texts)), counts)
    own = ((known < 0) & broken)[place]
    distinct, which = np.unique(row[own] * len(known) + place[own], return_inverse=True)
    first = np.searchsorted(distinct, np.arange(len(texts) + 1) * len(known))
    numbers = known[place].astype(np.int64)
    numbers[own] = len(frequent.words) + len(pieces.names) + 1 + which - first[row[own]]

    starts, sizes, values = np.arange(len(numbers)), np.ones(len(numbers), np.int64), [numbers]
    offset = len(numbers)
    for long in np.flatnonzero(~broken):
        ids = np.array(pieces.merge(words.dictionary[int(long)].as_py())) + len(frequent.words)
        starts[place == long], sizes[place == long] = offset, len(ids)
        values.append(ids)
        offset += len(ids)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    own_words = words.dictionary.take(pa.array(distinct % max(len(known), 1))).cast(pa.string())
    return _gather(np.concatenate(values), starts, sizes), bounds, pa.ListArray.from_arrays(pa.array(first, pa.int32()), own_words)


def _number_words(pieces: Pieces, frequent: WordTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                numbers, bounds, own = _number_slice(pieces, frequent, texts)
                packed = [_pack(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                digests = [_digest(text) for text in pc.replace_substring(texts, SPACE, " ").cast(pa.large_binary()).to_pylist()]
                kept = batch.select(["row", "doc_id", "position"]).slice(start, len(texts))
                columns = [*kept.columns, pa.array(np.diff(bounds)), pa.array(packed, pa.binary()), pa.array(digests, pa.binary()), own]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "count", "packed", "digest", "words"])

    return run


def _fill_in(raw: pa.Array, known: pa.ListArray):
    """Turn word numbers into pieces: ``known`` has those of frequent words and of single pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_bounds = np.frombuffer(raw.buffers()[1], np.int64)[: len(raw) + 1]
        raw_bytes = np.frombuffer(raw.buffers()[2], np.uint8)
        known_ids, known_sizes = np.asarray(known.flatten()), np.asarray(pc.list_value_length(known))
        for batch in batches:
            cuts = np.flatnonzero(np.diff(np.cumsum(np.asarray(batch.column("count"))) // NUMBERS)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                rows = batch.slice(start, end - start)
                counts, own = np.asarray(rows.column("count")), rows.column("own")
                numbers = np.concatenate([_unpack(*text) for text in zip(rows.column("packed").to_pylist(), counts.tolist())] or [np.zeros(0, np.int32)]).astype(np.int64)
                before = np.cumsum(np.asarray(pc.list_value_length(own))) - np.asarray(pc.list_value_length(own))
                numbers += np.where(numbers >= len(known), np.repeat(before, counts), 0)

                own_ids = own.flatten()
                sizes = np.concatenate([known_sizes, np.asarray(pc.list_value_length(own_ids))]).astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                ids = _gather(np.concatenate([known_ids, np.asarray(own_ids.flatten())]), starts[numbers], sizes[numbers])
                bounds = np.concatenate([[0], np.cumsum(sizes[numbers])])[np.concatenate([[0], np.cumsum(counts)])]

                lengths = np.diff(raw_bounds)[ids]
                text = _gather(raw_bytes, raw_bounds[:-1][ids], lengths)
                ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
                exact = [_digest(text[a:b].tobytes()[1:]) == digest for a, b, digest in zip(ends[:-1], ends[1:], rows.column("digest").to_pylist())]
                encoded = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("position"), encoded, pa.array(exact, pa.bool_())], names=["doc_id", "position", "ids", "round_trip"])

    return run


def frequent_words(texts: DataFrame, pieces: Pieces, parts: int) -> tuple[pa.Array, pa.ListArray]:
    """The most frequent words of all texts and their piece ids, most frequent first."""
    found = texts.select("text").mapInArrow(_count_words(pieces), "word string, uses long").repartition(parts, "word")
    # A table gains nothing from a word that is used once, and half of all words are.
    counted = found.groupBy("word").agg(F.sum("uses").alias("uses")).where((F.length("word") <= LONG_WORD) & (F.col("uses") > 1))
    top = counted.orderBy(F.desc("uses"), "word").limit(FREQUENT).repartition(parts, "word")
    table = encode_words(top, pieces).toArrow().sort_by([("uses", "descending"), ("word", "ascending")])
    words, ids = (table.column(name).combine_chunks() for name in ("word", "ids"))
    return words.cast(pa.large_string()), ids.cast(pa.list_(pa.int32()))


def encode_documents(documents: DataFrame, pieces: Pieces, position: Column | None = None) -> DataFrame:
    """Encode every whole text: ``doc_id, n_pieces, ids, round_trip``.

    With ``position``, a whole number for each row such as its place in a
    training order, the result has it as a column.

    ``ids`` are those of the sentencepiece library, without begin and end
    pieces; ``round_trip`` says that decoding them gives the text again.
    Null and empty texts have no pieces. Documents without a doc_id are
    encoded too; rows that repeat a doc_id are encoded each. Other columns
    are ignored; an empty table gives an empty result. Rows are told apart by
    their place in the table, so it must come from files or another source
    that gives its rows in the same order when a lost task is run again.
    """
    place = F.lit(None).cast("long") if position is None else position.cast("long")
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), place.alias("position"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # A word has some 15 edges, so its lattice is sorted in smaller parts than other rows.
    parts = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words, word_ids = frequent_words(texts, pieces, parts)
    single = pa.ListArray.from_arrays(pa.array(range(len(pieces.names) + 1), pa.int32()), pa.array(range(len(pieces.names)), pa.int32()))

    numbered = texts.mapInArrow(
        _number_words(pieces, WordTable(words)),
        "row long, doc_id long, position long, count long, packed binary, digest binary, words array<string>",
    ).repartition(parts, "row")
    # An empty word in front carries the text itself.
    own = numbered.select("*", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("place", "word"))
    text = F.when(F.col("place") == 0, F.struct("doc_id", "position", "count", "packed", "digest"))
    encoded = encode_words(own.select("row", "place", "word", text.alias("text")), pieces)
    together = encoded.groupBy("row").agg(F.first("text", True).alias("text"), F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("own"))
    made = together.select("text.*", F.col("own.ids").alias("own")).mapInArrow(
        _fill_in(pieces.raw, pa.concat_arrays([word_ids, single])), "doc_id long, position long, ids array<int>, round_trip boolean"
    )
    return made.select("doc_id", *["position"] * (position is not None), F.size("ids").alias("n_pieces"), "ids", "round_trip")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document by the 32k BPE model in ``$TOKENIZER_DIR``."""
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), pieces)
