"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.tables import map_texts

# Unicode white space, as the tokenizers' split patterns see it. They never
# join a character of white space to one before it that is none, so a text
# may be cut in front of each run of white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Pieces whose counts a worker remembers, and bytes of new ones encoded at once.
REMEMBERED = 500_000
BATCH_BYTES = 1_000_000


@lru_cache(maxsize=2)
def _counter(kind: str, model: bytes) -> tuple[Callable[[list[str]], list[int]], dict[str, int]]:
    """A function that counts the tokens of strings, and the counts it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if kind == "json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], {}
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)], {}


def _batches(strings: list[str]) -> Iterator[list[str]]:
    """Lists of about BATCH_BYTES characters each, however long the single strings are."""
    batch, size = [], 0
    for string in strings:
        batch.append(string)
        size += len(string)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _count_pieces(texts: list[str], count: Callable, known: dict[str, int]) -> list[int]:
    split = [_PIECES.findall(text) for text in texts]
    new = list({piece for pieces in split for piece in pieces if piece not in known})
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = list({piece for pieces in split for piece in pieces})
    for batch in _batches(new):
        known.update(zip(batch, count(batch)))
    return [sum(map(known.__getitem__, pieces)) for pieces in split]


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text, without special tokens added.

    ``tokenizer`` is the path of a byte-level ``.json`` file of the tokenizers
    library or of a sentencepiece ``.model`` file; its content travels with
    the tasks. Tasks take texts in slices of equal bytes. For ``.json`` files
    texts are cut in front of white space, where no token can span, and each
    distinct piece is encoded once; a ``.model`` encodes whole texts.

    Returns one row per row of ``documents``: ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null texts
    count as empty and have no tokens; doc_ids may be null or repeat. Other
    columns are ignored; an empty table gives an empty result.
    """
    kind = tokenizer.rpartition(".")[2]
    with open(tokenizer, "rb") as file:
        model = file.read()

    def run(texts: pa.Array) -> dict[str, list]:
        count, known = _counter(kind, model)
        strings = texts.to_pylist()
        tokens = _count_pieces(strings, count, known) if kind == "json" else count(strings)
        return {"n_bytes": [len(text.encode()) for text in strings], "n_tokens": tokens}

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_texts(texts, run, "n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document by the 50k byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
