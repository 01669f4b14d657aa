"""Recover who speaks in chat transcripts, and render the turns in one format.

A transcript is a table of lines. The hidden state of a line is its speaker and
whether it opens a turn or goes on with one; what is seen are its speaker
marker, if it has one, and features of the line. Long conversations are decoded in blocks: each block is
reduced to the best score from each speaker before it to each speaker at its
end, these small tables are passed along the conversation, and every block is
then decoded on its own between known ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]

# Each role opens a turn (even states) or goes on with it (odd states).
STATES = 2 * len(ROLES)

# Names that transcripts give to speakers, for each role in ROLES.
NAMES = ["system|instructions?|context", "user|human|customer|question|q|me", "assistant|ai|bot|agent|answer|a"]

MARKER = r"(?i)^\s*(?:#{1,4}\s*|\*\*|\[|<\|?)?(" + "|".join(NAMES) + r")(?:\s*(?:\*\*|\]|\|?>))?\s*(?::\**|(?<=[>\]]))\s*"

# Lines of a conversation that are decoded together, counted by line_no.
BLOCK = 4096

# Marker (none or one of three roles), question or not, three lengths, follows a blank line or not.
SEEN = 4 * 2 * 3 * 2


def observed(lines: DataFrame) -> DataFrame:
    """Add ``content`` (the line without its marker) and ``seen``, the code of its features."""
    line = F.coalesce(F.col("line").cast("string"), F.lit(""))
    name = F.lower(F.regexp_extract(line, MARKER, 1))
    marker = F.lit(0)
    for place, names in enumerate(NAMES, start=1):
        marker = F.when(name.rlike(f"^(?:{names})$"), place).otherwise(marker)
    content = F.when(marker > 0, F.regexp_replace(line, MARKER, "")).otherwise(line)
    size = F.length("content")
    length = F.when(size < 120, 0).when(size < 400, 1).otherwise(2)
    question = F.col("content").rlike(r"\?\s*$").cast("int")
    blank = (F.trim("content") == "").cast("int")
    return (
        lines.withColumns({"content": content, "marker": marker})
        .withColumn("seen", ((F.col("marker") * 2 + question) * 3 + length) * 2 + blank)
        .drop("marker")
    )


@dataclass
class SpeakerModel:
    """Log probabilities of the next state and of what is seen of a line.

    The last row of ``follow`` is for the first line, which nothing precedes.
    """

    follow: np.ndarray
    emit: np.ndarray


def fit_speakers(lines: DataFrame) -> SpeakerModel:
    """Estimate the model from lines with a known ``role``, by counting over all of them.

    Expects ``conv_id, line_no, line, role, opens_turn``; lines with another
    role are left out. Every count starts at one, so an empty table gives an even model.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1
    code = 2 * role + F.when(F.col("opens_turn"), 0).otherwise(1)
    known = observed(lines).where(F.col("role").isin(ROLES)).select("conv_id", "line_no", "seen", code.alias("state"))
    emit = np.ones((STATES, SEEN))
    for state, seen, count in known.groupBy("state", "seen").count().collect():
        emit[state, seen] += count
    # The line before is looked up by a window over short stretches, so no conversation is too long.
    part = F.floor(F.col("line_no") / BLOCK)
    pairs = known.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_list(F.struct("line_no", "state"))).alias("line"))
    moves = pairs.select(
        F.when(F.col("part") == 0, F.get("line", F.lit(0))["state"]).alias("first"),
        F.zip_with(F.slice("line", F.lit(1), F.greatest(F.size("line") - 1, F.lit(0))), F.slice("line", F.lit(2), F.size("line")), lambda a, b: F.struct(a["state"].alias("old"), b["state"].alias("new"))).alias("moves"),
    )
    follow = np.ones((STATES + 1, STATES))
    for first, count in moves.where("first is not null").groupBy("first").count().collect():
        follow[-1, first] += count
    # Moves from the last line of a stretch to the first of the next one.
    last = pairs.select("conv_id", (F.col("part") + 1).alias("part"), F.element_at("line", -1)["state"].alias("old"))
    following = pairs.select(F.col("conv_id").alias("id"), F.col("part").alias("next"), F.get("line", F.lit(0))["state"].alias("new"))
    across = last.join(following, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("next"))).select("old", "new")
    for old, new, count in moves.select(F.inline("moves")).union(across).groupBy("old", "new").count().collect():
        follow[old, new] += count
    return SpeakerModel(*(np.log(x / x.sum(axis=1, keepdims=True)) for x in (follow, emit)))


def _blocks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    yield from (block for _, block in frame.groupby(["conv_id", "block"], sort=False, dropna=False))


def _step(model: SpeakerModel, score: np.ndarray) -> np.ndarray:
    """Scores of each next speaker (last axis) after each speaker so far, who may be nobody."""
    return score[..., :, None] + model.follow[: score.shape[-1]]


def _summaries(model: SpeakerModel):
    """The best score of each block from each speaker before it, or nobody, to each speaker at its end."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for block in _blocks(frame.sort_values(["conv_id", "block", "line_no", "line"])):
            best = np.where(np.eye(STATES + 1, dtype=bool), 0.0, -np.inf)
            for seen in block["seen"]:
                best = _step(model, best).max(axis=-2) + model.emit[:, seen]
            rows.append((block["conv_id"].iloc[0], block["block"].iloc[0], best.ravel().tolist()))
        return pd.DataFrame(rows, columns=["conv_id", "block", "best"])

    return run


def _ends(frame: pd.DataFrame) -> pd.DataFrame:
    """Scores of the speakers before and after each block, given all the rest of the conversation."""
    frame = frame.sort_values("block", ignore_index=True)
    tables = [np.reshape(x, (STATES + 1, STATES)) for x in frame["best"]]
    before, after = [np.array([-np.inf] * STATES + [0.0])], [np.zeros(STATES)]
    for table in tables[:-1]:
        before.append((before[-1][:, None] + table[: len(before[-1])]).max(axis=0))
    for table in tables[:0:-1]:
        after.append((table[:-1] + after[-1]).max(axis=1))
    return frame[["conv_id", "block"]].assign(
        before=[x.tolist() for x in before], after=[x.tolist() for x in after[::-1]], last=frame.index == len(frame) - 1
    )


def _speakers(model: SpeakerModel, seen: pd.Series, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The speaker before a block, and those of its lines."""
    score, back = before, []
    for value in seen:
        steps = _step(model, score)
        back.append(steps.argmax(axis=0))
        score = steps.max(axis=0) + model.emit[:, value]
    path = [int((score + after).argmax())]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return np.array(path[::-1])


def _decode(model: SpeakerModel, header: str, footer: str):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        made = []
        for block in _blocks(frame.sort_values(["conv_id", "block", "line_no", "line"])):
            ends = block.iloc[0]
            path = _speakers(model, block["seen"], np.array(ends["before"]), np.array(ends["after"]))
            opens, roles = path[1:] % 2 == 0, [ROLES[x // 2] for x in path[1:]]
            text = []
            for line, new, role, earlier in zip(block["content"], opens, roles, path):
                end = footer if earlier < STATES else ""
                text.append((end + header.format(role=role) if new else "\n") + line.replace("<|", "< |"))
            if ends["last"]:
                text[-1] += footer
            made.append(block[["conv_id", "line_no"]].assign(role=roles, opens_turn=opens, rendered=text))
        return pd.concat(made)

    return run


def format_transcripts(lines: DataFrame, model: SpeakerModel, header: str = "<|im_start|>{role}\n", footer: str = "<|im_end|>\n") -> DataFrame:
    """Recover the speaker of every line and render the turns.

    ``lines`` has ``conv_id``, ``line_no`` (rising within a conversation) and
    ``line``. A turn without a marker is told from a line that goes on by what
    usually follows.

    Returns one row per line: ``conv_id``, ``line_no``, ``role``,
    ``opens_turn`` and ``rendered``. The rendered lines of a conversation, put
    together in order, are its canonical text; markers are gone, and a control
    mark inside a line is broken up so that it can't pass for one. Null lines
    count as empty; lines without a conv_id form one conversation, those
    without a line_no come first; lines with equal numbers are ordered by
    their text. Other columns are ignored; an empty table gives an empty
    result.
    """
    seen = observed(lines.select("conv_id", F.coalesce("line_no", F.lit(-1)).alias("line_no"), F.coalesce("line", F.lit("")).alias("line")))
    seen = seen.withColumn("block", F.floor(F.greatest("line_no", F.lit(0)) / BLOCK))
    together: Column = F.pmod(F.xxhash64("conv_id", "block"), F.lit(1024))
    blocks = seen.groupBy(together).applyInPandas(_summaries(model), "conv_id long, block long, best array<double>")
    ends = blocks.groupBy("conv_id").applyInPandas(_ends, "conv_id long, block long, before array<double>, after array<double>, last boolean")
    known = ends.withColumnsRenamed({"conv_id": "id", "block": "part"})
    return (
        seen.join(known, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("part")))
        .drop("id", "part")
        .groupBy(together)
        .applyInPandas(_decode(model, header, footer), "conv_id long, line_no long, role string, opens_turn boolean, rendered string")
    )
