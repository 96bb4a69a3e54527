r"""Conversations as training text, with a mask over what the model is to learn.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break. What is written is parsed again by a deterministic parser and compared with the turn;
where they differ, the content conflicts with the template and is escaped until they agree.
Escaping puts a backslash after the ``<`` of a control string, whatever backslashes stand
there already, and parsing takes one away, so every text comes back exactly.

Turns are dealt by ranges of conversation and turn, so a conversation of any length is
written by several tasks. One row of the result is a block of at most ``BLOCK_CHARS`` or one
turn; ``whole`` marks a conversation that lies in this block alone.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sinks.tables import write_table

START, END = "<|im_start|>", "<|im_end|>"
LEARNT = "assistant"
BLOCK_CHARS = 1 << 20
FORMATTED = "part int, block int, conv_id long, whole boolean, n_turns long, text string, loss array<struct<start: int, stop: int>>"
_CONTROL = re.compile(r"<(\\*)\|im_(start|end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|im_(start|end)\|>")


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|im_\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|im_\2|>", text) if "<\\" in text else text


def escape_role(role: str) -> str:
    """A role also has to stay on its line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)) if "\\" in role else role


def parse(text: str) -> list[tuple[str, str, int, int]] | None:
    """(role, text, start, stop) of every turn, where start and stop bound its text as it is
    written; None if ``text`` is not made of whole turns."""
    turns, at = [], 0
    while at < len(text):
        line = text.find("\n", at)
        stop = text.find(END, at)
        if not text.startswith(START, at) or not at < line < stop or text[stop + len(END):stop + len(END) + 1] != "\n":
            return None
        if text.find(START, at + 1, stop) >= 0:
            return None
        turns.append((unescape_role(text[at + len(START):line]), unescape(text[line + 1:stop]), line + 1, stop))
        at = stop + len(END) + 1
    return turns


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and stops there."""
    own_role, own_text = role, text
    while True:
        written = f"{START}{own_role}\n{own_text}{END}\n"
        turns = parse(written)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return written, *turns[0][2:]
        if own_role != escape_role(role) and (turns is None or turns[0][0] != role):
            own_role = escape_role(role)
        elif own_text == text:
            own_text = escape(text)
        else:
            raise ValueError("a turn could not be written so that it is read back")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every conversation of ``turns`` as rows of FORMATTED, ordered by ``part`` and ``block``.

    A null role or text is empty. Turns without a number come first; those of equal number
    come in an order that their content decides. Rows without a conversation form one.
    """
    def run(batches):
        part, block, first, waiting = TaskContext.get().partitionId(), 0, True, None

        def close(ends: bool):
            nonlocal block, first, waiting
            own, parts, size, loss, split = waiting
            row = {"part": part, "block": block, "conv_id": own, "whole": ends and not first and not split, "n_turns": len(parts),
                   "text": "".join(parts), "loss": loss}
            block, first = block + 1, first and not ends
            waiting = None
            return row

        for batch in batches:
            out = []
            for own, r, t in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                written, start, stop = write_turn(r, t)
                split = False
                if waiting and (waiting[0] != own or waiting[2] + len(written) > BLOCK_CHARS):
                    split = waiting[0] == own
                    waiting[4] |= split
                    out.append(close(not split))
                if not waiting:
                    waiting = [own, [], 0, [], split]
                if r == LEARNT:
                    waiting[3].append({"start": waiting[2] + start, "stop": waiting[2] + stop})
                waiting[1].append(written)
                waiting[2] += len(written)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if waiting:  # may go on in the next range
            waiting[4] = True
            yield pa.RecordBatch.from_pylist([close(True)], schema=schema)

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("conv_id", pa.int64()), ("whole", pa.bool_()),
                        ("n_turns", pa.int64()), ("text", pa.string()), ("loss", pa.list_(span))])
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["conv_id", "turn", "_tie", "_row"]
    return (rows.withColumns({"_tie": F.xxhash64("role", "text"), "_row": F.monotonically_increasing_id()})
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, FORMATTED))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What a written table of conversations holds, parsed from its text: per conversation
    n_turns, a digest of its turns, the length and a digest of what its mask covers, and the
    length of its text."""
    def run(batches):
        own = None  # conversation, turns, their digest, learnt code points, their digest, length
        for batch in batches:
            out = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss")), strict=True):
                if own is None or own[0] != conv:
                    if own:
                        out.append(own)
                    own = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    own[1] += 1
                    own[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learnt = unescape(text[span["start"]:span["stop"]])
                    own[3] += len(learnt)
                    own[4].update(learnt.encode())
                own[5] += len(text)
            yield rows(out)
        yield rows([own] if own else [])

    def rows(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()), pa.array([f[2].hexdigest() for f in found], pa.string()),
             pa.array([f[3] for f in found], pa.int64()), pa.array([f[4].hexdigest() for f in found], pa.string()), pa.array([f[5] for f in found], pa.int64())],
            names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [f.split()[0] for f in schema.split(", ")]
    parts = formatted.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
    return formatted.where("whole").mapInArrow(run, schema).unionByName(parts.mapInArrow(run, schema))


def chat_round_trip(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``turns`` formatted, written as a table of this run and read back from it."""
    path = run_dir(spark, "conversations")
    write_table(format_conversations(turns), path)
    return read_conversations(spark.read.schema(FORMATTED).parquet(path))
