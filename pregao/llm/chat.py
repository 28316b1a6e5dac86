"""Formatting chats of typed content parts into training text, reversibly.

A turn holds parts in order: text, image, audio or document. A visitor turns each part into text:
words are escaped so that they can't be taken for markup, attachments become placeholders that
stand for as many tokens as the attachment expands to, and their references are recorded. Turns are
marked, and a loss mask names the characters that training counts: the assistant's own words,
without markup and placeholders.

The markup uses ``<`` alone. In texts ``<`` becomes ``\\l`` and ``\\`` becomes ``\\\\``, so no text can
hold markup and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
_TURN = re.compile(r"<turn ([^>]*)>([^<]*(?:<(?:image|audio|document) [^>]*>[^<]*)*)</turn>\n")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"l": "<", "g": ">"}.get(m[1], m[1]), text, flags=re.S)


@dataclass
class PartVisitor:
    """Visits the parts of a turn; ``attachments`` lists (kind, reference, tokens) in order."""

    attachments: list[tuple[str, str, int]] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        """The part as text. An unknown or missing kind counts as text, a null text as empty."""
        return getattr(self, f"visit_{part.get('kind')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def _attached(self, part: dict) -> str:
        tokens = max(0, part.get("tokens") or 0)
        self.attachments.append((part["kind"], part.get("reference") or "", tokens))
        return f"<{part['kind']} {len(self.attachments) - 1} {tokens}>"

    visit_image = visit_audio = visit_document = _attached


@dataclass(frozen=True)
class FormattedTurn:
    """A turn with its markup, its attachments and its loss mask.

    ``loss`` lists (start, end) in code points of ``text``, end exclusive, ascending and apart.
    """

    text: str
    attachments: list[tuple[str, str, int]]
    loss: list[tuple[int, int]]


def format_turn(role: str | None, parts: list[dict] | None) -> FormattedTurn:
    """The parts of a turn in order. A turn without role or parts has empty ones."""
    visitor, pieces, loss = PartVisitor(), [f"<turn {escape(role or '')}>"], []
    at = len(pieces[0])
    for part in parts or []:
        attached = len(visitor.attachments)
        pieces.append(visitor.visit(part))
        end = at + len(pieces[-1])
        if role == LEARNT_ROLE and len(visitor.attachments) == attached and end > at:
            start = loss.pop()[0] if loss and loss[-1][1] == at else at
            loss.append((start, end))
        at = end
    return FormattedTurn("".join([*pieces, "</turn>\n"]), visitor.attachments, loss)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted chat; placeholders stay as they are."""
    for match in _TURN.finditer(formatted):
        yield unescape(match[1]), unescape(match[2])


def format_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, attachments, loss, expanded_tokens) of rows of conv_id, turn, role and parts.

    ``loss`` is the loss mask over ``formatted``. Each turn is formatted alone, so a conversation of
    any length is spread over tasks. Repeated rows each give a row, and an empty table gives none.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int32())]))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            made = [format_turn(r, p) for r, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            attached = [[dict(zip(("kind", "reference", "tokens"), a)) for a in m.attachments] for m in made]
            loss = [[{"start": start, "end": end} for start, end in m.loss] for m in made]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([m.text for m in made], pa.string()), pa.array(attached, kind),
                 pa.array(loss, span), pa.array([sum(a[2] for a in m.attachments) for m in made], pa.int64())],
                ["conv_id", "turn", "formatted", "attachments", "loss", "expanded_tokens"])

    return rows.select("conv_id", "turn", "role", "parts").mapInArrow(
        formatted, "conv_id long, turn long, formatted string, "
        "attachments array<struct<kind:string,reference:string,tokens:int>>, "
        "loss array<struct<start:int,end:int>>, expanded_tokens long")


class _Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation, self.turns, self.learnt, self.chars = conversation, 0, 0, 0
        self.all, self.mask = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        self.chars += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = unescape(formatted[span["start"]:span["end"]])
            self.learnt += len(text)
            self.mask.update(text.encode())

    def row(self) -> tuple:
        return (self.conversation, self.turns, self.all.hexdigest(), self.learnt, self.mask.hexdigest(), self.chars)


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(turns: DataFrame) -> DataFrame:
    """What each formatted conversation, and the text under its loss mask, reads back as.

    A conversation's digest needs its turns in order, so they stream sorted through one task, one
    turn in memory at a time.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) if done else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [part.split()[0] for part in DIGEST.split(", ")])

        for batch in batches:
            for conversation, formatted, loss in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if current is None or current.conversation != conversation:
                    done += [current.row()] if current else []
                    current = _Digest(conversation)
                current.add(formatted.as_py(), loss.as_py())
            yield rows()
            done = []
        done = [current.row()] if current else []
        yield rows()

    return (turns.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digested, DIGEST))


def text_parts(text: Column) -> Column:
    """A text column as the single part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("int").alias("tokens")))
