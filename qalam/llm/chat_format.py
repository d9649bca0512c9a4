"""Chat conversations as training text, with typed content and a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order into text with placeholders, and records for each
attachment its reference and how many tokens it stands for. The template's control strings
are escaped wherever a text contains them, so a text cannot pretend to be a
turn, and the finished string can be read back exactly.

Turns are formatted one by one as they pass, so a conversation may be longer
than what fits a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.llm.frames import text_batches

TURN, BODY, END_TURN = "[INST]", "[/INST]", "</s>"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
CONTROL = (TURN, BODY, END_TURN, "<s>", *PLACEHOLDERS.values())

# A control string is escaped by a backslash after its first character; one that already has some gets one more.
_ESCAPE = re.compile(r"([\[<])(?=\\*(?:" + "|".join(re.escape(x[1:]) for x in CONTROL) + "))")
_UNESCAPE = re.compile(r"([\[<])\\(?=\\*(?:" + "|".join(re.escape(x[1:]) for x in CONTROL) + "))")
_TURN = re.compile(
    re.escape(TURN) + r"(.*?)" + re.escape(BODY) + r"(.*?)" + re.escape(END_TURN), re.DOTALL
)

FORMATTED = (
    "conv_id long, place long, start long, formatted string, loss_start long, loss_stop long, "
    "attachments array<struct<kind:string,ref:string,position:long,tokens:long>>, attachment_tokens long"
)
PART = "array<struct<kind:string,text:string,ref:string,units:long>>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


class Attachment(NamedTuple):
    kind: str
    ref: str | None
    position: int
    tokens: int


class PartVisitor:
    """Flattens the parts of a turn; ``units`` are an image's tiles, an audio's seconds, a document's pages.

    ``start`` is where the turn begins in its conversation, in code points.
    """

    tokens_per_unit = {"image": 256, "audio": 25, "document": 512}

    def __init__(self, start: int = 0) -> None:
        self.pieces: list[str] = []
        self.length = start
        self.attachments: list[Attachment] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, part: dict[str, Any]) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict[str, Any]) -> None:
        self.attach(part)

    def visit_audio(self, part: dict[str, Any]) -> None:
        self.attach(part)

    def visit_document(self, part: dict[str, Any]) -> None:
        self.attach(part)

    def visit_unknown(self, part: dict[str, Any]) -> None:
        raise ValueError(f"unknown kind of content: {part['kind']}")

    def attach(self, part: dict[str, Any]) -> None:
        kind, units = part["kind"], part["units"]
        tokens = self.tokens_per_unit[kind] * (1 if units is None else units)
        self.attachments.append(Attachment(kind, part["ref"], self.length, tokens))
        self.write(PLACEHOLDERS[kind])


def format_turn(turn: dict[str, Any], start: int = 0, learn_from: str = "assistant") -> dict[str, Any]:
    """One turn as training text that begins at ``start``, with the span under the loss mask and its attachments."""
    visitor = PartVisitor(start)
    visitor.write(TURN + escape(turn["role"] or "") + BODY)
    body = visitor.length
    for part in turn["parts"] or ():
        visitor.visit(part)
    learnt = (body, visitor.length) if turn["role"] == learn_from else (None, None)
    visitor.write(END_TURN)
    return {
        "start": start,
        "formatted": "".join(visitor.pieces),
        "loss_start": learnt[0],
        "loss_stop": learnt[1],
        "attachments": [x._asdict() for x in visitor.attachments],
        "attachment_tokens": sum(x.tokens for x in visitor.attachments),
    }


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation; placeholders stay where attachments were."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format turns in order of their conversations; only the last turn's end is carried on."""
    conversation, place, end = object(), 0, 0
    for batch in text_batches(batches, 500):
        rows = []
        for row in batch.to_pylist():
            if row["conv_id"] != conversation:
                conversation, place, end = row["conv_id"], 0, 0
            rows.append({"conv_id": conversation, "place": place} | format_turn(row, end))
            place, end = place + 1, end + len(rows[-1]["formatted"])
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", "place", "start")),
        ("formatted", pa.string()),
        *((name, pa.int64()) for name in ("loss_start", "loss_stop")),
        (
            "attachments",
            pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())])),
        ),
        ("attachment_tokens", pa.int64()),
    ]
)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text for each ``conv_id`` of ``turns`` (``turn``, ``role``, and ``text`` or typed ``parts``), a row per turn.

    A conversation's text is that of its rows in order of ``place``, from 0;
    ``start``, the loss span and attachments' positions count from its beginning.
    Turns are ordered by number; of equal numbers by role and content, nulls
    first, and repeated rows are repeated turns. A null text or role is empty.
    Rows with a null ``conv_id`` are one conversation. The rows come out
    conversation by conversation and in order. One task sorts a whole
    conversation, on disk if it is long, but never holds it.
    """
    if "parts" in turns.columns:
        parts = F.col("parts").cast(PART)
    else:
        part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).alias("ref"), F.lit(None).alias("units"))
        parts = F.array(part).cast(PART)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", parts.alias("parts"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
    return ordered.mapInArrow(_format, FORMATTED)


class _Digest:
    """What has been read of one conversation so far."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns = self.learnt = self.length = 0
        self.whole, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, place: int, start: int, text: str, loss_start: int | None, loss_stop: int | None) -> None:
        if place != self.turns:
            raise ValueError("turns must come in the order in which they were formatted")
        for role, body in read_turns(text):
            self.whole.update(f"{role}\n{body}\n".encode())
            self.turns += 1
        if loss_start is not None:
            learnt = unescape(text[loss_start - start : loss_stop - start])
            self.loss.update(learnt.encode())
            self.learnt += len(learnt)
        self.length += len(text)

    def row(self) -> tuple:
        return self.conversation, self.turns, self.whole.hexdigest(), self.learnt, self.loss.hexdigest(), self.length


_READ = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ]
)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in text_batches(batches, 500):
        done = []
        for conversation, place, *rest in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conversation != current.conversation or place == 0:
                if current:
                    done.append(current.row())
                current = _Digest(conversation)
            current.add(place, *rest)
        yield pa.RecordBatch.from_pylist([dict(zip(_READ.names, row, strict=True)) for row in done], schema=_READ)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(_READ.names, current.row(), strict=True))], schema=_READ)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the texts of ``format_conversations`` hold: turns and learnt text as digests, for comparison with their source.

    ``formatted`` must have its rows as they come from there; others in
    between or in another order are an error. An empty table gives an empty result.
    """
    form = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "place", "start", "formatted", "loss_start", "loss_stop").mapInArrow(_read_back, form)
