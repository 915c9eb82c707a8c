"""Chat transcripts in one training format, with typed content parts.

A turn reads ``<|turn|>ROLE<|says|>BODY<|end|>``. A visitor flattens the parts
of a message into its body: text stays text; images, audio and documents
become numbered placeholders, with a record of what each refers to and how
many tokens it will take once expanded. Control strings inside a text get a
backslash after their first character, and those already written that way
one more, so that the text can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.code_path import send_package
from cartwise.llm.record_batches import small

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What may not appear in a text as it is: any ``<|``, and the marks of two common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")
_FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*)<\|end\|>", re.DOTALL)

#: Tokens a part expands to: per image tile, second of audio or page, by ``units``.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"
TURN_COLUMNS = (
    "formatted string, loss array<struct<start:int,stop:int>>, "
    "attachments array<struct<type:string,ref:string,tokens:long>>, attachment_tokens long"
)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass
class PartVisitor:
    """Collects the body of one message part by part."""

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _text: list[str] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        getattr(self, f"visit_{kind}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self._text.append(part["text"] or "")

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"no content part of type {part['type']!r}")

    def _attach(self, part: dict) -> None:
        self.close_text()
        tokens = TOKENS_PER_UNIT[part["type"]] * max(part["units"] or 1, 1)
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})
        self.pieces.append(f"<|{part['type']} {len(self.attachments)}|>")

    visit_image = visit_audio = visit_document = _attach

    def close_text(self) -> None:
        """Escapes neighbouring text parts together: a control string may span two of them."""
        if self._text:
            self.pieces.append(escape("".join(self._text)))
            self._text.clear()


def format_turn(role: str | None, parts: list[dict], learned: bool) -> dict:
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    visitor.close_text()
    text, spans = f"{TURN}{escape(role or '')}{SAYS}", []
    for piece in visitor.pieces:
        if learned and piece and not _PLACEHOLDER.fullmatch(piece):
            spans.append({"start": len(text), "stop": len(text) + len(piece)})
        text += piece
    return {
        "formatted": text + END,
        "loss": spans,
        "attachments": visitor.attachments,
        "attachment_tokens": sum(a["tokens"] for a in visitor.attachments),
    }


def format_turns(turns: DataFrame, conv_col="conv_id", turn_col="turn", role_col="role", content_col="text") -> DataFrame:
    """One row per turn: its conversation, its number and its formatted text.

    ``content_col`` is a text or an array of parts (type, text, ref, units).
    ``loss`` lists the code-point ranges of assistant text to learn from,
    markers and placeholders excluded. A conversation is its turns joined in
    order of ``turn``; turns that share a number are ordered by their text. A
    turn needs nothing from its neighbours, so no conversation is gathered,
    however long. Null roles, texts and parts count as empty; repeated rows
    are formatted each.
    """
    send_package(turns.sparkSession)
    source = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(content_col).alias("content")
    )
    plain = source.schema["content"].dataType.simpleString() == "string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for role, content in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                parts = [{"type": "text", "text": content}] if plain else [p for p in content or [] if p]
                rows.append(format_turn(role, parts, role == "assistant"))
            made = pa.Table.from_pylist(rows, schema=made_schema)
            yield from pa.table([*batch.columns[:2], *made.columns], ["conv", "turn", *made.schema.names]).to_batches()

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
    made_schema = pa.schema(
        [("formatted", pa.string()), ("loss", pa.list_(span)), ("attachments", pa.list_(attachment)), ("attachment_tokens", pa.int64())]
    )
    keys = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in ("conv", "turn"))
    made = source.mapInArrow(run, f"{keys}, {TURN_COLUMNS}")
    return made.withColumnsRenamed({"conv": conv_col, "turn": turn_col})


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, placeholders left out."""
    role, body = _FORMATTED.fullmatch(formatted).groups()
    return unescape(role), "".join(map(unescape, _PLACEHOLDER.split(body)))


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv):
        self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        role, text = read_turn(formatted)
        learned = "".join(unescape(formatted[s["start"] : s["stop"]]) for s in spans)
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.turns += 1
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What each formatted conversation says when it is read back.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask, unescaped.
    Turns are sorted within their partition and read as a stream, so a task
    holds a digest and a batch of turns, never a conversation.
    """
    send_package(formatted.sparkSession)
    source = formatted.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), "formatted", "loss"
    )
    kind = source.schema["conv"].dataType
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, None

        def out(done: list[_Digest]) -> pa.RecordBatch:
            columns = list(zip(*(d.row() for d in done)))
            kinds = [schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            schema, done = batch.schema, []
            for conv, text, spans in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if now is None or conv != now.conv:
                    done += [now] if now else []
                    now = _Digest(conv)
                now.add(text, spans)
            if done:
                yield out(done)
        if now:
            yield out([now])

    return (
        source.repartition("conv")
        .sortWithinPartitions("conv", "turn", "formatted")
        .mapInArrow(
            run,
            f"conv {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
        .withColumnRenamed("conv", conv_col)
    )
