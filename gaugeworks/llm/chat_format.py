"""Chat messages with typed parts as training text.

A message holds parts: text, images, audio, documents. A visitor walks over them in order and
writes each one down: text as itself, anything else as a placeholder, with a note of what it
refers to and how many tokens the placeholder takes once it is expanded.

A written message reads ``<|turn|>role<|says|>parts<|end|>``. Where a text itself holds such a mark,
a star is put into it (``<|end|>`` becomes ``<|*end|>``, that becomes ``<|**end|>``), so no text can end a
turn, and taking one star away gives back the text. Only what an assistant says in words is under the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("turn", "says", "end", "image", "audio", "document", "file")
_NAMES = "|".join(MARKS)
_ANY_MARK = re.compile(rf"<\|(\**(?:{_NAMES})\|>)")
_STARRED = re.compile(rf"<\|\*(\**(?:{_NAMES})\|>)")
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document|file)\|>")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*)<\|end\|>", re.DOTALL)

#: How placeholders expand: an image takes a token per square of this many pixels a side, ...
PATCH_PIXELS = 28
#: ... audio this many tokens a second, and a document this many a page.
AUDIO_TOKENS = 25
PAGE_TOKENS = 1024

#: Parts as the operator takes them; sizes that a kind does not use are null.
PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
ATTACHMENTS = "array<struct<kind: string, ref: string, at: int, tokens: long>>"


def escape(text: str) -> str:
    """The text with a star in every mark that it holds."""
    return _ANY_MARK.sub(r"<|*\1", text)


def unescape(text: str) -> str:
    """The text as it was before ``escape``."""
    return _STARRED.sub(r"<|\1", text)


class MessageWriter:
    """Visits the parts of one message and keeps what it wrote, the loss mask and the attachments."""

    def __init__(self, role: str | None):
        self.role = role or ""
        self.written = [f"<|turn|>{escape(self.role)}<|says|>"]
        self.length = len(self.written[0])
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        """Write a part by its kind. A null part is skipped, one of no kind is text, one of an unknown kind a file."""
        if part is not None:
            getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_file)(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        if self.role == "assistant" and text:
            self.loss.append({"start": self.length, "length": len(text)})
        self._write(text)

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, ceil((part["width"] or 0) / PATCH_PIXELS) * ceil((part["height"] or 0) / PATCH_PIXELS))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * PAGE_TOKENS)

    def visit_file(self, part: dict) -> None:
        self._attach("file", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": self.length, "tokens": tokens})
        self._write(f"<|{kind}|>")

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def end(self) -> str:
        return "".join([*self.written, "<|end|>"])


def format_messages(df: DataFrame) -> DataFrame:
    """Write every message of ``df``: ``conv_id``, ``turn``, ``role`` and ``content`` (see ``PARTS``).

    Returns ``conv_id``, ``turn``, ``formatted``, ``loss`` (start and length of each stretch under the
    loss mask), ``attachments`` (what each placeholder refers to, where it stands, the tokens it
    expands to) and ``attachment_tokens``. Places count code points. The messages of a
    conversation, joined in order, are its training text. A null role or text is empty, null
    content has no parts; repeated rows are written each, other columns are left out.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        notes = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())]))
        for part in parts:
            writers = []
            for role, content in zip(part.column("role").to_pylist(), part.column("content").to_pylist()):
                writers.append(MessageWriter(role))
                for item in content or []:
                    writers[-1].visit(item)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("conv_id"),
                    part.column("turn"),
                    pa.array([w.end() for w in writers], pa.string()),
                    pa.array([w.loss for w in writers], loss),
                    pa.array([w.attachments for w in writers], notes),
                    pa.array([sum(a["tokens"] for a in w.attachments) for w in writers], pa.int64()),
                ],
                names=["conv_id", "turn", "formatted", "loss", "attachments", "attachment_tokens"],
            )

    kinds = {c: df.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    schema = (
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss array<struct<start: int, length: int>>, "
        f"attachments {ATTACHMENTS}, attachment_tokens long"
    )
    messages = df.select("conv_id", "turn", "role", F.col("content").cast(PARTS).alias("content"))
    return messages.mapInArrow(batches, schema)


def read_message(formatted: str) -> tuple[str, str]:
    """The role and the text of a written message; placeholders are not part of the text."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(_PLACEHOLDER.sub("", content))


class _Conversation:
    """Digests of one conversation, fed message by message."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all_turns, self.under_loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        role, text = read_message(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.all_turns.update(f"{role}\n{text}\n".encode())
        for span in loss:
            learnt = unescape(formatted[span["start"] : span["start"] + span["length"]])
            self.loss_chars += len(learnt)
            self.under_loss.update(learnt.encode())

    def row(self) -> tuple:
        return (
            self.conv_id, self.turns, self.all_turns.hexdigest(),
            self.loss_chars, self.under_loss.hexdigest(), self.chars,
        )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the result of ``format_messages``, one row per conversation.

    ``turns_sha256`` digests role, line break, text, line break of every turn; ``loss_sha256`` all text
    under the loss mask. Turns go by ``turn``, null first; equal ones by their written text.
    A digest needs its conversation in order, so that passes through one task, but as a
    stream of sorted rows: no task holds more than a batch of it.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for part in parts:
            done = []
            for conv_id, text, loss in zip(*[part.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")]):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Conversation(conv_id)
                current.add(text, loss)
            if done:
                yield _rows(done, part.schema.field("conv_id").type)
        if current:
            yield _rows([current.row()], part.schema.field("conv_id").type)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(batches, schema)


def _rows(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def text_parts(text: str = "text") -> F.Column:
    """Plain text as the content of a message: one part of kind text."""
    none = F.lit(None)
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.col(text).alias("text"), none.alias("ref"), none.alias("width"),
        none.alias("height"), none.alias("seconds"), none.alias("pages"),
    )).cast(PARTS)
