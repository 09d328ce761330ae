r"""Chat conversations as training text, with a check that the text reads back as the same turns.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. What is written is parsed again and compared with the turn. If
it differs, the parts that conflict with the marks are escaped, and the result
is checked anew. An escaped mark carries a backslash, ``<|\im_end|>``; a mark
that carries some already gets one more. In a role, backslashes, line breaks and ``<`` are written as ``\\``, ``\n`` and ``\l``.

The parser always starts and ends a turn in the same state. So a conversation,
which is its turns one after another, reads back whole if every turn does, and turns are written independently of each other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# A turn lasts until the next mark, which has to be its end.
_TURN = re.compile(r"<\|im_start\|>([^\n<]*)\n(.*?)<\|im_(?:start|(end))\|>(\n?)", re.S)
_MARK = re.compile(r"<\|(\\*im_(?:start|end)\|>)")
_ESCAPED_MARK = re.compile(r"<\|\\(\\*im_(?:start|end)\|>)")
_ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
_ROLE_ESCAPED = re.compile(r"\\([\\nl])")


def parsed(written: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation as (role, text, start, end); the last two bound the text as written.

    Raises ValueError where the text is not a sequence of turns.
    """
    turns, at = [], 0
    while at < len(written):
        m = _TURN.match(written, at)
        if not (m and m[3] and m[4]):
            raise ValueError(f"no turn at {at}")
        role = _ROLE_ESCAPED.sub(lambda e: {"n": "\n", "l": "<"}.get(e[1], e[1]), m[1])
        text = _ESCAPED_MARK.sub(r"<|\1", m[2]) if "<|\\" in m[2] else m[2]
        turns.append((role, text, *m.span(2)))
        at = m.end()
    return turns


def _reads_back(written: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parsed(written)] == [(role, text)]
    except ValueError:
        return False


def formatted(role: str, text: str) -> str:
    """One turn as written, escaped only as far as needed to read back the same."""
    safe_text = _MARK.sub(r"<|\\\1", text)
    safe_role = role.translate(str.maketrans(_ROLE_ESCAPES))
    for r, t in ((role, text), (role, safe_text), (safe_role, safe_text)):
        written = f"{START}{r}\n{t}{END}\n"
        if _reads_back(written, role, text):
            return written
    raise ValueError("the turn does not read back")


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_chars) for every row of ``conversations`` (conv_id, turn, role, text).

    The turns of a conversation in order make its training text. The loss covers ``loss_chars`` code points from
    ``loss_start`` of ``formatted``: what the assistant says, without marks, and nothing of other turns. Null roles and texts
    count as empty. Rows that repeat a turn are all kept, and an empty table gives an empty result.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, text in zip(*(batch.column(k).to_pylist() for k in (2, 3)), strict=True):
                written = formatted(role or "", text or "")
                start = written.index("\n") + 1
                rows.append((written, start, len(written) - start - len(END) - 1 if role == LEARNED_ROLE else 0))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            arrays = [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=["conv_id", "turn", "formatted", "loss_start", "loss_chars"])

    ids = ", ".join(f"{c} {conversations.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(write, f"{ids}, formatted string, loss_start long, loss_chars long")


class _Reader:
    """Digests of one conversation, taken turn by turn from its formatted text."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, written: str, loss_start: int, loss_chars: int) -> None:
        for role, text, start, end in parsed(written):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if (start, end) == (loss_start, loss_start + loss_chars):
                self.loss_chars += len(text)
                self.loss.update(text.encode())
        self.chars += len(written)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from the formatted text.

    Turns count in order of ``turn``, nulls first; rows that repeat one follow by their text. Rows without a conv_id make one
    conversation. A digest of a whole conversation has to pass over it in order. So its turns go through one task, which
    holds one batch of them at a time.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_chars")), strict=True):
                if reader is None or reader.conv_id != conv_id:
                    done += [reader.row()] if reader else []
                    reader = _Reader(conv_id)
                reader.read(*turn)
            yield from packed(done, batch.schema)
        if reader:
            yield from packed([reader.row()], batch.schema)

    def packed(rows: list[tuple], given: pa.Schema) -> Iterator[pa.RecordBatch]:
        if rows:
            kinds = [given.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    turns = formatted_turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return turns.mapInArrow(read, schema)
