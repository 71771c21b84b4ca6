"""Conversations as training text, with the assistant's words marked for the loss.

Control strings inside a text are escaped: a backslash goes in after their first
character, one more if there are any already. No control string then stands in
a text, and taking one backslash out of each such place restores it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larder.llm.chat_template import compile_template

# Strings that chat models read as structure rather than as text.
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_sep|>",
                   "<|im_end|>", "<|endoftext|>", "<|startoftext|>")
TEMPLATE = ("{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
PART_CHARS = 1 << 20

_CONTROL = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS)
_ESCAPED = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)


def escape(text: str | None) -> str:
    """The text (null: empty) without control strings."""
    return re.sub(_CONTROL, lambda m: m[0] + "\\", text or "")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(_ESCAPED, "", text)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", template: str = TEMPLATE) -> DataFrame:
    """Every conversation rendered by ``template``, in order of its turns.

    Columns: ``conversation``, ``part`` (from 0), ``text`` and ``loss`` (start and
    end, in characters of this part, of each text to learn). A part ends with the
    bit of text that takes it over ``PART_CHARS`` characters, so most conversations
    have one, and none is ever held in memory whole. The turns of one conversation
    are read in order by one task, for they make one text; conversations spread freely.

    Turns that tie are ordered by role and text, null first; repeated rows are
    turns each. Rows without a conversation id make up one conversation with a
    null id. A null role or text counts as empty.
    """
    source = turns.select(turns[conversation].alias("conversation"), turns[turn].alias("turn"),
                          turns[role].alias("role"), turns[text].alias("text"))
    ordered = source.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    schema = StructType([ordered.schema[0], *StructType.fromDDL(
        "part int, text string, loss array<struct<start:long,end:long>>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        render, kinds = compile_template(template, {"escape": escape}), to_arrow_schema(schema)
        rows = (row for batch in batches for row in batch.to_pylist())
        done, size = [], 0
        for key, own in groupby(rows, key=lambda r: r["conversation"]):
            turns = ({"role": r["role"] or "", "text": r["text"] or ""} for r in own)
            for part, (text, loss) in enumerate(_parts(render({"turns": turns}))):
                done.append({"conversation": key, "part": part, "text": text, "loss": loss})
                size += len(text)
                if size > PART_CHARS:
                    yield pa.RecordBatch.from_pylist(done, kinds)
                    done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, kinds)

    return ordered.mapInArrow(run, schema)


def _parts(bits: Iterator[tuple[str, bool]]) -> Iterator[tuple[str, list[dict]]]:
    """Rendered text in parts, each with its spans to learn."""
    texts, loss, size = [], [], 0
    for text, generated in bits:
        if generated:
            loss.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
        if size >= PART_CHARS:
            yield "".join(texts), loss
            texts, loss, size = [], [], 0
    if texts:
        yield "".join(texts), loss


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What every formatted conversation says, read back from its text alone.

    Columns: ``conversation``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break of each turn), ``loss_chars`` and ``loss_sha256`` (the texts to learn,
    unescaped) and ``formatted_chars``. Takes the rows as ``format_conversations``
    returns them, in order.
    """
    schema = StructType([formatted.schema["conversation"], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds = to_arrow_schema(schema)
        rows = (row for batch in batches for row in batch.to_pylist())
        done: list[dict] = []
        for key, parts in groupby(rows, key=lambda r: r["conversation"]):
            turns, loss, n_turns, learnt, size, rest = sha256(), sha256(), 0, 0, 0, ""
            for part in parts:
                size += len(part["text"])
                for span in part["loss"]:
                    text = unescape(part["text"][span["start"]:span["end"]])
                    learnt += len(text)
                    loss.update(text.encode())
                rest, end = rest + part["text"], 0
                for m in _TURN.finditer(rest):
                    turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                    n_turns, end = n_turns + 1, m.end()
                rest = rest[end:]
            done.append(dict(zip(kinds.names, (key, n_turns, turns.hexdigest(), learnt, loss.hexdigest(), size))))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, kinds)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, kinds)

    return formatted.mapInArrow(run, schema)
