"""Chat formatting: conversations of typed content parts as one training text each.

A visitor flattens the parts of every turn: text is escaped, and an image, a sound or a document
becomes a placeholder, with its reference and the number of tokens it will take up on record, in
the order of the placeholders. The template marks turns as ``<turn role>...</turn>``; a backslash
before ``<``, ``>`` and backslashes in texts keeps them apart from the marks, and reading a
formatted conversation back gives the texts exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_SCHEMA = "kind string, text string, ref string, width int, height int, seconds double, pages int"
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
ATTACHMENT = pa.struct([("turn_no", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
FORMATTED_SCHEMA = ("formatted string, loss_mask array<struct<start: long, end: long>>, "
                    "attachments array<struct<turn_no: long, kind: string, ref: string, tokens: long>>")

ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\<>]++|\\.)*+)>((?:[^\\<]++|\\.|<(?:image|audio|document)>)*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens content parts, one method for each kind, and keeps a record of attachments."""

    def __init__(self, patch: int = 28, sound_rate: float = 25.0, page_tokens: int = 1024):
        self.patch, self.sound_rate, self.page_tokens = patch, sound_rate, page_tokens
        self.attachments: list[dict] = []
        self.turn_no = 0

    def visit(self, part: dict) -> str:
        kind = part["kind"] or "text"
        if kind not in ("text", "image", "audio", "document"):
            kind = "document" if part["text"] is None else "text"
        return getattr(self, kind)(part)

    def text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def image(self, part: dict) -> str:
        across, down = (ceil((part[x] or 0) / self.patch) for x in ("width", "height"))
        return self._attach(part, "image", across * down)

    def audio(self, part: dict) -> str:
        return self._attach(part, "audio", ceil((part["seconds"] or 0) * self.sound_rate))

    def document(self, part: dict) -> str:
        return self._attach(part, "document", (part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, placeholder: str, tokens: int) -> str:
        self.attachments.append({"turn_no": self.turn_no, "kind": part["kind"], "ref": part["ref"], "tokens": max(tokens, 1)})
        return f"<{placeholder}>"


def format_turns(turns: list[dict], learned_role: str) -> dict:
    visitor, pieces, mask, at = PartVisitor(), [], [], 0
    for visitor.turn_no, turn in enumerate(turns):
        head = f"<turn {escape(turn['role'] or '')}>"
        parts = turn["parts"] if turn["parts"] is not None else [{"kind": "text", "text": turn["text"]}]
        body = "".join(visitor.visit(p) for p in parts if p is not None)
        if turn["role"] == learned_role:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces.append(f"{head}{body}</turn>\n")
        at += len(pieces[-1])
    return {"formatted": "".join(pieces), "loss_mask": mask, "attachments": visitor.attachments}


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask and attachments.

    ``turns`` has conv_id, turn, role and text, and may have ``parts``, an array of
    ``PART_SCHEMA`` structs that takes the place of the text where it is not null. Turns go by
    turn number, those without one last, equal numbers by role and text; repeated rows stay. Null
    roles and texts are empty. A part of a kind not named here counts as text if it has any, else as
    a document, under its own kind in ``attachments``. ``loss_mask`` holds the character ranges of ``formatted`` that
    ``learned_role`` says. Each turn without a conv_id is a conversation of its own.
    """
    parts = F.col("parts") if "parts" in turns.columns else F.lit(None).cast(T.ArrayType(T.StructType.fromDDL(PART_SCHEMA)))
    row = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", "role", "text", parts.alias("parts"))

    @F.arrow_udf(FORMATTED_SCHEMA)
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("formatted", pa.string()), ("loss_mask", pa.list_(SPAN)), ("attachments", pa.list_(ATTACHMENT))])
        for rows in batches:
            yield pa.array([format_turns(turns, learned_role) for turns in rows.to_pylist()], kind)

    gathered = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    alone = turns.where("conv_id IS NULL").select("conv_id", F.array(row).alias("turns"))
    return gathered.union(alone).select("conv_id", render("turns").alias("x")).select("conv_id", "x.*")


def read_back(formatted: str | Column, loss_mask: str | Column) -> Column:
    """Roles and texts of a formatted conversation, and all text under its loss mask, as a struct."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(
            [{"turns": [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)],
              "learned": "".join(unescape(text[m["start"]:m["end"]]) for m in mask)}
             for text, mask in zip(texts.to_pylist(), masks.to_pylist(), strict=True)],
            pa.struct([("turns", pa.list_(turn)), ("learned", pa.string())]))

    return read(formatted, loss_mask)
