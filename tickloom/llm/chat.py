"""Chat formatting with any template, and a loss mask found from its output alone.

The template is a black box from turns to text.  Rendering one more turn at a
time and comparing consecutive outputs shows the span of each turn, and whether
the template rewrites what it rendered before.  Rendering a turn with two
different probes as its text shows where in the span the text stands.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.DOTALL)
Turns = list[tuple[str, str]]


def escaped(text: str) -> str:
    r"""The text without control strings: a backslash is doubled and ``<|`` becomes ``<\|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def marked_turns(turns: Turns) -> str:
    """The default template: each turn's role and text between control strings, both escaped."""
    return "".join(f"{START}{escaped(role)}{MESSAGE}{escaped(text)}{END}" for role, text in turns)


def read_back(formatted: str) -> Turns:
    """The turns that ``marked_turns`` rendered."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


class Located(NamedTuple):
    """A rendered conversation, the spans of its turns' texts, and whether any turn changed earlier output."""

    formatted: str
    spans: list[tuple[int, int]]
    rewrites: bool


def located(turns: Turns, template: Callable[[Turns], str] = marked_turns) -> Located:
    """Render growing prefixes of the turns and find each text in the part that its turn added."""
    before, spans, rewrites = template([]), [], False
    for k, (role, _) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            rewrites = True
            before = os.path.commonprefix([before, now])
        probes = [template([*turns[:k], (role, probe)]) for probe in ("A", "B")]
        head = len(os.path.commonprefix(probes))
        spans.append((head, len(now) - (len(probes[0]) - head - 1)))
        before = now
    return Located(before, spans, rewrites)


def formatted_conversations(rows: DataFrame, template: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role and text; repeated rows
    stay.  Null roles and texts are empty, rows with a null conv_id are one
    conversation.  Other columns are ignored; an empty table gives no rows.
    ``loss_spans`` covers the assistant's texts, in code points of ``formatted``.
    Spans are exact only where ``rewrites_history`` is false.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, changed = [], [], []
            for turns in batch.column("turns").to_pylist():
                found = located([(t["role"], t["text"]) for t in turns], template)
                texts.append(found.formatted)
                changed.append(found.rewrites)
                spans.append([{"from": a, "to": b} for t, (a, b) in zip(turns, found.spans, strict=True) if t["role"] == "assistant"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))), pa.array(changed, pa.bool_())],
                ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    return gathered.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, formatted string, "
                                    "loss_spans array<struct<from: long, to: long>>, rewrites_history boolean")


def format_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of ``formatted_conversations``, all read back from the formatted text and its loss mask."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = read_back(text)
                loss = "".join(unescaped(text[s["from"]:s["to"]]) for s in spans)
                out.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
             "loss_chars long, loss_sha256 string, formatted_chars long")
