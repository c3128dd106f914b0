"""Personal data by patterns, and by contexts learned from what the patterns find.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  These seeds then teach lexical contexts: the two words before a value.
Contexts and values form a graph; a context is trusted by the share of known
identifiers among its values, a value by the contexts it stands in, and both are
scored in turns.  Values with a digit or an @ in a trusted context are reported
as well, although no fixed pattern fits them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import keep, with_row_number

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
IDENTIFIER = re.compile(r"[0-9@]")
EDGES = "\"'`.,;:!?()[]{}<>#$%&*|="

ROUNDS = 3
LEAST_SEEDS = 3.0
TRUSTED = 0.6

Span = tuple[int, int, int]  # place in KINDS, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and domain; looks only around each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and start; those of one kind don't overlap."""
    found = [(0, *span) for span in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in match[0].split("."))):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def in_context(text: str, spans: list[Span]) -> list[tuple[str, str, int, int, int]]:
    """(context, value, kind, start, end) of each found span and of every other word with a digit or an @ (kind -1)."""
    out, before, left = [], ("", ""), sorted((start, end, kind) for kind, start, end in spans)
    covered, k = 0, 0
    for match in WORD.finditer(text):
        word, start = match[0], match.start()
        context = " ".join(before)
        seeds = False
        while k < len(left) and left[k][0] < match.end():
            out.append((context, text[left[k][0]:left[k][1]].lower(), left[k][2], *left[k][:2]))
            covered, k, seeds = max(covered, left[k][1]), k + 1, True
        if not seeds and start >= covered and IDENTIFIER.search(word):
            core = word.strip(EDGES)
            at = start + word.find(core)
            out.append((context, core.lower(), -1, at, at + len(core)))
        if start >= covered or not seeds:
            before = (before[1], word.strip(EDGES).lower())
    return [x for x in out if x[0].strip() and x[1]]


def _read_texts(source: DataFrame) -> DataFrame:
    """(row_id, doc_id, text) to the pattern spans of each text and its values in context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            may = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False).to_pylist()
            spans, values = [], []
            for i, worth in enumerate(may):
                text = column[i].as_py() if worth else ""
                spans.append(pattern_spans(text) if worth else [])
                values.append(in_context(text, spans[-1]) if worth else [])
            counts = [pa.array([sum(s[0] == k for s in x) for x in spans], pa.int64()) for k in range(len(KINDS))]
            span = pa.struct([("kind", pa.int32()), ("from", pa.int64()), ("to", pa.int64())])
            value = pa.struct([("context", pa.string()), ("value", pa.string()), *span])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(written(x).encode()).hexdigest() for x in spans]),
                 pa.array([[{"kind": k, "from": a, "to": b} for k, a, b in x] for x in spans], pa.list_(span)),
                 pa.array([[{"context": c, "value": v, "kind": k, "from": a, "to": b} for c, v, k, a, b in x] for x in values], pa.list_(value))],
                ["row_id", "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "found"])

    span = "kind: int, from: long, to: long"
    return source.mapInArrow(run, f"row_id long, doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, "
                                  f"base array<struct<{span}>>, found array<struct<context: string, value: string, {span}>>")


def trusted_contexts(values: DataFrame, rounds: int = ROUNDS, least_seeds: float = LEAST_SEEDS, trusted: float = TRUSTED) -> DataFrame:
    """(context, kind) whose values are mostly identifiers, from (context, value, kind) with kind -1 for unknown values.

    Each round scores contexts by the mean trust of their distinct values, then
    unknown values by the chance that any of their contexts is right.
    """
    edges = keep(values.groupBy("context", "value").agg(F.max("kind").alias("kind")), "context-values")
    seeds = edges.where("kind >= 0").groupBy("value").agg(F.max("kind").alias("kind")).withColumn("trust", F.lit(1.0))
    size = edges.groupBy("context").agg(F.count(F.lit(1)).alias("values"))
    known = seeds
    for _ in range(rounds):
        contexts = keep(edges.select("context", "value").join(known, "value").groupBy("context", "kind")
                        .agg(F.sum("trust").alias("mass")).where(F.col("mass") >= least_seeds).join(size, "context")
                        .select("context", "kind", (F.col("mass") / F.col("values")).alias("trust")), "contexts")
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.99)))))
        guessed = (edges.select("context", "value").join(contexts.where(F.col("trust") >= trusted), "context")
                   .groupBy("value", "kind").agg((1 - doubt).alias("trust")).join(seeds, "value", "left_anti"))
        known = seeds.unionByName(guessed.select("value", "kind", "trust"))
    best = F.max(F.struct("trust", "kind"))
    return contexts.where(F.col("trust") >= trusted).groupBy("context").agg(best.alias("best")).select("context", "best.kind")


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, in code points with the end exclusive.

    Null and empty texts have none; repeated rows and null ids are read like any
    other; an empty table gives no rows.  Returns doc_id, the number of spans the
    fixed patterns found of each kind, base_sha256 (of those spans as
    ``kind:start:end``, comma-joined by kind and start), spans (the same list
    with the learned ones), n_learned and row_id.
    """
    read = keep(_read_texts(with_row_number(documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")))), "personal-data")
    values = read.select("row_id", F.explode("found").alias("of")).select("row_id", "of.*")
    contexts = trusted_contexts(values.select("context", "value", "kind"))
    learned = (values.where("kind < 0").drop("kind").join(contexts, "context").groupBy("row_id")
               .agg(F.collect_list(F.struct("kind", "from", "to")).alias("learned")))
    every = F.array_sort(F.concat("base", F.coalesce("learned", F.array().cast("array<struct<kind: int, from: long, to: long>>"))))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return read.join(learned, "row_id", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
        F.array_join(F.transform(every, lambda s: F.concat_ws(":", name(s), s["from"], s["to"])), ",").alias("spans"),
        F.coalesce(F.size("learned"), F.lit(0)).alias("n_learned"), "row_id")
