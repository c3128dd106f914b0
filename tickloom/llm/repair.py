"""Conversations repaired to the grammar "an optional system turn, then user and assistant in turn".

The turns of a conversation are aligned with the strings of that grammar by the
Wagner-Fischer recurrence.  All strings end in the same alternation, so one
table, filled from the last turn backwards, holds the costs for every length.
Ukkonen's band keeps it narrow: a cell counts only if the turns inserted or
deleted to reach it cost no more than the incumbent, which changes roles only.
The cheapest lengths are traced back and their audits compared.

A long conversation is aligned in blocks of turns; a block is solved for each
role that may come next at its two ends, so the work grows with the number of
turns, and only one byte a turn is held.  Texts are never collected: they join
the edits afterwards, distributed by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import keep

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLOCK_TURNS = 64
ROWS_OUT = 20_000

# What one byte says of a turn: its role, whether its end is cut off, whether it has to go.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
CUT, DROP = 4, 8
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

FAR = 1 << 60
# What may come next: a user turn or the end; an assistant turn; a first user turn; anything the grammar starts with.
ANY_USER, ANSWER, FIRST_USER, START = range(4)

SPACE = r"[ \t-\r]"


class _Block:
    """Costs of aligning the last turns of a block with an alternation that ends before ``after``."""

    def __init__(self, turns: bytes, after: int):
        self.turns, self.last = turns, ASSISTANT if after == ANY_USER else USER
        alive = [0]
        for turn in reversed(turns):
            alive.append(alive[-1] + (turn < DROP))
        alive.reverse()
        wrong = sum(turn < DROP and turn % CUT != self.role(alive[i]) for i, turn in enumerate(turns))
        spare = REROLE * wrong + 2 * INSERT
        cheap = sum(CUT <= turn < DROP for turn in turns)  # deleting these costs only one more than keeping them
        fewer = min(spare, cheap + max(0, spare - cheap) // DELETE)
        more = spare // INSERT
        self.width = alive[0] + more + 1
        row = [INSERT * j if j <= more else FAR for j in range(self.width)]
        self.costs = [row]
        for i in range(len(turns) - 1, -1, -1):
            turn, below, row = turns[i], row, [FAR] * self.width
            for j in range(max(0, alive[i] - fewer), min(self.width, alive[i] + more + 1)):
                best = DELETE + below[j]
                if j:
                    best = min(best, INSERT + row[j - 1], self.matched(turn, j) + below[j - 1])
                row[j] = best
            self.costs.append(row)
        self.costs.reverse()

    def role(self, j: int) -> int:
        """The role ``j`` places before the end of the alternation."""
        return self.last if j % 2 else USER + ASSISTANT - self.last

    def matched(self, turn: int, j: int) -> int:
        if turn >= DROP:
            return FAR
        return (turn % CUT != self.role(j)) * REROLE + (turn >= CUT) * TRUNCATED

    def audit(self, i: int, j: int) -> str:
        """The least string of edits that aligns the turns from ``i`` on with ``j`` roles at the table's cost."""
        out = []
        while i < len(self.turns) or j:
            cost = self.costs[i][j]
            if i < len(self.turns) and cost == DELETE + self.costs[i + 1][j]:
                out.append("D")
                i += 1
            elif j and cost == INSERT + self.costs[i][j - 1]:
                out.append("I")
                j -= 1
            else:
                out.append("K" if self.turns[i] % CUT == self.role(j) else "R")
                i, j = i + 1, j - 1
        return "".join(out)


def _best(options: list[tuple[int, str]]) -> tuple[int, str]:
    return min(options, default=(FAR, ""))


def cheapest_edits(turns: bytes, block_turns: int = BLOCK_TURNS) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones the audit that sorts first.

    An audit has one letter an edit: D deletes, I inserts, K keeps, R changes the role.
    """
    after = {ANY_USER: (0, ""), ANSWER: (FAR, ""), FIRST_USER: (FAR, ""), START: (0, "")}
    for lo in range((max(len(turns), 1) - 1) // block_turns * block_turns, -1, -block_turns):
        part = turns[lo:lo + block_turns]
        blocks = {end: _Block(part, end) for end in (ANY_USER, ANSWER) if after[end][0] < FAR}

        def from_turn(i: int, role: int, least: int) -> tuple[int, str]:
            """The best way on from turn ``i`` if ``role`` comes next and at least ``least`` roles follow here."""
            ways = []
            for end, block in blocks.items():
                lengths = [j for j in range(least, block.width) if (block.role(j) == role if j else (end == ANSWER) == (role == ASSISTANT))]
                cost = min((block.costs[i][j] for j in lengths), default=FAR)
                if cost < FAR:
                    ways += [(cost + after[end][0], block.audit(i, j) + after[end][1]) for j in lengths if block.costs[i][j] == cost]
            return _best(ways)

        def all_gone(i: int, state: int) -> tuple[int, str]:
            gone = len(part) - i
            return after[state][0] + gone * DELETE, "D" * gone + after[state][1]

        def first_user(i: int) -> tuple[int, str]:
            return _best([from_turn(i, USER, 1), all_gone(i, FIRST_USER)])

        any_user = from_turn(0, USER, 0)
        starts = [any_user, all_gone(0, START)]
        for i, turn in enumerate(part):
            if turn in (SYSTEM, SYSTEM + CUT):
                cost, audit = first_user(i + 1)
                starts.append((cost + i * DELETE + (turn >= CUT) * TRUNCATED, "D" * i + "K" + audit))
        after = {ANY_USER: any_user, ANSWER: from_turn(0, ASSISTANT, 0), FIRST_USER: first_user(0), START: _best(starts)}
    return after[START]


EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("place", pa.int64()),
                   ("new_role", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
EDIT_COLUMNS = "conv_id long, step long, edit string, place long, new_role string, cost long, audit string"


def _edits(conversation: int | None, turns: bytes) -> Iterator[pa.RecordBatch]:
    """One row per edit, in order; the first, step 0, is no edit and holds the whole audit and its cost."""
    cost, audit = cheapest_edits(turns)
    rows = [(conversation, 0, None, None, None, cost, audit)]
    place, role = 0, USER
    for step, edit in enumerate(audit, 1):
        system = edit == "K" and turns[place] % CUT == SYSTEM
        rows.append((conversation, step, edit, None if edit == "I" else place, ROLE_NAMES[role] if edit in "IR" else None, None, None))
        place += edit != "I"
        if edit != "D" and not system:
            role = USER + ASSISTANT - role
        if len(rows) == ROWS_OUT:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITS)], schema=EDITS)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITS)], schema=EDITS)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, turns, started = None, bytearray(), False
    for batch in batches:
        for conversation, turn in zip(batch["conv_id"].to_pylist(), batch["code"].to_pylist()):
            if started and conversation != current:
                yield from _edits(current, bytes(turns))
                turns = bytearray()
            current, started = conversation, True
            turns.append(turn)
    if started:
        yield from _edits(current, bytes(turns))


def judged_turns(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) with place, fault and code; nulls in role and text read as one space.

    ``place`` counts a conversation's rows by turn (null first), then role and
    text.  ``fault`` is blank, duplicate (of an earlier row), truncated or null.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    solid = F.regexp_replace("text", f"{SPACE}+$", "")
    fault = (F.when(solid == "", "blank").when(F.col("again"), "duplicate").when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    extra = F.when(F.col("fault").isin("blank", "duplicate"), DROP).when(F.col("fault") == "truncated", CUT).otherwise(0)
    return (rows.withColumn("again", again)
            .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "again")).cast("long") - 1)
            .withColumn("fault", fault).withColumn("code", role + extra).drop("again"))


def alignment_edits(judged: DataFrame) -> DataFrame:
    """The edits of every conversation in ``judged_turns``, each a row, and a row with step 0 that holds cost and audit."""
    ordered = judged.select("conv_id", "place", "code").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_by_conversation, EDIT_COLUMNS)


def repaired_messages(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, step (rising), role and text; inserted turns have an empty text."""
    left, right = edits.where("edit != 'D'").alias("e"), judged.alias("j")
    same = F.col("e.conv_id").eqNullSafe(F.col("j.conv_id")) & (F.col("e.place") == F.col("j.place"))
    return left.join(right, same, "left").select(
        "e.conv_id", "e.step", F.coalesce("e.new_role", "j.role").alias("role"), F.coalesce("j.text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    ids, sums = [], []
    for batch in batches:
        for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conversation != current:
                if digest is not None:
                    ids.append(current)
                    sums.append(digest.hexdigest())
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])
        ids, sums = [], []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def _count(condition: Column) -> Column:
    return F.sum(condition.cast("long"))


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the repaired one.

    ``messages`` has conv_id, turn, role and text, in which nulls read as one
    space; other columns are ignored.  Repeated rows are duplicates.  Each
    conv_id of ``conversations`` gets one row; without messages it has zeros,
    an empty audit and the digest of an empty text.  Returns conv_id, gaps,
    blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.
    """
    judged = keep(judged_turns(messages), "judged-turns")
    edits = keep(alignment_edits(judged), "turn-edits")
    texts = repaired_messages(judged, edits).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    digests = texts.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string")

    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial)
    legal = pair.isin("su", "ua", "au")
    faults = [_count(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")]
    counted = (judged.withColumn("legal", legal).groupBy("conv_id", "turn")
               .agg(*faults, _count(F.coalesce(~F.col("legal"), F.lit(False))).alias("illegal"))
               .groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
                                       F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")))
    found = edits.where("step = 0").select("conv_id", "cost", "audit")
    out = conversations.select("conv_id").distinct()
    for part in (counted, found, digests):
        out = out.join(part.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
