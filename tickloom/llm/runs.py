"""Periodic runs of words: passages that repeat a phrase at least four times in a row.

The word ids of a text are compressed by Re-Pair: the most frequent pair of
neighbours becomes a nonterminal until no pair occurs twice, and the symbols
that remain are paired up to one root.  The lowest nonterminal that spans a run
has its boundary inside it, so the runs that cross each boundary are computed
once per nonterminal, however often it occurs.  They are then translated to all
positions where the nonterminal is derived, and only maximal intervals stay.

A run repeats each of its three-word sequences at least three times.  Words
outside such sequences can't be in a run; the stretches between them are
compressed each on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import words as word_tools
from tickloom.llm.words import BASE, U64, mixed

REPEATS, LEAST_WORDS = 4, 6
SEQUENCE = 3


def re_pair(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The compressed sequence and its rules; rule ``k`` derives symbol ``terminals + k``.

    ``symbols`` holds terminals from 0 up.  Equally frequent pairs without a
    common symbol don't affect each other's counts and are replaced together.
    """
    size = int(symbols.max(initial=-1)) + 1
    rules: list[tuple[int, int]] = []
    seq = symbols.astype(np.int64)
    while len(seq) > 1:
        pairs = seq[:-1] * (size + len(rules)) + seq[1:]
        same = np.flatnonzero(seq[:-1] == seq[1:])
        if len(same):  # in a row of one symbol every second pair counts
            first = np.ones(len(same), bool)
            first[1:] = (np.diff(same) > 1)
            begin = np.maximum.accumulate(np.where(first, same, 0))
            pairs[same[(same - begin) % 2 == 1]] = -1
        distinct, at, counts = np.unique(pairs, return_index=True, return_counts=True)
        counts[distinct < 0] = 0
        most = int(counts.max(initial=0))
        if most < 2:
            break
        base = size + len(rules)
        used: set[int] = set()
        chosen = []
        for i in np.sort(at[counts == most]).tolist():
            left, right = int(seq[i]), int(seq[i + 1])
            if left not in used and right not in used:
                used |= {left, right}
                chosen.append(left * base + right)
                rules.append((left, right))
        order = np.argsort(chosen)
        ranked = np.array(chosen)[order]
        slot = np.minimum(np.searchsorted(ranked, pairs), len(ranked) - 1)
        hit = np.flatnonzero(ranked[slot] == pairs)
        seq[hit] = base + order[slot[hit]]
        seq = np.delete(seq, hit + 1)
    return seq, rules


def with_root(seq: np.ndarray, rules: list[tuple[int, int]], terminals: int) -> list[tuple[int, int]]:
    """``rules`` with more that pair the symbols of ``seq`` level by level; the last rule derives everything."""
    level, out = seq.tolist(), list(rules)
    while len(level) > 1:
        above = []
        for i in range(0, len(level) - 1, 2):
            above.append(terminals + len(out))
            out.append((level[i], level[i + 1]))
        level = above + level[len(above) * 2:]
    return out


def _crossing(ids: np.ndarray, sums: np.ndarray, powers: np.ndarray, start: int, middle: int, end: int) -> set[tuple[int, int, int]]:
    """Runs (start, end, period) inside ``ids[start:end]`` that cross ``middle``.

    At least two periods of such a run lie on one side, so its period shows as
    a square that begins or ends at ``middle``.  Checksums find the squares.
    """
    found = set()
    for forward in (True, False):
        periods = np.arange(1, ((end - middle) if forward else (middle - start)) // 2 + 1)
        near = middle + periods if forward else middle - periods
        far = middle + 2 * periods if forward else middle - 2 * periods
        lo, hi = (middle, far) if forward else (far, middle)
        squares = periods[(sums[near] - sums[lo]) * powers[periods] == sums[hi] - sums[near]]
        while len(squares):
            period = int(squares[0])
            differs = np.flatnonzero(ids[start:end - period] != ids[start + period:end]) + start
            at = middle if forward else middle - 2 * period
            k = int(np.searchsorted(differs, at))
            first = int(differs[k - 1]) + 1 if k else start
            last = (int(differs[k]) if k < len(differs) else end - period) + period
            if last - first >= max(LEAST_WORDS, REPEATS * period) and first < middle < last:
                found.add((first, last, period))
            # Longer squares inside this run only repeat its period.
            reach = last - middle if forward else middle - first
            squares = squares[(squares > period) & (2 * squares > reach)]
    return found


def runs_of(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, period) of ``ids``, by start and then period."""
    if len(ids) < LEAST_WORDS:
        return []
    distinct, symbols = np.unique(ids, return_inverse=True)
    terminals = len(distinct)
    rules = with_root(*re_pair(symbols), terminals)
    lengths = [1] * terminals
    for left, right in rules:
        lengths.append(lengths[left] + lengths[right])
    powers = np.full(len(ids) + 1, BASE, U64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=U64)
    sums = np.zeros(len(ids) + 1, U64)
    np.cumsum(mixed(symbols.astype(U64) + U64(1)) * powers[:-1], out=sums[1:])
    places: list[list[np.ndarray]] = [[] for _ in lengths]
    places[-1].append(np.zeros(1, np.int64))
    intervals: dict[int, list[tuple[int, int]]] = {}
    for k in range(len(rules) - 1, -1, -1):
        left, right = rules[k]
        own = places[terminals + k]
        at = np.concatenate(own) if len(own) > 1 else own[0]
        places[terminals + k] = []
        start, width = int(at[0]), lengths[terminals + k]
        if left >= terminals:
            places[left].append(at)
        if right >= terminals:
            places[right].append(at + lengths[left])
        if width >= LEAST_WORDS:
            for first, last, period in _crossing(symbols, sums, powers, start, start + lengths[left], start + width):
                moved = (at - start).tolist()
                intervals.setdefault(period, []).extend((first + d, last + d) for d in moved)
    out = []
    for period, found in intervals.items():
        reach = -1
        for first, last in sorted(set(found), key=lambda x: (x[0], -x[1])):
            if last > reach:
                out.append((first, last - first, period))
                reach = last
    return sorted(out, key=lambda r: (r[0], r[2]))


def _stretches(first: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, start, end) of the stretches of words that can hold runs, numbered within all ``hashes``."""
    n = len(hashes) - SEQUENCE + 1
    if n < 1:
        return []
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = text[:n].astype(U64)
    for k in range(SEQUENCE):
        key = mixed(key * U64(BASE) + hashes[k:k + n])
    inside = text[:n] == text[SEQUENCE - 1:]
    at = np.flatnonzero(inside)
    _, group, counts = np.unique(key[at], return_inverse=True, return_counts=True)
    often = at[counts[group] >= REPEATS - 1]
    if not len(often):
        return []
    new = np.ones(len(often), bool)
    new[1:] = (np.diff(often) >= SEQUENCE) | (np.diff(text[often]) > 0)
    begins = np.flatnonzero(new)
    starts, ends = often[begins], often[np.append(begins[1:], len(often)) - 1] + SEQUENCE
    return [(int(text[a]), int(a), int(b)) for a, b in zip(starts, ends) if b - a >= LEAST_WORDS]


RESULT = pa.schema([("doc_id", pa.int64()), ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
                    ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())])
RESULT_COLUMNS = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
                  "collapsed_sha256 string")


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int | None, ...]:
    best = None
    for run in runs:  # by start and period, so the first of equal ones stays
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return (*best, 1000 * best[1] // best[2]) if best else (None,) * 4


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = word_tools.buffers(batch["text"])
        for lo, hi in word_tools.slices(offsets):
            found = word_tools.words(data, offsets[lo:hi + 1], word_tools.AS_WRITTEN)
            runs: dict[int, list[tuple[int, int, int]]] = {}
            kept = np.ones(len(found.starts), bool)
            for text, start, end in _stretches(found.first, found.hashes):
                for at, length, period in runs_of(found.hashes[start:end]):
                    runs.setdefault(text, []).append((start + at - int(found.first[text]), length, period))
                    kept[start + at + period:start + at + length] = False
            base, end = int(offsets[lo]), int(offsets[hi])
            edge = np.zeros(end - base + 2, np.int8)
            edge[found.starts[kept] - base] += 1
            edge[found.ends[kept] - base + 1] -= 1  # with the white space that follows
            stays = np.cumsum(edge, dtype=np.int8)[:end - base] > 0
            part = data[base:end]
            joined = np.where(word_tools.IS_SPACE[part], 32, part).astype(np.uint8)[stays]
            cuts = np.concatenate([[0], np.cumsum(stays)])[offsets[lo:hi + 1] - base]
            rows = []
            for i, doc_id in enumerate(batch["doc_id"].slice(lo, hi - lo).to_pylist()):
                own = sorted(runs.get(i, []), key=lambda r: (r[0], r[2]))
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in own)
                text = joined[cuts[i]:cuts[i + 1]].tobytes().rstrip(b" ")
                rows.append((doc_id, len(own), *_strongest(own), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)], schema=RESULT)


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text and a digest of the text with each run cut to one period.

    Words are maximal runs of characters other than ASCII white space, compared
    as written.  Each row is judged alone, so repeated rows and ids have equal
    results; null and empty texts have no run; an empty table gives no rows;
    other columns are ignored.

    Returns doc_id, n_runs, the run with the greatest length for its period
    (start, length, period, exponent_milli; nulls without a run), runs_sha256
    (lines ``start,length,period``) and collapsed_sha256 (remaining words
    joined by one space).
    """
    columns = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return columns.mapInArrow(_report, RESULT_COLUMNS)
