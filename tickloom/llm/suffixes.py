"""Removes every byte that a 50-byte string of an earlier document covers, by column-wise suffix sorting.

A suffix array of a whole corpus can't be built in one place, but equal strings
of 50 bytes can be brought together: of the 20-byte strings in it, the one with
the least checksum is the string's anchor, wherever the string stands.  Strings
that lie side by side mostly share their anchor and travel as one segment of at
most 80 bytes.

A bucket holds all segments of its anchors, aligned at the anchor.  Its
suffixes are sorted column by column from the right: in each round every
segment puts one more symbol in front of its suffix.  The symbols, read in the
order of the suffixes they precede, are the Burrows-Wheeler transform of the
round; sorting them stably gives the next order, and the common prefixes grow
from the least ones between old neighbours.  Suffixes with 50 or more common
bytes begin with the same string, whose first document is then known.  Segments
are short, so a round's columns are arrays in memory, not files on disk.

Documents are dealt into chunks of bounded size.  A first pass finds anchors
that occur once and so can't matter.  Segments of an anchor that occurs very
often are cut into single strings of 50 bytes and dealt by their content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.words import AS_WRITTEN, BASE, U64, buffers, mixed

MATCH, ANCHOR = 50, 20
LEFT = MATCH - ANCHOR
WIDTH = LEFT + MATCH
STRETCH = 1 << 22
CHUNK_BYTES = 16 << 20
OFTEN = 1 << 16
COUNT_BITS = U64(6)
NO_ID = np.iinfo(np.int64).max


class Segments(NamedTuple):
    """Stretches of strings with one anchor: starts of the first and last string, the anchor's place and checksum.

    ``content`` is a checksum of the whole segment and the anchor's place in it.
    """

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    content: np.ndarray


def _rolled(values: np.ndarray, length: int) -> np.ndarray:
    """Polynomial checksums of all stretches of ``length`` values."""
    out, done, width = None, 0, 1
    while True:
        if length & width:
            out = values if out is None else out[:len(values) - done] * U64(pow(BASE, width, 1 << 64)) + values[done:]
            done += width
        if done == length:
            return out
        values = values[:-width] * U64(pow(BASE, width, 1 << 64)) + values[width:]
        width *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def segments(data: np.ndarray, offsets: np.ndarray) -> Segments:
    """The segments of the texts ``data[offsets[i]:offsets[i + 1]]``; no string spans two texts."""
    found = []
    base, stop = int(offsets[0]), int(offsets[-1])
    mask = U64(2 * STRETCH - 1)
    for lo in range(base, stop - MATCH + 1, STRETCH):
        part = data[lo:min(lo + STRETCH + MATCH - 1, stop)]
        sums = mixed(_rolled(AS_WRITTEN.take(part), ANCHOR))
        at = (_least((sums & ~mask) | np.arange(len(sums), dtype=U64), LEFT + 1) & mask).astype(np.int64)
        whole = np.ones(len(at), bool)
        cuts = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, lo + len(part))] - lo
        across = (cuts[:, None] - np.arange(1, MATCH)).ravel()
        whole[across[(across >= 0) & (across < len(at))]] = False
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(at)) - 1
        begins, ends = begins[whole[begins]], ends[whole[begins]]
        content = (at[begins] - begins).astype(U64) * U64(MATCH) + (ends - begins).astype(U64)
        for place in (begins, ends):  # the first and the last string cover the segment
            for shift in (0, ANCHOR, MATCH - ANCHOR):
                content = mixed(content * U64(BASE) + sums[place + shift])
        found.append((begins + lo, ends + lo, at[begins] + lo, sums[at[begins]], content))
    if not found:
        return Segments(*(np.zeros(0, np.int64),) * 3, *(np.zeros(0, U64),) * 2)
    return Segments(*(np.concatenate(c) for c in zip(*found)))


def first_holders(columns: np.ndarray, first: np.ndarray, last: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each segment and string start (0 to LEFT) the least document with that string; NO_ID where no string starts.

    Column ``x`` of segment ``i`` is ``columns[x, i]``; its strings start in the
    columns ``first[i]`` to ``last[i]``.
    """
    out = np.full((LEFT + 1, len(first)), NO_ID, np.int64)
    ends = last + MATCH
    order, common = np.zeros(0, np.int64), np.zeros(0, np.uint8)
    for x in range(WIDTH - 1, -1, -1):
        stays = np.flatnonzero(first[order] <= x)
        if len(stays) < len(order):
            # A dropped suffix leaves its neighbours with the least prefix around it.
            common = np.minimum.reduceat(common[:stays[-1] + 1], np.append(0, stays[:-1] + 1)) if len(stays) else common[:0]
            order = order[stays]
        begun = np.flatnonzero(ends == x + 1)
        order = np.concatenate([begun, order])
        if not len(order):
            continue
        common = np.concatenate([np.zeros(len(begun), np.uint8), common, np.zeros(1, np.uint8)])
        common[len(begun)] = 0
        symbols = columns[x][order]
        step = np.argsort(symbols, kind="stable")
        symbols, order = symbols[step], order[step]
        grown = np.zeros(len(order), np.uint8)
        pairs = np.stack([step[:-1], step[1:]], axis=1) + 1
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        if len(same):
            grown[same + 1] = np.minimum.reduceat(common, pairs[same].ravel())[::2] + 1
        common = grown
        if x <= LEFT:
            groups = np.flatnonzero(common < MATCH)
            holders = np.repeat(np.minimum.reduceat(documents[order], groups), np.diff(np.append(groups, len(order))))
            full = last[order] >= x
            out[x, order[full]] = holders[full]
    return out


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut at ``cuts`` into one binary value each."""
    sizes = (cuts * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(sizes), pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))])


def _joined(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _dealt(targets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct ``targets`` and, for each, its ``values`` as one binary value."""
    order = np.argsort(targets, kind="stable")
    distinct, begins = np.unique(targets[order], return_index=True)
    return distinct.astype(np.int64), _blobs(values[order], np.append(begins, len(values)))


def _dealt_table(target: str, sender: str, own: int, targets: np.ndarray, values: np.ndarray) -> pa.Table:
    distinct, blobs = _dealt(targets, values)
    return pa.table({target: distinct, sender: np.full(len(distinct), own, np.int64), "content": blobs})


def _laid_out(texts: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's rows in a fixed order, their bytes, offsets and ids (null last)."""
    rows = texts.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    text = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
    data, offsets = buffers(text)
    return rows, data[:offsets[-1]], offsets, rows["doc_id"].fill_null(NO_ID).to_numpy()


def _leaders(own: Segments) -> np.ndarray:
    """For each segment the first one of the chunk with the same content."""
    _, first, member = np.unique(own.content, return_index=True, return_inverse=True)
    return first[member]


SEGMENT = np.dtype([("row", "<u4"), ("first", "u1"), ("last", "u1"), ("least", "<i8"), ("greatest", "<i8"), ("bytes", "u1", WIDTH)])
EARLIER = np.dtype([("row", "<u4"), ("first", "u1"), ("last", "u1"), ("document", "<i8")])
ANCHORS = "bucket long, chunk long, content binary"


def _count_anchors(buckets: int) -> Callable:
    def of_chunk(key: tuple, texts: pa.Table) -> pa.Table:
        _, data, offsets, _ = _laid_out(texts)
        anchors, counts = np.unique(segments(data, offsets).key >> COUNT_BITS, return_counts=True)
        marked = (anchors << COUNT_BITS) | np.ceil(np.log2(counts)).astype(U64)
        return _dealt_table("bucket", "chunk", key[0].as_py(), anchors % U64(buckets), marked)
    return of_chunk


def _repeated_anchors(often: int) -> Callable:
    def of_bucket(key: tuple, sent: pa.Table) -> pa.Table:
        marked = _joined(sent["content"], U64)
        sizes = np.array([len(b) // 8 for b in sent["content"].to_pylist()])
        chunks = np.repeat(sent["chunk"].to_numpy(), sizes)
        order = np.argsort(marked >> COUNT_BITS, kind="stable")
        anchors, begins = np.unique(marked[order] >> COUNT_BITS, return_index=True)
        counts = np.add.reduceat(np.int64(1) << (marked[order] & U64(63)).astype(np.int64), begins)
        widths = np.diff(np.append(begins, len(order)))
        answers = np.repeat((anchors << COUNT_BITS) | (counts > often).astype(U64), widths)
        repeated = np.repeat(counts > 1, widths)
        return _dealt_table("chunk", "bucket", key[0].as_py(), chunks[order][repeated], answers[repeated])
    return of_bucket


def _cut_segments(buckets: int) -> Callable:
    def of_chunk(key: tuple, texts: pa.Table, repeated: pa.Table) -> pa.Table:
        _, data, offsets, ids = _laid_out(texts)
        own = segments(data, offsets)
        answers = np.sort(_joined(repeated["content"], U64))
        if not len(answers) or not len(own.key):
            return _dealt_table("bucket", "chunk", 0, np.zeros(0, U64), np.zeros(0, SEGMENT))
        slot = np.minimum(np.searchsorted(answers >> COUNT_BITS, own.key >> COUNT_BITS), len(answers) - 1)
        rows = np.flatnonzero(answers[slot] >> COUNT_BITS == own.key >> COUNT_BITS)
        often = (answers[slot[rows]] & U64(1)) > 0
        part = Segments(*(c[rows] for c in own))
        document = ids[np.searchsorted(offsets, part.first, "right") - 1]
        leader = _leaders(part)
        order = np.lexsort((document, leader))
        lead, begins = np.unique(leader[order], return_index=True)
        least = np.minimum.reduceat(document[order], begins)
        greatest = np.maximum.reduceat(document[order], begins)
        shape = Segments(*(c[lead] for c in part))
        # Segments of a very frequent anchor: one row for each string.
        strings = np.where(often[lead], shape.last - shape.first + 1, 1)
        source = np.repeat(np.arange(len(lead)), strings)
        shift = np.arange(len(source)) - np.repeat(np.cumsum(strings) - strings, strings)
        out = np.zeros(len(source), SEGMENT)
        out["row"] = rows[lead][source]
        begin = shape.first[source] + shift
        end = np.where(often[lead][source], begin, shape.last[source])
        place = shape.anchor[source] - LEFT
        out["first"], out["last"] = begin - place, end - place
        out["least"], out["greatest"] = least[source], greatest[source]
        for x in range(WIDTH):
            inside = (place + x >= begin) & (place + x < end + MATCH)
            out["bytes"][:, x] = np.where(inside, data.take(place + x, mode="clip"), 0)
        targets = (shape.key >> COUNT_BITS)[source] % U64(buckets)
        single = np.flatnonzero(often[lead][source])
        if len(single):
            strings_only = mixed((AS_WRITTEN.take(out["bytes"][single]) * np.cumprod(np.full(WIDTH, BASE, U64), dtype=U64)).sum(axis=1, dtype=U64))
            targets[single] = strings_only % U64(buckets)
        return _dealt_table("bucket", "chunk", key[0].as_py(), targets, out)
    return of_chunk


def _earlier_strings(key: tuple, sent: pa.Table) -> pa.Table:
    """Which strings of a bucket's segments also stand in an earlier document than some holder of the segment."""
    rows = _joined(sent["content"], SEGMENT)
    chunks = np.repeat(sent["chunk"].to_numpy(), [len(b) // SEGMENT.itemsize for b in sent["content"].to_pylist()])
    holders = first_holders(np.ascontiguousarray(rows["bytes"].T), rows["first"].astype(np.int64), rows["last"].astype(np.int64), rows["least"])
    row, start = np.nonzero((holders < rows["greatest"]).T)
    document = holders[start, row]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1) | (document[1:] != document[:-1])
    begins = np.flatnonzero(new)
    out = np.zeros(len(begins), EARLIER)
    out["row"], out["first"], out["document"] = rows["row"][row[begins]], start[begins], document[begins]
    out["last"] = start[np.append(begins[1:], len(row)) - 1] if len(begins) else 0
    return _dealt_table("chunk", "bucket", key[0].as_py(), chunks[row[begins]], out)


KEPT_COLUMNS = "doc_id long, n_bytes long, n_removed long, n_spans long, "


def _without(as_digest: bool) -> Callable:
    def of_chunk(key: tuple, texts: pa.Table, earlier: pa.Table) -> pa.Table:
        table, data, offsets, ids = _laid_out(texts)
        found = _joined(earlier["content"], EARLIER)
        edge = np.zeros(len(data) + 1, np.int32)
        if len(found):
            own = segments(data, offsets)
            leader = _leaders(own)
            order = np.argsort(leader, kind="stable")
            ranked = leader[order]
            lo, hi = np.searchsorted(ranked, found["row"]), np.searchsorted(ranked, found["row"], "right")
            answer = np.repeat(np.arange(len(found)), hi - lo)
            member = order[np.arange(len(answer)) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)]
            document = ids[np.searchsorted(offsets, own.first[member], "right") - 1]
            later = document > found["document"][answer]
            member, answer = member[later], answer[later]
            place = own.anchor[member] - LEFT
            np.add.at(edge, place + found["first"][answer], 1)
            np.add.at(edge, place + found["last"][answer] + MATCH, -1)
        gone = np.cumsum(edge)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][(offsets[:-1] < len(data)) & (np.diff(offsets) > 0)]
        begins[inner] = gone[inner]
        removed, spans = (np.concatenate([[0], np.cumsum(c)]) for c in (gone, begins))
        kept, cuts = data[:len(gone)][~gone], offsets - removed[offsets]
        out = {"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": np.diff(removed[offsets]), "n_spans": np.diff(spans[offsets])}
        if as_digest:
            out["kept_sha256"] = pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])], pa.string())
        else:
            out["kept"] = _blobs(kept, cuts)
        return pa.table(out)
    return of_chunk


def without_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", as_digest: bool = False,
                             chunk_bytes: int = CHUNK_BYTES, often: int = OFTEN) -> DataFrame:
    """Every document without the bytes of 50-byte strings that also start in a document with a smaller id.

    Texts are compared as UTF-8; overlapping strings count, and strings are
    judged on the input, not on what is left of it.  Null texts count as empty,
    a null id as the greatest.  Rows with one id don't remove each other's
    strings, so repeated rows have equal results.  An empty table gives no
    rows; other columns are ignored.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the
    remaining bytes as ``kept``, or their SHA-256 as ``kept_sha256``.
    ``often`` is the number of segments from which an anchor is dealt by string.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))).groupBy("chunk")

    anchors = dealt.applyInArrow(_count_anchors(chunks), ANCHORS)
    repeated = anchors.groupBy("bucket").applyInArrow(_repeated_anchors(often), "chunk long, bucket long, content binary")
    cut = dealt.cogroup(repeated.groupBy("chunk")).applyInArrow(_cut_segments(chunks), ANCHORS)
    earlier = cut.groupBy("bucket").applyInArrow(_earlier_strings, "chunk long, bucket long, content binary")
    last = "kept_sha256 string" if as_digest else "kept binary"
    return dealt.cogroup(earlier.groupBy("chunk")).applyInArrow(_without(as_digest), KEPT_COLUMNS + last)
