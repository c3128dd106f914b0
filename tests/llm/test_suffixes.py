"""Removal of repeated strings against a comparison of all 50-byte strings, on texts made up for these tests."""

import hashlib
import random

import numpy as np
import pytest

from tickloom.llm import suffixes


def brute(rows):
    """(id, bytes, removed, spans, kept) of each row, by looking up every string."""
    first = {}
    order = lambda i: suffixes.NO_ID if i is None else i
    for doc_id, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(order(doc_id), first.get(data[k:k + 50], suffixes.NO_ID))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < order(doc_id):
                gone[k:k + 50] = b"\1" * 50
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def texts(pick):
    """Texts that share passages of about 50 bytes, some of them very often."""
    passages = ["".join(pick.choice("abcdefgh äß") for _ in range(pick.randrange(20, 130))) for _ in range(12)]
    for _ in range(80):
        parts = [pick.choice(passages)[pick.choice([0, 0, 3]):] if pick.random() < 0.6 else
                 "".join(pick.choice("xyz ") for _ in range(pick.randrange(60))) for _ in range(pick.randrange(1, 8))]
        yield "".join(parts)


@pytest.mark.parametrize("chunk_bytes, often", [(1 << 24, 1 << 16), (3000, 1 << 16), (3000, 1)])
def test_matches_brute_force(spark, chunk_bytes, often):
    pick = random.Random(8)
    rows = list(enumerate(texts(pick), 100))
    rows += [(5, None), (6, ""), (7, "a" * 49), (8, "a" * 50), (9, "a" * 200), (None, rows[0][1]), (None, rows[3][1]), rows[4], rows[4],
             (-3, rows[9][1]), (104, rows[20][1]), (2000, "ab" * 300), (2001, "ba" * 300)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, chunk int, content string").repartition(5)
    got = suffixes.without_repeated_strings(table, chunk_bytes=chunk_bytes, often=often).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((*r[:4], bytes(r.kept)) for r in got), key=key) == sorted(brute(rows), key=key)
    digests = suffixes.without_repeated_strings(table, as_digest=True, chunk_bytes=chunk_bytes, often=often).collect()
    assert sorted(r.kept_sha256 for r in digests) == sorted(hashlib.sha256(r[4]).hexdigest() for r in brute(rows))


def test_empty_table(spark):
    assert suffixes.without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stretches_of_a_long_text(monkeypatch):
    pick = np.random.default_rng(3)
    data = pick.integers(97, 100, 5000).astype(np.uint8)
    offsets = np.array([0, 30, 30, 1700, 5000])
    whole = suffixes.segments(data, offsets)
    monkeypatch.setattr(suffixes, "STRETCH", 256)
    cut = suffixes.segments(data, offsets)

    def anchors(found):
        return {s: a for first, last, a in zip(found.first, found.last, found.anchor) for s in range(first, last + 1)}
    assert set(anchors(whole)) == set(anchors(cut)) == set(range(30, 1651)) | set(range(1700, 4951))
