"""Periodic runs against a comparison of all periods, on texts made up for these tests."""

import hashlib
import random

import numpy as np

from tickloom.llm import runs


def brute(words):
    """All maximal runs, found by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)  # the smallest period counts
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sample(pick):
    words = []
    while len(words) < pick.randrange(5, 90):
        phrase = [pick.choice("abcd") for _ in range(pick.randrange(1, 7))]
        words += (phrase * pick.randrange(1, 9))[:pick.randrange(1, 40)]
    return words


def test_runs_match_brute_force():
    pick = random.Random(3)
    for _ in range(1500):
        words = sample(pick)
        assert runs.runs_of(np.array([ord(w) for w in words])) == brute(words), " ".join(words)


def test_grammar_derives_the_text():
    pick = random.Random(4)
    for _ in range(200):
        text = np.array([pick.randrange(3) for _ in range(pick.randrange(1, 60))])
        seq, rules = runs.re_pair(text)
        terminals = int(text.max()) + 1

        def expand(symbol):
            return [symbol] if symbol < terminals else [x for part in rules[symbol - terminals] for x in expand(part)]
        assert [x for symbol in seq.tolist() for x in expand(symbol)] == text.tolist()
        assert len({(a, b) for a, b in zip(seq, seq[1:])}) >= len(seq) // 2


def expected(text):
    words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    found, gone = brute(words), set()
    for start, length, period in found:
        gone |= set(range(start + period, start + length))
    best = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in found)
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return (len(found), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_report(spark):
    pick = random.Random(5)
    texts = [None, "", " \n", "once", "no no no no no", "no no no no no no", "No no NO no no no", "größer \t als\nals größer",
             "x " * 3000 + "ende", "one two three four " * 500 + "one two", " a b" * 4 + " c" + " a b" * 4]
    texts += [" ".join(sample(pick)) for _ in range(60)]
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_runs string, start int").repartition(3)
    got = runs.periodic_runs(documents).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row)[1:] == expected(texts[row.doc_id or 0]), texts[row.doc_id or 0]
    assert runs.periodic_runs(documents.limit(0)).count() == 0
