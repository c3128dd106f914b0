"""Repeated runs of lines on small made-up rows, against a brute-force version."""

import random
from collections import Counter

from tickloom.llm.lines import without_repeated_lines


def brute_force(rows, run_lines, run_words):
    """Every run that counts, of any length, looked up among all earlier ones."""
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0, k))
    seen, out = set(), [None] * len(rows)
    for k in order:
        lines = (rows[k][1] or "").split("\n")
        units = [(i, x.strip(" \t\r")) for i, x in enumerate(lines) if x.strip(" \t\r")]
        gone = set()
        for a in range(len(units)):
            for b in range(a + 1, len(units) + 1):
                run = tuple(x for _, x in units[a:b])
                if b - a >= run_lines or sum(x.count(" ") + 1 for x in run) >= run_words:
                    if run in seen:
                        gone |= {i for i, _ in units[a:b]}
                    seen.add(run)
        for i, x in enumerate(lines):
            if not x.strip(" \t\r") and i - 1 in gone:
                gone.add(i)
        out[k] = (rows[k][0], "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    return Counter(out)


def check(spark, rows, **options):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, row_id int, mark string").coalesce(1)
    found = without_repeated_lines(table, **options).collect()
    assert Counter(map(tuple, found)) == brute_force(rows, options.get("run_lines", 3), options.get("run_words", 50))
    return found


def test_later_runs_go(spark):
    passage = " ".join(f"w{i}" for i in range(55))
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\n c\r\n\nd\ny"), (3, None), (4, "b\nc"), (5, "q\nq\nq\nq\nq"), (6, ""), (7, "\n\n\n\n"),
            (8, f"one\n{passage}\ntwo"), (9, f"three\n{passage}"), (None, "a\nb\nc"), (None, "a\nb\nc"), (1, "a\nb\nc\nd\ne"), (10, "c\nx\nb\nc\nd")]
    found = {(r.doc_id, r.text) for r in check(spark, rows)}
    assert {(1, rows[0][1]), (1, ""), (2, "x\ny"), (3, ""), (4, "b\nc"), (5, "q"), (7, "\n\n\n\n"), (9, "three")} <= found
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equals_brute_force(spark):
    draw = random.Random(3)
    line = lambda: " ".join(draw.choice("ab") for _ in range(draw.choice([0, 1, 1, 2, 3])))
    rows = [(draw.randrange(40), "\n".join(line() for _ in range(draw.randrange(12)))) for _ in range(60)]
    for run_lines, run_words in ((3, 50), (4, 5), (1, 9), (2, 4)):
        check(spark, rows, run_lines=run_lines, run_words=run_words)
