"""Repeated passages of words on small made-up rows, against a brute-force version."""

import random

from tickloom.llm.passages import repeated_passages, without_repeats


def test_passages_inside_lines_go(spark):
    passage = [f"w{i}" for i in range(60)]
    rows = [(1, "one " + " ".join(passage) + " two"), (2, " three " + " ".join(passage[:30]) + "\n" + "  ".join(passage[30:]) + " four\nfive"),
            (3, "six " + " ".join(passage[:49]) + " seven"), (4, None), (5, "\n".join(["a b", " ".join(passage), "c"]))]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found} == {
        1: (rows[0][1], 1, 0), 2: (" three \nfour\nfive", 3, 0), 3: (rows[2][1], 1, 0), 4: ("", 1, 0), 5: ("a b\nc", 3, 1)}


def test_places_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abcdefgh"[:draw.choice([1, 2, 8])]) for _ in range(draw.randrange(60))) for _ in range(50)]
    table = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row_id long, doc_id long, text string")
    for run_words in (4, 7, 20):
        seen, expected = set(), {}
        for k, text in enumerate(texts):
            words = text.split()
            for i in range(len(words) - run_words + 1):
                passage = tuple(words[i:i + run_words])
                if passage in seen:
                    expected.setdefault(k, []).append(i)
                seen.add(passage)
        assert {r.row_id: r.starts for r in repeated_passages(table, run_words).collect()} == expected
