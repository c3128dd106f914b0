"""The corpus pipeline from documents to sequences, on documents made up for these tests."""

import random
import tempfile

import corpus_pipeline
import pytest

from tickloom.llm.tables import numbered_in_files

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, quality_score double, row_number int, copies int, _row int"


def sentence(pick, words):
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randrange(3, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    """Good texts in sentences, junk in digits, copies and near copies, with columns named like the pipeline's own."""
    pick = random.Random(2)
    good = [sentence(pick, pick.randrange(30, 120)) for _ in range(300)]
    texts = {i: t for i, t in enumerate(good)}
    texts |= {1000 + i: "".join(pick.choice("0123456789#$%") for _ in range(300)) for i in range(150)}
    texts |= {2000: "  " + good[0], 2001: good[0], 2002: good[1] + " more", 2003: None, 2004: ""}
    rows = [(i, t, "en", "ab"[i % 2], 0, 0.5, 1, 2, 3) for i, t in texts.items()]
    rows += [(5, texts[5], "en", "b", 0, 0.5, 1, 2, 3)] * 2 + [(None, good[7], None, None, None, None, None, None, None)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(root + "/documents.parquet")
    marks = [(i, int(i < 1000), 0) for i in texts if i < 2000]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(root + "/labels.parquet")
    return root


def test_rows_of_files_are_numbered_alike_on_every_read(spark, folder):
    table = numbered_in_files(spark.read.parquet(folder + "/documents.parquet"), "n")
    first, again = ({r.n: r.doc_id for r in table.collect()} for _ in range(2))
    assert first == again and len(first) == table.count()


def test_stages_and_run(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stage"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = [r.doc_id for r in docs.collect()]
    good = set(kept["quality classifier"])
    assert len(good & set(range(300))) > 280 and len(good & set(range(1000, 1150))) < 15
    exact = kept["exact dedup"]
    # The longest of equal texts stays; repeated rows are copies.
    assert len(exact) == len(set(exact)) and 2000 in exact and 0 not in exact and 2001 not in exact and exact.count(5) == 1
    near = kept["near dedup"]
    gone = set(exact) - set(near)
    assert len(gone) == 1 and gone < {1, 2002}  # of near copies any one stays
    assert set(kept["source mix"]) <= set(near) and set(kept["source mix"]) & {0, 1, 2, 3, 4, 5, 6}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(kept["source mix"])


def test_empty_documents(spark, folder):
    none = spark.read.parquet(folder + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
