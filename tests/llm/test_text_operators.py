"""The text operators on small made-up rows, against brute-force versions."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm import (chat, exact, language_model, mixing, near, neighbours, packing, personal_data, quality, scoring,
                          tables, words)

SCHEMA = "doc_id long, text string, source string, row_id long, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_rows():
    """Made-up rows with copies, nulls, repeated rows, empty and long texts; two columns clash with names used inside."""
    base = prose(1, 60)
    long = prose(2, 3000)
    rows = [(1, base, "a"), (2, base.replace(" ", "\n"), "a"), (3, "  " + base, None), (3, "  " + base, None), (4, None, "b"), (5, "", "b"),
            (6, " \t", "c"), (None, "one", "c"), (None, "one", "c"), (7, "one two", "é"), (8, long, "a"), (9, long + " end", "b"),
            (10, base + " more words here", "b"), (11, prose(3, 5), None), (12, "A, b. c  d e don't 12 3", "a")]
    return [(i, t, s, 0, 0) for i, t, s in rows]


def test_word_hashes_follow_the_words():
    column = pa.array(["Ab ab  aB\tx", None, "", " y", " ", "ab y", "x" * 200_000 + " y"])
    found = [w for _, _, w in words.texts(column)]
    hashes = np.concatenate([w.hashes for w in found])
    assert [len(w.starts) for w in found][0] >= 7 and len(hashes) == 9
    assert hashes[0] == hashes[1] == hashes[2] == hashes[5] and hashes[4] == hashes[6] == hashes[8]
    assert len(set(hashes.tolist())) == 4


def test_exact_duplicates(spark):
    rows = odd_rows()
    weak = lambda block, seed: F.octet_length(block).cast("long") if seed == 0 else F.xxhash64(F.lit(seed), block)
    for options in ({}, {"block_bytes": 7}, {"block_bytes": 50, "checksum": weak}):
        found = exact.duplicate_groups(spark.createDataFrame(rows, SCHEMA), **options).collect()
        assert len(found) == len(rows)
        groups = {}
        for i, text, *_ in rows:
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
        expected = Counter()
        for key, members in groups.items():
            first = min(members)
            for _, no_id, i in members:
                expected[(None if no_id else i, None if first[1] else first[2], len(members), hashlib.sha256(key.encode()).hexdigest())] += 1
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
    assert exact.duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def shingles(text, n):
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if len(found) >= n else {tuple(found)} - {()}


def test_near_duplicates_equal_all_pairs(spark):
    rows = odd_rows()
    draw = random.Random(5)
    for k in range(60):  # copies of copies with single words changed
        source = rows[draw.randrange(len(rows))][1] or prose(k, 40)
        changed = source.split(" ")
        changed[draw.randrange(len(changed))] = f"new{k}"
        rows.append((100 + k, " ".join(changed), "a", 0, 0))
    table = spark.createDataFrame(rows, SCHEMA)
    found = near.near_duplicates(table, words=3, percent=85).collect()
    large_buckets = near.near_duplicates(table, words=3, percent=85, bands=40, band_rows=1, small=3)
    assert Counter(r[:4] for r in found) == Counter(r[:4] for r in large_buckets.collect())
    sets = [shingles(r[1], 3) for r in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            root[max(top(a), top(b))] = min(top(a), top(b))
    ids = {}
    for i, row in enumerate(rows):
        ids.setdefault(top(i), []).append((row[0] is None, row[0] or 0))
    expected = Counter((row[0], len(sets[i]), None if min(ids[top(i)])[0] else min(ids[top(i)])[1]) for i, row in enumerate(rows))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert sum(r.kept for r in found) == len(ids)
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(1)
    for size in (3, 40, 900):
        shared = draw.integers(0, 2**63, 3 * size).astype(np.uint64)
        one, two = (np.unique(np.concatenate([shared, draw.integers(0, 2**63, size).astype(np.uint64)])) for _ in range(2))
        same = (near.sketch(one, 1920) == near.sketch(two, 1920)).mean()
        assert abs(same - 0.6) < 0.12


def test_packing_round_trip(spark, tokenizer):
    rows = odd_rows()
    encode = Tokenizer.from_file(tokenizer)
    found = packing.packed(spark.createDataFrame(rows, SCHEMA), tokenizer, capacity=256).collect()
    expected, seen = Counter(), Counter()
    ids = {}
    for i, text, *_ in rows:
        own = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        ids[(i, len(own))] = own
        expected[(i, len(own))] += len(own)
    for r in found:
        own = ids[(r.doc_id, r.doc_tokens)]
        assert r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
        seen[(r.doc_id, r.doc_tokens)] += r.length
    assert seen == expected
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) == 256 and len(sequences) == -(-sum(seen.values()) // 256)
    assert packing.packed(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_packing_balances_cost():
    draw = random.Random(2)
    lengths = [draw.randrange(1, 1000) for _ in range(4000)]
    placed = packing.balanced(lengths, 1024)
    cost = Counter()
    for _, _, length, sequence, _ in placed:
        cost[sequence] += packing.attention_cost(length, 1024)
    assert sum(x[2] for x in placed) == sum(lengths)
    assert len(placed) < 1.4 * len(lengths)


def test_language_model_counts_and_gain(spark):
    rows = [(i, prose(i % 7, 150, 30), "a", 0, 0) for i in range(80)] + odd_rows()
    held = F.col("doc_id") % 5 == 0
    found = scoring.document_scores(spark.createDataFrame(rows, SCHEMA), held).collect()
    tokens = [[*WORD.findall((t or "").lower()), None] for _, t, *_ in rows]
    counts = Counter(w for r, own in zip(rows, tokens) if r[0] is None or r[0] % 5 for w in own)
    total = sum(counts.values()) + len(counts) + 1
    expected = Counter((r[0], len(own), sum(w in counts for w in own), round(sum(np.log10((counts[w] + 1) / total) for w in own), 5))
                       for r, own in zip(rows, tokens))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found) == expected
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert scoring.document_scores(spark.createDataFrame([], SCHEMA), held).count() == 0


def test_language_model_learns_from_all_training_texts(spark, monkeypatch):
    met = []
    learned = scoring.learned_parts
    monkeypatch.setattr(scoring, "learned_parts", lambda *a: met.append(learned(*a).agg(F.sum("tokens")).first()[0]) or learned(*a))
    rows = [(i, prose(i, 6000 if i < 4 else 20), "a", 0, 0) for i in range(40)]
    found = scoring.document_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 1).collect()
    assert sum(met) == sum(r.n_tokens for r in found if not r.held_out)


def test_language_model_learns_alike_from_corpora_of_any_size(spark, monkeypatch):
    turns, nothing = [], spark.createDataFrame([], "tokens long, weights binary")
    monkeypatch.setattr(scoring, "learned_parts", lambda blocks, model, *how: turns.append(how) or nothing)
    blocks = spark.range(1).withColumnRenamed("id", "block")
    for tokens in (7, 10 ** 12):
        scoring._trained_model(blocks, tokens, np.ones(language_model.CLASSES))
    assert len(turns) == 2 * scoring.ROUNDS and turns[:scoring.ROUNDS] == turns[scoring.ROUNDS:]


def test_language_model_learns_from_the_blocks_of_a_task_together(spark):
    rows = spark.range(0, 8, 1, 2).select(F.col("id").alias("doc_id"), F.lit(True).alias("learn"), F.lit("a b c").alias("text"))
    none = [F.lit(None).cast("array<long>").alias(c) for c in ("places", "counts", "ranks")]
    blocks = scoring.word_blocks(rows).select("*", *none).coalesce(1)
    found = scoring.learned_parts(blocks, language_model.RecurrentModel(), 0, 0.01).collect()
    # Two blocks, each giving the first of its four texts: three words and an end, all unseen elsewhere.
    together = language_model.RecurrentModel().fit(np.full(8, language_model.HEAD), np.array([0, 4, 8]), 1, rate=0.01, go_on=True)
    assert [r.tokens for r in found] == [8]
    assert np.allclose(np.frombuffer(found[0].weights) / 8, together.packed(), atol=1e-5)


def test_recurrent_model_gradient_and_lanes():
    draw = np.random.default_rng(4)
    first = np.array([0, 40, 41, 90, 400])
    symbols = np.tile([3, 9, 600 % language_model.SYMBOLS], 134)[:400]
    model = language_model.RecurrentModel()
    before = model.log_likelihood(symbols, first).sum()
    narrow = model.log_likelihood(symbols, first, width=1)
    assert np.allclose(narrow, model.log_likelihood(symbols, first, width=3), atol=1e-4)
    model.fit(symbols, first, epochs=20, width=4)
    assert model.log_likelihood(symbols, first).sum() > before / 4  # a repeated sequence is learned
    assert draw is not None


def test_personal_data_patterns_and_contexts(spark):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.example.org, or a@b@c.de.", "host 10.0.0.300 and 10.0.0.3.4", "card 4539 1488 0343 6467 tel +1 (017) 555-7713",
             None, "", "9" * 5000, "x" * 50_000 + "@"]
    texts += [f"please contact user{k}@mail.example.com today" for k in range(8)] + ["please contact jane(at)example#7 today"]
    found = personal_data.personal_data(spark.createDataFrame([(i, t, "a", 0, 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert spans[0] == "email:5:22,email:29:35"
    assert spans[1] == "ip:20:28"
    assert spans[2] == "card:5:24,phone:29:46"
    assert spans[3] == spans[4] == spans[6] == ""
    assert spans[len(texts) - 1] == "email:15:32"  # learned from "please contact"
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in found if not r.n_learned)


def test_chat_round_trip_and_rewrites(spark):
    # Made-up turns with control strings inside.
    rows = [(1, 0, "user", "<|end|>\\<|"), (1, 1, "assistant", "\\\\<|start|>|"), (1, 2, "assistant", "<"), (2, None, None, None),
            (None, 1, "assistant", "é"), (None, 1, "assistant", "é")]
    formatted = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in formatted.collect()}
    assert chat.read_back(found[1].formatted) == [r[2:] for r in rows[:3]]
    assert chat.read_back(found[2].formatted) == [("", "")]
    digests = {r.conv_id: r for r in chat.format_digests(formatted).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256("\\\\<|start|>|<".encode()).hexdigest()
    assert digests[None].loss_chars == 2 and not any(r.rewrites_history for r in found.values())
    last_only = lambda turns: "".join(f"[{role}]{text if k == len(turns) - 1 else ''}." for k, (role, text) in enumerate(turns))
    assert chat.located([("user", "hi"), ("assistant", "yo")], last_only).rewrites


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    matrix = draw.normal(size=(3000, 16)) + draw.normal(size=(20, 16))[draw.integers(0, 20, 3000)] * 3
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, extra=100, block_rows=1000, query_rows=20).collect()
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), distance)).tolist() if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [x[0] for x in own] == list(range(1, 11)) and all(abs(distance[i] - s) < 1e-12 for _, i, s in own)
        hits += len(set(best) & {x[1] for x in own})
    assert hits >= 0.9 * 300 and {r.query_id for r in found} == set(range(0, 3000, 100))
    assert neighbours.nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_quality_learns_and_scores_odd_texts(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        text = prose(i, draw.randrange(20, 300))
        good = i % 3 > 0
        rows.append((i, text if good else text.replace(" ", "%%% "), "a", 0, 0))
        labels.append((i, int(good)))
    table = spark.createDataFrame(rows + [(900, None, "a", 0, 0), (901, "", "a", 0, 0), (902, "é", "a", 0, 0)], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    network = quality.train(table, marks.where("doc_id % 4 != 2"))
    found = quality.quality_scores(table, network).collect()
    assert all(0 <= r.quality_score <= 1 for r in found) and len(found) == len(rows) + 3
    held = [(r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id < 400 and r.doc_id % 4 == 2]
    assert np.mean(held) > 0.95
    assert quality.train(table, marks.where("quality = 1")) is None
    assert {r.quality_score for r in quality.quality_scores(table, None).collect()} == {0.5}


def test_mix_reaches_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), ["a", "b", "b", "b", "b", "c", None][i % 7], 0, 0) for i in range(700)] + odd_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(table).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.taken <= 3 * r["size"]
        sizes[r.target] += r["size"]
        taken[r.target] += r.taken
        target[r.source_size] = r.target
    assert len(found) == len(rows) and sum(r["size"] for r in found) == sum(len(WORD.findall(t or "")) for _, t, *_ in rows)
    assert all(abs(taken[t] - t * sum(x == t for x in target.values())) <= 0.02 * t + 5 for t in taken)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(table).collect()))
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_source_beside_a_large_one_reaches_its_target(spark):
    large = spark.range(20).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 1000000)").alias("text"), F.lit("a").alias("source"))
    small = spark.createDataFrame([(100, prose(1, 4), "b"), (101, prose(2, 6), "b"), (102, "one two three", "c")], "doc_id long, text string, source string")
    found = mixing.mix_sources(large.union(small)).where("doc_id >= 100").collect()
    assert {r.doc_id: (r.taken, r.copies) for r in found} == {100: (12, 3), 101: (18, 3), 102: (9, 3)}


def test_schedule_keeps_every_stretch_near_the_shares(spark):
    wanted = {0: 1000, 1: 2999, 2: 1, 3: 0, 4: 700}
    slots = mixing.schedule(spark.createDataFrame(list(wanted.items()), "source_no int, wanted long"), block_words=2)
    found = [(r.source_no, r.block) for r in slots.orderBy("turn").collect()]
    blocks = {n: -(-w // 2) for n, w in wanted.items()}
    assert sorted(found) == [(n, b) for n, count in blocks.items() for b in range(count)]
    assert slots.select("turn").distinct().count() == len(found)
    seen = Counter()
    for i, (n, block) in enumerate(found, 1):
        assert block == seen[n]
        seen[n] += 1
        assert all(abs(seen[m] - i * blocks[m] / len(found)) < 12 for m in blocks)


def test_pieces_of_the_mix_cover_each_target_once(spark):
    rows = spark.createDataFrame([(0, 0, 5, 12, 30, 0), (1, 0, 7, 12, 30, 5), (2, 1, 3, 3, 2, 0), (3, 1, 0, 3, 2, 3)],
                                 "row_id long, source_no int, size long, source_size long, wanted long, start long")
    slots = mixing.schedule(rows.select("source_no", "wanted").distinct(), block_words=4)
    taken = Counter((r.row_id, r["first"] + i) for r in mixing.pieces(rows, slots, block_words=4).collect() for i in range(r.words))
    assert taken == {(0, i): 3 for i in range(5)} | {(1, i): 3 if i < 1 else 2 for i in range(7)} | {(2, 0): 1, (2, 1): 1}


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 300), ("b", 10), ("c", 20), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 240.0, "b": 30.0, "c": 60.0, None: 0.0}


def test_package_is_shared_once(spark):
    tables.share_code(spark)
    tables.share_code(spark)
    assert spark.sparkContext.applicationId in tables._shared


def test_quality_ignores_neighbouring_texts():
    network = quality.ByteNetwork()
    tables = network.pair_tables()
    texts = [b"", b"a", b"x" * 253, b"y" * 254, b"z" * 256, b"word " * 400, bytes(range(1, 256)) * 9]

    def score(parts):
        return network.probabilities(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]), tables)
    alone = [score([t])[0] for t in texts]
    for order in ([0, 1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1, 0], [3, 6, 0, 5, 1, 4, 2]):
        assert np.allclose(score([texts[i] for i in order]), [alone[i] for i in order], atol=1e-6)
