"""Scores every document with a language model whose counts cover the whole training corpus.

Documents are read in blocks of a bounded number of words.  A block lists its
distinct words once; the counts of these words come back by a join, however
however large the vocabulary is.  The network learns from every text to learn
from once, in rounds that each take an equal share of every block: each task goes
on from the same weights over its blocks, and the results are averaged.  The same
rounds hold for corpora of any size.  Each block is then scored as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.language_model import CLASS_WORDS, CLASSES, HEAD, HEAD_CLASSES, TIERS, RecurrentModel, tier_of
from tickloom.llm.tables import keep, with_row_number
from tickloom.llm.words import texts

END_OF_TEXT = np.uint64(0x5EED0FE4D0C0FFEE)
BLOCK_WORDS = 2_000_000
ROUNDS = 4
# Stretches of text that are learned side by side.
LANES = 256
# Longer texts are learned in stretches of this many tokens side by side.
STRETCH = 5_000


def with_ends(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes with one end after each text, and where each text then begins."""
    return np.insert(hashes, first[1:], END_OF_TEXT), first + np.arange(len(first))


def packed_tokens(places: np.ndarray) -> bytes:
    """Word numbers in about two bytes each: like bytes of all numbers side by side, compressed."""
    return pa.compress(places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpacked_tokens(packed: bytes, size: int) -> np.ndarray:
    data = pa.decompress(packed, decompressed_size=4 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, size).T).view("<i4").ravel()


def word_blocks(documents: DataFrame) -> DataFrame:
    """(doc_id, learn, text) as blocks: the ids and marks, where each text begins, each token's place among the block's
    words (packed), the distinct words, and how often each occurs in texts to learn from."""

    def block(ids: list, learn: list, hashes: list, lengths: list) -> pa.RecordBatch:
        words, place = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(place, weights=np.repeat(np.concatenate(learn), np.concatenate(lengths)), minlength=len(words))
        first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        one = lambda x, kind: pa.array([x], pa.list_(kind))
        ids = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), one(np.concatenate(learn) > 0, pa.bool_()), one(first, pa.int64()), pa.array([packed_tokens(place)], pa.binary()),
             one(words.view(np.int64), pa.int64()), one(counts.astype(np.int64), pa.int64())],
            ["doc_ids", "learn", "first", "tokens", "words", "learned"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        size = 0
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(float)
            for lo, hi, found in texts(batch.column("text")):
                hashes, first = with_ends(found.hashes, found.first)
                for part, more in zip(held, (batch.column("doc_id").slice(lo, hi - lo), learn[lo:hi], hashes, np.diff(first)), strict=True):
                    part.append(more)
                size += len(hashes)
                if size >= BLOCK_WORDS:
                    yield block(*held)
                    held, size = ([], [], [], []), 0
        if size:
            yield block(*held)

    return documents.select("doc_id", "learn", "text").mapInArrow(
        run, "doc_ids array<long>, learn array<boolean>, first array<long>, tokens binary, words array<long>, learned array<long>")


def _tokens_of(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, ...]:
    """Where a block's texts begin, its tokens, and of each distinct word the count and the rank (-1 outside the head)."""
    first = batch.column("first")[i].values.to_numpy()
    tokens = unpacked_tokens(batch.column("tokens")[i].as_py(), int(first[-1]))
    places, found, ranks = (batch.column(x)[i].values for x in ("places", "counts", "ranks"))
    count, rank = np.zeros(int(tokens.max()) + 1), np.full(int(tokens.max()) + 1, -1)
    if places is not None:
        count[places.to_numpy()], rank[places.to_numpy()] = found.to_numpy(), ranks.to_numpy()
    return first, tokens, count, rank


def learned_parts(blocks: DataFrame, model: RecurrentModel, turn: int, rate: float) -> DataFrame:
    """(tokens, weights) of each task: how many tokens it learned from, and ``model``'s weights after them, times that number.

    In round ``turn`` every block gives each ``ROUNDS``-th of its stretches.
    """
    shipped = blocks.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shipped.value
        start, met = network.packed(), 0
        held: list[np.ndarray] = []

        def fit() -> int:
            """Learn from the stretches held; returns their number of tokens."""
            ends = np.cumsum([0, *map(len, held)])
            if held:
                network.fit(np.concatenate(held), ends, 1, LANES, rate, go_on=True)
                held.clear()
            return int(ends[-1])

        for batch in batches:
            for i in range(batch.num_rows):
                first, place, count, rank = _tokens_of(batch, i)
                wanted, lengths = batch.column("learn")[i].values.to_numpy(zero_copy_only=False), np.diff(first)
                if not wanted.any():
                    continue
                # Counted without this occurrence, so that words new to the corpus are met while learning.
                symbols = symbols_of(rank, count - 1)[place[np.repeat(wanted, lengths)]]
                ends = np.concatenate([[0], np.cumsum(lengths[wanted])])
                cuts = [np.arange(a, b, STRETCH) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                held += [x.astype(np.int16) for x in np.split(symbols, np.concatenate(cuts)[1:])[turn::ROUNDS]]
                # Few stretches would leave most lanes idle while the longest ones are learned.
                if sum(map(len, held)) >= LANES * STRETCH:
                    met += fit()
        met += fit()
        if met:
            yield _part(met, network.packed() * met)
            network.unpack(start)  # a worker that runs further tasks holds the same object

    return blocks.select("learn", "first", "tokens", "places", "counts", "ranks").mapInArrow(learn, "tokens long, weights binary")


def _part(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([weights.tobytes()], pa.binary())], ["tokens", "weights"])


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, weights = 0, 0.0
    for batch in batches:
        for n, row in zip(batch.column("tokens").to_pylist(), batch.column("weights"), strict=True):
            tokens, weights = tokens + n, weights + np.frombuffer(row.as_py())
    if tokens:
        yield _part(tokens, weights)


def _trained_model(blocks: DataFrame, tokens: int, seen: np.ndarray) -> RecurrentModel:
    """A network that has learned from all texts to learn from, once."""
    model = RecurrentModel()
    if not tokens:
        return model
    model.start_from(seen)
    sums = max(1, int(blocks.count() ** 0.5))
    for turn in range(ROUNDS):
        parts = learned_parts(blocks, model, turn, 0.01 * (1 - turn / ROUNDS))
        found = list(_sum_parts(iter(parts.repartition(sums).mapInArrow(_sum_parts, parts.schema).toArrow().to_batches())))
        if found:
            model.unpack(np.frombuffer(found[0].column("weights")[0].as_py()) / found[0].column("tokens")[0].as_py())
    return model


def symbols_of(ranks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The model's symbol of each word: its rank among the most frequent words, or the class of its count."""
    return np.where(ranks >= 0, ranks, HEAD + tier_of(counts))


def document_scores(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10-probability of every whole text, learned from the rows that ``held_out`` is not true for.

    Tokens are lower-cased words and one end per text; null texts have only the
    end.  ``base_score`` is the same text's score by add-one word counts.
    Repeated rows and null ids are scored like any other.  If nothing is left to
    learn from, all words are unseen and both scores are those of an untrained
    model.  An empty table gives no rows.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen while learning),
    train_tokens, base_score and score.
    """
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                              (~F.coalesce(held_out, F.lit(False))).alias("learn"))
    blocks = keep(with_row_number(word_blocks(source), "block"), "word-blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "learned")).alias("place", "of")).select(
        "block", "place", F.col("of.words").alias("word"), F.col("of.learned").alias("learned"))
    counts = keep(listed.where("learned > 0").groupBy("word").agg(F.sum("learned").alias("count")), "word-counts")

    top = counts.orderBy(F.desc("count"), "word").limit(HEAD).toArrow()
    head = top.column("word").to_numpy().view(np.uint64)
    tier = F.when(F.col("count") > 1, F.floor(F.log2("count"))).otherwise(0).cast("int")
    below = counts.join(F.broadcast(counts.sparkSession.createDataFrame(top.select(["word"]))), "word", "left_anti") if len(head) else counts
    tiers = {r["tier"]: r["held"] for r in below.groupBy(tier.alias("tier")).agg(F.sum("count").alias("held")).collect()}
    tokens, distinct, once, twice = (int(x or 0) for x in counts.agg(
        F.sum("count"), F.count(F.lit(1)), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first())
    unseen = (once + 1) / (once + 2 * twice + 2)
    in_tier = np.ones(64)
    for k, held in tiers.items():
        in_tier[k] = held
    # At most HEAD rows.
    ranks = counts.sparkSession.createDataFrame([(int(w), i) for i, w in enumerate(head.view(np.int64))], "word long, rank int")
    ranked = counts.join(F.broadcast(ranks), "word", "left").withColumn("rank", F.coalesce("rank", F.lit(-1)))
    answers = (listed.join(ranked, "word").where("count > 0").groupBy("block")
               .agg(*[F.collect_list(F.struct("place", "count", "rank")).alias("of")])
               .select("block", *[F.col(f"of.{x}").alias(f"{x}s") for x in ("place", "count", "rank")]))
    known = keep(blocks.select("block", "doc_ids", "learn", "first", "tokens").join(answers, "block", "left"), "known-blocks")
    seen = np.zeros(CLASSES)
    np.add.at(seen, np.arange(len(head)) // CLASS_WORDS, top.column("count").to_numpy())
    for k, held in tiers.items():
        seen[HEAD_CLASSES + min(k, TIERS - 1)] += held
    shipped = documents.sparkSession.sparkContext.broadcast(_trained_model(known, tokens, seen))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shipped.value
        for batch in batches:
            for i in range(batch.num_rows):
                ids, learn = (batch.column(x)[i].values for x in ("doc_ids", "learn"))
                first, place, count, ranks = _tokens_of(batch, i)
                symbols = symbols_of(ranks, count)
                rank = tier_of(count)
                share = np.where(symbols < HEAD, 1.0, np.where(
                    count == 0, unseen, np.where(count == 1, (1 - unseen) / max(once, 1), count / in_tier[rank])))
                spoken = network.log_likelihood(symbols[place], first) / np.log(10) + np.log10(share)[place]
                plain = np.log10((count + 1) / (tokens + distinct + 1))[place]
                total = lambda x, first=first: pa.array(np.add.reduceat(x, first[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pc.invert(learn), pa.array(np.diff(first)), total((count > 0)[place].astype(np.int64)), total(plain), total(spoken)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = known.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
