"""Quality scores from a small convolutional network over the bytes of a text, in numpy.

Learned filters slide over every byte of the document.  Their strongest answers
within each overlapping chunk form the chunk's features, a small dense layer
turns them into a logit, and the mean logit of all chunks gives the document's
probability of being good.  Scoring reads whole texts; only training uses
windows of a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.words import buffers, slices

WIDTH = 4
FILTERS = 16
HIDDEN = 16
STRIDE = 256
CHUNK = 2 * STRIDE
STRETCH = 64 * STRIDE
TRAINING_ROWS = 6000
WINDOWS_PER_ROW = 3
THRESHOLD = 0.7


class ByteNetwork:
    """Filters of ``WIDTH`` bytes, max-pooled over chunks, and two dense layers."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
            "inner": draw.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "inner_bias": np.zeros(HIDDEN, np.float32),
            "outer": draw.normal(0, 0.3, HIDDEN).astype(np.float32),
            "outer_bias": np.zeros(1, np.float32),
        }

    def fit(self, windows: np.ndarray, good: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01,
            seed: int = 5) -> ByteNetwork:
        """Adam on the logistic loss of ``windows`` (rows of CHUNK + WIDTH bytes) with labels 0 and 1."""
        w, draw = self.weights, np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        share = float(good.mean())
        cost = np.where(good > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        step = 0
        for _ in range(epochs):
            for picked in np.array_split(draw.permutation(len(good)), max(1, len(good) // batch)):
                data, n = windows[picked], len(picked)
                answers = sum(w["filters"][j].take(data[:, j:j + CHUNK], axis=0) for j in range(WIDTH))
                at = answers.argmax(axis=1)
                pooled = np.tanh(np.take_along_axis(answers, at[:, None], axis=1)[:, 0] / 4)
                inner = pooled @ w["inner"] + w["inner_bias"]
                active = np.maximum(inner, 0)
                logit = active @ w["outer"] + w["outer_bias"]
                error = ((1 / (1 + np.exp(-logit)) - good[picked]) * cost[picked] / n).astype(np.float32)
                back = error[:, None] * w["outer"] * (inner > 0)
                to_pool = (back @ w["inner"].T) * (1 - pooled ** 2) / 4
                filters = np.zeros_like(w["filters"])
                for j in range(WIDTH):
                    np.add.at(filters[j], (data[np.arange(n)[:, None], at + j], np.arange(FILTERS)[None]), to_pool)
                slope = {"filters": filters, "inner": pooled.T @ back, "inner_bias": back.sum(0), "outer": active.T @ error,
                         "outer_bias": error.sum(keepdims=True)}
                step += 1
                for k, g in slope.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-6)
        return self

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters' answers to every two bytes, so that four bytes take two lookups."""
        f = self.weights["filters"]
        return tuple((f[j][:, None] + f[j + 1][None]).reshape(65536, FILTERS) for j in (0, 2))

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """One probability for each text ``data[offsets[i]:offsets[i + 1]]``; an empty text is one chunk of zero bytes.

        Every text ends in zero bytes of its own, and no filter reads the text
        after it, so a text has the same score whatever stands beside it.
        """
        lengths = np.diff(offsets)
        strides = np.maximum(2, -(-(lengths + WIDTH - 1) // STRIDE))
        first = np.concatenate([[0], np.cumsum(strides)])
        padded = np.zeros(int(first[-1]) * STRIDE + WIDTH, np.uint8)
        for i in range(len(lengths)):
            at = int(first[i]) * STRIDE
            padded[at:at + int(lengths[i])] = data[offsets[i]:offsets[i + 1]]
        pairs = (padded[:-1].astype(np.uint16) << 8) | padded[1:]
        peaks = np.empty((int(first[-1]), FILTERS), np.float32)
        final = np.zeros(len(peaks), bool)
        final[first[1:] - 1] = True
        silence = tables[0][0] + tables[1][0]
        for at in range(0, len(peaks) * STRIDE, STRETCH):
            end = min(at + STRETCH, len(peaks) * STRIDE)
            answers = tables[0].take(pairs[at:end], axis=0)
            answers += tables[1].take(pairs[at + 2:end + 2], axis=0)
            answers = answers.reshape(-1, STRIDE, FILTERS)
            answers[final[at // STRIDE:end // STRIDE], 1 - WIDTH:] = silence
            peaks[at // STRIDE:end // STRIDE] = answers.max(axis=1)
        chunk = np.maximum(peaks[:-1], peaks[1:])
        w = self.weights
        logits = np.maximum(np.tanh(chunk / 4) @ w["inner"] + w["inner_bias"], 0) @ w["outer"] + w["outer_bias"]
        # Chunks that span two texts are no text's; each text's own are summed apart, so that neighbours don't round them.
        own = np.delete(logits.astype(np.float64), first[1:-1] - 1)
        mean = np.add.reduceat(own, np.concatenate([[0], np.cumsum(strides - 1)[:-1]])) / (strides - 1)
        return 1 / (1 + np.exp(-np.clip(mean, -60, 60)))


def _window_starts(size: int) -> list[int]:
    """Starts of the training windows of a text, spread over all of it."""
    last = max(0, size - CHUNK)
    return sorted({last * k // max(1, WINDOWS_PER_ROW - 1) for k in range(WINDOWS_PER_ROW)})


def train(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network fitted on at most ``most_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); rows with nulls are left out and
    repeated ones count once.  None if not both labels occur.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            windows, marks = [], []
            for i, mark in enumerate(batch.column("quality").to_pylist()):
                body = data[offsets[i]:offsets[i + 1]]
                for at in _window_starts(len(body)):
                    windows.append(body[at:at + CHUNK].tobytes().ljust(CHUNK + WIDTH, b"\0"))
                    marks.append(mark)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(marks, pa.int32())], ["part", "good"])

    sample = (documents.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
              .mapInArrow(cut, "part binary, good int").toArrow().sort_by([("part", "ascending"), ("good", "ascending")]))
    good = sample.column("good").to_numpy().astype(np.float32)
    if len(np.unique(good)) < 2:
        return None
    windows = np.frombuffer(b"".join(sample.column("part").to_pylist()), np.uint8).reshape(len(good), -1)
    return ByteNetwork().fit(windows, good)


def quality_scores(documents: DataFrame, network: ByteNetwork | None, text_column: str = "text",
                   score_column: str = "quality_score") -> DataFrame:
    """``documents`` with a last column ``score_column`` from 0 to 1, higher for better texts.

    Every row keeps all its columns; none may be called ``score_column``.  Null
    texts score as empty ones, repeated rows get equal scores, and an empty
    table gives no rows.  Without a network (no labels of both kinds) every
    score is 0.5.
    """
    tables = network.pair_tables() if network else None
    schema = T.StructType([*documents.schema.fields, T.StructField(score_column, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(batch.schema.get_field_index(text_column)))
            scores = np.full(batch.num_rows, 0.5)
            if network:
                for lo, hi in slices(offsets):
                    scores[lo:hi] = network.probabilities(data, offsets[lo:hi + 1], tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_column])

    return documents.mapInArrow(run, schema)
