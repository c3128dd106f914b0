"""Near-duplicate texts: similarity sketches, bands and a check on the full shingle sets.

Each text becomes the set of its distinct word shingles (see ``shingle_sets``).
A sketch has a fixed number of coordinates, filled by rounds of hashed bins: in
round i every element falls into one bin, the smallest element of a bin stays,
and earlier rounds win.  If bins are still empty after as many rounds as there
are coordinates, each of them takes the smallest element of the whole set, so
every coordinate is filled and two sets agree in one with a probability equal to
their Jaccard similarity.  Consecutive coordinates form bands; texts that agree
in a whole band meet in a bucket.

Links are confirmed on the full sets, never on sketches.  One bit of each
coordinate travels with a text: two texts whose bits differ far more often than
the wanted similarity allows (see ``most_differing``) are not compared.

A bucket of m texts is not expanded into its m * m pairs: each text is compared
with the bucket's most central text.  Only texts that are still outside the
bucket's largest component are then compared with its other texts: pair by pair
in small buckets, and in blocks of texts in large ones, where each block moves
as a whole and only links between different components come out.  So no link
between two components of a bucket is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import keep, with_row_number
from tickloom.llm.words import U64, mixed, texts

BANDS = 32
BAND_ROWS = 6
SMALL = 24  # texts of a bucket that are compared pair by pair
PIVOT_SHINGLES, MEMBER_SHINGLES = 50_000, 100_000  # about the size of the blocks of larger buckets
MISSED_BY_BITS = 1e-7  # probability that the bits rule out a pair just similar enough


def shingle_set(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct shingles of ``words`` consecutive words; a shorter text is one shingle."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(words, n)
    out = np.full(n - width + 1, width, U64)
    for k in range(width):
        out = mixed(out * U64(3) + hashes[k:n - width + 1 + k])
    return np.unique(out)


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a sorted non-empty set of 64-bit numbers."""
    out, filled = np.zeros(size, U64), np.zeros(size, bool)
    n, done = len(elements), 0
    step = max(1, int(np.ceil(size * np.log(size + 1) / n)))
    descending = elements[::-1]
    while done < size and not filled.all():
        rounds = np.arange(done, min(done + step, size), dtype=U64)[::-1]  # later rounds first: earlier ones overwrite
        salt = mixed(rounds + U64(1))
        scrambled = (descending[None, :] ^ salt[:, None]) * U64(0xD6E8FEB86659FD93)
        bins = ((scrambled >> U64(32)) * U64(size) >> U64(32)).ravel()
        value, hit = np.zeros(size, U64), np.zeros(size, bool)
        value[bins] = (descending[None, :] + salt[:, None]).ravel()
        hit[bins] = True
        hit &= ~filled
        out[hit] = value[hit]
        filled |= hit
        done += step
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = mixed(elements[None, :] ^ mixed(empty.astype(U64) + U64(size + 1))[:, None])
        out[empty] = order.min(axis=1)
    return out


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(bands, dtype=U64)
    for column in coordinates.reshape(bands, -1).T:
        keys = mixed(keys * U64(3) + column)
    return keys


def coordinate_bits(coordinates: np.ndarray) -> np.ndarray:
    """One scrambled bit of each coordinate, packed into 64-bit numbers (the last one padded with zeros)."""
    place = mixed(np.arange(1, len(coordinates) + 1, dtype=U64))
    packed = np.packbits((mixed(coordinates ^ place) >> U64(63)).astype(np.uint8))
    return np.pad(packed, (0, -len(packed) % 8)).view(U64)


def most_differing(coordinates: int, percent: int) -> int:
    """The most bits in which two sets with a similarity of ``percent`` hundredths may differ.

    A coordinate differs with a probability of 1 - similarity, its bit with half
    of that; more differing bits than returned are rarer than ``MISSED_BY_BITS``.
    """
    p, tail = (1 - percent / 100) / 2, 0.0
    for bits in range(coordinates, 0, -1):
        tail += math.comb(coordinates, bits) * p ** bits * (1 - p) ** (coordinates - bits)
        if tail > MISSED_BY_BITS:
            return bits
    return 0


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def sketches(documents: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(row_id, doc_id, text) to (row_id, doc_id, n_shingles, set_a, set_b, keys, bits); the set pair identifies the set."""
    numbers = -(-bands * rows // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for lo, hi, found in texts(column):
                sizes, prints, keys = np.zeros(hi - lo, np.int64), np.zeros((hi - lo, 2), U64), []
                bits = np.zeros((hi - lo, numbers), U64)
                for i in range(hi - lo):
                    elements = shingle_set(found.hashes[found.first[i]:found.first[i + 1]], words)
                    sizes[i] = len(elements)
                    if len(elements):
                        prints[i] = elements.sum(dtype=U64), mixed(elements).sum(dtype=U64)
                        coordinates = sketch(elements, bands * rows)
                        keys.append(band_keys(coordinates, bands))
                        bits[i] = coordinate_bits(coordinates)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                flat = np.concatenate(keys) if keys else np.zeros(0, U64)
                every = np.arange(0, bits.size + 1, numbers, dtype=np.int32)
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), part.column("doc_id"), pa.array(sizes), _signed(prints[:, 0].copy()),
                     _signed(prints[:, 1].copy()), pa.ListArray.from_arrays(pa.array(ends), _signed(flat)),
                     pa.ListArray.from_arrays(pa.array(every), _signed(bits.ravel()))],
                    ["row_id", "doc_id", "n_shingles", "set_a", "set_b", "keys", "bits"])

    return documents.mapInArrow(
        run, "row_id long, doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, bits array<long>")


def confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those (a, b) whose full sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_row = np.zeros(batch.num_rows, bool)
            for (lo, hi, left), right in zip(_aligned(batch.column("text_a")), _aligned(batch.column("text_b")), strict=True):
                one, two = (shingle_set(side.hashes, words) for side in (left, right[2]))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep_row[lo] = 100 * both >= percent * (len(one) + len(two) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep_row))

    body = documents.select("row_id", "text")
    full = (pairs.join(body.withColumnsRenamed({"row_id": "a", "text": "text_a"}), "a")
            .join(body.withColumnsRenamed({"row_id": "b", "text": "text_b"}), "b"))
    return full.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _aligned(column: pa.Array) -> Iterator[tuple]:
    """Words of one text at a time."""
    for i in range(len(column)):
        for part in texts(column.slice(i, 1)):
            yield i, i + 1, part[2]


def components(links: DataFrame) -> DataFrame:
    """(node, root) of each node of the links (a, b): root is the smallest node reachable.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each step
    is a minimum per node and a join, so a node with very many links is split
    like any other skewed key.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        small = (small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(small.select("u", F.col("low").alias("v"))).where("u > v").distinct())
        edges = keep(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _may_link(coordinates: int, percent: int) -> Column:
    """Whether a text and its pivot can be similar enough, by the sizes of their sets and the bits of their sketches."""
    sizes = 100 * F.least("n_shingles", "pivot_size") >= percent * F.greatest("n_shingles", "pivot_size")
    differing = [F.bit_count(F.col(f"bits_{i}").bitwiseXOR(F.col(f"pivot_{i}"))) for i in range(-(-coordinates // 64))]
    return sizes & (sum(differing[1:], differing[0]) <= most_differing(coordinates, percent))


def _outside(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members (key, row_id, ...) of buckets in several parts, with their ``root`` and whether they are ``outside`` the largest part."""
    named = members.join(roots.withColumnRenamed("node", "row_id"), "row_id", "left").withColumn("root", F.coalesce("root", "row_id"))
    largest = (named.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").drop("parts"))
    return named.join(largest, "key").withColumn("outside", F.col("root") != F.col("largest")).drop("largest")


def linked_in_blocks(members: DataFrame, documents: DataFrame, words: int, percent: int,
                     pivot_shingles: int = PIVOT_SHINGLES, member_shingles: int = MEMBER_SHINGLES) -> DataFrame:
    """Links (a, b) between the outside members of each bucket and its members of other components.

    The outside members of a bucket are cut into blocks and all its members into
    shares, both of bounded size; each block meets each share in one group.  A
    text is returned with one text of each component that it links to.
    """

    def sets(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
        for lo, hi, found in texts(column.combine_chunks()):
            for i in range(hi - lo):
                yield shingle_set(found.hashes[found.first[i]:found.first[i + 1]], words)

    def compare(pivots: pa.Table, others: pa.Table) -> pa.Table:
        a, b = [], []
        if pivots.num_rows and others.num_rows:
            ids, roots = (pivots.column(c).to_numpy() for c in ("row_id", "root"))
            found = list(sets(pivots.column("text")))
            sizes = np.array([len(x) for x in found])
            elements = np.concatenate(found)
            order = np.argsort(elements)
            elements, owner = elements[order], np.repeat(np.arange(len(found)), sizes)[order]
            names = zip(others.column("row_id").to_pylist(), others.column("root").to_pylist(), strict=True)
            for (row, root), one in zip(names, sets(others.column("text")), strict=True):
                first = np.searchsorted(elements, one)
                count = np.searchsorted(elements, one, "right") - first
                at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                both = np.bincount(owner[at], minlength=len(found))
                hits = np.flatnonzero((100 * both >= percent * (len(one) + sizes - both)) & (roots != root))
                hits = hits[np.unique(roots[hits], return_index=True)[1]]
                a += [row] * len(hits)
                b += ids[hits].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    before = F.sum("n_shingles").over(Window.partitionBy("key").orderBy("row_id")) - F.col("n_shingles")
    pivots = members.where("outside").withColumn("block", F.floor(before / pivot_shingles))
    cuts = (members.groupBy("key").agg(F.ceil(F.sum("n_shingles") / member_shingles).alias("shares"))
            .join(pivots.groupBy("key").agg(F.collect_set("block").alias("blocks")), "key"))
    body = documents.select("row_id", "text")
    left = (pivots.join(cuts, "key").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
            .select("key", "block", "share", "row_id", "root").join(body, "row_id"))
    right = (members.join(cuts, "key").withColumn("share", F.pmod(F.xxhash64("row_id"), "shares"))
             .withColumn("block", F.explode("blocks"))
             .select("key", "block", "share", "row_id", "root").join(body, "row_id"))
    left = left.toDF(*left.columns)  # both sides come from the same tables; this gives the columns of one new identities
    cell = ["key", "block", "share"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, "a long, b long")


def connected(sketched: DataFrame, documents: DataFrame, words: int, percent: int, coordinates: int,
              small: int = SMALL) -> DataFrame:
    """(node, root) of all texts with a confirmed link; ``sketched`` holds one row per distinct set."""
    names = [f"bits_{i}" for i in range(-(-coordinates // 64))]
    as_pivot = {"row_id": "pivot", "n_shingles": "pivot_size"} | {name: f"pivot_{i}" for i, name in enumerate(names)}
    keys = sketched.select("row_id", "n_shingles", *[F.col("bits")[i].alias(name) for i, name in enumerate(names)],
                           F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = keep(keys.join(shared, "key"), "buckets")
    body = keep(documents.select("row_id", "text").join(met.select("row_id").distinct(), "row_id", "left_semi"), "bucket-texts")
    central = met.groupBy("row_id").agg(F.sum("members").alias("weight"))
    first = (met.join(central, "row_id").groupBy("key")
             .agg(F.max(F.struct("weight", "row_id", "n_shingles", *names)).alias("first"))
             .select("key", "first.*").drop("weight").withColumnsRenamed(as_pivot))
    spokes = met.join(first, "key").where("row_id != pivot")
    pair = (F.least("row_id", "pivot").alias("a"), F.greatest("row_id", "pivot").alias("b"))
    may_link = _may_link(coordinates, percent)
    links = keep(confirmed(spokes.where(may_link).select(*pair).distinct(), body, words, percent), "near-links")
    roots = components(links)

    members = keep(_outside(spokes.where("members > 2").select("key", "members", "row_id", "n_shingles", *names), roots), "buckets")
    few = members.where(F.col("members") <= small)
    other = few.where("outside").drop("members", "outside").withColumnsRenamed(as_pivot | {"root": "pivot_root"})
    pairs = few.join(other, "key").where("root != pivot_root").where(may_link).select(*pair).distinct()
    many = members.where(F.col("members") > small).select("key", "row_id", "n_shingles", "root", "outside")
    more = keep(confirmed(pairs, body, words, percent).unionByName(linked_in_blocks(many, body, words, percent)), "near-links")
    if more.isEmpty():
        return roots
    return components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS,
                    small: int = SMALL, numbered: bool = False) -> DataFrame:
    """Every row with the component of similar texts it belongs to.

    Two texts are linked when the Jaccard similarity of their sets of ``words``
    consecutive lower-cased words is at least ``percent`` hundredths.  Texts
    without words (null, empty, white space) are linked with nothing.  Rows with
    equal sets are linked without being compared one by one.  ``component_id`` is
    the smallest id reachable; of rows with a null id, or sharing one, each is a
    row of its own (``row_id``), and ``kept`` marks the row that stays: the first
    one with the smallest id.  An empty table gives no rows.  With ``numbered``
    the ids are unique, not null and the same on every read of ``documents``;
    then the texts are read again where they are needed instead of copied.

    Returns doc_id, n_shingles, component_id, kept, component (a number shared by
    the component's rows) and row_id.
    """
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    source = source.withColumn("row_id", F.col("doc_id")) if numbered else keep(with_row_number(source), "texts")
    sketched = keep(sketches(source.select("row_id", "doc_id", "text"), words, bands, band_rows), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = keep(sketched.where("n_shingles > 0").groupBy(*same_set).agg(F.min("row_id").alias("row_id")), "distinct-sets")
    roots = connected(sketched.join(sets.select("row_id"), "row_id", "left_semi"), source, words, percent,
                      bands * band_rows, small)
    of_set = sets.join(roots.withColumnRenamed("node", "row_id"), "row_id", "left").select(
        *same_set, F.coalesce("root", "row_id").alias("component"))
    rows = keep(sketched.drop("keys", "bits").join(of_set, same_set, "left").select(
        "row_id", "doc_id", "n_shingles", F.coalesce("component", "row_id").alias("component")), "components")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first, "component").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_id") == F.col("row_id")).alias("kept"), "component", "row_id")
