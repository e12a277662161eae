"""Near-duplicate documents by weighted minwise hashing (ProbMinHash).

A text is a distribution over its word shingles. Every shingle sends out arrivals of
a Poisson process whose rate is the shingle's weight, each to a random place of the
signature, and the first arrival at a place stays there. Two texts agree in a place
with a probability that is their probability Jaccard similarity. Bands of places lead
to candidates, the rest of the signature rules most of them out, and the others are
verified on their whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.graph import components
from siftwell.llm.shingles import PRIME, mix, slices, weighted_shingles
from siftwell.session import materialise

SHINGLE = 5
BANDS, BAND_PLACES = 32, 6
PLACES = BANDS * BAND_PLACES
# The first bands find most links; all of them are used for what these leave apart.
FIRST_BANDS = 8
# An estimate has a standard deviation of 0.03 near the threshold. Pairs that are
# further below the threshold than this are not verified.
MARGIN = 0.1
TILE_ROWS = 1024


def signatures(texts: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """The signature of each text: in each place the shingle that arrives there first.

    A shingle stops once its next arrival would be too late for every place of its
    text, so most send out only one.
    """
    first = np.full(n_texts * PLACES, np.inf)
    shingle = np.zeros(n_texts * PLACES, dtype=np.uint64)
    time = np.zeros(len(hashes))
    rate, number = weights.astype(float), 0
    while len(hashes):
        number += 1
        random = mix(hashes + np.uint64(number * int(PRIME) % 2**64))
        time = time - np.log1p(-(random >> np.uint64(32)).astype(float) * 2.0**-32) / rate
        place = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
        place += texts * PLACES
        np.minimum.at(first, place, time)
        won = first[place] == time
        shingle[place[won]] = hashes[won]
        latest = first.reshape(n_texts, PLACES).max(axis=1)
        going = time < latest[texts]
        texts, hashes, rate, time = texts[going], hashes[going], rate[going], time[going]
    return shingle.reshape(n_texts, PLACES)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by the keys of its bands and a sketch of one byte a place."""
    for batch in batches:
        for first, data, offsets in slices(batch.column(batch.num_columns - 1)):
            n = len(offsets) - 1
            owners, hashes, counts = weighted_shingles(data, offsets, SHINGLE)
            signed = mix(signatures(owners, hashes, counts, n))
            keys = np.zeros((n, BANDS), dtype=np.uint64)
            for at in range(BAND_PLACES):
                keys = mix(keys * PRIME + signed[:, at::BAND_PLACES])
            has_words = np.bincount(owners, minlength=n) > 0
            sketches = (signed & np.uint64(0xFF)).astype(np.uint8)
            rest = batch.slice(first, n)
            yield pa.RecordBatch.from_arrays(
                [
                    *rest.columns[:-1],
                    pa.array([k if w else None for k, w in zip(keys.view(np.int64), has_words, strict=True)], pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                names=[*rest.schema.names[:-1], "bands", "sketch"],
            )


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The estimated similarity of every sketch on the left to every one on the right."""
    out = np.empty((len(left), len(right)), dtype=np.float32)
    for at, sketch in enumerate(left):
        out[at] = (right == sketch).mean(axis=1)
    return out


def strongest_tree(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join all sketches which chains of at least ``least`` connect, strongest first."""
    links = []
    best = np.full(len(sketches), -1.0, dtype=np.float32)
    source = np.zeros(len(sketches), dtype=np.int64)
    outside = np.ones(len(sketches), dtype=bool)
    at = 0
    for _ in range(len(sketches) - 1):
        outside[at] = False
        new = (sketches == sketches[at]).mean(axis=1)
        closer = outside & (new > best)
        best[closer], source[closer] = new[closer], at
        at = int(np.where(outside, best, -2.0).argmax())
        if best[at] >= least:
            links.append((int(source[at]), at))
    return links


def parts_of(bunch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The parts of buckets in a bunch of them, without those of a single row."""
    bunch = bunch.sort_values(["key", "part"], kind="stable")
    key, part = bunch["key"].to_numpy(), bunch["part"].to_numpy()
    new = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
    for start, end in zip([0, *new], [*new, len(bunch)], strict=True):
        if end - start > 1:
            yield bunch.iloc[start:end]


def pair_table(pairs: set[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(sorted(pairs), columns=["a", "b"], dtype="int64")


def link_trees(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each part of a bucket, the strongest links that join its similar texts."""

    def link(bunch: pd.DataFrame) -> pd.DataFrame:
        pairs = set()
        for rows in parts_of(bunch):
            nodes = rows["node"].to_numpy()
            for x, y in strongest_tree(sketch_matrix(rows), least):
                pairs.add((int(min(nodes[x], nodes[y])), int(max(nodes[x], nodes[y]))))
        return pair_table(pairs)

    return link


def close_pairs(rows: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs from two classes with an estimate of ``least``, the most similar first.

    A pair that shares several buckets counts in that of the first band only.
    """
    is_left, component, band = (rows[c].to_numpy() for c in ("is_left", "component", "band"))
    sketches, bands = sketch_matrix(rows), np.stack(rows["bands"])
    a, b = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    if not len(a) or not len(b):
        return a[:0], b[:0]
    estimate = agreement(sketches[a], sketches[b])
    x, y = np.nonzero((estimate >= least) & (component[a][:, None] != component[b]))
    order = np.argsort(-estimate[x, y], kind="stable")
    x, y = a[x[order]], b[y[order]]
    first = np.concatenate(
        [(bands[x[i : i + 65536]] == bands[y[i : i + 65536]]).argmax(axis=1) for i in range(0, len(x), 65536)] or [x]
    )
    return x[first == band[0]], y[first == band[0]]


def find_close(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Keep the rows of each part that a close pair needs."""
    columns = ["key", "part", "band", "node", "component", "is_left"]

    def find(bunch: pd.DataFrame) -> pd.DataFrame:
        found = [bunch.iloc[:0]]
        for rows in parts_of(bunch):
            x, y = close_pairs(rows, least)
            found.append(rows.iloc[np.union1d(x, y)])
        return pd.concat(found)[columns]

    return find


def link_classes(least: float, threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Link two classes of a part where any close pair between them is similar enough."""

    def link(bunch: pd.DataFrame) -> pd.DataFrame:
        pairs = set()
        for rows in parts_of(bunch):
            node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
            texts = list(shingled(pa.array(rows["text"], pa.large_string())))
            linked = set()
            for x, y in zip(*close_pairs(rows, least), strict=True):
                ends = (min(component[x], component[y]), max(component[x], component[y]))
                if ends not in linked and similarity(texts[x], texts[y]) >= threshold - 1e-9:
                    linked.add(ends)
                    pairs.add((int(min(node[x], node[y])), int(max(node[x], node[y]))))
        return pair_table(pairs)

    return link


def sketch_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), PLACES)


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """The probability Jaccard similarity of two sets of (shingles in order, counts)."""
    (a, n_a), (b, n_b) = left, right
    if not len(a) or not len(b):
        return 0.0
    p, q = n_a / n_a.sum(), n_b / n_b.sum()
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    x, y = p[in_a], q[in_b]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    only_p, only_q = 1.0 - x.sum(), 1.0 - y.sum()
    up_to, beyond = x.cumsum(), y.sum() - y.cumsum()
    return float((1.0 / ((only_p + up_to) / x + (only_q + beyond) / y)).sum())


def shingled(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles of each text, in order, and their counts."""
    for _, data, offsets in slices(texts):
        owners, hashes, counts = weighted_shingles(data, offsets, SHINGLE)
        ends = np.searchsorted(owners, np.arange(len(offsets)))
        for start, end in zip(ends, ends[1:], strict=False):
            yield hashes[start:end], counts[start:end]


def near_enough(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs (a, b, text_a, text_b) whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rounding must not lose a pair at the threshold.
            sides = zip(shingled(batch.column(2)), shingled(batch.column(3)), strict=True)
            keep = pa.array([similarity(x, y) >= threshold - 1e-9 for x, y in sides], pa.bool_())
            yield batch.select([0, 1]).filter(keep)

    return verify


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Classes of near-duplicate texts among ``docs`` (doc_id, text).

    Texts link if their probability Jaccard similarity over shingles of five words is
    at least ``threshold``; a class is everything that links connect. Returns doc_id,
    ``class_id`` (the smallest doc_id of the class), ``class_size`` (its rows), ``kept``,
    which is true for one row of each class, and ``text_hash``.

    Words are runs of letters and digits, whatever their case. Texts of fewer than
    five words have one shingle of them all. Texts without words, null and empty
    ones included, are in no class but their own, and kept. Equal texts always share
    a class. Repeated rows are duplicates of each other. A null doc_id counts as
    larger than all others. An empty table gives an empty result. Other columns are
    ignored.

    Equal texts are compared once. A large bucket is split, differently in each band,
    and each part yields a tree of links instead of all its pairs. What the verified
    trees connect isn't compared again: only the texts still apart from the bulk of
    their bucket are then held against all others in it.
    """
    identity = [F.xxhash64("text").alias("text_hash"), F.crc32("text").alias("text_crc")]
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, F.col("text").cast("string").alias("text"))
    signed = materialise(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", *identity, "text").mapInArrow(
            sign, "row long, doc_id long, text_hash long, text_crc long, bands array<long>, sketch binary"
        )
    )
    key = ["text_hash", "text_crc"]
    with_words = signed.filter(F.col("bands").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    copies = materialise(with_words.groupBy(*key).agg(first).select(*key, F.col("first.row").alias("node"), F.col("first.doc_id").alias("doc_id")))
    nodes = with_words.join(copies.select("node"), F.col("row") == F.col("node"), "left_semi")

    buckets = nodes.select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("size")).filter("size > 1")
    members = materialise(buckets.join(shared, ["band", "key"]))
    sketches = nodes.select(F.col("row").alias("node"), "sketch", "bands")

    def in_bunches(rows: DataFrame, size: int) -> DataFrame:
        """Group rows by bunches of about ``size``, each with whole parts of buckets."""
        bunch = F.pmod(F.xxhash64("key", "part"), F.lit(rows.count() // size + 1))
        return rows.withColumn("bunch", bunch)

    def with_texts(ends: DataFrame) -> DataFrame:
        """The text of each node in ``ends``."""
        wanted = copies.join(ends.distinct(), "node").withColumnRenamed("doc_id", "of")
        found = texts.select("doc_id", "text", *identity).join(wanted, key)
        found = found.filter(F.col("doc_id").eqNullSafe(F.col("of"))).select("node", "text")
        return materialise(found.dropDuplicates(["node"]))

    least = threshold - MARGIN
    part = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("size") / TILE_ROWS))
    early = materialise(members.filter(F.col("band") < FIRST_BANDS).select("key", "node", part.alias("part")))
    trees = materialise(
        in_bunches(early, 8192)
        .join(sketches.drop("bands"), "node")
        .groupBy("bunch")
        .applyInPandas(link_trees(least), "a long, b long")
        .distinct()
    )
    found = with_texts(trees.select(F.explode(F.array("a", "b")).alias("node")))
    links = materialise(
        trees.join(found.toDF("a", "text_a"), "a")
        .join(found.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(near_enough(threshold), "a long, b long")
    )
    joined = components(links)

    # Buckets that still hold several classes: all but the largest class meet everyone.
    placed = materialise(
        members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    classes = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    largest = classes.groupBy("band", "key").agg(
        F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n_all"), F.count("*").alias("n_classes")
    )
    apart = (
        placed.join(largest.filter("n_classes > 1"), ["band", "key"])
        .withColumn("is_apart", F.col("component") != F.col("top.component"))
        .withColumn("rows", F.ceil((F.col("n_all") - F.col("top.n")) / TILE_ROWS).cast("int"))
        .withColumn("columns", F.ceil(F.col("n_all") / TILE_ROWS).cast("int"))
    )
    across = F.explode(F.sequence(F.lit(0), F.col("columns") - 1))
    down = F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    spread = F.xxhash64("node", "key")
    left = apart.filter("is_apart").withColumn("column", across)
    left = left.withColumn("part", F.pmod(spread, "rows") * F.col("columns") + F.col("column"))
    right = apart.withColumn("row", down)
    right = right.withColumn("part", F.col("row") * F.col("columns") + F.pmod(spread, "columns"))
    fields = ["key", "part", "band", "node", "component"]
    tiles = materialise(
        left.select(*fields, F.lit(True).alias("is_left")).union(right.select(*fields, F.lit(False)))
    )
    close = materialise(
        in_bunches(tiles, 8192)
        .join(sketches, "node")
        .groupBy("bunch")
        .applyInPandas(
            find_close(least), "key long, part long, band int, node long, component long, is_left boolean"
        )
    )
    rest = (
        in_bunches(close, 2048)
        .join(sketches, "node")
        .join(with_texts(close.select("node")), "node")
        .groupBy("bunch")
        .applyInPandas(link_classes(least, threshold), "a long, b long")
    )
    classes = components(materialise(links.union(rest)))

    numbered = signed.join(copies.select(*key, "node"), key, "left").select(
        "row", "doc_id", "text_hash", F.when(F.col("bands").isNull(), F.col("row")).otherwise(F.col("node")).alias("node")
    )
    rows = materialise(
        numbered.join(classes, "node", "left").select("row", "doc_id", "text_hash", F.coalesce("component", "node").alias("class"))
    )
    heads = rows.groupBy("class").agg(first, F.count("*").alias("class_size"))
    return rows.join(heads, "class").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_hash",
    )


def without_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, and all their columns.

    Documents without words all stay.
    """
    each = near_duplicates(docs, threshold).groupBy("doc_id", "text_hash")
    counts = each.agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept")).filter("n_kept < n")
    marks = counts.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "n_kept")
    same = F.col("document.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("document.text") == F.col("hash"))
    rows = docs.select(F.struct(*docs.columns).alias("document")).join(marks, same, "left")
    once = rows.filter("n_kept > 0").dropDuplicates(["of", "hash"])
    return rows.filter("n_kept IS NULL").union(once).select("document.*")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
