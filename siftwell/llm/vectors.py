"""Exact searches among embedding vectors: the best inner products, and near copies.

Both work on blocks of vectors with a bounded number of rows, so that a task holds
two small matrices at a time and no pair of vectors becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.llm.graph import components
from siftwell.session import materialise

# ---- Search by inner product ----

# Numbers of segments, from coarse to fine, by whose statistics candidates are ruled out.
SEGMENTS = (4, 16)


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Stack vectors, with zeros after the shorter ones; the width is a multiple of the segments."""
    width = max(map(len, vectors), default=0)
    width += -width % SEGMENTS[-1]
    out = np.zeros((len(vectors), width))
    for at, vector in enumerate(vectors):
        out[at, : len(vector)] = vector
    return out


def widen(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled by the root of its length.

    The inner product of two rows of statistics is never below that of the vectors:
    within a segment it is that of the means plus that of the parts around them,
    which is at most the product of the deviations.
    """
    if not values.shape[1]:
        return np.zeros((len(values), 2))
    parts = values.reshape(len(values), segments, -1)
    scale = np.sqrt(parts.shape[2])
    return np.concatenate([parts.mean(axis=2) * scale, parts.std(axis=2) * scale], axis=1)


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query of one block."""
    columns = ["query_row", "query_id", "vec_id", "score"]
    if queries.empty or rows.empty:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
    left, right = matrix(queries["vector"]), matrix(rows["vector"])
    width = max(left.shape[1], right.shape[1])
    left, right = widen(left, width), widen(right, width)
    ids, own, sources = rows["vec_id"].to_numpy(), queries["row"].to_numpy(), rows["row"].to_numpy()
    # Above this, products of integers stop being exact in double precision.
    exact = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width < 2**53
    levels = [(statistics(left, n), statistics(right, n)) for n in SEGMENTS]
    found = []
    for at in range(0, len(left), 64):
        part = slice(at, at + 64)
        alive = np.arange(len(right))
        floor = np.full(len(left[part]), -np.inf)
        for of_queries, of_rows in levels:
            bound = of_queries[part] @ of_rows[alive].T
            if floor[0] == -np.inf and len(alive) > k + 1:
                # The exact scores of the most promising rows set what others must reach.
                best = np.argpartition(-bound, k, axis=1)[:, : k + 1]
                scores = np.einsum("qd,qkd->qk", left[part], right[best])
                scores[sources[best] == own[part, None]] = -np.inf
                floor = np.sort(scores, axis=1)[:, 1]
            slack = 1e-9 * np.abs(bound) + 1e-6
            alive = alive[(bound + slack >= floor[:, None]).any(axis=0)]
        if exact:
            scores = (left[part] @ right[alive].T).astype(np.int64)
        else:
            scores = left[part].astype(np.int64) @ right[alive].astype(np.int64).T
        for query, row in enumerate(scores, at):
            others = np.flatnonzero(sources[alive] != own[query])
            if len(others) > k:
                values = row[others]
                others = others[values >= np.partition(values, -k)[-k]]
            order = np.lexsort((ids[alive[others]], -row[others]))[:k]
            others = others[order]
            found.append(
                pd.DataFrame(
                    {
                        "query_row": own[query],
                        "query_id": queries["vec_id"].iat[query],
                        "vec_id": ids[alive[others]],
                        "score": row[others],
                    }
                )
            )
    return pd.concat(found)[columns]


def search_top(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    query_block: int = 2048,
    row_block: int = 16384,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, exactly.

    ``vectors`` has vec_id and embedding. Components count as floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; equal scores go by vec_id.

    A row is no candidate for itself. Rows take no part if vec_id is null or if the
    vector is null or holds null or non-finite components. Repeated rows are rows
    like any other, so their queries are answered twice. Vectors of different
    lengths compare as if zeros followed the shorter one. Fewer than ``k`` other
    rows give as many results. Other columns are ignored.
    """
    rows = materialise(
        vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
    )
    count = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    n_queries, n_rows = -(-count.queries // query_block) or 1, -(-count["all"] // row_block) or 1

    def deal(table: DataFrame, blocks: int, name: str, over: int, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(over - 1))).alias(other)
        block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(name)
        return table.select("row", "vec_id", "vector", block, every)

    queries = deal(rows.filter("is_query"), n_queries, "query_part", n_rows, "row_part")
    candidates = deal(rows, n_rows, "row_part", n_queries, "query_part")
    keys = ["query_part", "row_part"]
    found = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInPandas(
            lambda a, b: search_block(a, b, k), "query_row long, query_id long, vec_id long, score long"
        )
    )
    best = Window.partitionBy("query_row", "query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth of ``embeddings`` among all of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search_top(vectors, F.col("vec_id") % 20 == 0)


# ---- Near copies by cosine ----

BLOCK_WIDTH = 8
CELL_BITS = 6


class Subspaces:
    """Rotated low-dimensional blocks of unit vectors, each cut into cells by signs.

    If two unit vectors are within a squared distance, then in at least one block
    they are within that block's part of it, in proportion to its width. Vectors
    that close in a block share a cell, or one of them lies so near the border of
    the other's cell that it visits it.
    """

    def __init__(self, width: int, cosine: float):
        turn, _ = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
        self.turn = turn
        self.edges = list(range(0, width, BLOCK_WIDTH)) + [width]
        # Rounding must not lose a pair, so budgets are a little wider.
        self.budgets = [
            (2 - 2 * cosine) * (b - a) / width + 1e-9
            for a, b in zip(self.edges, self.edges[1:], strict=False)
        ]

    def block(self, rotated: np.ndarray, number: int) -> np.ndarray:
        return rotated[:, self.edges[number] : self.edges[number + 1]]

    def cells(self, rotated: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and the cells they are in or visit, with whether it is their own cell.

        Of two cells whose vectors can be close, those of the lower visit the higher.
        """
        part = self.block(rotated, number)[:, :CELL_BITS]
        bits = np.arange(part.shape[1])
        own = ((part > 0) << bits).sum(axis=1)
        flips = np.arange(1 << part.shape[1])
        cost = part**2 @ (flips >> bits[:, None] & 1)
        rows, flip = np.nonzero(cost <= self.budgets[number])
        cell = own[rows] ^ flip
        keep = cell >= own[rows]
        return rows[keep], cell[keep], flip[keep] == 0


def unit(vectors: pd.Series, kind: str) -> np.ndarray:
    """Unit vectors in double precision, from the bytes of the stored ones."""
    values = np.frombuffer(b"".join(vectors), dtype=kind).reshape(len(vectors), -1).astype(float)
    # Scaled first, so that squares neither overflow nor vanish.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def link_tile(tile: pd.DataFrame, width: int, kind: str, cosine: float) -> pd.DataFrame:
    """Count the links of the vectors in one tile, and join those linked to one of them.

    A pair counts in the first block in which it is close, so only once.
    """
    spaces = Subspaces(width, cosine)
    number = int(tile["block"].iat[0])
    tile = tile.sort_values("row")
    rows = tile["row"].to_numpy()
    is_left, is_right, is_home = (tile[c].to_numpy() for c in ("is_left", "is_right", "is_home"))
    whole = unit(tile["vector"], kind)
    rotated = whole @ spaces.turn
    links = np.zeros(len(tile), dtype=np.int64)
    root = np.arange(len(tile))
    right = np.flatnonzero(is_right)
    left = np.flatnonzero(is_left)

    def near(block: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = spaces.block(rotated[a], block), spaces.block(rotated[b], block)
        return (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * (x @ y.T) <= spaces.budgets[block]

    pairs = []
    for at in range(0, len(left), 256):
        a = left[at : at + 256]
        close = near(number, a, right)
        # Two vectors at home in the cell meet twice; the later row counts.
        close &= ~is_home[right] | (rows[a][:, None] < rows[right])
        some_a, some_b = close.any(axis=1), close.any(axis=0)
        a, b = a[some_a], right[some_b]
        linked = close[np.ix_(some_a, some_b)] & (whole[a] @ whole[b].T >= cosine)
        some_a, some_b = linked.any(axis=1), linked.any(axis=0)
        a, b, linked = a[some_a], b[some_b], linked[np.ix_(some_a, some_b)]
        for earlier in range(number):
            if len(a):
                linked &= ~near(earlier, a, b)
        links[a] += linked.sum(axis=1)
        links[b] += linked.sum(axis=0)
        x, y = np.nonzero(linked)
        pairs.append((a[x], b[y]))
    x, y = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (left, left)
    while len(x):
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        if (root == before).all():
            break
    found = np.flatnonzero(links)
    return pd.DataFrame({"row": rows[found], "links": links[found], "root": rows[root[found]]})


def link_near(vectors: DataFrame, cosine: float = 0.95, tile_rows: int = 4096) -> DataFrame:
    """Link all pairs of ``vectors`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns vec_id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reachable by links) and ``kept`` (whether that is its own).

    Vectors that are null or zero, or hold null or non-finite components, link with
    nothing; nor do vectors of different lengths. Repeated rows are vectors like any
    other, so they link with each other. A null vec_id counts as larger than all
    others. An empty table gives an empty result. Other columns are ignored.

    Cells with many vectors are dealt to several tasks, each with at most about
    ``tile_rows`` vectors on either side.
    """
    element = vectors.schema["embedding"].dataType.elementType.typeName()
    kind = "<f4" if element == "float" else "<f8"
    has_length = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = materialise(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.when(has_length, F.col("embedding")).alias("vector"),
        )
    )
    usable_rows = rows.filter(F.col("vector").isNotNull())
    found = None
    for (width,) in usable_rows.select(F.size("vector")).distinct().collect():
        part = link_width(usable_rows.filter(F.size("vector") == width), width, kind, cosine, tile_rows)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    found = materialise(found)
    joined = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    members = materialise(
        rows.select("row", "vec_id")
        .join(counts, "row", "left")
        .join(joined.withColumnRenamed("node", "row"), "row", "left")
        .select("row", "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component"))
    )
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return members.join(smallest, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def link_width(rows: DataFrame, width: int, kind: str, cosine: float, tile_rows: int) -> DataFrame:
    """Link vectors of one length: ``links`` and ``root`` for rows of each tile."""
    blocks = -(-width // BLOCK_WIDTH)

    def rotated(batch: pd.DataFrame) -> np.ndarray:
        raw = pd.Series([np.asarray(v, dtype=kind).tobytes() for v in batch["vector"]])
        return unit(raw, kind) @ Subspaces(width, cosine).turn

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spaces = Subspaces(width, cosine)
        sums = np.zeros((2, blocks, 1 << CELL_BITS), dtype=np.int64)
        for batch in batches:
            turned = rotated(batch)
            for block in range(blocks):
                _, cell, home = spaces.cells(turned, block)
                np.add.at(sums, (home.astype(int), block, cell), 1)
        block, cell = np.nonzero(sums.sum(axis=0))
        yield pd.DataFrame(
            {"block": block, "cell": cell, "home": sums[1, block, cell], "visits": sums[0, block, cell]}
        )

    # One row per cell at most: their number depends on the width only.
    cells = rows.mapInPandas(count, "block int, cell int, home long, visits long")
    sizes = cells.groupBy("block", "cell").agg(F.sum("home").alias("home"), F.sum("visits").alias("visits")).toPandas()
    lefts = np.ones((blocks, 1 << CELL_BITS), dtype=np.int64)
    rights = lefts.copy()
    at = (sizes["block"].to_numpy(), sizes["cell"].to_numpy())
    lefts[at] = np.maximum(1, -(-sizes["home"] // tile_rows))
    rights[at] = np.maximum(1, -(-(sizes["home"] + sizes["visits"]) // (2 * tile_rows)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each vector to the tiles of its cells: its row of tiles at home, its column anywhere."""
        spaces = Subspaces(width, cosine)
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.iloc[start : start + 1000]
                turned, row = rotated(batch), batch["row"].to_numpy()
                raw = np.array([np.asarray(v, dtype=kind).tobytes() for v in batch["vector"]], dtype=object)
                for block in range(blocks):
                    of, cell, home = spaces.cells(turned, block)
                    n_left, n_right = lefts[block, cell], rights[block, cell]
                    spread = (row[of] * 0x9E3779B1 >> 7) & 0x7FFFFFFF
                    left, right = spread % n_left, spread % n_right
                    copies = n_left + np.where(home, n_right - 1, 0)
                    pick = np.repeat(np.arange(len(of)), copies)
                    nth = np.arange(len(pick)) - np.repeat(copies.cumsum() - copies, copies)
                    left, right, n_left = left[pick], right[pick], n_left[pick]
                    across = nth >= n_left  # the other tiles of its own row
                    other = nth - n_left
                    to_left = np.where(across, left, nth)
                    to_right = np.where(across, other + (other >= right), right)
                    yield pd.DataFrame(
                        {
                            "block": block,
                            "cell": cell[pick],
                            "tile_left": to_left,
                            "tile_right": to_right,
                            "row": row[of[pick]],
                            "is_home": home[pick],
                            "is_left": home[pick] & (to_left == left),
                            "is_right": to_right == right,
                            "vector": raw[of[pick]],
                        }
                    )

    tiles = rows.mapInPandas(
        deal,
        "block int, cell int, tile_left int, tile_right int, row long, is_home boolean, "
        "is_left boolean, is_right boolean, vector binary",
    )
    return tiles.groupBy("block", "cell", "tile_left", "tile_right").applyInPandas(
        lambda tile: link_tile(tile, width, kind, cosine), "row long, links long, root long"
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all ``embeddings`` with a cosine of 0.95 or more."""
    return link_near(spark.read.parquet(f"{folder}/embeddings.parquet"))
