"""Approximate nearest neighbours by cosine, from a forest of random-projection trees.

Each tree splits the space at the median of a random direction, again and
again.  A query walks all trees at once: one priority queue holds the branches
not taken in any of them, nearest first, until its own leaf in every tree is
reached and the leaves hold enough candidates.  How many are enough grows with
the table, or neighbours would be lost in large ones.  The candidates of those leaves are then ranked by exact cosine.

The splits are fitted on a sample; every row is indexed.  Leaves grow with the
table too, so that each still holds dozens of sampled vectors.  Rows meet
queries leaf by leaf, and a leaf with many rows is dealt to several groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.batches import stored

#: Rows of one leaf that are compared in one group.
GROUP_ROWS = 4000
#: From this many rows on, leaves and candidates grow, with the given power of the rows.
BASE_ROWS, GROWTH = 20_000, 0.6
#: A vector this near to a cut may lie on either side of it, by rounding.
ON_CUT = 1e-5


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Forest:
    """Trees in flat arrays.  ``below[n]`` holds a node's two children; a negative one is leaf ``-1 - child``."""

    normals: np.ndarray
    cuts: np.ndarray
    below: np.ndarray
    roots: list[int]
    sizes: list[int]

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, leaf: int, seed: int = 1) -> Forest:
        """Fit ``trees`` on unit vectors until a leaf has at most ``leaf`` of them."""
        random = np.random.default_rng(seed)
        normals, cuts, below, sizes = [], [], [], []

        def build(rows: np.ndarray) -> int:
            if len(rows) > leaf:
                normal = random.standard_normal(sample.shape[1]).astype(np.float32)
                places = sample[rows] @ normal
                cut = float(np.median(places))
                left = places < cut
                if left.any():
                    node = len(cuts)
                    normals.append(normal)
                    cuts.append(cut)
                    below.append(None)
                    below[node] = (build(rows[left]), build(rows[~left]))
                    return node
            sizes.append(len(rows))
            return -len(sizes)

        roots = [build(np.arange(len(sample))) for _ in range(trees)]
        dims = sample.shape[1]
        return cls(np.array(normals, np.float32).reshape(-1, dims), np.array(cuts), np.array(below, int).reshape(-1, 2), roots, sizes)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.repeat(np.array(self.roots)[None], len(vectors), axis=0)
        while (inner := found >= 0).any():
            row, tree = np.nonzero(inner)
            node = found[row, tree]
            places = np.einsum("ij,ij->i", vectors[row], self.normals[node])
            found[row, tree] = self.below[node, (places >= self.cuts[node]).astype(int)]
        return -1 - found

    def search(self, vector: np.ndarray, wanted: float) -> list[int]:
        """The vector's own leaf in every tree, then the nearest others until they hold ``wanted`` sampled vectors."""
        gaps = self.normals @ vector - self.cuts
        queue = [(0.0, root) for root in self.roots]
        found, held = [], 0
        while queue and (held < wanted or queue[0][0] < ON_CUT):  # roots are at 0
            far, node = heapq.heappop(queue)
            while node >= 0:
                side = int(gaps[node] >= 0)
                heapq.heappush(queue, (max(far, abs(float(gaps[node]))), int(self.below[node, 1 - side])))
                node = int(self.below[node, side])
            found.append(-1 - node)
            held += self.sizes[-1 - node]
        return found


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest  # so that no square is lost or overflows
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def nearest(rows: DataFrame, query: Column, k: int = 5, trees: int = 12, leaf_rows: int = 400, candidates: int = 16_000,
            sample: int = 20_000, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each row where ``query`` holds.

    ``sample`` bounds the rows that place the splits.  ``candidates`` is about
    how many rows the leaves of a query hold, and ``leaf_rows`` how many one
    leaf does, in tables of up to ``BASE_ROWS`` rows.  Vectors without a direction or of
    another length than most, and rows without an id, take no part.  Ties go to
    the smaller id.  Of equal vectors only the first ``k + 1`` ids can be
    results, so the others aren't indexed.
    """
    spark = rows.sparkSession
    named = rows.where(query.isNotNull()).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), query.alias("query"))
    valid = named.where(F.col("id").isNotNull() & usable(F.col("v")))
    dims = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if dims is None:
        return spark.createDataFrame([], schema)
    valid = valid.where(F.size("v") == dims["n"])
    copies = Window.partitionBy("v").orderBy("id")
    index = stored(valid.select("id", "v").withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    total = index.count()
    some = unit(matrix(index.orderBy(F.xxhash64("id")).limit(sample).select("v").toArrow()["v"]))
    share = max(1, total / BASE_ROWS) ** GROWTH * len(some) / total
    forest = Forest.grow(some.astype(np.float32), trees, max(4, int(leaf_rows * share)))
    wanted = candidates * share

    def place(batches: Iterator[pa.RecordBatch], searching: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit(matrix(batch.column(1))).astype(np.float32)
            leaves = [forest.search(v, wanted) for v in vectors] if searching else forest.leaves(vectors).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=["id", "v", "leaves"])

    placed = "id long, v array<double>, leaves array<long>"
    in_leaf = index.mapInArrow(lambda b: place(b, False), placed).select("id", "v", F.explode("leaves").alias("leaf"))
    asked = valid.where("query").select("id", "v").mapInArrow(lambda b: place(b, True), placed).select("id", "v", F.explode("leaves").alias("leaf"))
    # One row per leaf: as many as the forest has, whatever the table's size.
    groups = F.broadcast(in_leaf.groupBy("leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups")))
    in_leaf = in_leaf.join(groups, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "groups")).drop("groups")
    asked = asked.join(groups, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).drop("groups")

    def rank(near: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if near.num_rows and queries.num_rows:
            ids, vectors = near["id"].to_numpy(), unit(matrix(near["v"]))
            for own, q in zip(queries["id"].to_pylist(), unit(matrix(queries["v"])), strict=True):
                score = (vectors * q).sum(axis=1)
                score[ids == own] = -np.inf
                least = np.partition(score, -min(k, len(score)))[-min(k, len(score))]
                best = np.flatnonzero((score >= least) & (ids != own))
                best = best[np.lexsort((ids[best], -score[best]))][:k]
                out += zip([own] * len(best), ids[best].tolist(), score[best].tolist(), strict=True)
        kinds = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
        return pa.table([pa.array([r[i] for r in out], t) for i, (_, t) in enumerate(kinds)], names=[n for n, _ in kinds])

    found = in_leaf.groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
