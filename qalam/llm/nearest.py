"""Nearest neighbours by largest inner product, with one vantage-point tree per shard.

Vectors are dealt into shards of a bounded size. Each shard's task builds a tree
of its vectors and lets the queries pass through it in batches; the best of all
shards are then merged per query. So a task holds one shard and one batch,
however many vectors and queries there are.

A tree needs distances that keep the triangle inequality, which inner products
don't. Every vector therefore gets one more coordinate that brings all of them to the length
of the longest; queries get 0 there. The nearest vector is then the one with
the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.vectors import finite, matrix, of_common_length
from qalam.sources.tables import read_table

LEAF = 256
BATCH = 2_000
ROWS_PER_SHARD = 50_000
# Allowed for rounding, relative to the vectors' lengths: of an inner product, and of a distance, which is a root.
SLACK = 1e-12
ROOT_SLACK = 3e-6


@dataclass
class Node:
    """A range of the tree's vectors; inner nodes know how far each half lies from a vantage point."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    cut: float = 0.0
    halves: tuple = ()  # (nearest, farthest, node) of the inner and the outer half


class VantageTree:
    """Vectors in an order in which every node of the tree is a range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.longest = longest
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self._raised = np.sqrt(np.maximum(longest**2 - squares, 0.0))
        self._order = np.argsort(ids, kind="stable")
        self._vectors = vectors
        self.root = self._split(0, len(ids))
        self.ids, self.vectors = ids[self._order], vectors[self._order]

    def _split(self, start: int, end: int) -> Node:
        node = Node(start, end)
        if end - start <= LEAF:
            return node
        part = self._order[start:end]
        chosen = part[0]
        node.vantage = np.append(self._vectors[chosen], self._raised[chosen])
        inner = self._vectors[part] @ node.vantage[:-1] + self._raised[part] * node.vantage[-1]
        distance = np.sqrt(np.maximum(2 * self.longest**2 - 2 * inner, 0.0))
        half = len(part) // 2
        by_distance = np.argpartition(distance, half)
        self._order[start:end], distance = part[by_distance], distance[by_distance]
        node.cut = distance[half]
        sides = ((start, start + half, distance[:half]), (start + half, end, distance[half:]))
        node.halves = tuple((d.min(), d.max(), self._split(a, b)) for a, b, d in sides)
        return node


class Search:
    """The ``k`` best of a tree for each query of a batch.

    A half is left out for a query if its bound by the triangle inequality,
    times ``factor``, exceeds the distance of the k-th best so far. Factor 1
    finds what comparing all vectors would; greater ones skip more.
    """

    def __init__(self, tree: VantageTree, ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.tree, self.ids, self.queries, self.k, self.factor = tree, ids, queries, k, factor
        self.squares = np.einsum("ij,ij->i", queries, queries) + tree.longest**2
        self.slack = SLACK * np.sqrt(self.squares) * tree.longest
        self.least = np.full(len(ids), -np.inf)  # the k-th best score so far
        self.rows, self.scores, self.found = np.empty(0, int), np.empty(0), np.empty(0, np.int64)
        self.home = np.full(len(ids), -1)
        everyone = np.arange(len(ids))
        self._descend(tree.root, everyone)
        self._visit(tree.root, everyone)

    def _distance(self, node: Node, who: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[who] - 2 * (self.queries[who] @ node.vantage[:-1]), 0.0))

    def _descend(self, node: Node, who: np.ndarray) -> None:
        """Start each query with the leaf it would itself lie in, so that bounds prune from the beginning."""
        if not len(who):
            return
        if not node.halves:
            self._compare(node, who)
            self.home[who] = node.start
            return
        inside = self._distance(node, who) < node.cut
        self._descend(node.halves[0][2], who[inside])
        self._descend(node.halves[1][2], who[~inside])

    def _visit(self, node: Node, who: np.ndarray) -> None:
        if not node.halves:
            who = who[self.home[who] != node.start]
            if len(who):
                self._compare(node, who)
            return
        distance = self._distance(node, who)
        for nearest, farthest, half in node.halves:
            bound = np.maximum(nearest - distance, distance - farthest)
            reach = np.sqrt(np.maximum(self.squares[who] - 2 * self.least[who], 0.0))
            near = bound * self.factor <= reach + ROOT_SLACK * np.sqrt(self.squares[who])
            if near.any():
                self._visit(half, who[near])

    def _compare(self, leaf: Node, who: np.ndarray) -> None:
        vectors, ids = self.tree.vectors[leaf.start : leaf.end], self.tree.ids[leaf.start : leaf.end]
        scores = self.queries[who] @ vectors.T
        scores[self.ids[who][:, None] == ids[None, :]] = -np.inf
        least = self.least[who]
        if len(ids) > self.k:
            crowded = np.flatnonzero((scores >= least[:, None]).sum(1) > self.k)
            if len(crowded):
                least[crowded] = np.maximum(least[crowded], np.partition(scores[crowded], -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= (least - self.slack[who])[:, None]) & (scores > -np.inf))
        if not len(row):
            return
        # Summed anew in one fixed order, so that equal vectors get equal scores.
        exact = np.concatenate(
            [(self.queries[who[row[a : a + 100_000]]] * vectors[column[a : a + 100_000]]).sum(1) for a in range(0, len(row), 100_000)]
        )
        self._keep(who[row], exact, ids[column])

    def _keep(self, rows: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        rows, scores = np.concatenate([self.rows, rows]), np.concatenate([self.scores, scores])
        found = np.concatenate([self.found, found])
        order = np.lexsort((found, -scores, rows))
        rows, scores, found = rows[order], scores[order], found[order]
        starts = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        place = np.arange(len(rows)) - starts[rows]
        last = place == self.k - 1
        self.least[rows[last]] = scores[last]
        kept = place < self.k
        self.rows, self.scores, self.found = rows[kept], scores[kept], found[kept]


def _search(k: int, factor: float, longest: float):
    """Search each shard's queries in its vectors; the vectors of a shard come before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shards = np.asarray(batch["shard"])
            asks = np.asarray(batch["asks"]).astype(int)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(start, end - start)
                ids, vectors = np.asarray(part["id"]), matrix(part["vector"])
                if shards[start] != shard:
                    shard, held, tree = shards[start], [], None
                if not asks[start]:
                    held.append((ids, vectors))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree = VantageTree(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), longest)
                    held = []
                for a in range(0, len(ids), BATCH):
                    done = Search(tree, ids[a : a + BATCH], vectors[a : a + BATCH], k, factor)
                    yield pa.record_batch(
                        [pa.array(ids[a : a + BATCH][done.rows]), pa.array(done.found), pa.array(done.scores)],
                        names=["query_id", "vec_id", "score"],
                    )

    return run


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    rows_per_shard: int = ROWS_PER_SHARD,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """For each query its ``k`` nearest ``vectors`` by inner product: query_id, rank, vec_id, score.

    A row isn't its own neighbour: vectors with the query's id are left out.
    Ties go to the smaller id; fewer than ``k`` come back if there are fewer.
    Null and zero vectors, those with null or non-finite entries, and those
    whose length isn't the usual one take no part, on either side. Ids must be
    whole numbers that name one vector each; other columns are ignored. With
    ``factor`` 1 the search is exact, with greater ones it skips more and finds less.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(finite(F.col("vector")) & F.exists("vector", lambda e: e != 0) & F.col("id").isNotNull())

    candidates = of_common_length(usable(vectors), "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, e: total + e * e)
    size = candidates.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(square)).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    shards = -(-size.n // rows_per_shard) or 1
    held = candidates.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "asks": F.lit(False)})
    asking = usable(queries).where(F.size("vector") == (size.width or 0))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asking = asking.withColumns({"shard": everywhere, "asks": F.lit(True)})
    dealt = held.unionByName(asking).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(_search(k, factor, size.longest or 0.0), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest(embeddings.where("vec_id % 20 = 0"), embeddings)
