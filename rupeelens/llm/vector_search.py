"""Exact top-k search by inner product with a KD-tree per shard.

The vectors are dealt to shards of bounded size. Each shard builds a KD-tree by
median splits and keeps the tight bounding box of every node. A query visits
the nodes best first: no vector in a box can score higher than the corner that
suits the query best, so the search of a shard ends as soon as that bound is
below the k-th best score known. That score is propagated: a query first
searches one shard, and takes its k-th score along to all others.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEAF = 256
_NO_BOUND = -(2**63)


@dataclass
class _Node:
    low: np.ndarray
    high: np.ndarray
    start: int
    end: int
    children: tuple["_Node", ...] = ()

    def bound(self, query: np.ndarray) -> float:
        """The highest inner product that a vector in the box can have with ``query``."""
        return float(np.maximum(query * self.low, query * self.high).sum())


class KdTree:
    """Vectors of one length in the order of the leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors
        self.root = self._build(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _build(self, start: int, end: int) -> _Node:
        own = self.vectors[self.order[start:end]]
        node = _Node(own.min(axis=0), own.max(axis=0), start, end)
        widest = int(np.argmax(node.high - node.low))
        # Equal vectors can't be parted: they stay in one leaf.
        if end - start > _LEAF and node.high[widest] > node.low[widest]:
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own[:, widest], middle)]
            node.children = (self._build(start, start + middle), self._build(start + middle, end))
        return node

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that score ``least`` or more, ties to smaller ids."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        queue, n = [(-self.root.bound(query), 0, self.root)], 0
        while queue and -queue[0][0] >= least:
            node = heapq.heappop(queue)[2]
            for child in node.children:
                n += 1
                heapq.heappush(queue, (-child.bound(query), n, child))
            if not node.children:
                score = self.vectors[node.start : node.end] @ query
                own = self.ids[node.start : node.end]
                good = (score >= least) & (own != query_id)
                ids, scores = np.append(ids, own[good]), np.append(scores, score[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _search_shards(rows: DataFrame, k: int) -> DataFrame:
    """Search every query row (``query``) among the vector rows of its shard.

    Within a partition a shard's vectors come first, so its trees are ready
    when its queries stream past; only one shard is in memory at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, trees = None, {}, {}
        for batch in batches:
            found = ([], [], [])
            columns = (batch[c].to_pylist() for c in ("shard", "query", "id", "least"))
            for row_shard, is_query, id_, least, vector in zip(*columns, batch["vector"]):
                if row_shard != shard:
                    shard, held, trees = row_shard, {}, {}
                vector = vector.values.to_numpy(zero_copy_only=False)
                if not is_query:
                    held.setdefault(len(vector), []).append((id_, vector))
                    continue
                if held:
                    trees = {n: KdTree(np.array([i for i, _ in own]), np.array([v for _, v in own])) for n, own in held.items()}
                    held = {}
                if len(vector) in trees:
                    ids, scores = trees[len(vector)].search(id_, vector, k, least)
                    found[0].extend([id_] * len(ids))
                    found[1].extend(ids.tolist())
                    found[2].extend(int(s) for s in scores.tolist())
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    dealt = rows.repartition("shard").sortWithinPartitions("shard", "query")
    return dealt.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products for each query.

    Both tables have ``id`` and ``vector``, an array of whole numbers as
    doubles; scores are exact while they stay below 2**53. Rows with a null id
    or a null or empty vector take no part, and vectors only meet those of their
    own length. A
    query never finds its own id; ties go to the smaller id.
    """
    usable = F.col("id").isNotNull() & (F.size("vector") > 0)
    vectors = vectors.where(usable)
    queries = queries.where(usable).distinct()
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    no_bound = F.lit(_NO_BOUND).cast("long")
    stored = vectors.select(F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("query"), "id", "vector", no_bound.alias("least"))
    first = _search_shards(stored.unionByName(queries.select(home.alias("shard"), F.lit(True).alias("query"), "id", "vector", no_bound.alias("least"))), k).checkpoint()
    # The k-th score of the first shard is what vectors elsewhere have to reach.
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home))
    asked = (
        queries.join(kth, F.col("id") == F.col("query_id"), "left")
        .select(others.alias("shard"), F.lit(True).alias("query"), "id", "vector", F.coalesce("least", no_bound).alias("least"))
    )
    found = first.unionByName(_search_shards(stored.unionByName(asked), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
