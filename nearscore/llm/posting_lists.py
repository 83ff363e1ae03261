"""Approximate nearest neighbours by balanced posting lists.

A sample of the vectors is halved again and again, always into equal parts, until the
parts stand for lists of about the wanted length; their means are the centroids.  Every
vector joins the list of its nearest centroid, and near a border also those of others that
are hardly further, which it finds by a walk over a neighbour graph in memory.

A query reads the lists whose centroids are not much further from it than the nearest.  How
much further depends on the vectors, and is measured: some queries are compared with every
vector, and the ratio of distances is set so that these find the wanted share of their true
neighbours.  However many lists lie within that ratio, all of them are read.

Lists are read as groups in Spark.  A list that grows long, say by copies of one vector, is
read in blocks, each by a task of its own, so nothing is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, stored

# Vectors that the centroids are fitted on, taken by a hash of the id.
SAMPLE = 1 << 15
LIST_LENGTH = 256
# A task reads a list in blocks of at most this many vectors.
BLOCK = 4096
GRAPH_DEGREE = 24
BEAM = 64
# Numbers in the vectors that search the graph together.
WALK_TOGETHER = 1 << 16
NEAREST = 5
QUERY_EVERY = 50
# How much further than the nearest a centroid may be for a vector to join its list.
JOIN_RATIO, JOIN_LISTS = 1.2, 8
# The share of true neighbours to find, and the queries that it is measured on, taken by a hash of the id.
RECALL, TRIALS = 0.97, 256


def balanced_parts(points: np.ndarray, size: float) -> list[np.ndarray]:
    """Indexes of ``points`` in equal parts of at most ``size``, near points together."""
    parts, todo = [], [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) <= max(size, 1):
            parts.append(own)
            continue
        x = points[own]
        # Two means, started at points far from each other; the cut lies where it halves the points.
        a = x[np.argmin(x @ x[0])]
        b = x[np.argmin(x @ a)]
        for _ in range(6):
            side = x @ (a - b) > 0
            if side.all() or not side.any():
                break
            a, b = x[side].mean(axis=0), x[~side].mean(axis=0)
        order = np.argsort(x @ (a - b), kind="stable")
        todo += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    return parts


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


class Reach(NamedTuple):
    """Which lists a query reads: those within ``ratio`` times the distance of its nearest centroid.

    A query that is nearly a centroid itself is treated as if it were ``least`` away from it.
    """

    ratio: float
    least: float

    def limit(self, nearest: np.ndarray) -> np.ndarray:
        return self.ratio * np.maximum(nearest, self.least) + 1e-6


class CentroidGraph:
    """Unit centroids, each linked to its nearest others; a search walks along the links."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = unit(centroids).astype(np.float32)
        n = len(centroids)
        degree = min(GRAPH_DEGREE, n)
        rows = [np.argpartition(-(self.centroids[k : k + 1024] @ self.centroids.T), degree - 1, axis=1)[:, :degree] for k in range(0, n, 1024)]
        self.links = np.concatenate(rows)
        self.entries = np.arange(0, n, max(1, int(np.sqrt(n)) // 2))

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids found for each unit vector, nearest first, and their distances.

        All vectors walk at once: each keeps a beam of the best centroids and looks at the
        neighbours of its best few, until it has looked at those of the whole beam.
        """
        beam = min(max(count, BEAM // 4), len(self.centroids))
        near = vectors @ self.centroids[self.entries].T
        nodes, new = np.broadcast_to(self.entries, near.shape), np.ones(near.shape, bool)
        while True:
            order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            nodes, near, new = (np.take_along_axis(x, order, axis=1) for x in (nodes, near, new))
            new &= np.isfinite(near)
            if not new.any():
                return nodes[:, :count], np.sqrt(np.maximum(2 - 2 * near[:, :count], 0))
            few = np.argsort(~new, axis=1, kind="stable")[:, :8]
            fresh = np.take_along_axis(new, few, axis=1)
            np.put_along_axis(new, few, False, axis=1)
            more = self.links[np.take_along_axis(nodes, few, axis=1)].reshape(len(vectors), -1)
            found = np.einsum("nkd,nd->nk", self.centroids[more], vectors)
            found[~np.repeat(fresh, self.links.shape[1], axis=1)] = -np.inf
            nodes, near = np.concatenate([nodes, more], axis=1), np.concatenate([near, found], axis=1)
            new = np.concatenate([new, np.isfinite(found)], axis=1)
            # Each centroid counts once, and as looked at if it was.
            order = np.argsort(nodes * 4 + 2 * ~np.isfinite(near) + new, axis=1, kind="stable")
            nodes, near, new = (np.take_along_axis(x, order, axis=1) for x in (nodes, near, new))
            near[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -np.inf

    def within(self, vectors: np.ndarray, reach: Reach) -> tuple[np.ndarray, np.ndarray]:
        """All centroids found within ``reach`` of each unit vector: the vector's place, and the centroid."""
        rows, lists = [], []
        todo, count = np.arange(len(vectors)), BEAM
        while len(todo):
            nodes, distances = self.nearest(vectors[todo], count)
            inside = distances <= reach.limit(distances[:, :1])
            # Where the last one found is still within reach, the search starts again with a longer beam.
            done = ~inside[:, -1] | (count >= len(self.centroids))
            row, column = np.nonzero(inside & done[:, None])
            rows.append(todo[row])
            lists.append(nodes[row, column])
            todo, count = todo[~done], 2 * count
        return np.concatenate(rows), np.concatenate(lists)


def fit_centroids(vectors: DataFrame) -> CentroidGraph | None:
    """Centroids for ``id, vector``, fitted on a sample of ``SAMPLE`` rows; None without rows."""
    total = vectors.count()
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    if not rows:
        return None
    points = unit(np.array(rows, np.float64))
    parts = balanced_parts(points, LIST_LENGTH * len(points) / total)
    return CentroidGraph(np.array([points[p].mean(axis=0) for p in parts]))


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` largest cosines of each query, in double precision, ties to smaller ids; never its own id."""
    lengths, own_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    found = []
    for first in range(0, len(queries), 256):
        rough = queries[first : first + 256] @ vectors.T / own_lengths[first : first + 256, None] / lengths
        rough[query_ids[first : first + 256, None] == ids] = -np.inf
        for k, row in enumerate(rough, first):
            last = np.partition(row, -count)[-count] if len(row) > count else -np.inf
            # Products of whole blocks may differ in the last digits; these are computed alike for every pair.
            near = np.flatnonzero(np.isfinite(row) & (row >= last - 1e-9))
            exact = (vectors[near] * queries[k]).sum(axis=1) / (lengths[near] * own_lengths[k])
            best = np.lexsort((ids[near], -exact))[:count]
            found.append(pd.DataFrame({"query_id": query_ids[k], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of ``query_id, vec_id, score`` for each query, with their ranks; repeated pairs count once."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def measured_reach(vectors: DataFrame, postings: DataFrame, graph: CentroidGraph, count: int) -> Reach:
    """How far queries must reach to find ``RECALL`` of their ``count`` true neighbours."""
    trials = vectors.where("asks").orderBy(F.xxhash64("id"), "id").limit(TRIALS).select("id", "vector").toArrow()
    if not trials.num_rows:
        return Reach(1.0, 0.0)
    ids, queries = trials["id"].to_numpy(), np.array(trials["vector"].to_pylist(), np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1)
                found = closest(ids, queries, np.asarray(batch["id"]), points, count)
                yield pa.RecordBatch.from_pandas(found.astype({"query_id": "int64", "vec_id": "int64", "score": "float64"}), preserve_index=False)

    found = vectors.select("id", "vector").mapInArrow(compare, "query_id long, vec_id long, score double")
    true = [(r["query_id"], r["vec_id"]) for r in best(found, count).collect()]
    lists: dict[int, list[int]] = {}
    for r in postings.where(F.col("id").isin(list({v for _, v in true}))).select("id", "list").distinct().collect():
        lists.setdefault(r["id"], []).append(r["list"])
    distances = np.sqrt(np.maximum(2 - 2 * unit(queries) @ graph.centroids.T.astype(np.float64), 0))
    nearest, places = distances.min(axis=1), {q: k for k, q in enumerate(ids.tolist())}
    least = max(float(np.median(nearest)), 1e-6)
    needed = sorted(distances[places[q], lists[v]].min() / max(nearest[places[q]], least) for q, v in true)
    return Reach(max(1.0, float(needed[int(np.ceil(RECALL * len(needed))) - 1])) if needed else 1.0, least)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, count: int = NEAREST, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows of ``vec_id, embedding`` nearest to those where ``is_query`` holds.

    Nearness is the cosine.  Null vectors, those that are zero or hold null or non-finite
    numbers, rows with a null id, and vectors of another length than most take no part.
    Rows that repeat an id count once.  Extra columns are ignored.
    """
    spark = embeddings.sparkSession
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    vectors = vectors.where("id is not null").where(fine)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    vectors = vectors.where(F.size("vector") == sizes["size"])
    graph, together = fit_centroids(vectors), max(1, WALK_TOGETHER // max(sizes["size"], 1))

    def in_lists(choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for first in range(0, whole.num_rows, together):
                    batch = whole.slice(first, together)
                    points = np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1)
                    row, lists = choose(unit(points).astype(np.float32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lists.astype(np.int32)), batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row))], ["list", "id", "vector"]
                    )

        return assign

    def joined(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, distances = graph.nearest(points, JOIN_LISTS)
        row, column = np.nonzero(distances <= distances[:, :1] * JOIN_RATIO + 1e-6)
        return row, lists[row, column]

    columns = "list int, id long, vector array<double>"
    postings = stored(vectors.drop("asks").mapInArrow(in_lists(joined), columns))
    reach = measured_reach(vectors, postings, graph, count)
    asked = stored(vectors.where("asks").drop("asks").mapInArrow(in_lists(lambda points: graph.within(points, reach)), columns))

    # Long lists are read in blocks, and so are many queries for one list: every block of one meets every block of the other.
    lengths = postings.groupBy("list").agg(F.ceil(F.count("*") / block).alias("blocks"))
    lengths = stored(lengths.join(asked.groupBy("list").agg(F.ceil(F.count("*") / block).alias("query_blocks")), "list"))
    own = F.xxhash64("id")
    postings = postings.join(lengths, "list").select(
        "list", F.pmod(own, "blocks").alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("j"), "id", "vector"
    )
    asked = asked.join(lengths, "list").select(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i"), F.pmod(own, "query_blocks").alias("j"), "id", "vector"
    )

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        sides = [(t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (queries, vectors)]
        return pa.Table.from_pandas(closest(*sides[0], *sides[1], count), preserve_index=False)

    found = asked.groupBy("list", "i", "j").cogroup(postings.groupBy("list", "i", "j")).applyInArrow(compare, "query_id long, vec_id long, score double")
    return best(found, count)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
