"""Approximate nearest neighbours by inner product, with distances that are given up early."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import materialize

VECTORS_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 1_024


def _matrix(packed: pd.Series) -> np.ndarray:
    """Vectors from their bytes, one per row."""
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


@dataclass
class Index:
    """Lists around centroids, fitted on a sample, and a random rotation.

    The largest inner product is the smallest distance once every vector gets
    one more component that lifts it to the length of the longest, ``longest``;
    queries get a zero there. ``spread`` is the standard deviation of each list's
    vectors around their mean, along one dimension. Part of the sample is kept, ``sample``, to tell
    how far a query has to look.
    """

    centroids: np.ndarray
    spread: np.ndarray
    rotation: np.ndarray
    longest: float
    sample_ids: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: np.ndarray, longest: float, lists: int, kept: int, seed: int = 42) -> Index:
        rng, dims = np.random.default_rng(seed), vectors.shape[1] + 1
        index = cls(np.zeros((0, dims)), np.zeros(0), np.linalg.qr(rng.normal(size=(dims, dims)))[0], longest, ids[:kept], vectors[:kept])
        points = index.rotated(vectors)
        centroids = points[rng.permutation(len(points))[:lists]]
        for _ in range(10):
            nearest = np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)
            totals = np.zeros_like(centroids)
            np.add.at(totals, nearest, points)
            n = np.bincount(nearest, minlength=len(centroids))[:, None]
            centroids = np.where(n > 0, totals / np.maximum(n, 1), centroids)
        index.centroids = centroids
        nearest = index.nearest_list(points)
        totals = np.zeros((len(centroids), vectors.shape[1]))
        np.add.at(totals, nearest, vectors)
        n = np.maximum(np.bincount(nearest, minlength=len(centroids)), 1)
        squares = np.bincount(nearest, (vectors**2).sum(1), len(centroids)) / n - ((totals / n[:, None]) ** 2).sum(1)
        index.spread = np.sqrt(np.maximum(squares, 0) / vectors.shape[1])
        return index

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        lift = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack((vectors, lift)) @ self.rotation

    def nearest_list(self, points: np.ndarray) -> np.ndarray:
        return np.argmin((self.centroids**2).sum(1) - 2 * points @ self.centroids.T, axis=1)

    def promising_lists(self, queries: np.ndarray, n: int) -> np.ndarray:
        """The lists whose best vectors, two standard deviations above the centroid, have the largest inner products."""
        lengths = np.sqrt((queries**2).sum(1))[:, None]
        return np.argsort(-(queries @ self.centroids.T + 2 * lengths * self.spread), axis=1, kind="stable")[:, :n]

    def reach(self, query_id: int, query: np.ndarray, k: int) -> float:
        """The k-th largest inner product within the sample, which the k nearest of all reach too; NaN if it holds fewer."""
        others = self.sample[self.sample_ids != query_id]
        if len(others) < k:
            return np.nan
        return float((query * others[np.argpartition(others @ query, -k)[-k:]]).sum(1).min())


def scan(points: np.ndarray, queries: np.ndarray, within: np.ndarray, step: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that may lie within a squared distance of each other.

    Distances grow a block of ``step`` dimensions at a time. In rotated space a
    partial distance foretells the whole, so a pair is given up as soon as its
    partial distance is too large by ``doubt`` standard deviations for the
    distance sought.
    """
    dims = points.shape[1]

    def allowed(d: int, limit: np.ndarray) -> np.ndarray:
        return limit * (d / dims) * (1 + doubt / np.sqrt(d)) ** 2 if d < dims else limit * (1 + 1e-9) + 1e-9

    # While many pairs are left, a block is cheaper for all of them, in single
    # precision; those kept are then computed anew.
    a, b = queries.astype(np.float32), points.astype(np.float32)
    slack = 1e-4 * (np.abs(a).max(initial=0) + np.abs(b).max(initial=0)) ** 2
    partial, done = np.zeros((len(a), len(b)), np.float32), 0
    while True:
        block = slice(done, done + step)
        partial -= 2 * a[:, block] @ b[:, block].T
        partial += (a[:, block] ** 2).sum(1)[:, None]
        partial += (b[:, block] ** 2).sum(1)[None, :]
        done = min(done + step, dims)
        left = partial <= (allowed(done, within) + slack).astype(np.float32)[:, None]
        if done == dims or 10 * np.count_nonzero(left) <= left.size:
            break
    q, p = np.nonzero(left)
    distance = ((queries[q, :done] - points[p, :done]) ** 2).sum(1)
    while done < dims:
        block = slice(done, done + step)
        distance = distance + ((queries[q, block] - points[p, block]) ** 2).sum(1)
        done = min(done + step, dims)
        keep = distance <= allowed(done, within[q])
        q, p, distance = q[keep], p[keep], distance[keep]
    return q, p


def best_products(points: np.ndarray, point_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of another id that hold each query's ``k`` largest inner products, ties included."""
    pairs = []
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        others = np.flatnonzero(point_ids != query_id)
        products = points[others] @ query
        if len(others) > k:
            # Rounding differs from that of the final scores.
            slack = 1e-12 * np.sqrt((query**2).sum() * (points**2).sum(1).max())
            others = others[products >= np.partition(products, -k)[-k] - slack]
        pairs.append((np.full(len(others), i), others))
    return np.concatenate([q for q, _ in pairs]), np.concatenate([p for _, p in pairs])


def usable(vector: Column) -> Column:
    """Not null, nothing null or infinite in it, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", lists: int = 64, probes: int = 44, sample: int = 8_192
) -> DataFrame:
    """The ``k`` nearest vectors by inner product of every query, itself left out: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` marks the queries by the id column. The index is fitted on at most ``sample``
    vectors, chosen by a hash of the id, and holds every vector. A query looks
    into the ``probes`` most promising of ``lists`` lists, for vectors at least as near
    as the ``k``-th nearest of an eighth of the table or less. One that finds
    fewer than ``k`` is compared with every vector instead. Scores are exact, and
    ties go to the smaller id. Lists and their queries are searched in blocks of
    bounded size, so equal vectors may be as many as they like. Vectors that are
    null, zero or not finite take no part, nor do rows without an id; all others
    must have one length. Repeated ids stand for one vector each, and none is a
    neighbour of its own id.
    """
    spark, result = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    is_query = is_query.alias("is_query")
    marked = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), is_query)
    good = marked.where(F.col("id").isNotNull() & usable(F.col("v")))

    @F.pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(row, np.float64).tobytes() for row in rows], dtype=object)

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    table = materialize(good.select("id", "is_query", length.alias("length"), packed("v").alias("v")))
    longest, n = table.agg(F.max("length"), F.count(F.lit(1))).first()
    if longest is None:
        return spark.createDataFrame([], result)
    chosen = table.orderBy(F.xxhash64("id"), "id", "v").limit(sample).select("id", "v").toPandas()
    index = spark.sparkContext.broadcast(Index.fit(chosen["id"].to_numpy(), _matrix(chosen["v"]), longest, lists, kept=n // 8))

    @F.pandas_udf("int")
    def list_of(v: pd.Series) -> pd.Series:
        return pd.Series(index.value.nearest_list(index.value.rotated(_matrix(v))).astype("int32"))

    @F.pandas_udf("lists array<int>, reached double")
    def probe(ids: pd.Series, v: pd.Series) -> pd.DataFrame:
        queries = _matrix(v)
        near = index.value.promising_lists(index.value.rotated(queries, query=True), probes)
        return pd.DataFrame({"lists": list(near.astype("int32")), "reached": [index.value.reach(i, query, k) for i, query in zip(ids, queries)]})

    members = materialize(table.select("id", "v", list_of("v").alias("list")))
    queries = materialize(table.where("is_query").select("id", "v", probe("id", "v").alias("p")).select("id", "v", "p.*"))

    # How many blocks each list and its queries are cut into: one row per list.
    def blocks(df: DataFrame, name: str, rows: int) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        block = block.drop_duplicates(["id", "v"])
        x, y, reached = _matrix(block["v"]), _matrix(asked["v"]), asked["reached"].to_numpy(np.float64)
        x_ids, y_ids = block["id"].to_numpy(), asked["id"].to_numpy()
        if np.isnan(reached).any():
            q, p = best_products(x, x_ids, y, y_ids, k)
        else:
            within = (y**2).sum(1) + index.value.longest ** 2 - 2 * reached
            q, p = scan(index.value.rotated(x), index.value.rotated(y, query=True), within)
        found = pd.DataFrame({"query_id": y_ids[q], "vec_id": x_ids[p]})
        # Summed in one order, so that equal vectors tie exactly.
        found["score"] = np.concatenate([(y[q[i : i + 65_536]] * x[p[i : i + 65_536]]).sum(1) for i in range(0, len(q), 65_536)] or [np.zeros(0)])
        found = found[found["query_id"] != found["vec_id"]].drop_duplicates().sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    def searched(asked: DataFrame, members: DataFrame) -> DataFrame:
        """The k best that queries find among the members of their lists."""
        cuts = F.broadcast(blocks(members, "m", VECTORS_PER_BLOCK).join(blocks(asked, "q", QUERIES_PER_BLOCK), "list"))

        def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own}_block")
            theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
            return df.join(cuts, "list").select(*df.columns, mine, theirs).groupBy("list", "m_block", "q_block")

        pairs = dealt(asked, "q", "m").cogroup(dealt(members, "m", "q")).applyInPandas(search, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    near = materialize(searched(queries.where(~F.isnan("reached")).select("id", "v", "reached", F.explode("lists").alias("list")), members))
    full = near.where(F.col("rank") == k).select("query_id")
    short = queries.join(full, F.col("id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return near
    everywhere = searched(short.select("id", "v", F.lit(float("nan")).alias("reached"), F.lit(0).alias("list")), members.withColumn("list", F.lit(0)))
    return near.join(full, "query_id", "left_semi").select(*near.columns).union(everywhere)
