"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. The
vectors of a pivot, sorted by distance, are cut into annuli. A query first
visits the annuli that hold its own distances from the pivots. The score of its
k-th best vector then gives a radius, and by the triangle inequality only annuli
that the ball of this radius touches can hold anything better. Half the radius
is searched first, as this often shrinks it.

Distances must order vectors as inner products do. Each vector therefore gets one
more component that brings it to the length of the longest one, and queries get
a zero there: the squared distance is then a constant minus twice the product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import store_table

# Vectors drawn as pivots. They steer which annuli are visited, never what is found.
PIVOTS = 64
# Most vectors in one annulus, and most queries that search together.
ANNULUS = 4_096
TOGETHER = 1_024
# Shares of the k-th best vector's radius that are searched one after the other.
EXPANSION = (0.0, 0.5, 1.0)
# Distances are rounded; bounds are widened by this share of the longest vector.
SLACK = 1e-6
BATCH_BYTES = 16 << 20

PACKED = "pivot int, near double, far double, ids binary, vectors binary"
RANGES = "bundle long, pivot int, near double, far double"
FOUND = "query_id long, id long, score long"


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), dims)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` and ``b``, in floats where they hold them."""
    largest = float(np.abs(a.astype("f8")).max(initial=0)) * float(np.abs(b.astype("f8")).max(initial=0)) * a.shape[1]
    kind = "f4" if largest < 2**24 else "f8" if largest < 2**53 else "i8"
    return (a.astype(kind) @ b.astype(kind).T).astype("i8")


@dataclass(frozen=True)
class Space:
    """The vectors' common length, their packed type, the longest one and the pivots."""

    dims: int
    kind: str
    longest2: float
    pivots: np.ndarray

    def _to_pivots(self, squares: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares + self.longest2 - 2.0 * products, 0.0))

    def of_members(self, rows: np.ndarray) -> np.ndarray:
        """Distances of indexed vectors, each with its added component, from all pivots."""
        squares = (rows.astype("f8") ** 2).sum(axis=1)
        own = (self.pivots.astype("f8") ** 2).sum(axis=1)
        added = np.sqrt(np.outer(np.maximum(self.longest2 - squares, 0), np.maximum(self.longest2 - own, 0)))
        return self._to_pivots(self.longest2, rows.astype("f8") @ self.pivots.astype("f8").T + added)

    def of_queries(self, rows: np.ndarray) -> np.ndarray:
        """Distances of queries, whose added component is zero, from all pivots."""
        squares = (rows.astype("f8") ** 2).sum(axis=1)[:, None]
        return self._to_pivots(squares, rows.astype("f8") @ self.pivots.astype("f8").T)

    def unpack(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, self.kind).reshape(-1, self.dims)


def _space(rows: DataFrame) -> Space | None:
    """Measure the vectors in one pass and draw the pivots; None without any vector."""
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    found = rows.agg(F.max(F.size("v")).alias("dims"), F.max(square).alias("longest2"),
                     F.max(F.array_max(F.transform("v", F.abs))).alias("largest")).first()
    if found.dims is None:
        return None
    kind = next(k for k in ("i1", "i2", "i4", "i8") if (found.largest or 0) <= np.iinfo(k).max)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").collect()
    pivots = np.zeros((len(drawn), found.dims), "i8")
    for at, row in enumerate(drawn):
        pivots[at, :len(row.v)] = row.v
    return Space(found.dims, kind, found.longest2, pivots)


def _packed(rows: DataFrame, space: Space, most: int, queries: bool) -> DataFrame:
    """Rows of one pivot and neighbouring distances, packed ``most`` at a time."""
    def keyed(batches):
        for batch in batches:
            vectors = _matrix(batch["v"], space.dims)
            far = space.of_queries(vectors) if queries else space.of_members(vectors)
            nearest = far.argmin(axis=1)
            packed = vectors.astype(space.kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest, pa.int32()), pa.array(far[np.arange(len(far)), nearest]), batch["id"],
                 pa.array([row.tobytes() for row in packed], pa.binary())], ["pivot", "distance", "id", "v"])

    def cut(batches):
        for batch in batches:
            pivot, far = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            ids, vectors = batch["id"].to_numpy(), batch["v"].to_pylist()
            edges = [*np.flatnonzero(np.diff(pivot, prepend=-1)).tolist(), len(pivot)]
            parts = [(a, min(a + most, end)) for start, end in zip(edges, edges[1:]) for a in range(start, end, most)]
            rows = [(int(pivot[a]), far[a:b].min(), far[a:b].max(), ids[a:b].tobytes(), b"".join(vectors[a:b]))
                    for a, b in parts]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("pivot", "near", "far", "ids", "vectors"), row)) for row in rows],
                pa.schema([("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()),
                           ("ids", pa.binary()), ("vectors", pa.binary())]))

    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(space.dims) - F.size("v")))
    near = rows.select("id", padded.alias("v")).mapInArrow(keyed, "pivot int, distance double, id long, v binary")
    order = ["pivot", "distance", "id"]
    return near.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, PACKED)


def _reach(bundles: DataFrame, worst: DataFrame | None, space: Space, share: float) -> DataFrame:
    """Per bundle of queries and pivot, the distances at which anything better may lie."""
    slack = SLACK * (1.0 + np.sqrt(space.longest2))
    searched = worst is not None

    def ranges(batches):
        for batch in batches:
            for at in range(len(batch)):
                queries = space.unpack(batch["vectors"][at].as_py())
                far = space.of_queries(queries)
                radius = np.zeros(len(queries))
                if searched:
                    ids = np.frombuffer(batch["ids"][at].as_py(), "i8")
                    known = {w["query_id"]: w["score"] for w in batch["worst"][at].as_py() or []}
                    squares = (queries.astype("f8") ** 2).sum(axis=1)
                    # Without k results so far everything is in reach.
                    score = np.array([known.get(i, -np.inf) for i in ids.tolist()], "f8")
                    radius = np.sqrt(np.maximum(squares + space.longest2 - 2 * score, 0)) * share
                near, upto = (far - radius[:, None]).min(axis=0), (far + radius[:, None]).max(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["bundle"][at].as_py()] * len(near), pa.int64()),
                     pa.array(np.arange(len(near)), pa.int32()), pa.array(near - slack), pa.array(upto + slack)],
                    ["bundle", "pivot", "near", "far"])

    if searched:
        bundles = bundles.join(worst, "bundle", "left")
    return bundles.mapInArrow(ranges, RANGES)


def _search(pairs: DataFrame, space: Space, k: int) -> DataFrame:
    """The k best of each annulus for each query of the bundle that visits it."""
    def best(batches):
        for batch in batches:
            for at in range(len(batch)):
                asked, ids = (np.frombuffer(batch[c][at].as_py(), "i8") for c in ("asked", "ids"))
                scores = _product(space.unpack(batch["queries"][at].as_py()), space.unpack(batch["vectors"][at].as_py()))
                # Ascending ids make a stable sort settle ties; a query does not find itself.
                order = np.argsort(ids, kind="stable")
                ids, scores = ids[order], scores[:, order]
                own = asked[:, None] == ids[None, :]
                rows, found, values = [], [], []
                for q in range(len(asked)):
                    mine = np.flatnonzero(~own[q])
                    score = scores[q, mine]
                    if len(score) > k:
                        level = np.partition(score, len(score) - k)[len(score) - k]
                        mine, score = mine[score >= level], score[score >= level]
                    first = np.argsort(-score, kind="stable")[:k]
                    rows.append(np.full(len(first), asked[q]))
                    found.append(ids[mine[first]])
                    values.append(score[first])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (rows, found, values)],
                                                 ["query_id", "id", "score"])

    return pairs.mapInArrow(best, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(rows: DataFrame, id_col: str, vector: Column, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k rows with the largest inner product with each query.

    ``vector`` is an array of integers; shorter ones count as filled up with zeros.
    Queries are the rows for which ``is_query`` holds, and never find themselves.
    Equal scores go by id. Ids must be unique integers. Rows with a null id, a
    null vector or a null component take no part. Other columns are ignored.
    The products of a query must fit 64 bits.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ANNULUS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    read = rows.select(F.col(id_col).cast("long").alias("id"), vector.cast("array<long>").alias("v"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"))
    read = store_table(read.where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull())), "vectors")
    space = _space(read)
    if space is None:
        return spark.createDataFrame([], FOUND).withColumn("rank", F.lit(1)).select("query_id", "rank", "id", "score")
    # More than k + 1 equal vectors can't all be among the best: the smallest ids win.
    copies = Window.partitionBy("v").orderBy("id")
    members = read.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    numbered = F.monotonically_increasing_id()
    annuli = store_table(_packed(members, space, ANNULUS, False).withColumn("annulus", numbered), "annuli")
    bundles = store_table(_packed(read.where("is_query"), space, TOGETHER, True).drop("pivot", "near", "far")
                          .withColumn("bundle", numbered), "bundles")
    members_of = bundles.select("bundle", F.col("ids").alias("asked"), F.col("vectors").alias("queries"))

    best, visited, worst = None, None, None
    for share in EXPANSION:
        reach = _reach(bundles, worst, space, share).alias("r")
        touched = annuli.select("annulus", "pivot", "near", "far").alias("a").join(
            reach, F.expr("a.pivot = r.pivot and a.near <= r.far and a.far >= r.near")).select("bundle", "annulus")
        if visited is not None:
            touched = touched.join(visited, ["bundle", "annulus"], "left_anti")
        touched = store_table(touched, "visits")
        visited = touched if visited is None else visited.union(touched)
        pairs = touched.join(annuli, "annulus").join(members_of, "bundle")
        found = _search(pairs.select("asked", "queries", "ids", "vectors"), space, k)
        best = store_table(_best(found if best is None else found.union(best.select(*found.columns)), k), "best")
        of_bundle = best.where(F.col("rank") == k).join(_queries(bundles), "query_id")
        worst = of_bundle.groupBy("bundle").agg(F.collect_list(F.struct("query_id", "score")).alias("worst"))
    return best.select("query_id", "rank", "id", "score")


def _queries(bundles: DataFrame) -> DataFrame:
    """(query_id, bundle) of every query; a bundle holds at most ``TOGETHER``."""
    def ids(batches):
        for batch in batches:
            for at in range(len(batch)):
                found = np.frombuffer(batch["ids"][at].as_py(), "i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), batch["bundle"][at].as_py()))], ["query_id", "bundle"])

    return bundles.select("ids", "bundle").mapInArrow(ids, "query_id long, bundle long")
