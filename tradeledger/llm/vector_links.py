"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours. First lists come from
small groups cut by random hyperplanes, each through the middle of the group
it halves. Then the neighbours of a vector are compared with each other, round
after round, until the lists hardly change. A neighbour further away than
twice the linking angle can't lead to a link and is dropped, so vectors without
near neighbours cost nothing in these rounds. The lists are audited against
brute force on vectors drawn at random, and more groups are cut while links are
missed. Once that would cost as much as comparing all vectors, all are compared.

A list that is full of links may lack some. Vectors with full lists are searched
again for neighbours outside their own component, until no list is full of
such links. Then the components are whole, and the links of a vector with a
full list are counted by comparing it with its component in blocks. Equal
vectors take part once, with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.components import connected_components
from tradeledger.session import store_table

THRESHOLD = 0.98
LIST = 16
GROUP = 4_000
BLOCK = 2_000
CUTS = 6
AUDITED = 256
ENOUGH = 200
RECALL = 0.99
SETTLED = 0.001

LINKS = "a long, b long, cosine double"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose rows are equally long."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(rows):
        return np.zeros((0, 1))
    table = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _nearest(threshold: float):
    """Neighbour lists within one group of (node, root, vector) rows, without neighbours of equal root."""
    floor = 2 * threshold ** 2 - 1

    def compare(group: pa.Table) -> pa.Table:
        return _listed(group, group, floor)

    return compare


def _listed(left: pa.Table, right: pa.Table, floor: float) -> pa.Table:
    """The nearest ``LIST`` rows of ``right`` for every row of ``left``, down to a cosine of ``floor``."""
    nodes, roots, others = (x.to_numpy() for x in (left["node"], left["root"], right["node"]))
    units, against, apart = _matrix(left["vector"]), _matrix(right["vector"]), right["root"].to_numpy()
    out = [(nodes[:0], others[:0], np.zeros(0))]
    for start in range(0, len(nodes) if len(others) else 0, BLOCK):
        cosine = units[start:start + BLOCK] @ against.T
        cosine[roots[start:start + BLOCK, None] == apart] = -2
        if len(others) > LIST:
            best = np.argpartition(-cosine, LIST - 1, axis=1)[:, :LIST]
        else:
            best = np.broadcast_to(np.arange(len(others)), cosine.shape)
        value = np.take_along_axis(cosine, best, axis=1)
        row, column = np.nonzero(value >= max(floor, -1))
        out.append((nodes[start + row], others[best[row, column]], value[row, column]))
    return pa.table(dict(zip(("a", "b", "cosine"), map(np.concatenate, zip(*out)))))


def _top(links: DataFrame) -> DataFrame:
    """The nearest ``LIST`` neighbours of every vector."""
    best = Window.partitionBy("a").orderBy(F.col("cosine").desc(), "b")
    return links.where("a <> b").groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn(
        "_n", F.row_number().over(best)).where(F.col("_n") <= LIST).drop("_n")


def _first_lists(nodes: DataFrame, threshold: float, cuts: range, largest: int) -> DataFrame:
    """Lists from groups of vectors that lie on the same sides of random hyperplanes.

    Every group of more than ``GROUP`` vectors is halved at the median of their
    heights over a random plane, so vectors that share a direction part as well
    as any others. ``largest`` is the size of the largest group before any cut.
    """
    levels = max(0, math.ceil(math.log2(max(1, largest) / GROUP)))
    levels += levels > 0  # halves at an approximate median can be slightly too large

    def heights(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        out = np.zeros((len(vectors), len(cuts), levels))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = _matrix(vectors.take(pa.array(rows)))
            for k, cut in enumerate(cuts):
                out[rows, k] = units @ np.random.default_rng([cut, size]).standard_normal((levels, size)).T
        return pa.array(out.tolist(), pa.list_(pa.list_(pa.float64())))

    heights.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    keys = ["label", "dims", "cut", "side"]
    placed = nodes.select("node", "label", "dims", F.posexplode(
        F.arrow_udf(heights, "array<array<double>>")("vector")).alias("cut", "heights")).withColumn("side", F.lit(0).cast("long"))
    if levels:
        placed = store_table(placed, "vectors")
    for level in range(levels):
        height = F.get("heights", F.lit(level))
        middles = store_table(placed.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx(height, 0.5, 1000).alias("middle")).where(
            F.col("n") > GROUP).drop("n"), "vectors")
        # Parallel vectors have equal heights; they part at random.
        above = (height > F.col("middle")) | (
            (height == F.col("middle")) & (F.pmod(F.xxhash64("node", "cut", F.lit(level)), F.lit(2)) == 1))
        placed = placed.join(middles, keys, "left").withColumn(
            "side", 2 * F.col("side") + F.coalesce(above, F.lit(False)).cast("long")).drop("middle")
    return placed.select("node", *keys).join(nodes.select("node", "root", "vector"), "node").groupBy(
        *keys).applyInArrow(_nearest(threshold), LINKS)


def _refined(lists: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """One round: every vector's neighbours, in both directions, meet each other."""
    some = Window.partitionBy("pivot").orderBy(F.xxhash64("node", "pivot"), "node")
    back = lists.select(F.col("b").alias("pivot"), F.col("a").alias("node")).withColumn(
        "_n", F.row_number().over(some)).where(F.col("_n") <= LIST).drop("_n")
    own = lists.select(F.col("a").alias("pivot"), F.col("a").alias("node"))
    members = lists.select(F.col("a").alias("pivot"), F.col("b").alias("node")).union(back).union(own).distinct()
    met = members.join(nodes.select("node", "root", "vector"), "node").groupBy("pivot").applyInArrow(
        _nearest(threshold), LINKS)
    return _top(lists.union(met))


def _in_blocks(left: DataFrame, right: DataFrame, keys: list[str], compare, schema: str) -> DataFrame:
    """``compare`` on blocks of rows, so that all rows of both sides with equal ``keys`` meet once."""
    parts = lambda rows, name: rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    sizes = parts(left, "rows").join(parts(right, "columns"), keys)
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = left.join(sizes, keys).select(
        *[F.col(name).alias(name) for name in left.columns], own("rows").alias("i"), every("columns").alias("j"))
    others = right.join(sizes, keys).select(*right.columns, every("rows").alias("i"), own("columns").alias("j"))
    place = [*keys, "i", "j"]
    return asking.groupBy(*place).cogroup(others.groupBy(*place)).applyInArrow(compare, schema)


def _true_lists(asked: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Lists of the ``asked`` vectors by brute force, with links only."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _listed(left, right, threshold)

    columns = ["label", "dims", "node", "root", "vector"]
    return _top(_in_blocks(asked.select(columns), nodes.select(columns), columns[:2], compare, LINKS))


def _audit(true: DataFrame, lists: DataFrame, threshold: float) -> tuple[int, int]:
    """How many links the ``true`` lists hold, and how many of them ``lists`` have."""
    wanted = true.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    found = lists.where(F.col("cosine") >= threshold).groupBy("a").agg(F.count(F.lit(1)).alias("found"))
    row = wanted.join(found, "a", "left").agg(
        F.sum("n").alias("n"), F.sum(F.least("n", F.coalesce("found", F.lit(0)))).alias("found")).first()
    return row.n or 0, row.found or 0


def _enlarged(full: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """(node, links): links of the ``full`` vectors to all members of their component."""
    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        nodes, total = left["node"].to_numpy(), np.zeros(left.num_rows, np.int64)
        if left.num_rows and right.num_rows:
            near = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= threshold
            near &= nodes[:, None] != right["node"].to_numpy()
            total = near @ right["copies"].to_numpy()
        return pa.table({"node": nodes, "links": total.astype(np.int64)})

    members = members.select("root", "node", "vector", "copies")
    asking = members.join(full, "node", "left_semi").drop("copies")
    return _in_blocks(asking, members, ["root"], count, "node long, links long").groupBy("node").agg(
        F.sum("links").alias("links"))


def neighbour_lists(nodes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(a, b, cosine): the nearest neighbours of ``nodes(node, root, label, dims, vector)``.

    Neighbours have the same label and length, and another root. The lists
    are refined and audited. If links are too rare for an audit that costs no
    more than the search, new groups must find hardly any link that isn't listed.
    """
    total = nodes.count()
    largest = nodes.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    linked = F.col("cosine") >= threshold
    done, lists = 0, None
    while True:
        first = store_table(_top(_first_lists(nodes, threshold, range(done, done + CUTS), largest)), "vectors")
        met = first.where(linked).count()
        fresh = met
        if lists is None:
            lists = first
        else:
            merged = store_table(_top(lists.union(first)), "vectors")
            fresh = merged.where(linked).join(lists, ["a", "b"], "left_anti").count()
            lists = merged
        done += CUTS
        while size := lists.count():
            better = store_table(_refined(lists, nodes, threshold), "vectors")
            changed = better.join(lists, ["a", "b"], "left_anti").count()
            lists = better
            if changed <= SETTLED * size:
                break
        asked, most = min(AUDITED, total), max(AUDITED, done * GROUP)
        while True:
            some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(max(1, total))) < asked)
            true = store_table(_true_lists(some, nodes, threshold), "vectors")
            wanted, found = _audit(true, lists, threshold)
            if wanted >= ENOUGH or asked >= min(most, total):
                break
            asked = min(16 * asked, most, total)
        if found >= RECALL * wanted and (
                wanted >= ENOUGH or asked == total or done > CUTS and fresh <= (1 - RECALL) * met):
            return lists
        if done * GROUP >= largest:
            return store_table(_top(lists.union(_true_lists(nodes, nodes, threshold))), "vectors")


def linked_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str,
                   threshold: float = THRESHOLD) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when their labels are equal and not null and the cosine reaches
    the threshold. Vectors that are null, empty, zero, or hold a null or a
    number that isn't finite link with nothing; neither do vectors of different
    lengths. Repeated rows link with each other. Ids are whole numbers.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.coalesce(F.col(label_col).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, F.col(label_col)).alias("label"),
                          F.when(usable, vector).alias("vector"))
    nodes = store_table(rows.where("vector is not null and id is not null").groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    nodes = nodes.withColumn("dims", F.size("vector"))
    near = lambda rows: store_table(neighbour_lists(rows, threshold).where(F.col("cosine") >= threshold), "vectors")
    crowded = lambda rows: store_table(rows.groupBy(F.col("a").alias("node")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= LIST).select("node"), "vectors")
    links = near(nodes.withColumn("root", F.col("node")))
    roots = store_table(connected_components(links.select("a", "b")), "vectors")
    full = left = crowded(links)
    joins = links.select("a", "b")
    # Only two vectors with full lists can have a link that neither lists.
    while not left.isEmpty():
        outside = near(store_table(nodes.join(left, "node", "left_semi").join(roots, "node"), "vectors"))
        if outside.isEmpty():
            break
        joins = joins.union(outside.select("a", "b"))
        roots = store_table(connected_components(joins), "vectors")
        left = crowded(outside)

    listed = links.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy(
        F.col("a").alias("node")).agg(F.sum("copies").alias("links"))
    members = nodes.join(roots, "node")
    more = _enlarged(full, members, threshold).withColumnRenamed("links", "all_links")
    known = nodes.join(roots, "node", "left").join(listed, "node", "left").join(more, "node", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("all_links", "links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    return rows.join(known, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col("id") == F.col("component_id"))
