"""Ranked search of all documents for a table of query texts, term by term.

Terms have owners: the first stage owns the rarest terms, the last one the most
common. Bundles of items travel through the stages, one copy for each block of
documents, and carry the scores collected so far. At every stage the bundles
meet the stage's postings of their block and add what each term contributes.
A document leaves a bundle once even the highest possible contributions of the
later stages can't bring it among the best. All scores are integers, so the order of
stages and blocks doesn't change them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import store_table

# Letters and digits stay, A to Z in lower case; other ASCII characters separate
# terms. All bytes of other characters are above 127 and stay.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# The least term weight that each stage owns.
OWNED_FROM = (4_000, 2_000, 1_000, 1)
# No term adds more than this times its weight.
MOST_PER_WEIGHT = 1_000_000
# Documents in a block and items in a bundle: one task holds a score for each pair of them.
BLOCK = 8_192
BUNDLE = 256
# Stands for all terms of a document together. No real term is empty.
ALL_TERMS = b""

STATE = "bundle int, block int, item_id long, terms array<long>, later array<long>, docs array<long>, scores array<long>"


def term_counts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n, term, tf): each text's terms and how often they occur; ``n`` is the sum.

    ``ALL_TERMS`` has a row with all ``n`` for every text that has a term. Null and empty texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times, totals, ends = [], [], [], [0]
            for text in batch["text"].to_pylist():
                found = text.translate(TERM_BYTES).split()
                counted = Counter(found)
                if found:
                    counted[ALL_TERMS] = len(found)
                terms.extend(counted.keys())
                times.extend(counted.values())
                totals.append(len(found))
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(totals, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["id", "n", "terms", "times"])

    read = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    counted = read.where("text is not null").mapInArrow(count, "id long, n long, terms array<binary>, times array<long>")
    return counted.select("id", "n", F.explode(F.arrays_zip("terms", "times")).alias("t")).select(
        "id", "n", F.col("t.terms").alias("term"), F.col("t.times").alias("tf"))


def _weights(postings: DataFrame, n_docs: int) -> DataFrame:
    """(term, term_no, weight, stage) of every term that can add to a score."""
    held = postings.groupBy("term").agg(F.count("id").alias("df")).where(F.col("term") != F.lit(ALL_TERMS))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    stage = sum((F.col("weight") < least).cast("int") for least in OWNED_FROM)
    return store_table(held.select("term", F.monotonically_increasing_id().alias("term_no"), weight.alias("weight"))
                       .where(F.col("weight") >= OWNED_FROM[-1]).withColumn("stage", stage), "weights")


def _bundles(item_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Items with their term numbers and, per stage, the most that later stages can add."""
    known = item_terms.join(weights, "term")
    later = [F.sum(F.when(F.col("stage") > stage, F.col("weight")).otherwise(0)) * MOST_PER_WEIGHT
             for stage in range(len(OWNED_FROM))]
    items = known.groupBy("item_id").agg(F.collect_list("term_no").alias("terms"), F.array(*later).alias("later"))
    items = store_table(items, "items")
    bundles = items.count() // BUNDLE + 1
    return items.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))


def _stage(stage: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What the owner of a stage does with one bundle and one block of documents."""
    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        carried = [np.array(docs, "i8") for docs in bundle["docs"].to_pylist()]
        term, doc, points = (postings[c].to_numpy() for c in ("term_no", "doc_id", "points"))
        docs = np.unique(np.concatenate([doc, *carried]))
        scores = np.zeros((len(carried), len(docs)), "i8")
        for item, (held, earlier) in enumerate(zip(carried, bundle["scores"].to_pylist())):
            scores[item, np.searchsorted(docs, held)] = earlier
        items_of: dict[int, list[int]] = {}
        for item, terms in enumerate(bundle["terms"].to_pylist()):
            for number in terms:
                items_of.setdefault(number, []).append(item)
        order = np.argsort(term, kind="stable")
        term, place, points = term[order], np.searchsorted(docs, doc[order]), points[order]
        edges = [*np.flatnonzero(np.diff(term, prepend=-1)).tolist(), len(term)]
        for start, end in zip(edges, edges[1:]):
            # A document has one posting for a term.
            scores[np.ix_(items_of[int(term[start])], place[start:end])] += points[start:end]
        kept_docs, kept_scores = [], []
        for row, later in zip(scores, bundle["later"].to_pylist()):
            least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else 0
            kept = np.flatnonzero((row > 0) & (row + later[stage] >= least))
            kept_docs.append(docs[kept])
            kept_scores.append(row[kept])
        for name, lists in (("docs", kept_docs), ("scores", kept_scores)):
            bundle = bundle.set_column(bundle.column_names.index(name), name, pa.array(lists, pa.list_(pa.int64())))
        return bundle

    return add


def ranked_documents(docs: DataFrame, items: DataFrame, k: int, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that match each item's text best.

    A term weighs the more, the fewer documents hold it, and counts for less in long
    documents and with each repeat. Documents without a common term, or with only terms that
    almost all documents hold, are not listed. Equal scores go by document id. Rows of ``items`` with the
    same id are one item. Ids must be integers, unique in ``docs``; rows without id are left out.
    """
    spark = docs.sparkSession
    asked = term_counts(items, item_id, item_text).where("id is not null").select(F.col("id").alias("item_id"), "term").distinct()
    asked = store_table(asked, "item_terms")
    # A table of known size: the planner sends it to the documents' tasks if it is small.
    wanted = store_table(asked.select("term").union(spark.range(1).select(F.lit(ALL_TERMS))).distinct(), "wanted")
    postings = store_table(term_counts(docs, doc_id, text).where("id is not null").join(wanted, "term"), "postings")
    whole = postings.where(F.col("term") == F.lit(ALL_TERMS)).agg(F.count("id").alias("docs"), F.sum("n").alias("terms")).first()

    weights = _weights(postings, whole.docs)
    bundled = _bundles(asked, weights)
    blocks = whole.docs // BLOCK + 1
    length = F.expr(f"10 + (90 * n * {whole.docs}L) div {whole.terms or 1}L")
    points = F.expr("weight * ((1000000000 * tf) div (1000 * tf + 8 * length))")
    asking = asked.join(bundled.select("item_id", "bundle"), "item_id").select("term", "bundle").distinct()
    owned = store_table(weights.join(asking, "term"), "owned_terms")
    scored = postings.withColumn("length", length).join(owned, "term").select(
        "bundle", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "stage", "term_no",
        F.col("id").alias("doc_id"), points.alias("points"))

    nothing = F.array().cast("array<long>")
    # The alias keeps this column apart from that of the postings, which comes from the same table.
    state = bundled.select(F.col("bundle").alias("bundle"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           "item_id", "terms", "later", nothing.alias("docs"), nothing.alias("scores"))
    place = ["bundle", "block"]
    for stage in range(len(OWNED_FROM)):
        mine = scored.where(F.col("stage") == stage).drop("stage")
        state = state.groupBy(*place).cogroup(mine.groupBy(*place)).applyInArrow(_stage(stage, k), STATE)
    found = state.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("f")).select(
        "item_id", F.col("f.docs").alias("doc_id"), F.col("f.scores").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
