"""SimHash fingerprints of word shingles, and the groups that near fingerprints form.

Fingerprints at most two bits apart are found through one-wildcard segment
signatures. Cut in two 32-bit segments, such a pair has a segment that differs
by at most one bit. So each segment is indexed once as it is, and once for
every bit with that bit left out. Pairs meet by an equality join and are
verified by counting all differing bits.

Only distinct fingerprints are joined. A fingerprint has at most 2,080 others
within two bits, so copies in any number never multiply the pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.components import connected_components
from tradeledger.session import store_table

SHINGLE_WORDS = 3
SEED = 42
SEGMENT_BITS = 32
MAX_BITS = 2
BITS_AT_A_TIME = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash as a signed integer; a text without words has 0.

    Words are runs of characters other than space and tab to carriage return,
    with A to Z in lower case. A text of fewer words than a shingle is one
    shingle. A bit is set if more than half of the shingle hashes have it.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    span = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[k:] for k in range(span))))
    total = len(found) - span + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BITS_AT_A_TIME):
        part = hashes[start:start + BITS_AT_A_TIME].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a ``long``; null counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x.as_py(), words) for x in texts], pa.int64())

    return hashed(text)


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """(a, b): all pairs of distinct ``fingerprint`` values one or two bits apart."""
    # The key packs which segment (1 bit), which bit is left out (6) and the segment itself.
    index = fingerprints.select("fingerprint").distinct().select(
        "fingerprint",
        F.explode(F.expr(f"""flatten(transform(array(
            fingerprint & 4294967295, shiftrightunsigned(fingerprint, {SEGMENT_BITS})), (v, s) ->
          transform(sequence(0, {SEGMENT_BITS}), i -> named_struct(
            'key', shiftleft(s * 64L + i, {SEGMENT_BITS})
                   | if(i < {SEGMENT_BITS}, v & ~shiftleft(1L, i), v),
            'bit', if(i < {SEGMENT_BITS}, shiftright(v, i) & 1, 2L)))))""")).alias("part"))
    index = index.select("fingerprint", "part.*")
    far = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS

    # Spark takes the index for as small as the fingerprints it is made from, and would send it
    # whole to every task. It has 66 rows for each of them, so both sides are always shuffled.
    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.select("key", F.col("fingerprint").alias("a")).join(
            right.select("key", F.col("fingerprint").alias("b")).hint("merge"), "key").where(far).select("a", "b")

    same = index.where("bit = 2")
    pairs = meet(index.where("bit = 0"), index.where("bit = 1")).union(
        meet(same, same).where("a < b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, fingerprint, component_id, root) for every row; each group has its own root."""
    marked = store_table(docs.select(F.col(id_col).alias("id"),
                                     fingerprint(text_col, words).alias("fingerprint")), "simhash")
    first = store_table(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash")
    roots = connected_components(near_pairs(first))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "component_id", "root")


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str,
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint, component_id): the group of every row of ``docs``.

    Rows whose fingerprints are linked, also through others, form a group,
    named by its smallest id. Rows without words share the fingerprint 0 and
    are linked like any others. A null id never names a group unless all of
    its ids are null. Repeated rows stay repeated.
    """
    return _grouped(docs, id_col, text_col, words).drop("root")


def keep_one_of_each_group(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Exactly one row of ``docs`` for each group: one with the smallest id, or without id if none has one.

    An id that only one row has tells which row to keep. Other rows are told
    apart by id and fingerprint, and one of those that agree in both is kept.
    """
    rows = store_table(_grouped(docs, id_col, text_col, SHINGLE_WORDS), "simhash")
    first = store_table(rows.groupBy("root").agg(F.min(F.struct(
        F.col("id").isNull().alias("nameless"), "id", "fingerprint")).alias("first")).select(
        F.col("first.id").alias("_id"), F.col("first.fingerprint").alias("_first")), "simhash")
    shared = store_table(rows.groupBy(F.col("id").alias("_shared")).count().where(
        "_shared is null or count > 1").select("_shared"), "simhash")
    # The ids grow with the documents, so they are never sent to every task: texts move once instead.
    alone = first.join(shared, F.col("_id").eqNullSafe(F.col("_shared")), "left_anti").hint("merge")
    # The documents travel as one column, so that no name of theirs can clash.
    whole = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc"))
    kept = whole.join(alone, F.col("id") == F.col("_id"), "left_semi").select("doc")
    unclear = store_table(whole.join(shared, F.col("id").eqNullSafe(F.col("_shared")), "left_semi"), "simhash").select(
        "id", "doc", fingerprint(F.col("doc")[text_col]).alias("print"))
    chosen = unclear.join(first, F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_first")), "left_semi")
    return kept.union(chosen.dropDuplicates(["id", "print"]).select("doc")).select("doc.*")
