"""Group the spelling variants of a vocabulary: words that are one character apart.

All words form a trie, and all words read backwards another. A word without one
of its characters is then a pair of integers: the node of what comes before the
gap and the backward node of what comes after it. Two words of equal length that
differ in one character share such a pair, and so do a word and a longer one if
the pair skips nothing in the shorter word. Joining equal pairs therefore finds
exactly the words that are one replaced, inserted or deleted character apart.
No more words can share a pair than the alphabet has characters, plus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import store_table

# Letters of a word once A to Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
MORE_FREQUENT = 10
# Words whose trie nodes one task numbers at a time.
CHUNK = 50_000
# Different words that a task counts before it passes the counts on.
COUNTED = 500_000
# Each jump doubles the forms that a root is away. A 64-bit count can't grow tenfold 32 times.
JUMPS = 5


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, n): the words of at least ``MIN_LENGTH`` letters that occur ``MIN_COUNT`` times or more.

    Words are the longest runs of letters; of these only A to Z are lower-cased.
    Null and empty texts have none.
    """
    words = re.compile(f"[{LETTERS}]{{{MIN_LENGTH},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                # Lower-casing bytes leaves all but A to Z as they are.
                total.update(words.findall(text.lower().decode()))
            if len(total) > COUNTED:
                yield counted()
                total.clear()
        yield counted()

    texts = docs.select(F.col(text_col).cast("binary").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= MIN_COUNT)


def _shared(a: str, b: str) -> int:
    """Length of the common beginning, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _paths(words: list[str], first: int) -> Iterator[np.ndarray]:
    """Node numbers along each word of a sorted list, from ``first`` on; number 0 is the root."""
    path, before = np.zeros(1, "i8"), ""
    for word in words:
        kept = _shared(before, word)
        path = np.concatenate([path[:kept + 1], np.arange(first, first + len(word) - kept)])
        first += len(word) - kept
        before = word
        yield path


def trie_nodes(words: DataFrame) -> DataFrame:
    """(word, nodes, place): each word's trie nodes from the root on, and its place in code-point order.

    Sorted words are numbered in chunks. A node that several chunks have lies on
    the path of the last word of one of them, so these words, one for each
    ``CHUNK`` words, are numbered first and every task gets them. ``words`` has
    the column ``word``, without nulls or repeats.
    """
    chunks = words.count() // CHUNK + 1
    sorted_words = words.select("word").repartitionByRange(chunks, "word").withColumn("chunk", F.spark_partition_id())
    sorted_words = store_table(sorted_words, "trie")
    ends = sorted_words.groupBy("chunk").agg(
        F.max("word").alias("last"), F.sum(F.length("word")).alias("nodes"), F.count("word").alias("words"),
    ).orderBy("chunk").collect()
    borders = [(row.last, path) for row, path in zip(ends, _paths([row.last for row in ends], 1))]
    first_node = np.cumsum([1 + sum(len(row.last) for row in ends), *[row.nodes for row in ends]]).tolist()
    first_place = np.cumsum([0, *[row.words for row in ends]]).tolist()
    at_of = {row.chunk: at for at, row in enumerate(ends)}

    def number(table: pa.Table) -> pa.Table:
        at = at_of[table["chunk"][0].as_py()]
        texts = sorted(table["word"].to_pylist())
        paths = []
        for text, path in zip(texts, _paths(texts, first_node[at])):
            path = path.copy()
            for border, nodes in borders[max(at - 1, 0):at + 1]:
                known = _shared(border, text) + 1
                path[:known] = nodes[:known]
            paths.append(path)
        ends_at = pa.array(np.cumsum([0, *map(len, paths)]), pa.int32())
        places = np.arange(first_place[at], first_place[at] + len(texts))
        return pa.table({"word": texts, "nodes": pa.ListArray.from_arrays(ends_at, pa.array(np.concatenate(paths))),
                         "place": places})

    return sorted_words.groupBy("chunk").applyInArrow(number, "word string, nodes array<long>, place long")


def near_words(words: DataFrame) -> DataFrame:
    """(place, other): every pair of words that are one character apart, in both directions.

    ``words`` has the columns ``place``, ``ahead`` and ``behind``: the nodes of the
    word and of the word read backwards. See the module for why no pair of nodes is frequent.
    """
    length = F.size("ahead") - 1

    def gaps(width: int) -> DataFrame:
        """The nodes before and after each gap of ``width`` characters."""
        pairs = F.transform(F.sequence(F.lit(0), length - width), lambda at: F.struct(
            F.get("ahead", at).alias("before"), F.get("behind", length - width - at).alias("after")))
        return words.select("place", F.explode(pairs).alias("gap")).select("place", "gap.*")

    skipped = store_table(gaps(1), "gaps")
    one, other = skipped.alias("one"), skipped.alias("other")
    same_gap = F.expr("one.before = other.before and one.after = other.after")
    replaced = one.join(other, same_gap & F.expr("one.place <> other.place")).select("one.place", "other.place")
    # Leaving out either of two equal neighbouring characters gives the same shorter word.
    inserted = one.join(gaps(0).alias("other"), same_gap).select("one.place", "other.place").toDF("long", "short").distinct()
    return replaced.toDF("place", "other").union(inserted).union(inserted.select("short", "long"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words(word, n)``.

    Words are near if one character is replaced, inserted or deleted between
    them. A word's form is its most frequent near word (ties: the first in
    code-point order) if that is at least ``MORE_FREQUENT`` times as frequent,
    else null. The root is reached by going from form to form. Words must be
    distinct. Null and empty ones are left out, and so are other columns.
    """
    words = store_table(words.select("word", F.col("n").cast("long").alias("n")).where("word <> ''"), "words")
    behind = trie_nodes(words.select(F.reverse("word").alias("word"))).select(
        F.reverse("word").alias("word"), F.col("nodes").alias("behind"))
    ahead = trie_nodes(words).withColumnRenamed("nodes", "ahead")
    numbered = store_table(words.join(ahead, "word").join(behind, "word"), "numbered")
    known = numbered.select("place", "word", "n")

    near = near_words(numbered).join(known.select(F.col("place").alias("other"), "n"), "other").groupBy("place").agg(
        F.count("other").alias("n_near"), F.max(F.struct("n", -F.col("other"))).alias("best"))
    frequent = F.col("best.n") >= MORE_FREQUENT * F.col("n")
    found = store_table(known.join(near, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.n")).alias("form_n"),
        F.when(frequent, -F.col("best.col2")).alias("form")), "variants")

    root = found.select("place", F.coalesce("form", "place").alias("root"))
    for _ in range(JUMPS):
        onward = root.select(F.col("place").alias("root"), F.col("root").alias("onward"))
        root = store_table(root.join(onward, "root").select("place", F.col("onward").alias("root")), "roots")
    name = lambda column: known.select(F.col("place").alias(column), F.col("word").alias(f"{column}_word"))
    return found.join(root, "place").join(name("form"), "form", "left").join(name("root"), "root").select(
        "word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", "form_n")
