"""Remove long byte strings that occur more than once in a corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
anywhere else. Suffix arrays find these strings, and anchors spread the work
over the cluster so that no suffix array needs the whole corpus:

1. The anchor of a string is its 40-byte piece with the smallest hash. Equal
   strings have equal anchors, and neighbouring strings mostly share theirs,
   so a document falls into a few stretches per kilobyte.
2. Stretches whose anchor is unique can't hold a repeat. Of the others, equal
   stretches are repeats as a whole.
3. One copy of each remaining stretch is sent to where all others with the
   same anchor are. There a difference-cover suffix array sorts them, and
   neighbours with 200 equal bytes show which parts repeat.

An anchor that very many different stretches share (a licence line inside ever
other texts) has too many for one suffix array. Its strings are then told apart
by more than the anchor: those with the anchor in their front half share the
bytes after it, the others the bytes before it. Each half is a group of its
own, and groups that are still too large are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.suffix_array import MAX_SYMBOLS, repeated_starts
from tradeledger.session import store_table

LENGTH = 200
ANCHOR = 40
STARTS_AT_A_TIME = 1 << 16
MOST_FORMS = 2_000  # with at most 2 * LENGTH bytes each, under MAX_SYMBOLS

_BYTE_CODES = np.random.default_rng(40).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACES = STARTS_AT_A_TIME + LENGTH


def _power_table(base: int) -> np.ndarray:
    powers = np.full(_PLACES, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSES = _power_table(_BASE), _power_table(pow(_BASE, -1, 1 << 64))


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """(first, last, place, anchor, form): runs of string starts that share an anchor.

    A run covers the bytes from ``first`` to ``last`` + LENGTH; ``form`` is the
    hash of these bytes and ``anchor`` that of the 40-byte piece at ``place``.
    """
    firsts, lasts, places, anchors = [], [], [], []
    for begin in range(0, len(text) - LENGTH + 1, STARTS_AT_A_TIME):
        raw = np.frombuffer(text, np.uint8)[begin:begin + STARTS_AT_A_TIME + LENGTH - 1]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw] * _POWERS[:len(raw)], out=sums[1:])
        pieces = (sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSES[:len(raw) - ANCHOR + 1]
        pieces ^= pieces >> np.uint64(32)
        pieces *= np.uint64(0xC2B2AE3D27D4EB4F)
        pieces ^= pieces >> np.uint64(29)
        # The smallest piece among LENGTH - ANCHOR + 1, the leftmost of equals.
        lowest = pieces & ~np.uint64((1 << 17) - 1) | np.arange(len(pieces), dtype=np.uint64)
        wide, want = 1, LENGTH - ANCHOR + 1
        while wide < want:
            step = min(wide, want - wide)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            wide += step
        at = (lowest & np.uint64((1 << 17) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        firsts.append(first + begin)
        lasts.append(np.append(first[1:], len(at)) - 1 + begin)
        places.append(at[first] + begin)
        anchors.append(pieces[at[first]].view(np.int64))
    if not firsts:
        return (np.zeros(0, np.int64),) * 5
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    hashed = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
    return (first, last, np.concatenate(places), np.concatenate(anchors),
            np.array(hashed, np.uint64).view(np.int64))


def _stretches(texts: pa.Array) -> pa.Array:
    found = [stretches(x.as_py() or b"") for x in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x[0]) for x in found])]).astype(np.int32)
    columns = [np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)]) for k in range(5)]
    kinds = (np.int32, np.int32, np.int32, np.int64, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(column.astype(kind)) for column, kind in zip(columns, kinds)],
        ["first", "last", "place", "anchor", "form"]))


def _repeats_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that repeat among stretches with one anchor; rows come sorted by anchor."""
    held: list[dict] = []

    def spans() -> Iterator[pa.RecordBatch]:
        out = []
        for row, starts in zip(held, repeated_starts([row["bytes"] for row in held], LENGTH)):
            if row["copies"] > 1 or not len(starts):
                continue  # equal stretches are repeats already
            breaks = np.flatnonzero(np.diff(starts) > 1)
            for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist()):
                out.append({"id": row["id"], "text_key": row["text_key"],
                            "start": row["first"] + a, "end": row["first"] + b + LENGTH})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    symbols, group = 0, []
    for batch in batches:
        for row in batch.to_pylist():
            if group and group[0]["anchor"] != row["anchor"]:
                size = sum(len(x["bytes"]) + 1 for x in group)
                if held and symbols + size > MAX_SYMBOLS:
                    yield from spans()
                    held, symbols = [], 0
                held += group
                symbols += size
                group = []
            group.append(row)
    if held and symbols + sum(len(x["bytes"]) + 1 for x in group) > MAX_SYMBOLS:
        yield from spans()
        held = []
    held += group
    if held:
        yield from spans()


def _join_counted(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``counts(*keys, n)``, where ``n`` says how often a key occurs.

    Fewer than a thousand keys can hold over a thousandth of all rows each.
    These go to every task, and their rows are dealt evenly instead of by key.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > total / 1000).withColumnRenamed("n", "_often")
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn(
        "_deal", F.when(F.col("_often").isNull(), F.col(keys[0])).otherwise(F.xxhash64("id", "text_key", "first")))
    counts = counts.withColumnRenamed(keys[0], "_deal")
    return dealt.join(counts, ["_deal", *keys[1:]], "left").withColumn(
        "n", F.coalesce("_often", "n")).where("n is not null").drop("_deal", "_often")


def _one_of_each(runs: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """Equal stretches among ``runs``, and one of each form where an anchor has several.

    ``runs`` say in ``copies`` how many stretches a row stands for.
    """
    forms = store_table(runs.groupBy("anchor", "form").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("id", "text_key", "first", "last", "place", *more)).alias("one")), "repeats")
    equal = _join_counted(runs.where("copies = 1"), forms.where("copies > 1").select(
        "anchor", "form", F.col("copies").alias("n")), ["anchor", "form"]).select(
        "id", "text_key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    mixed = forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = _join_counted(forms.select("anchor", "copies", "one.*"), mixed, ["anchor"])
    return equal, several.withColumnRenamed("n", "n_forms")


def _half(pieces: DataFrame, low: Column, high: Column) -> DataFrame:
    """The strings of ``pieces`` that start ``low`` to ``high`` bytes before their anchor.

    All bytes that such strings must share, if they are equal, become their new anchor.
    """
    place, begin = F.col("place"), F.col("first")
    part = pieces.withColumns({"_low": low, "_high": high}).withColumns({
        "_first": F.greatest("first", place - F.col("_high")), "_last": F.least("last", place - F.col("_low"))})
    shared = F.substring(F.col("bytes"), place - F.col("_low") - begin + 1, F.col("_low") - F.col("_high") + LENGTH)
    own = F.substring(F.col("bytes"), F.col("_first") - begin + 1, F.col("_last") - F.col("_first") + LENGTH)
    return part.where("_first <= _last").select(
        "id", "text_key", "copies", "place", F.col("_first").alias("first"), F.col("_last").alias("last"),
        F.col("_low").alias("low"), F.col("_high").alias("high"), own.alias("bytes"),
        F.xxhash64("anchor", "_low", shared).alias("anchor"), F.xxhash64(own).alias("form"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, text_key, spans) for those rows of ``docs(id, text_key, bytes)`` that hold repeats.

    ``spans`` are the (start, end) of repeated strings, sorted; they may overlap.
    """
    find = F.arrow_udf(_stretches, "array<struct<first: int, last: int, place: int, anchor: long, form: long>>")
    runs = docs.select("id", "text_key", F.explode(find("bytes")).alias("r")).select(
        "id", "text_key", "r.*")
    shared = store_table(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeats")
    runs = store_table(_join_counted(runs, shared, ["anchor"]).drop("n"), "repeats")

    equal, several = _one_of_each(runs.withColumn("copies", F.lit(1).cast("long")))
    names = ["anchor", "copies", "n_forms", "first", "last", "place"]
    wanted = several.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct(*names)).alias("cuts"))
    cut = lambda c: F.struct(*[c[name].alias(name) for name in names], F.substring(
        F.col("bytes"), c["first"] + 1, c["last"] - c["first"] + LENGTH).alias("bytes"))
    pieces = _same_row(docs, wanted).select(
        "id", "text_key", F.explode(F.transform("cuts", cut)).alias("c")).select("id", "text_key", "c.*")
    pieces = store_table(pieces.withColumns({"low": F.lit(0), "high": F.lit(LENGTH - ANCHOR)}), "repeats")

    spans = equal
    while True:
        groups = pieces.where(F.col("n_forms") <= MOST_FORMS).repartition("anchor").sortWithinPartitions("anchor")
        spans = spans.union(groups.select("id", "text_key", "anchor", "copies", "first", "bytes").mapInArrow(
            _repeats_in_groups, "id long, text_key long, start int, end int"))
        large = pieces.where(F.col("n_forms") > MOST_FORMS)
        if large.isEmpty():
            break
        # A range of one place leaves equal strings only, so this ends after eight times.
        middle = F.expr("(low + high) div 2").cast("int")
        halves = store_table(_half(large, F.col("low"), middle).union(
            _half(large, middle + 1, F.col("high"))), "repeats")
        equal, several = _one_of_each(halves, "low", "high", "bytes")
        spans, pieces = spans.union(equal), store_table(several, "repeats")
    return spans.groupBy("id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _same_row(docs: DataFrame, marked: DataFrame, how: str = "inner") -> DataFrame:
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return docs.join(marked, same, how)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts, spans):
        text, kept, done, removed, runs = text.as_py() or b"", [], 0, 0, 0
        last = -1
        for cut in cuts.as_py() or ():
            start, end = cut["start"], cut["end"]
            if start > last:
                runs += 1
                kept.append(text[done:start])
                removed -= start
            else:
                removed -= done
            done = last = max(done, end)
            removed += done
        out.append({"kept": b"".join(kept) + text[done:], "n_removed": removed, "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_bytes, kept, n_removed, n_spans) for every row of ``docs``.

    ``kept`` holds the bytes that stay; a cut may fall inside a character.
    Matches lie within documents, and what repeats is judged on the texts as
    they came. Null counts as empty; texts under LENGTH bytes stay whole.
    Repeated rows repeat each other. The id is a whole number and may be null.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(raw).alias("text_key"), raw.alias("bytes"))
    spans = repeated_spans(rows).select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    without = F.arrow_udf(_without, "struct<kept: binary, n_removed: long, n_spans: long>")
    return _same_row(rows, spans, "left").select(
        "id", F.octet_length("bytes").cast("long").alias("n_bytes"), without("bytes", "spans").alias("r")).select(
        "id", "n_bytes", "r.*")
