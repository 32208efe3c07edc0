"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hash of every prefix. The difference of two
prefix hashes identifies the span between them, so any two spans, of one text
or of two, are compared in constant time, and the longest common extension of
two positions is found by binary search.

A fingerprint samples those arrays: a short mark for the prefixes and for the
suffixes of a fixed series of lengths that grow by about a fifth. Equal marks
mean equal prefixes, so a binary search over the marks of two fingerprints
tells how much the texts share at either end, without the texts.

What lies between is cut in spans where the characters themselves say so: after
a window whose hash, taken from the same arrays, has its low bits zero. A
passage is cut alike wherever it stands, so its spans have equal marks in both
texts, whatever comes before or after.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import store_table

# Two primes under 2 ** 31: products stay within 64 bits, and together they give 62 bits.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
MARK = 4  # hexadecimal digits of a mark
STEP = 2 ** 0.25
WINDOW = 16
SPAN = 128  # a window in so many ends a span
LEAST_SPAN = 32
INVERSE = pow(BASES[0], -1, PRIMES[0])
ROWS_AT_A_TIME = 1_000

Variant = Callable[[str, str], str]
COMPARED = ("id long, n_chars long, fingerprint string, near_next double, variant_sha256 string, "
            "variant_fingerprint string, near_variant double, same_start long")
_COMPARED = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("fingerprint", pa.string()), ("near_next", pa.float64()),
                       ("variant_sha256", pa.string()), ("variant_fingerprint", pa.string()),
                       ("near_variant", pa.float64()), ("same_start", pa.int64())])
_ENDS = pa.schema([*_COMPARED, ("place", pa.int32()), ("first", pa.string()), ("last", pa.string())])


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = []
        for which, prime in enumerate(PRIMES):
            terms = codes * _powers(BASES[which], prime, self.size)[:self.size] % np.uint64(prime)
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])  # under 2 ** 64 for texts under 2 ** 33 characters
            self.sums.append(sums % np.uint64(prime))

    def span(self, start: int, length: int, shift: int) -> tuple[int, ...]:
        """Hash of a span as if it began at ``shift``, which is ``start`` or later."""
        return tuple(
            (int(sums[start + length]) - int(sums[start])) * pow(BASES[k], shift - start, PRIMES[k]) % PRIMES[k]
            for k, sums in enumerate(self.sums))

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        shift = max(start, other_start)
        return self.span(start, length, shift) == other.span(other_start, length, shift)

    def from_zero(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """First hashes of many spans as if each began at 0."""
        prime, sums = np.uint64(PRIMES[0]), self.sums[0]
        return (sums[ends] + prime - sums[starts]) % prime * _powers(INVERSE, PRIMES[0], self.size + 1)[starts] % prime

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at the two positions."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, prime: int, size: int) -> np.ndarray:
    """At least ``size`` powers of a base; doubled when a longer text comes."""
    known = _known_powers.get(base, np.ones(1, np.uint64))
    while len(known) < size:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)])
    _known_powers[base] = known
    return known


@lru_cache(maxsize=1 << 16)
def mark_lengths(size: int) -> tuple[int, ...]:
    """The prefix lengths with a mark in a text of ``size`` characters."""
    lengths, at = [], 1.0
    while int(at) <= size:
        lengths.append(int(at))
        at = max(at * STEP, int(at) + 1.0)
    return tuple(lengths)


@lru_cache(maxsize=1 << 16)
def _shifts(size: int) -> np.ndarray:
    """What moves a suffix of each marked length from its place to a fixed one."""
    prime = PRIMES[0]
    inverse = pow(BASES[0], -1, prime)
    return np.array([pow(inverse, size - length, prime) for length in mark_lengths(size)], np.uint64)


def _mixed(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B1)) >> np.uint64(40 - bits) & np.uint64((1 << bits) - 1)


def _span_marks(hashes: PrefixHashes) -> str:
    """Mark and length of every content-defined span, in order."""
    count = max(0, hashes.size - WINDOW + 1)
    windows = _mixed(hashes.from_zero(slice(0, count), slice(WINDOW, WINDOW + count)), 16)
    ends = (np.flatnonzero(windows & np.uint64(SPAN - 1) == 0) + WINDOW).tolist()
    cuts, at = [0], bisect_left(ends, LEAST_SPAN)
    while at < len(ends):
        cuts.append(ends[at])
        at = bisect_left(ends, cuts[-1] + LEAST_SPAN, at)
    if cuts[-1] < hashes.size:
        cuts.append(hashes.size)
    places = np.array(cuts, np.int64)
    marks = _mixed(hashes.from_zero(places[:-1], places[1:]), 24).tolist()
    return ".".join(f"{mark:06x}{size:x}" for mark, size in zip(marks, np.diff(places).tolist()))


def fingerprint(text: str | None) -> str:
    """``length-hash-prefix marks-suffix marks-span marks``; null counts as empty.

    Equal texts have equal fingerprints. The hash covers the whole text.
    """
    return _fingerprint(PrefixHashes(text or ""))


def _fingerprint(hashes: PrefixHashes) -> str:
    size, sums = hashes.size, hashes.sums[0]
    lengths = np.array(mark_lengths(size), np.int64)
    prime = np.uint64(PRIMES[0])
    prefixes = sums[lengths]
    suffixes = (sums[size] + prime - sums[size - lengths]) % prime * _shifts(size) % prime
    marks = ["".join(f"{x:04x}" for x in _mixed(part, 16).tolist())
             for part in (prefixes, suffixes)]
    whole = int(sums[size]) << 31 | int(hashes.sums[1][size])
    return f"{size:x}-{whole:016x}-{marks[0]}-{marks[1]}-{_span_marks(hashes)}"


def _shared(a: str, b: str) -> int:
    """Number of leading marks that agree, by binary search."""
    low, high = 0, min(len(a), len(b)) // MARK
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * MARK] == b[:middle * MARK]:
            low = middle
        else:
            high = middle - 1
    return low


def _covered(spans: list[str], others: list[str], head: int, tail: int, size: int) -> int:
    """Characters of a text in its shared ends and in those of its ``spans`` that are among ``others``."""
    left, at, total = Counter(others), 0, head + tail
    for span in spans:
        end = at + int(span[6:], 16)
        if left[span]:
            left[span] -= 1
            total += max(0, min(end, size - tail) - max(at, head))
        at = end
    return total


def likeness(a: str, b: str) -> float:
    """Share of the longer text that two texts have in common, 0 to 1.

    Both are given by their fingerprints. What they share at their ends is
    rounded down to the marked lengths, and between them to whole spans; only
    equal fingerprints have the likeness 1.
    """
    if a == b:
        return 1.0
    (size_a, _, *marks_a, spans_a), (size_b, _, *marks_b, spans_b) = a.split("-"), b.split("-")
    size_a, size_b = int(size_a, 16), int(size_b, 16)
    longest, shortest = max(size_a, size_b), min(size_a, size_b)
    lengths = (0, *mark_lengths(shortest))
    head, tail = (lengths[_shared(x, y)] for x, y in zip(marks_a, marks_b))
    own, others = (spans.split(".") if spans else [] for spans in (spans_a, spans_b))
    common = min(_covered(own, others, head, tail, size_a), _covered(others, own, head, tail, size_b))
    return min(common, shortest, longest - 1) / longest if longest else 0.0


class _Marked(NamedTuple):
    text: str
    hashes: PrefixHashes
    mark: str


def _marked(text: str) -> _Marked:
    hashes = PrefixHashes(text)
    return _Marked(text, hashes, _fingerprint(hashes))


def _comparison(doc_id: int | None, own: _Marked, after: _Marked, variant: Variant) -> dict:
    """One row of ``compared_with_next``."""
    other = _marked(variant(own.text, after.text))
    return {"id": doc_id, "n_chars": own.hashes.size, "fingerprint": own.mark, "near_next": likeness(own.mark, after.mark),
            "variant_sha256": sha256(other.text.encode()).hexdigest(), "variant_fingerprint": other.mark,
            "near_variant": likeness(own.mark, other.mark), "same_start": own.hashes.common_extension(0, other.hashes, 0)}


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS_AT_A_TIME):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def compared_with_next(docs: DataFrame, id_col: str, text_col: str, variant: Variant) -> DataFrame:
    """Fingerprint every document and compare it with the next one and with a variant of itself.

    The next document is that with the next smaller id; after the last comes the
    first. ``variant`` makes a text from those of a document and its next one.
    Returns (id, n_chars, fingerprint, near_next, variant_sha256, variant_fingerprint,
    near_variant, same_start): the likenesses of the fingerprints, and how many
    characters the document and its variant share from the start.

    Null texts count as empty. Null ids come last; rows of equal ids follow each
    other in an order that their texts decide. Every text moves once, to the task
    that holds its range of ids. The last document of each range meets its next
    one in a second step, for which only the ends of the ranges are kept.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            first = last = last_id = None
            for batch in batches:
                for place, doc_id, text in zip(batch["place"], batch["id"], batch["text"]):
                    here = _marked(text.as_py())
                    if last:
                        yield _comparison(last_id, last, here, variant)
                    first, last, last_id = first or here, here, doc_id.as_py()
            if last:
                yield {"id": last_id, "place": place.as_py(), "first": first.text, "last": last.text}

        return _batches(rows(), _ENDS)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_comparison(doc_id.as_py(), _marked(text.as_py()), _marked(after.as_py()), variant)
                         for batch in batches for doc_id, text, after in zip(*batch.columns)), _COMPARED)

    text = F.coalesce(F.col(text_col), F.lit(""))
    order = [F.col("id").desc_nulls_last(), F.col("key")]
    ranges = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("key")).repartitionByRange(
        *order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("place"), "id", "text")
    found = store_table(ranges.mapInArrow(within, f"{COMPARED}, place int, first string, last string"), "fingerprints", "zstd")

    ends = found.where("place is not null")
    # One ordered pass over the numbers of the ranges, without their texts.
    following = ends.select("place", F.coalesce(
        F.lead("place").over(Window.orderBy("place")), F.min("place").over(Window.partitionBy())).alias("next_place"))
    firsts = ends.select(F.col("place").alias("next_place"), F.col("first").alias("after"))
    met = ends.select("place", "id", "last").join(following, "place").join(firsts, "next_place").select("id", "last", "after")
    return found.where("place is null").drop("place", "first", "last").union(met.mapInArrow(across, COMPARED))
