"""Byte-level BPE encoding and decoding with a bitmap rank queue.

A text is split into pre-tokens, and no merge crosses from one to the next. The
merge queue keeps one bucket of positions for every merge rank that occurs and
a two-level bitmap over the ranks, so finding the next rank is two
find-first-set steps however many positions wait. An entry whose pair has
changed since it was queued is skipped when it comes up. Many pre-tokens share
one queue, and n bytes cost O(n log n), also when a text is one pre-token.

Token ids travel as ``binary``: unsigned 32-bit little-endian integers, the
layout of flat token files (``numpy.frombuffer(ids, "<u4")`` reads them).
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the rank files.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Unicode white space, spelled out because re's \s also takes U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No pre-token holds white space after other characters, so a text can be cut
# there first; most of these pieces (a word with its space) repeat.
PIECES = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

WORD_BITS = 8
LOW_BITS = (1 << WORD_BITS) - 1
CACHED_PIECES = 400_000
CACHED_LENGTH = 48
CHARS_AT_A_TIME = 1 << 21
TOKENS_AT_A_TIME = 1 << 22


class MergeTable:
    """The ranks of a vocabulary, and those of all two-byte tokens as an array."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_two = np.full(1 << 16, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.of_two[token[0] << 8 | token[1]] = rank


def merge(pieces: list[bytes], table: MergeTable) -> list[list[int]]:
    """Token ids of each (not empty) pre-token: lowest rank first, leftmost among equals."""
    if not pieces:
        return []
    data, rank_of = b"".join(pieces), table.ranks.get
    size = len(data)
    first = bytearray(size + 1)  # marks where a pre-token begins, and the end
    at = 0
    for piece in pieces:
        first[at] = 1
        at += len(piece)
    first[size] = 1
    end = list(range(1, size + 1))  # where the token that starts here ends: the next token
    before = list(range(-1, size))
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    start_ranks = np.full(size, -1, np.int64)  # rank of each token with its right neighbour
    start_ranks[:-1] = np.where(np.frombuffer(first, np.uint8)[1:size], -1,
                                table.of_two[raw[:-1] << 8 | raw[1:]])
    pair = start_ranks.tolist()

    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    summary = 0

    def open_bucket(rank: int, *positions: int) -> None:
        nonlocal summary
        buckets[rank] = list(positions)
        word = rank >> WORD_BITS
        words[word] = words.get(word, 0) | 1 << (rank & LOW_BITS)
        summary |= 1 << word

    order = np.argsort(start_ranks, kind="stable")[int((start_ranks < 0).sum()):]
    for group in np.split(order, np.flatnonzero(np.diff(start_ranks[order])) + 1) if len(order) else ():
        open_bucket(pair[group[0]], *group.tolist())

    while summary:
        word = (summary & -summary).bit_length() - 1
        lowest = words[word] & -words[word]
        rank = word << WORD_BITS | lowest.bit_length() - 1
        waiting = buckets.pop(rank)
        words[word] ^= lowest
        if not words[word]:
            summary ^= 1 << word
        waiting.sort()
        for done, at in enumerate(waiting, 1):
            if pair[at] != rank:
                continue  # stale: one of the two tokens has been merged since
            right = end[at]
            end[at] = after = end[right]
            pair[right] = pair[at] = -1
            sooner = False
            if not first[after]:
                before[after] = at
                new = rank_of(data[at:end[after]])
                if new is not None:
                    pair[at] = new
                    sooner = new < rank
                    if new in buckets:
                        buckets[new].append(at)
                    else:
                        open_bucket(new, at)
            if not first[at]:
                left = before[at]
                new = rank_of(data[left:after])
                if new is None:
                    pair[left] = -1
                else:
                    pair[left] = new
                    sooner |= new < rank
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        open_bucket(new, left)
            if sooner and done < len(waiting):  # a lower rank goes first; the others wait again
                open_bucket(rank, *waiting[done:])
                break

    out, ids, at = [], [], 0
    while at < size:
        ids.append(table.ranks[data[at:end[at]]])
        at = end[at]
        if first[at]:
            out.append(ids)
            ids = []
    return out


class Codec:
    """Encodes and decodes with the ranks of one tiktoken file.

    Pieces and pre-tokens seen before are looked up. Two generations of at most
    ``CACHED_PIECES`` short ones are kept, so memory is bounded.
    """

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.table = MergeTable({base64.b64decode(token): int(rank) for token, rank in lines})
        ranks = self.table.ranks
        self.packed = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self.tokens = pa.array(ranks, pa.large_binary())
        # Where the token of each rank stands; ranks that are not used stand beyond the end.
        self.places = np.full(max(ranks.values(), default=0) + 1, len(ranks), np.int64)
        self.places[list(ranks.values())] = np.arange(len(ranks))
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces that were not looked up yet."""
        recent, older = self.recent, self.older
        found = {piece: older[piece] for piece in pieces if piece in older}
        # A piece of plain letters, with or without a space before it, is one pre-token.
        plain = lambda piece: piece.isascii() and piece.removeprefix(" ").isalpha()
        parts = {piece: (piece,) if plain(piece) else PRE_TOKENS.findall(piece)
                 for piece in pieces if piece not in found}
        ranks, packed = self.table.ranks, self.packed
        # A pre-token is a piece of its own elsewhere, or comes back with other signs around it.
        ids, new = {}, {}
        for part in set(chain.from_iterable(parts.values())):
            known = recent.get(part) or older.get(part)
            if not known:
                data = part.encode()
                if data not in ranks:
                    new[part] = data
                    continue
                known = packed[ranks[data]]
            ids[part] = known
        merged = {part: b"".join([packed[k] for k in each])
                  for part, each in zip(new, merge(list(new.values()), self.table))}
        ids |= merged
        for piece, each in parts.items():
            found[piece] = b"".join([ids[part] for part in each])
        merged |= found
        if len(recent) + len(merged) > CACHED_PIECES:
            self.older, self.recent = recent, {}
        self.recent.update((piece, ids) for piece, ids in merged.items() if len(piece) <= CACHED_LENGTH)
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text; null counts as empty."""
        held: list[list[str]] = []
        chars = 0
        for text in texts:
            held.append(PIECES.findall(text or ""))
            chars += len(text or "")
            if chars >= CHARS_AT_A_TIME:
                yield from self._encode(held)
                held, chars = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        known = self.recent
        new = self._learn({piece for text in texts for piece in text if piece not in known})
        for text in texts:
            yield b"".join([known.get(piece) or new[piece] for piece in text])

    def decode(self, texts: pa.Array) -> pa.Array:
        """The bytes of each text from its token ids; null ids give no bytes.

        Arrow lines up the tokens of many texts, and their bytes are then those of the texts.
        """
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy() // 4
        ends = np.cumsum(sizes, dtype=np.int64)
        parts, at = [], 0
        while at < len(sizes):
            done = ends[at] - sizes[at]
            upto = max(at + 1, int(np.searchsorted(ends, done + TOKENS_AT_A_TIME, "right")))
            ids = b"".join([x.as_py() or b"" for x in texts[at:upto]])
            tokens = self.tokens.take(pa.array(self.places[np.frombuffer(ids, "<u4")]))
            _, offsets, data = tokens.buffers()
            first = np.frombuffer(offsets, np.int64)[np.append(0, ends[at:upto] - done)]
            parts.append(pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), upto - at, [None, pa.py_buffer(first), data]).cast(pa.binary()))
            at = upto
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _ranks(spark: SparkSession, path: str):
    """The rank file, read once by the driver: the size of a vocabulary, whatever the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column | str, rank_path: str) -> Column:
    """Token ids of a text column; a null text has none, like an empty one."""
    ranks = _ranks(spark, rank_path)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array(codec.encode(x.as_py() for x in texts), pa.binary())

    return token_ids(text)


def decode(spark: SparkSession, ids: Column | str, rank_path: str) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes."""
    ranks = _ranks(spark, rank_path)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return codec.decode(column)

    return decoded(ids)


def round_trip(spark: SparkSession, text: Column | str, rank_path: str) -> Column:
    """Struct of ``ids`` and the bytes ``decoded`` from them, in one pass over the texts."""
    ranks = _ranks(spark, rank_path)

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        ids = pa.array(codec.encode(x.as_py() for x in texts), pa.binary())
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return both(text)
