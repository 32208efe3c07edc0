"""Suffix arrays by the difference-cover algorithm, on arrays of one task's size."""

from __future__ import annotations

import numpy as np

MAX_SYMBOLS = 1 << 20  # three packed symbols or ranks then fit into 63 bits
BITS = 21


def _names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """1-based rank of every key among the distinct keys, and their number."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), np.int64)
    new[1:] = keys[1:] != keys[:-1]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new)
    return names, int(new.sum())


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """1-based rank of every suffix of ``symbols`` (each from 1 up to ``MAX_SYMBOLS``).

    Suffixes that start at positions 1 and 2 modulo 3 are the sample: their
    leading triples are sorted and named, and if names repeat, the string of
    names is ranked in the same way. The remaining suffixes are sorted by their
    first symbol and the rank of what follows, and merged in.
    """
    size = len(symbols)
    if size < 3:
        order = sorted(range(size), key=lambda k: symbols[k:].tolist())
        ranks = np.empty(size, np.int64)
        ranks[order] = np.arange(1, size + 1)
        return ranks
    text = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    # One more sampled suffix, an empty one, keeps the two halves of the names apart.
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sample = np.concatenate([ones, twos])
    names, distinct = _names(text[sample] << 2 * BITS | text[sample + 1] << BITS | text[sample + 2])
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = names if distinct == len(sample) else suffix_ranks(names)

    rest = np.arange(0, size, 3)
    by_one = lambda at: text[at] << BITS | ranks[at + 1]
    by_two = lambda at: text[at] << 2 * BITS | text[at + 1] << BITS | ranks[at + 2]
    rest_by_one = by_one(rest)
    order = np.argsort(rest_by_one)
    rest, rest_by_one = rest[order], rest_by_one[order]
    rest_by_two = by_two(rest)
    # The ranks of the sample run from 1 without gaps, so they say where each suffix goes.
    sampled = np.empty(len(sample), np.int64)
    sampled[ranks[sample] - 1] = sample
    sampled = sampled[sampled < size]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    ones_by_one, twos_by_two = by_one(ones), by_two(twos)
    merged = np.zeros(size, np.int64)
    merged[rest] = (np.arange(1, len(rest) + 1) + np.searchsorted(ones_by_one, rest_by_one)
                    + np.searchsorted(twos_by_two, rest_by_two))
    merged[sampled] = np.arange(1, len(sampled) + 1)
    merged[ones] += np.searchsorted(rest_by_one, ones_by_one)
    merged[twos] += np.searchsorted(rest_by_two, twos_by_two)
    return merged


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Per string, the starts of substrings of ``length`` bytes that start anywhere else too.

    Two suffixes that share their first ``length`` bytes are neighbours in the
    suffix array or have only such suffixes between them, so comparing
    neighbours finds all. All strings and one end mark each must fit in
    ``MAX_SYMBOLS``; the marks differ, so no match runs over an end.
    """
    sizes = np.array([len(x) for x in strings], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    symbols = data.astype(np.int64) + 1 + len(strings)
    symbols[starts[1:] - 1] = np.arange(1, len(strings) + 1)
    used = np.zeros(len(strings) + 257, np.int64)
    used[symbols] = 1
    order = np.empty(len(data), np.int64)
    order[suffix_ranks(np.cumsum(used)[symbols]) - 1] = np.arange(len(data))
    fits = np.zeros(len(data) + 1, np.int64)
    has = sizes >= length
    np.add.at(fits, starts[:-1][has], 1)
    np.add.at(fits, (starts[:-1] + sizes - length + 1)[has], -1)
    fits = np.cumsum(fits)[:-1] > 0

    left, right = order[:-1], order[1:]
    near = fits[left] & fits[right]
    left, right = left[near], right[near]
    for k in range(length):
        if not len(left):
            break
        same = data[left + k] == data[right + k]
        left, right = left[same], right[same]
    found = np.zeros(len(data), bool)
    found[left] = found[right] = True
    return [np.flatnonzero(found[start:start + size]) for start, size in zip(starts, sizes)]
