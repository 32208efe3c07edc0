"""URL allow and block rules matched by one bit-parallel wildcard automaton.

Every rule becomes glob patterns over the canonical URL (lower-case host, then
path). All patterns lie side by side in one set of Shift-And masks. The masks
are as many machine words wide as the patterns need, so one shift, one AND and
one OR advance every pattern by a character. In a glob, ``*`` stands for any
characters but ``/`` and ``**`` for any characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _glob(text: str) -> list[str]:
    """The pattern's elements; a literal star would be written with a backslash."""
    parts, at = [], 0
    while at < len(text):
        step = 2 if text.startswith(("**", "\\*"), at) else 1
        parts.append(text[at:at + step])
        at += step
    return parts


class GlobAutomaton:
    """Runs every glob pattern over a text at once, and says which match all of it."""

    def __init__(self, patterns: list[str]):
        self.start = self.loop_any = self.loop_name = 0
        self.takes: dict[str, int] = {}
        self.final: dict[int, int] = {}
        bit = 0
        for number, pattern in enumerate(patterns):
            # A state before each literal; stars are loops on the state they follow.
            self.start |= 1 << bit
            for part in _glob(pattern):
                if part == "**":
                    self.loop_any |= 1 << bit
                elif part == "*":
                    self.loop_name |= 1 << bit
                else:
                    bit += 1
                    self.takes[part[-1]] = self.takes.get(part[-1], 0) | 1 << bit
            self.final[1 << bit] = number
            bit += 1
        self.finals = sum(self.final)
        self.settled = self.finals & self.loop_any  # accepts whatever follows

    def matches(self, text: str) -> list[int]:
        """Numbers of the patterns that match the whole text."""
        now, takes = self.start, self.takes.get
        for char in text:
            stay = self.loop_any if char == "/" else self.loop_any | self.loop_name
            now = now << 1 & takes(char, 0) | now & stay
            if not now & ~self.settled:
                break  # nothing can change any more
        found, ends = [], now & self.finals
        while ends:
            found.append(self.final[ends & -ends])
            ends &= ends - 1
        return found


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A to Z in lower case; empty for null or without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def matching_rule(host: Column | str, path: Column | str, rules: list[Rule]) -> Column:
    """Number of the longest rule that fits, the first among equals; null if none does."""
    plain = [(rule.host.replace("*", "\\*"), rule.path.replace("*", "\\*")) for rule in rules]
    patterns = [f"{front}{host}{path}**" for host, path in plain for front in ("", "*.")]
    lengths = [len(rule.name) for rule in rules]

    @F.arrow_udf("int")
    def longest(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        automaton = GlobAutomaton(patterns)
        out = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            found = {number // 2 for number in automaton.matches((host or "") + (path or ""))}
            out.append(min(found, key=lambda k: (-lengths[k], k), default=None))
        return pa.array(out, pa.int32())

    return longest(host, path)


def rule_name(number: Column, rules: list[Rule]) -> Column:
    """Host and path of a rule given by its number."""
    return F.get(F.array(*[F.lit(rule.name) for rule in rules]), number)


def verdict(number: Column, rules: list[Rule], default: str = ALLOW) -> Column:
    """The rule's verdict, or the default where no rule fits."""
    return F.coalesce(F.get(F.array(*[F.lit(rule.verdict) for rule in rules]), number),
                      F.lit(default))
