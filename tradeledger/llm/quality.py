"""A quality classifier learned from preference pairs (Bradley-Terry).

A pair says that one text is better than another. The chance of that is the
logistic function of the difference of their scores, and a score is linear in
the features of the text, so fitting the pairs is logistic regression on
feature differences. Where to draw the line is decided afterwards: at the
quantile of the scores that splits them as the labels are split.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.session import store_table

THRESHOLD = 0.7
SAMPLE_ROWS = 20_000
PAIRS_PER_TEXT = 8
LINE_ACCURACY = 100_000  # ranks are off by at most one in so many

# Byte classes; each gives its share of all bytes as a feature.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "space": b" \t\r",
    "lines": b"\n",
    "stops": b".,;:'\"-",
    "calls": b"!?",
    "signs": b"#$%&*+=@^~",
    "marks": b"|/\\<>[]{}()_",
}
EXTRA = ("length", "word_length", "repeated_lines", "repeated_words", "marked_lines", "top_word")
FEATURES = (*CLASSES, *EXTRA)
_MEMBERS = np.zeros((256, len(CLASSES)))
for _k, _bytes in enumerate(CLASSES.values()):
    _MEMBERS[list(_bytes), _k] = 1
LINE_OF_SIGNS = re.compile(rb"[^\sA-Za-z0-9.,;:'\"\x80-\xff-]")


def features(text: str | None) -> list[float]:
    """FEATURES of a whole text, each from 0 to about 1; null counts as empty."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.sqrt(counts @ _MEMBERS / len(raw))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line]
    seen = Counter(words)
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    return [*shares.tolist(),
            math.log1p(len(words)) / 10,
            min(1.0, len(raw) / n_words / 20),
            1 - len(set(lines)) / n_lines if lines else 0.0,
            1 - len(seen) / n_words if words else 0.0,
            sum(LINE_OF_SIGNS.search(line) is not None for line in lines) / n_lines,
            max(seen.values(), default=0) / n_words]


def feature_column(text: Column | str) -> Column:
    """``features`` of a text column as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return measured(text)


@dataclass(frozen=True)
class Ranker:
    """Linear scores; ``line`` is the score at which a text counts as good."""

    weights: tuple[float, ...]
    line: float

    def total(self, measured: Column) -> Column:
        """The weighted sum of the features, which ``line`` is compared with."""
        terms = [F.get(measured, k) * w for k, w in enumerate(self.weights)]
        return sum(terms[1:], terms[0])

    def score(self, measured: Column) -> Column:
        """0 to 1, rising with quality; at least ``THRESHOLD`` exactly for good texts."""
        total = self.total(measured) - self.line + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + F.exp(-total))


def fit_pairs(better: np.ndarray, worse: np.ndarray, rounds: int = 25, ridge: float = 1e-3) -> np.ndarray:
    """Weights that maximise the chance of every preference, by Newton steps."""
    gaps = better - worse
    weights = np.zeros(gaps.shape[1])
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ miss / len(gaps) - ridge * weights
        curve = (gaps * (miss * (1 - miss))[:, None]).T @ gaps / len(gaps)
        weights += np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
    return weights


def fit(measured: np.ndarray, good: np.ndarray, seed: int = 0) -> Ranker:
    """Learn from feature rows and their labels.

    Each text of the rarer label is set against ``PAIRS_PER_TEXT`` random texts
    of the other, and each of the other against one. With one label only there
    is nothing to compare: every text then gets the score of the threshold if
    that label is good (or there are no labels), and a lower one if not.
    """
    rows, poor = measured[good == 1], measured[good == 0]
    if not len(rows) or not len(poor):
        return Ranker((0.0,) * len(FEATURES), 1.0 if len(poor) else 0.0)
    draw = np.random.default_rng(seed)
    pairs = max(len(rows), len(poor), PAIRS_PER_TEXT * min(len(rows), len(poor)))
    some = lambda table: table[np.resize(draw.permutation(len(table)), pairs)]
    weights = fit_pairs(some(rows), some(poor))
    line = float(np.quantile(measured @ weights, len(poor) / len(measured)))
    return Ranker(tuple(weights.tolist()), line)


def measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, f): the features of every text, written once."""
    return store_table(docs.select(F.col(id_col).alias("id"), feature_column(text_col).alias("f")), "features")


def learn(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str, sample_rows: int = SAMPLE_ROWS) -> Ranker:
    """Fit a ranker on the labelled rows of ``measured`` (see ``measure``).

    The weights come from at most ``sample_rows`` labels, those with the
    smallest hash of their id, so the driver holds that many feature rows at
    most. The line is drawn over the scores of all labelled texts. Labels other
    than 0 and 1, and those without a document, are left out.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("good"))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows)
    found = measured.join(F.broadcast(chosen), "id").toPandas().sort_values(["id", "good"], kind="stable")
    table = np.array(found["f"].tolist(), float).reshape(-1, len(FEATURES))
    ranker = fit(table, found["good"].to_numpy(int))
    if not any(ranker.weights) or usable.count() <= sample_rows:
        return ranker
    labelled = measured.join(usable, "id").select("good", ranker.total(F.col("f")).alias("total"))
    poor = labelled.agg(F.avg(1 - F.col("good"))).first()[0]
    return replace(ranker, line=labelled.agg(F.percentile_approx("total", float(poor), LINE_ACCURACY)).first()[0])
