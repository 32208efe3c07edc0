"""Sharding, mixing and vector links on small rows that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradeledger.llm import mixing, shards, vector_links
from tradeledger.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (300, 299)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}, 299: 299, 300: 299}


def test_hypergeometric_draws_follow_the_law(spark):
    chance = (F.col("id") + 0.5) / 2000
    draws = [r[0] for r in spark.range(2000).select(
        shards.hypergeometric(F.lit(50), F.lit(20), F.lit(10), chance)).collect()]
    assert draws == sorted(draws) and abs(np.mean(draws) - 4) < 0.02
    assert abs(np.var(draws) - 10 * 0.4 * 0.6 * 40 / 49) < 0.05


def test_shards_have_exact_sizes_and_all_rows(spark):
    rows = [(k % 50, None if k % 7 == 0 else "t", k % 3) for k in range(203)]
    df = spark.createDataFrame(rows, "id long, text string, shard long")
    found = shards.shuffle_into_shards(df, 8).collect()
    assert Counter((r.id, r.text) for r in found) == Counter((a, b) for a, b, _ in rows)
    by = {}
    for r in found:
        by.setdefault(r.shard, []).append(r.slot)
    assert sorted(by) == list(range(8)) and {len(x) for x in by.values()} <= {25, 26}
    assert all(sorted(x) == list(range(len(x))) for x in by.values())
    assert shards.shuffle_into_shards(df.limit(0), 8).count() == 0


def test_mix_meets_every_target(spark):
    draw = random.Random(1)
    rows = [(k, draw.choice(["a", "b", "b", "b", "c", None]), draw.randint(0, 40)) for k in range(400)] + [(900, "tiny", 2), (901, "zero", 0)]
    df = spark.createDataFrame(rows, "id long, source string, size long").withColumn("key", mixing.mix_key("id"))
    found = mixing.mix(df).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert len(found) == len(rows) and abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in size)
    # Sources weigh 5, 2, 1 in turn; those under their cap share evenly by weight.
    weights = dict(zip(["a", "b", "c", "tiny", "zero", None], [5, 2, 1, 5, 2, 1]))
    free = [target[s] / weights[s] for s in size if target[s] < 3 * size[s] - 1e-6]
    assert max(free) - min(free) < 1e-6
    assert all(target[s] / weights[s] <= max(free) + 1e-6 for s in size)
    assert mixing.mix(df.limit(0)).count() == 0


def test_mixed_documents_repeat_whole_texts(spark):
    rows = [(k, "w " * (k % 9 + 1), "big") for k in range(60)] + [(100, "one two", "small"), (101, None, "small"), (102, " ", None)]
    found = mixing.mixed_documents(spark.createDataFrame(rows, "id long, text string, source string"), "text", "source")
    times = Counter(r.id for r in found.collect())
    assert found.columns == ["id", "text", "source"] and max(times.values()) <= 3 and 101 not in times and 102 not in times


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((12, 8))
    table = np.concatenate([base[[k]] + draw.normal(0, 0.12, (n, 8)) for k, n in enumerate([40, 25, 3, 2, 2, 1, 1, 1, 1, 1, 1, 1])])
    rows = [(k, k % 2, x.tolist()) for k, x in enumerate(table)]
    rows += [(200, 0, rows[0][2]), (201, 0, [2 * x for x in rows[0][2]]), (202, None, rows[0][2]), (203, 0, None), (204, 0, []),
             (205, 0, [0.0] * 8), (206, 0, [float("nan")] * 8), (207, 0, [None] * 8), (208, 0, rows[0][2][:5])]
    found = {r.id: r for r in vector_links.linked_vectors(
        spark.createDataFrame(rows, "id long, label int, v array<double>"), "id", "label", "v").collect()}
    good = [r for r in rows if r[0] < 202]
    unit = {r[0]: np.array(r[2]) / np.linalg.norm(r[2]) for r in good}
    near = {a[0]: {b[0] for b in good if a[0] != b[0] and a[1] == b[1] and unit[a[0]] @ unit[b[0]] >= 0.98} for a in good}
    assert {k: found[k].n_links for k in found} == {r[0]: len(near.get(r[0], ())) for r in rows}
    for start in sorted(near):
        seen, wait = {start}, [start]
        while wait:
            wait += (new := near[wait.pop()] - seen)
            seen |= new
        assert found[start].component_id == min(seen) and found[start].kept == (start == min(seen))
    assert all(found[k].kept for k in range(202, 209))


def _pairs_around(draw, centre, count, cosine):
    """``count`` unit vectors whose cosine to ``centre`` is about ``cosine``."""
    noise = draw.standard_normal((count, len(centre)))
    noise -= np.outer(noise @ centre, centre)
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    return cosine * centre + np.sqrt(1 - cosine ** 2) * noise


def test_clumps_that_fill_their_own_lists_are_joined(spark):
    draw = np.random.default_rng(3)
    first, side = np.eye(32)[:2]
    second = 0.985 * first + np.sqrt(1 - 0.985 ** 2) * side
    table = np.concatenate([_pairs_around(draw, centre, 20, 0.99995) for centre in (first, second)])
    assert (table @ table.T).min() > 0.98
    rows = [(k, 0, x.tolist()) for k, x in enumerate(table)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "id long, label int, v array<double>"), "id", "label", "v").collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)} and sum(r.kept for r in found) == 1


def test_rare_pairs_are_found_among_vectors_with_a_common_direction(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "GROUP", 40)
    draw = np.random.default_rng(4)
    table = _pairs_around(draw, np.eye(32)[0], 1500, 0.85)
    table = np.concatenate([table, *[_pairs_around(draw, x, 1, 0.99) for x in table[:40]]])
    rows = [(k, 0, x.tolist()) for k, x in enumerate(table)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "id long, label int, v array<double>"), "id", "label", "v").collect()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    assert {r.id: r.n_links for r in found} == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))
