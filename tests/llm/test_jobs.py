"""The corpus jobs over whole tables with nulls and repeated rows, against plain loops."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

import corpus_pipeline
from tests.llm.test_searches import best_by_hand
from tests.llm.test_texts import rank_path, reference
from tradeledger.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(test_data_dir) -> str:
    return f"{test_data_dir}/odd"


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str]:
    docs = pd.read_parquet(f"{odd}/documents.parquet")
    return {i: t if isinstance(t, str) else "" for i, t in zip(docs.doc_id.tolist(), docs.text)}


def by_id(frame) -> dict:
    found = frame.collect()
    rows = {row[0]: tuple(row[1:]) for row in found}
    assert len(rows) == len(found)
    return rows


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, odd, texts, reference):
    ids = {i: np.array(reference.encode_ordinary(t), "<u4") for i, t in texts.items()}
    assert by_id(jobs.token_digests(spark, odd)) == {
        i: (len(ids[i]), sha(ids[i].tobytes()), sha(t.encode())) for i, t in texts.items()}


def test_document_shards(spark, odd, texts):
    found = by_id(jobs.document_shards(spark, odd))
    assert {i: row[:3] for i, row in found.items()} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "rows") for i, t in texts.items()}
    slots = defaultdict(list)
    for _, _, _, shard, slot, grown in found.values():
        slots[shard].append(slot)
        assert grown is None
    assert sorted(slots) == list(range(40)) and {len(s) for s in slots.values()} <= {len(texts) // 40, len(texts) // 40 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_text(spark, odd, texts):
    size, raw = 200, {i: t.encode() for i, t in texts.items()}
    strings = {i: [hash(b[k:k + size]) for k in range(len(b) - size + 1)] for i, b in raw.items()}
    often = {h for h, n in Counter(h for own in strings.values() for h in own).items() if n > 1}
    expected = {}
    for i, b in raw.items():
        edges = np.zeros(len(b) + 1, np.int64)
        for k, h in enumerate(strings[i]):
            if h in often:
                edges[k] += 1
                edges[k + size] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        runs = int(np.count_nonzero(np.diff(np.append(False, gone).astype(int)) == 1))
        expected[i] = (len(b), int(gone.sum()), runs, sha(np.frombuffer(b, np.uint8)[~gone].tobytes()))
    assert by_id(jobs.repeated_text(spark, odd)) == expected


def test_url_verdicts(spark, odd):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    pages = pd.read_parquet(f"{odd}/pages.parquet")
    found = by_id(jobs.url_verdicts(spark, odd))
    for page, url in zip(pages.page_id.tolist(), pages.url):
        parts = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url) if isinstance(url, str) else None
        host, path = (parts[1], parts[2]) if parts else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        best = max(fitting, key=lambda rule: len("".join(rule)), default=None)
        assert found[page][:3] == (host, path, best and "".join(best)), url
        assert found[page][3] in ("allow", "block") and (not best or found[page][3] == rules[best])
    assert len(found) == len(pages)


def test_quality_scores(spark, odd, texts):
    found = by_id(jobs.quality_scores(spark, odd))
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = pd.read_parquet(f"{odd}/labels.parquet").dropna(subset=["quality"])
    tested = [(found[i][2], q) for i, q in zip(labels.doc_id.tolist(), labels.quality) if i in found and found[i][0]]
    assert sum(p == q for p, q in tested) > 0.9 * len(tested) > 0


def test_mixture(spark, odd, texts):
    docs = pd.read_parquet(f"{odd}/documents.parquet")
    source = {i: s if isinstance(s, str) else None for i, s in zip(docs.doc_id.tolist(), docs.source)}
    sizes = {i: len(WORD.findall(t)) for i, t in texts.items()}
    total = Counter()
    for i, size in sizes.items():
        total[source[i]] += size
    names = sorted((s for s in total if s is not None)) + [None] * (None in total)
    weight, left, target = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, set(names), {}
    while True:
        rest = sum(total.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = {s for s in left if share[s] > 3 * total[s]}
        if not above:
            break
        target |= {s: 3 * total[s] for s in above}
        left -= above
    target |= share
    found, taken = by_id(jobs.mixture(spark, odd)), Counter()
    for i, (size, source_size, goal, words) in found.items():
        assert (size, source_size) == (sizes[i], total[source[i]]) and goal == pytest.approx(target[source[i]])
        assert 0 <= words <= 3 * size
        taken[source[i]] += words
    assert found.keys() == texts.keys() and all(abs(taken[s] - target[s]) <= 1 for s in names)


def test_secret_spans(spark, odd, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    kinds = {"assign": (assign, 1, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
    found = by_id(jobs.secret_spans(spark, odd))
    for i, text in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert found[i][:4] == (*[sum(kind == s[2] for s in spans) for kind in kinds], sha(",".join(base).encode()))
        assert set(base) <= set(found[i][4].split(","))
    assert len(found) == len(texts)


def smallest_reachable(ids: list[int], near: np.ndarray) -> list[int]:
    """For every row the smallest id that it reaches over the pairs set in ``near``."""
    least = np.array(ids)
    while True:
        met = np.where(near | np.eye(len(ids), dtype=bool), least[None, :], least.max()).min(axis=1)
        if (met == least).all():
            return least.tolist()
        least = met


def test_simhash_groups(spark, odd, texts):
    prints = []
    for text in texts.values():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    marks = np.array(prints, np.uint64)
    roots = smallest_reachable(list(texts), np.bitwise_count(marks[:, None] ^ marks) <= 2)
    assert by_id(jobs.simhash_groups(spark, odd)) == {
        i: (f"{mark:016x}", root) for i, mark, root in zip(texts, prints, roots)}


def test_embedding_links_and_nearest_vectors(spark, odd):
    table = pd.read_parquet(f"{odd}/embeddings.parquet")
    size = max(len(v) for v in table.embedding if v is not None)
    rows = [np.array(v, float) if v is not None and np.isfinite(np.array(v, float)).all() else None for v in table.embedding]
    vectors = np.array([np.zeros(size) if v is None else v for v in rows])
    ids, labels = table.vec_id.tolist(), table.label.to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors / np.where(norms > 0, norms, 1)[:, None]
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    assert by_id(jobs.embedding_links(spark, odd)) == {
        i: (n, root, i == root) for i, n, root in zip(ids, near.sum(axis=1).tolist(), smallest_reachable(ids, near))}

    whole = {i: np.floor(64 * v).astype(np.int64) for i, v in zip(ids, rows) if v is not None}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = jobs.nearest_vectors(spark, odd).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_best_documents(spark, odd, texts):
    items = pd.read_parquet(f"{odd}/benchmark.parquet")
    found = sorted((tuple(r) for r in jobs.best_documents(spark, odd).select("item_id", "rank", "doc_id", "score").collect()), key=str)
    assert found == best_by_hand(list(texts.items()), list(zip(items.item_id.tolist(), items.text)), 10)


def test_pipeline_tokens_are_those_of_the_texts_it_kept(spark, odd, texts, reference):
    found = corpus_pipeline.run(spark, odd).collect()
    assert {row.doc_id for row in found} < texts.keys()
    for row in found:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == reference.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
