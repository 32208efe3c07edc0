"""Text operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from tradeledger.llm import bpe, fingerprints, quality, repeats, secret_scan, simhash, suffix_array, url_rules

# Made-up texts: empty, null, repeated, one very long word, odd white space, many scripts.
TEXTS = ["", None, "One two  three.\n\n", "One two  three.\n\n", "abab" * 4000, "a\x1cb \x85\u3000c's 12½ 日本語 😀",
         "The quick brown fox. " * 40]


@pytest.fixture(scope="module")
def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=bpe.PRE_TOKENS.pattern, mergeable_ranks=ranks, special_tokens={})


def test_token_ids_equal_those_of_the_library(spark, rank_path, reference):
    chars = random.Random(1)
    texts = TEXTS + ["".join(chars.choices(" \n\tab's1é日😀.,_", k=60)) for _ in range(300)]
    df = spark.createDataFrame([(k, text, "kept") for k, text in enumerate(texts)], "id long, text string, ids string")
    both = bpe.round_trip(spark, "text", rank_path)
    again = bpe.decode(spark, bpe.encode(spark, "text", rank_path), rank_path)
    for row in df.select("id", "text", both.alias("t"), again.alias("again")).collect():
        assert np.frombuffer(row.t.ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert bytes(row.t.decoded) == bytes(row.again) == (row.text or "").encode()


def test_simhash_counts_bits_of_shingle_hashes():
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42)
                  for k in range(max(1, len(words) - 2))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % (1 << 64) == bits


def test_pre_tokens_are_merged_once_and_texts_decoded_together(rank_path, monkeypatch):
    with open(rank_path, "rb") as file:
        codec = bpe.Codec(file.read())
    merged, merge = [], bpe.merge
    monkeypatch.setattr(bpe, "merge", lambda parts, table: merged.extend(parts) or merge(parts, table))
    monkeypatch.setattr(bpe, "TOKENS_AT_A_TIME", 3)
    texts = ["qzxvkqj,", "", "(qzxvkqj) \u00e9 ", "qzxvkqj!?"]
    ids = [found for text in texts for found in codec.encode([text])]
    assert merged.count(b"qzxvkqj") == 1
    assert codec.decode(pa.array([None, *ids], pa.binary())).to_pylist() == [b"", *(text.encode() for text in texts)]


def test_near_pairs_find_every_pair_within_two_bits(spark):
    draw = random.Random(2)
    prints = [draw.getrandbits(64) - (1 << 63) for _ in range(40)]
    for x in prints[:20]:
        for flips in (1, 2, 3):
            for bit in draw.sample(range(63), flips):
                x ^= 1 << bit
            prints.append(x)
    prints = sorted({*prints, 0, 1, 3, -1})
    found = simhash.near_pairs(spark.createDataFrame([(x,) for x in prints + prints], "fingerprint long"))
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_near_pairs_never_send_their_index_to_every_task(spark, capsys):
    simhash.near_pairs(spark.range(4).withColumnRenamed("id", "fingerprint")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_groups_and_kept_documents(spark):
    rows = [(5, "same words here again"), (3, "Same WORDS here  again"), (9, None), (8, " "), (1, "other things entirely now"),
            (1, "other things entirely now"), (None, "same words here again")]
    docs = spark.createDataFrame(rows, "id long, text string")
    groups = {(r.id, r.component_id) for r in simhash.near_duplicate_groups(docs, "id", "text").collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (1, 1), (None, 3)}
    kept = simhash.keep_one_of_each_group(docs, "id", "text").collect()
    assert sorted(r.id for r in kept) == [1, 3, 8]
    assert simhash.near_duplicate_groups(docs.limit(0), "id", "text").count() == 0


def test_suffix_ranks_sort_all_suffixes():
    draw = np.random.default_rng(3)
    for size in (*range(1, 30), 200):
        text = draw.integers(1, 3, size)
        order = sorted(range(size), key=lambda k: text[k:].tolist())
        assert np.argsort(suffix_array.suffix_ranks(text)).tolist() == order


def _without_repeats(texts: list[bytes]) -> list[bytes]:
    size, seen = repeats.LENGTH, {}
    for text in texts:
        for k in range(len(text) - size + 1):
            seen[text[k:k + size]] = seen.get(text[k:k + size], 0) + 1
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - size + 1):
            if seen[text[k:k + size]] > 1:
                gone[k:k + size] = True
        out.append(bytes(np.frombuffer(text, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("most_forms", [repeats.MOST_FORMS, 1])
def test_repeats_are_removed_in_groups_of_any_size(spark, monkeypatch, most_forms):
    monkeypatch.setattr(repeats, "MOST_FORMS", most_forms)
    draw = random.Random(4)
    word = lambda size: "".join(draw.choices("abcdé ", k=size))
    passage = word(260)
    texts = [word(90) + passage + word(70), word(10) + passage[20:] + word(300), passage[:199], "x" * 500, word(400), "",
             None, word(50) + passage[5:230]]
    texts += [texts[4], "y" * 200, "y" * 199]
    line = word(120)  # one line that many texts share, some with the words around it
    texts += [word(150) + line + word(150) for _ in range(30)]
    texts += [texts[-k][k * 9:] + word(40) for k in range(1, 9)]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "id long, text string")
    found = {r.id: r for r in repeats.remove_repeats(docs, "id", "text").collect()}
    expected = _without_repeats([(x or "").encode() for x in texts])
    assert [bytes(found[k].kept) for k in range(len(texts))] == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found.values())


def test_url_rules(spark):
    rules = [url_rules.Rule("allow", "com", "/"), url_rules.Rule("block", "example.com", "/en/"),
             url_rules.Rule("block", "a*b.org", "/x*")]
    urls = {"https://EXAMPLE.com/en/1?q": "example.com/en/", "http://www.example.com/fr": "com/", "x://badexample.com/en/": "com/",
            "http://a.org/.example.com/en/": None, "http://com": None, "http://a*b.org/x*1": "a*b.org/x*", "http://axb.org/x1": None,
            "example.com/en/": None, "": None, None: None, "http://a.com/" + "z" * 50000: "com/"}
    host, path = url_rules.host_of, url_rules.path_of
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    df = df.select("url", host(df.url).alias("host"), path(df.url).alias("path"))
    number = url_rules.matching_rule("host", "path", rules)
    assert {r.url: r.rule for r in df.select("url", url_rules.rule_name(number, rules).alias("rule")).collect()} == urls


def test_quality_is_learned_from_pairs():
    draw = random.Random(5)
    good = [" ".join(draw.choices(["and", "the", "river", "stone", "house"], k=60)) + "." for _ in range(60)]
    poor = ["### " + " %% ".join(draw.choices(["BUY", "NOW", "!!"], k=40)) for _ in range(40)]
    measured = np.array([quality.features(x) for x in good + poor])
    labels = np.array([1] * 60 + [0] * 40)
    ranker = quality.fit(measured[::2], labels[::2])
    assert ((measured[1::2] @ np.array(ranker.weights) >= ranker.line) == labels[1::2]).mean() > 0.95
    assert quality.features(None) == quality.features("") == [0.0] * len(quality.FEATURES)
    assert quality.fit(measured[:3], labels[:3]).line == 0.0


def test_common_extensions_and_likeness():
    draw = random.Random(6)
    a = "".join(draw.choices("ab", k=300))
    b = "zz" + a[10:200] + "日" + a[201:]
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    for i, j in ((10, 2), (0, 0), (50, 42), (5, 90), (300, 0)):
        length = next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] != b[j + k]), min(len(a) - i, len(b) - j))
        assert x.common_extension(i, y, j) == length
    mark = fingerprints.fingerprint
    assert mark(None) == mark("") and fingerprints.likeness(mark(a), mark(a)) == 1
    assert 0.5 < fingerprints.likeness(mark(a), mark(a[:200] + "z" * 100)) <= 2 / 3 + 0.01
    assert 0.5 < fingerprints.likeness(mark(a), mark("z" * 100 + a[100:])) <= 2 / 3 + 0.01
    assert fingerprints.likeness(mark(a), mark("")) == fingerprints.likeness(mark("qq"), mark("rr")) == 0


def _upper_and_next(text: str, after: str) -> str:
    return text[:5] + text[5:].upper() + after


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_documents_are_compared_with_the_next_by_id(spark, coalesced):
    rows = [(3 * k, text) for k, text in enumerate(TEXTS + [f"text {k} " * k for k in range(40)])] + [(None, "no id")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "id long, text string, first string, place int")
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda row: -1 if row[0] is None else row[0], reverse=True)
    expected = {}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        other, mark = _upper_and_next(text, after), fingerprints.fingerprint
        expected[i] = (len(text), mark(text), fingerprints.likeness(mark(text), mark(after)), hashlib.sha256(other.encode()).hexdigest(),
                       mark(other), fingerprints.likeness(mark(text), mark(other)), len(os.path.commonprefix([text, other])))
    compare = lambda docs: fingerprints.compared_with_next(docs, "id", "text", _upper_and_next).collect()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)
    try:
        found = compare(docs)
        assert len(found) == len(rows) and {r[0]: tuple(r[1:]) for r in found} == expected
        alone = compare(docs.where("id = 30"))
        assert [(r.id, r.near_next) for r in alone] == [(30, 1.0)]
        assert compare(docs.where("false")) == []
        assert len(compare(docs.union(docs))) == 2 * len(rows)
    finally:
        spark.conf.set(setting, before)


def test_secrets_are_confirmed_by_structure():
    # All keys and tokens here are made up for the test and open nothing.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    inner = b"\x02\x01\x00" + b"\x30\x05\x06\x03\x2b\x65\x70" + b"\x04\x22\x04\x20" + bytes(range(32))
    der = b"\x30" + bytes([len(inner)]) + inner
    key = base64.b64encode(der).decode()
    kinds = lambda text: [(kind, text[start:end]) for kind, start, end in secret_scan.find_secrets(text)]
    assert kinds(f"x {signed} y") == [("signed", signed)]
    assert kinds(f"x {key}\nnext") == [("key", key)]
    assert ("key", der.hex()) in kinds(der.hex())
    assert kinds(base64.b64encode(b"0" + bytes(60)).decode()) == []
    assert kinds("secret: password: abcdefghijklmnop") == []
    assert kinds("API_KEY = 'abcdefghijkl' AKIA" + "A" * 14) == [
        ("assign", "API_KEY = 'abcdefghijkl"), ("access", "AKIA" + "A" * 14)]
    assert secret_scan.redact("é token=abcdefabcdefabcdef!") == "é [secret]!"
    assert secret_scan.find_secrets(None) == [] and secret_scan.redact(None) is None


def test_keys_are_found_in_escaped_indented_and_joined_runs():
    # The key is made up for the test and opens nothing.
    body = b"\x02\x01\x00" + b"".join(b"\x02\x20" + bytes(range(k, k + 32)) for k in range(1, 9))
    der = b"\x30\x82" + len(body).to_bytes(2, "big") + body
    letters = base64.b64encode(der).decode()
    lines = [letters[k:k + 64] for k in range(0, len(letters), 64)]
    keys = lambda text: [text[start:end] for kind, start, end in secret_scan.find_secrets(text) if kind == "key"]
    for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t"):
        key = gap.join(lines)
        assert keys(f"-----BEGIN RSA PRIVATE KEY-----{gap}{key}{gap}-----END RSA PRIVATE KEY-----") == [key]
    assert keys(f"path/{letters.rstrip('=')}\n{letters}") == [letters.rstrip("="), letters]
    assert keys("a" + der.hex()) == keys("ab" + der.hex()) == [der.hex()]
    assert secret_scan.redact('{"key": "\\n' + "\\n".join(lines) + '\\n"}') == '{"key": "\\n[secret]\\n"}'


def test_likeness_sees_a_copy_between_other_ends():
    draw = random.Random(7)
    text = lambda size: "".join(draw.choices("abcdefgh é", k=size))
    article, mark = text(4000), fingerprints.fingerprint
    a, b = "A" + text(300) + article + text(200) + "A", "B" + text(150) + article + text(500) + "B"
    assert 0.75 < fingerprints.likeness(mark(a), mark(b)) <= 4000 / len(b)
    assert fingerprints.likeness(mark(a), mark(b)) == fingerprints.likeness(mark(b), mark(a))
    assert fingerprints.likeness(mark(a), mark("B" + text(4000))) == 0
    assert fingerprints.likeness(mark("x" * 5000), mark("y" + "x" * 4000 + "y")) <= 0.8


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    rows = [(1, "one text that comes twice"), (1, "one text that comes twice"), (None, "a second text without any id"),
            (None, "a second text without any id"), (None, "third words nobody else has"), (2, "one text that comes twice"),
            (2, "the fourth stands under a taken number"), (1, "a fifth thing also named one")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(set(rows) - {rows[5]}, key=str)


def test_quality_line_covers_all_labels(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["and", "river", "STONE", "12", "!!"], k=50)) for _ in range(400)]
    rows = [(k, text, int(text.count("!!") < 9)) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, good int").coalesce(1)
    ranker = quality.learn(quality.measure(df, "id", "text"), df.select("id", "good"), "id", "good", sample_rows=40)
    totals = np.array([quality.features(text) for text in texts]) @ np.array(ranker.weights)
    assert abs(int((totals < ranker.line).sum()) - sum(1 - good for *_, good in rows)) <= 1


def test_columns_with_any_name_survive_near_dedup(spark):
    rows = [(1, "the same five words here", "a", 3), (2, "the same five words here", "b", 4), (2, "another text with other words", "c", 5)]
    docs = spark.createDataFrame(rows, "id long, text string, _first string, _print long")
    assert sorted(map(tuple, simhash.keep_one_of_each_group(docs, "id", "text").collect())) == [rows[0], rows[2]]


def test_signed_tokens_are_found_in_linear_time():
    # The token is made up for the test: {"alg":"HS256"} and {"a":1}.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2ln"
    assert secret_scan.find_secrets(f"x.{token} hey")[0] == ("signed", 2, 2 + len(token))
    assert secret_scan.find_secrets("hey" * 1_000_000) == []
