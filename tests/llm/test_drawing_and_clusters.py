"""Drawing documents, phrase fingerprints and vector clusters against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterdeck.llm import phrase_fingerprints, resampling, vector_clusters
from quarterdeck.llm.phrase_fingerprints import fingerprint_texts, likeness

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts():
    """Made-up texts, some of them odd."""
    rng = random.Random(3)
    vocabulary = ["Ab", "cd", "é", "你好", "x1", "Zürich", "q" * 70, "10"]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(300)]
    return [None, "", "\0", "a\0b", "A", "don't-stop`now", plain[0], *plain, "long " * 300_000, " ,.".join(vocabulary * 9)]


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs)


def test_draw_equals_the_plain_rule(spark):
    texts, target = _texts(), ["cd é x1", None, "10 10 10 zürich"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit(1) for c in ("score", "rank", "_text", "weight")})
    counted = [_features(t) for t in texts]
    s, t = sum((c for _, c in counted), Counter()), sum((_features(x)[1] for x in target), Counter())
    big_s, big_t = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in range(10000)]
    expected = {}
    for i, (words, features) in enumerate(counted):
        weight = sum(gain[b] * n for b, n in features.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [features.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (words, _) in enumerate(counted) if words >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[:len(able) * 5 // 100], 1):
        expected[i][3] = rank
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.draw_like_target(docs, goal).collect()
    assert {r[0]: list(r)[1:] for r in found} == expected
    assert resampling.draw_like_target(docs.where("false"), goal.where("false")).count() == 0


def test_fingerprints_tell_likeness(spark):
    rng = random.Random(5)
    words = [[f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randint(0, 999)}" for _ in range(400)] for _ in range(2)]
    one, other = (" ".join(w) for w in words)
    edited = " ".join(words[0][:300] + words[1][:100])
    rows = [(1, one, edited), (2, one, other), (3, one, one), (4, None, ""), (5, "", "a"), (6, "你" * 5, "你" * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, beside string").withColumn("_text_0", F.lit(1))
    prints = fingerprint_texts(docs, ["doc_id"], {"text": "a", "beside": "b"})
    near = {r[0]: r[1] for r in prints.select("doc_id", likeness(F.col("a"), F.col("b"))).collect()}
    assert near[3] == near[4] == near[6] == 1 and near[5] == 0 and near[1] > near[2] + 0.1
    assert {r["a"] for r in prints.where("doc_id <= 3").collect()} == {phrase_fingerprints.fingerprint(phrase_fingerprints.parse(one.encode()))}
    assert fingerprint_texts(docs.where("false"), ["doc_id"], {"text": "a"}).count() == 0


def test_phrases_are_the_shortest_new_stretches():
    assert phrase_fingerprints.parse(b"aababcabcdab").ends == [1, 3, 6, 10]


def test_a_version_of_a_text_builds_on_its_parse():
    rng = random.Random(7)
    for _ in range(300):
        first, other = (bytes(rng.choices(b"abc", k=rng.randint(0, 60))) for _ in range(2))
        version = first[:rng.randint(0, 60)] + other
        assert phrase_fingerprints.parse(version, phrase_fingerprints.parse(first)) == phrase_fingerprints.parse(version)


@pytest.mark.parametrize("count", [0, 3, 500])
def test_clusters_equal_the_plain_rule(spark, count):
    rng = np.random.default_rng(count)
    vectors = [(i, [float(x) for x in rng.normal(i % 5, 0.3, 64).astype(np.float32)], 1) for i in range(count)]
    if count:
        nan, inf = float("nan"), float("inf")
        vectors += [(900, vectors[0][1], 1), (901, None, 1), (902, [1.0], 1), (903, [nan] * 64, 1), (904, [1.0] * 63 + [inf], 1), (905, [None] * 64, 1)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, cluster int")
    found = {r[0]: list(r)[1:] for r in vector_clusters.cluster_vectors(frame).collect()}

    kept = {i: [math.floor(64 * x) for x in v] for i, v, _ in vectors[:count + 1 if count else 0]}
    centers = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    for step in range(4):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers)) for i, v in kept.items()}
        if step < 3:
            for k in range(len(centers)):
                mine = [kept[i] for i, (_, cluster) in near.items() if cluster == k]
                centers[k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centers[k]
    inertia = Counter()
    for distance, k in near.values():
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    assert found == {i: [k, d, inertia[k], inertia.total(), digest[k]] for i, (d, k) in near.items()}
