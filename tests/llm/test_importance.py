"""Importance resampling against plain counting in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickbars.llm import importance

BUCKETS = 97
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return len(words), [zlib.crc32(x.encode()) % BUCKETS for x in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def expected(docs, target, percent, least, seed):
    documents = {doc_id: features(text) for doc_id, text in docs}
    s, t = Counter(), Counter()
    for _, found in documents.values():
        s.update(found)
    for text in target:
        t.update(features(text)[1])
    all_s, all_t = s.total() + BUCKETS, t.total() + BUCKETS
    gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(BUCKETS)]
    scored = {}
    for doc_id, (n, found) in documents.items():
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        scored[doc_id] = n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
    order = sorted((i for i in scored if scored[i][0] >= least), key=lambda i: (-scored[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in scored.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcXYZ012é漢", k=rng.choice([1, 2, 3, 9, 40])))
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(0, 60)))) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, "..."), (303, "ab c " * 60_000), (304, "x" * 100_000), (305, rows[7][1])]


def test_draws_equal_plain_counting(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"score": F.lit(1), "part": F.lit("clash")})
    target = [text for _, text in texts[:20]] + [None]
    rows = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, BUCKETS, seed=5)
    found = {row.doc_id: tuple(row)[1:] for row in rows.collect()}
    assert found == expected(texts, target, 30, 10, 5)


def test_hashes_equal_those_of_the_libraries():
    words = [b"", b"a", b"abcd", b"abcdefgh", b"abcdefghijklm", b"x" * 31, b"x" * 32, b"y" * 33, b"z" * 500]
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    places = importance.Places(b" ".join(words), np.concatenate([[0], ends[:-1] + 1]), ends)
    assert places.xxhash64().tolist() == [xxhash.xxh64_intdigest(word) for word in words]
    which, sums = places.crc32(np.arange(len(words)))
    assert dict(zip(which.tolist(), sums.tolist())) == {i: zlib.crc32(word) for i, word in enumerate(words)}


def test_equal_keys_of_different_words_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(importance.Places, "xxhash64", lambda places: np.zeros(len(places.starts), "u8"))
    text, starts = b"one two one six two one", np.array([0, 4, 8, 12, 16, 20])
    table = importance.NgramTable(importance.Places(text, starts, starts + 3), 1000)
    assert len(set(table.slot_of[[0, 1, 3]].tolist())) == 3
    assert table.count[table.slot_of].tolist() == [3, 2, 3, 1, 2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance.resample(none, one).count() == 0
    assert [row["rank"] for row in importance.resample(one, none, 100, 1).collect()] == [1]
