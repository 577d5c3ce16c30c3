"""Importance resampling: draw documents that resemble a target collection.

Runs of one or two words fall into hashed buckets. A bucket's gain says how much more common it is in the target than in
the corpus, and a document's weight is the mean gain of its n-grams. Adding seeded Gumbel noise to the weights and
taking the highest sums draws documents without replacement, in proportion to their exponentiated weights.

N-grams are interned in batches: an open-addressed table finds the slot of every occurrence by its hash, checked against
the bytes themselves. What depends on the n-gram alone is worked out once for each slot, and gathered for all occurrences.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.running import add_totals_before

#: Bytes to themselves if they belong to words, capitals to small letters, and all others to spaces.
_WORDS = bytes(b if chr(b).isdigit() or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Words whose n-grams are interned together.
CHUNK_WORDS = 50_000


#: N-grams of so many bytes are hashed one by one, shorter ones all together.
LONG = 32
_P1, _P2, _P3, _P4, _P5 = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], "u8"
)
_CRC = np.arange(256, dtype="u4")
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


class Places:
    """N-grams as places in a buffer, which is read eight bytes at a time."""

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.sizes = text, starts, ends - starts
        self.eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))

    def _each(self, function, which: np.ndarray) -> list[int]:
        at, size = self.starts[which].tolist(), self.sizes[which].tolist()
        return [function(self.text[a : a + n]) for a, n in zip(at, size)]

    def xxhash64(self) -> np.ndarray:
        at, left = self.starts.copy(), self.sizes.copy()
        keys = _P5 + left.astype("u8")
        turn = lambda x, bits: x << np.uint64(bits) | x >> np.uint64(64 - bits)
        for _ in range(LONG // 8 - 1):
            i = np.flatnonzero(left >= 8)
            keys[i] = turn(keys[i] ^ turn(self.eights[at[i]] * _P2, 31) * _P1, 27) * _P1 + _P4
            at[i] += 8
            left[i] -= 8
        i = np.flatnonzero(left >= 4)
        keys[i] = turn(keys[i] ^ (self.eights[at[i]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at[i] += 4
        left[i] -= 4
        for k in range(3):
            i = np.flatnonzero(left > k)
            keys[i] = turn(keys[i] ^ (self.eights[at[i] + k] & np.uint64(255)) * _P5, 11) * _P1
        for shift, factor in ((33, _P2), (29, _P3), (32, np.uint64(1))):
            keys = (keys ^ keys >> np.uint64(shift)) * factor
        long = np.flatnonzero(self.sizes >= LONG)
        keys[long] = self._each(xxhash.xxh64_intdigest, long)
        return keys

    def crc32(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given n-grams, longest first, and their checksums."""
        which = which[np.argsort(-self.sizes[which], kind="stable")]
        at, size = self.starts[which], self.sizes[which]
        sums = np.full(len(which), 0xFFFFFFFF, "u4")
        for k in range(min(size.max(initial=0), LONG - 1)):
            n = np.searchsorted(-size, -k)  # those with a byte left
            byte = self.eights[at[:n] + k].astype("u1")
            sums[:n] = _CRC[sums[:n].astype("u1") ^ byte] ^ sums[:n] >> 8
        sums = ~sums
        long = np.searchsorted(-size, -LONG, "right")
        sums[:long] = self._each(zlib.crc32, which[:long])
        return which, sums

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether n-grams a and b hold the same bytes."""
        left = self.sizes[a]
        same = left == self.sizes[b]
        i, done = np.flatnonzero(same & (a != b)), 0
        while len(i):
            differ = self.eights[self.starts[a[i]] + done] ^ self.eights[self.starts[b[i]] + done]
            beyond = np.maximum(8 - (left[i] - done), 0).astype("u8") * np.uint64(8)
            equal = differ << beyond == 0
            same[i[~equal]] = False
            done += 8
            i = i[equal & (left[i] > done)]
        return same


class NgramTable:
    """The distinct ones among many n-grams.

    slot_of: for each occurrence, the slot of its n-gram. Each slot that is used holds bucket and count. An
    occurrence starts at the slot that its hash names and moves on while other n-grams are in its way.
    """

    def __init__(self, places: Places, buckets: int):
        keys = places.xxhash64()
        size = 1 << max(4, (2 * len(keys)).bit_length())
        owner = np.full(size, -1)
        self.slot_of = (keys & np.uint64(size - 1)).astype("i8")
        moving = np.arange(len(keys))
        while len(moving):
            slots = self.slot_of[moving]
            free = owner[slots] < 0
            owner[slots[free]] = moving[free]  # of several that want a slot, the last one gets it
            other = owner[slots]
            same = keys[other] == keys[moving]
            same[same] = places.same(moving[same], other[same])
            moving = moving[~same]
            self.slot_of[moving] = (self.slot_of[moving] + 1) & (size - 1)
        self.count = np.bincount(self.slot_of, minlength=size)
        self.bucket = np.zeros(size, "i8")
        first, sums = places.crc32(owner[owner >= 0])
        self.bucket[self.slot_of[first]] = sums % buckets


def _interned(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, NgramTable]]:
    """The tables of a batch of texts, each with the text that every occurrence is in, and all texts' word counts.

    Texts are cut into chunks between words, so that long ones need no larger tables.
    """
    words, sizes = [], np.zeros(len(texts), "i8")
    for i, text in enumerate(texts):
        found = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
        sizes[i] = len(found)
        words += found
    of = np.repeat(np.arange(len(texts)), sizes)
    for at in range(0, len(words), CHUNK_WORDS):
        chunk = words[at : at + CHUNK_WORDS + 1]  # one more, for the pair across the edge
        new = min(CHUNK_WORDS, len(chunk))
        ends = np.cumsum(np.fromiter(map(len, chunk), "i8", len(chunk)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        inside = of[at : at + len(chunk)]
        pairs = np.flatnonzero(inside[1:] == inside[:-1])
        starts, ends = np.concatenate([starts[:new], starts[pairs]]), np.concatenate([ends[:new], ends[pairs + 1]])
        yield np.concatenate([inside[:new], inside[pairs]]), sizes, NgramTable(Places(b" ".join(chunk), starts, ends), buckets)


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that the whole partition uses."""
    total = np.zeros(buckets, "i8")
    for batch in batches:
        for _, _, table in _interned(batch.column(0).to_pylist(), buckets):
            np.add.at(total, table.bucket, table.count)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def count_buckets(texts: DataFrame, buckets: int = 10_000) -> DataFrame:
    """bucket and n, the number of n-grams of all texts (the only column) that fall into it; empty ones are left out."""
    counted = texts.mapInArrow(partial(_count, buckets=buckets), "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Thousandths of the natural logarithm of how much likelier each bucket is in the target, smoothed by one.

    corpus, target: tables of count_buckets. As many numbers as there are buckets reach the driver.
    """
    s, t = ({row.bucket: row.n for row in counts.collect()} for counts in (corpus, target))
    all_s, all_t = (float(sum(counts.values()) + buckets) for counts in (s, t))
    ratio = lambda b: (t.get(b, 0) + 1.0) * all_s / ((s.get(b, 0) + 1.0) * all_t)
    return np.array([math.floor(1000 * math.log(ratio(b))) for b in range(buckets)], "i8")


def _score(batches: Iterator[pa.RecordBatch], gains: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = (column.to_pylist() for column in batch.columns)
        gained, features = np.zeros(len(texts), "i8"), np.zeros(len(texts), "i8")
        n_words = features
        for of, n_words, table in _interned(texts, len(gains)):
            np.add.at(gained, of, gains[table.bucket[table.slot_of]])
            features += np.bincount(of, minlength=len(texts))
        weights = gained // np.maximum(features, 1)
        scores = weights + [_noise(seed, i) for i in ids]
        arrays = [batch.column(0), *map(pa.array, (n_words, features, weights, scores))]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight", "score"])


def _noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Return doc_id, n_words, n_features, weight, score and rank of every row of docs (doc_id, text).

    target: a table with the column text. Of the documents with min_words or more, the given percentage with the highest
    scores is drawn; rank counts them from 1, smaller ids first among equals, and is null for all others. Texts that are
    null or have no word have no n-grams and the weight 0. Rows that share an id share their noise, too.
    """
    count = lambda rows: count_buckets(rows.select("text"), buckets)
    gains = bucket_gains(count(docs), count(target), buckets)
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_score, gains=gains, seed=seed), "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    )
    # Stored once: the limits of the ranges come from a sample, and later passes have to see the same parts.
    short = F.col("n_words") < min_words
    order = [short, F.col("score").desc(), F.col("doc_id")]
    ranged = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    drawn = ranged.where(~short).count() * percent // 100
    placed = add_totals_before(ranged, "part", order, {"before": F.lit(1)})
    rank = F.when(F.col("before") < drawn, F.col("before") + 1).cast("long").alias("rank")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank)
