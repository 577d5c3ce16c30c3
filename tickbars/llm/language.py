"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language by rank. A text's own ranking is compared with each
profile: every n-gram adds the distance between its two ranks, or the length of the profile if it isn't there. The
language with the smallest sum is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE = 400
#: About so many texts of each language are learned from, chosen by a hash of the text.
TEXTS_PER_LANGUAGE = 3000
UNKNOWN = "und"
_BITS = 21  # enough for any code point


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters in the words of a text, as integers, and how often each occurs.

    Letters are lower case; all else separates words, and a separator counts as a character at the edge of a word.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype("i8")
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    if len(codes) < 3:
        return codes[:0], codes[:0]
    inner, digits = codes[1:-1] > 0, codes + 1
    pairs = (digits[:-1] << _BITS) | digits[1:]
    triples = (pairs[:-1] << _BITS) | digits[2:]
    return np.unique(np.concatenate([digits[1:-1][inner], pairs, triples[inner]]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties by value."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def learn_profiles(labelled: DataFrame, seed: int = 42) -> dict[str, list[int]]:
    """The ranked n-grams of each language in a table of text and lang; rows with a null are left out."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), TEXTS_PER_LANGUAGE / F.count("*")).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(2**53))
    sample = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                grams, counts = _ngrams(text)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for lang, gram in counted.withColumn("r", rank).where(F.col("r") <= PROFILE).orderBy("lang", "r").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return profiles


def predict_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Return doc_id, lang_pred and score of every document, from its text alone.

    score: 1 for a ranking equal to the profile, 0 for one that shares nothing with it. A text that is null or has no
    letter, or any text if nothing was learned, is `und` with score 0. Ties go to the first language in order.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[lang], "i8") for lang in langs] or [np.zeros(1, "i8")]))
    ranks = np.full((len(langs), len(known)), -1)
    for row, lang in enumerate(langs):
        ranks[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))
    source = docs.select("doc_id", "text")

    def predict(text: str | None) -> tuple[str, float]:
        grams = _ranked(*_ngrams(text or ""))
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        found = np.where(known[at] == grams, ranks[:, at], -1)
        apart = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(grams)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], 1 - float(apart[best]) / (PROFILE * len(grams))

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(map(predict, batch.column(1).to_pylist()))
            columns = [pa.array([row[0] for row in rows], pa.string()), pa.array([row[1] for row in rows], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(predictions, f"doc_id {kind}, lang_pred string, score double")
