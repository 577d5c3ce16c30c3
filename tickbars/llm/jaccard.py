"""Join of near-duplicate documents by the Jaccard similarity of their word n-grams, along chosen paths.

Every run sends each set of n-grams down a path: at each level, the set's n-gram with the smallest hash of that run
and level is chosen, and sets with the same choices stay together. A group splits further only while it is large, so
most paths have one level. Two sets of similarity s choose alike with probability s at each level; independent runs
repeat this until a pair at the threshold is found with the target recall. Groups at the end of the paths are compared
exactly, all against all.

Documents with equal sets are one member with a weight, and a pair that meets in several runs counts in the first, so
neither copies nor links are ever listed as pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.components import connected_components
from tickbars.llm.groups import link_roots, sorted_groups, split_large

WORD = re.compile(r"[^\W_]+")
#: Levels of a path; what is still large then is compared in blocks.
LEVELS = 3
#: Most members that are compared with each other in one step.
BLOCK_ROWS = 1000


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9999, seed: int = 42
) -> DataFrame:
    """Return doc_id, class_id (the smallest doc_id reachable by links) and n_links of every document.

    Two documents are linked if the Jaccard similarity of their sets of lower-case word n-grams, punctuation aside, is
    at least the threshold. A text with fewer words is one n-gram; one of symbols only is linked with equal texts; null
    and blank texts are linked with nothing. Repeated rows count as copies of each other. recall: for a pair at the
    threshold; nearer pairs are missed less often.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold))
    sets = ngram_sets(docs, words, runs, seed).checkpoint()
    members = sets.select("doc_id", "set_id")
    weights = sets.where("set_id is not null").groupBy("set_id")
    weights = weights.agg(F.count("*").alias("weight"), F.min("doc_id").alias("first_id"), F.first("chosen").alias("chosen"))
    weights = weights.checkpoint()

    paths = _shared_paths(weights, runs)
    by_run = [F.max(F.when(F.col("run") == r, F.col("path"))) for r in range(runs)]
    alone = [F.xxhash64("set_id", F.lit(r)) for r in range(runs)]
    ends = paths.groupBy("set_id").agg(
        F.first("weight").alias("weight"),
        F.array(*map(F.coalesce, by_run, alone)).alias("paths"),
        F.collect_list(F.struct("run", "path", "members")).alias("ends"),
    )
    # Copies are reduced to one in every task first, so that no key gets a row for each of them.
    grams = sets.where("set_id is not null").groupBy("set_id").agg(F.first("grams").alias("grams")).join(ends, "set_id")
    rows = grams.select("set_id", "weight", "grams", "paths", F.inline("ends"))
    rows = split_large(rows, F.col("members"), BLOCK_ROWS, F.col("set_id"))
    groups = ["run", "path", "low", "high"]
    compared = rows.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(
        _comparison(threshold), "set_id string, links long, root string"
    )
    compared = compared.checkpoint()

    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    classes = weights.select("set_id", "weight", "first_id").join(links, "set_id", "left")
    classes = classes.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_id"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = classes.join(smallest, "component").select(
        "set_id", "class_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return members.join(classes, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents without those that have a smaller doc_id in their class, and without repeated rows."""
    copies = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates()


def ngram_sets(docs: DataFrame, words: int, runs: int, seed: int) -> DataFrame:
    """Return doc_id, set_id, grams and chosen of every document.

    grams: the set as sorted 32-bit hashes. chosen: the n-grams chosen at each level of each run. set_id is equal for
    equal sets, and null for a blank text.
    """
    factors = np.random.default_rng(seed).integers(1, 2**63, size=(runs * LEVELS, 1), dtype="u8") * 2 + 1
    source = docs.select("doc_id", "text")
    kinds = [pa.string(), pa.binary(), pa.list_(pa.int64())]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_ngram_set(text or "", words, factors) for text in batch.column(1).to_pylist()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            names = ["doc_id", "set_id", "grams", "chosen"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(build, f"doc_id {kind}, set_id string, grams binary, chosen array<long>")


def _ngram_set(text: str, words: int, factors: np.ndarray) -> tuple[str | None, bytes | None, np.ndarray | None]:
    if not text.strip():
        return None, None, None
    found = WORD.findall(text.lower()) or [text]
    hashed = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(words, len(hashed))
    rolled = np.zeros(len(hashed) - width + 1, "u8")
    for i in range(width):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashed[i : i + len(rolled)]
    rolled ^= rolled >> np.uint64(32)
    grams = np.unique(rolled.astype("u4"))
    chosen = grams[((grams.astype("u8") * factors) >> np.uint64(32)).argmin(axis=1)]
    packed = grams.astype("<u4").tobytes()
    return xxhash.xxh3_128_hexdigest(packed), packed, chosen.astype("i8")


def _shared_paths(weights: DataFrame, runs: int) -> DataFrame:
    """set_id, weight, run, path and members: where each set ends in each run, if others end there too."""
    steps = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda r: F.struct(r.alias("run"), F.slice("chosen", r * LEVELS + 1, LEVELS).alias("steps")),
    )
    rows = weights.select("set_id", "weight", F.inline(steps))
    rows = rows.withColumn("path", F.xxhash64("run", F.col("steps")[0]))
    ended = []
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
        rows = rows.join(sizes, "path").checkpoint()
        last = level == LEVELS
        ended.append(rows.where(F.lit(last) | (F.col("members") <= BLOCK_ROWS)).drop("steps"))
        if not last:
            further = F.xxhash64("path", F.col("steps")[level])
            rows = rows.where(F.col("members") > BLOCK_ROWS).drop("members").withColumn("path", further)
    return reduce(DataFrame.unionByName, ended)


def _comparison(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ("run", "path", "low", "high")):
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(grams, "<u4") for grams in group.column("grams").to_pylist()]
            left, right = _similar(sets, threshold)
            run = group.column("run")[0].as_py()
            paths = np.array(group.column("paths").to_pylist())[:, :run]
            counts = ~(paths[left] == paths[right]).any(axis=1)  # else an earlier run has counted the pair
            if group.column("low")[0] != group.column("high")[0]:
                block = group.column("block").to_numpy()
                counts &= block[left] != block[right]
            left, right = left[counts], right[counts]
            if not len(left):
                continue
            weight, n = group.column("weight").to_numpy(), len(sets)
            links = np.bincount(left, weight[right], n) + np.bincount(right, weight[left], n)
            linked = np.flatnonzero(links)
            ids = group.column("set_id").combine_chunks()
            roots = ids.take(pa.array(link_roots(n, left, right)[linked]))
            columns = [ids.take(pa.array(linked)), pa.array(links[linked].astype("i8")), roots]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "links", "root"])

    return compare


def _similar(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets with at least that Jaccard similarity, the smaller index first."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        hit = np.zeros(int(common >= threshold * (sizes.sum() - common)), int)
        return hit, hit + 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), "f4")
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # so many columns at a time bound the memory
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), "f4")
        present[owner[here], column[here] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(common >= threshold * union, 1))
