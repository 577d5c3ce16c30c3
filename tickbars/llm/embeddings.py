"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns each vector into a balanced binary code, in which near vectors differ in few bits.
The code is cut into substrings, one table each. A vector is filed under its substring and every substring one bit
away, so two vectors meet wherever they differ in up to two bits. Those whose whole codes are near as well are
compared by the cosine of the original vectors.

Equal vectors are one member with a weight. Two vectors may meet in many places but are compared only in the first, so
links are counted where they are found, and neither copies nor links are ever listed as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.components import connected_components
from tickbars.llm.groups import link_roots, sorted_groups, split_large
from tickbars.llm.hot_keys import join_facts

#: Bits of a table's substrings; codes have up to four of them. Short codes get shorter ones, and so more tables.
TABLE_BITS, SHORT_TABLE_BITS = 16, 8
#: Share of a code's bits in which candidates may differ. At a cosine of 0.9, codes differ in a seventh on average.
RADIUS = 0.3
#: About so many vectors, chosen by a hash, teach the rotation.
SAMPLE = 20_000
BLOCK_ROWS = 1000


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projection whose signs lose least of the sample (rows of unit length)."""
    mean = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(np.cov(sample.T).reshape(2 * (sample.shape[1],)))
    projected = (sample - mean) @ axes[:bits].T
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = right.T @ left.T
    return mean, axes[:bits].T @ rotation


def link_vectors(vectors: DataFrame, threshold: float = 0.9, seed: int = 42) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every vec_id of a table of vec_id and embedding.

    A vector that is null or zero, or holds a null or non-finite component, is linked with nothing. Vectors are compared
    with all others of the same length; each length has a rotation of its own. Rows with the same vec_id count as one
    vector, the smallest.
    """
    single = vectors.groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    value = F.struct(F.xxhash64("embedding").alias("low"), F.xxhash64(F.lit(seed), "embedding").alias("high"))
    single = single.withColumn("value", F.when(usable, value)).checkpoint()
    distinct = single.where("value is not null").groupBy("value").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")
    )
    distinct = distinct.checkpoint()
    links = None
    for length, n in distinct.groupBy(F.size("embedding")).count().where("count > 1").collect():  # one row for each model
        found = _links(distinct.where(F.size("embedding") == length), length, n, threshold, seed)
        links = found if links is None else links.unionByName(found)
    facts = _with_components(distinct.select("value", "vec_id", "weight"), links).checkpoint()
    members = single.select("vec_id", "value")
    linked = join_facts(members.where("value is not null"), facts, "value", "weight")
    alone = members.where("value is null").select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return linked.select("vec_id", "links", "component").unionByName(alone).select(
        "vec_id",
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("component") == F.col("vec_id")).alias("kept"),
    )


def _links(distinct: DataFrame, length: int, n: int, threshold: float, seed: int) -> DataFrame:
    """vec_id, links and root, a vector that it is connected with, for each place where n vectors of a length meet.

    distinct: vec_id, embedding and weight, the number of vectors with these values.
    """
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / F.lit(float(2**53))
    sample = distinct.where(chance < SAMPLE / n).select("embedding").toArrow().column(0).combine_chunks()
    bits = min(length, 4 * TABLE_BITS)
    width = TABLE_BITS if bits > 4 * SHORT_TABLE_BITS else SHORT_TABLE_BITS
    radius = int(RADIUS * bits) + 1
    if len(sample) < 2:
        sample = pa.array(np.eye(max(2, length))[:, :length].tolist())
    mean, projection = learn_rotation(_unit(sample), bits, seed=seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (_unit(batch.column(1)) - mean) @ projection >= 0
            codes = np.zeros((len(signs), 8), "u1")
            packed = np.packbits(signs, axis=1, bitorder="little")
            codes[:, : packed.shape[1]] = packed
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view("<i8")[:, 0])], names=["vec_id", "code"])

    kind = distinct.schema["vec_id"].dataType.simpleString()
    coded = distinct.select("vec_id", "embedding").mapInArrow(encode, f"vec_id {kind}, code long").checkpoint()
    part = lambda t: F.shiftrightunsigned("code", t * width).bitwiseAND(2**width - 1)
    places = [
        F.struct(F.lit(t).alias("table"), part(t).bitwiseXOR(F.lit(flip)).alias("place"))
        for t in range(-(-bits // width))
        for flip in (0, *(1 << b for b in range(min(width, bits - t * width))))
    ]
    filed = coded.select("vec_id", "code", F.inline(F.array(*places)))
    sizes = filed.groupBy("table", "place").agg(F.count("*").alias("members")).where("members > 1")
    filed = split_large(filed.join(sizes, ["table", "place"]), F.col("members"), BLOCK_ROWS, F.col("vec_id"))
    groups = ["table", "place", "low", "high"]
    schema = f"table int, place long, low int, high int, block int, vec_id {kind}, code long"
    arranged = filed.repartition(*groups).sortWithinPartitions(*groups)
    near = arranged.mapInArrow(_near_codes(radius, width), schema)
    found = near.join(distinct.drop("value"), "vec_id").repartition(*groups).sortWithinPartitions(*groups)
    return found.mapInArrow(_near_vectors(radius, width, threshold), f"vec_id {kind}, links long, root {kind}").checkpoint()


def _with_components(distinct: DataFrame, links: DataFrame | None) -> DataFrame:
    """value, weight, links and component, the smallest vec_id reachable, of each distinct vector."""
    rows = distinct.select("value", "weight", F.col("vec_id").alias("first_id"))
    if links is None:
        return rows.select("value", "weight", (F.col("weight") - 1).alias("links"), F.col("first_id").alias("component"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("others"))
    found = counts.join(components, "node").withColumnRenamed("node", "first_id")
    return rows.join(found, "first_id", "left").select(
        "value",
        "weight",
        (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.coalesce("component", "first_id").alias("component"),
    )


def _unit(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of unit length."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _meeting_pairs(group: pa.Table, radius: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of the group with near codes for which this is the first common place, the smaller index first."""
    table, place = group.column("table")[0].as_py(), group.column("place")[0].as_py()
    codes = group.column("code").to_numpy().view("u8")
    apart = codes[:, None] ^ codes[None, :]
    meets = np.triu(np.bitwise_count(apart) <= radius, 1)
    if group.column("low")[0] != group.column("high")[0]:
        block = group.column("block").to_numpy()
        meets &= block[:, None] != block[None, :]
    left, right = np.nonzero(meets)
    apart, mask = apart[left, right].astype("i8"), 2**width - 1
    differing = [(apart >> (t * width)) & mask for t in range(table + 1)]
    own = (codes.astype("i8") >> (table * width)) & mask
    lowest = differing[table] & -differing[table]
    first = np.minimum(own[left] ^ lowest, own[right] ^ lowest) == place
    for earlier in differing[:-1]:
        first &= np.bitwise_count(earlier) > 2
    return left[first], right[first]


def _near_codes(radius: int, width: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["table", "place", "low", "high", "block", "vec_id", "code"]
        for group in sorted_groups(batches, ("table", "place", "low", "high")):
            if len(met := np.unique(np.concatenate(_meeting_pairs(group, radius, width)))):
                yield from group.select(names).take(pa.array(met)).combine_chunks().to_batches()

    return near


def _near_vectors(radius: int, width: int, threshold: float):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ("table", "place", "low", "high")):
            left, right = _meeting_pairs(group, radius, width)
            unit, ids, n = _unit(group.column("embedding").combine_chunks()), group.column("vec_id"), group.num_rows
            weights = group.column("weight").to_numpy()
            linked = (unit @ unit.T)[left, right] >= threshold
            left, right = left[linked], right[linked]
            links = np.zeros(n, "i8")
            np.add.at(links, left, weights[right])
            np.add.at(links, right, weights[left])
            members = np.flatnonzero(links)
            if len(members):
                roots = ids.take(pa.array(link_roots(n, left, right)[members])).combine_chunks()
                columns = [ids.take(pa.array(members)).combine_chunks(), pa.array(links[members]), roots]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "links", "root"])

    return near
