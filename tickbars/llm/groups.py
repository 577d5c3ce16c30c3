"""Groups of rows in sorted partitions, compared as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_large(rows: DataFrame, size: Column, block_rows: int, member: Column) -> DataFrame:
    """Deal each group into blocks of about block_rows members and repeat them for every pair of blocks.

    size: of the row's group. Adds block, and low and high, the pair of blocks in which the row meets others. A group
    of one block stays as it is; in larger ones, every two members meet in exactly one task, and none gets more than
    two blocks.
    """
    blocks = F.ceil(size / F.lit(block_rows)).cast("int")
    dealt = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        *rows.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """The groups of consecutive rows with equal integer keys."""
    open_group: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy(zero_copy_only=False) for key in keys], axis=1)
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if last is not None and (values[0] != last).any():
            yield pa.Table.from_batches(open_group)
            open_group = []
        last = values[-1]
        edges = [0, *starts.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            open_group.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(open_group)
                open_group = []
    if open_group:
        yield pa.Table.from_batches(open_group)


def link_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n members, the first member that it is connected with by the links left-right."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        np.minimum.at(lower, right, root[left])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
