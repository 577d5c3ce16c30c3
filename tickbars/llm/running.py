"""Running totals over rows that are spread over many partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def add_totals_before(
    rows: DataFrame, part: str, order: Sequence[Column], totals: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add, for each row, what all rows before it sum up to, over the whole table or within each group.

    part: a column of ordered parts, none null, each small enough for one task. Every part is summed on its own;
    the sums of earlier parts, one small row each, then shift the running totals inside the part. So no task sees
    more than a part, however large a group is. order: sorts the rows inside a part. totals: names to expressions.
    """
    keys = [*within, part]
    earlier = W.partitionBy(*within).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    shifts = rows.groupBy(*keys).agg(*(F.sum(value).alias(name) for name, value in totals.items()))
    shifts = shifts.select(*keys, *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_shift") for n in totals))
    inside = W.partitionBy(*keys).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    running = rows.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(n) for n, v in totals.items()))
    joined = running.join(shifts, keys)
    return joined.select(*rows.columns, *((F.col(n) + F.col(f"{n}_shift")).alias(n) for n in totals))
