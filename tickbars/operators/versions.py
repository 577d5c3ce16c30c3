"""Every version that each daily bar has had, with the load times between which it held.

A tick's value changes only at loads that bring the tick again, so each value holds over a stretch of the loads that
touch its bar. A bar's state at a load combines all stretches that cover the load. Listing the covered loads of every
stretch would grow with ticks times loads, so both sides meet in blocks of 1, 2, 4, ... loads instead: a stretch is cut
into at most two blocks per size, and a load lies in one block per size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.decimals import price_from_double
from tickbars.operators.clean import VALUE_FIELDS, drop_null_keys, fail_on_non_finite, latest_wins, normalize_symbols

BAR = ["symbol", "trade_date"]
VALUES = ["open_price", "high_price", "low_price", "close_price", "total_volume", "tick_count"]


def _combine() -> list[Column]:
    """A bar from parts of it; parts of parts combine in the same way."""
    return [
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("volume").alias("volume"), F.sum("ticks").alias("ticks"),
    ]


# SQL over ``since`` and ``until``: the stretch [since, until) as disjoint aligned blocks of 2^size loads.
BLOCKS_OF_STRETCH = """
    flatten(transform(sequence(0, length(bin(until))), size -> transform(
        filter(
            array(
                named_struct('at', ceil(since / shiftleft(1L, size)), 'odd', 1L),
                named_struct('at', shiftright(until, size) - 1, 'odd', 0L)
            ),
            b -> b.at % 2 = b.odd
                AND b.at >= ceil(since / shiftleft(1L, size))
                AND b.at < shiftright(until, size)
        ),
        b -> named_struct('size', size, 'block', b.at)
    )))
"""
# The block of every size that holds the load ``load_no``.
BLOCKS_OF_LOAD = """
    transform(sequence(0, length(bin(loads + 1))), size -> named_struct('size', size, 'block', shiftright(load_no, size)))
"""


def bar_version_history(raw: DataFrame) -> DataFrame:
    """One row per version of each daily bar; rows without a load time count as loaded first.

    A load that leaves all values of a bar as they were makes no version. ``valid_from`` is NULL for a version that
    rows without a load time began, and ``valid_to`` is NULL for the newest one.
    """
    keyed = fail_on_non_finite(normalize_symbols(drop_null_keys(raw)))
    loaded = latest_wins(keyed, ["symbol", "timestamp", "_ingested_at"], ["_source_file", *VALUE_FIELDS], [])
    per_bar = Window.partitionBy(*BAR)
    numbered = loaded.withColumn("trade_date", F.to_date("timestamp")).withColumn(
        "load_no", F.dense_rank().over(per_bar.orderBy(F.asc_nulls_first("_ingested_at"))).cast("long")
    ).withColumn("loads", F.max("load_no").over(per_bar))
    next_load = F.lead("load_no").over(Window.partitionBy(*BAR, "timestamp").orderBy("load_no"))
    stretches = numbered.select(
        *BAR, F.col("load_no").alias("since"), F.coalesce(next_load, F.col("loads") + 1).alias("until"),
        F.struct("timestamp", "open").alias("first"), F.struct("timestamp", "close").alias("last"),
        "high", "low", "volume", F.lit(1).alias("ticks"),
    ).groupBy(*BAR, "since", "until").agg(*_combine())
    blocks = stretches.withColumn("b", F.explode(F.expr(BLOCKS_OF_STRETCH))).groupBy(*BAR, "b").agg(*_combine())
    loads = numbered.select(*BAR, "load_no", "loads", "_ingested_at").distinct()
    states = loads.withColumn("b", F.explode(F.expr(BLOCKS_OF_LOAD))).join(blocks, [*BAR, "b"]).groupBy(
        *BAR, "load_no", "_ingested_at"
    ).agg(*_combine())
    return _changes(states.select(
        *BAR, "load_no", F.col("_ingested_at").alias("valid_from"),
        price_from_double(F.col("first.open"), "open").alias("open_price"),
        price_from_double("high").alias("high_price"), price_from_double("low").alias("low_price"),
        price_from_double(F.col("last.close"), "close").alias("close_price"),
        F.col("volume").alias("total_volume"), F.col("ticks").alias("tick_count"),
    ))


def _changes(states: DataFrame) -> DataFrame:
    """The states that differ from the one before, numbered, each valid until the next."""
    by_load = Window.partitionBy(*BAR).orderBy("load_no")
    before = F.lag(F.struct(*VALUES)).over(by_load)
    changed = states.withColumn("changed", ~before.eqNullSafe(F.struct(*VALUES))).where("changed")
    return changed.select(
        *BAR, F.row_number().over(by_load).alias("version"),
        "valid_from", F.lead("valid_from").over(by_load).alias("valid_to"), *VALUES,
    )
