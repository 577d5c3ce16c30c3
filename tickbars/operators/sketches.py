"""Approximate summaries: distinct counts, quantiles and heavy hitters.

All of them are mergeable aggregates (HyperLogLog++ and quantile sketches)
that Spark computes partially in every task and combines after the shuffle,
so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (well inside a 5% error budget).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols_per_day(ticks: DataFrame) -> DataFrame:
    """Estimated number of distinct symbols with a tick on each UTC date."""
    return ticks.groupBy(F.to_date("tick_at").alias("trade_date")).agg(
        F.approx_count_distinct("symbol", DISTINCT_RSD).cast("double").alias("symbols_est")
    )


def approx_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of each symbol's intraday returns."""
    r = F.col("intraday_return_pct").cast("double")
    known = bars.where(r.isNotNull())
    q = F.percentile_approx(r, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_symbol = known.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_symbol.select("symbol", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_volume_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimated median and 95th percentile of one-minute volume per UTC date."""
    known = ticks.where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.95], QUANTILE_ACCURACY)
    per_day = known.groupBy(F.to_date("tick_at").alias("trade_date")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_day.select("trade_date", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))


def heavy_hitter_symbols(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``min_share`` of all traded volume.

    Per-symbol volumes are summed exactly (one partial sum per task and
    symbol), which is both cheaper and tighter than a frequency sketch; the
    grand total is one scalar.
    """
    per_symbol = ticks.where(F.col("volume").isNotNull()).groupBy("symbol").agg(F.sum("volume").alias("volume"))
    total = per_symbol.agg(F.sum("volume")).first()[0] or 0
    if total == 0:
        return per_symbol.where(F.lit(False)).select(
            "symbol", F.col("volume").cast("double").alias("volume_est"), F.lit(0.0).alias("share_est")
        )
    return per_symbol.where(F.col("volume") >= F.lit(min_share) * F.lit(total)).select(
        "symbol",
        F.col("volume").cast("double").alias("volume_est"),
        (F.col("volume") / F.lit(total)).alias("share_est"),
    )
