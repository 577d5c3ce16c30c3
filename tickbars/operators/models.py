"""Per-symbol models learned from the bars and ticks: trend forecast, anomaly scores, correlation.

The forecast and the anomaly scores are fitted with aggregations only (sums
for least squares, quantile sketches for robust location and scale), so each
symbol's model is learned by partial aggregation across all tasks. Pairwise
correlation works on blocks of symbols, so no per-day pair rows are ever
materialized.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.decimals import round_ratio
from tickbars.operators.bars import price_change

# The pair statistics run in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Robust z-score: MAD times this constant estimates the standard deviation of normal data.
MAD_TO_SIGMA = 1.4826
# Mean absolute deviation times this constant estimates the standard deviation of normal data.
MEAN_DEV_TO_SIGMA = 1.2533


def forecast_next_close(bars: DataFrame, half_life_days: float = 15) -> DataFrame:
    """Weighted least-squares trend of all closes of each symbol, extrapolated to its next trading day.

    x is the calendar-day offset from the last bar, so gaps are respected. A
    close counts half as much for every ``half_life_days`` of its age. The next
    trading day skips Saturday and Sunday for symbols without a weekend bar.
    """
    known = bars.where(F.col("close_price").isNotNull())
    last = known.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    closes = known.select("symbol", "trade_date", F.col("close_price").cast("double").alias("y")).join(last, "symbol")
    x = F.datediff("trade_date", "last_date").cast("double")
    weight = F.pow(F.lit(2.0), x / half_life_days)
    weekend = F.dayofweek("trade_date").isin(1, 7)
    weighted = lambda value: F.sum(weight * value)
    sums = closes.groupBy("symbol", "last_date").agg(
        F.count(F.lit(1)).alias("n_bars"), F.sum(weight).alias("sw"),
        weighted(x).alias("sx"), weighted(x * x).alias("sxx"),
        weighted(F.col("y")).alias("sy"), weighted(x * F.col("y")).alias("sxy"),
        weighted(F.col("y") * F.col("y")).alias("syy"),
        F.max_by("y", "trade_date").alias("last_close"),
        F.max(weekend.cast("int")).alias("trades_weekends"),
    )
    n = F.col("sw")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    # Where all other closes are too old to weigh anything, there is no trend.
    trend = F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"), denom)
    slope = F.coalesce(F.when(F.col("n_bars") > 1, trend), F.lit(0.0))
    fitted = sums.withColumn("slope_per_day", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope_per_day") * F.col("sx")) / n
    )
    next_day = F.date_add("last_date", 1)
    dow = F.dayofweek(next_day)
    skip = F.when(F.col("trades_weekends") == 1, 0).when(dow == 7, 2).when(dow == 1, 1).otherwise(0)
    nxt = F.date_add(next_day, skip)
    h = F.datediff(nxt, "last_date").cast("double")
    sse = (
        F.col("syy") - 2 * F.col("intercept") * F.col("sy") - 2 * F.col("slope_per_day") * F.col("sxy")
        + n * F.col("intercept") ** 2 + 2 * F.col("intercept") * F.col("slope_per_day") * F.col("sx")
        + F.col("slope_per_day") ** 2 * F.col("sxx")
    )
    return fitted.select(
        "symbol", "last_date", "last_close", nxt.alias("next_date"),
        (F.col("intercept") + F.col("slope_per_day") * h).alias("forecast_close"),
        "slope_per_day", "n_bars",
        F.sqrt(F.greatest(sse, F.lit(0.0)) / n).alias("fit_rmse"),
    )


def tick_features(ticks: DataFrame) -> DataFrame:
    """Per clean tick: log price jump from the previous tick of the same symbol and UTC day, log volume."""
    w = Window.partitionBy("symbol", F.to_date("tick_at")).orderBy("tick_at")
    prev = ticks.select(
        "symbol", "tick_at", "close_price", "volume", F.lag("close_price").over(w).alias("prev_close")
    )
    ratio = F.col("close_price").cast("double") / F.col("prev_close").cast("double")
    jump = F.when((F.col("prev_close") > 0) & (F.col("close_price") > 0), F.log(ratio))
    log_volume = F.when(F.col("volume") >= 0, F.log1p(F.col("volume").cast("double")))
    return prev.select("*", jump.alias("jump"), log_volume.alias("log_volume"))


def anomalous_tick_detection(ticks: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Robust z-scores of each tick's price jump and volume against its symbol's history.

    Location and scale per symbol are the median and the median absolute
    deviation, from quantile sketches. A tick is flagged when either score
    exceeds ``threshold``. No price is ever zero or negative, so such a close is
    an anomaly whatever the history.
    """
    feats = tick_features(ticks)
    med = feats.groupBy("symbol").agg(
        F.percentile_approx("jump", 0.5, 10_000).alias("jump_med"),
        F.percentile_approx("log_volume", 0.5, 10_000).alias("vol_med"),
    )
    centered = feats.join(med, "symbol").withColumn("jump_dev", F.abs(F.col("jump") - F.col("jump_med"))).withColumn(
        "vol_dev", F.abs(F.col("log_volume") - F.col("vol_med"))
    )
    mad = centered.groupBy("symbol").agg(
        F.percentile_approx("jump_dev", 0.5, 10_000).alias("jump_mad"),
        F.percentile_approx("vol_dev", 0.5, 10_000).alias("vol_mad"),
        F.avg("jump_dev").alias("jump_mean_dev"),
        F.avg("vol_dev").alias("vol_mean_dev"),
    )
    scored = centered.join(mad, "symbol")

    def robust(dev: str, mad_col: str, mean_dev_col: str):
        # When more than half the deviations are zero the MAD is zero; the mean absolute
        # deviation (scaled to a standard deviation for normal data) takes over.
        s = F.when(F.col(mad_col) > 0, F.col(mad_col) * MAD_TO_SIGMA).otherwise(F.col(mean_dev_col) * MEAN_DEV_TO_SIGMA)
        return F.when(s > 0, F.col(dev) / s).when(F.col(dev) > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))

    jump_score = robust("jump_dev", "jump_mad", "jump_mean_dev")
    vol_score = robust("vol_dev", "vol_mad", "vol_mean_dev")
    score = F.greatest(F.coalesce(jump_score, F.lit(0.0)), F.coalesce(vol_score, F.lit(0.0)))
    score = F.when(F.col("close_price") <= 0, F.lit(float("inf"))).otherwise(score)
    return scored.select(
        "symbol", "tick_at", "close_price", "prev_close", "volume",
        jump_score.alias("jump_score"), vol_score.alias("volume_score"), score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def price_move_alerts(ticks: DataFrame, min_move: str = "0.05") -> DataFrame:
    """Ticks whose close moved by at least ``min_move`` (a fraction) from the previous tick that day.

    The threshold test is exact: |close - prev| * (1 / min_move) >= prev.
    """
    w = Window.partitionBy("symbol", F.to_date("tick_at")).orderBy("tick_at")
    prev = ticks.select(
        "symbol", "tick_at", "close_price",
        F.lag("tick_at").over(w).alias("prev_tick_at"), F.lag("close_price").over(w).alias("prev_close"),
    )
    from decimal import Decimal
    change = price_change(F.col("close_price"), F.col("prev_close"))
    limit = F.col("prev_close").cast("decimal(26,9)") * F.lit(Decimal(min_move))
    hit = prev.where(F.col("prev_close").isNotNull() & F.col("close_price").isNotNull() & (F.col("prev_close") > 0))
    hit = hit.where(F.abs(change) >= limit)
    return hit.select(
        "symbol", "tick_at", "prev_tick_at", "prev_close", "close_price",
        round_ratio(change, F.col("prev_close")).alias("move"),
    )


CORRELATION_SCHEMA = "symbol_a string, symbol_b string, n_days long, correlation double"
# Symbols per block: a task holds the return series of at most two blocks.
BLOCK_SYMBOLS = 200


def _pair_stats(min_days: int):
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="trade_date", columns="symbol", values="r", aggfunc="first")
        names = np.array(wide.columns, dtype=object)
        x = wide.to_numpy(dtype=float)
        m = (~np.isnan(x)).astype(float)
        x0 = np.nan_to_num(x)
        n = m.T @ m
        sx = x0.T @ m
        sxx = (x0 * x0).T @ m
        sxy = x0.T @ x0
        block_of = pdf.drop_duplicates("symbol").set_index("symbol")["blk"]
        blk = block_of.reindex(names).to_numpy()
        ordered = names[:, None] < names[None, :]
        if pdf["pair_lo"].iat[0] != pdf["pair_hi"].iat[0]:
            # Pairs inside one block belong to that block's own group.
            ordered &= blk[:, None] != blk[None, :]
        i, j = np.nonzero(ordered & (n >= min_days))
        nij = n[i, j]
        sa, sb = sx[i, j], sx[j, i]
        cov = sxy[i, j] - sa * sb / nij
        va = sxx[i, j] - sa * sa / nij
        vb = sxx[j, i] - sb * sb / nij
        flat = (va <= 1e-12 * np.maximum(sxx[i, j], 1e-300)) | (vb <= 1e-12 * np.maximum(sxx[j, i], 1e-300))
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = np.clip(cov / np.sqrt(va * vb), -1.0, 1.0)
        out = pd.DataFrame({
            "symbol_a": names[i], "symbol_b": names[j], "n_days": nij.astype("int64"),
            "correlation": np.where(flat, np.nan, corr),
        })
        out["correlation"] = out["correlation"].astype(object).where(~flat, None)
        return out

    return compute


def return_correlation(bars: DataFrame, min_days: int = 20, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Pearson correlation of daily intraday returns for symbol pairs with at least ``min_days`` common days.

    Symbols are hashed into blocks of about ``block_symbols``; each block pair
    is one group whose sufficient statistics (common-day counts, sums, sums of
    squares and cross products) are matrix products over that group's series.
    Every bar is replicated once per block, and a group holds at most two
    blocks' series, bounded by symbols per block times calendar days.
    """
    known = bars.where(F.col("intraday_return_pct").isNotNull()).select(
        "symbol", "trade_date", F.col("intraday_return_pct").cast("double").alias("r")
    )
    symbols = known.select("symbol").distinct().count()
    n_blocks = max(1, math.ceil(symbols / block_symbols))
    blk = (F.abs(F.xxhash64("symbol")) % n_blocks).cast("int")
    tagged = known.withColumn("blk", blk)
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    paired = tagged.select("*", other).select(
        "symbol", "trade_date", "r", "blk",
        F.least("blk", "other").alias("pair_lo"), F.greatest("blk", "other").alias("pair_hi"),
    )
    return paired.groupBy("pair_lo", "pair_hi").applyInPandas(_pair_stats(min_days), CORRELATION_SCHEMA)
