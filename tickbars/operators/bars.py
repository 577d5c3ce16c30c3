"""Daily bars and the daily price fact, plus re-aggregations of bars.

A bar is one (symbol, UTC calendar date) with the first open and last close by
tick time (kept even when NULL), the extreme high and low, summed volume and the
number of clean ticks. The fact adds the mean close over the trailing seven
calendar days. Every ratio is exact and rounded half away from zero to nine
places (see ``tickbars.functions.decimals``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.decimals import OPERAND_TYPE, PRICE_TYPE, round_ratio
from tickbars.schemas import BAR_COLUMNS, FACT_COLUMNS


def price_change(new: Column, old: Column) -> Column:
    """new - old without losing a decimal place (Spark would drop to scale 8 at precision 38)."""
    return new.cast(OPERAND_TYPE) - old.cast(OPERAND_TYPE)


def ohlc_aggregates(order_col: str, prefix: str = "") -> list[Column]:
    """open/high/low/close/volume/count aggregates over clean-tick-shaped rows."""
    return [
        F.min_by(f"{prefix}open_price", order_col).alias("open_price"),
        F.max(f"{prefix}high_price").alias("high_price"),
        F.min(f"{prefix}low_price").alias("low_price"),
        F.max_by(f"{prefix}close_price", order_col).alias("close_price"),
    ]


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """One bar per (symbol, UTC trade date) from clean ticks, with the intraday return.

    The trade date is taken from ``trade_date`` where the ticks have it.
    """
    trade_date = "trade_date" if "trade_date" in ticks.columns else F.to_date("tick_at").alias("trade_date")
    bars = ticks.groupBy("symbol", trade_date).agg(
        *ohlc_aggregates("tick_at"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return bars.withColumn("intraday_return_pct", intraday_return_expr()).select(*BAR_COLUMNS)


def intraday_return_expr() -> Column:
    """(close - open) / open, exact; NULL when open is NULL or zero or close is NULL."""
    return round_ratio(price_change(F.col("close_price"), F.col("open_price")), F.col("open_price"))


def intraday_return(bars: DataFrame) -> DataFrame:
    """The intraday return of each bar."""
    return bars.select("symbol", "trade_date", intraday_return_expr().alias("intraday_return_pct"))


def calendar_window(partition: str | list[str], date_col: str, days_back: int, days_forward: int = 0) -> Window:
    """A RANGE frame over calendar days (not rows) per ``partition``, a column or several.

    The frame per symbol holds at most one bar per calendar day, so a partition's
    size is bounded by the length of the history, not by the data volume.
    """
    return Window.partitionBy(partition).orderBy(F.unix_date(date_col)).rangeBetween(days_back, days_forward)


def with_mean_close(df: DataFrame, window: Window, name: str) -> DataFrame:
    """Add ``name``: exact mean of the non-NULL closes in the frame; NULL when the frame has none.

    The frame sum and count are computed once, then divided exactly.
    """
    framed = df.select(
        "*",
        F.sum("close_price").over(window).alias("_frame_sum"),
        F.count("close_price").over(window).alias("_frame_closes"),
    )
    return framed.withColumn(name, round_ratio(F.col("_frame_sum"), F.col("_frame_closes"))).drop(
        "_frame_sum", "_frame_closes"
    )


def rolling_avg_close(bars: DataFrame, days: int = 7) -> DataFrame:
    """Mean close over the ``days`` calendar days ending on each bar's date, and the bars in that frame."""
    w = calendar_window("symbol", "trade_date", -(days - 1))
    framed = bars.select(
        "symbol", "trade_date",
        F.sum("close_price").over(w).alias("_frame_sum"),
        F.count("close_price").over(w).alias("_frame_closes"),
        F.count(F.lit(1)).over(w).alias("days_in_frame"),
    )
    return framed.select(
        "symbol", "trade_date",
        round_ratio(F.col("_frame_sum"), F.col("_frame_closes")).alias("close_price_7d_avg"),
        "days_in_frame",
    )


def daily_prices(bars: DataFrame, days: int = 7, by: Sequence[str] = ()) -> DataFrame:
    """The daily price fact: the bars plus the trailing seven-calendar-day mean close.

    ``by`` names columns that tell the bars of several facts apart; they are kept.
    """
    w = calendar_window([*by, "symbol"], "trade_date", -(days - 1))
    return with_mean_close(bars, w, "close_price_7d_avg").select(*by, *FACT_COLUMNS)


def resample_bars(ticks: DataFrame, minutes: int = 15) -> DataFrame:
    """N-minute bars per symbol, buckets aligned to UTC midnight."""
    seconds = minutes * 60
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("tick_at")) / seconds) * seconds)
    return ticks.groupBy("symbol", bucket.alias("bucket_start")).agg(
        *ohlc_aggregates("tick_at"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def session_bars(ticks: DataFrame, pause_hours: int = 8) -> DataFrame:
    """One bar per trading session, which a pause of more than ``pause_hours`` ends, whatever the date.

    Ticks within one stretch of ``pause_hours`` cannot belong to two sessions, so each stretch becomes one row before
    the shuffle. Only these few rows a day are put in order, also for an instrument that never pauses.
    """
    length = pause_hours * 3_600_000_000
    started, ended = F.unix_micros("session_start"), F.unix_micros("session_end")
    sums = lambda volume, n: [F.sum(volume).alias("total_volume"), F.sum(n).alias("tick_count")]
    times = lambda first, last: [F.min(first).alias("session_start"), F.max(last).alias("session_end")]
    at = F.unix_micros("tick_at")
    stretches = ticks.groupBy("symbol", (at - F.pmod(at, F.lit(length))).alias("stretch")).agg(
        *times("tick_at", "tick_at"), *ohlc_aggregates("tick_at"), *sums("volume", F.lit(1))
    )
    in_order = Window.partitionBy("symbol").orderBy("stretch")
    starts = F.coalesce(started - F.lag(ended).over(in_order) > length, F.lit(True)).cast("int")
    numbered = stretches.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("symbol", "session").agg(
        *times("session_start", "session_end"), *ohlc_aggregates("stretch"), *sums("total_volume", "tick_count")
    ).drop("session")


def rollup_bars(bars: DataFrame, period_start: Column, name: str) -> DataFrame:
    """Daily bars rolled up to a coarser period (first open, last close by date)."""
    out = bars.groupBy("symbol", period_start.alias(name)).agg(
        *ohlc_aggregates("trade_date"),
        F.sum("total_volume").alias("total_volume"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("tick_count").alias("tick_count"),
    )
    return out.select(
        "symbol", name, "open_price", "high_price", "low_price", "close_price",
        "total_volume", "bars", "tick_count",
    )


def weekly_ohlc(bars: DataFrame) -> DataFrame:
    """Daily bars rolled up to ISO weeks (Monday start)."""
    return rollup_bars(bars, F.date_trunc("week", "trade_date").cast("date"), "week_start")


def monthly_ohlc(bars: DataFrame) -> DataFrame:
    """Daily bars rolled up to calendar months."""
    return rollup_bars(bars, F.trunc("trade_date", "month"), "month_start")


__all__ = [
    "PRICE_TYPE", "daily_ohlc", "daily_prices", "intraday_return", "monthly_ohlc",
    "resample_bars", "rolling_avg_close", "session_bars", "weekly_ohlc",
]
