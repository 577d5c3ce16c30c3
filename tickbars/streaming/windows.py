"""Event-time windows over clean ticks, usable on a batch or a streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sliding_volume(ticks: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Traded volume and tick count per symbol in windows of ``length`` starting every ``slide``.

    Windows are aligned to multiples of ``slide`` since the epoch, which for
    divisors of a day are multiples since each UTC midnight.
    """
    per_window = ticks.groupBy("symbol", F.window("tick_at", length, slide).alias("w")).agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("tick_count")
    )
    return per_window.select("symbol", F.col("w.start").alias("window_start"), "total_volume", "tick_count")


def stream_sliding_volume(ticks_stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """The same windows on a stream of clean ticks; a window is final once the watermark passes its end."""
    return sliding_volume(ticks_stream.withWatermark("tick_at", lateness))
