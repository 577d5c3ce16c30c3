"""Audits of the raw table: spellings, duplicates, corrections, lateness, lineage.

Duplicates are counted, not listed pairwise: rows are first collapsed to
distinct tuples with a multiplicity (a partial aggregation before the shuffle),
so a tick loaded thousands of times costs one row per input task, not one row
per copy, until the final expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.symbols import normalize_symbol
from tickbars.operators.clean import VALUE_FIELDS, drop_null_keys, latest_wins, normalize_symbols
from tickbars.schemas import PRICE_FIELDS, RAW_COLUMNS

# Largest number of copies one row of ``expand_counts`` turns into inside a single task.
EXPANSION_CHUNK = 10_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over many tasks.

    Rows with at most ``chunk`` copies are exploded where they are. A row with
    more copies first becomes ceil(n / chunk) chunk rows, which are hashed on
    the row and the chunk number to different partitions, and only then
    exploded; no task generates more than ``chunk`` copies of one row, however
    hot the row is.
    """
    n = F.col(count_col)
    payload = [c for c in df.columns if c != count_col]

    def explode_copies(frame: DataFrame, size: Column) -> DataFrame:
        copies = F.explode(F.array_repeat(F.lit(True), size.cast("int")))
        return frame.select(*payload, copies.alias("_copy")).drop("_copy")

    small = explode_copies(df.where((n > 0) & (n <= chunk)), n)
    big = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    big = big.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = big.repartition(*[F.col(c) for c in payload], F.col("_chunk"))
    return small.unionByName(explode_copies(spread, F.col("_size")))


def symbol_map(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw spelling, its normalized symbol and its row count."""
    counts = raw.where(F.col("symbol").isNotNull()).groupBy(F.col("symbol").alias("raw_symbol")).count()
    return counts.select("raw_symbol", normalize_symbol("raw_symbol").alias("symbol"), F.col("count").alias("rows"))


def symbol_variants(raw: DataFrame) -> DataFrame:
    """Normalized symbols fed by more than one raw spelling, with row counts."""
    spellings = symbol_map(raw)
    per_symbol = spellings.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("raw_symbol") == F.col("symbol"), F.col("rows")).otherwise(0)).alias("exact_rows"),
    )
    return per_symbol.where(F.col("spellings") > 1)


def rejected_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning drops for a NULL key, with the reason; repeats kept."""
    s_null = F.col("symbol").isNull()
    t_null = F.col("timestamp").isNull()
    reason = F.when(s_null & t_null, "null_both").when(s_null, "null_symbol").otherwise("null_timestamp")
    return raw.where(s_null | t_null).select(
        reason.alias("reason"), "symbol", "timestamp", "close", "_ingested_at", "_source_file"
    )


def _nonfinite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def find_nonfinite_prices(raw: DataFrame) -> DataFrame:
    """Keyed raw rows with a NaN or infinite price, naming the offending columns."""
    keyed = drop_null_keys(raw)
    flags = F.array(*[F.when(_nonfinite(F.col(c)), F.lit(c)) for c in PRICE_FIELDS])
    bad = F.filter(flags, lambda x: x.isNotNull())
    any_bad = F.lit(False)
    for c in PRICE_FIELDS:
        any_bad = any_bad | F.coalesce(_nonfinite(F.col(c)), F.lit(False))
    return keyed.where(any_bad).select(
        "symbol", "timestamp", bad.alias("bad_columns"), "_ingested_at", "_source_file"
    )


def _tuple_counts(keyed: DataFrame) -> DataFrame:
    """Distinct normalized keyed rows with their multiplicity."""
    return keyed.groupBy(*RAW_COLUMNS).count()


def superseded_ticks(raw: DataFrame) -> DataFrame:
    """Raw rows that deduplication discards because another row of the same tick won.

    Every copy except exactly one copy of the winner is a loser; values_differ
    tells whether the loser's values differ from the winner's (NULL equals NULL,
    NaN equals NaN).
    """
    keyed = normalize_symbols(drop_null_keys(raw))
    tuples = _tuple_counts(keyed)
    order = ["_ingested_at", "_source_file"] + VALUE_FIELDS
    winners = latest_wins(tuples, ["symbol", "timestamp"], order, []).select(
        "symbol", "timestamp", *[F.col(c).alias(f"w_{c}") for c in order]
    )
    joined = tuples.join(winners, ["symbol", "timestamp"])
    is_winner = F.lit(True)
    for c in order:
        is_winner = is_winner & _same(F.col(c), F.col(f"w_{c}"))
    differ = F.lit(False)
    for c in VALUE_FIELDS:
        differ = differ | ~_same(F.col(c), F.col(f"w_{c}"))
    losers = joined.select(
        "symbol", F.col("timestamp").alias("tick_at"), "_ingested_at", "_source_file",
        F.col("w__ingested_at").alias("winner_ingested_at"),
        differ.alias("values_differ"),
        F.when(is_winner, F.col("count") - 1).otherwise(F.col("count")).alias("losing_copies"),
    )
    return expand_counts(losers, "losing_copies")


def _same(a: Column, b: Column) -> Column:
    """Null-safe equality where NaN equals NaN (Spark's double equality already does)."""
    return a.eqNullSafe(b)


def raw_duplicate_profile(raw: DataFrame) -> DataFrame:
    """Per load file: rows, exact repeats, keyed rows, and keyed rows that lose deduplication."""
    tuples = raw.groupBy(*RAW_COLUMNS).count()
    keyed = F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
    per_file = tuples.groupBy("_source_file").agg(
        F.sum("count").alias("rows"),
        F.sum(F.col("count") - 1).alias("exact_repeats"),
        F.sum(F.when(keyed, F.col("count")).otherwise(0)).alias("keyed_rows"),
    )
    norm = normalize_symbols(tuples.where(keyed))
    winners = latest_wins(norm, ["symbol", "timestamp"], ["_ingested_at", "_source_file"] + VALUE_FIELDS, [])
    wins_per_file = winners.groupBy(F.col("_source_file").alias("_wfile")).agg(F.count(F.lit(1)).alias("wins"))
    # One row per load file on each side; the null-safe key keeps NULL lineage as its own group.
    joined = per_file.join(wins_per_file, per_file["_source_file"].eqNullSafe(wins_per_file["_wfile"]), "left")
    return joined.select(
        "_source_file", "rows", "exact_repeats", "keyed_rows",
        (F.col("keyed_rows") - F.coalesce(F.col("wins"), F.lit(0))).alias("superseded"),
    )


def tick_corrections(raw: DataFrame) -> DataFrame:
    """Ticks whose values changed between loads: first loaded values next to the winning ones."""
    keyed = normalize_symbols(drop_null_keys(raw)).where(F.col("_ingested_at").isNotNull())
    values = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    tie_break = [F.col("_source_file")] + [F.col(c) for c in VALUE_FIELDS]
    # Earliest load first: negate the load time so that max() picks it; ties as in deduplication.
    first_rank = F.struct(-F.unix_micros("_ingested_at"), *tie_break, values.alias("v"))
    latest_rank = F.struct(F.col("_ingested_at"), *tie_break, values.alias("v"))
    per_key = keyed.groupBy("symbol", "timestamp").agg(
        F.count_distinct(values).alias("variants"),
        F.count_distinct("_ingested_at").alias("loads"),
        F.max(first_rank).alias("first"),
        F.max(latest_rank).alias("latest"),
    )
    return per_key.where(F.col("variants") >= 2).select(
        "symbol", F.col("timestamp").alias("tick_at"), "loads",
        F.col("first.v.close").alias("first_close"), F.col("latest.v.close").alias("latest_close"),
        F.col("first.v.volume").alias("first_volume"), F.col("latest.v.volume").alias("latest_volume"),
    )


def late_ticks(ticks: DataFrame, lateness_hours: float = 36) -> DataFrame:
    """Clean ticks loaded more than ``lateness_hours`` after the end of their UTC day."""
    day_end = F.date_add(F.to_date("tick_at"), 1).cast("timestamp")
    delay_us = F.unix_micros("_ingested_at") - F.unix_micros(day_end)
    limit_us = int(lateness_hours * 3_600_000_000)
    return ticks.where(delay_us > limit_us).select(
        "symbol", "tick_at", "_ingested_at", "_source_file", (delay_us / 3_600_000_000).alias("delay_hours")
    )


def load_volume_by_file(raw: DataFrame) -> DataFrame:
    """Per load file: rows, distinct loads, load-time and tick-time ranges, distinct symbols."""
    norm = F.when(F.col("symbol").isNotNull(), normalize_symbol("symbol"))
    return raw.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_ingested_at").alias("loads"),
        F.min("_ingested_at").alias("first_load"),
        F.max("_ingested_at").alias("last_load"),
        F.min("timestamp").alias("min_tick"),
        F.max("timestamp").alias("max_tick"),
        F.count_distinct(norm).alias("symbols"),
    )


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Each symbol's history: first and last trade date, bars, ticks, volume, bars without close."""
    return bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("tick_count").alias("ticks"),
        F.sum("total_volume").alias("volume"),
        F.count_if(F.col("close_price").isNull()).alias("null_close_bars"),
    )


def partial_days(bars: DataFrame, weeks: int = 4, least_weeks: int = 3) -> DataFrame:
    """Dates on which a symbol has fewer than half the ticks that it usually has on that weekday, or none.

    A date is expected if the symbol has bars on at least ``least_weeks`` of the same weekdays of the ``weeks`` before,
    whose mean tick count is its usual one. Each bar is counted on its own date and on those that it speaks for, so dates
    without any bar turn up without a calendar. Dates after the newest bar of all symbols are left out.
    """
    spoken_for = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("weeks")
    votes = bars.select("symbol", "trade_date", "tick_count", spoken_for)
    own, earlier = F.col("weeks") == 0, F.col("weeks") > 0
    days = votes.groupBy("symbol", F.date_add("trade_date", F.col("weeks") * 7).alias("trade_date")).agg(
        F.coalesce(F.sum(F.when(own, F.col("tick_count"))), F.lit(0)).cast("long").alias("ticks"),
        F.sum(F.when(earlier, F.col("tick_count"))).alias("earlier_ticks"),
        F.count_if(earlier).alias("earlier_days"),
    )
    thin = days.where(
        (F.col("earlier_days") >= least_weeks) & (F.col("ticks") * 2 * F.col("earlier_days") < F.col("earlier_ticks"))
    )
    newest = bars.agg(F.max("trade_date").alias("newest"))  # one row
    return thin.join(F.broadcast(newest), F.col("trade_date") <= F.col("newest")).select(
        "symbol", "trade_date", "ticks", (F.col("earlier_ticks") / F.col("earlier_days")).alias("usual_ticks")
    )
