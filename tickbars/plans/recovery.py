"""Recovering run dates on which every attempt failed, from their requests that did succeed.

The provider serves only its latest ticks, so a lost run cannot be asked for again. A run date is recovered as a whole: each
of its symbols needs a successful response, and no record may fail the rules of loading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.functions.decimals import price_from_double
from tickbars.operators import clean as C
from tickbars.plans.deployment import RunOutcome, outcome_of
from tickbars.plans.jobs import refresh_and_publish_fact, stage
from tickbars.schemas import PRICE_FIELDS, RAW_COLUMNS, RAW_DDL
from tickbars.sources import landing as L
from tickbars.sources import responses as S
from tickbars.sources.raw_table import RawTable, next_load_time, stamp_dates


@dataclass
class Recovery:
    """ticks: clean ticks gained, with their run date. dates: each lost run date, and why it stays lost (NULL if it
    doesn't). build: how the rebuild of the fact ended, or None if nothing was gained."""

    ticks: DataFrame
    dates: DataFrame
    build: RunOutcome | None


def usable_answers(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of lost run dates as lines (dt, line), and why each of these dates (dt) stays lost, or NULL.

    The newest successful response to each symbol counts, of any attempt.
    """
    lost = S.landed_attempts(responses).where(F.col("landed_attempt").isNull()).select("run_date")
    of_lost_runs = responses.join(F.broadcast(lost), "run_date", "left_semi")  # one row per run date
    asked = stage(S.classify_responses(of_lost_runs).drop("body"), "classified-responses")
    newest = F.max(F.when(F.col("ok"), F.struct("attempt", "response_id")))["response_id"]
    answers = stage(
        asked.groupBy("run_date", "requested_symbol").agg(newest.alias("response_id")), "answers"
    )
    records = S.unnest_responses(asked.join(answers, ["run_date", "response_id"], "left_semi"), "run_date")
    lines = stage(records.select(F.col("run_date").cast("string").alias("dt"), F.col("record").alias("line")), "answer-lines")
    infinite = F.exists(F.array(*[F.col(f"rec.{name}") for name in PRICE_FIELDS]), lambda price: F.isnan(price - price))
    judged = L.validate_lines(lines).groupBy("dt").agg(
        F.count_if(F.col("reason").isNotNull()).alias("rejected"), F.count_if(infinite).alias("infinite")
    )
    asked_dates = answers.groupBy(F.col("run_date").cast("string").alias("dt")).agg(
        F.count_if(F.col("response_id").isNull()).alias("unanswered")
    )
    why = (
        F.when(F.col("unanswered") > 0, "unanswered_symbol")
        .when(F.col("rejected").isNull(), "no_records")
        .when(F.col("rejected") > 0, "rejected_record")
        .when(F.col("infinite") > 0, "price_not_finite")
    )
    return lines, stage(asked_dates.join(judged, "dt", "left").select("dt", why.alias("why_lost")), "lost-dates")


def recover_lost_runs(
    spark: SparkSession, responses: DataFrame, raw_path: str, zone_root: str, store_root: str
) -> Recovery:
    """Land and load what can be recovered, and rebuild, check and publish the fact.

    Recovered records only fill holes: ticks that the raw table has in any load keep their values. Of several records of
    one missing tick, the one of the latest run date is loaded, then the one with the greatest values.
    """
    session.configure(spark)
    lines, dates = usable_answers(responses)
    good = dates.where(F.col("why_lost").isNull()).select("dt")
    L.write_landing(lines.join(F.broadcast(good), "dt", "left_semi"), zone_root, "line")
    raw = RawTable(spark, raw_path)
    if good.isEmpty():
        rows = spark.createDataFrame([], f"{RAW_DDL}, dt string")
    else:
        zone = L.read_landing_zone(spark, zone_root).join(F.broadcast(good), "dt", "left_semi")
        typed = L.validate_lines(zone).select("dt", "rec.*", F.col("file_path").alias("_source_file"))
        keyed = C.normalize_symbols(C.drop_null_keys(typed))
        newest = C.latest_wins(keyed, ["symbol", "timestamp"], ["dt", *C.VALUE_FIELDS, "_source_file"], [])
        held = C.normalize_symbols(C.drop_null_keys(raw.read())).select("symbol", "timestamp")
        stamps = stamp_dates(good, next_load_time(raw.newest_load_time()))
        missing = newest.join(held, ["symbol", "timestamp"], "left_anti").join(F.broadcast(stamps), "dt")
        rows = stage(missing.select(*RAW_COLUMNS, "dt"), "recovered")
    build = None
    if raw.append(rows):
        build = outcome_of(None, lambda: refresh_and_publish_fact(raw, store_root))
    ticks = rows.select(
        "symbol", F.col("timestamp").alias("tick_at"), *[price_from_double(name).alias(f"{name}_price") for name in PRICE_FIELDS],
        "volume", F.col("dt").cast("date").alias("run_date"),
    )
    return Recovery(ticks, dates, build)
