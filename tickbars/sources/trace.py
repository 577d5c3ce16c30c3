"""What became of every record that the provider returned, from response to clean tick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars import session
from tickbars.functions.symbols import normalize_symbol
from tickbars.operators.clean import VALUE_FIELDS
from tickbars.sources.landing import validate_lines
from tickbars.sources.responses import ATTEMPT_KEYS, attempt_status, unnest_responses

TICK = ["_symbol", "_tick_at"]


def trace_records(responses: DataFrame) -> DataFrame:
    """One row per returned record with its fate, and the response that holds the winner of a superseded one.

    The fates, in the order in which they are tried:

    - ``failed_attempt``: another request of its attempt failed, so the attempt never lands
    - ``replaced_attempt``: a later attempt of the run date landed instead
    - ``not_loaded``: its date landed, but holds a line that the schema rejects
    - ``no_key``: it has no symbol or no timestamp
    - ``superseded``: another record of the same symbol and minute won
    - ``clean``: it is the clean tick

    Each run date counts as one load of one file, later dates winning. Equal records go to the lowest response and
    position.
    """
    status = attempt_status(responses)
    good = F.col("complete") & F.col("non_empty")
    landed = status.groupBy("run_date").agg(F.max(F.when(good, F.col("attempt"))).alias("_landed"))
    # One row per attempt and per run date: a few thousand rows for decades of runs.
    attempts = status.select(*ATTEMPT_KEYS, good.alias("_good")).join(F.broadcast(landed), "run_date")
    records = unnest_responses(responses, *ATTEMPT_KEYS).join(F.broadcast(attempts), ATTEMPT_KEYS)
    # The records are written once, parsed, as three steps below read them.
    path = session.scratch_path(responses.sparkSession, "traced-records")
    validate_lines(records, "record").drop("record", "unknown_keys").write.parquet(path)
    checked = responses.sparkSession.read.parquet(path)
    lands = F.col("attempt") == F.col("_landed")
    rejected = checked.where(lands & F.col("reason").isNotNull()).select("run_date").distinct()
    judged = checked.join(F.broadcast(rejected.withColumn("_rejected", F.lit(True))), "run_date", "left")
    early_fate = (
        F.when(~F.col("_good"), "failed_attempt")
        .when(~F.coalesce(lands, F.lit(False)), "replaced_attempt")
        .when(F.col("_rejected"), "not_loaded")
        .when(F.col("rec.symbol").isNull() | F.col("rec.timestamp").isNull(), "no_key")
    )
    rank = F.struct(
        "run_date", *[F.col(f"rec.{c}").alias(c) for c in VALUE_FIELDS],
        (-F.col("response_id")).alias("response"), (-F.col("position")).alias("place"),
    )
    # Records out of the running get no key, so they match no winner.
    running = F.col("_fate").isNull()
    fates = judged.withColumn("_fate", early_fate).select(
        "response_id", "position", *ATTEMPT_KEYS, "_fate",
        F.when(running, normalize_symbol(F.col("rec.symbol"))).alias("_symbol"),
        F.when(running, F.col("rec.timestamp")).alias("_tick_at"), F.when(running, rank).alias("_rank"),
    )
    winners = fates.where(F.col("_fate").isNull()).groupBy(*TICK).agg(F.max("_rank").alias("_best")).select(
        *TICK, (-F.col("_best.response")).alias("_winner"), (-F.col("_best.place")).alias("_winner_place")
    )
    won = (F.col("response_id") == F.col("_winner")) & (F.col("position") == F.col("_winner_place"))
    fate = F.coalesce("_fate", F.when(won, "clean").otherwise("superseded"))
    return fates.join(winners, TICK, "left").select(
        "response_id", "position", *ATTEMPT_KEYS, fate.alias("fate"),
        F.when(fate == "superseded", F.col("_winner")).alias("winner_id"),
    )
