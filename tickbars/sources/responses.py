"""Recorded provider responses: classification, unnesting and what a run lands.

One row of the responses table is one HTTP request of a daily run. A request
succeeded when its status is 200 and its body is a JSON object whose ``data``
key is missing (zero records) or an array. An attempt (run_date, attempt)
lands only when every request succeeded and the requests together returned
at least one record; a run date lands its highest such attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.columns import with_columns_once
from tickbars.functions.json_text import object_keys, protect_non_finite, restore_non_finite

ATTEMPT_KEYS = ["run_date", "attempt"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add request-level columns: ok, failed, records (NULL on failure) and data (array of record text).

    The second parse, into a map, accepts only a body that is one whole object,
    and tells a missing key from ``"data": null``. Responses that have been classified
    and stored are returned as they are, so that no body is parsed again.
    """
    if {"ok", "failed", "records", "data"} <= set(responses.columns):
        return responses
    body, answered = F.col("body"), F.coalesce(F.col("http_status") == 200, F.lit(False))
    envelope = F.from_json(
        protect_non_finite(body), "struct<data: array<string>, _corrupt_record: string>",
        {"columnNameOfCorruptRecord": "_corrupt_record"},
    )
    parsed = with_columns_once(
        responses, _envelope=F.when(answered, envelope), _keys=F.when(answered, object_keys(body))
    )
    data, keys = F.col("_envelope.data"), F.col("_keys")
    is_object = F.col("_envelope._corrupt_record").isNull() & keys.isNotNull()
    ok = F.coalesce(is_object & (data.isNotNull() | ~F.array_contains(keys, "data")), F.lit(False))
    records = F.when(ok & data.isNotNull(), F.size(data)).when(ok, F.lit(0))
    return parsed.select(
        *[F.col(f"`{name}`") for name in responses.columns],
        ok.alias("ok"),
        (~ok).alias("failed"),
        records.cast("long").alias("records"),
        F.when(ok, data).alias("data"),
    )


def _record(element: Column) -> Column:
    """An element of the data array as JSON text; the parser gives a JSON null as NULL."""
    return F.coalesce(restore_non_finite(element), F.lit("null"))


def unnest_responses(responses: DataFrame, *also: str) -> DataFrame:
    """One row per element of the data array of each successful response, every field kept.

    ``also`` names further columns of the responses to carry along.
    """
    good = classify_responses(responses).where(F.col("ok") & F.col("data").isNotNull())
    exploded = good.select("response_id", *also, F.posexplode("data").alias("position", "element"))
    return exploded.select(
        "response_id", *also, F.col("position").cast("int"), _record(F.col("element")).alias("record")
    )


def attempt_status(responses: DataFrame) -> DataFrame:
    """Per (run_date, attempt): requests, failed requests, records, completeness and non-emptiness."""
    per_attempt = classify_responses(responses).groupBy(*ATTEMPT_KEYS).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("failed")).alias("failed_requests"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("records"))), F.lit(0)).cast("long").alias("records"),
    )
    return per_attempt.select(
        "*",
        (F.col("failed_requests") == 0).alias("complete"),
        (F.col("records") > 0).alias("non_empty"),
    )


def require_complete_fetch(responses: DataFrame) -> DataFrame:
    """Per attempt: whether every request succeeded, so a partial day never lands."""
    return attempt_status(responses).select("run_date", "attempt", "requests", "failed_requests", "complete")


def require_non_empty(responses: DataFrame) -> DataFrame:
    """Per attempt: the number of records over its successful requests, and whether it is above zero."""
    return attempt_status(responses).select("run_date", "attempt", "records", "non_empty")


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Records returned by each request as the run log reports them; NULL for a failed request."""
    return classify_responses(responses).select(
        "response_id", "run_date", "attempt", "requested_symbol", "records"
    )


def landing_attempts(responses: DataFrame) -> DataFrame:
    """The attempt each run date lands: its highest complete, non-empty attempt."""
    status = attempt_status(responses).where(F.col("complete") & F.col("non_empty"))
    return status.groupBy("run_date").agg(F.max("attempt").alias("attempt"))


def landed_attempts(responses: DataFrame) -> DataFrame:
    """Per run date: attempts, how many failed, the one that lands (NULL if all failed) and its records.

    An attempt that fails, or returns nothing at all, never replaces what an earlier one has landed.
    """
    good = F.col("complete") & F.col("non_empty")
    landed = F.max(F.when(good, F.struct("attempt", "records")))
    return attempt_status(responses).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~good).alias("failed_attempts"),
        landed["attempt"].alias("landed_attempt"),
        F.coalesce(landed["records"], F.lit(0)).cast("long").alias("records"),
    )


def records_to_land(responses: DataFrame) -> DataFrame:
    """(dt, record): every record of the attempt each run date lands, unchanged and not deduplicated."""
    chosen = landing_attempts(responses)
    classified = classify_responses(responses).where(F.col("ok") & F.col("data").isNotNull())
    # ``chosen`` has one row per run date, a few thousand rows for decades of runs.
    picked = classified.join(F.broadcast(chosen), ATTEMPT_KEYS, "left_semi")
    exploded = picked.select(F.col("run_date").alias("dt"), F.explode("data").alias("element"))
    return exploded.select("dt", _record(F.col("element")).alias("record"))
