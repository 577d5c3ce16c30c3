"""Columns that are computed once for each row."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickbars.functions.columns import with_columns_once
from tickbars.sources import landing as L
from tickbars.sources import responses as S

RESPONSES_DDL = "response_id bigint, run_date date, attempt int, requested_symbol string, http_status int, body string"


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_values_and_rows_are_kept(spark):
    df = with_columns_once(spark.createDataFrame([(1, "a"), (2, None)], "i int, t string"), up=F.upper("t"), n=F.col("i") + 1)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a", "A", 2), (2, None, None, 3)]


def test_a_line_is_parsed_once_however_its_verdict_is_used(spark):
    lines = spark.createDataFrame([("2025-01-01", "f", 1, "{}")], "dt string, file_path string, line_no bigint, line string")
    for df in (L.quarantine_bad_landed_lines(lines), L.date_status(lines), L.read_landed(lines, "2025-01-01")):
        assert plan_of(df).count("try_parse_json") + plan_of(df).count("VariantExpressionEvalUtils.parseJson") == 1
        assert plan_of(df).count("_corrupt_record,StringType") == 1


def test_a_body_is_parsed_once_however_its_records_are_used(spark):
    responses = spark.createDataFrame([], RESPONSES_DDL)
    assert plan_of(S.unnest_responses(responses)).count("StructField(data,") == 1
