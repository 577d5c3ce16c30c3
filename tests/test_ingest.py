"""Response classification, landing-line validation and NDJSON landing.

Response bodies and landed lines below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tickbars.sources import landing as L
from tickbars.sources import responses as S
from tickbars.sources.tables import read_fetch_responses, read_landed_lines

RESP_DDL = "response_id bigint, run_date date, attempt int, requested_symbol string, http_status int, body string"
GOOD = '{"data": [{"symbol": "AAA", "timestamp": "2025-01-02T14:30:00Z", "open": 3, "high": 3.5, "low": 2.9, "close": 3.2, "volume": 100}]}'


def responses(spark, rows):
    return spark.createDataFrame(rows, RESP_DDL)


def test_one_empty_symbol_still_lands(spark):
    df = responses(spark, [(1, date(2025, 1, 3), 1, "AAA", 200, GOOD), (2, date(2025, 1, 3), 1, "BBB", 200, "{}")])
    status = S.attempt_status(df).first()
    assert status.complete and status.non_empty and status.records == 1
    assert S.records_to_land(df).count() == 1


@pytest.mark.parametrize("status, body", [(500, '{"error": "x"}'), (None, None), (200, "<html>"), (200, '{"data": null}'), (200, '{"data": ['), (200, "{'data': []}"), (200, '{"data": []} junk')])
def test_any_failed_request_blocks_the_attempt(spark, status, body):
    df = responses(spark, [(1, date(2025, 1, 3), 1, "AAA", 200, GOOD), (2, date(2025, 1, 3), 1, "BBB", status, body)])
    row = S.attempt_status(df).first()
    assert not row.complete
    assert S.records_to_land(df).count() == 0


def test_all_empty_does_not_land(spark):
    df = responses(spark, [(1, date(2025, 1, 3), 1, "AAA", 200, '{"data": []}'), (2, date(2025, 1, 3), 1, "BBB", 200, "{}")])
    assert not S.attempt_status(df).first().non_empty
    assert S.records_to_land(df).count() == 0


def test_latest_complete_attempt_lands(spark):
    retry = GOOD.replace("3.2", "3.3")
    df = responses(spark, [
        (1, date(2025, 1, 3), 1, "AAA", 200, GOOD),
        (2, date(2025, 1, 3), 2, "AAA", 200, retry),
        (3, date(2025, 1, 3), 3, "AAA", 502, "bad gateway"),
    ])
    records = [json.loads(r.record) for r in S.records_to_land(df).collect()]
    assert [r["close"] for r in records] == [3.3]


def test_landed_attempt_survives_later_failures(spark):
    a, b = date(2025, 1, 3), date(2025, 1, 4)
    df = responses(spark, [
        (1, a, 1, "AAA", 500, "x"), (2, a, 2, "AAA", 200, GOOD), (3, a, 2, "BBB", 200, "{}"), (4, a, 3, "AAA", None, None),
        (5, b, 1, "AAA", 200, '{"data": []}'), (6, b, 2, "AAA", 502, "x"),
    ])
    assert sorted(map(tuple, S.landed_attempts(df).collect())) == [(a, 3, 2, 2, 1), (b, 2, 2, None, 0)]


def test_records_keep_unknown_fields_and_non_finite_values(spark):
    body = '{"data": [{"symbol": "A", "high": Infinity, "vwap": 1.5, "note": "NaN"}], "meta": {"count": 1}}'
    df = responses(spark, [(1, date(2025, 1, 3), 1, "A", 200, body)])
    rec = json.loads(S.unnest_responses(df).first().record)
    assert rec["high"] == float("inf") and rec["vwap"] == 1.5 and rec["note"] == "NaN"


def test_null_elements_are_records(spark):
    df = responses(spark, [(1, date(2025, 1, 3), 1, "A", 200, '{"data": [null, {"symbol": "A"}]}')])
    assert [r.record for r in S.unnest_responses(df).orderBy("position").collect()] == ["null", '{"symbol":"A"}']


def test_unnest_matches_python_json(spark, sf_small):
    df = read_fetch_responses(spark, sf_small)
    got = sorted((r.response_id, r.position, json.dumps(json.loads(r.record), sort_keys=True)) for r in S.unnest_responses(df).collect())
    want = []
    for r in df.collect():
        if r.http_status != 200 or r.body is None:
            continue
        try:
            obj = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("data"), list):
            continue
        want += [(r.response_id, i, json.dumps(e, sort_keys=True)) for i, e in enumerate(obj["data"])]
    assert got == sorted(want)


def test_ingest_counts_match_python_json(spark, sf_small):
    df = read_fetch_responses(spark, sf_small)
    got = {r.response_id: r.records for r in S.ingest_counts(df).collect()}
    for r in df.collect():
        expected = None
        if r.http_status == 200 and r.body is not None:
            try:
                obj = json.loads(r.body)
            except ValueError:
                obj = None
            if isinstance(obj, dict):
                data = obj.get("data", [])
                expected = len(data) if isinstance(data, list) and "data" in obj else (0 if "data" not in obj else None)
        assert got[r.response_id] == expected, r.response_id


LINES = [
    ('{"symbol": "A", "timestamp": "2025-01-02T23:30:00-05:00", "open": NaN, "high": 1, "low": 1, "close": 2, "volume": 1}', None),
    ('{"symbol": "A", "close": "1.5"}', "bad_type"),
    ('{"symbol": "A", "volume": 1.5}', "bad_type"),
    ('{"Symbol": "A"}', "unknown_key"),
    ('{"symbol": "A", "vwap": 2, "open": "x"}', "unknown_key"),
    ('{"symbol": "A", "timestamp": "2025-0', "unparsable"),
    ('[1, 2]', "unparsable"),
    ('{"timestamp": "not a time"}', "bad_type"),
    ("{}", None),
    ("{'symbol':'A'}", "unparsable"),
    ('{"symbol":"A"} junk', "unparsable"),
    ('{"symbol":"A"}{"symbol":"B"}', "unparsable"),
    ('{"symbol":123,"open":NaN}', "bad_type"),
    ('{"symbol":"A","open":"NaN","high":NaN}', "bad_type"),
    ('{"symbol":"A","open":-Infinity,"close":NaN}', None),
    ('{"timestamp":"14:30:00"}', "bad_type"),
    ('{"timestamp":"2025-01-02 10:00:00 Europe/Paris"}', "bad_type"),
]


def test_line_reasons(spark):
    df = spark.createDataFrame([(t,) for t, _ in LINES], "line string")
    got = [r.reason for r in L.validate_lines(df).collect()]
    assert got == [reason for _, reason in LINES]


def test_offset_timestamp_becomes_instant(spark):
    df = spark.createDataFrame([(LINES[0][0],)], "line string")
    rec = L.validate_lines(df).first().rec
    assert rec.timestamp.isoformat() == "2025-01-03T04:30:00"


def test_read_landed_fails_on_invalid_date(spark):
    lines = spark.createDataFrame([("2025-01-03", "f", 0, LINES[0][0]), ("2025-01-03", "f", 1, LINES[2][0])],
                                  "dt string, file_path string, line_no bigint, line string")
    with pytest.raises(Exception, match="invalid line"):
        L.read_landed(lines, "2025-01-03").count()


def test_unknown_keys_sorted(spark, sf_small):
    rows = L.detect_unknown_fields(read_landed_lines(spark, sf_small)).collect()
    assert rows and all(r.unknown_keys == sorted(set(r.unknown_keys)) for r in rows)


def test_landing_replaces_only_written_dates(spark, tmp_path):
    zone = str(tmp_path / "zone")
    first = spark.createDataFrame([("2025-01-02", '{"a": 1}'), ("2025-01-03", '{"a": 2}')], "dt string, record string")
    L.write_landing(first, zone)
    second = spark.createDataFrame([("2025-01-03", '{"a": 3}')], "dt string, record string")
    L.write_landing(second, zone)
    got = sorted((r.dt, r.line) for r in L.read_landing_zone(spark, zone).collect())
    assert got == [("2025-01-02", '{"a": 1}'), ("2025-01-03", '{"a": 3}')]


@pytest.mark.parametrize("more", [',"x":{"symbol":"B"}', '}],"y":[{', ',"object":{}', '{}'])
def test_a_line_of_two_records_is_rejected(spark, more):
    lines = spark.createDataFrame([('{"symbol":"A"}' + more,), ('{"symbol":"A"}',)], "line string")
    assert [r.reason for r in L.validate_lines(lines).collect()] == ["unparsable", None]


def test_plain_records_are_judged_like_all_others(spark, sf_small):
    """A space before a line keeps it from being taken for plain, and changes nothing else."""
    more = [
        '{"symbol": "A", "volume": 99999999999999999999}', '{"symbol": "A", "open": 01}', '{"symbol": "A", "open": 1.}',
        '{"symbol": "A", "symbol": "B"}', '{"symbol": "A", }', '{"symbol": "A" "open": 1}', '{"open": 1e400, "low": -0.5E-3}',
        '{"symbol": null, "timestamp": null, "volume": null}', '{"symbol": "A\tB"}', '{"volume": -0}', '{"volume": 1}\n',
    ]
    texts = spark.createDataFrame([(text,) for text in more + [text for text, _ in LINES]], "line string")
    lines = texts.union(read_landed_lines(spark, sf_small).select("line"))
    both = lines.select("line", F.explode(F.array(F.lit(""), F.lit(" "))).alias("before")).select("line", F.concat("before", "line").alias("text"))
    judged = L.validate_lines(both, "text").groupBy("line").agg(F.count_distinct(F.struct(F.coalesce("reason", F.lit("")), F.to_json("rec"))).alias("n"))
    assert judged.where("n > 1").collect() == []
    plain = lines.where(F.col("line").rlike(L.PLAIN_RECORD)).count()
    assert plain > 0.9 * lines.count()
