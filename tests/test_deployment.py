"""A deployment run from its first day, and the fate of each record it was sent. All responses are made up."""

from __future__ import annotations

from datetime import date

from tests.helpers import dec
from tickbars.operators.history import fact_from_raw
from tickbars.plans.deployment import land_all_dates, run_all_dates, run_log
from tickbars.plans.recovery import recover_lost_runs
from tickbars.sources.trace import trace_records

DDL = "response_id bigint, run_date date, attempt int, requested_symbol string, http_status int, body string"


def record(close, symbol='"AAA"', minute="30", high="9.0", more=""):
    return (
        f'{{"symbol": {symbol}, "timestamp": "2025-01-02T14:{minute}:00Z", "open": 1.0, "high": {high}, "low": 1.0, '
        f'"close": {close}, "volume": 5{more}}}'
    )


def answer(response_id, day, attempt, *records, status=200):
    return (response_id, date(2025, 1, day), attempt, "AAA", status, '{"data": [' + ", ".join(records) + "]}")


def _run(spark, folder, rows):
    return run_all_dates(spark, spark.createDataFrame(rows, DDL), f"{folder}/raw", f"{folder}/zone", f"{folder}/store")


def test_failed_runs_leave_the_published_fact(spark, tmp_path):
    rows = [
        answer(1, 3, 1),
        answer(2, 4, 1, record(2.0)),
        answer(3, 5, 1, record(3.0, more=', "vwap": 1')),
        answer(4, 6, 1, record(0.0)),
        answer(5, 7, 1, record(4.0)),
        answer(6, 8, 1, record(5.0, high="Infinity")),
    ]
    result = _run(spark, tmp_path, rows)
    assert [o.failed_stage for o in result.outcomes] == ["land", None, "load", "check", None, "build"]
    [bar] = result.fact.collect()
    assert (bar.close_price, bar.published_run) == (dec("4"), date(2025, 1, 7))
    log = run_log(spark.createDataFrame(rows, DDL), result.outcomes).orderBy("run_date").collect()
    first, second = date(2025, 1, 4), date(2025, 1, 7)
    assert [tuple(row)[1:] for row in log] == [
        ("land", 0, 0, None, None), (None, 1, 1, "", first), ("load", 1, 1, None, first), ("check", 1, 2, "4", first),
        (None, 1, 3, "", second), ("build", 1, 4, None, second),
    ]


def test_a_price_that_is_not_finite_fails_all_later_builds(spark, tmp_path):
    later = answer(3, 5, 1, record(3.0).replace("2025-01-02", "2025-01-04"))
    result = _run(spark, tmp_path, [answer(1, 3, 1, record(2.0)), answer(2, 4, 1, record(3.0, high="NaN")), later])
    assert [(o.failed_stage, o.raw_rows) for o in result.outcomes] == [(None, 1), ("build", 2), ("build", 3)]


def test_a_deployment_that_never_passed_has_no_fact(spark, tmp_path):
    result = _run(spark, tmp_path, [answer(1, 3, 1)])
    assert result.fact.count() == 0 and result.fact.columns[-1] == "published_run"


def test_every_record_has_one_fate(spark):
    rows = [
        answer(1, 3, 1, record(1.0)), answer(2, 3, 1, status=500),
        answer(3, 3, 2, record(2.0)),
        answer(4, 3, 3, record(3.0), record(3.0), record(9.0, symbol="null")),
        answer(5, 4, 1, record(4.0, symbol='" aaa"'), record(4.0, minute="31")),
        answer(6, 5, 1, record(5.0), record(5.0, more=', "vwap": 1')),
        answer(7, 6, 1, record(6.0, minute="32"), record(6.0, minute="32")), answer(8, 6, 1, record(6.0, minute="32")),
    ]
    fates = {(r.response_id, r.position): (r.fate, r.winner_id) for r in trace_records(spark.createDataFrame(rows, DDL)).collect()}
    assert fates == {
        (1, 0): ("failed_attempt", None), (3, 0): ("replaced_attempt", None),
        (4, 0): ("superseded", 5), (4, 1): ("superseded", 5), (4, 2): ("no_key", None),
        (5, 0): ("clean", None), (5, 1): ("clean", None),
        (6, 0): ("not_loaded", None), (6, 1): ("not_loaded", None),
        (7, 0): ("clean", None), (7, 1): ("superseded", 7), (8, 0): ("superseded", 7),
    }


def test_lost_runs_fill_holes_only(spark, tmp_path):
    def failed(response_id, day, attempt=1):
        return (response_id, date(2025, 1, day), attempt, "BBB", 500, None)

    def other(response_id, day, *records, attempt=1):
        return (response_id, date(2025, 1, day), attempt, "BBB", 200, '{"data": [' + ", ".join(records) + "]}")

    rows = [
        answer(1, 3, 1, record(1.0)), other(2, 3),
        # Each symbol answered once, in different attempts: minute 30 is known already, 31 is not.
        answer(3, 4, 1, record(2.0), record(2.0, minute="31")), failed(4, 4),
        answer(5, 4, 2, status=500), other(6, 4, record(7.0, symbol='" bbb"'), record(7.0, symbol="null"), attempt=2),
        answer(7, 5, 1, record(5.0, minute="31"), record(3.0, minute="31")), failed(8, 5), answer(9, 5, 2, status=500), other(10, 5, attempt=2),
        answer(11, 6, 1, record(6.0, minute="40")), failed(12, 6),
        answer(13, 7, 1, record(6.0, minute="41", high="NaN")), failed(14, 7), answer(15, 7, 2, status=500), other(16, 7, attempt=2),
        answer(17, 8, 1, record(6.0, minute="42", more=', "vwap": 1')), failed(18, 8), answer(19, 8, 2, status=500), other(20, 8, attempt=2),
        answer(21, 9, 1), other(22, 9),
    ]
    _run(spark, tmp_path, rows)
    found = recover_lost_runs(spark, spark.createDataFrame(rows, DDL), f"{tmp_path}/raw", f"{tmp_path}/zone", f"{tmp_path}/store")
    assert {(r.symbol, r.tick_at.minute, r.close_price, r.run_date.day) for r in found.ticks.collect()} == {
        ("AAA", 31, dec("5"), 5), ("BBB", 30, dec("7"), 4),
    }
    assert dict(found.dates.collect()) == {
        "2025-01-04": None, "2025-01-05": None, "2025-01-06": "unanswered_symbol", "2025-01-07": "price_not_finite",
        "2025-01-08": "rejected_record", "2025-01-09": "no_records",
    }
    assert found.build.failed_stage is None
    again = recover_lost_runs(spark, spark.createDataFrame(rows, DDL), f"{tmp_path}/raw", f"{tmp_path}/zone", f"{tmp_path}/store")
    assert again.ticks.count() == 0 and again.build is None


def test_all_dates_land_and_are_validated_together(spark, tmp_path):
    rows = [answer(1, 3, 1), answer(2, 4, 1, record(2.0)), answer(3, 5, 1, record(3.0, more=', "vwap": 1'), record(4.0))]
    dates, judged = land_all_dates(spark.createDataFrame(rows, DDL), f"{tmp_path}/zone")
    assert dates == [(date(2025, 1, 3), False), (date(2025, 1, 4), True), (date(2025, 1, 5), True)]
    assert sorted((r.dt, r.close, r.reason) for r in judged.collect()) == [
        ("2025-01-04", 2.0, None), ("2025-01-05", 3.0, "unknown_key"), ("2025-01-05", 4.0, None),
    ]


def test_more_runs_take_no_more_jobs(spark, tmp_path):
    def jobs(runs):
        spark.sparkContext.setJobGroup(f"{runs} runs", "a deployment")
        _run(spark, tmp_path / str(runs), [answer(i, 3 + i, 1, record(2.0 + i)) for i in range(runs)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{runs} runs"))

    assert 0 < jobs(9) < jobs(2) + 9
