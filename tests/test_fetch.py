"""The distributed fetch with a fake transport; no server is involved.

Provider answers below are made up for the tests.
"""

from __future__ import annotations

import json
import uuid
from datetime import date
from pathlib import Path

import pytest

from tickbars.plans import jobs as J
from tickbars.sources import fetch as Fe
from tickbars.sources import responses as S


def fake_transport(request, timeout):
    symbol = request.full_url.rsplit("/stocks/", 1)[1].split("/ticks")[0]
    if symbol == "BAD":
        return 500, '{"error": "internal"}'
    if symbol == "SLOW":
        raise TimeoutError("timed out")
    return 200, '{"data": [{"symbol": "%s", "timestamp": "2025-01-02T14:30:00Z", "close": 1}]}' % symbol


def test_splits_and_strips_the_list():
    assert Fe.split_symbols("AAA, BBB") == ["AAA", "BBB"]


def test_request_shape():
    request = Fe.tick_request("https://example.invalid/v1/", "A/A", "k")
    assert request.full_url == "https://example.invalid/v1/stocks/A%2FA/ticks?interval=1min"
    assert request.headers == {"Authorization": "Bearer k"}


RUN = date(2025, 1, 3)
URL = "https://example.invalid/v1"


def counting_transport(folder: str):
    """Leaves one file per request, as the requests run in other processes."""
    Path(folder).mkdir()

    def send(request, timeout):
        Path(folder, uuid.uuid4().hex).write_text(request.full_url)
        symbol = request.full_url.rsplit("/stocks/", 1)[1].split("/ticks")[0]
        record = '{"symbol": "%s", "timestamp": "2025-01-02T14:30:00Z", "open": 1, "high": 2, "low": 1, "close": 2, "volume": 5}'
        return 200, '{"data": [%s]}' % (record % symbol)

    return send


def test_one_request_per_symbol_from_list_to_published_fact(spark, tmp_path):
    Fe.register_provider(spark, "k", counting_transport(str(tmp_path / "requests")))
    store = str(tmp_path / "responses")
    got = Fe.fetch_ticks(spark, "AAA, BBB,CCC", URL, store, RUN)
    result = J.run_daily(spark, got, *(str(tmp_path / name) for name in ("raw", "zone", "store")))
    assert result.published
    assert sorted(r.symbol for r in result.candidate.collect()) == ["AAA", "BBB", "CCC"]
    assert len(list((tmp_path / "requests").iterdir())) == 3
    assert Fe.read_responses(spark, store).select("response_id").distinct().count() == 3


def test_nothing_is_requested_without_a_key_or_twice(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(Fe.KEY_VARIABLE, raising=False)
    transport = counting_transport(str(tmp_path / "requests"))
    store = str(tmp_path / "responses")
    with pytest.raises(Fe.MissingApiKey):
        Fe.register_provider(spark, transport=transport)
    Fe.register_provider(spark, "k", transport)
    Fe.fetch_ticks(spark, "AAA", URL, store, RUN)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        Fe.fetch_ticks(spark, "AAA", URL, store, RUN)
    assert len(list((tmp_path / "requests").iterdir())) == 1


def test_failures_are_kept_and_block_landing(spark, tmp_path):
    Fe.register_provider(spark, "k", fake_transport)
    got = Fe.fetch_ticks(spark, "AAA,BAD,SLOW", URL, str(tmp_path / "r"), RUN)
    by_symbol = {r.requested_symbol: r for r in got.collect()}
    assert by_symbol["BAD"].http_status == 500
    assert by_symbol["SLOW"].http_status is None and by_symbol["SLOW"].body is None
    assert not S.attempt_status(got).first().complete


def test_one_partition_for_each_request_in_flight(spark):
    Fe.register_provider(spark, "k", fake_transport)
    symbols = [f"S{i}" for i in range(7)]
    options = {"url": URL, "symbols": json.dumps(symbols), "run_date": "2025-01-03", "concurrency": 3}
    answers = spark.read.format("ticks").options(**options).load()
    assert answers.rdd.getNumPartitions() == 3
    got = answers.select("requested_symbol", "response_id", "http_status").collect()
    assert sorted(r.requested_symbol for r in got) == symbols and {r.http_status for r in got} == {200}
    assert len({r.response_id for r in got}) == 7
