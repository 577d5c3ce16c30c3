"""The provider of one-minute ticks as a data source: ``spark.read.format("ticks")`` asks it for every symbol of a list.

The list is split into one partition for each request that may be in flight, and a task requests its symbols one after
another. A request that times out is a row without a status, so that checks of the responses see every request.

Reading asks the provider. ``fetch_ticks`` therefore stores the responses of a run exactly as received before anything
uses them, and refuses to repeat an attempt.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator
from datetime import date, datetime, timezone
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Requests run in Python workers; this module's code travels with them, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_COLUMNS = ["response_id", "run_date", "attempt", "requested_symbol", "requested_at", "http_status", "body"]
RESPONSE_DDL = (
    "response_id bigint, run_date date, attempt int, requested_symbol string, requested_at timestamp, http_status int, "
    "body string"
)
KEY_VARIABLE = "STOCK_API_KEY"
TIMEOUT_SECONDS = 30

#: Sends a request within a number of seconds and returns status and body; raises OSError if there is no answer.
Transport = Callable[[Request, float], tuple[int, str]]


class MissingApiKey(RuntimeError):
    """No API key was given or found in the environment."""


def split_symbols(symbol_list: str) -> list[str]:
    """The configured comma-separated list, each entry stripped; order and repeats kept."""
    return [s.strip() for s in symbol_list.split(",")]


def tick_request(provider: str, symbol: str, key: str) -> Request:
    """What to send for the one-minute ticks of a symbol."""
    address = f"{provider.rstrip('/')}/stocks/{quote(symbol, safe='')}/ticks?interval=1min"
    return Request(address, headers={"Authorization": f"Bearer {key}"})


def send_over_http(request: Request, timeout: float) -> tuple[int, str]:
    try:
        with urlopen(request, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except HTTPError as refusal:
        return refusal.code, refusal.read().decode("utf-8", errors="replace")


class TickSource(DataSource):
    """Options: url, symbols (a JSON list), run_date, and optionally attempt, concurrency and timeout.

    The key and the transport belong to the registered class, so the key shows in no option or plan.
    """

    key: str
    send: Transport

    @classmethod
    def name(cls) -> str:
        return "ticks"

    def schema(self) -> str:
        return RESPONSE_DDL

    def reader(self, schema) -> DataSourceReader:
        return TickReader(self.options, self.key, type(self).send)


class TickReader(DataSourceReader):
    def __init__(self, options: dict, key: str, send: Transport):
        self.url, self.key, self.send = options["url"], key, send
        self.symbols = json.loads(options["symbols"])
        self.run_date, self.attempt = date.fromisoformat(options["run_date"]), int(options.get("attempt", 1))
        self.concurrency = int(options.get("concurrency", 8))
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))

    def partitions(self) -> list[InputPartition]:
        """Every ``concurrency``-th symbol is in the same partition."""
        return [InputPartition(first) for first in range(min(self.concurrency, len(self.symbols)))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        # Ids are unique over all runs: up to 1,000 attempts a date and a million symbols an attempt.
        run = (self.run_date.toordinal() * 1000 + self.attempt) * 1_000_000
        for place in range(partition.value, len(self.symbols), self.concurrency):
            symbol, sent = self.symbols[place], datetime.now(timezone.utc)
            try:
                status, body = self.send(tick_request(self.url, symbol, self.key), self.timeout)
            except OSError:
                status, body = None, None
            yield run + place, self.run_date, self.attempt, symbol, sent, status, body


def register_provider(spark: SparkSession, api_key: str | None = None, transport: Transport = send_over_http) -> None:
    """Let this session read the format "ticks". Without ``api_key``, STOCK_API_KEY must hold the key."""
    api_key = api_key or os.environ.get(KEY_VARIABLE)
    if not api_key:
        raise MissingApiKey(f"no API key given, and {KEY_VARIABLE} is not set")
    registered = type("RegisteredTickSource", (TickSource,), {"key": api_key, "send": staticmethod(transport)})
    spark.dataSource.register(registered)


def fetch_ticks(
    spark: SparkSession, symbols: str | list[str], url: str, store: str, run_date: date, attempt: int = 1, **options
) -> DataFrame:
    """Request every symbol and store the responses below ``store``; returns the stored rows of this attempt.

    The provider must be registered. ``symbols`` is the configured list, as text or split. An attempt that is stored
    already fails before any request.
    """
    asked = json.dumps(split_symbols(symbols) if isinstance(symbols, str) else symbols)
    answers = spark.read.format("ticks").options(url=url, symbols=asked, run_date=run_date.isoformat(), attempt=attempt, **options)
    path = f"{store.rstrip('/')}/run_date={run_date.isoformat()}/attempt={attempt}"
    answers.load().drop("run_date", "attempt").write.mode("errorifexists").parquet(path)
    return read_responses(spark, store).where((F.col("run_date") == F.lit(run_date)) & (F.col("attempt") == attempt))


def read_responses(spark: SparkSession, store: str) -> DataFrame:
    """All stored responses, one row per request."""
    return spark.read.parquet(store).select(*RESPONSE_COLUMNS)
