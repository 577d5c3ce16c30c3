"""Publishing the fact although some ticks are bad: they are held back with a reason, and the rest is built and checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.functions.decimals import PRICE_TYPE
from tickbars.operators.clean import drop_null_keys, normalize_symbols
from tickbars.operators.history import FACT_KEY
from tickbars.plans.jobs import build_and_publish_fact
from tickbars.plans.publish import FactStore
from tickbars.schemas import PRICE_FIELDS


def reason_to_hold_back() -> Column:
    """Why a keyed raw row would fail the build or a check of the fact; NULL for a good one.

    Prices are judged as they are stored, with nine decimal places. One that cannot be stored so counts as not finite.
    """
    price = {name: F.col(name).try_cast(PRICE_TYPE) for name in PRICE_FIELDS}
    lost = [F.col(name).isNotNull() & price[name].isNull() for name in PRICE_FIELDS]
    return (
        F.when(lost[0] | lost[1] | lost[2] | lost[3], "price_not_finite")
        .when(price["close"].isNull(), "no_close")
        .when(price["high"].isNull(), "no_high")
        .when(price["close"] <= 0, "close_not_positive")
        .when(price["high"] < price["low"], "high_below_low")
    )


def quarantine_and_publish(spark: SparkSession, raw: DataFrame, store_root: str) -> DataFrame:
    """Hold bad rows back, publish the fact of all others, and return it with held_back, the bad rows behind each bar.

    An earlier load of a tick stands in for a later one that is held back. The rows go to a table of their own below
    ``held_back`` in the store, one for each run. The fact must still pass every check to be published.
    """
    session.configure(spark)
    store = FactStore(spark, store_root)
    judged = drop_null_keys(raw).withColumn("reason", reason_to_hold_back())
    path = f"{store.root}/held_back/{store.new_version()}"
    judged.where(F.col("reason").isNotNull()).write.parquet(path)
    build_and_publish_fact(spark, judged.where(F.col("reason").isNull()).drop("reason"), store_root)
    return with_held_back(store.current(), spark.read.parquet(path))


def with_held_back(fact: DataFrame, held: DataFrame) -> DataFrame:
    """The fact with the number of rows held back of each bar's symbol and date, repeated ones included."""
    counts = normalize_symbols(held).groupBy("symbol", F.to_date("timestamp").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("held_back")
    )
    return fact.join(counts, FACT_KEY, "left").withColumn("held_back", F.coalesce("held_back", F.lit(0).cast("long")))
