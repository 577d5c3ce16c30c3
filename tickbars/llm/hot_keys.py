"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one part in so many of all rows. So there are never more hot keys than this.
PARTS = 10_000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, number: str) -> DataFrame:
    """Inner join of many rows with the facts about their keys, one row of facts for each key.

    number: the column of the facts that tells how many rows hold the key. The facts about hot keys, of which there
    are PARTS at most, go to every executor, and their rows stay where they are; all other keys meet in a shuffle. Both
    tables are read twice, so they should be stored.
    """
    total = facts.agg(F.sum(number)).first()[0] or 0
    hot = F.col(number) * PARTS > total
    few = F.broadcast(facts.where(hot))
    others = rows.join(F.broadcast(facts.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(facts.where(~hot), key))
