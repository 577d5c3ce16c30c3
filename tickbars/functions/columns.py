"""Columns that are costly to compute and used several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, however often later columns and filters use them.

    A plain column may be copied into every expression that names it, and is then computed again in each of them. Values
    that come out of a generator are not.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))
