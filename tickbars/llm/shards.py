"""Contiguous shards of nearly equal bytes.

The documents are put in order of their ids over many partitions. The byte totals of the partitions give every
document the number of bytes before it, and equal targets cut that line: a document belongs to the shard in which
its middle byte lies, so that each cut misses its target by half a document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.running import add_totals_before


def assign_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id, size, text_crc32, shard (from 0) and slot (the place in the shard, from 0) of every row.

    size is the UTF-8 length of the text plus one byte for its end, so a null or empty text counts as 1. Rows with a
    null id come first; rows that share an id are ordered by size and checksum. Only these few numbers are shuffled,
    never the texts.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("size"), F.col("text_crc32")]
    filled = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(filled) + F.lit(1)).cast("long").alias("size"),
        F.crc32(filled.cast("binary")).alias("text_crc32"),
    )
    # Stored once: the limits of the ranges come from a sample, and later passes have to see the same parts.
    ranged = sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    placed = add_totals_before(ranged, "part", order, {"bytes": F.col("size"), "rows": F.lit(1)})
    total = ranged.agg(F.sum("size").alias("total"))
    middle = (2 * F.col("bytes") + F.col("size")) * F.lit(shards)
    placed = placed.join(F.broadcast(total)).withColumn("shard", F.floor(middle / (2 * F.col("total"))).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("rows").alias("first"))
    slot = (F.col("rows") - F.col("first")).alias("slot")
    return placed.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", slot)


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write the documents to one folder per shard, in the order of their slots."""
    places = assigned.select(F.col("doc_id").alias(doc_id), "shard", "slot").distinct()
    placed = docs.drop("shard", "slot").join(places, doc_id).repartitionByRange("shard", "slot")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
