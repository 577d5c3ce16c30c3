"""Mixing sources to target weights.

Each source gets a share of the budget in proportion to its weight, up to a number of epochs over its own size. What
a full source can't take goes to the others, again by weight, until none is above its limit. Whole epochs repeat every
document of a source; a seeded part of its documents fills the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickbars.llm.running import add_totals_before

#: A document is large if it makes up more than this share of what its source still needs after whole epochs.
LARGE_SHARE = 0.01
#: Each source's documents are dealt over 2 ** PART_BITS parts by their hash.
PART_BITS = 10


def n_words(text: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add target to a table of source, source_size and weight.

    With sources in order of the level (target per unit of weight) at which they are full, taking the first k as full
    leaves a level for the others. That level is highest for the right k. A weight of null or 0 gets no target; if all
    sources together can't take the budget, all are filled.
    """
    weight, limit = F.greatest(F.col("weight").cast("double"), F.lit(0.0)), F.col("source_size") * max_epochs
    weight = F.coalesce(weight, F.lit(0.0))
    by_level = W.orderBy(F.try_divide(limit, weight).asc_nulls_first(), "source")
    full_before = F.coalesce(
        F.sum(F.when(weight > 0, limit)).over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum(weight).over(by_level.rowsBetween(W.currentRow, W.unboundedFollowing))
    budget = F.sum("source_size").over(W.partitionBy()) * budget_share
    levels = sizes.withColumn("level", F.try_divide(budget - full_before, weight_left))
    level = F.coalesce(F.max("level").over(W.partitionBy()), F.lit(0.0))
    return levels.withColumn("target", F.least(limit, F.greatest(level, F.lit(0.0)) * weight)).drop("level")


def plan_mixture(
    docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 42
) -> DataFrame:
    """Return doc_id, size (in words), source, source_size, target and copies of every document.

    weights: source and weight, one row for each source; null is a source of its own, and a source without a weight
    gets no copies. budget_share: the size of the mixture against that of all documents.

    Both large and other documents are drawn in the order of a seeded hash, up to the document whose middle lies at the
    limit: large ones up to their share of what the source needs, the others up to what is then left. So a source misses
    its target by half a document at most, and by half a small one if it has enough of them. The same rows and seed
    give the same copies; of equal rows, any may get the extra copy.
    """
    sized = docs.select("doc_id", "source", n_words().alias("size"))
    sized = sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")).checkpoint()  # the texts are read once
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.join(
        weights.select(F.col("source").alias("weighed"), "weight"), F.col("source").eqNullSafe(F.col("weighed")), "left"
    )
    targets = source_targets(weighed.drop("weighed"), budget_share, max_epochs)
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = targets.select(
        F.col("source").alias("of"),
        F.row_number().over(W.orderBy("source")).alias("source_no"),
        "source_size",
        "target",
        F.floor(epochs).alias("epochs"),
        (F.col("target") - F.floor(epochs) * F.col("source_size")).alias("rest"),
    )
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("large", F.col("size") > F.col("rest") * LARGE_SHARE)
    rows = rows.withColumn("part", F.shiftrightunsigned("place", 64 - PART_BITS))
    order = [F.shiftrightunsigned("place", 1), F.col("doc_id"), F.col("size")]
    rows = add_totals_before(rows, "part", order, {"before": F.col("size")}, ["source_no", "large"])
    middle = F.col("before") + F.col("size") / 2

    def add_sum(rows: DataFrame, name: str, of: Column) -> DataFrame:
        """Add the size of some of a source's documents."""
        sums = rows.groupBy(F.col("source_no").alias("no")).agg(F.coalesce(F.sum(F.when(of, F.col("size"))), F.lit(0)).alias(name))
        return rows.join(sums, F.col("source_no") == F.col("no")).drop("no")

    rows = add_sum(rows, "large_size", F.col("large"))
    share = F.coalesce(F.try_divide(F.col("rest") * F.col("large_size"), F.col("source_size")), F.lit(0.0))
    rows = add_sum(rows.withColumn("drawn", F.col("large") & (middle < share)), "got", F.col("drawn"))
    fills = ~F.col("large") & (middle < F.col("rest") - F.col("got"))
    copies = (F.col("epochs") + (F.col("drawn") | fills).cast("int")).cast("int").alias("copies")
    return rows.select("doc_id", "size", "source", "source_size", "target", copies)


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """source and weight: the sources in order, null last, weigh as the cycle says, over and over."""
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), rank % len(cycle) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixture itself: each document as often as planned, with the columns of docs.

    Rows that share a doc_id are all repeated as often as the one with most copies.
    """
    copies = plan.groupBy(F.col("doc_id").alias("planned")).agg(F.max("copies").alias("copies"))
    joined = docs.join(copies.where("copies > 0"), docs["doc_id"].eqNullSafe(copies["planned"]))
    whole = F.struct(*(docs[name] for name in docs.columns)).alias("whole")
    return joined.select(whole, F.explode(F.sequence(F.lit(1), copies["copies"]))).select("whole.*")
