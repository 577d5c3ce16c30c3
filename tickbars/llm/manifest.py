"""A manifest that proves which rows a dataset holds.

Every row is a leaf of a Merkle tree: one tree for each language, and one more over their roots. Each digest covers those
below it, so the root vouches for all rows, and a row is verified by its siblings' digests on the way to the root.

Trees are built from blocks of bounded size. Within a block, the digits of a leaf's rank are grouped away one after the
other, and each group nests its members in a struct: one row then holds the whole block, and yields the proofs of all its
leaves without a join. The heads of the blocks are the leaves of the next tier, which is built in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickbars.llm.running import add_totals_before

#: Members of a run, which share a parent.
FAN_OUT = 2
#: Tiers of parents in a block.
LEVELS = 8
BLOCK = FAN_OUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of all fields, each as its UTF-8 length, a colon and its value, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its siblings: at each step, those before and after it in its run."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row for each tree and block, with trunk: the struct of its top node, which nests all others.

    nodes: tree, at (its rank in the tree), digest and cargo. Only the one block of a small tree ends early, as soon as
    a single node is left; everywhere else a run of one gets a parent, too.
    """
    block, place = F.floor(F.col("at") / BLOCK), F.col("at") % BLOCK
    digits = {f"digit_{i}": F.floor(place / FAN_OUT**i) % FAN_OUT for i in range(LEVELS)}
    dealt = nodes.select("tree", block.alias("block"), F.struct("digest", "cargo").alias("trunk"), *(v.alias(k) for k, v in digits.items()))
    dealt = dealt.repartition("tree", "block")
    width = F.count("*").over(W.partitionBy("tree", "block"))
    dealt = dealt.withColumn("width", F.when(F.col("block") == 0, width).otherwise(BLOCK))
    for i in range(LEVELS):
        rest = [f"digit_{k}" for k in range(i + 1, LEVELS)]
        run = F.array_sort(F.collect_list(F.struct(F.col(f"digit_{i}").alias("digit"), F.col("trunk.digest").alias("digest"), "trunk")))
        dealt = dealt.groupBy("tree", "block", "width", *rest).agg(run.alias("run"))
        together = F.sha2(F.array_join("run.digest", ""), 256)
        digest = F.when(F.col("width") > FAN_OUT**i, together).otherwise(F.col("run")[0]["digest"])
        trunk = F.struct(digest.alias("digest"), (F.col("width") > FAN_OUT**i).alias("hashed"), F.col("run.trunk").alias("run"))
        dealt = dealt.select("tree", "block", "width", *rest, trunk.alias("trunk"))
    return dealt.select("tree", "block", "trunk")


def _unfold(trunk: Column, above: Column) -> Column:
    """All leaves below a trunk as structs of node and steps, the way from the leaf up to the end of `above`."""
    reached = F.array(F.struct(trunk.alias("node"), above.alias("steps")))

    def below(parent: Column) -> Column:
        run = parent["node"]["run"]
        joined = lambda nodes: F.array_join(F.transform(nodes, lambda node: node["digest"]), "")

        def step(node: Column, i: Column) -> Column:
            before, after = F.slice(run, F.lit(1), i), F.slice(run, i + 2, F.lit(FAN_OUT))
            siblings = F.array(F.struct(joined(before).alias("before"), joined(after).alias("after")))
            steps = F.when(parent["node"]["hashed"], F.concat(siblings, parent["steps"])).otherwise(parent["steps"])
            return F.struct(node.alias("node"), steps.alias("steps"))

        return F.transform(run, step)

    for _ in range(LEVELS):
        reached = F.flatten(F.transform(reached, below))
    return reached


def _climb(nodes: DataFrame, most: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Return digest, cargo, steps, subroot and root of all nodes.

    most: the nodes of the largest tree. crown: gives those columns for the top nodes of all trees.
    """
    if most <= 1:
        return crown(nodes)
    blocks = _roll_up(nodes).checkpoint()  # read again once the tiers above are known
    heads = blocks.select(
        "tree", F.col("block").alias("at"), F.col("trunk.digest").alias("digest"), F.struct("tree", "block").alias("cargo")
    )
    above = _climb(heads, -(-most // BLOCK), crown).select("cargo.*", "steps", "subroot", "root")
    leaves = blocks.join(above, ["tree", "block"]).select(
        F.explode(_unfold(F.col("trunk"), F.col("steps"))).alias("leaf"), "subroot", "root"
    )
    return leaves.select("leaf.node.digest", "leaf.node.cargo", "leaf.steps", "subroot", "root")


def _crown(tops: DataFrame) -> DataFrame:
    """Build one more tree over the top nodes, in the order of their trees; they are its subroots."""
    place = F.row_number().over(W.orderBy("tree")) - 1
    leaves = tops.select(F.lit("").alias("tree"), place.alias("at"), "digest", F.struct("cargo", F.col("digest").alias("subroot")).alias("cargo"))
    root = lambda node: node.select("digest", "cargo", F.array().cast(_STEPS).alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proven = _climb(leaves, tops.count(), root)
    return proven.select("digest", "cargo.cargo", "steps", "cargo.subroot", "root")


def prove_rows(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """Return doc_id, leaf, steps, subroot and root of every row of docs (the columns of FIELDS).

    steps: the siblings on the way from the leaf to the root, as `fold` takes them. The rows of a language are in order of
    doc_id, null first, then of leaf; languages in order of their UTF-8 bytes, null first. An empty table has no proofs.

    tampered: a digest to keep with each leaf, such as that of the row as found elsewhere; returned as given.
    """
    # Null and all languages as strings that sort alike.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaf = leaf_digest([F.col(name) for name in FIELDS])
    given = F.lit(None).cast("string") if tampered is None else tampered
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    leaves = docs.select("doc_id", leaf.alias("leaf"), given.alias("tampered"), tree.alias("tree"))
    # Stored once: the limits of the ranges come from a sample, and later passes have to see the same parts.
    ranged = leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    placed = add_totals_before(ranged, "part", order, {"at": F.lit(1)}, ["tree"])
    most = ranged.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    nodes = placed.select("tree", "at", F.col("leaf").alias("digest"), F.struct("doc_id", "tampered").alias("cargo"))
    proven = _climb(nodes, most, _crown)
    return proven.select("cargo.doc_id", F.col("digest").alias("leaf"), "steps", "subroot", "root", "cargo.tampered")


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)
