"""Token counts for every context limit, from the exact histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.bpe import count_tokens
from tickbars.llm.running import add_totals_before


def length_histogram(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return n_tokens and n_docs: how many documents have each encoded length; null and empty texts have length 0."""
    counted = count_tokens(docs.select("text"), ranks_path)
    return counted.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For a context limit at each length that occurs, what the corpus amounts to.

    Returns context_limit, n_docs (of just this length), docs_over (longer ones, which the limit truncates),
    tokens_kept (of all documents, each cut at the limit), tokens_lost and share_within (of documents not truncated:
    the first limit where it reaches q is the q-quantile of the lengths). Between two lengths, kept and lost tokens
    change linearly, so the table answers every limit.
    """
    parts = histogram.withColumn("part", F.shiftright("n_tokens", 8)).checkpoint()
    descending = parts.withColumn("part", -F.col("part"))
    totals = {"docs_over": F.col("n_docs"), "tokens_over": F.col("n_docs") * F.col("n_tokens")}
    suffixes = add_totals_before(descending, "part", [F.desc("n_tokens")], totals)
    all_docs = parts.agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    lost = F.col("tokens_over") - F.col("docs_over") * F.col("n_tokens")
    return suffixes.join(F.broadcast(all_docs)).select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        "docs_over",
        (F.col("tokens") - lost).alias("tokens_kept"),
        lost.alias("tokens_lost"),
        (1 - F.col("docs_over") / F.col("docs")).alias("share_within"),
    )
