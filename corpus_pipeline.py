"""From raw documents to a token corpus: filter, deduplicate, clean, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns what the next one works on; results are stored between stages,
so that a lost executor never costs more than one stage. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm import bpe, jaccard, mixing, privacy, quality
from tickbars.session import checkpoint_root, scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the fixed rules or the thresholds of their language and source go."""
    return quality.keep_good(docs, quality.judge_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more, the one with the smallest id stays."""
    return jaccard.keep_one_of_each(docs, jaccard.near_duplicates(docs))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data gives way to its kind, and terms that reveal it are generalised or removed."""
    return privacy.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights; a document occurs once for each of its copies."""
    return mixing.repeat_documents(docs, mixing.plan_mixture(docs, mixing.cycled_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as token ids."""
    return bpe.encode_documents(docs).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mixture", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written below the session's checkpoint folder."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
