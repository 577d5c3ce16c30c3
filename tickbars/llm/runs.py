"""The corpus operators applied to the tables of a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import bpe, credentials, embeddings, html_text, importance, jaccard, language, manifest, mixing, privacy
from tickbars.llm import quality, shards, token_counts
from tickbars.session import checkpoint_root
from tickbars.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # the operators store what they read more than once
    return read_table(spark, tables_dir, name)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and back; doc_id, n_tokens and digests of ids and decoded bytes."""
    return bpe.digest_documents(_read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight contiguous shards of nearly equal bytes."""
    assigned = shards.assign_shards(_read(spark, tables_dir, "documents"))
    same = assigned.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
    return same.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by the thresholds of its language and source."""
    return quality.judge_documents(_read(spark, tables_dir, "documents")).drop("n_lines")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan a mixture of 150% of all words, with sources weighing 3, 1, 2 in turn and two epochs at most."""
    docs = _read(spark, tables_dir, "documents")
    plan = mixing.plan_mixture(docs, mixing.cycled_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, linked at a similarity of 0.8 between sets of five-word n-grams."""
    return jaccard.near_duplicates(_read(spark, tables_dir, "documents"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_read(spark, tables_dir, "pages"))


def count_tokens_by_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents amount to in tokens under every context limit."""
    return token_counts.totals_by_limit(token_counts.length_histogram(_read(spark, tables_dir, "documents")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the personal data of every document, and the terms that reveal it."""
    found = privacy.find_personal_data(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("entities", lambda span: span["kind"] == privacy.KINDS.index(kind)))
    return found.select(
        "doc_id",
        *(number(kind).cast("long").alias(f"n_{kind}") for kind in privacy.PATTERNS),
        F.sha2(privacy.span_list(F.col("entities")), 256).alias("base_sha256"),
        privacy.span_list(F.array_sort(F.concat("entities", "terms"))).alias("spans"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from profiles learned on four fifths of them."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    predicted = language.predict_languages(docs, profiles)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector with those at a cosine of 0.9 or more, and the components that they form."""
    return embeddings.link_vectors(_read(spark, tables_dir, "embeddings"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the credentials of every document; a document is a repository, and its source the owner."""
    found = credentials.find_credentials(_read(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda span: span["kind"] < credentials.KINDS.index("value"))
    number = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == credentials.KINDS.index(kind)))
    return found.select(
        "doc_id",
        *(number(kind).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS[:-1]),
        F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
        credentials.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda span: span["live"])).cast("long").alias("n_live"),
    )


def resample_to_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents of 20 words or more, those like the benchmark's texts first."""
    docs, target = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark")
    return importance.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, and show that the proof fails where a seventh of them were tampered with."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
    fields = [F.col(name) + changed if name == "n_chars" else F.col(name) for name in manifest.FIELDS]
    proven = manifest.prove_rows(_read(spark, tables_dir, "documents"), F.when(changed == 1, manifest.leaf_digest(fields)))
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("steps"))
    proven = proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
