"""One job per operator: ``job(spark, data_dir)`` reads whole tables of the folder and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.decontamination import find_contamination
from cardrisk.llm.exact_copies import group_copies
from cardrisk.llm.jaccard_join import jaccard_groups
from cardrisk.llm.language_id import fit_language_model, identify_language
from cardrisk.llm.mixing import alternating_schedules, plan_mixture
from cardrisk.llm.pii import replace_personal_data
from cardrisk.llm.quality import fit_quality_model, score_quality
from cardrisk.llm.repeated_passages import remove_repeats
from cardrisk.llm.secrets import find_secrets, joined
from cardrisk.llm.threshold_clusters import cluster_vectors, whole_vectors, with_inertia
from cardrisk.llm.top_products import top_products, usable_vectors
from cardrisk.llm.toxicity import fit_toxicity_chain, score_toxicity
from cardrisk.llm.training import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.filter(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, _table(spark, data_dir, "labels").filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxic documents among all, with their scores. The chain predicts junk first, as junk is
    hardly ever labelled toxic, and hands that probability to the model for toxic texts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = fit_toxicity_chain(docs, labels.filter(~held_out()), ["junk", "toxic"])
    return score_toxicity(docs, chain).select(
        "doc_id", held_out().alias("held_out"), "p_junk", F.col("p_toxic").alias("score"),
        F.lit(1).alias("toxic")).filter(F.col("score") >= 0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items: one row per document and item."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document's text with personal data replaced. Name a secret ``key`` for texts that leave the house."""
    return replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of every document, in order of first use in training; unused documents come last."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = plan_mixture(docs, alternating_schedules(docs))
    return planned.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"),
                          F.size("positions").alias("repeats")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and digests of their places."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 % or more."""
    return jaccard_groups(_table(spark, data_dir, "documents"), length=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = usable_vectors(_table(spark, data_dir, "embeddings"))
    return top_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    found = remove_repeats(_table(spark, data_dir, "documents"), 100)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose texts are equal but for blanks and line ends, and which one of each group stays."""
    return group_copies(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of 64 components in 40 clusters, after five rounds of moving the centroids."""
    vectors = whole_vectors(_table(spark, data_dir, "embeddings"), dim=64, scale=256.0)
    return with_inertia(*cluster_vectors(vectors, k=40, rounds=5, seed="2"))
