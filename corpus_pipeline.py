"""Prepare a training corpus: from raw documents to an ordered mixture.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``; its
result is written and read again before the next stage. Stages keep the columns of
``docs``; the last adds the place of each document in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.decontamination import find_contamination
from cardrisk.llm.jaccard_join import jaccard_groups
from cardrisk.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from cardrisk.llm.lookup import without_documents
from cardrisk.llm.mixing import alternating_schedules, in_training_order, plan_mixture
from cardrisk.llm.secrets import find_secrets, redact
from cardrisk.session import new_run_root

#: Below this calibrated probability a text's language counts as unclear.
LEAST_CERTAINTY = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or with an unclear language; fill in missing languages.

    If no document has a language to learn from, all with letters stay as they are."""
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    known = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group whose five-word shingles agree to 80 % or more.

    Rows without an id all stay. Rows that share an id count as documents of their own if their texts differ."""
    groups = jaccard_groups(docs)
    repeated = groups.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return without_documents(docs, groups.filter(F.col("doc_id") != F.col("component_id")))
    # Numbers in the order of the ids tell the texts of one id apart.
    known = docs.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text")
    numbered = known.withColumnRenamed("doc_id", "_id").withColumn("doc_id", F.monotonically_increasing_id()).checkpoint()
    kept = without_documents(numbered, jaccard_groups(numbered).filter(F.col("doc_id") != F.col("component_id")))
    kept = kept.drop("doc_id").withColumnRenamed("_id", "doc_id").select(*docs.columns)
    return kept.unionByName(docs.filter(F.col("doc_id").isNull()))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_documents(docs, find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    masked = redact(find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def order_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture in order: a row per document and repeat, with its ``position`` from 0 to 1."""
    return in_training_order(plan_mixture(docs, alternating_schedules(docs)))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixture", order_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; intermediate tables go to the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_run_root(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
