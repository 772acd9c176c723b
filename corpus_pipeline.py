"""From raw documents to shards of a training mix, in stages that each keep whole documents.

``STAGES`` names the steps in order. A step takes the session, the documents that the step before it
kept and the folder of all tables; all but the last return documents with their columns as they came.
``run`` applies them to the folder's documents, each result written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, jobs, language_id, shingle_join, source_mixing
from cohortlens.llm.stored import stored, unused_name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; null texts and those without letters go.

    A missing ``lang`` is filled with the predicted one, by which later stages sort. The prediction
    removes nothing: there may be no labels to learn from, and a label may itself be called ``und``.
    Repeated rows stay.
    """
    model = language_id.fit(docs.select("doc_id", "text", "lang"))
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    found, score = unused_name(docs, "found_lang"), unused_name(docs, "lang_score")
    known = F.when(F.col(score) > 0, F.col(found))
    return (language_id.with_language(written, model, into=found, score=score)
            .withColumn("lang", F.coalesce("lang", known)).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest ``doc_id``, nulls last.

    Rows are told apart by a key of their own, as ids can be missing, repeated or shared.
    """
    row = unused_name(docs, "row_key")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    groups = shingle_join.near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(keyed.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = stored(members.groupBy("component_id").agg(first).select(f"first.{row}"), "first-of-group")
    return keyed.join(kept, row, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none; repeated rows all stay."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.clean_documents(docs, items)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target takes them; a source without words gives none."""
    return source_mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix, repeated ones included."""
    return jobs.shard_table(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", weighted_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
