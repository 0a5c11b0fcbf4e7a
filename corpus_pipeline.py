"""Turn the documents table into packed training sequences.

Each stage works on all that the one before it kept, and its result is stored
before the next one starts. A stage is a function of (spark, docs, data_dir);
all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.exact_copies import drop_copies
from riskframe.llm.mixing import mix_documents
from riskframe.llm.packing import pack_documents
from riskframe.llm.quality_rules import judge_documents
from riskframe.llm.similar_documents import similar_groups
from riskframe.llm.texts import read_corpus
from riskframe.llm.tokenizing import vocabulary_file
from riskframe.plans.base import write_table
from riskframe.session import run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject.

    A verdict holds for one text, so other texts without a doc_id, or with the same one, stay.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    judged = judge_documents(docs.select("doc_id", "text", digest.alias("text_sha256")),
                             read_corpus(spark, data_dir, "labels"), run_folder(spark, "pipeline_rules"),
                             ["doc_id", "text_sha256"])
    rejected = judged.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"])
                     & (digest == rejected["text_sha256"]), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs, run_folder(spark, "pipeline_copies"))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    A missing doc_id comes after all others. If ids are missing or repeated, a
    hash of id and text names the documents; exact copies are gone by then.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    named = unclear.isEmpty()
    name = F.col("doc_id") if named else F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(name.alias("doc_id"), "text"), run_folder(spark, "pipeline_similar"))
    if named:
        copies = groups.where("doc_id != component_id")
    else:
        order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", name.alias("name"))
        first = (groups.join(docs.select(name.alias("doc_id"), order.alias("order")), "doc_id")
                 .groupBy("component_id").agg(F.min("order")["name"].alias("doc_id")))
        copies = groups.join(first, "doc_id", "left_anti")
    copies = copies.select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies.hint("merge"), name == F.col("copy"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources meet their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all token ids in sequences of 4096."""
    return pack_documents(docs, run_folder(spark, "pipeline_packing"), vocabulary_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact copies", drop_exact_copies),
    ("similar documents", drop_similar_documents),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs, folder = read_corpus(spark, data_dir), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
