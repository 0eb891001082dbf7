"""Corpus preparation: raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import boilerplate, packing, quality, simhash, toxicity
from lakeforge.llm.common import stored
from lakeforge.llm.queries import tokenizer_file
from lakeforge.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs)


def keep_inoffensive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from all labels doesn't find toxic."""
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    lexicon = toxicity.learn_lexicon(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return toxicity.drop_toxic(docs, lexicon)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    cleaned = boilerplate.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", keep_inoffensive),
    ("line dedup", remove_boilerplate),
    ("near-duplicate documents", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
