"""From raw documents to tokens: the stages that prepare a training corpus.

``run(spark, folder)`` reads ``documents`` from the folder and applies the stages in
order. Each stage's rows are written to the cluster's shared folder and read again,
so a lost executor costs a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, jaccard_join, personal_data, quality_rules, source_mixing
from starmart.llm.text import whole, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return jaccard_join.one_of_each_group(docs)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data and counts the characters again."""
    return docs.withColumn("text", personal_data.without_personal_data(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents from each source up to its target, some of them more than once."""
    return source_mixing.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text into byte-level tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = docs.select("doc_id", "lang", "source", byte_bpe.encoded(spark, whole("text"), ranks).alias("tokens"))
    return tokens.withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality rules", good_documents),
    ("near-copies", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
