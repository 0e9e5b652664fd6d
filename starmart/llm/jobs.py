"""Jobs that apply the text operators to the tables of a folder.

Each job takes ``(spark, sf_dir)``, reads whole tables and returns one row per
document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (byte_bpe, chat_format, host_trust, jaccard_join, license_scan, personal_data, quality_rules, repeat_index,
                          source_mixing, source_terms, token_counts)
from starmart.llm.text import whole
from starmart.session import cut_lineage


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text signals of every document and whether the quality rules keep it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    signals = cut_lineage(quality_rules.with_signals(docs).select("doc_id", "_signals"))
    result = quality_rules.judged(signals, quality_rules.fit(signals))
    return result.select("doc_id", *[F.col("_signals")[c].alias(c) for c in quality_rules.SIGNALS[:5]],
                         "base_failed", "kept", "quality")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = _table(spark, sf_dir, "documents")
    placed = docs.select("doc_id", "source", source_mixing.size_in_words("text").alias("size"),
                         source_mixing.place("doc_id", "text").alias("place"))
    return source_mixing.taken(placed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level tokens of every document, and what they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, sf_dir, "documents")
    return docs.select("doc_id", byte_bpe.round_trip(spark, F.col("text"), ranks).alias("_r")).select("doc_id", "_r.*")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, sf_dir, "documents").withColumn("text", whole("text"))
    return docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                       token_counts.token_count(spark, F.col("text"), vocabulary).alias("n_tokens")
                       ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", license_scan.licenses(docs).alias("_r")).select("doc_id", "_r.*").drop("found")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = _table(spark, sf_dir, "documents").select("doc_id", personal_data.spans(F.col("text")).alias("_r"))
    return found.select("doc_id", *[f"_r.n_{k}" for k in personal_data.KINDS],
                        F.sha2("_r.base_spans", 256).alias("base_sha256"), "_r.spans")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Conversations given row by row (conv_id, turn, role, text) in the training format, read back as digests.

    Turns that share a number follow each other by role and text.
    """
    messages = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
                           lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    records = rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))
    output = records.select("conv_id", chat_format.formatted(chat_format.turns(F.col("record"))).alias("_f"))
    read = output.select("conv_id", "_f", chat_format.read_turns(F.col("_f.text")).alias("_turns"),
                         chat_format.learned_text(F.col("_f.text"), F.col("_f.mask")).alias("_learned"))
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.char_length("_f.text").cast("long").alias("formatted_chars"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules and the link graph allow."""
    return host_trust.judged(_table(spark, sf_dir, "pages"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of near-copies that it belongs to."""
    found = jaccard_join.groups(_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("group").alias("component_id"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that also occur elsewhere, as digests."""
    found = repeat_index.without_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that mark each source, and how far the sources of a language lie apart."""
    return source_terms.divergence(_table(spark, sf_dir, "documents"))
