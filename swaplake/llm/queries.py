"""Ready-made runs of the operators over a folder of tables.

Each function takes the session and the folder and covers the whole table. Where
an operator returns texts, spans or files, the run returns digests of them.
Vocabulary files lie in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from swaplake.llm import bpe, packing, token_files
from swaplake.llm.line_dedup import drop_repeated_lines
from swaplake.llm.main_text import extract_main_text
from swaplake.llm.quality_classifier import fit_quality, score_quality
from swaplake.llm.quality_rules import fit_rules, judge_quality
from swaplake.llm.sharding import shard_rows
from swaplake.llm.shingle_join import link_documents
from swaplake.llm.toxicity import fit_tagger, score_toxicity
from swaplake.llm.vector_links import link_vectors

SHARDS = 40
SEQUENCE_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of all ids is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    tagger = fit_tagger(docs, table(spark, folder, "labels"), usable=~held_out)
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 shards by its id."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_rows(docs, SHARDS).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                           "grown_shard")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings with a cosine of 0.95 or more."""
    return link_vectors(table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text less the lines that stand elsewhere."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and read them back."""
    return token_files.round_trip(table(spark, folder, "documents"),
                                  vocabulary("word_bpe_49k.json"), end_id=1)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"),
                                  vocabulary("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rules and the learned list."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_rules(docs, table(spark, folder, "labels")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a fifth of all ids is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, table(spark, folder, "labels"), usable=~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80 % of their five-word shingles."""
    return link_documents(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document."""
    return bpe.digest_texts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
