"""The text jobs: one function per job, ``(spark, folder) -> DataFrame``, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.hilbert import hilbert_shards
from poolscope.llm.line_dedup import drop_repeated_lines
from poolscope.llm.line_rules import apply_line_rules
from poolscope.llm.main_text import extract_main_text
from poolscope.llm.near_duplicates import near_duplicates
from poolscope.llm.packing import pack_documents
from poolscope.llm.piece_transducer import piece_summary
from poolscope.llm.ranked_search import ranked_search
from poolscope.llm.rule_ensemble import fit_quality, score_quality
from poolscope.llm.scoring import score_texts
from poolscope.llm.tables import columns_only, read_documents
from poolscope.llm.token_blocks import read_token_table, write_token_table
from poolscope.llm.vector_scan import nearest_vectors

#: Documents with a lower quality score are rejected.
QUALITY_THRESHOLD = 0.3


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines repeated across documents; per document the counts and the kept text's SHA-256."""
    cut = drop_repeated_lines(columns_only(read_documents(spark, folder), "doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents into 40 shards of equal row counts along a Hilbert curve over source, language and length."""
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read_documents(spark, folder).select(
        "doc_id", "source", "lang", (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"))
    sharded = hilbert_shards(rows, ["source", "lang", "size"], ["text_crc32", "doc_id"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token-id blocks, then read them back: place, size and CRC-32 of each document's ids."""
    return read_token_table(write_token_table(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row for each piece with its place."""
    return pack_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def line_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its lines: text measures, lines dropped, and whether it is kept."""
    judged = apply_line_rules(columns_only(read_documents(spark, folder), "doc_id", "text"))
    return judged.drop("text")


def _remainder(divisor: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; labels of one fifth of the ids are held out."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(_remainder(5) != 0)
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector, searched in all."""
    vectors = columns_only(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_vectors(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of near-duplicate documents and the one of each group to keep."""
    return near_duplicates(read_documents(spark, folder))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document in SentencePiece ids and decode it again."""
    return piece_summary(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def attention_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by the attention model; one seventh of the ids is held out of training."""
    return score_texts(read_documents(spark, folder), _remainder(7) != 2, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what surrounds the article."""
    return extract_main_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    return ranked_search(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
