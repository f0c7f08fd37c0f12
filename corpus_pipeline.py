"""The corpus pipeline: from raw documents to packed training sequences.

``run`` applies the stages of ``STAGES`` in order. Each writes its result as Parquet in
the shared work folder, and the next reads that, so a stage can be repeated alone. Every
stage but the last returns the columns of ``documents``, with ``n_chars`` brought up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.jobs import QUALITY_THRESHOLD, tokenizer_file
from poolscope.llm.line_dedup import drop_repeated_lines
from poolscope.llm.line_rules import apply_line_rules
from poolscope.llm.near_duplicates import near_duplicates
from poolscope.llm.packing import pack_documents
from poolscope.llm.rule_ensemble import fit_quality, score_quality
from poolscope.llm.tables import read_documents, stored


#: A document stays if at least this share of its lines is left without repeated ones.
MIN_REMAINS = 0.2


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the changed text and its length."""
    return changed.select(*(F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                            else F.col(f"`{c}`") for c in docs.columns))


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, rejects.

    Each row is judged by its own text, whether its ``doc_id`` is null or repeated.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels), whole=True)
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail a rule, and documents that fail as a whole."""
    return _as_before(apply_line_rules(docs).where("kept"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat across documents, and documents of which next to nothing is left.

    Those are copies: their text stays in the documents that had its lines first.
    """
    cut = drop_repeated_lines(docs)
    # judged by counts alone: a filter on the cut text would cut it again for each line
    return _as_before(cut.where(F.col("n_lines") - F.col("n_dropped") >= MIN_REMAINS * F.col("n_lines")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = stored(near_duplicates(docs).where("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("quality rules", clean_lines),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
