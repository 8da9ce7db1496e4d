"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its table folder for
labels and benchmark items.  All but the last return rows with the columns of the
documents table.  ``run`` applies them in order and stores every stage's result as
Parquet in the shared job folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import find_contamination
from kestrel.llm.jobs import read_tokenizer
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.ngram_join import join_similar_documents
from kestrel.llm.packing import pack_documents
from kestrel.llm.tables import free_name, materialise
from kestrel.llm.toxicity import fit_toxicity_model, score_toxicity
from kestrel.session import read_table

NEAR_COPY_WORDS = 5
NEAR_COPY_SIMILARITY = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5.

    A fifth of the labels, by a hash of the id, stays out of the training.
    """
    labels = read_table(spark, tables_dir, "labels")
    labels = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    name = free_name(docs, "score")
    return score_toxicity(docs, fit_toxicity_model(docs, labels), score_column=name).where(F.col(name) < 0.5).drop(name)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; those left without any text go."""
    kept, lines, dropped = (free_name(docs, name) for name in ("kept_text", "n_lines", "n_dropped"))
    result = drop_repeated_lines(docs).where((F.col(dropped) == 0) | (F.trim(kept) != ""))
    text = F.when(F.col(dropped) == 0, F.col("text")).otherwise(F.col(kept))
    changed = result.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.drop(kept, lines, dropped)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = join_similar_documents(docs, words=NEAR_COPY_WORDS, similarity=NEAR_COPY_SIMILARITY)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram join", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
