"""Runnable jobs over a folder of Parquet tables, one per operator.

Each reads its whole table, applies the operator with its production settings and
returns one compact row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_pairs import encode_and_decode
from kestrel.llm.decontamination import find_contamination
from kestrel.llm.hard_negatives import mine_hard_negatives
from kestrel.llm.lexical_search import rank_documents
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.ngram_join import join_similar_documents
from kestrel.llm.packing import pack_documents
from kestrel.llm.personal_data import find_personal_data
from kestrel.llm.sharding import write_shards
from kestrel.llm.toxicity import fit_toxicity_model, score_toxicity
from kestrel.llm.url_filter import RULES, fit_url_classifier, judge_urls, labelled_urls
from kestrel.llm.vector_search import nearest_vectors
from kestrel.llm.words import words
from kestrel.session import fresh_folder, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Definition of a tokenizer, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a byte-pair rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of byte-pair tokens, a digest of their ids, and one of the bytes they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_rank_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier document, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from its shard, with its bytes of text and those that the shard holds."""
    written = write_shards(read_table(spark, tables_dir, "documents"), fresh_folder(spark, "shards"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return written.select("doc_id", n_bytes, "shard", "shard_bytes", "oversized")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page, with the rule that gave it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, fit_url_classifier(labelled_urls(spark)), RULES)
    return judged.select("page_id", "judgement.host", "judgement.path", "judgement.rule", "judgement.verdict")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id, among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    Every seventh embedding has the next of the ten labels first, so that some labels are wrong.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", moved.alias("label"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the strict matches, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of three-word shingles and the group of near copies it belongs to."""
    return join_similar_documents(read_table(spark, tables_dir, "documents"))
