"""The corpus operators applied to whole stored tables.

Each job reads its table from a data folder, runs one operator with its
production settings and returns a row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.exact_dedup import exact_copies
from switchyard.llm.language_id import identify_language, train_language_model
from switchyard.llm.lexical_search import search_documents
from switchyard.llm.line_dedup import drop_boilerplate_lines
from switchyard.llm.merkle_manifest import merkle_manifest, row_digest
from switchyard.llm.packing import pack, token_pieces
from switchyard.llm.piece_encoding import encode_pieces
from switchyard.llm.repeated_spans import remove_repeats
from switchyard.llm.repetition_quality import repetition_measures
from switchyard.llm.sharding import shard_documents
from switchyard.llm.simhash_dedup import near_duplicate_groups
from switchyard.llm.vector_search import nearest_vectors
from switchyard.sources.tables import read_table

#: Documents are held out of language training when their id's checksum leaves this remainder.
HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 4, 2

SHARDS = 24

#: Every so many vectors one is a query, and every so many documents one is altered to test the manifest.
QUERY_STEP, ALTERED_STEP = 50, 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(id_column: str = "doc_id"):
    """Whether a document is kept out of language training; one without an id always is."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(checksum % HELD_OUT_MODULUS == HELD_OUT_REMAINDER, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_language(texts, model).drop("text")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), exact_column="decodes_to_text")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decodes_to_text")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is worth keeping."""
    return repetition_measures(read_table(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    kept = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.tiktoken")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in shards of nearly equal byte size."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without the lines that recur on many sources."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return cleaned.select("doc_id", "n_lines_removed", "text")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, to find leaked test questions."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against texts of which some lost their capitals."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_STEP == 0
    found_text = F.when(altered, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    other = ["doc_id", "source", "lang", "n_chars"]
    return merkle_manifest(read_table(spark, data_dir, "documents"), "source", "doc_id",
                           row_digest(*other, "text"), row_digest(*other, found_text))
