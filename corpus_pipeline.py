"""From raw documents to packed training sequences.

Each stage takes the documents the one before it kept and returns them with the
same columns; the last returns the place of every document's tokens. ``run``
writes each stage's result to shared storage and reads it back, so a failure
costs one stage and every stage starts from a table of known size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.exact_dedup import drop_exact_copies
from switchyard.llm.language_id import UNKNOWN, identify_language, train_language_model
from switchyard.llm.packing import pack, token_pieces
from switchyard.llm.queries import is_held_out, tokenizer_path
from switchyard.llm.repeated_spans import remove_repeats
from switchyard.llm.simhash_dedup import drop_near_duplicates
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

#: Documents whose language is less certain than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without a letter, and those whose language is in doubt."""
    found = identify_language(docs, train_language_model(docs.where(~is_held_out())))
    certain = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(certain).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus; documents with nothing left go."""
    cut = remove_repeats(docs, as_text=True).where("n_bytes = 0 or n_removed < n_bytes")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    staging = Staging(spark, "pipeline")
    result = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = staging.write(stage(spark, result, sf_dir))
    return result
