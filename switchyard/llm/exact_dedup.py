"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, at the first sentence or line end
after some minimum length, so equal stretches of text give equal chunks. Each
distinct chunk gets an identifier, and a document becomes its recipe: the
ordered list of its chunks' identifiers. Equal texts have equal recipes, and
recipes are a hundredth of the text's size, so grouping, choosing and joining
move recipes and never the documents again.

Identifiers are verified: the text of every distinct chunk meets all others of
the same hash once, and hashes that stand for two different texts are found. A
recipe holds such a chunk's text in place of its hash.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.staging import Staging

#: A chunk ends at the first sentence or line end after the least length, or at the greatest.
LEAST_CHUNK, GREATEST_CHUNK = 1_000, 8_000
CHUNK = rf"(?s).{{{LEAST_CHUNK},{GREATEST_CHUNK}}}?(?:(?<=[.!?\n])|\z)|.{{1,{GREATEST_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), 0)


def clashing_hashes(texts: DataFrame) -> DataFrame:
    """Hashes (column ``hash``) that stand for more than one distinct chunk of ``_text``.

    Equal chunks collapse in every task before the shuffle, so a text that
    repeats a million times moves once per task.
    """
    distinct = (texts.select(F.explode(chunks(F.col("_text"))).alias("chunk"))
                .select(F.xxhash64("chunk").alias("hash"), "chunk").distinct())
    return distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("chunks")).where("chunks > 1").select("hash")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical; null counts as empty. Of equal
    texts the one with the largest id stays (``keep_id``); a null id is the
    smallest. Rows that repeat both id and text are one document: they share
    a verdict, and each counts in ``group_size``. An empty table gives an
    empty result.
    """
    staging = Staging(docs.sparkSession, "exact-copies")
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    digest = F.unhex(F.sha2("_text", 256))
    hashes = F.transform(chunks(F.col("_text")), lambda chunk: F.xxhash64(chunk))
    clashes = staging.write(clashing_hashes(texts))
    # normally empty: texts with a chunk whose hash does not identify it
    unsure = staging.write(texts.select(digest.alias("_unsure"), F.explode(hashes).alias("hash"))
                           .join(clashes, "hash", "left_semi").select("_unsure").distinct())
    recipes = staging.write(
        texts.select("_id", "_text", digest.alias("_digest"), hashes.alias("_recipe"))
        .join(unsure, F.col("_digest") == F.col("_unsure"), "left")
        .select("_id", "_digest", "_recipe", F.when(F.col("_unsure").isNotNull(), F.col("_text")).alias("_exact")))
    groups = staging.write(recipes.groupBy("_recipe", "_exact")
                           .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                           .where("group_size > 1"))
    same = (recipes["_recipe"] == groups["_recipe"]) & recipes["_exact"].eqNullSafe(groups["_exact"])
    keep = F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, same, "left").select(
        F.col("_id").alias(id_column), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text left, all columns kept."""
    staging = Staging(docs.sparkSession, "exact-copies")
    # beside the id, eight bytes of the digest tell texts apart; a narrow table is more often broadcast
    mark = F.substring(F.unhex("text_sha256"), 1, 8)
    verdicts = (exact_copies(docs, id_column, text_column).where("group_size > 1")
                .groupBy(F.col(id_column).alias("_id"), mark.alias("_mark"), "kept")
                .agg(F.count(F.lit(1)).alias("rows")))
    verdicts = staging.write(verdicts.where("not kept or rows > 1"))
    digest = F.unhex(F.sha2(F.coalesce(docs[text_column], F.lit("")), 256))
    same = docs[id_column].eqNullSafe(verdicts["_id"]) & (F.substring(digest, 1, 8) == verdicts["_mark"])
    single = docs.join(verdicts, same, "left_anti")
    # rows that repeat both the id and the text
    repeated = docs.join(verdicts.where("kept"), same, "left_semi").dropDuplicates([id_column, text_column])
    return single.unionByName(repeated)
