"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint summarises a document's word shingles; similar documents
differ in few bits. To find all pairs within two bits without comparing all:

1. a fingerprint is cut into three segments; two errors leave one of them
   untouched, and the next one has at most two errors;
2. the untouched segment's bits and the numbers of the Golay codewords near the
   next one make keys, about 16 per fingerprint, and linked fingerprints always
   share one (see ``golay``);
3. fingerprints that share a key are compared bit by bit.

Equal fingerprints count as one from the start, so a crowd of copies costs no
more than a single document. Keys shared by more than ``CROWD`` fingerprints
are not compared in pairs: their members are linked over the values between
them, one bit away from each, which finds the same links with a fixed number
of rows per fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.connected import smallest_reachable
from switchyard.llm.golay import near_codewords
from switchyard.staging import Staging

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CROWD = 64
#: Bytes of a text that are cut into words at a time.
PIECE_BYTES = 1_000_000
_SPACE = re.compile(rb"[\x09-\x0d ]")
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle counts as one shingle.
    """
    data = (text or "").encode().lower()
    votes, total, words, start = np.zeros(64, np.int64), 0, [], 0

    def count(shingles: Iterable[bytes]) -> int:
        hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], np.uint64)
        votes[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return len(hashes)

    while start < len(data):  # a long text is read in pieces, which end between words
        gap = _SPACE.search(data, start + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        words += data[start:end].split()
        total += count(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
        words, start = words[max(len(words) - shingle_words + 1, 0):], end
    if not total and words:
        total = count([b" ".join(words)])
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, text_hash, fingerprint) of every row."""
    rows = docs.select(F.col(id_column), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())],
                                             [id_column, "text_hash", "fingerprint"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {id_type}, text_hash long, fingerprint long")


def segment_keys(values: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, a row of 18 with repeats."""
    bits = values.view(np.uint64)
    parts = [((bits >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64) for first, length in SEGMENTS]
    return np.hstack([(i << 34) | (parts[i][:, None] << 12) | near_codewords(parts[(i + 1) % 3]) for i in range(3)])


def fingerprint_links(distinct: DataFrame, staging: Staging, crowd: int = CROWD) -> DataFrame:
    """(a, b): links that connect all of the distinct fingerprints within two bits of each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys = np.sort(segment_keys(values), axis=1)
            first = np.ones(keys.shape, bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first]), pa.array(np.repeat(values, first.sum(axis=1)))], ["key", "fingerprint"])

    keyed = distinct.select("fingerprint").mapInArrow(run, "key long, fingerprint long")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = staging.write(keyed.join(shared, "key"))

    # few members: compare them inside one row
    groups = (keyed.where(F.col("members") <= crowd).groupBy("key")
              .agg(F.sort_array(F.collect_list("fingerprint")).alias("found")))
    close = F.flatten(F.transform("found", lambda a: F.transform(
        F.filter("found", lambda b: (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    compared = groups.select(F.explode(close).alias("link")).select("link.a", "link.b")

    # many members: those within two bits have a value between them in common
    crowded = keyed.where(F.col("members") > crowd).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long")
                                             for bit in range(64)))
    between = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"), "fingerprint")
    least = between.groupBy("between").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most"))
    met = between.join(least.where("b < most"), "between").where("fingerprint > b").select(
        F.col("fingerprint").alias("a"), "b")
    return compared.union(met)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: id, text_hash, fingerprint, component_id and ``stays``.

    Documents are linked when their fingerprints differ in at most two bits,
    and ``component_id`` is the smallest id reachable over links, the
    document's own included. Documents without words all have fingerprint 0.
    One document of each group stays: the one with the smallest id, or where
    ids repeat or are null, the smallest text hash. Rows that repeat both id
    and text are one document. Null ids come last and never name a group that
    has another id. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "simhash")
    prints = staging.write(fingerprints(docs, id_column, text_column, shingle_words))
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col("text_hash"))
    distinct = staging.write(prints.groupBy("fingerprint").agg(F.min(order).alias("first")))
    groups = smallest_reachable(fingerprint_links(distinct, staging))
    of_print = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    of_print = staging.write(of_print)
    first = of_print.groupBy("component").agg(F.min("first").alias("first"))
    named = staging.write(of_print.select("fingerprint", "component").join(first, "component")
                          .select("fingerprint", "first"))
    return prints.join(named, "fingerprint").select(
        id_column, "text_hash", "fingerprint", F.col("first.id").alias("component_id"),
        (F.col("first") == order).alias("stays"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group left, all columns kept."""
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words)
    gone = Staging(docs.sparkSession, "near-copies").write(
        groups.where(~F.col("stays")).select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    same = docs[id_column].eqNullSafe(gone["_id"]) & (F.xxhash64(docs[text_column]) == gone["_hash"])
    return docs.join(gone, same, "left_anti")
