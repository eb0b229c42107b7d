"""Packs tokenised documents into training sequences of fixed length.

Documents are cut only when longer than a sequence. The pieces are dealt at
random into districts of bounded size, which makes each a fair sample of all
lengths, so packing districts apart costs at most a part of a sequence each.
Several islands evolve packings of every district (see ``bin_evolution``), each
island in a task of its own; between epochs the best packing of every island
migrates to the next one. Only lengths and bin numbers move, never tokens.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm.bin_evolution import evolve
from switchyard.staging import Staging

SEQUENCE_TOKENS = 2_048
#: The token put after every document.
END_TOKEN = 0
DISTRICT_PIECES = 4_000
#: An epoch ends after so many generations that save no sequence.
ISLANDS, EPOCHS, PATIENCE = 2, 2, 50
#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes, definition: str) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)


@lru_cache(maxsize=1)
def _patient_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _encode(text: str, tokenizer: tiktoken.Encoding, definition: str) -> list[int]:
    """The ids of a text. tiktoken is several times faster, but its splitting gives
    up on about a million white-space characters in a row; ``tokenizers`` does not."""
    try:
        return tokenizer.encode(text, allowed_special="all")
    except ValueError:
        return _patient_tokenizer(definition).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's tokens in pieces of at most ``capacity``.

    A document's tokens are those of its text (none for a null one) and
    ``END_TOKEN``; the name of a special token in a text is that token. Of a
    document longer than ``capacity`` all pieces but the first are full. The
    checksum is over the ids as little-endian 32-bit integers. ``ranks_file``
    lists the vocabulary, a token in base64 and its rank on each line; beside
    it lies the same tokenizer as a ``.json`` file of the ``tokenizers`` library.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (Path(ranks_file).read_bytes(), Path(ranks_file).with_suffix(".json").read_text("utf-8")))
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, definition = vocabulary.value
        tokenizer = _tokenizer(ranks, definition)
        for batch in batches:
            found: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*_encode(text.as_py() or "", tokenizer, definition), END_TOKEN], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                found += [(row, piece, start, end - start, zlib.crc32(ids[start:end]))
                          for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, checksum = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(checksum)], [id_column, "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {id_type}, piece int, start long, length long, ids_crc32 long")


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Every island's best packing after an epoch that starts from its migrants."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best = evolve(np.array(row["lengths"], np.int64), capacity,
                              [np.array(bins, np.int64) for bins in row["migrants"]], PATIENCE,
                              seed=hash((row["district"], row["island"], epoch)) & 0x7FFFFFFF)
                yield pa.RecordBatch.from_pylist([row | {"migrants": [best.tolist()]}], batch.schema)

    return islands.mapInArrow(run, islands.schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Sequences hold up to ``capacity`` tokens, without gaps from offset 0.
    ``pieces`` has a column ``length`` between 1 and ``capacity``; all its
    columns and rows are kept, repeated ones and nulls included, but for columns
    already named like the two new ones, which are replaced. No pieces make no
    sequences.
    """
    staging = Staging(pieces.sparkSession, "packing")
    pieces = staging.write(pieces.drop("sequence_id", "offset"))
    districts = -(-pieces.count() // DISTRICT_PIECES) or 1
    contents = F.sort_array(F.collect_list(F.struct(*pieces.columns)), asc=False)
    dealt = staging.write(pieces.groupBy(F.pmod(F.xxhash64(*pieces.columns), F.lit(districts)).alias("district"))
                          .agg(contents.alias("pieces")))
    islands = (dealt.select("district", F.col("pieces.length").alias("lengths"),
                            F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
               .withColumn("migrants", F.array().cast("array<array<long>>"))
               .repartition("district", "island"))
    for epoch in range(EPOCHS):
        islands = staging.write(_epoch(islands, capacity, epoch))
        if epoch < EPOCHS - 1:
            arriving = islands.select("district", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                      F.col("migrants").alias("arrived"))
            islands = (islands.join(arriving, ["district", "island"])
                       .select("district", "lengths", "island", F.concat("migrants", "arrived").alias("migrants")))
    packing = islands.select("district", F.col("migrants")[0].alias("bins"))
    best = packing.groupBy("district").agg(F.min_by("bins", F.array_max("bins")).alias("bins"))
    placed = dealt.join(best, "district").select(
        "district", F.explode(F.arrays_zip("pieces", "bins")).alias("one")).select(
        "one.pieces.*", (F.col("district") * (1 << 32) + F.col("one.bins")).alias("sequence_id"))

    # a sequence has at most ``capacity`` pieces
    before = (Window.partitionBy("sequence_id").orderBy(*(F.col(f"`{c}`") for c in pieces.columns))
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
