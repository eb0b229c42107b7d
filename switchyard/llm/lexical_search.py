"""Ranked lexical search without random access (NRA) over impact-sorted lists.

For every query term there is a list of the documents that hold it, those to
which it adds most first. A search reads its terms' lists from the top, a piece
at a time, and keeps an interval for every document met: at least the impacts
read so far, at most those plus what the unread ends of the other lists can
still add. Documents that can no longer reach the best ones are dropped; reading
goes on until the best are known and each of their intervals has closed to one
score, so ranks and ties are exact.

The documents are cut into segments with lists of their own. What a search has
found in one segment sets the bar for the next, so most segments end early.
Every task returns at most the best few documents of each query.

Queries are taken in blocks of bounded size, each of which meets all documents.
Documents are tokenised once a block, and only terms that some query asks for
are kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.arrow_batches import best_rows, kth_scores, small_batches
from switchyard.staging import Staging

#: Bytes of query text in a block.
QUERY_BYTES = 4_000_000
#: Documents in a segment, and bytes of a text that are cut into terms at a time.
SEGMENT_ROWS, PIECE_BYTES = 10_000, 1_000_000
#: Entries read from each list at first; every further read is twice as long.
FIRST_READ = 256

#: Terms are runs of letters, digits and characters outside ASCII; only A-Z are put in lower case.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(text: str) -> Iterator[list[bytes]]:
    """The text's terms in order, a list for every piece of it."""
    data = text.encode().translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def impact(weight: np.ndarray, count: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score: saturating in its count, less in long documents."""
    return weight * ((1_000_000_000 * count) // (1_000 * count + 8 * length_factor))


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` rows of a segment and their exact scores, among those that score at least ``bar`` and above 0.

    ``lists`` holds (rows, impacts) of each query term, greatest impact first.
    Rows that tie with the last of the best are returned as well.
    """
    low = np.zeros(rows, np.int64)
    unread = np.ones((len(lists), rows), bool)
    candidates, at, size = None, 0, FIRST_READ
    while True:
        for number, (found, impacts) in enumerate(lists):
            piece = found[at:at + size]
            low[piece] += impacts[at:at + size]
            unread[number, piece] = False
        at, size = at + size, 2 * size
        # no unread entry of a list has a greater impact than its next one
        ends = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], np.int64)
        if candidates is None:
            candidates = np.arange(rows)
        high = low[candidates] + ends @ unread[:, candidates]
        if len(candidates) > k:
            bar = max(bar, int(np.partition(low[candidates], -k)[-k]))
        stay = high >= max(bar, 1)
        candidates, high = candidates[stay], high[stay]
        if (high == low[candidates]).all():
            return candidates, low[candidates]


def _search_block(docs: DataFrame, queries: list[tuple[int, str]], id_column: str, text_column: str,
                  k: int, staging: Staging) -> DataFrame | None:
    """(item, id, score): the best documents for each of a block's numbered queries; None without a term."""
    wanted = [(item, set().union(*terms(text))) for item, text in queries]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*(found for _, found in wanted))))}
    if not numbers:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                tally: Counter = Counter()
                for piece in terms(text.as_py() or ""):
                    tally.update(map(numbers.get, piece))
                lengths.append(tally.total())
                tally.pop(None, None)
                found.append(list(tally))
                counts.append(list(tally.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["id", "length", "terms", "counts"])

    id_type = docs.schema[id_column].dataType.simpleString()
    counted = staging.write(docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        count, f"id {id_type}, length long, terms array<int>, counts array<long>"))
    total = counted.agg(F.count_if(F.col("length") > 0).alias("rows"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(numbers), np.int64)  # at most one row for each term of the block
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.rows + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    asked = [(item, np.array([numbers[term] for term in found], np.int64)) for item, found in wanted if found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in small_batches(batches, SEGMENT_ROWS):
            # impact-sorted lists of the segment, one after another by term
            listed = batch.column("terms")
            sizes = listed.value_lengths().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            term, times = listed.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            lengths = batch.column("length").to_numpy()
            factor = 10 + (90 * lengths * total.rows) // max(total.terms, 1)
            gain = impact(weights[term], times, factor[rows])
            order = np.lexsort((-gain, term))
            rows, gain = rows[order], gain[order]
            starts = np.searchsorted(term[order], np.arange(len(numbers) + 1))

            bars = {} if best is None else dict(zip(*kth_scores(best, k)))
            results = []
            for item, found in asked:
                lists = [(rows[a:b], gain[a:b]) for a, b in zip(starts[found], starts[found + 1]) if a < b]
                if lists:
                    hits, scores = read_lists(lists, batch.num_rows, k, int(bars.get(item, 0)))
                    results.append((np.full(len(hits), item), hits, scores))
            if results:
                items, hits, scores = map(np.concatenate, zip(*results))
                merged = pa.table({"item": items, "id": batch.column("id").take(pa.array(hits)), "score": scores})
                best = best_rows(merged if best is None else pa.concat_tables([best, merged]), k)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return counted.mapInArrow(search, f"item long, id {id_type}, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
                     text_column: str = "text", query_id_column: str = "item_id",
                     query_text_column: str = "text") -> DataFrame:
    """(query id, rank, document id, score): each query's ``k`` best documents, highest score first.

    Equal scores rank by id, an unknown id first. A document must score above 0,
    so a query may have fewer results, or none when it has no term. Every row of
    ``docs`` is a document of its own, null texts hold no term; every row of
    ``queries`` is a query, so repeated queries have repeated results. Other
    columns are not read.
    """
    spark, staging = docs.sparkSession, Staging(docs.sparkSession, "search")
    asked = staging.write(queries.select(F.col(query_id_column).alias("query"), F.col(query_text_column).alias("text"))
                          .withColumn("item", F.monotonically_increasing_id()))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    found = None
    for block in range(blocks):
        texts = asked.where((F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) & F.col("text").isNotNull())
        part = _search_block(docs, [(row.item, row.text) for row in texts.select("item", "text").collect()],
                             id_column, text_column, k, staging)
        if part is not None:
            found = part if found is None else found.union(part)
    if found is None:
        id_type = docs.schema[id_column].dataType.simpleString()
        found = spark.createDataFrame([], f"item long, id {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    best = staging.write(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked, "item").select(F.col("query").alias(query_id_column), "rank",
                                           F.col("id").alias(id_column), "score")
