"""Arrow batches cut to a size that Python workers can hold beside the JVM."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SMALL_ROWS = 500


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = SMALL_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; empty batches are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                block_bytes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into slices of at most ``block_bytes`` of text.

    Yields (slice, bytes of all its texts back to back, offsets). Null texts
    count as empty. A longer text makes a slice of its own, so memory follows
    the longest text, not the batch.
    """
    for batch in batches:
        texts = batch.column(column)
        total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + block_bytes, side="right")))
            joined = b"".join(text for text in texts.slice(start, stop - start).cast(pa.binary()).to_pylist() if text)
            yield (batch.slice(start, stop - start), np.frombuffer(joined, np.uint8),
                   np.concatenate(([0], total[start:stop] - before)))
            start = stop


def best_rows(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of each ``item`` with the highest ``score``; ties by ``id``, an unknown id first."""
    known = found.column("id").is_valid().cast(pa.int8())
    found = found.append_column("known", known).sort_by(
        [("item", "ascending"), ("score", "descending"), ("known", "ascending"), ("id", "ascending")]).drop("known")
    items = found.column("item").to_numpy()
    return found.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < k))


def kth_scores(best: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The items that have ``k`` rows in a result of ``best_rows``, and the last one's score."""
    items, scores = best.column("item").to_numpy(), best.column("score").to_numpy()
    last = np.flatnonzero(np.arange(len(items)) - np.searchsorted(items, items) == k - 1)
    return items[last], scores[last]
