"""Removal of long repeated passages, by suffix sorting around anchors.

Every stretch of ``LEAST`` bytes that also starts earlier in the corpus (in a
document of smaller id, or earlier in the same one) is removed. Sorting all
suffixes of a corpus would move a row per byte, so suffixes meet by anchors:

1. Each window of ``LEAST`` bytes names one of its short byte strings, the one
   of least hash, as its anchor. Equal windows name the same anchor, and
   neighbouring windows mostly share theirs; they make one segment.
2. Segments are shuffled by anchor, about one small row per 35 bytes of text.
   Where a whole segment occurred earlier, all its windows are repeats. Most
   anchors occur once and are done with.
3. Different segments of one anchor may still share some windows. The suffixes
   around the anchor are sorted, to both sides, with hash comparisons; the
   neighbours' common extensions leave the few windows that can be repeats.
   These are matched by hash and compared byte by byte.

Repeats within a task are settled before any shuffle, so a passage in a third
of all documents moves once per task. Segments of a very common anchor are
dealt over many partitions, and only their distinct windows meet once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.arrow_batches import small_batches, text_blocks
from switchyard.llm.rolling import PrefixHashes, mix
from switchyard.llm.suffix_sort import longest_shared
from switchyard.staging import Staging

LEAST = 100
ANCHOR_BYTES = 32
#: Text hashed at once, and text whose repeats a task settles by itself.
HASHED_BYTES, BLOCK_BYTES = 512 << 10, 8 << 20
#: Segments of one anchor that a single task sorts together.
CROWD = 2_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_segments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of texts stored back to back: document number, start in it,
    number of windows, anchor hash and hash of the whole segment."""
    found, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + HASHED_BYTES, side="right")) - 1)
        part = _find_segments(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        part["doc"] += first
        found.append(part)
        first = last
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def _find_segments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    hashes = PrefixHashes(data)
    grams = hashes.windows(ANCHOR_BYTES)
    if len(data) < LEAST:
        grams = grams[:0]
    bits = np.uint64(max(1, len(grams)).bit_length())
    ranked = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least(ranked, LEAST - ANCHOR_BYTES + 1) if len(grams) else ranked
    anchor_at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(anchor_at))
    doc = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LEAST <= offsets[doc + 1]
    starts, doc, anchor_at = starts[inside], doc[inside], anchor_at[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(starts)))
    starts, doc = starts[first], doc[first]
    return {"doc": doc, "start": starts - offsets[doc], "windows": windows,
            "anchor": grams[anchor_at[first]].view(np.int64),
            "content": hashes.spans(starts, starts + windows + LEAST - 1).view(np.int64)}


def _runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of windows that follow on from each other in the same document."""
    if not len(doc):
        return doc, start, windows
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1]))
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(windows, first)


def _segments(docs: DataFrame, id_type: str) -> DataFrame:
    """(id, tie, start, windows, anchor, content) of all segments. Those that repeat
    an earlier one of the same task have no content and an anchor of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(map(_in_order, batches), "text", BLOCK_BYTES):
            found = find_segments(data, offsets)
            # the same row twice is one document, not a repeat of itself
            twice = _same_as_before(part)
            chosen = ~twice[found["doc"]]
            found = {name: values[chosen] for name, values in found.items()}
            order = np.lexsort((found["content"], found["anchor"]))
            again = np.zeros(len(order), bool)
            again[order[1:]] = ((found["anchor"][order[1:]] == found["anchor"][order[:-1]])
                                & (found["content"][order[1:]] == found["content"][order[:-1]]))
            doc, start, windows = _runs(*(found[name][again] for name in ("doc", "start", "windows")))
            alone = mix((doc.astype(np.uint64) << np.uint64(32)) ^ start.astype(np.uint64) ^ np.uint64(len(data)))
            kept = {name: values[~again] for name, values in found.items()}
            rows = pa.array(np.concatenate((kept["doc"], doc)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(rows), part.column("tie").take(rows),
                 pa.array(np.concatenate((kept["start"], start)), pa.int32()),
                 pa.array(np.concatenate((kept["windows"], windows)), pa.int32()),
                 pa.array(np.concatenate((kept["anchor"], alone.view(np.int64)))),
                 pa.concat_arrays([pa.array(kept["content"]), pa.nulls(len(doc), pa.int64())])],
                ["id", "tie", "start", "windows", "anchor", "content"])

    return docs.select("id", "tie", "text").mapInArrow(
        run, f"id {id_type}, tie int, start int, windows int, anchor long, content long")


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    order = pc.sort_indices(batch, sort_keys=[("id", "ascending"), ("tie", "ascending")], null_placement="at_start")
    return batch.take(order)


def _same_as_before(batch: pa.RecordBatch) -> np.ndarray:
    ids = batch.column("id").dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    ties = batch.column("tie").to_numpy(zero_copy_only=False)
    return np.append(False, (ids[1:] == ids[:-1]) & (ties[1:] == ties[:-1]))


def repeated_windows(data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, group_of: np.ndarray,
                     dealt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that different segments of a group have in common.

    Returns the segment and the start of each candidate window, whether an
    earlier one equals it, and its hash. Segments come in corpus order. Where
    the group was dealt over several partitions, every window is a candidate.
    """
    hashes, backwards = PrefixHashes(data), PrefixHashes(data[::-1].copy())
    first, last = offsets[:-1], offsets[1:]
    # the anchor is the first byte string of its hash in the segment
    grams = hashes.windows(ANCHOR_BYTES).view(np.int64)
    segment = np.searchsorted(offsets, np.arange(len(grams)), side="right") - 1
    hits = np.flatnonzero(grams == anchors[segment])
    at = hits[np.searchsorted(segment[hits], np.arange(len(first)))]
    right = longest_shared(hashes, at, last, group_of)
    left = longest_shared(backwards, hashes.size - at, hashes.size - first, group_of)
    low = np.where(dealt, first, np.maximum(first, at - left))
    high = np.where(dealt, last - LEAST, np.minimum(last - LEAST, at + right - LEAST))
    count = np.maximum(high - low + 1, 0)
    of = np.repeat(np.arange(len(first)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[of]
    keys = hashes.spans(start, start + LEAST)
    ranked = np.lexsort((keys, group_of[of]))
    same = np.append(False, (keys[ranked[1:]] == keys[ranked[:-1]])
                     & (group_of[of[ranked[1:]]] == group_of[of[ranked[:-1]]]))
    again = np.zeros(len(of), bool)
    again[ranked] = same
    # compare the bytes with those of the window just before it in hash order
    for begin in range(1, len(ranked), 50_000):
        these = ranked[begin:begin + 50_000]
        those = ranked[begin - 1:begin - 1 + len(these)]
        checked = again[these]
        a, b = start[these[checked]], start[those[checked]]
        equal = (data[a[:, None] + np.arange(LEAST)] == data[b[:, None] + np.arange(LEAST)]).all(axis=1)
        if not equal.all():  # a hash stands for two texts: settle all windows by their bytes
            seen: set[tuple[int, bytes]] = set()
            for i in range(len(of)):
                key = (int(group_of[of[i]]), data[start[i]:start[i] + LEAST].tobytes())
                again[i] = key in seen
                seen.add(key)
            break
    return of, start - first[of], again, keys


def _shared_windows(segments: DataFrame, id_type: str) -> DataFrame:
    """Settle windows among different segments of an anchor: rows (id, tie, start,
    windows, key, check). A null check marks repeats; other rows, from anchors
    dealt over several partitions, are windows still to be compared between them."""
    def settle(rows: pa.Table) -> pa.RecordBatch:
        texts = rows.column("bytes").combine_chunks()
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        offsets = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)))
        anchors, salts = rows.column("anchor").to_numpy(), rows.column("salt").to_numpy()
        group_of = np.cumsum(np.append(False, (anchors[1:] != anchors[:-1]) | (salts[1:] != salts[:-1])))
        is_dealt = rows.column("dealt").to_numpy()
        of, start, again, keys = repeated_windows(data, offsets, anchors, group_of, is_dealt)
        begin = rows.column("start").to_numpy()
        doc, at, windows = _runs(of[again], start[again], np.ones(int(again.sum()), np.int64))
        dealt = ~again & is_dealt[of]
        check = PrefixHashes(data[::-1].copy()).spans(
            len(data) - (offsets[of[dealt]] + start[dealt] + LEAST), len(data) - (offsets[of[dealt]] + start[dealt]))
        picked = pa.array(np.concatenate((doc, of[dealt])))
        alone = mix(anchors[doc].view(np.uint64) ^ mix(begin[doc].astype(np.uint64) + at.astype(np.uint64)))
        return pa.RecordBatch.from_arrays(
            [rows.column("id").combine_chunks().take(picked), rows.column("tie").combine_chunks().take(picked),
             pa.array(np.concatenate((begin[doc] + at, begin[of[dealt]] + start[dealt])), pa.int32()),
             pa.array(np.concatenate((windows, np.ones(int(dealt.sum()), np.int64))), pa.int32()),
             pa.array(np.concatenate((alone, keys[dealt])).view(np.int64)),
             pa.concat_arrays([pa.nulls(len(doc), pa.int64()), pa.array(check.view(np.int64))])],
            ["id", "tie", "start", "windows", "key", "check"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            anchors, salts = waiting.column("anchor").to_numpy(), waiting.column("salt").to_numpy()
            new = np.flatnonzero((anchors[1:] != anchors[:-1]) | (salts[1:] != salts[:-1])) + 1
            if len(new):
                yield settle(waiting.slice(0, new[-1]))
                waiting = waiting.slice(new[-1])
        if waiting is not None and waiting.num_rows:
            yield settle(waiting)

    return segments.mapInArrow(run, f"id {id_type}, tie int, start int, windows int, key long, check long")


def _segment_bytes(docs: DataFrame, wanted: DataFrame, id_type: str) -> DataFrame:
    """The bytes of the wanted segments, cut from their documents."""
    lists = wanted.groupBy("id", "tie").agg(
        F.collect_list(F.struct("start", "windows", "anchor", "salt", "dealt")).alias("_wanted"))
    joined = docs.join(lists, docs["id"].eqNullSafe(lists["id"]) & (docs["tie"] == lists["tie"])) \
        .drop(lists["id"], lists["tie"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lists = batch.column("_wanted")
            rows = pc.list_parent_indices(lists)
            found = lists.flatten()
            texts = [text.encode() for text in batch.column("text").to_pylist()]
            starts, windows = (found.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cut = [texts[row][start:start + count + LEAST - 1]
                   for row, start, count in zip(rows.to_numpy(), starts.tolist(), windows.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("tie").take(rows), found.field(0), found.field(2),
                 found.field(3), found.field(4), pa.array(cut, pa.binary())],
                ["id", "tie", "start", "anchor", "salt", "dealt", "bytes"])

    return joined.mapInArrow(run, f"id {id_type}, tie int, start int, anchor long, salt int, dealt boolean, bytes binary")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   as_text: bool = False) -> DataFrame:
    """``docs`` without its repeated passages, one row per input row.

    The text column is replaced by ``kept_bytes`` (the UTF-8 bytes that stay,
    joined), or with ``as_text`` by the text they hold, without characters
    that a cut went through. Added are ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs). A byte
    goes if it lies in a string of ``LEAST`` bytes that also starts earlier;
    what is earlier is judged on the input. Null texts count as empty, and
    null ids come first. Rows that repeat both id and text are one document
    and get the same result; of different texts under one id, the smaller
    hash comes first. Other columns are passed through, but for those already
    named like a result's, which are replaced.
    """
    staging = Staging(docs.sparkSession, "repeats")
    left = text_column if as_text else "kept_bytes"
    passed = [c for c in docs.columns
              if c not in (id_column, text_column, left, "n_bytes", "n_removed", "n_spans")]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.hash(text).alias("tie"), text.alias("text"),
                       *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(passed)))
    id_type = rows.schema["id"].dataType.simpleString()

    of_anchor = Window.partitionBy("anchor")
    place = F.rank().over(Window.partitionBy("anchor", "content").orderBy("id", "tie", "start"))
    members = F.count(F.lit(1)).over(of_anchor)
    judged = (_segments(rows, id_type).repartition("anchor")
              .withColumn("repeated", F.col("content").isNull() | (place > 1))
              .withColumn("rivals", F.min("content").over(of_anchor) != F.max("content").over(of_anchor))
              .withColumn("members", members)
              .where("repeated or rivals"))
    judged = staging.write(judged.drop("content", "rivals"))

    salts = F.ceil(F.col("members") / CROWD).cast("int")
    wanted = judged.where("not repeated").select(
        "id", "tie", "start", "windows", "anchor", (salts > 1).alias("dealt"),
        F.pmod(F.hash("id", "tie", "start"), salts).alias("salt")).distinct()
    segments = (_segment_bytes(rows, wanted, id_type).repartition("anchor", "salt").distinct()
                .sortWithinPartitions("anchor", "salt", "id", "tie", "start"))
    earlier = F.rank().over(Window.partitionBy("key", "check").orderBy("id", "tie", "start"))
    shared = (_shared_windows(segments, id_type).withColumn("place", earlier)
              .where("check is null or place > 1").select("id", "tie", "start", "windows"))
    spans = (judged.where("repeated").select("id", "tie", "start", "windows").union(shared)
             .groupBy("id", "tie").agg(F.collect_list(F.struct("start", "windows")).alias("_spans")))
    joined = rows.join(spans, rows["id"].eqNullSafe(spans["id"]) & (rows["tie"] == spans["tie"]), "left") \
        .drop(spans["id"], spans["tie"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, sizes, removed, runs = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("_spans")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                sizes.append(len(data))
                if not found.is_valid:
                    kept.append(data.tobytes())
                    removed.append(0)
                    runs.append(0)
                    continue
                start = found.values.field(0).to_numpy().astype(np.int64)
                end = start + found.values.field(1).to_numpy() + LEAST - 1
                edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            if as_text:
                kept = [data.decode("utf-8", errors="ignore") for data in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(batch.column(f"_{i}") for i in range(len(passed))),
                 pa.array(kept, pa.string() if as_text else pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [id_column, *passed, left, "n_bytes", "n_removed", "n_spans"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (id_column, *passed)]
    fields.append(f"`{left}` {'string' if as_text else 'binary'}")
    return joined.mapInArrow(cut, ", ".join([*fields, "n_bytes long, n_removed long, n_spans long"]))
