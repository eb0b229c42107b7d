"""Quality rules on repetition: how much of a text sits in repeated n-grams and lines.

Boilerplate, spam and broken extractions repeat themselves. For each document
the filter measures the share of word characters that lie in word n-grams seen
earlier in the same document, for several n-gram lengths, and in lines seen
earlier. Each length has its own limit: long repeated n-grams are rarer in
good prose than short ones, so their limits are lower.

The work is a single map over the documents. Words, lines and n-grams are
hashed with rolling polynomial hashes over whole Arrow batches in numpy;
nothing is shuffled. Such hashes can be equal for some long texts of a regular
build, so lines with equal hashes and very long words are told apart by their
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.arrow_batches import text_blocks
from switchyard.llm.rolling import BASE, PrefixHashes, mix

#: Largest share of characters allowed in n-grams seen earlier, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters allowed in lines seen earlier.
LINE_LIMIT = 0.20
MIN_WORDS = 10
#: Largest percentage of words in 5-word windows that occur twice or more.
MAX_REPEATED_WORDS_PERCENT = 20
BASE_WINDOW = 5

SYMBOLS = b"#*$%&|<>"
BLOCK_BYTES = 2 << 20
#: Words of at least so many bytes are compared in full.
LONG_WORD = 256

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_IS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "repeated_ngram_share double, repeated_line_share double, base_failed boolean, kept boolean")


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more, and did it occur earlier?"""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    earlier, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return repeated, earlier


def _by_content(keys: np.ndarray, which: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``keys`` with those of the spans ``which`` replaced by ones that only equal bytes share."""
    first: dict[bytes, int] = {}
    view, keys = memoryview(data), keys.copy()
    keys[which] = mix(np.array([first.setdefault(bytes(view[start:end]), number) for number, start, end in zip(
        which.tolist(), starts[which].tolist(), ends[which].tolist())], np.uint64))
    return keys


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Words inside at least one of the windows that begin at ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray, ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
            line_limit: float = LINE_LIMIT) -> dict[str, np.ndarray]:
    """The measures of ``MEASURES`` for texts stored back to back in ``data``."""
    n_docs, size = len(offsets) - 1, len(data)
    first, last = offsets[:-1], offsets[1:]
    hashes = PrefixHashes(data)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if size else inside
    after = np.concatenate((inside[1:], [False])) if size else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    chars = _running(inside & _IS_CHARACTER[data])
    of_word = np.searchsorted(offsets, starts, side="right") - 1
    salt = mix(np.arange(n_docs, dtype=np.uint64) + np.uint64(1))

    def per_doc(running: np.ndarray, begin=first, end=last) -> np.ndarray:
        return running[end] - running[begin]

    word_chars = per_doc(chars)
    out = {"n_words": np.bincount(of_word, minlength=n_docs), "word_chars": word_chars,
           "n_symbols": per_doc(_running(_IS_SYMBOL[data]))}

    # lines that hold a word; a text's last line has no newline
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate((first[last > first], breaks + 1)))
    line_starts = line_starts[line_starts < size]
    doc_of_line = np.searchsorted(offsets, line_starts, side="right") - 1
    next_break = np.concatenate((breaks, [size]))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(next_break, last[doc_of_line])
    line_chars = per_doc(chars, line_starts, line_ends)
    full = line_chars > 0
    line_starts, line_ends, doc_of_line, line_chars = (
        x[full] for x in (line_starts, line_ends, doc_of_line, line_chars))
    keys = hashes.spans(line_starts, line_ends)
    repeated, _ = _repeats(keys ^ salt[doc_of_line])
    keys = _by_content(keys, np.flatnonzero(repeated), data, line_starts, line_ends)
    _, seen = _repeats(keys ^ salt[doc_of_line])
    out["n_dup_lines"] = np.bincount(doc_of_line[seen], minlength=n_docs)
    repeated_line_chars = np.bincount(doc_of_line[seen], line_chars[seen], minlength=n_docs)

    # n-grams of growing length; one can only repeat where the shorter one did
    n_words = len(starts)
    weights = per_doc(chars, starts, ends)
    words = _by_content(hashes.spans(starts, ends), np.flatnonzero(ends - starts >= LONG_WORD), data, starts, ends)
    grams = words
    alive = np.arange(n_words)
    worst = np.zeros(n_docs)
    over = np.zeros(n_docs, bool)
    total = np.maximum(word_chars, 1)
    for length in range(2, max(BASE_WINDOW, *ngram_limits) + 1):
        alive = alive[alive + length <= n_words]
        alive = alive[of_word[alive] == of_word[alive + length - 1]]
        joined = grams[alive] * BASE + words[alive + length - 1]
        grams = np.zeros(n_words, np.uint64)
        grams[alive] = mix(joined)
        repeated, seen = _repeats(grams[alive] ^ salt[of_word[alive]])
        if length == BASE_WINDOW:
            hit = _covered(alive[repeated], length, n_words)
            out["n_repeat_words"] = np.bincount(of_word[hit], minlength=n_docs)
        if length in ngram_limits:
            hit = _covered(alive[seen], length, n_words)
            share = np.bincount(of_word[hit], weights[hit], minlength=n_docs) / total
            worst = np.maximum(worst, share)
            over |= share > ngram_limits[length]
        alive = alive[repeated]
    out["repeated_ngram_share"] = worst
    out["repeated_line_share"] = repeated_line_chars / total
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * out["n_words"]))
    out["kept"] = ~out["base_failed"] & ~over & (out["repeated_line_share"] <= line_limit)
    return out


def repetition_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
                        line_limit: float = LINE_LIMIT) -> DataFrame:
    """One row per input row: its id, the measures of ``MEASURES`` and the verdict ``kept``.

    A null or empty text has no words: every count is 0 and it is not kept.
    Null ids and repeated rows pass through, each with its own result; other
    columns are not read. An empty table gives an empty result. Memory follows
    the longest text, as texts are never cut.
    """
    limits = dict(ngram_limits)
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, "_text", BLOCK_BYTES):
            found = measure(data, offsets, limits, line_limit)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(found[name]) for name in names)], [id_column, *names])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {id_type}, {MEASURES}")
