"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from switchyard.llm import repeated_spans, simhash_dedup
from switchyard.llm.connected import smallest_reachable
from switchyard.llm.exact_dedup import drop_exact_copies, exact_copies
from switchyard.llm.golay import near_codewords
from switchyard.llm.repeated_spans import remove_repeats
from switchyard.llm.simhash_dedup import drop_near_duplicates, fingerprint, near_duplicate_groups

SCHEMA = "doc_id long, text string, keep_id string"  # the last column's name clashes with a result's


def invented_docs(seed: int, count: int = 60) -> list[tuple]:
    """Texts made up for the test: shared passages, copies, nulls, empty and periodic texts."""
    draw = random.Random(seed)
    words = ["stone", "river", "naïve", "漢字", "of", "the", "lamp", "north", "quiet", "seven"]
    passages = [" ".join(draw.choices(words, k=40)) for _ in range(4)]
    texts: list[str | None] = [None, "", "  ", "a" * 350, "ab" * 200 + "c"]
    while len(texts) < count:
        text = " ".join(draw.choices(words, k=draw.randint(1, 60)))
        if draw.random() < 0.5:
            text += draw.choice(passages)[draw.randint(0, 20):]
        texts.append(draw.choice(texts) if draw.random() < 0.2 else text)
    rows = [(None if i % 29 == 28 else i, text, None) for i, text in enumerate(texts)]
    return [*rows, rows[10], rows[10]]


def test_exact_copies(spark):
    rows = invented_docs(1)
    got = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    ids: dict[str, list] = {}
    for doc_id, text, _ in rows:
        ids.setdefault(text or "", []).append(doc_id)
    want = []
    for doc_id, text, _ in rows:
        keep = max((i for i in ids[text or ""] if i is not None), default=None)
        want.append((doc_id, keep, len(ids[text or ""]), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_one_row_of_each_text_stays(spark):
    rows = invented_docs(2)
    left = drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "keep_id"]
    assert sorted((row.text or "") for row in left.collect()) == sorted({text or "" for _, text, _ in rows})


def test_golay_keys_meet_within_two_bits():
    draw = np.random.default_rng(3)
    words = draw.integers(0, 1 << 23, 5_000)
    others = words ^ (1 << draw.integers(0, 23, 5_000)) ^ (1 << draw.integers(0, 23, 5_000))
    shared = near_codewords(words)[:, :, None] == near_codewords(others)[:, None, :]
    assert shared.any(axis=(1, 2)).all()


@pytest.mark.parametrize("crowd", [64, 1])
def test_fingerprint_links_connect_all_within_two_bits(spark, crowd):
    from switchyard.staging import Staging

    draw = random.Random(4)
    values = {0, -1}
    for _ in range(25):
        value = draw.getrandbits(64) - (1 << 63)
        for _ in range(6):
            values.add(value)
            value ^= (1 << draw.randrange(63)) ^ (1 << draw.randrange(63))
    found = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    links = simhash_dedup.fingerprint_links(found, Staging(spark, "test"), crowd)
    got = {row.node: row.component for row in smallest_reachable(links).collect()}
    for value in values:
        reached, todo = {value}, [value]
        while todo:
            at = todo.pop()
            near = {other for other in values - reached if ((at ^ other) & (2**64 - 1)).bit_count() <= 2}
            reached |= near
            todo += near
        assert got.get(value, value) == min(reached)


@pytest.mark.parametrize("piece", [1_000_000, 7])
def test_fingerprint_by_counting_bits(monkeypatch, piece):
    monkeypatch.setattr(simhash_dedup, "PIECE_BYTES", piece)
    for _, text, _ in invented_docs(6):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
        assert fingerprint(text) % 2**64 == want


def test_near_duplicate_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(3, base, None), (1, base.upper(), None), (7, base + " ", None), (5, "something else entirely", None),
            (8, None, None), (9, "", None), (None, " \t", None), (5, "a second text under this id", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = [(row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()]
    assert sorted(map(repr, groups)) == sorted(map(repr, [(3, 1), (1, 1), (7, 1), (5, 5), (8, 8), (9, 8), (None, 8), (5, 5)]))
    left = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in left.collect()) == [1, 5, 5, 8]
    assert fingerprint("One two") == fingerprint("one\ntwo") != fingerprint("one  twO x")


@pytest.mark.parametrize("crowd", [2_000, 2])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    rows = [row for row in invented_docs(5, 120) if row[0] is not None]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {row.doc_id: (row.kept_bytes, row.n_bytes, row.n_removed, row.n_spans) for row in remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted({(doc_id, text or "") for doc_id, text, _ in rows}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                gone[start:start + 100] = True
            seen.add(data[start:start + 100])
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert got[doc_id] == (np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), runs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_copies(none), drop_exact_copies(none), near_duplicate_groups(none),
                   drop_near_duplicates(none), remove_repeats(none), remove_repeats(none, as_text=True)):
        assert result.count() == 0
