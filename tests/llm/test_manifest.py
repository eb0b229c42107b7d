"""The Merkle manifest against a plain version that hashes whole trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from switchyard.llm.merkle_manifest import merkle_manifest, row_digest

SCHEMA = "doc_id long, source string, text string, node string, place int, verified string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    texts = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values]
    return sha("".join(texts))


def root_of(nodes: list[str], at: int) -> tuple[str, str]:
    """The tree's root, and the nodes beside the path from the one at ``at``."""
    beside = ""
    while len(nodes) > 1:
        start = at - at % 16
        beside += "".join(nodes[start:at] + nodes[at + 1:start + 16])
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at //= 16
    return nodes[0], beside


@pytest.mark.parametrize("large", [5_000, 16])
def test_every_proof_and_version(spark, large):
    # texts made up for the test; two groups of very different size, one without a name
    rows = [(i * 7, "hot", f"Text {i}" if i % 11 else None) for i in range(large)]
    rows += [(i, None, "") for i in range(17)] + [(4, "é", "Ümlaut"), (None, "é", None), (4, "é", "Ümlaut"), (9, "", "x")]
    docs = spark.createDataFrame([(*row, "n", 1, "v") for row in rows], SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle_manifest(docs, "source", "doc_id", row_digest("doc_id", "source", "text"),
                          row_digest("doc_id", "source", changed)).collect()

    groups: dict = {}
    for doc_id, source, text in rows:
        now = text.lower() if text is not None and doc_id is not None and doc_id % 5 == 0 else text
        groups.setdefault(source, []).append((doc_id, leaf_of(doc_id, source, text), leaf_of(doc_id, source, now)))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for members in groups.values():
        members.sort(key=lambda member: (member[0] is not None, member[0] or 0, member[1]))
    subroots = [root_of([leaf for _, leaf, _ in groups[name]], 0)[0] for name in order]
    want = []
    for number, name in enumerate(order):
        leaves = [leaf for _, leaf, _ in groups[name]]
        for at, (doc_id, leaf, now) in enumerate(groups[name]):
            subroot, beside = root_of(leaves, at)
            root, above = root_of(subroots, number)
            folded, _ = root_of([*leaves[:at], now, *leaves[at + 1:]], at) if now != leaf else (subroot, "")
            folded, _ = root_of([*subroots[:number], folded, *subroots[number + 1:]], number)
            want.append((doc_id, leaf, subroot, root, sha(beside + above), folded, folded == root))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(none, "source", "doc_id", row_digest("text")).count() == 0
