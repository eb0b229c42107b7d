"""Lexical and vector search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm import lexical_search, vector_search
from switchyard.llm.lexical_search import search_documents
from switchyard.llm.vector_search import nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return [re.sub("[A-Z]+", lambda match: match[0].lower(), term) for term in TERM.findall(text or "")]


def ranked(docs, query, k):
    """Every document scored in full."""
    tallies = [(doc_id, Counter(found_terms(text))) for doc_id, text in docs]
    held = [(doc_id, tally) for doc_id, tally in tallies if tally]
    length = sum(tally.total() for _, tally in held)
    scores = []
    for doc_id, tally in held:
        m = 100 - 90 + (90 * tally.total() * len(held)) // length
        score = 0
        for term in set(found_terms(query)) & set(tally):
            df = sum(term in other for _, other in held)
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
            score += weight * ((1_000_000_000 * tally[term]) // (1000 * tally[term] + 8 * m))
        if score > 0:
            scores.append((-score, doc_id is not None, doc_id))
    return [(rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=repr_key)[:k], 1)]


def repr_key(row):
    return row[0], row[1], row[2] or 0


@pytest.mark.parametrize("segment, read, block", [(7, 1, 100), (10_000, 256, 4_000_000)])
def test_search_ranks_like_full_scoring(spark, monkeypatch, segment, read, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_ROWS", segment)
    monkeypatch.setattr(lexical_search, "FIRST_READ", read)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", block)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    draw = random.Random(1)
    words = ["the", "The", "of", "Ñandú", "ñandú", "x9", "river", "stone", "漢字", "lamp", "quiet", "north"]
    texts = [" ".join(draw.choices(words, range(12, 0, -1), k=draw.randint(0, 40))) for _ in range(150)]
    texts += [texts[3]] * 30 + [None, "", " .,\n-", "river" * 40, "stone " * 3_000]
    docs = [(None if i == 5 else draw.randint(0, 10**12), text) for i, text in enumerate(texts)]
    queries = [(1, "The river, THE stone"), (2, "ñandú 漢字 x9 north_quiet"), (3, None), (4, "..."), (5, "unknown word"),
               (6, " ".join(words)), (None, "lamp"), (1, "the river the stone")]
    table = spark.createDataFrame([(*row, 0, 0) for row in docs], "doc_id long, text string, item long, score int")
    asked = spark.createDataFrame([(*row, 0) for row in queries], "item_id long, text string, id int")
    got = search_documents(table.repartition(3), asked, k=10).collect()
    want = [(item, *row) for item, text in queries for row in ranked(docs, text, 10)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_search_of_nothing(spark):
    docs, asked = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search_documents(docs, asked).count() == search_documents(docs, one).count() == 0
    assert search_documents(one.withColumnRenamed("item_id", "doc_id"), asked).count() == 0


def nearest(rows, query_ids, k):
    """(query, rank, id, score) by comparing with every row."""
    ids = np.array([row[0] for row in rows])
    table = np.array([row[1] for row in rows], float)
    table /= np.sqrt((table ** 2).sum(axis=1))[:, None]
    result = []
    for query in query_ids:
        scores = (table * table[ids == query][0]).sum(axis=1).round(12)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query][:k]
        result += [(query, rank, int(ids[at]), float(scores[at])) for rank, at in enumerate(order, 1)]
    return result


def test_vector_search_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SAMPLE_ROWS", 1_500)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    table = (centres[draw.integers(0, 40, 4_000)] + 0.5 * draw.normal(size=(4_000, 16))).astype(np.float32)
    table[1_000:2_200] = table[1_000]  # many copies
    rows = [(i, vector.tolist()) for i, vector in enumerate(table)]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [1.0] * 4]
    odd = [(100_000 + 50 * i, vector) for i, vector in enumerate(bad)] + [(None, [1.0] * 16)]
    vectors = spark.createDataFrame([(*row, 0, 0) for row in rows + odd], "vec_id long, embedding array<float>, cell int, score int")
    got = [tuple(row) for row in nearest_vectors(vectors.repartition(4), F.col("vec_id") % 50 == 0).collect()]
    want = nearest(rows, range(0, 4_000, 50), 5)
    assert len(got) == len(want)
    hits = {row[:1] + row[2:3] for row in got} & {row[:1] + row[2:3] for row in want}
    assert len(hits) >= 0.9 * len(want)
    scores = {(query, found): score for query, _, found, score in got}
    assert all(abs(scores[query, found] - score) < 1e-9 for query, _, found, score in want if (query, found) in scores)
    assert Counter(row[0] for row in got) == dict.fromkeys(range(0, 4_000, 50), 5)
    copies = [row for row in got if row[0] == 1_500]
    assert sorted(row[2] for row in copies) == [1_000, 1_001, 1_002, 1_003, 1_004]


def test_vector_search_of_few_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1e300, 0.0])], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1e300, 0.0]), (2, [1e-300, 1e-300]), (3, [0.0, 0.0])], schema)
    assert [(row.query_id, row.rank, row.vec_id, round(row.score, 9)) for row in
            nearest_vectors(two, F.col("vec_id") == 1).collect()] == [(1, 1, 2, round(0.5 ** 0.5, 9))]
