"""Language identification learned from labelled documents.

A multinomial logistic regression over TF-IDF weighted character n-grams, made
sparse by an elastic-net penalty and trained with follow-the-regularised-leader
(FTRL-proximal), then calibrated with a temperature so that its scores are
probabilities.

Document frequencies are counted over all labelled documents in one distributed
pass. The weights are fitted on a bounded sample (``SAMPLE_ROWS``), whose
features alone reach the driver. N-grams are hashed into a fixed number of
buckets, so the model has the same size for any corpus. Prediction is a map
over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.rolling import BASE, mix

NGRAM_LENGTHS = (1, 2, 3)
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Labelled documents that the weights are fitted on, shared evenly among the languages.
SAMPLE_ROWS = 2_000
#: One in so many sampled documents is kept aside to set the temperature.
CALIBRATION_SHARE = 5
BLOCK_ROWS = 32
#: Characters of a long text that are counted at a time.
PIECE_CHARACTERS = 50_000
UNKNOWN = "und"
_SPACE, _EDGE = 0x20, 0


@dataclass
class LanguageModel:
    """Fitted model; ``weights`` has a row per n-gram bucket and a column per label."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        logits = (tf_idf(counts, self.idf) @ self.weights + self.bias) / self.temperature
        return softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of counts, weighted and scaled to length 1."""
    weighted = counts * idf
    return weighted / np.maximum(np.sqrt(np.einsum("ij,ij->i", weighted, weighted)), 1e-12)[:, None]


@cache
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each text's character n-grams by bucket, and whether it has a letter.

    Case is ignored, and everything but letters counts as a space. A long text
    is counted in pieces. Each begins with the characters that an n-gram across
    the cut needs, and what these alone contain is taken off again.
    """
    texts = [f" {(text or '').lower()} " for text in texts]
    counts, lettered = _counts([text if len(text) <= PIECE_CHARACTERS else "" for text in texts])
    for row, text in enumerate(texts):
        if len(text) > PIECE_CHARACTERS:
            for start in range(0, len(text), PIECE_CHARACTERS):
                before = max(start - max(NGRAM_LENGTHS) + 1, 0)
                (found, lead), (has_letter, _) = _counts([text[before:start + PIECE_CHARACTERS], text[before:start]])
                counts[row] += found - lead
                lettered[row] |= has_letter
    return counts, lettered


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = [np.frombuffer(f"{text}\0".encode("utf-32-le", "replace"), np.uint32) for text in texts]
    joined = np.concatenate(codes) if codes else np.empty(0, np.uint32)
    row = np.repeat(np.arange(len(codes), dtype=np.int64), [len(code) for code in codes])
    letters = _letters()[joined]
    # a text's own NUL characters are spaces; the one after each text stays an edge
    edges = np.zeros(len(joined), bool)
    edges[np.cumsum([len(code) for code in codes], dtype=np.int64) - 1] = True
    joined = np.where(letters, joined, _SPACE).astype(np.uint64)
    joined[edges] = _EDGE
    counts = np.zeros(len(codes) * BUCKETS, np.float32)
    grams, clean = np.zeros(len(joined), np.uint64), np.ones(len(joined), bool)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        size = len(joined) - length + 1
        grams, clean = grams[:size] * BASE + joined[length - 1:] + np.uint64(1), clean[:size] & ~edges[length - 1:]
        if length in NGRAM_LENGTHS:
            buckets = (mix(grams[clean]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            counts += np.bincount(row[:size][clean] * BUCKETS + buckets, minlength=len(counts))
    return counts.reshape(len(codes), BUCKETS), np.bincount(row, letters, minlength=len(codes)) > 0


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that have each bucket's n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                counts, _ = ngram_counts(batch.column(0).slice(start, BLOCK_ROWS).to_pylist())
                found += np.count_nonzero(counts, axis=0)
                rows += len(counts)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate(([rows], found)))], ["bucket", "docs"])

    totals = (docs.select("_text").mapInArrow(run, "bucket long, docs long")
              .groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow())
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    frequencies[totals["bucket"].to_numpy() + 1] = totals["docs"].to_numpy()
    return int(frequencies[0]), frequencies[1:]


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, n_labels: int, epochs: int = 4,
             rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02,
             seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression by FTRL-proximal.

    ``rows`` holds (buckets, values) of each document. The last bucket row is
    the bias, which has no penalty.
    """
    z, n = np.zeros((BUCKETS + 1, n_labels)), np.zeros((BUCKETS + 1, n_labels))

    def weights_at(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == BUCKETS, 0.0, 1.0)[:, None]
        kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * penalty, 0.0)
        return -kept / ((smoothing + np.sqrt(n[at])) / rate + l2 * penalty)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            current = weights_at(at)
            error = softmax(values @ current)
            error[targets[i]] -= 1.0
            gradient = values[:, None] * error
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rate * current
            n[at] += squared
    final = weights_at(np.arange(BUCKETS + 1))
    return final[:-1].astype(np.float32), final[-1].astype(np.float32)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    if not len(targets):
        return 1.0

    def loss(temperature: float) -> float:
        likely = softmax(logits / temperature)[np.arange(len(targets)), targets]
        return -float(np.log(np.maximum(likely, 1e-12)).mean())

    return min(np.geomspace(0.05, 5.0, 60), key=loss)


def train_language_model(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                         id_column: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model to the labelled rows; rows without a label or a text teach nothing.

    The sample is chosen by a hash of the id and the text, so it is the same
    in every run. Without any labelled text there is no model (``None``).
    """
    rows = (labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
            .select(F.col(text_column).alias("_text"), F.col(label_column).cast("string").alias("_label"),
                    F.pmod(F.xxhash64(F.col(id_column), F.col(text_column)), F.lit(1 << 30)).alias("_draw")))
    per_label = {row["_label"]: row["count"] for row in rows.groupBy("_label").count().collect()}
    if not per_label:
        return None
    labels = sorted(per_label)
    share = max(1, sample_rows // len(labels))
    chosen = F.lit(False)
    for label, count in per_label.items():
        chosen = chosen | ((F.col("_label") == label) & (F.col("_draw") < int((1 << 30) * min(1.0, share / count))))
    n_docs, frequencies = _document_frequencies(rows)
    idf = (np.log((1 + n_docs) / (1 + frequencies)) + 1).astype(np.float32)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = tf_idf(ngram_counts(part.column("_text").to_pylist())[0], idf)
                buckets = [np.flatnonzero(row).astype(np.int32) for row in values]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_label"), part.column("_draw"), pa.array(buckets, pa.list_(pa.int32())),
                     pa.array([row[at] for row, at in zip(values, buckets)], pa.list_(pa.float32()))],
                    ["label", "draw", "buckets", "weights"])

    sample = (rows.where(chosen).select("_text", "_label", "_draw")
              .mapInArrow(features, "label string, draw long, buckets array<int>, weights array<float>")
              .toArrow().sort_by([("draw", "ascending"), ("label", "ascending")]))
    targets = np.array([labels.index(label) for label in sample["label"].to_pylist()], dtype=np.int64)
    vectors = [(buckets.values.to_numpy(), weights.values.to_numpy())
               for buckets, weights in zip(sample["buckets"], sample["weights"])]
    aside = np.arange(len(vectors)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    taught = np.flatnonzero(~aside)
    weights, bias = fit_ftrl([vectors[i] for i in taught], targets[taught], len(labels))
    logits = np.array([values @ weights[at] + bias for at, values in (vectors[i] for i in np.flatnonzero(aside))])
    return LanguageModel(labels, idf, weights, bias, fit_temperature(logits, targets[aside]))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    Only the text is read. A text that is null or has no letter is ``und``
    with score 0, as is every text without a model. All rows and columns pass
    through; columns that already have these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passed = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*(F.col(f"`{c}`") for c in passed), F.lit(None).cast("string").alias("lang_pred"),
                       F.lit(None).cast("double").alias("score"))
    at = passed.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            names, scores = [], []
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                counts, has_letter = ngram_counts(batch.column(at).slice(start, BLOCK_ROWS).to_pylist())
                likely = fitted.probabilities(counts)
                names += [fitted.labels[k] if ok else UNKNOWN for k, ok in zip(likely.argmax(axis=1), has_letter)]
                scores += np.where(has_letter, likely.max(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)
