"""Document quality by a factorisation machine.

Features are hashed words, structure statistics and the declared length. The
machine adds to a linear model the interactions of all feature pairs through
low-rank vectors; by the sum-of-squares identity a document is scored in time
linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import bounded_batches, extended
from wavelake.llm.words import LOWER, Hasher, runs, text_bytes, text_slices
from wavelake.sources.tables import read_table

WORD_BUCKETS, RANK, ROWS_AT_ONCE = 1024, 4, 1000
TRAINING_ROWS = 6000
"""Most labelled documents that a model is fitted on."""

# character classes counted as structure: digits, capitals, quotes and brackets, marks, symbols, bars, line breaks
CLASSES = [b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\"'()[]{}<>", b".,;:", b"!?", b"#$%&*+=@^~", b"|_/\\", b"\n"]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
FEATURES = WORD_BUCKETS + len(CLASSES) + 7


def features(texts: pa.Array, declared: np.ndarray, hasher: Hasher) -> np.ndarray:
    """One dense row of features per text."""
    data, bounds = text_bytes(texts)
    n, size = len(texts), np.diff(bounds)
    start, end, doc = runs(~_SPACE[data], bounds)
    bucket = (hasher.ranges(LOWER[data], start, end) >> np.uint64(40)) % np.uint64(WORD_BUCKETS)
    words = np.bincount(doc, minlength=n)
    x = np.zeros((n, FEATURES), np.float32)
    counts = np.bincount(doc * WORD_BUCKETS + bucket.astype(np.int64), minlength=n * WORD_BUCKETS)
    x[:, :WORD_BUCKETS] = np.sqrt(counts.reshape(n, WORD_BUCKETS) / np.maximum(words, 1)[:, None])
    kind = np.full(256, len(CLASSES), np.uint8)
    for number, members in enumerate(CLASSES):
        kind[list(members)] = number
    marked = np.flatnonzero(kind[data] < len(CLASSES))
    of = np.searchsorted(bounds, marked, side="right") - 1
    shares = np.bincount(of * len(CLASSES) + kind[data[marked]], minlength=n * len(CLASSES))
    at = WORD_BUCKETS + len(CLASSES)
    x[:, WORD_BUCKETS:at] = np.sqrt(shares.reshape(n, -1) / np.maximum(size, 1)[:, None]) * 2
    first = data[start] if len(start) else data[:0]
    last = data[end - 1] if len(end) else data[:0]
    symbol = np.isin(last, np.frombuffer(b"!#$%&*|", np.uint8))
    capital = (first >= 65) & (first <= 90) & (last < 97)
    per_word = np.maximum(words, 1)
    x[:, at] = np.bincount(doc, symbol, n) / per_word
    x[:, at + 1] = np.bincount(doc, capital, n) / per_word
    x[:, at + 2] = np.bincount(doc, end - start, n) / per_word / 20
    x[:, at + 3] = np.log1p(words) / 10
    x[:, at + 4] = words == 0
    known = ~np.isnan(declared)
    x[:, at + 5] = np.log1p(np.maximum(np.where(known, declared, 0), 0)) / 10
    x[:, at + 6] = ~known
    return x


class FactorisationMachine:
    """Logistic second-order factorisation machine over dense feature rows."""

    def __init__(self, rank: int = RANK, seed: int = 3) -> None:
        self.rank, self.seed = rank, seed

    def margin(self, x: np.ndarray) -> np.ndarray:
        """bias + w.x + half of (the squared sum minus the sum of squares) over the ranks."""
        summed, squares = x @ self.v, (x * x) @ (self.v * self.v)
        return self.bias + x @ self.w + 0.5 * (summed * summed - squares).sum(axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.02,
            penalty: float = 1e-4) -> FactorisationMachine:
        rng = np.random.default_rng(self.seed)
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        self.bias = np.float32(np.log(share / (1 - share)))
        self.w = np.zeros(x.shape[1], np.float32)
        self.v = rng.normal(0, 0.05, (x.shape[1], self.rank)).astype(np.float32)
        values = [np.zeros(1, np.float32) + self.bias, self.w, self.v]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in values]
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)) if len(y) else []:
                step += 1
                some = x[rows]
                error = ((1 / (1 + np.exp(-self.margin(some))) - y[rows]) / len(rows)).astype(np.float32)
                summed = some @ self.v
                slopes = [error.sum(keepdims=True), some.T @ error + penalty * self.w,
                          some.T @ (error[:, None] * summed) - ((some * some).T @ error)[:, None] * self.v
                          + penalty * self.v]
                for value, slope, (mean, var) in zip(values, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    var += 0.001 * (slope * slope - var)
                    value -= rate * (1 - epoch / epochs) * (mean / (1 - 0.9 ** step)) / (
                        np.sqrt(var / (1 - 0.999 ** step)) + 1e-8)
                self.bias = values[0][0]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x).astype(np.float64), -40, 40)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A model of labels (doc_id, quality) learnt from at most ``rows`` documents.

    The rows with the smallest hashes of their id are taken. Ids whose labels
    contradict each other or are null teach nothing.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    bounded_batches(docs.sparkSession)
    chosen = docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars")).join(
        F.broadcast(sample), "doc_id").select("doc_id", "quality", "text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in text_slices(batch, rows=ROWS_AT_ONCE):
                x = features(part["text"], _numbers(part["n_chars"]), hasher)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["quality"].cast(pa.int32()),
                     pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary())], ["id", "y", "x"])

    found = chosen.mapInArrow(extract, "id long, y int, x binary").toPandas().sort_values(["id", "x"])
    x = np.frombuffer(b"".join(found["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return FactorisationMachine().fit(x, found["y"].to_numpy(np.float32))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False).astype(np.float64)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """docs plus score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Whole texts are read. Null texts count as empty and null lengths as unknown;
    both get a score. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bounded_batches(docs.sparkSession)
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in text_slices(batch, rows=ROWS_AT_ONCE):
                found = shared.value.score(features(part["text"], _numbers(part["n_chars"]), hasher))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                                 names=[*part.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, extended(docs, "score double, predicted int"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return score_quality(docs, fit_quality(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
