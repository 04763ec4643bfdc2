"""Text quality by a factorisation machine.

A text is described by its words, hashed into a fixed number of columns, and by statistics
of its structure and length.  Besides a weight per feature the machine learns a short
vector per feature; the dot product of two vectors is the weight of that pair.  All pairs
are summed in linear time as half of (square of the sum) minus (sum of the squares).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.llm.storage import corpus_table

WORD_COLUMNS = 4096
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"?()-")


def structure(data: bytes, words: list[bytes]) -> list[float]:
    """Statistics of a text's length, characters, words and lines."""
    size, count = len(data) or 1, len(words) or 1
    share = lambda chars: 1 - len(data.translate(None, chars)) / size
    lines = [x for x in data.split(b"\n") if x.strip()]
    common = Counter(words).most_common(1)
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / count / 10, share(UPPER), share(LOWER), share(DIGITS),
            share(SYMBOLS), share(b" \t\r\n"), share(b"!?"), share(b"|<>{}[]"), len(set(words)) / count,
            common[0][1] / count if common else 0.0, len(set(lines)) / (len(lines) or 1), np.log1p(count / (len(lines) or 1)),
            float(data.rstrip()[-1:] in (b".", b"!", b"?"))]


N_STATISTICS = len(structure(b"", []))


def features(text: str | None) -> np.ndarray:
    """Statistics, then word counts on a log scale with a norm of 1."""
    data = (text or "").encode()
    words = data.split()
    columns = np.fromiter(map(crc32, data.lower().split()), np.uint32, len(words)) % WORD_COLUMNS
    counts = np.log1p(np.bincount(columns, minlength=WORD_COLUMNS))
    return np.concatenate([structure(data, words), counts / (np.linalg.norm(counts) or 1)]).astype(np.float32)


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = np.square(x @ self.factors).sum(axis=1) - np.square(x) @ np.square(self.factors).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        logits = self.logits((rows - self.mean) / self.scale)
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, rank: int = 8, epochs: int = 25, batch: int = 64, rate: float = 0.01,
          penalty: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit the machine to 0/1 labels by Adam on the log loss.  Without rows every score is one half."""
    width = WORD_COLUMNS + N_STATISTICS
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    random = np.random.default_rng(seed)
    model = QualityModel(0.0, np.zeros(width, np.float32), random.normal(0, 0.01, (width, rank)).astype(np.float32), mean, scale)
    if not len(rows):
        model.factors[:] = 0
        return model
    mean[:N_STATISTICS] = rows[:, :N_STATISTICS].mean(axis=0)
    scale[:N_STATISTICS] = rows[:, :N_STATISTICS].std(axis=0) + 1e-3
    x = rows.copy()
    x[:, :N_STATISTICS] = (x[:, :N_STATISTICS] - mean[:N_STATISTICS]) / scale[:N_STATISTICS]
    values = [np.zeros(1, np.float32), model.weights, model.factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for part in np.split(order, range(batch, len(order), batch)):
            step += 1
            xs, model.bias = x[part], float(values[0][0])
            error = (1 / (1 + np.exp(-np.clip(model.logits(xs), -30, 30))) - labels[part]) / len(part)
            slopes = [error.sum(keepdims=True), error @ xs + penalty * model.weights,
                      xs.T @ (error[:, None] * (xs @ model.factors)) - (error @ np.square(xs))[:, None] * model.factors + penalty * model.factors]
            for value, slope, m, v in zip(values, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (np.square(slope) - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.bias = float(values[0][0])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: int = 3000) -> QualityModel:
    """Fit a model on at most ``learn_from`` labelled rows, chosen by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1; rows with a NULL in either are left out).
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(learn_from))
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most learn_from rows
             .select("label", F.pandas_udf(described, "binary")("text").alias("x")).limit(2 * learn_from).collect())
    rows = np.empty((len(found), WORD_COLUMNS + N_STATISTICS), np.float32)
    for row, described_text in zip(rows, found, strict=True):
        row[:] = np.frombuffer(described_text["x"], np.float16)
    return train(rows, np.array([r["label"] for r in found], np.float32))


def quality_score(spark: SparkSession, model: QualityModel) -> Callable:
    """A column function from text to the probability of good quality; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.score(np.array([features(t) for t in texts.iloc[i : i + 256]])) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return F.pandas_udf(score, "double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ids."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_quality(docs, corpus_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
