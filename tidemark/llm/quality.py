"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

Texts are described by hashed character trigrams, by trigrams of character kinds,
and by how often a word repeats the one before it. A singular value decomposition
of labelled texts gives the latent space. Their vectors are broadcast, and each
text is compared with all of them, a block of texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_size, utf8

TRIGRAMS, KINDS = 1024, 256
_KIND = np.arange(256, dtype=np.uint32)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


def _trigrams(codes: np.ndarray, size: int) -> np.ndarray:
    """Square roots of the shares of hashed trigrams."""
    if len(codes) < 3:
        return np.zeros(size, np.float32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    mixed = mixed * np.uint32(0xC2B2AE3D) >> np.uint32(16)
    return np.sqrt(np.bincount(mixed % np.uint32(size), minlength=size) / len(mixed), dtype=np.float32)


def features(text: bytes) -> np.ndarray:
    """A vector of fixed length for the whole text; all zeros but the last entry for an empty one."""
    codes = np.frombuffer(text, np.uint8)
    words = text.split()
    repeats = sum(map(bytes.__eq__, words, words[1:])) / len(words) if words else 0.0
    parts = [_trigrams(codes.astype(np.uint32), TRIGRAMS), _trigrams(_KIND[codes], KINDS), [repeats**0.5, not words]]
    return np.concatenate(parts).astype(np.float32)


@dataclass
class NeighbourVote:
    """Labelled vectors and the projection into their space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, rank: int = 48, neighbours: int = 15) -> NeighbourVote:
        values, basis = np.linalg.eigh(rows.T @ rows)
        projection = basis[:, np.argsort(-values)[:rank]].astype(np.float32)
        model = cls(projection, np.zeros((0, rank), np.float32), labels.astype(np.float32), neighbours)
        model.vectors = model.place(rows)
        return model

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        placed = rows @ self.projection
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled vectors."""
        similar = self.place(rows) @ self.vectors.T
        k = min(self.neighbours, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6)
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = 4000,
) -> NeighbourVote | None:
    """Learn from about ``sample`` labelled documents, chosen by a hash of their ids.

    ``usable`` says which ids may be learned from. Rows without id or label are left
    out. Without any labelled text the result is None.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["id"])
    if usable is not None:
        known = known.where(usable)
    total = known.count()
    if not total:
        return None
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(total)) < sample)

    def run(batches):
        for batch in batches:
            rows = [features(text.as_py()).astype(np.float16).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "features"])

    found = (
        docs.select(F.col(doc_id).alias("id"), utf8(text).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("label", "text")
        .mapInArrow(run, "label double, features binary")
        .toArrow()
    )
    if not found.num_rows:
        return None
    rows = np.frombuffer(b"".join(found["features"].to_pylist()), np.float16).reshape(found.num_rows, -1)
    return NeighbourVote.fit(rows.astype(np.float32), found["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: NeighbourVote | None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per input row: doc_id and score, 0 to 1. Without a model every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = []
            for block in by_size((text.as_py() for text in batch.column(1)), lambda text: 1, 256):
                rows = np.stack([features(text) for text in block])
                scores.append(shared.value.score(rows) if shared.value else np.full(len(block), 0.5))
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(scores).astype(np.float64))], ["doc_id", "score"]
                )

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, score double")


def keep_good(
    docs: DataFrame, model: NeighbourVote | None, least: float, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the rows that score under ``least``; all columns stay. Without a model all rows stay."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        blocks = [np.stack([features(text) for text in block]) for block in by_size(texts, lambda text: 1, 256)]
        return pd.Series(np.concatenate([shared.value.score(rows) for rows in blocks]) if blocks else [], dtype="float64")

    return docs.where(score(utf8(text)) >= least)
