"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is described by its letter trigrams and by how soon its words recur.
Labelled texts span a space of a few latent dimensions.  Their vectors go to
every task, which compares each document with all of them exactly, block by
block, and lets the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import hashed_words
from panelkit.session import ship_package

TRIGRAMS, RECURRENCES = 2048, 24
#: The part of a text's description that word recurrence makes up.
RECURRENCE_WEIGHT = 0.3


def describe(texts: pa.Array) -> np.ndarray:
    """One row per text: root frequencies of hashed byte trigrams and of distances between equal words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    out = np.zeros((len(texts), TRIGRAMS + RECURRENCES), dtype=np.float32)
    for row, words, _, _ in hashed_words(texts):
        raw = np.frombuffer(texts[row].as_buffer(), dtype=np.uint8) if len(words) else np.empty(0, np.uint8)
        grams = np.zeros(TRIGRAMS, dtype=np.int64)
        for start in range(0, len(raw) - 2, 1 << 20):
            data = raw[start:start + (1 << 20) + 2].astype(np.uint32)
            code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
            grams += np.bincount((code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(21), minlength=TRIGRAMS)
        out[row, :TRIGRAMS] = np.sqrt(grams * (1 - RECURRENCE_WEIGHT) / max(grams.sum(), 1))
        if len(words):
            order = np.argsort(words, kind="stable")
            again = words[order[1:]] == words[order[:-1]]
            distance = np.bincount(np.log2(np.diff(order)[again]).astype(np.int64), minlength=RECURRENCES)[:RECURRENCES]
            distance[-1] = len(words) - again.sum()
            out[row, TRIGRAMS:] = np.sqrt(distance * RECURRENCE_WEIGHT / len(words))
    return out


@dataclass
class NeighbourModel:
    """Labelled vectors and the projection that makes them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    #: The score of a text without words, which resembles nothing: the mean label.
    usual: float

    def project(self, described: np.ndarray) -> np.ndarray:
        latent = (described * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, described: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest neighbours."""
        out = np.full(len(described), self.usual)
        if not len(self.labels):
            return out
        for start in range(0, len(described), 512):
            part = described[start:start + 512]
            similar = self.project(part) @ self.vectors.T
            near = np.argpartition(-similar, self.neighbours - 1, axis=1)[:, :self.neighbours]
            # Only what a neighbour has beyond the farthest one's similarity sets it apart.
            weight = np.maximum(np.take_along_axis(similar, near, axis=1), 0) ** 8 + 1e-9
            out[start:start + 512] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.where(described.any(axis=1), np.clip(out, 0, 1), self.usual)


def fit(described: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15) -> NeighbourModel:
    """Find the latent axes of labelled descriptions by subspace iteration."""
    document_share = (described > 0).mean(axis=0)
    weights = np.log((1 + len(described)) / (1 + document_share * len(described))).astype(np.float32) + 1
    weighted = described * weights
    random = np.random.default_rng(7).normal(size=(weighted.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(4):
        random, _ = np.linalg.qr(weighted.T @ (weighted @ random))
    _, _, axes = np.linalg.svd(weighted @ random, full_matrices=False)
    axes = (random @ axes.T)[:, :dimensions].astype(np.float32)
    model = NeighbourModel(weights, axes, np.empty(0), labels.astype(np.float32), min(neighbours, len(labels)), float(labels.mean()))
    model.vectors = model.project(described)
    return model


def _describe_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([row.tobytes() for row in describe(part.column(1))], pa.binary())], ["label", "described"])


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = 4000) -> NeighbourModel:
    """Learn from labelled documents; ``labels`` has ``doc_id`` and a 0/1 label.

    At most ``sample`` labelled rows, spread by a hash of their ids, are used:
    they are the vectors sent to every task, 17 kB each while the model is
    fitted and 200 bytes afterwards.  Rows without a label or text are skipped;
    if none is left, every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_describe_rows, "label int, described binary").toArrow())
    if not rows.num_rows:
        none = np.empty((0, 1), dtype=np.float32)
        return NeighbourModel(none, none, none, none[:, 0], 0, 0.5)
    described = np.frombuffer(b"".join(rows.column("described").to_pylist()), dtype=np.float32)
    return fit(described.reshape(rows.num_rows, -1), rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds a score from 0 to 1, higher for likelier good quality, replacing a column of that name.

    Only the text counts.  Texts without words, null ones included, get the mean
    label of the texts learned from.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                scores = sent.value.score(describe(part.column(part.schema.get_field_index(text_col))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, score_col])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, {score_col} double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the third that is kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; held-out labels are never learned."""
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
