"""Toxicity of texts from the character n-grams of their words.

A word's n-grams point into a table of vectors; their average over a text goes
into a softmax over two classes. N-grams found in few texts count more in the
average, so that a few words still show in a long text. Vectors and softmax are
learned together, so a misspelt or newly built word is known by the n-grams it
shares with others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.code_path import send_package
from cartwise.llm.record_batches import small

GRAMS = (3, 4, 5, 6)
TABLE_BITS = 18
MIN_TEXTS = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(text: bytes) -> np.ndarray:
    """Table rows of all n-grams of a text's lower-case words; a space marks where a word begins or ends."""
    words = b" ".join([b"", *text.lower().split(), b""])
    codes = np.frombuffer(words, dtype=np.uint8).astype(np.uint64)
    spaces = np.cumsum(codes == 32)
    out, rolling = [], codes.copy()
    for n in range(2, GRAMS[-1] + 1):
        if len(codes) < n:
            break
        rolling = rolling[: len(codes) - n + 1] * np.uint64(257) + codes[n - 1 :]
        if n in GRAMS:
            # no space inside, though one may stand at either end
            inside = spaces[n - 2 : len(codes) - 1] - spaces[: len(codes) - n + 1]
            out.append(((rolling + np.uint64(n)) * _MULTIPLIER >> np.uint64(64 - TABLE_BITS))[inside == 0])
    return np.concatenate([np.empty(0, np.int64), *(o.astype(np.int64) for o in out)])


@dataclass
class ToxicityModel:
    """The learned softmax folded into the vectors: two numbers per table row, and a bias.

    ``weights`` are summed over a text and divided by the sum of ``rarity``,
    which is 0 for n-grams that training did not keep.
    """

    weights: np.ndarray
    rarity: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        total, norm = 0.0, 0.0
        # n-grams never reach over white space, so a long text can be read piece by piece
        for start, stop in pieces(text):
            rows = gram_buckets(text[start:stop])
            total += float(self.weights[rows].sum(dtype=np.float64))
            norm += float(self.rarity[rows].sum(dtype=np.float64))
        logit = total / max(norm, 1e-9) + self.bias
        return float(1 / (1 + np.exp(-np.clip(logit, -60, 60))))


def pieces(text: bytes, size: int = 1_000_000) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        stop = start + size
        while stop < len(text) and text[stop] > 32:
            stop += 1
        yield start, min(stop, len(text))
        start = stop


def train(texts: list[bytes], labels: np.ndarray, dims: int = 4, seed: int = 7) -> ToxicityModel:
    """Vectors and softmax learned jointly; the rarer class weighs up to three times as much.

    Steps shrink as gradients add up. All vectors share one such sum: with one
    for each row, chance n-grams would grow as fast as those that decide.

    With two classes only the difference of the softmax rows matters, so one
    row is kept. Averages are stretched by a constant, since a few words decide.
    Small samples are gone through more often, and n-grams of fewer than
    ``MIN_TEXTS`` texts are left out, since they would only tell those apart.
    """
    epochs = int(np.clip(64_000 // max(len(texts), 1), 16, 60))
    stretch, rate = 100.0, 0.1
    rng = np.random.default_rng(seed)
    found = [np.unique(gram_buckets(t), return_counts=True) for t in texts]
    texts_with = np.bincount(np.concatenate([np.empty(0, np.int64), *(rows for rows, _ in found)]), minlength=1 << TABLE_BITS)
    rarity = np.where(texts_with >= MIN_TEXTS, np.log(max(len(texts), 1) / np.maximum(texts_with, 1)), 0).astype(np.float32)
    bags = []
    for rows, n in found:
        known = rarity[rows] > 0
        rows, n = rows[known], n[known] * rarity[rows[known]]
        bags.append((rows.astype(np.int32), (n * (stretch / max(n.sum(), 1e-9))).astype(np.float32)))
    weight = np.where(labels == 1, np.clip((labels == 0).sum() / max((labels == 1).sum(), 1), 1, 3), 1)
    vectors = rng.normal(0, 0.05, (1 << TABLE_BITS, dims)).astype(np.float32)
    softmax = rng.normal(0, 0.3, dims).astype(np.float32)
    seen_vectors, seen_softmax, bias = 1e-6, np.full(dims, 1e-6, np.float32), 0.0
    order = np.array([i for i, (rows, _) in enumerate(bags) if len(rows)], dtype=np.int64)
    for _ in range(epochs if len(order) else 0):
        for batch in np.array_split(rng.permutation(order), -(-len(order) // 32)):
            rows, shares = (np.concatenate(part) for part in zip(*(bags[i] for i in batch)))
            sizes = np.array([len(bags[i][0]) for i in batch])
            averages = np.add.reduceat(vectors[rows] * shares[:, None], np.r_[0, np.cumsum(sizes)[:-1]], axis=0)
            chance = 1 / (1 + np.exp(-np.clip(averages @ softmax + bias, -60, 60)))
            error = ((chance - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            pull = np.bincount(rows, weights=shares * np.repeat(error, sizes), minlength=len(vectors)).astype(np.float32)
            touched = np.flatnonzero(pull)
            step = pull[touched, None] * softmax
            seen_vectors += float((step**2).sum())
            vectors[touched] -= step / np.sqrt(seen_vectors)
            step = averages.T @ error
            seen_softmax += step**2
            softmax -= rate * step / np.sqrt(seen_softmax)
            bias -= 0.3 * float(error.sum())
    return ToxicityModel((vectors @ softmax * stretch * rarity).astype(np.float32), rarity, float(bias))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Trains on all rows of ``labelled``, which the caller bounds, in one task.

    Rows without a label are left out; null texts are empty. Without rows the
    model gives 0.5.
    """
    send_package(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [t or b"" for t in batch.column(0).to_pylist()]
            labels += batch.column(1).to_pylist()
        model = train(texts, np.array(labels, dtype=np.int64))
        tables = [pa.array([table.tobytes()]) for table in (model.weights, model.rarity)]
        yield pa.RecordBatch.from_arrays([*tables, pa.array([model.bias])], ["weights", "rarity", "bias"])

    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label")
    )
    made = rows.coalesce(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(run, "weights binary, rarity binary, bias double")
    row = made.first()  # two tables of a fixed size
    return ToxicityModel(*(np.frombuffer(row[k], dtype=np.float32) for k in ("weights", "rarity")), row["bias"])


def with_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``; 1 is most toxic.

    Null and empty texts get what the bias alone says; repeated rows are scored each.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            scores = [shared.value.score(t or b"") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
