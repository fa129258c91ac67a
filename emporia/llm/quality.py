"""A quality classifier that asks which examples help to compress a text.

Two zstandard dictionaries are trained, one on good and one on bad labelled texts.  A text's
pieces are compressed with both; the difference of the sizes, in proportion to the larger, says
which examples it resembles, and a logistic curve turns that into the probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.frames import text_bytes, unused

#: Labelled rows of each class that a model is fitted on, at most.
SAMPLE_ROWS = 2000
#: Bytes compressed at a time, so that a dictionary matters alike in short and long texts.
PIECE_BYTES = 512
DICTIONARY_BYTES = 32 << 10


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good texts, and the logistic curve's slope and intercept."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                         write_content_size=False, write_dict_id=False) for d in self.dictionaries]

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * difference + self.intercept)))


def pieces(text: bytes) -> list[bytes]:
    return [text[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def size_difference(text_pieces: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> float:
    """How much smaller the good dictionary makes a text than the bad one: between -1 and 1, and
    zero for an empty text."""
    bad, good = (sum(len(c.compress(p)) for p in text_pieces) for c in compressors)
    return (bad - good) / max(bad, good, 1)


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary themselves
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method; a slight penalty keeps them finite."""
    features, found = np.c_[x, np.ones(len(x))], np.zeros(2)
    penalty = np.diag([1e-3, 1e-3]) * max(weight.sum(), 1)/ 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - penalty @ found
        step = np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + penalty, gradient)
        found = found + np.clip(step, -5, 5)
    return float(found[0]), float(found[1])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality") -> QualityModel:
    """A model of ``labels`` (``id_column`` and ``label_column``, 1 for good and 0 for bad texts).

    At most ``SAMPLE_ROWS`` rows of each class, chosen by a hash of the id, are fetched with
    their whole texts.  Two thirds of them make the dictionaries, the rest
    the curve, weighted so that the classes count as they do among all labels.  Other labels and
    labels without a text are passed over; without any good or bad text all scores lean to the other
    class.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column), F.col(label_column).cast("int").alias("good"))
    totals = dict(known.groupBy("good").count().collect())
    order = F.xxhash64(id_column)
    chosen = [known.where(F.col("good") == k).orderBy(order, id_column).limit(SAMPLE_ROWS) for k in (0, 1)]
    text = unused(docs, "sample")[0]
    rows = (docs.select(id_column, text_bytes(text_column).alias(text))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), id_column)
            .select("good", F.col(text).alias("text"), (F.pmod(F.xxhash64(id_column, F.lit("curve")), F.lit(3)) == 0).alias("curve"))
            .toPandas())
    good, curve = rows["good"].to_numpy(int), rows["curve"].to_numpy(bool)
    texts = [pieces(bytes(text)) for text in rows["text"]]
    model = QualityModel(tuple(_dictionary([p for t, g, c in zip(texts, good, curve) if g == k and not c for p in t])
                               for k in (0, 1)), 0.0, 0.0)
    compressors = model.compressors()
    difference = np.array([size_difference(t, compressors) for t, c in zip(texts, curve) if c])
    good = good[curve]
    sampled = np.bincount(good, minlength=2)
    weight = np.array([totals.get(k, 0) / max(sampled[k], 1) for k in (0, 1)])[good]
    return QualityModel(model.dictionaries, *_logistic(difference, good, weight))


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.  A null text counts as empty; empty
    texts have the score of a text that both dictionaries compress alike."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        compressors = model.compressors()
        return pa.array(model.probability(np.array([size_difference(pieces(t.as_py()), compressors) for t in texts])))

    return docs.withColumn(score_column, score(text_bytes(text_column)))
