"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed subwords (runs of two to four bytes of
the lower-cased words, word edges included). The embeddings and the linear layer are trained
together by stochastic gradient descent on a bounded, balanced sample of labelled texts. One
part of the sample is kept out of training and calibrates the probabilities (by a temperature)
and the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import key_remainder, table

BUCKET_BITS = 18
BLOCK_BYTES = 1 << 19
UNKNOWN = "und"
_LETTERS_ONLY = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the text's subwords, a block of the text at a time."""
    letters = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
    if not letters:
        return
    data = np.frombuffer(b" " + letters + b" ", np.uint8)
    shift = np.uint32(32 - BUCKET_BITS)
    for start in range(0, len(data) - 2, BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + 3].astype(np.uint32)
        gram = block
        for size, mix in zip((2, 3, 4), _MIX):
            if len(block) < size:
                break
            gram = gram[:-1] | (block[size - 1 :] << np.uint32(8 * (size - 1)))
            yield (gram[:BLOCK_BYTES] * mix) >> shift


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket class scores (embedding times linear layer), and the calibration."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(text):
            total += self.scores[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return softmax((total / max(n, 1) + self.bias) / self.temperature)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence and whether the text is rejected."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        p = self.probabilities(text)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least_confidence)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def labelled_sample(labelled: DataFrame, key: str, text: str, label: str, per_language: int) -> pd.DataFrame:
    """Subword counts of at most ``per_language`` labelled texts of each language.

    The texts are chosen by a hash of their key, so the sample does not depend on row order.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    chosen = (
        labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
        .select(key, label)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= per_language)
        .select(F.col(key).alias("_key"), F.col("_rank").alias("rank"))
    )
    texts = labelled.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.col(label).alias("language"), "rank", F.col(text).alias("text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [count_buckets(t) for t in batch["text"]]
            yield pd.DataFrame({
                "language": batch["language"], "rank": batch["rank"],
                "buckets": [c[0] for c in counted], "counts": [c[1] for c in counted],
            })

    schema = "language string, rank int, buckets array<int>, counts array<int>"
    return texts.mapInPandas(count, schema).toPandas().sort_values(["rank", "language"], ignore_index=True)


def count_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.zeros(0, np.int32), np.zeros(0, np.int32)
    for block in subword_buckets(text):
        merged = np.concatenate([buckets, block.astype(np.int32)])
        weights = np.concatenate([counts, np.ones(len(block), np.int32)])
        buckets, place = np.unique(merged, return_inverse=True)
        counts = np.bincount(place, weights).astype(np.int32)
    return buckets, counts


def train(sample: pd.DataFrame, width: int = 12, epochs: int = 12, rate: float = 4.0,
          max_rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the sample and calibrate on the rest.

    ``max_rejected`` is the share of calibration texts that the rejection may cost. A text that is
    more likely in its language than in all others together is never rejected; one whose subwords
    are all unknown always is when there is more than one language.
    """
    sample = sample[sample["counts"].map(len) > 0]
    languages = tuple(sorted(sample["language"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((1, 0)), np.zeros(0), 1.0, 0.0)
    random = np.random.default_rng(seed)
    embedding = np.zeros((1 << BUCKET_BITS, width), np.float32)
    layer = random.normal(0, 1, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    target = sample["language"].map(languages.index).to_numpy()
    texts = [(np.asarray(b), (np.asarray(c) / np.sum(c)).astype(np.float32))
             for b, c in zip(sample["buckets"], sample["counts"])]
    held = sample["rank"].to_numpy() % 5 == 0
    trained = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(trained):
            buckets, share = texts[i]
            average = share @ embedding[buckets]
            error = softmax(average @ layer + bias)
            error[target[i]] -= 1
            embedding[buckets] -= step * share[:, None] * (layer @ error) * np.float32(10)
            layer -= np.float32(0.02 * step) * np.outer(average, error)
            bias -= np.float32(0.002 * step) * error
    scores = embedding @ layer
    check = np.flatnonzero(held) if held.any() else trained
    logits = np.array([texts[i][1] @ scores[texts[i][0]] + bias for i in check], np.float64)
    right = (np.arange(len(check)), target[check])
    temperature = min(np.geomspace(0.1, 10, 60), key=lambda t: -np.log(softmax(logits / t)[right] + 1e-12).sum())
    confidence = softmax(logits / temperature).max(axis=1)
    nothing_known = softmax(bias / temperature).max() + 0.02 if len(languages) > 1 else 0.0
    least = max(min(float(np.quantile(confidence, max_rejected, method="lower")), 0.5), float(nothing_known))
    return LanguageModel(languages, scores, bias.astype(np.float64), float(temperature), least)


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       per_language: int = 400) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts of each language."""
    return train(labelled_sample(labelled, key, text, label, per_language))


def language_of(model: LanguageModel) -> Callable[[str], Column]:
    """A function of a text column giving ``struct<language, confidence, rejected>``.

    Null texts and texts without a letter are ``und`` with confidence 0 and are rejected; so is
    every text when the model has seen no labelled row.
    """
    @F.pandas_udf("language string, confidence double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [model.identify(t) for t in texts]
        return pd.DataFrame(found, columns=["language", "confidence", "rejected"])

    return identify


def document_model(documents: DataFrame) -> LanguageModel:
    """The model learned from the documents outside the held-out fifth."""
    return fit_language_model(documents.where(key_remainder("doc_id", 5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with its calibrated confidence and rejection."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    identify = language_of(document_model(documents))
    return documents.select(
        "doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), identify("text").alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
             F.col("found.confidence").alias("score"), F.col("found.rejected").alias("rejected"))
