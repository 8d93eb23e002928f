"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models give each word of a text (lower-cased letters) a probability. A word's own count in the
class is discounted, by more the rarer it is, and what the discounts free goes to a lower order that
the classes share: in how many texts the word occurs at all. A word that few toxic texts know is therefore
about as likely in both, while a word that many of them use and ordinary ones don't is far likelier in the
toxic model, in whatever language. A text is judged by the ratio of its two log-likelihoods per word, over
the words for which it is above ``MARGIN``: all others only tell languages and topics apart. A logistic
curve fitted on texts that were not counted turns this into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import key_remainder, table, written
from stationlake.operators.lookup import lookup_join

MARGIN = 2.0
LEAST_COUNT = 2
BLOCK_BYTES = 1 << 20
TOXIC_FROM = 0.7
LABEL_BROADCAST_ROWS = 1_000_000
_LETTERS_ONLY = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The text's words, a block of the text at a time."""
    letters = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY)
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + BLOCK_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def toxic_excess(text: str | None, ratios: dict[bytes, float]) -> float:
    """Log-likelihood ratio above the margin, per word of the text (no word: 0)."""
    total, n = 0.0, 0
    for words in word_blocks(text):
        total, n = total + sum(map(ratios.get, filter(ratios.__contains__, words))), n + len(words)
    return total / max(n, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """What each telling word adds to the ratio, and the fitted logistic curve."""

    ratios: dict[bytes, float]
    curve: tuple[float, float]

    def score(self, text: str | None) -> float:
        position = self.curve[0] + self.curve[1] * toxic_excess(text, self.ratios)
        return float(1 / (1 + np.exp(-np.clip(position, -30, 30))))


def word_counts(labelled: DataFrame) -> DataFrame:
    """``(word, apart, toxic, ordinary, texts)``: occurrences by class and texts that hold the word.

    Counts are merged per batch before the shuffle; the table grows with the labelled texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for apart, rows in batch.groupby("apart"):
                times, texts = (Counter(), Counter()), Counter()
                for text, label in zip(rows["text"], rows["label"]):
                    own = Counter()
                    for words in word_blocks(text):
                        own.update(words)
                    times[label].update(own)
                    texts.update(own.keys())
                yield pd.DataFrame({"word": list(texts), "apart": apart, "toxic": [times[1][w] for w in texts],
                                    "ordinary": [times[0][w] for w in texts], "texts": list(texts.values())})

    partial = labelled.mapInPandas(count, "word binary, apart boolean, toxic long, ordinary long, texts long")
    return partial.groupBy("word", "apart").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "texts")])


def telling_words(counts: DataFrame) -> dict[bytes, float]:
    """Words whose log-likelihood ratio is above the margin, with the excess."""
    classes = ("toxic", "ordinary")
    words = counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in (*classes, "texts")])
    held = words.agg(F.sum("texts").alias("texts"), F.count("*").alias("kinds"), *[
        F.sum(c).alias(c) for c in classes], *[
        F.count_if(F.col(c) == n if n < 3 else F.col(c) >= 3).alias(f"{c}{n}") for c in classes for n in (1, 2, 3)], *[
        F.count_if(F.col(c) == n).alias(f"{c}_{n}") for c in classes for n in (3, 4)]).first()
    if not held["toxic"] or not held["ordinary"]:
        return {}
    shared = (F.col("texts") + 0.5) / (held["texts"] + 0.5 * held["kinds"])
    likelihood = []
    for c in classes:
        discounts = estimated_discounts(held[f"{c}1"], held[f"{c}2"], held[f"{c}_3"], held[f"{c}_4"])
        freed = sum(d * held[f"{c}{n}"] for n, d in enumerate(discounts, 1))
        own = F.col(c) - F.when(F.col(c) == 0, 0.0).when(F.col(c) == 1, discounts[0]).when(
            F.col(c) == 2, discounts[1]).otherwise(discounts[2])
        likelihood.append((own + freed * shared) / held[c])
    excess = F.log(likelihood[0] / likelihood[1]) - MARGIN
    rows = words.where(F.col("toxic") >= LEAST_COUNT).select("word", excess.alias("excess")).where("excess > 0").toPandas()
    return {bytes(word): value for word, value in zip(rows["word"], rows["excess"])}


def estimated_discounts(once: int, twice: int, thrice: int, four_times: int) -> tuple[float, float, float]:
    """What to take off a count of 1, 2 and more, from how many words occur once to four times."""
    if not (once and twice and thrice):
        return 0.75, 0.75, 0.75
    scale = once / (once + 2 * twice)
    found = (1 - 2 * scale * twice / once, 2 - 3 * scale * thrice / twice, 3 - 4 * scale * four_times / thrice)
    return tuple(float(np.clip(d, 0.05, n - 0.05)) for n, d in enumerate(found, 1))


def fit_curve(excess: np.ndarray, toxic: np.ndarray, ridge: float = 1e-4) -> tuple[float, float]:
    """Logistic regression by Newton's method; without both classes every score is 0."""
    spread = float(excess.std()) if len(excess) else 0.0
    if len(set(toxic)) < 2 or not spread:
        return -30.0, 0.0
    x = np.column_stack([np.ones(len(excess)), excess / spread])
    penalty, w = np.diag([1e-6, 1.0]) * ridge * len(x), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1] / spread)


def fit_toxicity_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                       curve_rows: int = 20_000) -> ToxicityModel:
    """Count the labelled texts; the curve is fitted on a fifth of them with the counts of the others.

    Rows with a null label are left out. At most ``curve_rows`` texts, chosen by a hash of their
    key, shape the curve; the final counts cover all texts, however many there are.
    """
    hashed = F.xxhash64(F.col(key))
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), hashed.alias("h"),
        (F.pmod(hashed, F.lit(5)) == 0).alias("apart"))
    counts = written(word_counts(rows.select("text", "label", "apart")), "word-counts")
    ratios = telling_words(counts.where("NOT apart"))

    @F.pandas_udf("double")
    def excess(texts: pd.Series) -> pd.Series:
        return pd.Series([toxic_excess(t, ratios) for t in texts], dtype="float64")

    chosen = rows.where("apart").select("h", excess("text").alias("excess"), F.col("label").cast("double").alias("y"))
    shaped = chosen.orderBy("h", "excess", "y").limit(curve_rows).toPandas()
    return ToxicityModel(telling_words(counts), fit_curve(shaped["excess"].to_numpy(), shaped["y"].to_numpy()))


def toxicity_of(model: ToxicityModel) -> Callable[[str], Column]:
    """A function of a text column giving the probability that the text is toxic.

    Null and empty texts are scored as texts without words.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def document_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labelled documents outside the held-out third."""
    learned = key_remainder("doc_id", 3) != 1
    return fit_toxicity_model(lookup_join(
        documents.where(learned).select("doc_id", "text"), labels.where(learned).select("doc_id", "toxic"),
        ["doc_id"], "inner", LABEL_BROADCAST_ROWS))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = table(spark, data_dir, "documents")
    score = toxicity_of(document_model(documents, table(spark, data_dir, "labels")))
    return documents.select(
        "doc_id", (key_remainder("doc_id", 3) == 1).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
