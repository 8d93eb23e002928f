"""Ranked lexical search: the documents that score highest for each item of a query table.

A document's score for an item adds up, over the item's terms, the term's weight times its impact in
the document. Impacts are folded into a sketch of ``PLACES`` coordinates: each holds the largest impact
of the terms hashed to it. Looking up an item's terms in the sketches therefore never gives less than
the score. Documents are rescored exactly in descending order of this bound, until it falls below
the last score that still counts.

Two passes read the documents: one gathers the statistics, one searches. Neither moves texts; a task
hands on only its own best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

BEST = 10
PLACES = 1024
CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 2_000
BLOCK_BYTES = 1 << 22
RESCORED = 32
_LAST = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Digits, letters and every byte of a non-ASCII character make up terms; A-Z become lower case.
_TERM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_BYTE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


_CODES = mixed((_BYTE + np.uint64(1)) * _STEP)


def term_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every term of a byte string."""
    inside = np.concatenate([[False], _TERM[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data) + 1, _STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers[:-1])])
    back = np.cumprod(np.full(len(data) + 1, _BACK))
    return start, mixed((sums[end] - sums[start]) * back[start] ^ (end - start).astype(np.uint64))


def counted_terms(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbouring texts at a time: the first and last row, then row, term and frequency, sorted by row and term."""
    first, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or row - first == CHUNK_ROWS or row == len(texts) - 1:
            yield first, row + 1, *frequencies(texts[first : row + 1], first)
            first, size = row + 1, 0


def frequencies(texts: list[bytes], first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and frequency; a very long text is read in pieces that end between terms."""
    rows, terms = [], []
    joined = b" ".join(texts)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    at = 0
    while at < len(joined):
        end = min(len(joined), at + 2 * CHUNK_BYTES)
        while end < len(joined) and _TERM[joined[end]]:
            end += 1
        start, term = term_hashes(np.frombuffer(joined, np.uint8, end - at, at))
        rows.append(np.searchsorted(begins, start + at, "right") - 1 + first)
        terms.append(term)
        at = end
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row, term = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])) if len(row) else order
    return row[new], term[new], np.diff(np.append(new, len(row)))


def places_in(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted array, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return at, sorted_values[at] == values


def term_statistics(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and how many documents hold each term of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for _, _, row, term, times in counted_terms(list(batch["text"])):
                at, known = places_in(vocabulary, term)
                held[:-2] += np.bincount(at[known], minlength=len(vocabulary))
                held[-2:] += len(np.unique(row)), times.sum()
        place = np.flatnonzero(held)
        yield pd.DataFrame({"place": place, "n": held[place]})

    sums = documents.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    held = np.zeros(len(vocabulary) + 2, np.int64)
    for row in sums.collect():
        held[row["place"]] = row["n"]
    return int(held[-2]), int(held[-1]), held[:-2]


def impacts(frequency: np.ndarray, terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Impact of a term by its frequency in a document and the document's number of terms."""
    length = 10 + 90 * terms * documents // max(all_terms, 1)
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * length)


def best_of_task(documents: DataFrame, item_terms: list[np.ndarray], best: int) -> DataFrame:
    """``(number, doc, score)``: each task's ``best`` documents for every item, given by its term hashes."""
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *item_terms]))
    with_terms, all_terms, holders = term_statistics(documents, vocabulary)
    weights = np.array([int(1000 * math.log((2 * with_terms + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    items = [np.searchsorted(vocabulary, t) for t in item_terms]
    lookup = np.zeros((PLACES, len(items)))
    for number, terms in enumerate(items):
        np.add.at(lookup[:, number], (vocabulary[terms] % np.uint64(PLACES)).astype(np.int64), weights[terms])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = [np.zeros(0, np.int64)] * len(items)
        found = [np.zeros(0, np.int64)] * len(items)
        least = np.ones(len(items))
        for batch in batches:
            doc = batch["doc"].to_numpy(np.int64)
            for first, last, row, term, times in counted_terms(list(batch["text"])):
                if not len(row):
                    continue
                row = row - first
                impact = impacts(times, np.bincount(row, times, last - first).astype(np.int64)[row], with_terms, all_terms)
                sketches = np.zeros((last - first, PLACES))
                np.maximum.at(sketches, (row, (term % np.uint64(PLACES)).astype(np.int64)), impact)
                bounds = sketches @ lookup
                at, known = places_in(vocabulary, term)
                keys, impact = row[known] * len(vocabulary) + at[known], impact[known]
                for number in np.flatnonzero(bounds.max(axis=0) >= least):
                    terms, bound = items[number], bounds[:, number]
                    falling = np.flatnonzero(bound >= least[number])
                    falling = falling[np.argsort(-bound[falling], kind="stable")]
                    while len(falling) and bound[falling[0]] >= least[number]:
                        chosen, falling = falling[:RESCORED], falling[RESCORED:]
                        place, held = places_in(keys, (chosen[:, None] * len(vocabulary) + terms).ravel())
                        exact = np.where(held, impact[place] if len(keys) else 0, 0).reshape(len(chosen), -1) @ weights[terms]
                        score = np.concatenate([scores[number], exact[exact > 0]])
                        docs = np.concatenate([found[number], doc[first:last][chosen][exact > 0]])
                        order = np.lexsort((docs, -score))[:best]
                        scores[number], found[number] = score[order], docs[order]
                        if len(order) == best:
                            least[number] = scores[number][-1]
        yield pd.DataFrame({"number": np.repeat(np.arange(len(items)), [len(s) for s in scores]),
                            "doc": np.concatenate([np.zeros(0, np.int64), *found]),
                            "score": np.concatenate([np.zeros(0, np.int64), *scores])})

    return documents.select("doc", "text").mapInPandas(search, "number long, doc long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", best: int = BEST) -> DataFrame:
    """``(item, rank, key, score)``: the ``best`` documents for each item, the highest score first.

    Equal scores are ordered by key, a null key last. Only scores above 0 count, so an item without
    a known term has no row. Rows that share an item id are one item with the terms of all of
    them. A null text has no terms. Repeated documents are ranked each. Items are searched in blocks
    of bounded size; each block reads ``documents`` twice.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("doc"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    asked = items.select(F.col(item).alias("item"), F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    results = []
    kind = asked.schema["item"].dataType.simpleString()
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        names = list(dict.fromkeys(held["item"].where(held["item"].notna(), None)))
        terms = {name: [np.zeros(0, np.uint64)] for name in names}
        for name, content in zip(held["item"].where(held["item"].notna(), None), held["text"]):
            terms[name].append(term_hashes(np.frombuffer(content, np.uint8))[1])
        found = best_of_task(rows, [np.unique(np.concatenate(terms[n])) for n in names], best)
        named = spark.createDataFrame(list(enumerate(names)), f"number long, item {kind}")
        results.append(written(found, "best-of-tasks").join(F.broadcast(named), "number"))
    if not results:
        results = [spark.createDataFrame([], f"number long, doc long, score long, item {kind}")]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item), "rank",
                         F.when(F.col("doc") < _LAST, F.col("doc")).alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
