"""Finding benchmark questions and answers inside documents.

Both sides are reduced to their words: A-Z in lower case, every ASCII character that is no letter
or digit a separator. Each run of ``window`` consecutive words of a benchmark item is a pattern
(an item with fewer words is one pattern). An Aho-Corasick automaton holds the patterns and reads
each document once; matches are mapped back to words and to character spans of the original text.
A large benchmark is searched for in blocks whose patterns every task can hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

WINDOW = 10
#: Most bytes of patterns in one automaton, about.
BLOCK_BYTES = 10_000_000
PIECE_WORDS = 1_000
#: Bytes to normalised bytes: lower-case letters, digits and bytes of non-ASCII characters stay.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """The text's normalised words as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def patterns(items: list[tuple[object, str | None]], window: int = WINDOW) -> dict[str, tuple[int, list]]:
    """Every pattern (blank before and after each word) with its length in words and its items' ids.

    An item without words has no pattern. Rows that repeat an id add to the same item; text of a
    row without an id still counts as benchmark text but names no item.
    """
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = normal_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            key = (b" " + b" ".join(words[start : start + size]) + b" ").decode("latin-1")
            found.setdefault(key, (size, set()))[1].update(() if item is None else (item,))
    return {key: (size, sorted(ids)) for key, (size, ids) in found.items()}


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[int, dict[str, tuple[int, list]]]]:
    """Number of blocks and the patterns of each; at least one block, which may be empty.

    Long items are cut into pieces that overlap by ``window - 1`` words, so no pattern is lost.
    """
    step = max(PIECE_WORDS, window)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = normal_words(text)
                starts = range(0, max(len(words) - window + 1, 1), step) if words else ()
                pieces = [b" ".join(words[at : at + step + window - 1]).decode("utf-8") for at in starts]
                yield pd.DataFrame({"item_id": [item] * len(pieces), "text": pieces}, dtype=object)

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    pieces = written(items.mapInPandas(cut, "item_id string, text string"), "benchmark-pieces")
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size * window // BLOCK_BYTES))
    for block in range(blocks):
        chosen = pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield blocks, patterns([tuple(r) for r in chosen.collect()], window)


class PassageFinder:
    """The automaton over all patterns."""

    def __init__(self, known: dict[str, tuple[int, list]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for key, value in known.items():
            self.automaton.add_word(key, value)
        if known:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list, list[dict]]:
        """Number of words, the matched items, and the matched runs: words ``first`` to ``last``, characters."""
        words = normal_words(text)
        if not len(self.automaton) or not words:
            return len(words), [], []
        joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
        matches = list(self.automaton.iter(joined))
        if not matches:
            return len(words), [], []
        ends = np.cumsum([len(w) + 1 for w in words])
        last = np.searchsorted(ends, [end for end, _ in matches])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, last - np.array([size for _, (size, _) in matches]) + 1, 1)
        np.add.at(change, last + 1, -1)
        hit = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        places = [m.span() for m in _WORD.finditer(text)]
        runs = [{"first": int(a), "last": int(b), "start": places[a][0], "end": places[b - 1][1]}
                for a, b in zip(edges[::2], edges[1::2])]
        return len(words), sorted({i for _, (_, ids) in matches for i in ids}), runs


#: SQL that joins runs which overlap or touch, in order; ``last`` is the word after a run.
JOINED_RUNS = """aggregate(array_sort(runs), slice(runs, 1, 0), (done, r) ->
    if(size(done) > 0 AND r.first <= element_at(done, -1).last,
       concat(slice(done, 1, size(done) - 1), array(named_struct(
           'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, r.last),
           'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end)))),
       concat(done, array(r))))"""


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """Per document: key, n_words, n_hit, items (ids found) and spans (characters of the original text).

    A null text has no words. A document without a match has empty lists. With several blocks the
    documents are numbered and written once, and what each block finds is joined per document.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("row"))
    found = []
    for blocks, known in benchmark_blocks(benchmark, window):
        if blocks > 1 and not found:
            rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        part = rows.mapInPandas(searching(known), f"""row long, key {kind}, n_words long, items array<string>,
            runs array<struct<first:int,last:int,start:int,end:int>>""")
        found.append(written(part, "passages") if blocks > 1 else part)
    result = found[0]
    if len(found) > 1:
        for part in found[1:]:
            result = result.union(part)
        result = result.groupBy("row").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.flatten(F.collect_list("runs")).alias("runs")).withColumn("runs", F.expr(JOINED_RUNS))
    return result.select(
        F.col("key").alias(key), "n_words",
        F.expr("aggregate(runs, 0L, (n, r) -> n + r.last - r.first)").alias("n_hit"), "items",
        F.expr("transform(runs, r -> struct(r.start AS start, r.end AS end))").alias("spans"))


def searching(known: dict[str, tuple[int, list]]):
    """A function over batches of ``(row, key, text)`` that finds the patterns ``known``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(known)
        for batch in batches:
            found = [finder.find(t) for t in batch["text"]]
            yield pd.DataFrame({"row": batch["row"], "key": batch["key"], **{
                name: [f[i] for f in found] for i, name in enumerate(("n_words", "items", "runs"))}})

    return search


def without_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage; each block drops its own before the next one searches."""
    for block, (blocks, known) in enumerate(benchmark_blocks(benchmark, window), 1):
        documents = documents.where(~contamination_of(known)(text))
        if block < blocks:
            documents = written(documents, "decontaminated")
    return documents


def contamination_of(known: dict[str, tuple[int, list]]):
    """A function of a text column telling whether it holds one of the patterns ``known``."""

    @F.pandas_udf("boolean")
    def contaminated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(known)
        for texts in batches:
            yield pd.Series([len(finder.find(t)[2]) > 0 for t in texts], dtype="bool")

    return contaminated


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
