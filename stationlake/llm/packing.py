"""Packing tokenised documents into training sequences of a fixed capacity.

A document is tokenised, closed with an end token and, only if it is longer than a sequence, cut
into pieces of full length. The pieces are packed by their histogram of lengths, which has at
most one entry per length however many documents there are:

1. Pieces over a third of the capacity: at most two share a sequence, so they are matched
   greedily, each of the longest with the longest partner that fits beside it.
2. Shorter pieces, longest first, go where they leave the smallest gap (best fit).

The plan is a short list of runs ("the next n pieces of this length fill these sequences from
this offset on"). Every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

END_ID = 0
CAPACITY = 2048
CACHED_WORDS = 1_000_000
RANKED_ROWS = 500_000
TOKENIZER_FILE = "word_bpe_49k.json"


class WordEncoder:
    """Token ids of whole texts, as little-endian bytes, for tokenizers that never join over a blank.

    Each distinct word is tokenised once and remembered. Plain words are remembered in lower case
    without the stops and commas behind them, which this tokenizer always splits off, and need none
    of its other splitting rules.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn({word for words in split for word in words}.difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def learn(self, words: set[str]) -> None:
        stems = {word: plain_stem(word) for word in words}
        plain = list({stem for stem in stems.values() if stem}.difference(self.known))
        for start in range(0, len(plain), 2_000):
            part = plain[start : start + 2_000]
            found = self.plain.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            edges = (4 * np.searchsorted(np.array(found.word_ids), np.arange(len(part) + 1))).tolist()
            self.known.update(zip(part, [ids[a:b] for a, b in zip(edges, edges[1:])]))
        composed = [(word, stem, word[len(stem):]) for word, stem in stems.items() if not stem or word != stem]
        rest = list({tail for _, _, tail in composed}.difference(self.known))
        for text, found in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self.known[text] = np.array(found.ids, "<u4").tobytes()
        known = self.known
        known.update({word: known[stem] + known[tail] for word, stem, tail in composed if stem})


def plain_stem(word: str) -> str:
    """The word without final stops and commas, in lower case; empty unless it is all Latin letters."""
    stem = word.rstrip(".,").lower()
    return stem if stem.isalpha() and (stem.isascii() or max(stem) < "\u0250") else ""


def tokenized_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: key, piece, start, length, ids_crc32 and, on request, ids.

    A null text counts as empty: one piece that holds the end token alone. ``tokenizer`` is the
    path of a tokenizer file that every executor can open.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                rows = []
                for owner, ids in zip(part["key"], encoder.encode(part["text"])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[at : at + 4 * capacity]
                        rows.append((owner, piece, at // 4, len(held) // 4, zlib.crc32(held),
                                     *([np.frombuffer(held, "<u4").astype("i4")] if with_ids else [])))
                yield pd.DataFrame(rows, columns=names)

    names = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(cut, schema)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, first sequence, pieces per sequence, offset)`` that pack the histogram."""
    left = {n: c for n, c in histogram.items() if c > 0}
    ranks = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(length: int, first: int, bins: int, each: int, gap: int) -> None:
        runs.append((length, ranks[length], first, each, capacity - gap))
        ranks[length] += bins * each
        left[length] -= bins * each
        gaps.setdefault(gap - each * length, []).append((first, bins))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= capacity - length and left[n] > (n == length)), None)
            if partner is None:
                bins, each = left[length], 1
            elif partner == length:
                bins, each = left[length] // 2, 2
            else:
                bins, each = min(left[length], left[partner]), 1
            put(length, sequences, bins, each, capacity)
            if partner not in (None, length):
                gaps[capacity - length].pop()
                put(partner, sequences, bins, 1, capacity - length)
            sequences += bins
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, held in gaps.items() if g >= length and held), default=None)
            if gap is None:
                each = capacity // length
                gap, first, bins = capacity, sequences, max(1, left[length] // each)
                sequences += bins
            else:
                first, bins = gaps[gap].pop()
                each = gap // length
            each = min(each, left[length])
            used = min(bins, left[length] // each)
            if used < bins:
                gaps.setdefault(gap, []).append((first + used, bins - used))
            put(length, first, used, each, gap)
    return runs


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, filling each sequence from 0 without gaps.

    ``order`` names columns that identify a piece; ``length`` must lie between 1 and ``capacity``.
    Ranks are counted in slices of the pieces of one length, so a length that many pieces share
    is spread over tasks. ``pieces`` is read twice and should be a stored table.
    """
    slices = max(1, pieces.count() // RANKED_ROWS) * 8
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = pieces.groupBy("length", "_slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(histogram, capacity)), np.int64).reshape(-1, 5)
    rank_bits = 44
    run_starts = (runs[:, 0] << rank_bits) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def locate(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        run = runs[np.searchsorted(run_starts, (length << rank_bits) + rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length})

    within = Window.partitionBy("length", "_slice").orderBy(*order)
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_slice"])
    return ranked.withColumn("_at", locate("length", F.col("_rank") + F.col("_before"))).select(
        *[c for c in pieces.columns if c != "_slice"], "_at.sequence_id", "_at.offset")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    pieces = written(tokenized_pieces(documents, tokenizer or tokenizer_path()), "pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as the method finds."""
    return pack_documents(table(spark, data_dir, "documents"))
