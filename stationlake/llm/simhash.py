"""Near-duplicate groups by SimHash fingerprints, found with vantage-point trees.

Two fingerprints are linked when at most ``max_bits`` of their 64 bits differ. The bits are cut
into three bands; with at most four differing bits, at least one of the first two bands differs
in at most one bit or the third not at all, so a search of each band within that smaller radius
misses no pair. Each band has a tree of vantage points: a node sends fingerprints to its near or
its far side by their Hamming distance to the vantage point, and those just past the border to
both. By the triangle inequality every pair within the radius then shares a leaf, where whole
fingerprints are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.components import component_roots
from stationlake.llm.storage import table, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SAMPLE = 200_000
LEAF_ROWS = 1_000
TASK_ROWS = 16_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of the text's word shingles (no word: 0).

    A bit is set when it is set in over half of the shingles' XXH64 values (seed 42).
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    pairs = list(zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist()))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(pairs), 1 << 16):
        hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in pairs[at : at + (1 << 16)]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(pairs)).view(">i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every document."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.select(F.col(key).alias("key"), fingerprint(text).alias("fingerprint"))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree over one band: per inner node a vantage point and its border."""

    mask: np.uint64
    radius: int
    points: np.ndarray
    borders: np.ndarray

    def leaves(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves; a value near a border is in both sides' leaves."""
        rows, nodes = np.arange(len(values)), np.zeros(len(values), np.int64)
        while len(nodes) and nodes[0] < len(self.points):
            distance = np.bitwise_count((values[rows] ^ self.points[nodes]) & self.mask).astype(np.int16)
            near, far = distance <= self.borders[nodes] + self.radius, distance > self.borders[nodes]
            rows = np.concatenate([rows[near], rows[far]])
            nodes = np.concatenate([2 * nodes[near] + 1, 2 * nodes[far] + 2])
        return rows, nodes - len(self.points)


def grow_tree(sample: np.ndarray, mask: int, radius: int, depth: int, tries: int = 4) -> VantageTree:
    """Choose vantage points and borders that leave the fewest comparisons in the sample."""
    mask = np.uint64(mask)
    points, borders = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 64, np.int16)
    held = {0: sample}
    for node in range(len(points)):
        values = held.pop(node, sample[:0])
        best = None
        for point in values[:: max(1, len(values) // tries)][:tries]:
            distance = np.bitwise_count((values ^ point) & mask)
            middle = int(np.median(distance))
            for border in (middle - 1, middle):
                near, far = int((distance <= border + radius).sum()), int((distance > border).sum())
                if best is None or near**2 + far**2 < best[0]:
                    best = near**2 + far**2, point, border, distance
        if best is not None and best[0] < len(values) ** 2:
            _, points[node], borders[node], distance = best
            held[2 * node + 1] = values[distance <= borders[node] + radius]
            held[2 * node + 2] = values[distance > borders[node]]
        else:
            held[2 * node + 1] = values
    return VantageTree(mask, radius, points, borders)


def grow_forest(distinct: DataFrame, max_bits: int, sample: int = SAMPLE, leaf_rows: int = LEAF_ROWS) -> list[VantageTree]:
    """One tree for each of three bit bands, shaped by at most ``sample`` fingerprints."""
    rows = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample).toPandas()
    values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    depth = int(np.ceil(np.log2(max(1, min(distinct.count() / leaf_rows, len(values) / 8)))))
    bands = (((1 << 22) - 1) << 42, ((1 << 22) - 1) << 20, (1 << 20) - 1)
    radii = [(max_bits + 1) // 3 + (i < (max_bits + 1) % 3) - 1 for i in range(3)]
    return [grow_tree(values, band, radius, depth) for band, radius in zip(bands, radii) if radius >= 0]


def linked_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct values, the index of the first one it is linked to, directly or not."""
    group = np.arange(len(values))
    block = max(1, (1 << 22) // max(1, len(values)))
    for start in range(0, len(values), block):
        near = np.bitwise_count(values[start : start + block, None] ^ values[None, start:]) <= max_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            together = np.unique(group[start + np.flatnonzero(near[i])])
            if len(together) > 1:
                group[np.isin(group, together)] = together[0]
    return group


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints within ``max_bits`` of each other.

    Within a leaf, links form stars instead of all pairs. The fingerprints of a leaf too large for
    one task are dealt into chunks, and each pair of chunks is compared in a task of its own.
    """
    forest = grow_forest(distinct, max_bits)

    def place(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for number, tree in enumerate(forest):
            rows, leaves = tree.leaves(values)
            yield rows, leaves + number * (len(tree.points) + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, leaves in place(batch["fingerprint"].to_numpy(np.int64).view(np.uint64)):
                leaf, n = np.unique(leaves, return_counts=True)
                yield pd.DataFrame({"leaf": leaf, "n": n})

    values = distinct.select("fingerprint")
    sizes = values.mapInPandas(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    split = {r["leaf"]: -(-r["n"] // task_rows) for r in sizes.where(F.col("n") > task_rows).collect()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["fingerprint"].to_numpy(np.int64)
            for rows, leaves in place(held.view(np.uint64)):
                large = np.isin(leaves, list(split))
                yield pd.DataFrame({"leaf": leaves[~large], "part": 0, "fingerprint": held[rows[~large]]})
                for leaf in np.unique(leaves[large]):
                    inside, chunks = held[rows[leaves == leaf]], split[leaf]
                    own = (inside.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(chunks)
                    for other in range(chunks):
                        pair = np.minimum(own, other) * chunks + np.maximum(own, other)
                        yield pd.DataFrame({"leaf": leaf, "part": pair.astype(np.int64), "fingerprint": inside})

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        held = batch["fingerprint"].to_numpy(np.int64)
        group = linked_groups(held.view(np.uint64), max_bits)
        tied = group != np.arange(len(held))
        return pd.DataFrame({"a": held[tied], "b": held[group[tied]]})

    dealt = values.mapInPandas(deal, "leaf long, part long, fingerprint long")
    return dealt.groupBy("leaf", "part").applyInPandas(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, fingerprint, component_id)``: the smallest key reachable over links, one row per document.

    Equal fingerprints are merged before the search. Null and empty texts have fingerprint 0 and
    are linked like any other. A row with a null key takes part but never names a group.
    """
    marked = written(fingerprints(documents, key, text, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest key.

    Of rows that share this key one stays, and a row without a key only if the whole group has none.
    ``documents`` is read twice and should be a stored table, so that its rows keep their numbers.
    """
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    places = numbered.select(F.struct(F.isnull(key).alias("last"), F.col(key).alias("key"), "_row").alias("place"),
                             F.col(text).alias("text"))
    groups = near_duplicate_groups(places, "place", "text", shingle_words, max_bits)
    repeats = groups.where("place > component_id").select("place._row")
    return numbered.join(repeats, "_row", "left_anti").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
