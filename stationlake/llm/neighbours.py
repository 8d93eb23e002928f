"""Approximate nearest neighbours by inner product: NN-descent graph and greedy graph search.

The graph starts from exact searches inside small blocks of similar vectors (several groupings,
each by the closest of a few random landmarks) and is refined by NN-descent: the neighbours of a
vector, and vectors that have it as a neighbour, are compared with each other, since a neighbour of
a neighbour is likely a neighbour. Queries keep a beam of their best vectors so far and follow the
graph from the best unvisited ones until none is left in the beam. Equal vectors are one node.

Small groups of close vectors have no links to the outside, so a query must start inside its own
group: it starts from the node equal to it and that node's neighbours, from some nodes of the block
it falls into in every grouping (their number grows with the table), and from the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

NEIGHBOURS = 24
GROUPINGS = 8
BLOCK_ROWS = 2_048
REVERSE = 16
DESCENTS = 2
LANDMARKS = 1_024
ENTRIES = 64
BEAM = 100
EXPANDED = 20
QUERY_BLOCK = 100_000


def top(rows: DataFrame, owner: str, other: str, n: int) -> DataFrame:
    """The ``n`` best-scored rows of each owner, ties to the smaller ``other``."""
    order = Window.partitionBy(owner).orderBy(F.desc("score"), other)
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def stacked(vectors: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1)


class NeighbourIndex:
    """Distinct vectors as nodes (the smallest id names the node) and the graph between them."""

    def __init__(self, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding"):
        """Index every usable row of ``vectors``.

        Null, empty and zero vectors and those with a null, NaN or infinite component are left
        out, and so are vectors whose length is not the most frequent one. Repeated rows count once.
        """
        element = vectors.schema[vector].dataType.elementType.simpleString()
        kind = self.kind = "<f4" if element == "float" else "<f8"

        @F.pandas_udf("binary")
        def packed(values: pd.Series) -> pd.Series:
            return pd.Series([np.asarray(v, kind).tobytes() for v in values], dtype=object)

        usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(
            F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
            & F.exists(vector, lambda x: x != 0))
        size = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
        usable = usable.where(F.size(vector) == (size["size"] if size else 0))
        vectors = usable.select(F.col(key).alias("id"), packed(F.transform(vector, lambda x: x + 0)).alias("vector"))
        self.rows = written(vectors.distinct(), "vectors")
        self.nodes = written(self.rows.groupBy("vector").agg(F.min("id").alias("node")), "nodes")
        self.count = self.nodes.count()
        sample = self.nodes.orderBy(F.xxhash64("node"), "node").limit(LANDMARKS).toPandas()
        self.landmarks = sample["node"].to_numpy(), stacked(sample["vector"], kind) if len(sample) else None
        self.graph = self.build() if self.count else None

    def build(self) -> DataFrame:
        self.guides = self.chosen_guides()
        placed = self.placed(self.nodes, "node")
        self.sizes = written(placed.groupBy("grouping", "block").agg(F.count("*").alias("n")), "blocks")
        entry = F.pmod(F.xxhash64("grouping", "node"), F.ceil(F.col("n") / ENTRIES)) == 0
        self.entries = written(placed.drop("vector").join(self.sizes, ["grouping", "block"]).where(entry).drop("n"), "entries")
        graph = written(top(self.block_neighbours().distinct(), "node", "other", NEIGHBOURS), "graph")
        for _ in range(DESCENTS if self.count > BLOCK_ROWS else 0):
            graph = written(top(graph.union(self.local_joins(graph)).distinct(), "node", "other", NEIGHBOURS), "graph")
        return graph

    def chosen_guides(self) -> list[list[np.ndarray]]:
        """For every grouping the random landmarks of each level that divide the vectors into blocks."""
        blocks = max(1.0, self.count / BLOCK_ROWS)
        levels = int(np.ceil(np.log(blocks) / np.log(64))) or 1
        self.width = width = int(np.ceil(blocks ** (1 / levels)))
        random = np.random.default_rng(3)
        known = self.landmarks[1]
        return [[known[random.choice(len(known), min(width, len(known)), replace=False)] for _ in range(levels)]
                for _ in range(GROUPINGS if blocks > 1 else 1)]

    def placed(self, rows: DataFrame, key: str) -> DataFrame:
        """``(grouping, block, key, vector)``: the block of each row of ``rows(key, vector)`` in every grouping."""
        kind, guides, width = self.kind, self.guides, self.width

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if batch.empty:
                    continue
                values = stacked(batch["vector"], kind)
                for grouping, sets in enumerate(guides):
                    block = np.zeros(len(batch), np.int64)
                    for guide in sets:
                        block = block * width + (values @ guide.T).argmax(axis=1)
                    yield pd.DataFrame({"grouping": grouping, "block": block, key: batch[key], "vector": batch["vector"]})

        return rows.select(key, "vector").mapInPandas(assign, f"grouping int, block long, {key} long, vector binary")

    def block_neighbours(self) -> DataFrame:
        """Exact neighbours inside blocks of vectors that share their closest landmarks."""
        kind = self.kind

        def search(batch: pd.DataFrame) -> pd.DataFrame:
            values, ids = stacked(batch["vector"], kind), batch["node"].to_numpy()
            most = min(NEIGHBOURS, len(ids) - 1)
            found = []
            for start in range(0, len(ids) if most else 0, 1_024):
                scores = values[start : start + 1_024] @ values.T
                scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                found.append(pd.DataFrame({"node": np.repeat(ids[start : start + 1_024], most), "other": ids[best].ravel(),
                                           "score": np.take_along_axis(scores, best, 1).ravel().round(5)}))
            return pd.concat(found) if found else pd.DataFrame({"node": [], "other": [], "score": []})

        parts = self.sizes.select("grouping", "block", F.ceil(F.col("n") / (4 * BLOCK_ROWS)).alias("parts"))
        part = F.pmod(F.xxhash64("grouping", "node"), "parts")
        dealt = self.placed(self.nodes, "node").join(parts, ["grouping", "block"]).withColumn("part", part)
        return dealt.groupBy("grouping", "block", "part").applyInPandas(search, "node long, other long, score double")

    def local_joins(self, graph: DataFrame, kept: int = 6) -> DataFrame:
        """Compare each node's neighbours, and nodes that it neighbours, with each other.

        Of the nodes that have a node as neighbour, ``REVERSE`` chosen by hash join in; each
        member takes its ``kept`` best new partners from every comparison.
        """
        kind = self.kind
        back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"),
                            F.xxhash64("node", "other").cast("double").alias("score"))
        members = graph.select("node", "other").union(top(back, "node", "other", REVERSE).select("node", "other")).distinct()
        held = members.withColumnRenamed("node", "centre").join(
            self.nodes.withColumnRenamed("node", "other"), "other")
        groups = self.count // 256 + 1

        def compare(batch: pd.DataFrame) -> pd.DataFrame:
            found = []
            for _, around in batch.groupby("centre"):
                values, ids = stacked(around["vector"], kind), around["other"].to_numpy()
                scores = values @ values.T
                np.fill_diagonal(scores, -np.inf)
                most = min(kept, len(ids) - 1)
                if most:
                    best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                    found.append((np.repeat(ids, most), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
            if not found:
                return pd.DataFrame({"node": [], "other": [], "score": []})
            node, other, score = map(np.concatenate, zip(*found))
            return pd.DataFrame({"node": node, "other": other, "score": score.astype(np.float64).round(5)}).drop_duplicates(
                ["node", "other"])

        return held.groupBy(F.pmod(F.xxhash64("centre"), F.lit(groups))).applyInPandas(
            compare, "node long, other long, score double")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """``(query_id, rank, id, score)``: the ``k`` best rows found for each row of ``queries(id, vector)``.

        A query never finds the row with its own id. An id with several vectors asks with the first
        in byte order and is found by the best. Queries are answered in blocks whose vectors every
        task can hold.
        """
        empty = queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
        if not self.count:
            return empty
        queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
        blocks = -(-queries.count() // QUERY_BLOCK)
        found = [self.search_block(queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n), k) for n in range(blocks)]
        for part in found:
            empty = empty.union(part)
        return empty

    def first_nodes(self, queries: DataFrame) -> DataFrame:
        """``(query_id, node)``: nodes near each query, found by its vector and by its blocks."""
        alike = F.xxhash64("vector").alias("alike")
        own = self.nodes.select("node", alike).join(F.broadcast(queries.select(F.col("id").alias("query_id"), alike)), "alike")
        own = own.select("query_id", "node")
        around = own.join(self.graph, "node").select("query_id", F.col("other").alias("node"))
        inside = self.placed(queries.withColumnRenamed("id", "query_id"), "query_id").drop("vector").join(
            self.entries, ["grouping", "block"]).select("query_id", "node")
        return own.union(around).union(inside).distinct()

    def search_block(self, queries: DataFrame, k: int) -> DataFrame:
        spark, kind = queries.sparkSession, self.kind
        asked = queries.orderBy("id").toPandas()
        ids, values = asked["id"].to_numpy(np.int64), stacked(asked["vector"], kind).astype(np.float64)
        beam = max(BEAM, 2 * k)
        landmark_ids, landmarks = self.landmarks

        def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 1_000):
                    part = batch.iloc[at : at + 1_000]
                    scores = stacked(part["vector"], kind).astype(np.float64) @ landmarks.T.astype(np.float64)
                    best = np.argsort(-scores, axis=1)[:, :beam]
                    yield pd.DataFrame({"query_id": np.repeat(part["id"].to_numpy(), best.shape[1]),
                                        "node": landmark_ids[best].ravel(),
                                        "score": np.take_along_axis(scores, best, 1).ravel(), "visited": False})

        @F.pandas_udf("double")
        def score(query: pd.Series, vector: pd.Series) -> pd.Series:
            asked_for = values[np.searchsorted(ids, query.to_numpy())]
            return pd.Series(np.einsum("ij,ij->i", asked_for, stacked(vector, kind).astype(np.float64)))

        both = self.graph.select("node", "other").union(
            top(self.graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score"),
                "node", "other", REVERSE).select("node", "other")).distinct()
        links = written(both.select("node", F.col("other").alias("next")), "links")

        def scored(pairs: DataFrame) -> DataFrame:
            return pairs.join(self.nodes, "node").select(
                "query_id", "node", score("query_id", "vector").alias("score"), F.lit(False).alias("visited"))

        state = queries.mapInPandas(start, "query_id long, node long, score double, visited boolean")
        state = state.union(scored(self.first_nodes(queries))).dropDuplicates(["query_id", "node"])
        state = written(top(state, "query_id", "node", beam), "beam")
        while True:
            ahead = top(state.where("NOT visited"), "query_id", "node", EXPANDED)
            ahead = ahead.select("query_id", "node")
            reached = ahead.join(links, "node").select("query_id", F.col("next").alias("node")).distinct()
            new = scored(reached.join(state.select("query_id", "node"), ["query_id", "node"], "left_anti"))
            marked = state.join(ahead.withColumn("now", F.lit(True)), ["query_id", "node"], "left").select(
                "query_id", "node", "score", (F.col("visited") | F.coalesce("now", F.lit(False))).alias("visited"))
            state = written(top(marked.union(new), "query_id", "node", beam), "beam")
            if state.where("NOT visited").isEmpty():
                break
        order = Window.partitionBy("vector").orderBy("id")
        copies = self.rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
        copies = copies.join(self.nodes, "vector").select("node", "id")
        found = state.join(copies, "node").where("id <> query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id, by inner product."""
    index = NeighbourIndex(table(spark, data_dir, "embeddings"))
    found = index.search(index.rows.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
