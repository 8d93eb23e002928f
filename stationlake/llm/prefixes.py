"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of opening turns is a node. A node is known by two 64-bit hashes of its turns
and their places, so the trie is an ordinary table. Totals over subtrees are gathered by time-forward
processing: nodes are sorted by falling depth, and each sends its totals ahead to its parent through a
priority queue that spills to disk when it is full. Subtrees with few conversations are the shards and
are worked through in parallel. The nodes above them, whose number is bounded, follow in one more run that
starts from the totals of the shards' topmost nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

SHARD_CONVERSATIONS = 1_000
UPPER_NODES = 100_000
QUEUE_ROWS = 200_000
SHARED_TURNS = 9
FAMILY = 5


class SpillingQueue:
    """A priority queue that holds at most ``limit`` entries in memory and sorted runs in temporary files."""

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.held, self.runs = limit, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.held, entry)
        if len(self.held) > self.limit:
            file = tempfile.TemporaryFile()
            for held in sorted(self.held):
                pickle.dump(held, file)
            file.seek(0)
            self.held = []
            self.refill(file)

    def refill(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop_until(self, key: tuple) -> Iterator[tuple]:
        """Remove and return all entries that begin with ``key``; smaller ones are dropped."""
        while True:
            spilled = bool(self.runs) and (not self.held or self.runs[0][0] < self.held[0])
            if not spilled and not self.held:
                return
            entry = self.runs[0][0] if spilled else self.held[0]
            if entry[: len(key)] > key:
                return
            if spilled:
                self.refill(heapq.heappop(self.runs)[2])
            else:
                heapq.heappop(self.held)
            if entry[: len(key)] == key:
                yield entry[len(key) :]


TOTALS = "k1 long, k2 long, p1 long, p2 long, top boolean, n_children long, n_leaves long, saved_tokens long"


def subtree_totals(nodes: DataFrame, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """Children, leaves and savings below each node of ``nodes``.

    ``nodes`` must be partitioned by ``shard`` and sorted within it by falling depth and key. The columns
    ``n_children``, ``n_leaves`` and ``saved_tokens`` hold what arrives from outside the shard.
    """

    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue, current = SpillingQueue(queue_rows), None
        for batch in batches:
            totals = []
            for shard, depth, k1, k2, p1, p2, top, children, leaves, saved in batch.itertuples(index=False):
                if shard != current:
                    queue, current = SpillingQueue(queue_rows), shard
                for _, more_leaves, more_saved in queue.pop_until((-depth, k1, k2)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                if not top:
                    queue.push((1 - depth, p1, p2, 0, leaves, saved))
                totals.append((k1, k2, p1, p2, top, children, leaves, saved))
            yield pd.DataFrame(totals, columns=[c.split()[0] for c in TOTALS.split(", ")])

    return nodes.select("shard", "depth", "k1", "k2", "p1", "p2", "top", "n_children", "n_leaves",
                        "saved_tokens").mapInPandas(forward, TOTALS)


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, k1, k2, p1, p2, size, last)``: every opening of every conversation.

    ``turns`` has ``conv_id``, ``depth`` (from 1, without gaps), hashes ``t1`` and ``t2`` of the turn, its
    ``size`` and whether it is the ``last``. ``k`` are the hashes of the opening, ``p`` of the one before it.
    """
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("t1", F.xxhash64("t1", "depth")).withColumn("t2", F.xxhash64("t2", "depth"))
    keyed = placed.withColumn("k1", F.bit_xor("t1").over(so_far)).withColumn("k2", F.bit_xor("t2").over(so_far))
    return keyed.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("t1")).alias("p1"),
                        F.col("k2").bitwiseXOR(F.col("t2")).alias("p2"), "size", "last")


def prefix_trie(conversations: DataFrame, turns: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS,
                queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """One row per distinct opening of the conversations, with totals over all longer openings.

    ``conversations`` lists every ``conv_id`` once, with ``turnless`` set if it has no row in ``turns``
    (see :func:`conversation_prefixes`). A node is named by its smallest conversation and its depth. An
    empty table has no node.
    """
    zero = F.lit(0).cast("long")
    root = conversations.select("conv_id", F.lit(0).alias("depth"), zero.alias("k1"), zero.alias("k2"),
                                F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"),
                                zero.alias("size"), F.col("turnless").alias("last"))
    members = written(conversation_prefixes(turns).union(root), "conversation-prefixes")
    nodes = written(members.groupBy("k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("p1").alias("p1"),
        F.min("p2").alias("p2"), F.count("*").alias("n_convs"), F.min("size").alias("size")), "trie-nodes")
    nodes = nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size"))
    # Nodes above the shards have over this many members each, so there are at most UPPER_NODES of them.
    few = max(shard_conversations, members.count() // UPPER_NODES)
    is_upper = (F.col("n_convs") > few) | (F.col("depth") == 0)
    upper, lower = nodes.where(is_upper), nodes.where(~is_upper)
    parents = F.broadcast(upper.select(F.col("k1").alias("p1"), F.col("k2").alias("p2")))
    tops = lower.join(parents, ["p1", "p2"], "left_semi").select("k1", "k2")
    shards = members.join(tops, ["k1", "k2"]).select("conv_id", F.xxhash64("k1", "k2").alias("shard"), F.col("depth").alias("from"))
    start = [zero.alias("n_children"), zero.alias("n_leaves"), "saved_tokens"]
    dealt = lower.join(shards, "conv_id").select(
        "shard", "depth", "k1", "k2", "p1", "p2", (F.col("depth") == F.col("from")).alias("top"), *start)
    below = written(subtree_totals(dealt.repartition("shard").sortWithinPartitions(
        "shard", F.desc("depth"), "k1", "k2"), queue_rows), "shard-totals")
    arriving = below.where("top").groupBy("p1", "p2").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("more"))
    joined = upper.join(arriving.select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "n_children", "n_leaves", "more"),
                        ["k1", "k2"], "left").select(
        zero.alias("shard"), "depth", "k1", "k2", F.coalesce("p1", zero).alias("p1"), F.coalesce("p2", zero).alias("p2"),
        (F.col("depth") == 0).alias("top"), F.coalesce("n_children", zero).alias("n_children"),
        F.coalesce("n_leaves", zero).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("more", zero)).alias("saved_tokens"))
    above = subtree_totals(joined.coalesce(1).sortWithinPartitions("shard", F.desc("depth"), "k1", "k2"), queue_rows)
    totals = below.union(above).select("k1", "k2", "n_children", "n_leaves", "saved_tokens")
    parent = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    ends = digests_of_members(members.where("last").select("k1", "k2", "conv_id"))
    return (nodes.drop("saved_tokens").join(totals, ["k1", "k2"]).join(parent, ["p1", "p2"], "left")
            .join(ends, ["k1", "k2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def digests_of_members(ends: DataFrame) -> DataFrame:
    """``(k1, k2, ends_sha256)``: digest of the sorted, comma-joined ids of each key, read as a stream."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, rows in itertools.groupby(batch.itertuples(index=False, name=None), key=lambda r: r[:2]):
                ids = ",".join(str(r[2]) for r in rows).encode()
                if key == current:
                    state.update(b"," + ids)
                    continue
                if state:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(ids)
            yield pd.DataFrame(done, columns=["k1", "k2", "ends_sha256"])
        if state:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=["k1", "k2", "ends_sha256"])

    return ends.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "conv_id").mapInPandas(
        digest, "k1 long, k2 long, ends_sha256 string")


def rebuilt_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that take their opening from the first of their family, as (conversations, turns).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Ids that share a multiple of ``FAMILY`` form a
    family. A conversation's checksum decides how many opening turns come from the family's first one;
    its own turns after as many of its own follow. Turns are ordered by number (null first), role and
    text. Turns without a conversation are left out; a null role or text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    own = written(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), (F.row_number().over(order) - 1).alias("at"),
        F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit(1), text, role).alias("t2"),
        F.octet_length(text).cast("long").alias("size")), "numbered-turns")
    known = own.groupBy("conv_id").agg(F.count("*").alias("own")).withColumn(
        "first", F.col("conv_id") - F.col("conv_id") % FAMILY).withColumn(
        "taken", F.crc32(F.col("conv_id").cast("string").cast("binary")) % SHARED_TURNS)
    lengths = known.select(F.col("conv_id").alias("first"), F.col("own").alias("offered"))
    known = known.join(lengths, "first", "left").withColumn(
        "opening", F.least("taken", F.coalesce("offered", F.lit(0)))).withColumn(
        "length", F.col("opening") + F.greatest(F.col("own") - F.col("taken"), F.lit(0)))
    openings = own.where(F.col("at") < SHARED_TURNS).withColumnRenamed("conv_id", "first").join(
        known.select("conv_id", "first", "opening", "length"), "first").where("at < opening").select(
        "conv_id", (F.col("at") + 1).cast("int").alias("depth"), "t1", "t2", "size", "length")
    rest = own.join(known.select("conv_id", "taken", "opening", "length"), "conv_id").where("at >= taken").select(
        "conv_id", (F.col("at") - F.col("taken") + F.col("opening") + 1).cast("int").alias("depth"), "t1", "t2", "size", "length")
    rebuilt = openings.union(rest).withColumn("last", F.col("depth") == F.col("length")).drop("length")
    return known.select("conv_id", (F.col("length") == 0).alias("turnless")), rebuilt


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each with the opening of its family's first one."""
    return prefix_trie(*rebuilt_conversations(table(spark, data_dir, "conversations")))
