"""Dealing rows into shards of near-equal bytes by a histogram sort.

Rows are ordered by a 128-bit key: the hash of their content, then the hash of their identity.
Equal contents are therefore neighbours and share a shard wherever the balance allows it. The
borders between shards are found before any row moves: each pass sums the exact bytes below up to
65,536 candidate borders and keeps, for every border still out of tolerance, only the interval
that holds it. Then the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

SHARDS = 40
TOLERANCE = 0.002
DIGIT_BITS = 16
SLICE_ROWS = 250_000
_SIGN = -(2**63)


def unsigned(key: str) -> Column:
    """The long with its sign bit turned, so that its bits sort like its value."""
    return F.col(key).bitwiseXOR(F.lit(_SIGN))


def signed(value: int) -> int:
    """The long whose turned bits are ``value``."""
    return value + _SIGN


def find_borders(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """Lowest 128-bit key of shards 1, 2, ... over ``rows(content, identity, size)``.

    The bytes below a border differ from the even share by at most ``tolerance`` shards, or by
    half of the row or tie that lies across it.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    borders: dict[int, int] = {}
    open_borders = [(i, 0, total * i / shards) for i in range(1, shards)] if total else []
    for level in range(128 // DIGIT_BITS):
        if not open_borders:
            break
        half, rest = ("content", 64) if level < 4 else ("identity", 128)
        digit = F.shiftrightunsigned(unsigned(half), rest - DIGIT_BITS * (level + 1)).bitwiseAND(2**DIGIT_BITS - 1)
        inside = rows
        if level:
            prefixes = [split_prefix(p, level) for p in sorted({p for _, p, _ in open_borders})]
            inside = rows.where(" OR ".join(prefixes))
        prefix = F.expr(prefix_number(sorted({p for _, p, _ in open_borders}), level))
        sums = inside.groupBy(prefix.alias("prefix"), digit.alias("digit")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("prefix").orderBy("digit"))
        order = {p: n for n, p in enumerate(sorted({p for _, p, _ in open_borders}))}
        targets = F.array(*[F.struct(F.lit(i).alias("border"), F.lit(order[p]).alias("prefix"),
                                     F.lit(float(t)).alias("target")) for i, p, t in open_borders])
        found = sums.withColumn("upto", upto).withColumn("targets", targets).selectExpr(
            "digit", "bytes", "upto",
            "inline(filter(targets, t -> t.prefix = prefix AND t.target > upto - bytes AND t.target <= upto))").collect()
        known = {i: (p, t) for i, p, t in open_borders}
        open_borders = []
        left = 128 - DIGIT_BITS * (level + 1)
        for r in found:
            start, target = known[r["border"]]
            here = (start << DIGIT_BITS) + r["digit"]
            below, above = target - (r["upto"] - r["bytes"]), r["upto"] - target
            if min(below, above) <= allowed or not left:
                borders[r["border"]] = (here + (above < below)) << left
            else:
                open_borders.append((r["border"], here, below))
    return [borders[i] for i in sorted(borders)]


def split_prefix(prefix: int, level: int) -> str:
    """SQL condition for the keys whose first ``level`` digits are ``prefix``."""
    left = 128 - DIGIT_BITS * level
    low, high = prefix << left, ((prefix + 1) << left) - 1
    if level <= 4:
        return f"content BETWEEN {long(low >> 64)} AND {long(high >> 64)}"
    mask = 2**64 - 1
    return (f"(content = {long(low >> 64)} AND identity BETWEEN {long(low & mask)} AND {long(high & mask)})")


def prefix_number(prefixes: list[int], level: int) -> str:
    """SQL expression numbering the prefixes in order."""
    if not level:
        return "0"
    return "CASE " + " ".join(f"WHEN {split_prefix(p, level)} THEN {n}" for n, p in enumerate(prefixes)) + " END"


def long(value: int) -> str:
    """A long literal for turned bits (the smallest long has no literal of its own)."""
    return f"({signed(value) + 1}L - 1L)"


def shard_number(borders: list[int]) -> Column:
    """How many borders lie at or below a row's key."""
    mask = 2**64 - 1
    passed = [f"CAST(content > {long(b >> 64)} OR (content = {long(b >> 64)} AND identity >= {long(b & mask)}) AS INT)"
              for b in borders if b < 2**128]
    return F.expr(" + ".join(passed) if passed else "0")


def shard_by_bytes(rows: DataFrame, content: Column, identity: Column, size: Column,
                   shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (gapless from 0 in each shard).

    Columns of ``rows`` with these names are replaced. ``size`` is a row's bytes and must not be
    null; ``content`` and ``identity`` are any columns to hash. Slots are counted in slices of a
    shard, so no task has to hold a whole shard.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = written(rows.select(F.struct(*kept).alias("row"), F.xxhash64(content).alias("content"),
                                F.xxhash64(identity).alias("identity"), size.cast("long").alias("size")), "sized-rows")
    slices = keyed.count() // (SLICE_ROWS * shards) + 1
    dealt = keyed.select("row", "identity", shard_number(find_borders(keyed, shards)).alias("shard"),
                         F.pmod("identity", F.lit(slices)).alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("identity")
    return (dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["shard", "slice"])
            .select("row.*", "shard", (F.col("start") + F.col("rank")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of Parquet files per shard, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near-equal bytes; a row counts its text's UTF-8 bytes and 16 more.

    Equal texts are kept together as far as the balance allows. Only sizes and hashes move.
    """
    text = F.col("text").cast("binary")
    documents = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    sharded = shard_by_bytes(documents, F.col("text_hash"), F.col("doc_id"), F.col("size"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                          "slot", F.lit(None).cast("int").alias("grown_shard"))
