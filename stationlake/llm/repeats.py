"""Removal of passages that repeat across documents, found with suffix arrays.

A byte is removed when it lies in a string of ``window`` bytes that also starts in a document with a
smaller key. Texts are cut into segments: neighbouring windows that share an anchor, the smallest hash
of the shorter strings inside the window. Equal windows have equal anchors, so only segments with one
anchor need to meet, wherever their documents are. Equal segments are merged first, and all but the
first document that holds one lose it whole. Different segments with one anchor overlap in part: a
suffix array over them (:mod:`stationlake.llm.suffixes`) brings their equal windows together.

An anchor that many documents hold, such as a set phrase, is replaced by longer strings, so that its
segments spread over tasks. This changes where windows are compared, never the result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written
from stationlake.llm.suffixes import suffix_array

WINDOW = 50
PIECE_BYTES = 1 << 17
SORTED_BYTES = 1 << 18
SLICE_BYTES = 1 << 22
BUCKET_BYTES = 1 << 27
SEGMENT_WINDOWS = 64
FREQUENT_SAMPLE = 5_000
FREQUENT_SHARE = 0.02
_LAST = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = [np.uint64(pow(0xD6E8FEB86659FD93, i, 1 << 64)) for i in range(1, 9)]
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Segments(NamedTuple):
    """Neighbouring windows of one text that share an anchor, at most ``SEGMENT_WINDOWS`` of them."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * _STEP
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    held = 1
    while 2 * held <= width:
        values, held = np.minimum(values[:-held], values[held:]), 2 * held
    rest = width - held
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(texts: list[bytes], window: int = WINDOW, frequent: np.ndarray | None = None) -> Segments:
    """The segments of all texts, which are worked through in pieces of bounded size."""
    found, held, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text) - window + 1, PIECE_BYTES):
            held.append((row, at, text[at : at + PIECE_BYTES + window - 1]))
            size += len(held[-1][2])
            if size >= PIECE_BYTES:
                found.append(piece_segments(held, window, frequent))
                held, size = [], 0
    if held:
        found.append(piece_segments(held, window, frequent))
    if not found:
        return Segments(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    return Segments(*map(np.concatenate, zip(*found)))


@functools.lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))


def slices(texts: list[bytes]) -> Iterator[slice]:
    """Neighbouring texts of about ``SLICE_BYTES``, so that memory doesn't depend on the size of a batch."""
    first, size = 0, 0
    for row, text in enumerate(texts, 1):
        size += len(text)
        if size >= SLICE_BYTES or row == len(texts):
            yield slice(first, row)
            first, size = row, 0


def piece_segments(pieces: list[tuple[int, int, bytes]], window: int, frequent: np.ndarray | None) -> Segments:
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    sizes = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(sizes)
    eights = data.astype(np.uint64)
    for i in (1, 2, 4):
        eights = eights[:-i] | eights[i:] << np.uint64(8 * i)
    short, long = 8 * (window // 16), 8 * (window // 8)
    grams = gram_hashes(eights, short)
    anchor = smallest_within(grams, window - short + 1)
    if frequent is not None and len(frequent):
        known = np.flatnonzero(frequent[np.minimum(np.searchsorted(frequent, anchor), len(frequent) - 1)] == anchor)
        anchor[known] = smallest_within(gram_hashes(eights, long), window - long + 1)[known]
    begins = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    begins[(ends - sizes)[ends - sizes < len(begins)]] = True
    start = np.flatnonzero(begins)
    piece = np.searchsorted(ends, start, "right")
    last = np.minimum(np.append(start[1:], len(begins)), ends[piece] - window + 1)
    parts = np.maximum(-(-(last - start) // SEGMENT_WINDOWS), 0)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, last, piece = (np.repeat(values, parts) for values in (start, last, piece))
    start = start + nth * SEGMENT_WINDOWS
    count = np.minimum(last - start, SEGMENT_WINDOWS)
    size = max(PIECE_BYTES * 2 + window, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers(int(_STEP), size)[: len(grams)])])
    content = (sums[start + count + window - short] - sums[start]) * powers(int(_BACK), size)[start]
    rows, offsets = np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])
    inside = start - (ends - sizes)[piece] + offsets[piece]
    return Segments(rows[piece], inside, count, anchor[start], mixed(content ^ count.astype(np.uint64)))


def gram_hashes(eights: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes, a multiple of 8, from those of 8 bytes."""
    count = len(eights) - size + 8
    hashes = eights[:count] * _FACTORS[0]
    for i in range(1, size // 8):
        hashes += (eights[8 * i : 8 * i + count] ^ (eights[8 * i : 8 * i + count] >> np.uint64(31))) * _FACTORS[i % 8]
    return mixed(hashes)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where any column of sorted rows differs from the row before."""
    if not len(columns[0]):
        return np.zeros(0, bool)
    return np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])


def frequent_anchors(documents: DataFrame, window: int, sample: int, share: float) -> np.ndarray:
    """Anchors held by more than ``share`` of about ``sample`` documents, sorted. They only steer the partitioning."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = segments(list(batch["text"]), window)
            held = np.unique(np.stack([found.row.astype(np.uint64), found.anchor]), axis=1)[1]
            anchor, times = np.unique(held, return_counts=True)
            yield pd.DataFrame({"anchor": anchor.view(np.int64), "n": times})

    total = max(1, documents.count())
    chosen = documents.where(F.pmod(F.xxhash64("doc"), F.lit(total)) < sample).select("text")
    often = chosen.mapInPandas(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    rows = often.where(F.col("n") > max(1.0, share * min(sample, total))).select("anchor").toPandas()
    return np.sort(rows["anchor"].to_numpy(np.int64).view(np.uint64))


def repeated_segments(documents: DataFrame, window: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """``(doc, content, whole)`` for each segment whose anchor is in several documents.

    ``whole`` says that an earlier document holds the whole segment. Otherwise the document is the
    segment's first, and other segments with the anchor remain to be compared. Equal
    segments are merged before the shuffle, so a passage in very many documents arrives once a slice of them.
    """

    def packed(bucket: np.ndarray, doc: np.ndarray, content: np.ndarray, anchor: np.ndarray | None) -> pd.DataFrame:
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(changes(bucket[order]))
        cuts = list(zip(edges, np.append(edges[1:], len(order))))
        return pd.DataFrame({
            "bucket": bucket[order][edges], "doc": [doc[order[a:b]].tobytes() for a, b in cuts],
            "content": [content[order[a:b]].tobytes() for a, b in cuts],
            "anchor": [None if anchor is None else anchor[order[a:b]].tobytes() for a, b in cuts]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc")
            texts, docs = list(batch["text"]), batch["doc"].to_numpy(np.int64)
            for own in slices(texts):
                found = segments(texts[own], window, frequent)
                order = np.argsort(found.content, kind="stable")
                doc, content, anchor = docs[own][found.row[order]], found.content[order], found.anchor[order]
                single = changes(doc, content)
                doc, content, anchor = doc[single], content[single], anchor[single]
                first = changes(content)
                yield packed((anchor[first] % np.uint64(buckets)).astype(np.int32), doc[first], content[first], anchor[first])
                yield packed((content[~first] % np.uint64(buckets)).astype(np.int32), doc[~first], content[~first], None)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["anchor"].isna()
        settled_doc = np.frombuffer(b"".join(rows["doc"][known]), np.int64)
        settled = np.frombuffer(b"".join(rows["content"][known]), np.int64)
        doc = np.frombuffer(b"".join(rows["doc"][~known]), np.int64)
        content = np.frombuffer(b"".join(rows["content"][~known]), np.int64)
        anchor = np.frombuffer(b"".join(rows["anchor"][~known]), np.int64)
        order = np.lexsort((doc, content, anchor))
        doc, content, anchor = doc[order], content[order], anchor[order]
        first = changes(anchor, content)
        owner = doc[first][np.cumsum(first) - 1] if len(doc) else doc
        later = ~first & (doc > owner)
        doc_1, content_1, anchor_1 = doc[first], content[first], anchor[first]
        group = np.flatnonzero(changes(anchor_1))
        if len(group):
            least, most = np.minimum.reduceat(doc_1, group), np.maximum.reduceat(doc_1, group)
            several = np.repeat(least < most, np.diff(np.append(group, len(doc_1))))
            doc_1, content_1 = doc_1[several], content_1[several]
        whole = len(settled) + int(later.sum())
        return pd.DataFrame({
            "doc": np.concatenate([settled_doc, doc[later], doc_1]),
            "content": np.concatenate([settled, content[later], content_1]),
            "whole": np.arange(whole + len(doc_1)) < whole})

    dealt = documents.select("doc", "text").mapInPandas(merge, "bucket int, doc binary, content binary, anchor binary")
    return dealt.groupBy("bucket").applyInPandas(compare, "doc long, content long, whole boolean")


def shared_windows(strings: list[bytes], docs: np.ndarray, window: int) -> np.ndarray:
    """For each string a bit per window: whether the window also is in a string of a smaller document."""
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.frombuffer(b"\0".join(strings) + bytes(1 + window), np.uint8)
    # Falling end marks are smaller than any byte, so that no suffix is compared past its string's end.
    text = joined[: starts[-1] + sizes[-1] + 1].astype(np.int64) + len(strings)
    text[starts + sizes] = np.arange(len(strings))[::-1]
    order = suffix_array(text)
    string = np.repeat(np.arange(len(strings)), sizes + 1)
    order = order[order + window <= (starts + sizes)[string[order]]]
    equal = np.ones(len(order) - 1, bool)
    eights = np.lib.stride_tricks.sliding_window_view(joined, 8)
    for at in [*range(0, window - 7, 8), window - 8]:
        words = np.ascontiguousarray(eights[order + at]).view(np.uint64)[:, 0]
        equal &= words[1:] == words[:-1]
    group = np.flatnonzero(np.concatenate([[True], ~equal]))
    holder = docs[string[order]]
    first = np.repeat(np.minimum.reduceat(holder, group), np.diff(np.append(group, len(order))))
    late = order[first < holder]
    bits = np.zeros(len(strings), np.uint64)
    np.bitwise_or.at(bits, string[late], np.uint64(1) << (late - starts[string[late]]).astype(np.uint64))
    return bits


def partly_repeated(documents: DataFrame, waiting: DataFrame, window: int, frequent: np.ndarray,
                    buckets: int) -> DataFrame:
    """``(doc, content, bits)``: the windows of each waiting segment that an earlier document holds."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, wanted, docs = list(batch["text"]), list(batch["wanted"]), batch["doc"].to_numpy(np.int64)
            for own in slices(texts):
                held = segments(texts[own], window, frequent)
                place = matched(held, wanted[own])[1]
                found = Segments(*(column[place] for column in held))
                yield pd.DataFrame({
                    "bucket": (found.anchor % np.uint64(buckets)).astype(np.int32), "doc": docs[own][found.row],
                    "anchor": found.anchor.view(np.int64), "content": found.content.view(np.int64),
                    "string": [texts[own.start + r][s : s + n + window - 1] for r, s, n in
                               zip(found.row.tolist(), found.start.tolist(), found.windows.tolist())]})

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "content"]).sort_values("anchor", ignore_index=True)
        anchor, sizes = rows["anchor"].to_numpy(), rows["string"].map(len).to_numpy()
        turn = np.cumsum(sizes) // SORTED_BYTES
        begins = np.flatnonzero(changes(anchor))
        turn = np.repeat(turn[begins], np.diff(np.append(begins, len(rows))))
        edges = np.flatnonzero(changes(turn))
        bits = [shared_windows(list(rows["string"][a:b]), rows["doc"].to_numpy()[a:b], window)
                for a, b in zip(edges, np.append(edges[1:], len(rows)))]
        rows["bits"] = np.concatenate(bits).view(np.int64)
        return rows.loc[rows["bits"] != 0, ["doc", "content", "bits"]]

    wanted = waiting.groupBy("doc").agg(F.collect_list("content").alias("wanted"))
    strings = documents.select("doc", "text").join(wanted, "doc").mapInPandas(
        cut, "bucket int, doc long, anchor long, content long, string binary")
    return strings.groupBy("bucket").applyInPandas(sort, "doc long, content long, bits long")


def matched(found: Segments, wanted: list[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places: in the joined ``wanted`` contents of all rows, and in ``found``, where they are equal."""
    held = [np.zeros(0, np.int64) if w is None else np.asarray(w, np.int64) for w in wanted]
    content = np.concatenate([np.zeros(0, np.int64), *held]).view(np.uint64)
    row = np.repeat(np.arange(len(held)), [len(w) for w in held])
    if not len(content):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = content ^ mixed(row.astype(np.uint64))
    order = np.argsort(key)
    own = found.content ^ mixed(found.row.astype(np.uint64))
    at = order[np.minimum(np.searchsorted(key[order], own), len(key) - 1)]
    same = (content[at] == found.content) & (row[at] == found.row)
    return at[same], np.flatnonzero(same)


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                    frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``documents`` with a struct ``repeats``: ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is binary, as a cut can fall inside a character. A null text is empty. Rows that share a
    key count as one document and keep what they repeat of each other; a row without a key counts as
    the last document. ``window`` is at least 16 bytes. ``documents`` is read several times and should
    be a stored table.
    """
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("doc"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(max(64, size // BUCKET_BYTES))
    frequent = frequent_anchors(rows, window, FREQUENT_SAMPLE, frequent_share)
    marks = written(repeated_segments(rows, window, frequent, buckets), "repeated-segments")
    partly = partly_repeated(rows, marks.where("NOT whole"), window, frequent, buckets)
    removed = marks.where("whole").select("doc", "content", F.lit(-1).cast("long").alias("bits")).union(partly)
    removed = removed.groupBy("doc").agg(F.flatten(F.collect_list(F.array("content", "bits"))).alias("_removed"))

    def kept_parts(texts: list[bytes], removed: list) -> list[tuple]:
        found = segments(texts, window, frequent)
        lists = [None if r is None else np.asarray(r, np.int64) for r in removed]
        at, place = matched(found, [None if r is None else r[::2] for r in lists])
        bits = np.concatenate([np.zeros(0, np.int64), *(r[1::2] for r in lists if r is not None)])[at].view(np.uint64)
        held = Segments(*(column[place] for column in found))
        row, start, end = removed_spans(held, bits, np.array([len(t) for t in texts], np.int64), window)
        results, edges = [], np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
        start, end = start.tolist(), end.tolist()
        for number, content in enumerate(texts):
            own = slice(edges[number], edges[number + 1])
            cuts = zip([0, *end[own]], [*start[own], len(content)])
            kept = b"".join([content[a:b] for a, b in cuts])
            results.append((kept, len(content), len(content) - len(kept), own.stop - own.start))
        return results

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        texts, removed, results = list(texts), list(removed), []
        for own in slices(texts):
            results += kept_parts(texts[own], removed[own])
        return pd.DataFrame(results, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = documents.withColumn("_doc", F.coalesce(F.col(key).cast("long"), F.lit(_LAST))).join(
        removed.withColumnRenamed("doc", "_doc"), "_doc", "left")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return joined.withColumn("repeats", keep(whole, "_removed")).select(*documents.columns, "repeats")


def removed_spans(found: Segments, bits: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Row, start and end of the maximal runs of bytes that the marked windows of segments cover."""
    whole = bits == np.uint64(2**64 - 1)
    part, at = np.nonzero((bits[~whole, None] >> np.arange(SEGMENT_WINDOWS, dtype=np.uint64)) & np.uint64(1))
    row = np.concatenate([found.row[whole], found.row[~whole][part]])
    # Texts are laid behind each other with gaps, so that no run reaches into the next text.
    begins = np.cumsum(sizes + 1) - sizes - 1
    start = begins[row] + np.concatenate([found.start[whole], found.start[~whole][part] + at])
    end = start + np.concatenate([found.windows[whole], np.ones(len(part), np.int64)]) + window - 1
    order = np.argsort(start, kind="stable")
    row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
    if not len(row):
        return row, start, end
    new = np.concatenate([[True], start[1:] > end[:-1]])
    row, start, end = row[new], start[new], end[np.append(new[1:], True)]
    return row, start - begins[row], end - begins[row]


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what repeats earlier documents, and the digest of the rest."""
    kept = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))
