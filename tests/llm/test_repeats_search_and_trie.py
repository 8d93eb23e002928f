"""Repeated passages, ranked search and the conversation trie against brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from stationlake.llm import lexical, prefixes, repeats
from stationlake.llm.suffixes import suffix_array

DOCUMENTS = "doc_id long, text string"
TURNS = "conv_id long, turn int, role string, text string"


def test_suffix_array_orders_all_suffixes():
    random.seed(5)
    texts = [b"", b"a", b"a" * 300, b"ab" * 150, bytes(range(255, -1, -1)), b"the cat and the hat and " * 20]
    texts += [bytes(random.choices(range(kinds), k=size)) for kinds in (1, 2, 3, 5) for size in range(60)]
    for text in texts:
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def removed(rows, window):
    """``{doc: (bytes, removed, spans, kept)}`` from a table of every window's first document."""
    rows = [(doc, (text or "").encode()) for doc, text in rows]
    first = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - window + 1):
            first.setdefault(text[i : i + window], doc)
    result = {}
    for doc, text in rows:
        gone = {j for i in range(len(text) - window + 1) if first[text[i : i + window]] < doc for j in range(i, i + window)}
        kept = bytes(c for i, c in enumerate(text) if i not in gone)
        result[doc] = (len(text), len(gone), len([i for i in gone if i - 1 not in gone]), kept)
    return result


def repeated_rows(spark, rows, **options):
    table = spark.createDataFrame(rows, DOCUMENTS).withColumn("kept", F.lit("x")).withColumn("doc", F.lit(1))
    found = repeats.without_repeats(table, **options)
    assert found.columns == ["doc_id", "text", "kept", "doc", "repeats"]
    return {r.doc_id: (r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans, bytes(r.repeats.kept))
            for r in found.collect()}


def test_repeats_equal_brute_force(spark):
    random.seed(7)
    words = [f"{w}{e}" for w in ("ka", "ströme", "lo", "mirt", "zu") for e in ("", "n", "rest", "ö")]
    passages = [" ".join(random.choices(words, k=40)) for _ in range(6)]
    rows = []
    for doc in range(80):
        parts = [" ".join(random.choices(words, k=random.randrange(30)))]
        for passage in random.choices(passages, k=random.randrange(3)):
            cut = random.randrange(len(passage))
            parts += [passage[cut:] if doc % 2 else passage[:cut], random.choice(words)]
        rows.append((doc, " ".join(parts)))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (104, "short"), (105, "short"),
             (106, "a" * 3000), (107, "a" * 2000 + "b" * 70), (108, "=-" * 900), (109, "x" + "=-" * 40)]
    expected = removed(rows, 50)
    assert repeated_rows(spark, rows) == expected
    # With every anchor counted as frequent only the partitioning changes.
    assert repeated_rows(spark, rows, frequent_share=0.0) == expected
    assert repeated_rows(spark, rows, window=20) == removed(rows, 20)


def test_repeats_of_odd_rows(spark):
    text = "one passage that is certainly longer than fifty bytes in all"
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, "new")], DOCUMENTS)
    found = sorted((r.doc_id or 9, r.repeats.n_removed) for r in repeats.without_repeats(table).collect())
    assert found == [(1, 0), (1, 0), (2, len(text)), (9, 0), (9, len(text))]
    assert repeats.without_repeats(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = bytes(random.Random(3).choices(range(97, 123), k=5000))
    monkeypatch.setattr(repeats, "PIECE_BYTES", 700)
    found = repeats.segments([b"x", text, text[:60]])
    assert found.windows[found.row == 1].sum() == len(text) - 49
    assert found.windows[found.row == 2].sum() == 11
    assert set(found.row.tolist()) == {1, 2}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def best_documents(documents, items, best=10):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    n = sum(1 for _, c in counted if c)
    everything = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc, c in counted:
            m = 10 + 90 * sum(c.values()) * n // max(everything, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        rows += [(item, rank + 1, None if doc == math.inf else doc, -score)
                 for rank, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(rows, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    random.seed(11)
    words = ["Wind", "regen", "ÄRA", "ära", "7", "taxi", "x", "station", "naïve", "zone"] + [f"w{i}" for i in range(60)]
    documents = [(i, " ".join(random.choices(words, k=random.randrange(1, 60)))) for i in range(150)]
    documents += [(200, None), (201, ""), (202, "?!"), (203, "taxi " * 5000), (5, "wind wind"), (5, "wind wind"), (None, "taxi zone")]
    items = [(f"q{i}", " ".join(random.choices(words, k=8))) for i in range(12)]
    items += [("q1", "taxi"), ("q2", None), ("none", "absent"), ("blank", None), (None, "Zone naïve")]
    found = lexical.ranked_documents(spark.createDataFrame(documents, DOCUMENTS).withColumn("score", F.lit(1)),
                                     spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = best_documents(documents, items)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    # Small chunks and blocks search the same documents.
    monkeypatch.setattr(lexical, "CHUNK_BYTES", 300)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 500)
    found = lexical.ranked_documents(spark.createDataFrame(documents, DOCUMENTS),
                                     spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "taxi")], DOCUMENTS)
    items = spark.createDataFrame([("a", "taxi")], "item_id string, text string")
    assert lexical.ranked_documents(documents.limit(0), items).collect() == []
    assert lexical.ranked_documents(documents, items.limit(0)).collect() == []


def trie(rows):
    """All nodes of the rebuilt conversations, from a table of every opening."""
    own, rebuilt, members, children = defaultdict(list), {}, defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    for conv in own:
        taken = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = own.get(conv - conv % 5, [])[:taken] + own[conv][taken:]
        for depth in range(len(rebuilt[conv]) + 1):
            members[tuple(rebuilt[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    result, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
        ends = ",".join(map(str, sorted(c for c in members[node] if len(rebuilt[c]) == len(node))))
        result.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                       len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def test_trie_equals_brute_force(spark):
    random.seed(13)
    # The turns are made up for the test.
    said = ["hello", "yes", "no", "ström", None, ""]
    rows = [(conv, turn, random.choice(["user", "assistant", None]), random.choice(said))
            for conv in range(120) if conv % 7 for turn in range(random.randrange(1, 12))]
    rows += [(200, 1, "user", "hello")] * 2 + [(201, None, "user", "first"), (201, 1, "user", "second"), (None, 1, "user", "x")]
    rows += [(210, turn, "user", f"{turn % 3}") for turn in range(400)]
    table = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("x")).withColumn("size", F.lit(1))
    expected = trie(rows)
    for shard, queue in ((1000, 1000), (4, 2), (1, 1)):
        found = prefixes.prefix_trie(*prefixes.rebuilt_conversations(table), shard_conversations=shard, queue_rows=queue)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert prefixes.prefix_trie(*prefixes.rebuilt_conversations(table.limit(0))).collect() == []


def test_queue_spills_and_keeps_order():
    queue, entries = prefixes.SpillingQueue(limit=3), [(i * 7 % 50, i) for i in range(50)]
    for entry in entries:
        queue.push(entry)
    assert queue.runs and len(queue.held) <= 3
    assert [list(queue.pop_until((key,))) for key in range(50)] == [[(i,)] for _, i in sorted(entries)]
