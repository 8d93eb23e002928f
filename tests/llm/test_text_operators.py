"""Text operators on small rows that the tests build; all texts here are made up."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import chat, decontamination, language, licences, packing, sharding, simhash, toxicity

ENGLISH = "the of and to in is that for it with as was on are by this be from or have".split()
GERMAN = "der die und das von zu mit sich auf für ist im dem nicht ein eine als auch es an".split()
COLUMNS = "doc_id long, text string, lang string"


def prose(words, seed, n=40):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "en", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a very long one, repeated texts, and columns that clash with results."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, prose(ENGLISH, 1)), (5, prose(ENGLISH, 1)), (6, prose(GERMAN, 2)),
            (7, prose(ENGLISH, 3, 30_000)), (8, "Ünïcode, 漢字 <|endoftext|> don't ΑΣ İx 12.5"), (9, "...")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, shard string, length int")


def test_packing_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    rows = packing.pack_documents(odd, path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for doc_id, text in odd.select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            expected[doc_id, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(odd.limit(0), path).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_fills_sequences(seed):
    pick = random.Random(seed)
    histogram = {pick.randint(1, 100): pick.randint(1, 50) for _ in range(40)}
    runs = packing.plan_sequences(dict(histogram), 100)
    used, placed = {}, {}
    for length, rank, first, each, offset in sorted(runs, key=lambda r: r[4]):
        following = [r[1] for r in runs if r[0] == length and r[1] > rank]
        for nth in range(min(following, default=histogram[length]) - rank):
            at = first + nth // each
            assert used.get(at, 0) == offset + nth % each * length
            used[at] = used.get(at, 0) + length
            placed[length] = placed.get(length, 0) + 1
    assert placed == histogram and max(used.values()) <= 100


def test_shards_are_even_and_gapless(spark, odd):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"),
                                    (F.col("id") % 50 + 1).alias("size"))
    dealt = sharding.shard_by_bytes(rows, F.col("text"), F.col("id"), F.col("size"), 7).collect()
    sizes, slots = {}, {}
    for r in dealt:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(dealt) == 4000 and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(odd, F.col("text"), F.col("doc_id"), F.lit(1)).count() == 9
    assert sharding.shard_by_bytes(odd.limit(0), F.col("text"), F.col("doc_id"), F.lit(1)).count() == 0


def test_language_on_held_out_texts(spark, odd):
    rows = [(i, prose((ENGLISH, GERMAN)[i % 2], i), ("en", "de")[i % 2]) for i in range(120)]
    documents = spark.createDataFrame([*rows, (500, None, "en"), (501, "x", None)], COLUMNS)
    identify = language.language_of(language.document_model(documents))
    found = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", identify("text").alias("f")).collect()
    assert all(r.lang == r.f.language and not r.f.rejected for r in found)
    by_id = {r.doc_id: r.f for r in odd.select("doc_id", identify("text").alias("f")).collect()}
    assert all(by_id[i].language == "und" and by_id[i].rejected for i in (1, 2, 3, 9))
    assert by_id[7].language == "en"
    unknown = language.fit_language_model(documents.limit(0))
    assert unknown.identify("some text") == ("und", 0.0, True)


def test_toxicity_on_held_out_texts(spark, odd):
    # Made up for the test: mild insults mark the toxic texts.
    rows = [(i, prose(ENGLISH, i) + (" you grumblehead and nitwitter" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    labelled = spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "doc_id long, text string, toxic int")
    score = toxicity.toxicity_of(toxicity.fit_toxicity_model(labelled.where("doc_id < 300 OR doc_id >= 900")))
    found = labelled.where("doc_id BETWEEN 300 AND 399").select("toxic", score("text").alias("s")).collect()
    assert sum((r.s >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in found) >= 98
    assert all(0 <= r.s <= 1 for r in odd.select(score("text").alias("s")).collect())
    assert toxicity.fit_toxicity_model(labelled.limit(0)).score("anything") < 0.01


def test_toxicity_of_rare_words_in_a_second_language(spark):
    # Made up for the test: few German texts, half of the toxic ones with an insult of their own.
    def text(i):
        words, insult = (GERMAN, " du schnarchgurke") if i % 5 == 0 else (ENGLISH, " you grumblehead")
        return prose(words, i) + (insult if i % 3 == 0 else "")

    rows = [(i, text(i), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    fresh = [(text(i), i % 3 == 0) for i in range(1000, 1300)]
    assert all((model.score(t) >= toxicity.TOXIC_FROM) == toxic for t, toxic in fresh)
    assert model.score(None) == model.score("") < 0.1


def brute_fingerprint(text):
    import xxhash

    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_against_brute_force(spark, odd):
    base = prose(ENGLISH, 9, 300).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i:]) for i in range(0, 300, 10)] + [prose(GERMAN, i) for i in range(30)]
    documents = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    marks = {d: brute_fingerprint(t) for d, t in documents.collect()}
    group = {d: d for d in marks}
    for _ in range(len(marks)):
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4) for a in marks}
    found = simhash.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == marks
    kept = simhash.without_near_duplicates(documents)
    assert {r.doc_id for r in kept.collect()} == {d for d, g in group.items() if d == g}
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    first, second = prose(ENGLISH, 1, 90), prose(GERMAN, 2, 90)
    rows = [(3, first), (3, first), (None, first), (5, first), (None, second), (None, second), (3, prose(ENGLISH, 8, 90))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.without_near_duplicates(documents).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, first), (3, rows[-1][1]), (0, second)])


def test_large_leaves_are_split_without_losing_links(spark):
    values = np.unique(np.random.default_rng(1).integers(0, 2**12, 800))
    distinct = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(distinct, 1, task_rows=100).collect()
    group = simhash.linked_groups(values.astype(np.uint64), 1)
    parent = {int(v): int(v) for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert (a ^ b).bit_count() >= 1
        parent[root(a)] = root(b)
    assert len({root(int(v)) for v in values}) == len(set(group))


def test_decontamination_against_brute_force(spark, odd):
    item = prose(ENGLISH, 50, 25)
    benchmark = spark.createDataFrame([(1, item), (2, "Short Answer"), (3, None), (None, "other thing"), (4, "!?")],
                                      "item_id long, text string")
    text = "Before - " + item.upper().replace(" ", ", ", 3) + " after; SHORT answer. other-thing"
    documents = odd.select("doc_id", "text").union(spark.createDataFrame([(50, text), (51, item[:30])], "doc_id long, text string"))
    found = {r.doc_id: r for r in decontamination.benchmark_passages(documents, benchmark).collect()}
    assert (found[50].n_words, found[50].n_hit, found[50].items) == (31, 29, ["1", "2"])
    assert [text[s.start : s.end].lower()[:5] for s in found[50].spans] == [item[:5], "short"]
    assert all(found[i].n_hit == 0 for i in found if i != 50) and found[1].n_words == 0
    assert decontamination.benchmark_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_large_benchmarks_are_searched_in_blocks(spark, monkeypatch):
    items = [(n, prose(ENGLISH, n, 60)) for n in range(20)] + [(20, "Short Answer"), (None, "other thing")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [prose(GERMAN, 1) + "; " + items[n][1].upper() + " short answer, " + items[n + 1][1][40:] for n in range(19)]
    documents = spark.createDataFrame([(n // 2, t) for n, t in enumerate([*texts, None, "clean text"])], "doc_id long, text string")
    whole = sorted(map(repr, decontamination.benchmark_passages(documents, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 15)
    assert next(decontamination.benchmark_blocks(benchmark, 10))[0] > 2
    assert sorted(map(repr, decontamination.benchmark_passages(documents, benchmark).collect())) == whole
    assert [r.text for r in decontamination.without_passages(documents, benchmark).orderBy("text").collect()] == [None, "clean text"]


def test_licences(spark, odd):
    notice = "Licensed under the Apache License, Version 2.0."
    documents = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(50, prose(ENGLISH, 4) + "\n" + notice), (51, "a licence to drive")], "doc_id long, text string"))
    found = licences.LicenceModel(documents).find(documents).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(50, 1, "Apache-2.0")]


def test_short_licence_names_and_tags(spark):
    lines = {"MIT License": "MIT", "Apache License, Version 2.0": "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT",
             "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "Released under the MIT License.": "MIT",
             "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "SPDX-License-Identifier: Zlib": None, "a licence to drive": None}
    texts = [prose(ENGLISH, n) for n in range(300)] + ["Apache License, Version 2.0"] * 30
    documents = spark.createDataFrame([(n, t) for n, t in enumerate([*lines, *texts])], "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.LicenceModel(documents).find(documents).collect()}
    assert [found.get(n) for n in range(len(lines))] == list(lines.values())
    assert set(found) - set(range(len(lines))) == set(range(len(lines) + 300, len(lines) + 330))


def test_licence_model_learns_from_every_paragraph(spark):
    documents = spark.range(5_000).selectExpr("id AS doc_id", "concat('Number ', id, ' came under the hammer.\\nIt was sold.') AS text")
    model = licences.LicenceModel(documents.union(spark.createDataFrame([(5_000, "MIT License")], documents.schema)))
    assert model.ordinary.groupBy().sum("n").first()[0] == 10_000
    assert model.ordinary.count() <= 4


def test_versions_of_gnu_licences(spark):
    terms = "under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    lines = {terms.format(""): "GPL", terms.format("Lesser "): "LGPL", terms.format("Affero "): "AGPL",
             terms.format("") + "; either version 2 of the License, or": "GPL-2.0",
             terms.format("") + ", either version 3 of the License, or": "GPL-3.0",
             terms.format("Lesser ") + "; either version 2.1 of the License, or": "LGPL-2.1",
             "GNU General Public License, version 2": "GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    texts = [*lines, *(prose(ENGLISH, n) for n in range(300))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.LicenceModel(documents).find(documents).collect()}
    assert found == dict(enumerate(lines.values()))


def test_perspectives(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 300, "ann", None),
         (2, 0, None, "alone"), (None, 0, "eve", "x")], "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.perspective, r.part): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (None, "eve", 0)}
    bob = rows[1, "bob", 0]
    assert bob.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                        "<|im_start|>assistant\nHello < |im_end|><|im_end|>\n")
    assert [bob.text[m.start : m.end] for m in bob.masks] == ["Hello < |im_end|><|im_end|>"]
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0
