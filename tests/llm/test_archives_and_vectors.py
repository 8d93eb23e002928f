"""Web archives and vector search on small rows that the tests build."""

import hashlib

import numpy as np

from stationlake.llm import neighbours, warc
from stationlake.session import run_scoped_path


def test_archive_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10
    pages = spark.createDataFrame(
        [(3, "http://a/\r\nX: y", page), (2, None, page), (5, "http://b", None), (6, "http://c", ""), (7, "http://d", "<p>"),
         (8, "http://e", "<p>"), (9, "http://f", page)], "page_id long, url string, html string")
    path = run_scoped_path(spark, "archive-test")
    warc.write_archives(pages, path)
    captures = {r.metadata[0].fields["page"]: r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(captures) == 7 and all(len(r.requests) == 1 for r in captures.values())
    assert {k for k, r in captures.items() if r.response.type == "revisit"} == {"3", "9"}
    assert captures["3"].response.refers_to == captures["2"].capture_id
    assert bytes(captures["2"].response.payload).decode() == page
    assert all(captures[k].response.payload_digest == hashlib.sha256(page.encode()).hexdigest() for k in "239")
    assert captures["9"].response.payload_bytes == len(page.encode()) and captures["5"].response.payload_bytes == 0


def test_pages_without_or_with_repeated_ids_are_all_archived(spark):
    page = "<p>same</p>" * 20
    rows = [(None, "http://a", page), (4, "http://b", page), (4, "http://b", page), (None, None, "x"), (None, None, "x")]
    path = run_scoped_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == 5 and all(len(r.requests) == len(r.metadata) == 1 for r in captures)
    assert sorted((r.metadata[0].fields.get("page", ""), r.response.type) for r in captures) == [
        ("", "response"), ("", "response"), ("", "revisit"), ("4", "response"), ("4", "revisit")]


def test_records_join_whichever_names_the_other(spark):
    def row(name, kind, concurrent=None):
        return name, kind, "http://a", concurrent, None, None, 0, {}, None

    records = spark.createDataFrame([
        row("r1", "response", "q1, m1"), row("q1", "request"), row("m1", "metadata"),  # the response names both
        row("r2", "response"), row("q2", "request", "r2"), row("m2", "metadata", "q2"),  # through the request
        row("r3", "response", "q3"), row("q3", "request"), row("m3", "metadata", "q3"),
        row("r4", "response"), row("q5", "request", "lost"), row("m5", "metadata", "lost")], warc.RECORD_SCHEMA)
    found = {r.capture_id: (r.response and r.response.record_id, [q.record_id for q in r.requests], [m.record_id for m in r.metadata])
             for r in warc.assemble_captures(records).collect()}
    assert found == {**{f"r{n}": (f"r{n}", [f"q{n}"], [f"m{n}"]) for n in (1, 2, 3)}, "r4": ("r4", [], []), "lost": (None, ["q5"], ["m5"])}
    assert warc.assemble_captures(records.limit(0)).count() == 0


def test_repeated_headers_are_kept():
    block = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\nContent-Length: 0\r\n\r\n"
    assert [r[3] for r in warc.parse_archive(block, True)] == ["<a>, <b>"]


def test_nearest_vectors_against_brute_force(spark):
    random = np.random.default_rng(0)
    values = random.normal(size=(400, 8)).astype(np.float32)
    values[100:140] = values[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    unusable = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8)]
    index = neighbours.NeighbourIndex(spark.createDataFrame(rows + rows[:60] * 8 + unusable, "vec_id long, embedding array<float>"))
    found = index.search(index.rows.where("id % 20 = 0"), 5).collect()
    exact = values.astype(np.float64)
    for query in range(0, 400, 20):
        scores = exact @ exact[query]
        best = [int(i) for i in np.lexsort((np.arange(400), -scores.round(12))) if i != query][:5]
        assert [r.id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == best
    empty = neighbours.NeighbourIndex(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.search(index.rows, 5).count() == 0


def test_queries_reach_their_own_group_of_close_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LANDMARKS", 16)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    random = np.random.default_rng(1)
    centres = random.normal(size=(100, 16))
    values = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 40, axis=0)
    values = (values + random.normal(size=values.shape) * 0.01).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    index = neighbours.NeighbourIndex(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    moved = (values[::40] + 0.01).astype("<f4")
    between = spark.createDataFrame(
        [(2_000_000 + i * 40, bytearray(v.tobytes())) for i, v in enumerate(moved)], "id long, vector binary")
    members = index.rows.where("id % 40 = 0")
    strangers = members.selectExpr("id + 1000000 AS id", "vector")
    found = index.search(members.union(strangers).union(between), 10).collect()
    own = [[r.id // 40 == r.query_id % 1_000_000 // 40 for r in found if r.query_id // 1_000_000 == n] for n in range(3)]
    assert [len(o) for o in own] == [1_000] * 3
    assert all(own[0]) and all(own[1]) and np.mean(own[2]) > 0.98


def test_parts_of_a_hot_block_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 25)
    random = np.random.default_rng(2)
    values = random.normal(size=(600, 16))
    values[:200] = values[0] * 2 + random.normal(size=(200, 16)) * 0.01
    values = values.astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    index = neighbours.NeighbourIndex(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    scores = values[:200] @ values.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    linked = {(r.node, r.other) for r in index.graph.where("node < 200").collect()}
    assert np.mean([(node, other) in linked for node in range(200) for other in best[node]]) > 0.95
