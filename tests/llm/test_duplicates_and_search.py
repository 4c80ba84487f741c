"""Benchmark search, repeated lines and nearest vectors against brute force."""

import random

import numpy as np

from textgraph.llm import decontamination, line_dedup, neighbours

DOCS = "doc_id bigint, text string, hash string"


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row), row.index(min(row))


def test_edit_search_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        distance, end = _distance(pattern, text)
        found = decontamination.edit_search(pattern, text)
        assert found[0] == distance and (found[1] == end or distance == len(pattern))


def test_benchmark_items_with_edits_are_found(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]
    items = [" ".join(rng.choices(words, k=30)) for _ in range(5)]
    edited = list(items[1])
    for at in (5, 60, 120):
        edited[at] = "#"
    edited = "".join(edited)[:-3]
    filler = " ".join(rng.choices(words, k=200))
    docs = [(0, f"{filler} {items[0].upper()}! {filler}", "x"), (1, f"{filler} {edited} {filler}", "x"), (2, filler, "x"), (3, None, "x"),
            (4, "", "x"), (5, f"{items[2]} {items[2]} {items[3]}", None), (6, items[4][:80], "x")]
    docs = spark.createDataFrame(docs, DOCS)
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, " .")], "item_id bigint, text string")
    out = decontamination.find_benchmark_items(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in out) == [(0, 0), (1, 1), (5, 2), (5, 2), (5, 3)]
    exact = next(r for r in out if r.doc_id == 0)
    assert (exact.start, exact.end, exact.distance) == (len(filler) + 1, len(filler) + 1 + len(items[0]), 0)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 3, 4, 6}
    assert decontamination.find_benchmark_items(docs, bench.where("false")).count() == 0


def test_items_that_repeat_a_phrase_are_found():
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    phrase, filler = letters(18), letters(300)
    item = phrase + letters(109) + phrase + letters(55)  # both copies are whole pieces of the item
    edited = list(item)
    for at in (5, 25, 45, 60, 80, 100, 115):  # an edit in each piece before the second copy
        edited[at] = "#"
    finder = decontamination.ItemFinder([(1, item)], 0.05)
    assert finder.find(filler + "".join(edited) + filler) == [(1, 300, 500, 7)]
    assert finder.find(item + filler + item) == [(1, 0, 200, 0), (1, 500, 700, 0)]


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(6)
    line = lambda n=12: " ".join(rng.choices(["one", "two", "three", "four", "five", "six", "seven"], k=n))
    short, shared, long = [line(), "", line()], [line() for _ in range(40)], line(60)
    texts = {i: "\n".join([line() for _ in range(i % 5)] + (shared if i % 2 else short) + [line() for _ in range(3)]) for i in range(12)}
    texts |= {20: f"{line()}\n{long}\n{line()}", 21: f"{line()}\n{line()}\n{long}", 22: "a b\nc d\na b\nc d\na b", 23: "x y\nalone"}
    texts |= {50: None, 51: "", 52: "\n\n\n\n", 53: "\n\n\n\n", 54: "alone", 55: "alone"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, texts[3], "x"), (60, texts[5], "x"), (60, texts[5], None)]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).where("doc_id is not null").collect()}
    whole = [0, 20, 23, *range(50, 56)]
    assert all(out[i].text == texts[i] and out[i].removed_lines == 0 for i in whole)
    for i in range(2, 12):
        passage = shared if i % 2 else short
        own = [x for x in texts[i].split("\n") if x not in passage]
        assert out[i].removed_lines >= len(passage) and (i in (3, 5) or out[i].text.split("\n") == own)
    assert out[21].text == "\n".join(texts[21].split("\n")[:2]) and out[22].text == "a b\nc d"
    assert out[60].text == "" and out[60].removed_lines == len(texts[5].split("\n"))


def test_passages_are_judged_whole(spark):
    """Only whole passages that another text has go; their first copies stay as they are."""
    a, b, c, d, e, f = (f"line {x} of the text" for x in "abcdef")
    texts = {1: [a, b], 2: [b, c], 3: [a, b, c],                       # no text has all of a, b, c
             10: [d, e, f, "own 10"], 11: ["title 11", d, e, f], 12: [d, e, f, "own 12"],
             20: ["x", "p", "q", "r"], 21: ["p", "q", "r", "y"], 22: ["p", "q", "z"]}   # p, q is shared more widely than r
    docs = spark.createDataFrame([(i, "\n".join(t), "x") for i, t in texts.items()] + [(10, "other\ntext", "y")], "doc_id bigint, text string, _gone string")
    out = {(r.doc_id, r._gone): r.text.split("\n") if r.text else [] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [out[i, "x"] for i in (1, 2, 3, 10, 20)] == [texts[i] for i in (1, 2, 3, 10, 20)]
    assert out[11, "x"] == ["title 11"] and out[12, "x"] == ["own 12"] and out[10, "y"] == ["other", "text"]
    assert out[21, "x"] in (["r", "y"], ["y"]) and out[22, "x"] == ["z"]


def test_copies_vanish_whatever_passages_they_hold(spark):
    rng = random.Random(12)
    passages = [[f"{rng.random()}" for _ in range(rng.randint(2, 6))] for _ in range(8)]
    texts = []
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [f"{rng.random()}"] for _ in range(rng.randint(1, 7))]
        texts.append([line for part in parts for line in part])
    docs = spark.createDataFrame([(i, "\n".join(t), "x") for i, t in enumerate(texts + texts)], DOCS)
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert {line for t in texts for line in t} == {line for t in out.values() for line in t.split("\n") if t}  # nothing is lost
    assert all(not out[60 + i] for i, t in enumerate(texts) if len(t) > 1)


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 150)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(500, 6)).round(2)
    vectors[100:140] = vectors[0]
    vectors[200:240] = vectors[1] * np.arange(1, 41)[:, None]  # multiples of one vector over all shards
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] + [1.0] * 5), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    out = neighbours.nearest_vectors(table, table.where("vec_id % 10 = 0 or vec_id >= 900"), slack=1.0).collect()
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 500, 10):
        order = [int(i) for i in np.lexsort((np.arange(500), -(units @ units[q]).round(12))) if i != q]
        assert found[q] == order[:5]
    assert set(found) == set(range(0, 500, 10))
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_default_search_recalls_enough(spark, tables_root):
    table = spark.read.parquet(f"{tables_root}/sf0.1/embeddings.parquet")
    queries = table.where("vec_id % 50 = 0")
    fast = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(table, queries).collect()}
    exact = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(table, queries, slack=1.0).collect()}
    assert len(fast & exact) >= 0.95 * len(exact)
