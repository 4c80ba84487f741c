"""Segmentation laws and mention resolution on texts built here."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from textgraph import jobs
from textgraph.operators import extract

TEXTS = [
    (1, "Café au lait. Café x̃y!\nNew line \U0001D6FC\U0001D6FD ok."),
    (2, "Big Cell Line and cell line; big  cell line. İstanbul ΣΑΣ."),
    (3, ""),
]


def test_segments_are_lossless(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    segs = extract.text_segments(docs).collect()
    by_doc = {}
    for r in segs:
        by_doc.setdefault(r.doc_id, []).append(r)
    for doc_id, text in TEXTS:
        for r in by_doc.get(doc_id, []):
            assert text[r.start_pos:r.end_pos].lower() == r.surface
    words = [r.surface for r in sorted(by_doc[1], key=lambda r: r.piece_idx)]
    assert words[:5] == ["café", "au", "lait", "cafe", "x"]     # a combining mark splits a word
    assert "\U0001D6FC\U0001D6FD".lower() in words
    sentences = {r.surface: r.sentence_id for r in by_doc[1]}
    assert sentences["café"] == 0 and sentences["cafe"] == 1 and sentences["new"] == 2


def test_overlapping_candidates(spark):
    docs = spark.createDataFrame(TEXTS[1:2], "doc_id long, text string")
    lexicon = spark.createDataFrame(
        [("big cell", 1, 0.5, ["a"]), ("cell line", 2, 0.5, ["b"]), ("cell", 3, 0.9, None),
         ("Cell Line", 4, 0.7, ["c"]), ("line", 5, 0.1, [])],
        "surface string, wid long, rho double, categories array<string>")
    resolved = extract.lexicon_resolved(lexicon)
    assert {r.surface: r.wid for r in resolved.collect()} == {"big cell": 1, "cell line": 4, "cell": 3, "line": 5}
    got = [(r.text, r.start_pos, r.wid) for r in
           extract.lexicon_mentions(docs, resolved).orderBy("start_pos").collect()]
    # "Cell Line" (4-13) is longer than the overlapping "Big Cell" (0-8) and wins; shorter
    # candidates inside it ("Cell", "Line") go too; a double space breaks "big  cell".
    assert got == [("Cell Line", 4, 4), ("cell line", 18, 4), ("cell line", 34, 4)]


def test_relations_use_first_trigger_between(spark):
    docs = spark.createDataFrame([(1, "a x b y c. a y b")], "doc_id long, text string")
    lexicon = spark.createDataFrame([("a", 1, 0.5, []), ("b", 2, 0.5, []), ("c", 3, 0.5, [])],
                                    "surface string, wid long, rho double, categories array<string>")
    triggers = spark.createDataFrame([("X", "lx"), ("y", "ly")], "surface string, label string")
    mentions = extract.lexicon_mentions(docs, extract.lexicon_resolved(lexicon), keep_sentence=True)
    edges = extract.lexicon_relations(docs, mentions, triggers).orderBy("sentence_id", "edge_idx").collect()
    assert [(e.sentence_id, e.edge_idx, e.text, e.src_pos, e.dst_pos) for e in edges] == [
        (0, 0, "lx", 0, 4), (0, 1, "ly", 4, 8), (1, 0, "ly", 11, 15)]


def _brute_mentions(docs, surfaces):
    """Compare every run of words with every surface."""
    found = []
    for doc_id, text in docs:
        pieces = [(m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text or "")]
        runs = [(a, b) for i, (a, _) in enumerate(pieces) for j, (_, b) in enumerate(pieces[i:], i)
                if all(text[x[1]:y[0]] == " " for x, y in zip(pieces[i:j], pieces[i + 1:j + 1])) and text[a:b].lower() in surfaces]
        found += [(doc_id, a, text[a:b]) for a, b in runs
                  if not any(c < b and a < d and (d - c > b - a or d - c == b - a and c < a) for c, d in runs)]
    return sorted(found)


def test_runs_of_words_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["aa", "b", "Ccc", "d", "İx", "ΑΣ"]
    long_surface = " ".join(rng.choice(words) for _ in range(200)).lower()
    surfaces = {" ".join(rng.choice(words).lower() for _ in range(rng.choice([1, 2, 2, 3, 5]))) for _ in range(25)} | {long_surface, "b-d", "no match", " aa"}
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ". ", "-", "\n"]) for _ in range(rng.choice([0, 3, 80])))) for i in range(60)]
    docs += [(60, "x " + long_surface.upper() + " y"), (61, None), (62, " . "), (63, "b")]
    lexicon = spark.createDataFrame([(s, i, 0.5, ["a"]) for i, s in enumerate(sorted(surfaces))], "surface string, wid long, rho double, categories array<string>")
    resolved = extract.lexicon_resolved(lexicon)
    got = extract.lexicon_mentions(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), resolved)
    assert sorted((r.doc_id, r.start_pos, r.text) for r in got.collect()) == _brute_mentions(docs, surfaces)


def test_plans_do_not_grow_with_the_longest_term_or_shuffle_texts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")

    def plan(surface):
        lexicon = spark.createDataFrame([(surface, 1, 0.5, ["a"])], "surface string, wid long, rho double, categories array<string>")
        found = extract.find_terms(docs, extract.lexicon_resolved(lexicon).select("surface", "wid"))
        return found._jdf.queryExecution().executedPlan().toString()

    short, long = plan("one"), plan(" ".join(["word"] * 300))
    assert len(long) < 1.1 * len(short)
    below_join = short[short.index("ArrowEvalPython"):]
    assert "Exchange" not in below_join[:below_join.index("BroadcastExchange")]


def test_a_trigger_is_a_single_word(spark):
    docs = spark.createDataFrame([(1, "a leads to b")], "doc_id long, text string")
    lexicon = spark.createDataFrame([("a", 1, 0.5, []), ("b", 2, 0.5, [])], "surface string, wid long, rho double, categories array<string>")
    for surface, edges in (("leads to", 0), ("Leads", 1)):
        triggers = spark.createDataFrame([(surface, "x")], "surface string, label string")
        assert extract.extract_graphs(docs, lexicon, triggers)[1].count() == edges


def test_memory_does_not_grow_with_the_texts_handed_over_together(spark):
    find = extract._find_runs(None).func

    def peak(texts, pieces=1000):
        def column(values):
            return pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * pieces), pa.array(np.tile(values, texts * pieces // 2)))

        batch = column(np.array([99, extract.GAP_SPACE])), pa.array(np.zeros(texts, np.int32)), column(np.array([4, 1], np.int32))
        tracemalloc.start()
        found = [(len(part), len(part.flatten())) for part in find(iter([batch]))]
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [sum(n) for n in zip(*found)] == [texts, texts * pieces // 2]
        return most

    assert peak(3000) < 1.2 * peak(300)


def test_texts_looked_through_in_parts_give_the_same_runs(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "Aa b. c " * (i % 5)) for i in range(40)] + [(40, None)], "doc_id long, text string").coalesce(1)
    whole = sorted(extract.text_segments(docs).collect())
    monkeypatch.setattr(extract, "PIECES_AT_ONCE", 7)
    assert sorted(extract.text_segments(docs).collect()) == whole and len(whole) == 240


def _texts_naming_their_batch(spark):
    """1,200 texts in one partition; each is the number of rows that Python got together with it."""
    def name(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([str(len(batch))] * len(batch))], ["doc_id", "text"])

    lexicon = spark.range(1, 1201).selectExpr("cast(id as string) surface", "id wid", "0.5D rho", "cast(null as array<string>) categories")
    return spark.range(0, 1200, 1, 1).mapInArrow(name, "doc_id long, text string"), lexicon


def test_graphs_are_extracted_from_few_texts_at_a_time(spark):
    docs, lexicon = _texts_naming_their_batch(spark)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    mentions, _ = extract.extract_graphs(docs, lexicon, spark.createDataFrame([("leads", "x")], "surface string, label string"))
    sizes = [int(m.text) for m in mentions.collect()]
    assert len(sizes) == 1200 and max(sizes) <= extract.TEXTS_AT_ONCE
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_mentions_are_written_from_few_texts_at_a_time(spark, monkeypatch):
    docs, lexicon = _texts_naming_their_batch(spark)
    monkeypatch.setattr(jobs, "_article_documents", lambda *_: docs)
    monkeypatch.setattr(jobs, "read_table", lambda *_: lexicon)
    sizes = [int(m.text) for m in jobs.lexicon_mentions(spark, "").collect()]
    assert len(sizes) == 1200 and max(sizes) <= extract.TEXTS_AT_ONCE
