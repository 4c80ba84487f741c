import random

import numpy as np
import pyarrow as pa

from textgraph.llm import ngram_join
from textgraph.llm.common import few_texts
from textgraph.llm.components import connected_components
from textgraph.session import TEXTS_AT_ONCE

DOCS = "doc_id bigint, text string, component_id string"


def _brute(rows, words=4, percent=85):
    sets = {}
    for doc_id, text, _ in rows:
        found = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
        width = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set()
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: (len(sets[d]), top(d)) for d in ids}


def _rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=60))
    rows = [(900, None, "x"), (901, "", "x"), (902, " \n\t ", None), (903, "one", "x"), (904, "ONE", "x"), (905, "one two three", "x"), (906, "one two", "x")]
    for base in range(25):
        text = rng.choices(vocabulary, k=rng.choice([4, 5, 9, 40, 120, 300]))
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(copy) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy) + (" " + shared if base % 3 == 0 else ""), "x"))
    return rows


def test_groups_equal_brute_force(spark, monkeypatch):
    for seed, block in ((1, 2_000_000), (2, 900)):  # the second seed cuts families into blocks
        monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
        rows = _rows(seed)
        out = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == _brute(rows)
        assert len(out) == len(rows)


def test_repeated_rows_count_once(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), "x"), (2, " ".join(words[:-3]), "x"), (3, "alone", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows + rows, DOCS).repartition(3)
    out = ngram_join.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in out) == [(1, 1, 1)] * 2 + [(2, 1, 1)] * 2 + [(3, 3, 0)] * 2
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3]


def test_tree_walk_counts_every_link():
    rng = np.random.default_rng(5)
    base = rng.permutation(200).astype(np.uint64)
    sets = [base[:n] for n in (200, 190, 180, 3, 1)] + [np.sort(rng.permutation(260)[:200]).astype(np.uint64) for _ in range(4)]
    tree = ngram_join.PrefixTree(sets, 60)
    for x, i in enumerate(tree.order):
        expected = {j for j in range(len(sets)) if j != i and 100 * len(np.intersect1d(sets[i], sets[j])) >= 60 * len(np.union1d(sets[i], sets[j]))}
        assert {tree.order[y] for y in tree.linked(x)} == expected


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (200, 201)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert out == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_empty_table_has_no_groups(spark):
    assert ngram_join.keep_one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def test_sets_are_made_from_few_texts_at_a_time(spark):
    def name(batches):
        """Texts of as many words as rows came to Python together."""
        for batch in batches:
            text = " ".join(f"w{i}" for i in range(len(batch)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text] * len(batch))], ["doc_id", "text"])

    docs = spark.range(0, 1200, 1, 1).mapInArrow(name, "doc_id long, text string")
    sizes = [r.n_shingles for r in ngram_join.near_duplicate_groups(docs, words=1).collect()]
    assert len(sizes) == 1200 and max(sizes) <= TEXTS_AT_ONCE


def test_few_ngrams_are_held_at_a_time_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SAMPLED_AT_ONCE", 50)
    rows = _rows(3)
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows)


def test_rows_are_worked_on_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200)})
    parts = list(few_texts([batch]))
    assert [len(p) for p in parts] == [500, 500, 200] and pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
