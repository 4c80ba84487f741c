"""The corpus-wide graph and the extractor comparison against plain Python."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from textgraph import jobs
from textgraph.operators import corpus_graph
from textgraph.plans.feed_graphs import load_feed_graphs


def _plain_graph(nodes, edges):
    at, names = {}, defaultdict(Counter)
    for n in nodes:
        if n.wid is not None and n.text is not None:
            names[n.wid][n.text] += 1
        if n.node_id is not None and (n.doc_id, n.node_id) not in at or n.node_id is not None and n.node_key < at[n.doc_id, n.node_id][0]:
            at[n.doc_id, n.node_id] = (n.node_key, n.wid)
    found = defaultdict(list)
    for e in edges:
        a, b = (at.get((e.doc_id, p), (0, None))[1] for p in (e.src_pos, e.dst_pos))
        if a is not None and b is not None:
            found[a, e.text, b].append(e.doc_id)
    name = lambda w: min(names[w], key=lambda t: (-names[w][t], t)) if names[w] else None
    return {k: (name(k[0]), name(k[2]), len(d), len(set(d))) for k, d in found.items()}


def test_merging_in_parts_equals_one_run_and_plain_python(spark, small_tables, scratch):
    g = load_feed_graphs(spark, small_tables)
    for part in (0, 1):
        mine = F.pmod("doc_id", F.lit(2)) == part
        corpus_graph.merge_into_graph(g.nodes.where(mine), g.edges.where(mine), scratch)
    merged = sorted(map(str, corpus_graph.read_graph(spark, scratch).collect()))
    whole = jobs.corpus_graph(spark, small_tables).collect()
    assert merged == sorted(map(str, whole))
    assert {tuple(r)[:3]: tuple(r)[3:7] for r in whole} == _plain_graph(g.nodes.collect(), g.edges.collect())


def test_importance_solves_its_equations(spark, small_tables):
    graph = jobs.corpus_graph(spark, small_tables).collect()
    wids = sorted({w for r in graph for w in (r.source_wid, r.target_wid)})
    at, n = {w: i for i, w in enumerate(wids)}, len(wids)
    step = np.zeros((n, n))
    for r in graph:
        step[at[r.target_wid], at[r.source_wid]] += r.edges
    leaving = step.sum(axis=0)
    step = np.where(leaving > 0, step / np.maximum(leaving, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {r.wid: r.importance for r in jobs.entity_importance(spark, small_tables).collect()}
    assert set(got) == set(wids) and all(abs(got[w] / want[at[w]] - 1) < 1e-3 for w in wids)


def test_candidates_are_bridged_but_never_linked(spark):
    nodes = spark.createDataFrame([(1, "aspirin", ["drug"]), (2, "gout", ["disease"]), (3, "G1", ["gene"]), (4, "P1", ["protein", "drug"]), (5, "flu", ["disease"]), (6, None, None)],
                                  "wid long, text string, categories array<string>")
    graph = spark.createDataFrame([(1, 3), (3, 2), (4, 1), (4, 2), (1, 5), (5, 3), (3, 3)], "source_wid long, target_wid long")
    out = {(r.drug_wid, r.disease_wid): (r.drug, r.disease, r.bridges, r.bridge_wids) for r in corpus_graph.repurposing_candidates(graph, nodes).collect()}
    assert out == {(1, 2): ("aspirin", "gout", 2, [3, 4])}


def test_agreement_adds_up_to_the_mentions(spark, small_tables):
    rows = {r.doc_id: r for r in jobs.extractor_agreement(spark, small_tables).collect()}
    mentions = Counter(r.doc_id for r in jobs.lexicon_mentions(spark, small_tables).select("doc_id").collect())
    assert rows and all(r.both + r.extractor_only == mentions[d] and r.same_entity <= r.both for d, r in rows.items())
    totals = jobs.article_relation_totals(spark, small_tables).collect()
    assert sum(r["count"] for r in totals) == jobs.lexicon_relations(spark, small_tables).count()
    assert all(r.extractor_count <= r["count"] for r in totals) and any(r.annotator_count for r in totals)
