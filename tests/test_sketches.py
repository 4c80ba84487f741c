"""Frequent-items error bound and distinct counts on a skewed table built here."""

import datetime as dt
import random

from textgraph.operators import sketches

UTC = dt.timezone.utc


def test_approx_top_entities_bound(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            key = "hot"          # one key holds a third of all rows
        else:
            key = f"k{int(rng.paretovariate(1.2)) % 400}"
        rows.append((i % 50, t0, key, ["c"] if i % 2 else []))
    nodes = spark.createDataFrame(rows, "doc_id long, ts timestamp, text string, categories array<string>") \
        .repartition(7)
    eps = 0.01
    got = sketches.approx_top_entities(nodes, 10, eps).collect()
    exact = {}
    for _, _, t, c in rows:
        exact[(t, tuple(c))] = exact.get((t, tuple(c)), 0) + 1
    n = len(rows)
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) <= 10
    for r in got:
        true = exact[(r.text, tuple(r.categories))]
        assert abs(true - r.est_count) <= eps * n
        assert true >= tenth - 2 * eps * n
    keys = {(r.text, tuple(r.categories)) for r in got}
    for k, v in exact.items():
        if v > tenth + 2 * eps * n:
            assert k in keys


def test_distinct_per_day(spark):
    t0 = dt.datetime(2025, 3, 1, 5, tzinfo=UTC)
    docs = spark.createDataFrame([(1, t0), (2, t0 + dt.timedelta(days=2))], "doc_id long, ts timestamp")
    nodes = spark.createDataFrame([(1, t0, f"e{i}", ["x"]) for i in range(300)] +
                                  [(2, t0 + dt.timedelta(days=2), "e1", ["x"])],
                                  "doc_id long, ts timestamp, text string, categories array<string>")
    got = [r.est_entities for r in sketches.approx_distinct_per_day(docs, nodes).orderBy("day_start").collect()]
    assert abs(got[0] - 300) <= 15 and got[1] == 0 and abs(got[2] - 1) < 0.5
