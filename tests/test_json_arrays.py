"""Large JSON arrays are read by many tasks, with the rows that one task would read."""

import json
import os
import random

import pytest

from textgraph.sources import articles
from textgraph.sources.json_arrays import array_objects

ODD = ['}, {', '{"a": "', '\\', '\\"}', ']}]', '"', '{{{', 'plain words', '\n', 'é𝛼', '', '\\\\"']


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("indent", [None, 1])
def test_objects_are_cut_at_their_ends(spark, scratch, small_blocks, indent):
    rng = random.Random(3)
    some = lambda: "".join(rng.choices(ODD, k=rng.randrange(6)))
    files = [[{"n": n, "text": some() * rng.choice([1, 1, 40]), "parts": [{"t": some()} for _ in range(rng.randrange(4))]}
              for n in range(count)] for count in (60, 1, 0)]
    for i, rows in enumerate(files):
        with open(os.path.join(scratch, f"file {i}.json"), "w") as f:
            json.dump(rows, f, indent=indent, ensure_ascii=False)
    objects = array_objects(spark, [scratch])
    assert spark.read.option("lineSep", "}").text(scratch).rdd.getNumPartitions() > 10
    found = [json.loads(r.text) for r in objects.collect()]
    assert sorted(map(json.dumps, found)) == sorted(json.dumps(row) for rows in files for row in rows)


def test_large_and_small_article_files_together(spark, scratch, small_blocks, monkeypatch):
    item = lambda n: {"article_id": n, "received_at": "2025-03-01T10:00:00Z", "pub_date": "2024-02-03",
                      "full_text": {"text": f"{n} }}, {{", "sections": [{"title": None, "text": "[x]"}]}}
    for name, ids in (("large.json", range(30)), ("small.json", [99])):
        with open(os.path.join(scratch, name), "w") as f:
            json.dump([item(n) for n in ids], f)
    plain = sorted(map(str, articles.read_articles(spark, scratch).collect()))
    monkeypatch.setattr(articles, "LARGE_FILE", 1000)
    split = articles.read_articles(spark, scratch)
    assert sorted(map(str, split.collect())) == plain and len(plain) == 31
