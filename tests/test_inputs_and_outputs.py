"""Layouts of input tables, odd messages, and outputs that jobs must leave behind."""

import json
import os

import pytest
from pyspark.sql import functions as F

from textgraph import jobs
from textgraph.functions.scan import range_block, running_aggregate
from textgraph.plans.exports import graph_json
from textgraph.session import checkpoint_root
from textgraph.sinks.writers import snapshot_versions
from textgraph.sources import articles, feed
from textgraph.sources.replies import is_json_object
from textgraph.streaming import totals


@pytest.fixture(scope="module")
def part_files(spark, small_tables, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("feed_records", "annotator_replies"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.feed_ingest, jobs.graph_stream, jobs.stream_entity_totals,
                                 jobs.stream_relation_totals, jobs.stream_document_histogram])
def test_streams_read_files_and_folders_alike(spark, small_tables, part_files, job):
    want, got = (sorted(map(str, job(spark, d).collect())) for d in (small_tables, part_files))
    assert got == want and want


def test_null_labels_keep_their_running_count(spark):
    rows = spark.createDataFrame([(None, h, 1) for h in range(4)] + [("a", h, 1) for h in range(0, 4, 2)], "label string, h int, n long")
    rows = rows.withColumn("ts", F.timestamp_seconds(F.col("h") * 3600))
    out = running_aggregate(rows, "n", "sum", ["ts"], range_block(rows, F.unix_micros("ts"), blocks=3), ["label"])
    assert sorted((r.h, r.running) for r in out.where("label is null").collect()) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_text_after_the_object_is_no_json(spark):
    cases = {'{"text":"a"}': True, ' {"text":"a"}\n': True, '{"text":"a"} trailing': False, '{"text":"a"}{"b":1}': False,
             '{"text":"a"},{"b":1}': False, '{"text":"a"}] [': False, '{"text":"a"}} {': False, '[1]': False, '{"text":"a"': False, '{"a":NaN}': True}
    out = spark.createDataFrame([(c,) for c in cases], "c string").select("c", is_json_object(F.col("c")).alias("ok")).collect()
    assert {r.c: r.ok for r in out} == cases
    keys = spark.createDataFrame([(b"7",), (b"7\n",), (b"-7",)], "key binary").select(feed.key_as_doc_id().alias("id")).collect()
    assert [r.id for r in keys] == [7, None, None]


def test_article_files_as_arrays_and_as_lines(spark, scratch):
    rows = [{"full_text": {"text": f"article {i}", "sections": []}} for i in range(5)]
    with open(os.path.join(scratch, "a.json"), "w") as f:
        json.dump(rows, f, indent=1)
    with open(os.path.join(scratch, "b.jsonl"), "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in rows)
    one, two = (articles.article_documents(articles.read_articles(spark, os.path.join(scratch, name), fmt)).collect()
                for name, fmt in (("a.json", "json"), ("b.jsonl", "jsonl")))
    assert sorted((r.doc_id, r.text) for r in one) == sorted((r.doc_id, r.text) for r in two)
    assert len({r.doc_id for r in one}) == 5 and all(r.doc_id >= 0 for r in one)


def test_exports_write_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        graphs = spark.createDataFrame([(1, 0)], "doc_id long, s long").select(
            "doc_id", F.timestamp_seconds("s").alias("ts"), F.array().alias("nodes"), F.array().alias("links"))
        assert json.loads(graph_json(graphs).first().json)["timestamp"] == "1970-01-01T00:00:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_upserts_replace_the_snapshot_in_place(spark, small_tables):
    root = os.path.join(checkpoint_root(spark), "relation-totals")
    before = len(snapshot_versions(spark, root))
    first = jobs.relation_totals_upsert(spark, small_tables)
    second = jobs.relation_totals_upsert(spark, small_tables)
    assert len(snapshot_versions(spark, root)) == before + 2
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


@pytest.mark.parametrize("job,name", [
    (jobs.article_ingest, "article-documents"), (jobs.article_publish, "article-topic"), (jobs.lexicon_mentions, "lexicon-nodes"),
    (jobs.node_arrays, "node-arrays"), (jobs.graph_json_export, "graph-documents-lines")])
def test_jobs_leave_their_output(spark, small_tables, job, name):
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    rows = job(spark, small_tables).count()
    made = [d for d in set(os.listdir(root)) - before if d.startswith(name)]
    assert len(made) == 1
    path = os.path.join(root, made[0])
    assert (spark.read.text(path) if name.endswith("lines") else spark.read.parquet(path)).count() == rows > 0


def test_folder_of_mixed_article_files(spark, scratch):
    from textgraph.plans.articles import load_article_files
    item = lambda text, *parts: {"full_text": {"text": text, "sections": [{"title": "t", "text": p} for p in parts]}}
    files = {"one.json": json.dumps([item("a", "b"), item("x [1]\n[2]"), item(None)]), "two 2.json": json.dumps([item("ab"), item(" ")], indent=1),
             "three.json": "\n".join(map(json.dumps, [item("ab"), item("", "x [1]\n[2]"), item("[c]")]))}
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    loaded = load_article_files(spark, folder, os.path.join(scratch, "first")).collect()
    assert {r.text: r.copies for r in loaded} == {"ab": 3, "x [1]\n[2]": 2, "[c]": 1}
    assert spark.read.parquet(os.path.join(scratch, "first", "rejects")).count() == 2
    os.makedirs(os.path.join(scratch, "again"))
    with open(os.path.join(scratch, "again", "x.json"), "w") as f:
        f.write(json.dumps(item("a", "", "b")))
    again = load_article_files(spark, os.path.join(scratch, "again"), os.path.join(scratch, "second")).collect()
    assert [(r.doc_id, r.copies) for r in again] == [(next(r.doc_id for r in loaded if r.text == "ab"), 1)]
