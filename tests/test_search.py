"""The graph of the documents that a word search finds."""

from textgraph import jobs
from textgraph.operators.search import search_network


def test_network_of_found_documents(spark):
    docs = spark.createDataFrame(
        [(1, "Mice got a dose. Abc blocks def. ABC blocks def."), (2, "The dose for mice: abc blocks def; def blocks def."),
         (3, "Mice dosed. Abc blocks def."), (4, "Abc blocks def."), (5, None), (6, "mice dose")], "doc_id bigint, text string")
    lexicon = spark.createDataFrame([("abc", 7, 0.5, ["drug"]), ("def", 8, 0.5, None)],
                                    "surface string, wid bigint, rho double, categories array<string>")
    triggers = spark.createDataFrame([("blocks", "inhibits")], "surface string, label string")
    rows = [tuple(r) for r in search_network(docs, lexicon, triggers, ["MICE", "dose"]).collect()]
    assert sorted(rows) == [(7, "inhibits", 8, "ABC", "def", 3, 2), (8, "inhibits", 8, "def", "def", 1, 1)]
    assert search_network(docs, lexicon, triggers, ["mice", "rats"]).count() == 0


def test_trends_add_up_to_the_network(spark, small_tables):
    network, trends = (job(spark, small_tables, ["Mice"]).collect() for job in (jobs.search_network, jobs.search_trends))
    summed = {}
    for r in trends:
        key = (r.source_wid, r.relation, r.target_wid, r.source, r.target)
        edges, documents = summed.get(key, (0, 0))
        summed[key] = edges + r.edges, documents + r.documents
    assert summed == {(r.source_wid, r.relation, r.target_wid, r.source, r.target): (r.edges, r.documents) for r in network}
    assert len({r.year for r in trends}) > 2
