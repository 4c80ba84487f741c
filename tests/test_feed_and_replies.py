"""Feed classification, document choice, late records and reply flattening on small
records built here. All messages and replies are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from textgraph.sources import feed, replies

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _rec(offset, partition, minutes, key, value):
    return (offset, partition, T0 + dt.timedelta(minutes=minutes), key, value, "topic", 0)


RECORDS = [
    _rec(0, 0, 0, b"7", b'{"text": "alpha"}'),
    _rec(0, 0, 0, b"7", b'{"text": "alpha"}'),                      # replayed copy
    _rec(1, 0, 5, b"7", b'{"text": "alpha"}'),                      # republished later
    _rec(2, 0, 6, None, b'{"text": "keyless", "@version": "1"}'),
    _rec(3, 0, 7, b"8", b'{"text": 5}'),
    _rec(4, 0, 8, b"9", b'{"text": ""}'),
    _rec(5, 0, 9, b"10", None),
    _rec(6, 0, 10, b"11", b'\xff\xfe{"text": "x"}'),
    _rec(7, 0, 11, b"12", b'{"text": "trunc'),
    _rec(8, 0, 12, b"13", b'["text"]'),
    _rec(9, 0, -200, b"14", b'{"other": 1}'),                       # far behind earlier offsets
    _rec(0, 1, 1, b"x1", b'{"text": "bad key"}'),
]
SCHEMA = "offset long, partition int, timestamp timestamp, key binary, value binary, topic string, timestamp_type int"


def test_classify_and_documents(spark):
    records = spark.createDataFrame(RECORDS, SCHEMA)
    classified = feed.classify_records(records)
    rejects = {(r.partition, r.offset): r.reason for r in feed.feed_rejects(classified).collect()}
    assert rejects == {(0, 3): "no_text", (0, 4): "no_text", (0, 5): "no_value", (0, 6): "bad_encoding",
                       (0, 7): "bad_json", (0, 8): "bad_json", (0, 9): "no_text"}
    docs = {r.doc_id: (r.partition, r.offset, r.text) for r in feed.feed_documents(classified).collect()}
    assert docs == {7: (0, 0, "alpha"), (0 << 40) + 2: (0, 2, "keyless"), (1 << 40) + 0: (1, 0, "bad key")}
    distinct = records.dropDuplicates(["partition", "offset"]).count()
    assert distinct == len(rejects) + classified.where("reason is null").dropDuplicates(["partition", "offset"]).count()


def test_late_records(spark):
    late = feed.late_records(spark.createDataFrame(RECORDS, SCHEMA)).collect()
    assert [(r.partition, r.offset, r.lateness_us) for r in late] == [(0, 9, 212 * 60 * 1_000_000)]


BODY_OK = ('{"nodes": {"5": {"text": "a", "start_pos": 5, "end_pos": 6, "wid": 1, "rho": NaN, "categories": ["x"]},'
           ' "T2": {"text": "b"}, "5": {"text": "c", "start_pos": 5}},'
           ' "sentences": [{"edges": [{"src_pos": 5, "dst_pos": 9, "edge_name": null},'
           ' {"src_pos": 5, "dst_pos": 5, "edge_name": "r"}]}, {}, {"edges": [{"src_pos": 1, "dst_pos": 2}]}]}')
REPLIES = [
    (1, 100, 1, T0, 503, None),
    (2, 100, 2, T0 + dt.timedelta(seconds=1), 200, BODY_OK),
    (3, 100, 3, T0 + dt.timedelta(seconds=2), 200, '{"nodes": {}, "sentences": []}'),
    (4, 200, 1, T0, 200, '{"nodes": {"1": '),
    (5, 300, 1, T0, 500, "<html>error</html>"),
    (6, 400, 1, T0, 200, '{"nodes": [], "sentences": []}'),
]
REPLY_SCHEMA = "reply_id long, doc_id long, attempt int, requested_at timestamp, status int, body string"


def test_outcomes_and_flattening(spark):
    parsed = replies.parse_replies(spark.createDataFrame(REPLIES, REPLY_SCHEMA))
    outcomes = {r.doc_id: (r.attempts, r.outcome, r.reply_id, r.nodes, r.edges)
                for r in replies.annotation_outcomes(parsed).collect()}
    assert outcomes == {100: (3, "ok", 2, 2, 3), 200: (1, "bad_reply", None, None, None),
                        300: (1, "failed", None, None, None), 400: (1, "bad_reply", None, None, None)}
    chosen = replies.chosen_replies(parsed, replies.annotation_outcomes(parsed))
    nodes = {r.node_key: r for r in replies.reply_nodes(chosen).collect()}
    assert set(nodes) == {"5", "T2"}
    assert nodes["5"].text == "c" and nodes["5"].rho is None and nodes["5"].node_id == 5
    assert nodes["T2"].node_id is None
    edges = sorted((r.sentence_id, r.edge_idx, r.text, r.src_pos, r.dst_pos)
                   for r in replies.reply_edges(chosen).collect())
    assert edges == [(0, 0, None, 5, 9), (0, 1, "r", 5, 5), (2, 0, None, 1, 2)]


def test_nan_rho_is_kept(spark):
    body = '{"nodes": {"1": {"text": "a", "rho": NaN}}, "sentences": []}'
    parsed = replies.parse_replies(spark.createDataFrame([(1, 1, 1, T0, 200, body)], REPLY_SCHEMA))
    chosen = replies.chosen_replies(parsed, replies.annotation_outcomes(parsed))
    row = replies.reply_nodes(chosen).select(F.isnan("rho").alias("nan")).first()
    assert row.nan
