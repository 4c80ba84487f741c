"""Declared schemas of the inputs and of the graph documents.

Inputs are always read with these schemas: no inference at scale, and a drifted file
fails loudly instead of silently changing a type.
"""

from pyspark.sql import types as T

CATEGORIES = T.ArrayType(T.StringType())

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_pos", T.IntegerType()),
    T.StructField("pmcid", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("pub_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("full_text", T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("sections", T.ArrayType(T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("text", T.StringType()),
        ]))),
    ])),
])

# The columns a Kafka source yields (the ones the jobs use).
FEED_RECORDS = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

ANNOTATOR_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("surface", T.StringType()),
    T.StructField("wid", T.LongType()),
    T.StructField("rho", T.DoubleType()),
    T.StructField("categories", CATEGORIES),
])

TRIGGER_WORDS = T.StructType([
    T.StructField("surface", T.StringType()),
    T.StructField("label", T.StringType()),
])

ENTITY_TOTALS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("categories", CATEGORIES),
    T.StructField("count", T.LongType()),
])

RELATION_TOTALS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("count", T.LongType()),
])

GRAPH_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("viewer", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("doc_id", T.LongType()),
])

# Decoded annotator reply body. Node members are keyed by node key; edge ends refer to keys.
REPLY_NODE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("start_pos", T.LongType()),
    T.StructField("end_pos", T.LongType()),
    T.StructField("wid", T.LongType()),
    T.StructField("rho", T.DoubleType()),
    T.StructField("categories", CATEGORIES),
])
REPLY_EDGE = T.StructType([
    T.StructField("src_pos", T.LongType()),
    T.StructField("dst_pos", T.LongType()),
    T.StructField("edge_name", T.StringType()),
])
REPLY_BODY = T.StructType([
    T.StructField("nodes", T.MapType(T.StringType(), REPLY_NODE)),
    T.StructField("sentences", T.ArrayType(T.StructType([
        T.StructField("edges", T.ArrayType(REPLY_EDGE)),
    ]))),
])

GRAPH_NODE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("categories", CATEGORIES),
    T.StructField("wid", T.LongType()),
    T.StructField("rho", T.DoubleType()),
])
GRAPH_LINK = T.StructType([
    T.StructField("source", T.LongType()),
    T.StructField("target", T.LongType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "articles": ARTICLES,
    "feed_records": FEED_RECORDS,
    "annotator_replies": ANNOTATOR_REPLIES,
    "article_replies": ANNOTATOR_REPLIES,
    "lexicon": LEXICON,
    "trigger_words": TRIGGER_WORDS,
    "entity_snapshot": ENTITY_TOTALS,
    "relation_snapshot": RELATION_TOTALS,
    "graph_lookups": GRAPH_LOOKUPS,
}
