"""DataFrame queries against reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from textgraph import jobs
from textgraph.operators.extract import LEXICON_RESOLVED_SQL
from textgraph.sources.articles import ARTICLE_REJECTS_SQL
from textgraph.sources.feed import FEED_REJECTS_SQL, LATE_FEED_RECORDS_SQL

TABLES = ["feed_records", "lexicon", "articles", "annotator_replies", "trigger_words", "graph_lookups"]
CASES = [
    ("feed_rejects", FEED_REJECTS_SQL, jobs.feed_rejects),
    ("late_feed_records", LATE_FEED_RECORDS_SQL, jobs.late_feed_records),
    ("lexicon_resolved", LEXICON_RESOLVED_SQL, jobs.lexicon_resolved),
    ("article_rejects", ARTICLE_REJECTS_SQL, jobs.article_rejects),
]


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return sorted((tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_root, folder, name, sql, job):
    path = os.path.join(tables_root, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in job(spark, path).collect()), key=repr)
    assert got == _duck(path, sql)
