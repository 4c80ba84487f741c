import hashlib
import re

import numpy as np
import pytest

from textgraph.llm import fill_in_middle as fim

DOCS = "doc_id bigint, text string, n string"
TEXTS = [None, "", "a", "one two, three!", "Ünï cödé \U0001f600 text", "already <M> here", "ends with <", "<S", "x\r\n\ty  z",
         "word " * 30000, "." * 70000, "ab<P", "S>P>M>"]


def _expected(doc_id, text):
    text = text or ""
    ends = [0] + [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text, re.S)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, low, high - low, s + p + m if form == "spm" else p + s + m


def test_cuts_forms_and_round_trip(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(130)] + [(3, TEXTS[3], "x")]
    cut = fim.fill_in_middle(spark.createDataFrame(rows, DOCS).repartition(3)).withColumn("back", fim.original_text())
    out = cut.collect()
    assert len(out) == len(rows) and {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert tuple(r[1:6]) == _expected(r.doc_id, TEXTS[r.doc_id % len(TEXTS)])
        assert r.back == (TEXTS[r.doc_id % len(TEXTS)] or "")


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some words here", "x")], DOCS)
    assert fim.fill_in_middle(docs).withColumn("back", fim.original_text()).first().back == "some words here"
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("share, kind", [(0.01, "array"), (0.5, "bitmap"), (0.9999, "runs"), (1.0, "runs")])
def test_every_member_is_found_by_rank(share, kind):
    present = np.random.default_rng(2).random(200_000) < share
    members = fim.BoundarySet(present)
    offsets = np.flatnonzero(present)
    assert len(members) == len(offsets) and members.containers[0][1] == kind
    for k in [*range(0, len(offsets), 997), len(offsets) - 1]:
        assert members.select(k) == offsets[k]
    with pytest.raises(IndexError):
        members.select(len(offsets))
