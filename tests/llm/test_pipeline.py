"""The whole corpus pipeline: what each stage drops, and what it must keep."""

import os
import struct
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from textgraph.llm.common import materialize

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _block string, n string, rep string, length string"


def _line(word, n=14):
    return " ".join(f"{word}{chr(97 + (i * 7 + len(word)) % 26)}" for i in range(n))


def test_stages_drop_what_they_should(spark, tmp_path):
    story = "\n".join(_line(w) for w in ("red", "green", "blue", "black", "white", "grey"))
    near = " ".join(f"{a}{b}" for a in "qwrtpsdfg" for b in "aeiou") * 3
    leak = _line("benchmark", 20)
    rows = {1: story, 2: story, 3: near, 4: near + " end", 5: f"before {leak} after", 6: "1 2 3", 7: None, 8: "", 9: "short", 10: "another text altogether, kept"}
    docs = spark.createDataFrame([(d, t, None if d % 2 else "en", "s", len(t or ""), *"abcd") for d, t in rows.items()]
                                 + [(None, "a row without an id stays", None, None, None, *"abcd")], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.schema.simpleString() == spark.read.parquet(str(tmp_path / "documents.parquet")).schema.simpleString()
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert ids.count(None) == 1
        left.append(set(ids) - {None})
    assert left == [{1, 2, 3, 4, 5, 9, 10}, {1, 3, 4, 5, 9, 10}, {1, 3, 5, 9, 10}, {1, 3, 9, 10}]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 3, 9, 10, None} and len({r.sequence_id for r in packed}) == 1


def test_pipeline_over_odd_tables(spark, tables_root):
    out = corpus_pipeline.run(spark, f"{tables_root}/odd")
    fullest = out.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert 0 < fullest <= 4096 and out.select("doc_id", "piece").distinct().count() == out.count()


def test_packed_sequences_hold_the_tokens(spark):
    texts = {1: "one two three", 2: "long words " * 3000, 3: None, 4: "the last one."}
    packed = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == struct.pack(f"<{len(ids)}I", *ids)
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length for r in pieces)
