"""Categories learned from entity names."""

import os

from pyspark.ml import PipelineModel

from textgraph.operators.categories import entity_names, fill_in_categories, predict_categories

LEXICON = "surface string, wid bigint, categories array<string>"
NODES = "text string, wid bigint, categories array<string>"


def test_names_tell_the_category(spark, scratch):
    known = [(f"{stem}{end}", 10 * i + j + 1, [category]) for i, stem in enumerate(["dor", "mel", "tav", "quin", "bos", "ler"])
             for j, (end, category) in enumerate([("itis", "disease"), ("mycin", "drug"), ("ase", "protein")])]
    held = [("Varmycin", 100, ["drug", None]), ("polase", 105, ["protein"])]
    lexicon = spark.createDataFrame(known + held + [("sunitis", 201, None), ("nomycin", None, ["drug"])], LEXICON)
    nodes = spark.createDataFrame([("Kelase", 202, []), ("Kelase", 202, [None]), (None, 203, None), ("sunitis", 201, [])], NODES)
    names = entity_names(lexicon, nodes)
    found = {r.wid: (r.held_out, r.category) for r in fill_in_categories(names, scratch).collect()}
    assert found.pop(203)[1] in {"disease", "drug", "protein"}
    assert found == {100: (True, "drug"), 105: (True, "protein"), 201: (False, "disease"), 202: (False, "protein")}
    assert tuple(spark.read.parquet(os.path.join(scratch, "accuracy")).first()) == (2, 1.0, 0.5)
    again = predict_categories(PipelineModel.load(os.path.join(scratch, "model")), names.where("wid = 201"))
    assert [tuple(r) for r in again.collect()] == [(201, "disease")]


def test_nothing_to_learn_from(spark, scratch):
    lexicon = spark.createDataFrame([("abc", 5, ["drug"]), ("def", 7, None)], LEXICON)
    filled = fill_in_categories(entity_names(lexicon, spark.createDataFrame([], NODES)), scratch)
    assert filled.columns == ["wid", "held_out", "category"] and filled.isEmpty()
