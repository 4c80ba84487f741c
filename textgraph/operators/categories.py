"""Learn from named entities which category a name belongs to, and fill in missing categories.

Entities without a category drop out of totals and clustering. Their names tell much: the
endings of words and the shape of codes differ between drugs, genes and diseases. A naive
Bayes model learns these from the entities that have categories; part of these are held out
to measure how well it does.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_ENDING = 6
FEATURES = 1 << 14
HELD_OUT_OF = 5  # entities whose id is a multiple of this are held out


def entity_names(lexicon: DataFrame, nodes: DataFrame) -> DataFrame:
    """``wid, name, categories``: each distinct way in which the lexicon and the graphs name an entity."""
    listed = lexicon.select("wid", F.col("surface").alias("name"), "categories")
    seen = nodes.select("wid", F.col("text").alias("name"), "categories")
    return listed.union(seen).where("wid is not null").distinct()


def name_features(name: Column) -> Column:
    """Endings of every word, digits counting as one sign."""
    words = F.split(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), "[0-9]", "0"), r"[\s-]+")
    endings = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_ENDING)), lambda n: F.when(F.length(w) >= n, F.right(w, n)).otherwise(F.concat(F.lit("^"), w))))
    return F.array_distinct(F.flatten(endings))


def own_categories(names: DataFrame) -> DataFrame:
    """``wid, categories, held_out`` for every entity; null items don't count as categories."""
    each = names.select("wid", F.explode_outer("categories").alias("category"))
    known = each.groupBy("wid").agg(F.collect_set("category").alias("categories"))
    return known.withColumn("held_out", (F.size("categories") > 0) & (F.col("wid") % HELD_OUT_OF == 0))


def fit_category_model(names: DataFrame) -> PipelineModel | None:
    """Learn from the entities that are not held out; ``None`` if none of them has a category.

    A name of an entity with several categories counts for each of them in part.
    """
    known = own_categories(names).where("not held_out and size(categories) > 0")
    rows = names.select("wid", "name").distinct().join(known, "wid").select(
        name_features(F.col("name")).alias("parts"), (1 / F.size("categories")).alias("weight"), F.explode("categories").alias("category"))
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="parts", outputCol="features", numFeatures=FEATURES, binary=True),
        NaiveBayes(weightCol="weight")]).fit(rows)


def predict_categories(model: PipelineModel, names: DataFrame) -> DataFrame:
    """``wid, category``: the likeliest category of each entity, all its names taken together."""
    labels = F.array(*[F.lit(label) for label in model.stages[0].labels])
    scored = model.transform(names.select("wid", "name").distinct().select("wid", name_features(F.col("name")).alias("parts")))
    votes = scored.select("wid", F.posexplode(vector_to_array("probability")).alias("label", "share"))
    # Rounded, as sums of fractions depend on their order in the last digits.
    total = votes.groupBy("wid", "label").agg(F.round(F.sum("share"), 9).alias("share"))
    best = total.groupBy("wid").agg(F.max(F.struct("share", -F.col("label")))["col2"].alias("label"))
    return best.select("wid", F.get(labels, -F.col("label")).alias("category"))


def held_out_accuracy(predicted: DataFrame, own: DataFrame) -> DataFrame:
    """``entities, accuracy, best_single``: one row about the held-out entities.

    ``accuracy`` is the share whose predicted category is among their own; ``best_single`` is
    what naming the same category for all of them would reach at best.
    """
    held = own.where("held_out")
    commonest = held.select(F.explode("categories").alias("c")).groupBy("c").agg(F.count("*").alias("n")).agg(F.max("n").alias("most"))
    right = F.array_contains("categories", F.col("category")).cast("int")
    return (held.join(predicted, "wid").agg(F.count("*").alias("entities"), F.avg(right).alias("accuracy"))
            .join(F.broadcast(commonest)).select("entities", "accuracy", (F.col("most") / F.col("entities")).alias("best_single")))


def fill_in_categories(names: DataFrame, out_dir: str) -> DataFrame:
    """``wid, held_out, category`` for entities that are held out or have no category.

    The model is saved as ``model`` under ``out_dir`` (``PipelineModel.load`` reads it) and its
    accuracy beside it as ``accuracy``. If no entity teaches a category, there are no rows.
    """
    own = own_categories(names)
    wanted = own.where("held_out or size(categories) = 0")
    model = fit_category_model(names)
    if model is None:
        return wanted.select("wid", "held_out", F.lit("").alias("category")).limit(0)
    model.write().save(os.path.join(out_dir, "model"))
    path = os.path.join(out_dir, "categories")
    predict_categories(model, names.join(wanted, "wid", "left_semi")).join(wanted, "wid").select(
        "wid", "held_out", "category").write.parquet(path)
    filled = names.sparkSession.read.parquet(path)
    held_out_accuracy(filled.select("wid", "category"), own).write.parquet(os.path.join(out_dir, "accuracy"))
    return filled
