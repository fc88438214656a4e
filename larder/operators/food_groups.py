"""The likely food group of products that have none, learned from those that have one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.expressions import lower_text

# Slots that traits are hashed to; the model holds a number for each slot and food group.
TRAIT_SLOTS = 2**15


def _traits() -> Column:
    """Words of the names, ingredient tags, and nutrients with their level on a log scale."""
    texts = F.array_compact(F.transform("product_name", lambda n: lower_text(n["text"])))
    words = F.flatten(
        F.transform(texts, lambda t: F.regexp_extract_all(t, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    )
    known = F.filter("nutriments", lambda n: n["name"].isNotNull() & (n["value"] >= 0) & ~F.isnan(n["value"]))

    def leveled(nutrient: Column) -> Column:
        level = F.floor(2 * F.log1p(nutrient["value"])).cast("string")
        return F.concat(F.lit("nutrient "), nutrient["name"], F.lit(" "), level)

    parts = (
        F.transform(words, lambda w: F.concat(F.lit("word "), w)),
        F.transform(F.array_compact("ingredients_original_tags"), lambda t: F.concat(F.lit("tag "), t)),
        F.transform(known, leveled),
    )
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.concat(*[F.coalesce(part, empty) for part in parts]))


def predict_food_groups(products: DataFrame) -> DataFrame:
    """``code``, ``product_name``, ``food_group`` and ``probability`` of records without a group.

    A record's main group is the first that it lists. Naive Bayes learns from all records
    that have one, in one pass that adds up counts, so it takes as long as a grouping. A
    record without names, ingredients and nutrients gets the most frequent group. If no
    record has a group, the prediction is null.
    """
    records = products.select(
        "code",
        "product_name",
        F.get(F.array_compact("food_groups_tags"), F.lit(0)).alias("main_group"),
        _traits().alias("traits"),
    )
    labelled = records.where("main_group IS NOT NULL")
    unknown = records.where("main_group IS NULL")
    if labelled.isEmpty():
        nothing = F.lit(None)
        return unknown.select(
            "code",
            "product_name",
            nothing.cast("string").alias("food_group"),
            nothing.cast("double").alias("probability"),
        )
    groups = StringIndexer(inputCol="main_group", outputCol="label").fit(labelled)
    learner = Pipeline(
        stages=[
            HashingTF(numFeatures=TRAIT_SLOTS, binary=True, inputCol="traits", outputCol="features"),
            NaiveBayes(),
            IndexToString(inputCol="prediction", outputCol="food_group", labels=groups.labels),
        ]
    )
    predicted = learner.fit(groups.transform(labelled)).transform(unknown)
    return predicted.select(
        "code", "product_name", "food_group", F.array_max(vector_to_array("probability")).alias("probability")
    )
