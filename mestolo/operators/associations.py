"""Which ingredients go together: rules from frequent sets of names."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def ingredient_rules(recipes: DataFrame, names: str = "names", min_recipes: int = 10, min_share: float = 0.01,
                     min_confidence: float = 0.5) -> DataFrame:
    """``antecedent, consequent, recipes, confidence, lift``: recipes with all of one set of names mostly also have another name.

    A rule needs ``min_recipes`` recipes with all its names and ``min_share``
    of all recipes, those without names included. ``names`` holds different
    names for each recipe. Sets of any size are found by FP-growth, which
    deals recipes out by their frequent names and never builds candidate sets.
    """
    baskets = recipes.select(F.col(names).alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = baskets.count()
        # Half a recipe less than needed, so that rounding can't move the limit.
        needed = max(min_recipes, math.ceil(round(min_share * total, 6)), 1) - 0.5
        if needed > total:
            return recipes.sparkSession.createDataFrame(
                [], "antecedent array<string>, consequent string, recipes bigint, confidence double, lift double")
        tasks = int(recipes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        model = FPGrowth(itemsCol="items", minSupport=needed / total, minConfidence=min_confidence, numPartitions=tasks).fit(baskets)
        return model.associationRules.select(
            F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
            F.round(F.col("support") * total).cast("long").alias("recipes"), "confidence", "lift")
    finally:
        baskets.unpersist()
