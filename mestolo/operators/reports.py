"""Dashboard reports over cleaned recipes: counts, distinct names, name gap,
ingredient frequency, top-k with an Other bucket, co-occurrence and filters.

Every report works on ``(partition, offset, names)`` rows, projected before
any shuffle, and aggregates with map-side partial aggregation, so a name used
by a third of all recipes costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mestolo.operators.cleaned import keyword


def ingredient_frequency(named: DataFrame) -> DataFrame:
    """``ingredient, recipes``: number of recipes whose counted names include it."""
    return (named.select(F.explode("names").alias("ingredient"))
            .groupBy("ingredient").agg(F.count(F.lit(1)).alias("recipes")))


def top_names(frequency: DataFrame, k: int) -> list[Row]:
    """The ``k`` most used names, ties by name ascending; ``k`` rows at most.

    The result is bounded by ``k``, so it is safe to bring to the driver and to
    ship to every task as a literal.
    """
    return (frequency.orderBy(F.desc("recipes"), F.asc("ingredient"))
            .limit(k).collect())


_TOP_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("ingredient", T.StringType()),
    T.StructField("is_other", T.BooleanType()),
    T.StructField("recipes", T.LongType()),
])


def top_with_other(named: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names in most recipes plus an Other row.

    Other counts recipes with at least one counted name and none of the top
    ``k``; it is omitted when zero. Recipes without counted names never count.
    """
    spark = named.sparkSession
    top = top_names(ingredient_frequency(named), k)
    top_list = [r["ingredient"] for r in top]
    rows = [(i + 1, r["ingredient"], False, int(r["recipes"])) for i, r in enumerate(top)]
    top_df = spark.createDataFrame(rows, _TOP_SCHEMA)
    tops = F.array(*[F.lit(n) for n in top_list]) if top_list else F.array().cast("array<string>")
    other = (named.where((F.size("names") > 0) & ~F.arrays_overlap("names", tops))
             .agg(F.count(F.lit(1)).alias("recipes"))
             .where(F.col("recipes") > 0)
             .select(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("ingredient"),
                     F.lit(True).alias("is_other"), F.col("recipes").cast("long").alias("recipes")))
    return top_df.unionByName(other)


def having_ingredient(named: DataFrame, name: str) -> DataFrame:
    """Recipes whose counted names include ``name`` exactly."""
    return named.where(F.array_contains("names", F.lit(name)))


def co_ingredients(named: DataFrame, anchor: str, k: int = 5) -> DataFrame:
    """Top ``k`` names (anchor included) plus Other among recipes with the anchor."""
    return top_with_other(having_ingredient(named, anchor), k)


def ingredient_pairs(named: DataFrame) -> DataFrame:
    """``a, b, recipes`` for each unordered pair of names used together.

    Pairs are generated per recipe from its own names (m(m-1)/2 for m names),
    never by joining recipes with each other, and summed with partial
    aggregation.
    """
    sorted_names = F.array_sort("names")
    idx = F.sequence(F.lit(0), F.size("names") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(sorted_names, i + 2, F.size("names")),
        lambda b: F.struct(F.element_at(sorted_names, i + 1).alias("a"), b.alias("b")))))
    return (named.where(F.size("names") > 1)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("recipes")))


def duplicate_names(recipes: DataFrame) -> DataFrame:
    """Names carried by two or more recipes: ``Nome, recipes, links``."""
    return (recipes.where(F.col("Nome").isNotNull())
            .groupBy("Nome")
            .agg(F.count(F.lit(1)).alias("recipes"), F.count_distinct("Link").alias("links"))
            .where(F.col("recipes") >= 2))


def approx_unique_names(recipes: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``Nome`` (keyword view), as a double.

    Registers merge across partitions, so the estimate does not depend on how
    the rows are split.
    """
    return recipes.agg(
        F.approx_count_distinct(keyword(F.col("Nome")), rsd).cast("double").alias("estimate"))


#: Names that the estimate of top ingredients keeps track of.
TRACKED_NAMES = 20_000


def approx_top_ingredients(named: DataFrame, k: int = 5, tracked: int = TRACKED_NAMES) -> DataFrame:
    """Estimated top ``k`` names and counts from Spark's mergeable frequent-items sketch.

    Counts are exact while there are at most three quarters of ``tracked``
    distinct names; beyond that the error falls with ``tracked``.
    """
    found = named.select(F.explode("names").alias("ingredient")).agg(F.expr(f"approx_top_k(ingredient, {k}, {tracked})").alias("top"))
    ranked = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("order"), t["item"].alias("ingredient"))))
    return (found.select(F.posexplode(ranked).alias("at", "t"))
            .select((F.col("at") + 1).cast("int").alias("rank"), "t.ingredient", (-F.col("t.order")).cast("double").alias("recipes")))
