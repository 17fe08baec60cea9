"""One agreed spelling for each ingredient name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mestolo.functions.text import name_norm


def agreed_names(recipes: DataFrame) -> DataFrame:
    """``variant, norm, agreed, recipes``: every spelling of an ingredient name and the one to use.

    Spellings with equal norm (case, white space and Unicode form apart) are
    variants of one name. The agreed one is in most recipes; ties go to the
    first by code point.
    """
    names = F.array_distinct(F.filter(F.transform("Ingredienti", lambda i: i["Nome"]), lambda n: n.isNotNull()))
    variants = (recipes.select(F.explode(names).alias("variant")).groupBy("variant").agg(F.count(F.lit(1)).alias("recipes"))
                .withColumn("norm", name_norm(F.col("variant"))))
    agreed = variants.groupBy("norm").agg(F.min(F.struct((-F.col("recipes")).alias("n"), "variant"))["variant"].alias("agreed"))
    return variants.join(agreed, "norm").select("variant", "norm", "agreed", "recipes")


def use_agreed_names(recipes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Recipes with each ingredient's ``Nome`` replaced by its agreed spelling; order, amounts and remarks stay.

    Only names that change are looked up in recipes, and only the recipes that
    have one are put together again. A spelling in a third of all recipes is
    no more work than others, as a large side of the join is split.
    """
    changes = dictionary.where(F.col("variant") != F.col("agreed")).select("variant", "agreed")
    ids = ["partition", "offset"]
    used = recipes.select(*ids, F.explode(F.array_distinct(F.transform("Ingredienti", lambda i: i["Nome"]))).alias("variant"))
    renamed = used.join(changes, "variant").groupBy(*ids).agg(F.map_from_entries(F.collect_list(F.struct("variant", "agreed"))).alias("_names"))
    new = F.transform("Ingredienti", lambda i: F.struct(
        F.coalesce(F.when(i["Nome"].isNotNull(), F.try_element_at("_names", i["Nome"])), i["Nome"]).alias("Nome"), i["Peso"].alias("Peso"), i["Note"].alias("Note")))
    return recipes.join(renamed, ids, "left").withColumn("Ingredienti", F.when(F.col("_names").isNull(), F.col("Ingredienti")).otherwise(new)).drop("_names")
