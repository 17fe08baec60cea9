"""Jobs that make cleaned recipes comparable for machine learning: agreed
ingredient names and amounts by unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mestolo.operators.amounts import quantity_units
from mestolo.operators.canonical import agreed_names, use_agreed_names
from mestolo.operators.cleaned import cleaned_recipes
from mestolo.session import new_run_dir
from mestolo.sources.tables import CLEANED_MESSAGES, read_table


def write_dictionary(recipes: DataFrame, path: str) -> DataFrame:
    """Write every spelling with its agreed name under ``path`` and return it as read from there."""
    agreed_names(recipes).write.parquet(path)
    return recipes.sparkSession.read.parquet(path)


def canonical_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned recipes with one agreed name for each ingredient, by a dictionary that is also written."""
    recipes = cleaned_recipes(read_table(spark, tables_dir, CLEANED_MESSAGES))
    dictionary = write_dictionary(recipes, f"{new_run_dir(spark, 'canonical_recipes')}/names")
    return use_agreed_names(recipes.select("partition", "offset", "Link", "Nome", "Ingredienti"), dictionary)


def recipe_quantity_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipe's ingredient amounts, added up by unit."""
    return quantity_units(cleaned_recipes(read_table(spark, tables_dir, CLEANED_MESSAGES)))
