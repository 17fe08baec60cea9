"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_PAGES = "listing_pages"
RECIPE_PAGES = "recipe_pages"
RECIPE_MESSAGES = "recipe_messages"
CLEANED_MESSAGES = "cleaned_messages"
RECIPE_INDEX = "recipe_index"
INGREDIENT_MESSAGES = "ingredient_messages"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))
