"""Cleaned recipe topic: decoding, the recipe selection and counted names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mestolo.operators.messages import distinct_messages, parse_object, parsed, value_of
from mestolo.schemas import CLEANED_VALUE_DDL

KEYWORD_LIMIT = 256


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Every row with a value, re-reads included, decoded with the fixed cleaned schema.

    Columns ``topic, partition, offset, timestamp, Link, Steps, Nome,
    Ingredienti`` plus ``is_object``. A value that is not a JSON object gives
    nulls; an object whose ``Ingredienti`` is no array of entries only lacks
    that field.
    """
    text = F.col("value").cast("string")
    d = (messages.where(F.col("value").isNotNull())
         .select("topic", "partition", "offset", "timestamp", text.alias("text"), parse_object(text, CLEANED_VALUE_DDL).alias("v")))
    d = d.withColumn("v", F.when(parsed(F.col("v"), F.col("text")), value_of(F.col("v"))))
    # Only values that do not fit the schema are parsed again.
    d = d.withColumn("w", F.when(F.col("v").isNull(), parse_object(F.col("text"), "Link STRING, Steps STRING, Nome STRING")))
    d = d.withColumn("w", F.when(parsed(F.col("w"), F.col("text")), value_of(F.col("w"))))
    fields = [F.coalesce(F.col(f"v.{c}"), F.col(f"w.{c}")).alias(c) for c in ("Link", "Steps", "Nome")]
    return d.select("topic", "partition", "offset", "timestamp", *fields, F.col("v.Ingredienti").alias("Ingredienti"),
                    (F.col("v").isNotNull() | F.col("w").isNotNull()).alias("is_object"))


def decode_cleaned(messages: DataFrame) -> DataFrame:
    """:func:`decode_deliveries` with one row for each message.

    Decoded before the de-duplication shuffle, so filters on the fields stay
    above it and the JSON parse runs once per row.
    """
    return distinct_messages(decode_deliveries(messages))


def is_recipe() -> Column:
    """Whether a decoded value counts as a recipe: ``Link``, ``Nome`` and an ``Ingredienti`` array are there."""
    return F.col("is_object") & F.col("Link").isNotNull() & F.col("Nome").isNotNull() & F.col("Ingredienti").isNotNull()


def latest_recipes(messages: DataFrame) -> DataFrame:
    """The cleaned recipe with the largest ``(partition, offset)`` of each ``Link``.

    Re-reads of a message are equal, so taking the latest also drops them: one
    shuffle, with a partial row for each link and task.
    """
    rows = decode_deliveries(messages).where(is_recipe())
    latest = F.max_by(F.struct("partition", "offset", "timestamp", "Steps", "Nome", "Ingredienti"), F.struct("partition", "offset"))
    return rows.groupBy("Link").agg(latest.alias("r")).select("Link", "r.*")


def cleaned_recipes(messages: DataFrame) -> DataFrame:
    """The recipes reports count: decoded objects with non-null ``Link`` and
    ``Nome`` and an ``Ingredienti`` array."""
    return decode_cleaned(messages).where(is_recipe())


def keyword(value: Column, limit: int = KEYWORD_LIMIT) -> Column:
    """The exact-match view of a string: hidden (null) when longer than ``limit``."""
    return F.when(F.length(value) <= limit, value)


def keyword_names(ingredients: Column, limit: int = KEYWORD_LIMIT) -> Column:
    """Ingredient names in order, repeats kept, without nulls and over-long ones."""
    names = F.transform(ingredients, lambda e: e["Nome"])
    return F.filter(names, lambda n: n.isNotNull() & (F.length(n) <= limit))


def counted_names(ingredients: Column, limit: int = KEYWORD_LIMIT) -> Column:
    """Distinct counted ingredient names of one recipe (exact comparison)."""
    return F.array_distinct(keyword_names(ingredients, limit))


def with_counted_names(recipes: DataFrame, limit: int = KEYWORD_LIMIT) -> DataFrame:
    """Project recipes down to ``partition, offset, names`` before any shuffle."""
    return recipes.select("partition", "offset", counted_names(F.col("Ingredienti"), limit).alias("names"))


def named_recipes(messages: DataFrame, limit: int = KEYWORD_LIMIT) -> DataFrame:
    """``partition, offset, names`` of each cleaned recipe, with its distinct counted names.

    Messages are reduced to their names before copies are dropped, so that is
    all that the shuffle carries.
    """
    names = F.when(is_recipe(), counted_names(F.col("Ingredienti"), limit))
    reduced = decode_deliveries(messages).select("topic", "partition", "offset", names.alias("names"))
    return distinct_messages(reduced).where(F.col("names").isNotNull()).drop("topic")
