"""Ingredient lists of raw recipes: last-wins collapsing, entries, names,
quantity splitting and cleaning.

All of these are narrow (per-message) transformations except the first-seen
listing, which groups by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mestolo.functions.quantity import is_unparsed, split_quantity


def last_wins(entries: Column) -> Column:
    """Collapse repeated names: first position, last quantity.

    ``entries`` is an array of ``{name, qty}`` in source order. The result has
    one entry per distinct name (exact comparison), ordered by first
    occurrence, each carrying the quantity of the name's last occurrence.
    """
    names = F.array_distinct(F.transform(entries, lambda e: e["name"]))
    return F.transform(names, lambda n: F.struct(
        n.alias("name"),
        F.element_at(F.filter(entries, lambda e: e["name"] == n), -1)["qty"].alias("qty")))


def last_wins_ingredients(valid: DataFrame) -> DataFrame:
    """``partition, offset, Ingredienti`` with repeated names collapsed."""
    return valid.select("partition", "offset", last_wins(F.col("entries")).alias("Ingredienti"))


def ingredient_entries(valid: DataFrame) -> DataFrame:
    """One row per collapsed ingredient: ``partition, offset, pos, name, qty``."""
    lists = last_wins_ingredients(valid)
    return (lists.select("partition", "offset", F.posexplode("Ingredienti").alias("pos", "e"))
            .select("partition", "offset", F.col("pos").cast("int").alias("pos"),
                    F.col("e.name").alias("name"), F.col("e.qty").alias("qty")))


def parse_quantities(entries: DataFrame) -> DataFrame:
    """Add ``Peso`` and ``Note`` to ingredient entry rows."""
    split = entries.withColumn("_s", split_quantity(F.col("qty")))
    return split.select("partition", "offset", "pos", "qty",
                        F.col("_s.Peso").alias("Peso"), F.col("_s.Note").alias("Note"))


def unparsed_quantities(entries: DataFrame) -> DataFrame:
    """Quantity texts the split leaves whole, with entry and recipe counts."""
    return (entries.where(is_unparsed(F.col("qty")))
            .groupBy("qty")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("partition", "offset").alias("recipes")))


def cleaned_ingredients(entries: Column) -> Column:
    """Raw ``{name, qty}`` entries -> cleaned ``{Nome, Peso, Note}``, order kept."""
    split = F.transform(last_wins(entries), lambda e: F.struct(e["name"].alias("name"),
                                                               split_quantity(e["qty"]).alias("s")))
    return F.transform(split, lambda x: F.struct(x["name"].alias("Nome"), x["s"]["Peso"].alias("Peso"),
                                                 x["s"]["Note"].alias("Note")))


def clean_recipes(valid: DataFrame) -> DataFrame:
    """One cleaned row per valid raw message; no shuffle."""
    return valid.select("partition", "offset", "Link", "Steps", "Nome",
                        cleaned_ingredients(F.col("entries")).alias("Ingredienti"))


def ingredient_names(decoded: DataFrame) -> DataFrame:
    """One row per distinct ingredient name of each message with an
    ingredient object, in source order: ``partition, offset, pos, ingredient``.

    Other fields of the record need not be valid, as for the ingredient lister.
    """
    names = F.array_distinct(F.transform("entries", lambda e: e["name"]))
    return (decoded.where(F.col("has_ingredients_object"))
            .select("partition", "offset", F.posexplode(names).alias("pos", "ingredient"))
            .select("partition", "offset", F.col("pos").cast("int").alias("pos"), "ingredient"))


def first_seen_ingredients(names: DataFrame) -> DataFrame:
    """Each name once, at its first occurrence: ``ingredient, first_offset, first_pos``.

    ``min(struct(offset, pos))`` is an ordinary aggregate, so it is combined
    map-side before the shuffle; a very frequent name costs one partial row
    per task, not one row per mention.
    """
    first = F.min(F.struct("offset", "pos"))
    return (names.groupBy("ingredient").agg(first.alias("f"))
            .select("ingredient", F.col("f.offset").alias("first_offset"),
                    F.col("f.pos").alias("first_pos")))
