"""Reports over the cleaned recipe topic (the dashboard's questions and more).

A cleaned recipe is a distinct message of the cleaned topic whose value is a
JSON object with non-null ``Link`` and ``Nome`` and an ``Ingredienti`` array.
Ingredient names count once per recipe, compared exactly, and names longer
than 256 characters are hidden, as in the index's keyword view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mestolo.operators import reports as R
from mestolo.operators.cleaned import (cleaned_recipes, decode_cleaned, keyword,
                                       keyword_names, named_recipes)
from mestolo.operators.messages import distinct_messages
from mestolo.sources.tables import CLEANED_MESSAGES, read_table

ANCHOR = "Farina 00"

# A word: a maximal run of Unicode letters and digits; an apostrophe joins two
# runs only when it stands between two letters ("l'aglio" is one word).
WORD_PATTERN = r"[\p{L}\p{N}]+(?:(?<=\p{L})'(?=\p{L})[\p{L}\p{N}]+)*"


def _recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_recipes(read_table(spark, tables_dir, CLEANED_MESSAGES))


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_recipes(read_table(spark, tables_dir, CLEANED_MESSAGES))


def ingredient_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cleaned recipes use each ingredient name (recipes, not mentions)."""
    return R.ingredient_frequency(_named(spark, tables_dir))


def top_ingredients_with_other(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used ingredients plus an Other bucket (dashboard panel 1)."""
    return R.top_with_other(_named(spark, tables_dir), k)


def co_ingredients(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR, k: int = 5) -> DataFrame:
    """Most used ingredients among recipes with the anchor, plus Other (panel 4)."""
    return R.co_ingredients(_named(spark, tables_dir), anchor, k)


def recipes_with_ingredient(spark: SparkSession, tables_dir: str, name: str = ANCHOR) -> DataFrame:
    """Recipes that list ``name`` exactly as an ingredient."""
    recipes = _recipes(spark, tables_dir)
    names = F.transform("Ingredienti", lambda e: e["Nome"])
    return (recipes.where(F.array_contains(names, F.lit(name)))
            .select("partition", "offset", "Nome", "Link"))


def recipes_with_ingredient_note(spark: SparkSession, tables_dir: str,
                                 name: str = "Zucchero a velo", peso: str = "q.b.") -> DataFrame:
    """Recipes where one and the same ingredient has the name and the amount."""
    recipes = _recipes(spark, tables_dir)
    hits = F.filter("Ingredienti", lambda e: (e["Nome"] == F.lit(name)) & (e["Peso"] == F.lit(peso)))
    return (recipes.where(F.size(hits) > 0)
            .select("partition", "offset", "Nome", F.element_at(hits, 1)["Note"].alias("Note")))


def keyword_names_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-match view of names: over-long values hidden, every recipe kept."""
    recipes = _recipes(spark, tables_dir)
    return recipes.select("partition", "offset", keyword(F.col("Nome")).alias("Nome_kw"),
                          keyword_names(F.col("Ingredienti")).alias("names"))


def duplicate_recipe_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by several recipes, with the number of distinct links."""
    return R.duplicate_names(_recipes(spark, tables_dir))


def ingredient_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of recipes using each pair of ingredients together."""
    return R.ingredient_pairs(_named(spark, tables_dir))


def approx_unique_recipe_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct recipe names (dashboard panel 2)."""
    return R.approx_unique_names(_recipes(spark, tables_dir))


def approx_top_ingredients(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Estimated top ingredients with bounded error, from mergeable summaries."""
    return R.approx_top_ingredients(_named(spark, tables_dir), k)


def search_recipe_text(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = ("forno", "padella"),
                       field: str = "Steps") -> DataFrame:
    """Recipes whose ``field`` contains any of ``terms`` as a whole word, ignoring case.

    Words are maximal runs of Unicode letters and digits; an apostrophe between
    two letters joins them (``l'aglio`` is one word).
    """
    recipes = _recipes(spark, tables_dir)
    wanted = sorted({t.lower() for t in terms})
    words = F.regexp_extract_all(F.lower(F.col(field)), F.lit(WORD_PATTERN), 0)
    matched = F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(wanted))))
    return (recipes.select("partition", "offset", "Nome", matched.alias("matched"))
            .where(F.size("matched") > 0))


def decode_cleaned_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the cleaned topic with the fixed schema."""
    return decode_cleaned(read_table(spark, tables_dir, CLEANED_MESSAGES)).select(
        "partition", "offset", "Link", "Steps", "Nome", "Ingredienti")


def training_sample(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    """The first ``n`` cleaned messages by ``(offset, partition)``, decoded; all of them if ``n`` is None.

    Only their values are shuffled and parsed.
    """
    return first_messages(spark, tables_dir, n, "partition", "offset", "Link", "Steps", "Nome", "Ingredienti")


def first_messages(spark: SparkSession, tables_dir: str, n: int | None, *columns: str) -> DataFrame:
    """``columns`` of the first ``n`` cleaned messages; those without a value or a JSON object are all null.

    Only message ids are sorted to find the last one wanted; the scan then
    skips what lies beyond its offset, and only what is left is decoded.
    """
    messages = read_table(spark, tables_dir, CLEANED_MESSAGES)
    if n is not None:
        last = (messages.select("offset", "partition", "topic").distinct().orderBy("offset", "partition", "topic").limit(n)
                .agg(F.max(F.struct("offset", "partition"))).first()[0])
        if last is None:
            return decode_cleaned(messages).select(*columns)
        messages = messages.where((F.col("offset") <= last["offset"])
                                  & ((F.col("offset") < last["offset"]) | (F.col("partition") <= last["partition"])))
    decoded = decode_cleaned(messages).select(*columns)
    empty = distinct_messages(messages.where(F.col("value").isNull()))
    return decoded.unionByName(empty.select(*[c for c in columns if c in empty.columns]), allowMissingColumns=True)


def preview_recipes(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A few decoded cleaned recipes for a quick look."""
    return first_messages(spark, tables_dir, 2 * n, "partition", "offset", "Link", "Steps", "Nome", "is_object").where("is_object").drop("is_object").limit(n)
