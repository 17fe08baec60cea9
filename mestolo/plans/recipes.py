"""Jobs over the raw recipe topic and the ingredient topic.

Raw messages are decoded once, inside the JVM, into typed fields plus a
rejection reason; everything else (cleaning, ingredient listing, monitoring)
builds on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mestolo.operators import ingredients as I
from mestolo.operators import messages as M
from mestolo.operators import monitoring as MON
from mestolo.operators.event_time import stamp
from mestolo.session import new_run_dir
from mestolo.sources.tables import INGREDIENT_MESSAGES, RECIPE_MESSAGES, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECIPE_MESSAGES)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decoded_messages(_raw(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir).where(F.col("reason").isNull())


def write_validated(validated: DataFrame, path: str) -> DataFrame:
    """Write valid and rejected messages to the folders ``valid=true`` and ``valid=false`` of ``path``, and read both back."""
    validated.write.partitionBy("valid").parquet(path)
    columns = "partition int, offset bigint, valid boolean, reason string"
    return validated.sparkSession.read.schema(columns).parquet(path).select("partition", "offset", "valid", "reason")


def validate_raw_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw message with ``valid`` and its first rejection reason, written to an output for each."""
    return write_validated(M.validate_raw(_raw(spark, tables_dir)), f"{new_run_dir(spark, 'validate_raw_recipes')}/messages")


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw messages per reason, with the first and last offsets."""
    return M.rejects_by_reason(M.validate_raw(_raw(spark, tables_dir)))


def last_wins_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid message's ingredient list with repeated names collapsed."""
    return I.last_wins_ingredients(_valid(spark, tables_dir))


def ingredient_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per collapsed ingredient of each valid message."""
    return I.ingredient_entries(_valid(spark, tables_dir))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingredient entry's quantity split into amount (Peso) and note."""
    return I.parse_quantities(ingredient_entries(spark, tables_dir))


def unparsed_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity texts the split leaves whole, with how often each occurs."""
    return I.unparsed_quantities(ingredient_entries(spark, tables_dir))


def cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned form of every valid raw message (one row in, one out)."""
    return I.clean_recipes(_valid(spark, tables_dir))


def ingredient_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct ingredient name of each raw message, in order."""
    return I.ingredient_names(_decoded(spark, tables_dir))


def new_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingredient name once, with where it first appeared (batch form)."""
    return I.first_seen_ingredients(ingredient_names(spark, tables_dir))


def ingredient_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient names that differ only by case, spacing or Unicode form."""
    from mestolo.functions.text import name_norm
    names = ingredient_names(spark, tables_dir)
    per_variant = (names.groupBy(F.col("ingredient").alias("variant"))
                   .agg(F.count(F.lit(1)).alias("recipes")))
    normed = per_variant.withColumn("norm", name_norm(F.col("variant")))
    shared = (normed.groupBy("norm").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2).select("norm"))
    return normed.join(shared, "norm", "left_semi").select("norm", "variant", "recipes")


def unseen_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ingredient names the ingredient topic never announced."""
    announced = MON.announced_names(read_table(spark, tables_dir, INGREDIENT_MESSAGES))
    return new_ingredients(spark, tables_dir).join(announced, "ingredient", "left_anti")


def reemitted_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names the ingredient topic carries more than once."""
    return MON.reemitted_ingredients(read_table(spark, tables_dir, INGREDIENT_MESSAGES))


def stamp_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each raw record: its own ISO-8601 time, else the message time."""
    d = _decoded(spark, tables_dir).where(F.col("is_object"))
    s = stamp(F.col("time_v"), F.col("timestamp"))
    return d.select("partition", "offset", s["event_time"].alias("event_time"), s["source"].alias("source"))


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value per message key, as a changelog table holds it."""
    return MON.latest_by_key(_raw(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Raw messages whose time is well behind the newest time already seen."""
    return MON.late_messages(_raw(spark, tables_dir), lateness_seconds)


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe links published more than once, with first and last offsets."""
    # Every row is decoded (copies included), so re-reads can be counted.
    dec = M.decode_raw(_raw(spark, tables_dir))
    return MON.repeated_deliveries(dec.select("topic", "partition", "offset", "Link"))


def recipe_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe links whose content changed between deliveries."""
    valid = _valid(spark, tables_dir)
    contents = valid.select("Link", "offset", "Nome", "Steps",
                            I.last_wins(F.col("entries")).alias("Ingredienti"))
    return MON.recipe_versions(contents)
