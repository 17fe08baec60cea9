"""Topic health: late messages, repeated deliveries, changed recipes,
re-emitted and unannounced ingredient names, and the latest value per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mestolo.operators.messages import distinct_messages


def late_messages(messages: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Messages whose timestamp is more than ``lateness`` behind the newest
    timestamp of earlier offsets in the same partition.

    A running maximum over ``partition`` ordered by ``offset``. Topic
    partitions are the unit of order, so each is one window partition; a
    single huge topic partition is sorted externally (spilling), not held
    in memory.
    """
    d = distinct_messages(messages).select("partition", "offset", "timestamp")
    w = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = d.withColumn("seen_max", F.max("timestamp").over(w))
    lag = F.unix_micros("seen_max") - F.unix_micros("timestamp")
    return (seen.where(lag > F.lit(lateness_seconds * 1_000_000))
            .select("partition", "offset", "timestamp",
                    F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def repeated_deliveries(link: DataFrame) -> DataFrame:
    """Links published at two or more distinct offsets.

    ``link`` holds ``topic, partition, offset, Link`` for every raw row
    (copies included). Rows are first counted per message id -- a shuffle of
    ids and links only, with the link filter kept above it -- then per link
    with partial aggregation, so the hot link costs one partial row per task.
    """
    per_msg = (link.groupBy("topic", "partition", "offset")
               .agg(F.first("Link").alias("Link"), F.count(F.lit(1)).alias("reads"))
               .where(F.col("Link").isNotNull()))
    return (per_msg.groupBy("Link")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.sum(F.col("reads") - 1).alias("rereads"))
            .where(F.col("deliveries") >= 2))


def recipe_versions(cleaned_like: DataFrame) -> DataFrame:
    """Links whose content (Nome, Steps, ingredient list) changed between deliveries.

    Contents are hashed per message (SHA-256 of the three fields), then
    counted per link: ``(Link, hash)`` first, with partial aggregation, so a
    hot link never gathers its rows in one task.
    """
    h = F.sha2(F.to_json(F.struct("Nome", "Steps", "Ingredienti")), 256)
    per_version = (cleaned_like.select("Link", "offset", h.alias("h"))
                   .groupBy("Link", "h")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("latest")))
    return (per_version.groupBy("Link")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("n").alias("deliveries"),
                 F.max("latest").alias("latest_offset"))
            .where(F.col("versions") >= 2))


def reemitted_ingredients(ingredient_messages: DataFrame) -> DataFrame:
    """Names that the ingredient topic carries at two or more offsets."""
    d = (distinct_messages(ingredient_messages).where(F.col("value").isNotNull())
         .select("offset", F.col("value").cast("string").alias("ingredient")))
    return (d.groupBy("ingredient")
            .agg(F.count(F.lit(1)).alias("emissions"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("emissions") >= 2))


def announced_names(ingredient_messages: DataFrame) -> DataFrame:
    """Distinct names the ingredient topic has announced."""
    return (ingredient_messages.where(F.col("value").isNotNull())
            .select(F.col("value").cast("string").alias("ingredient")).distinct())


def latest_by_key(messages: DataFrame) -> DataFrame:
    """The value of the message with the largest ``(partition, offset)`` per key.

    ``max_by`` is an ordinary aggregate, so it combines map-side; with a
    single hot key, each task sends one partial row.
    """
    order = F.struct("partition", "offset")
    latest = F.max_by(F.struct("offset", "value"), order)
    return (messages.where(F.col("key").isNotNull())
            .groupBy("key").agg(latest.alias("l"))
            .select("key", F.col("l.offset").alias("offset"), F.col("l.value").alias("value")))


def current_versions(recipes: DataFrame, valid: Column | None = None) -> DataFrame:
    """For each ``Link`` the row with the latest timestamp; ties go to the larger partition, then offset.

    A late message never wins, whatever order rows come in, and copies of a
    row change nothing. Each task sends one row for a link, however often it
    is delivered. Only rows that are ``valid`` count. They are picked while
    grouping, as a filter on decoded fields would decode each message again.
    """
    others = [c for c in recipes.columns if c != "Link"]
    order = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct(*others), order if valid is None else F.when(valid, order))
    return (recipes.groupBy("Link").agg(latest.alias("r")).where(F.col("r").isNotNull())
            .select("Link", *[F.col(f"r.{c}").alias(c) for c in others]))
