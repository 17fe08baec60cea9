"""Jobs that take crawled pages all the way: publishing what changed since
the last harvest, and running every stage from the pages to the dashboard.

Stages are joined by topics only. Each keeps its own progress, so it can be
stopped and started again without losing or repeating a recipe.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from mestolo.operators import harvest as H
from mestolo.operators.index import dashboard
from mestolo.operators.ingredients import last_wins
from mestolo.operators.messages import decode_raw
from mestolo.operators.monitoring import current_versions
from mestolo.plans.harvest import attach_details
from mestolo.plans.streams import UNTIL_DONE
from mestolo.schemas import RECIPE_INDEX
from mestolo.session import new_run_dir
from mestolo.sources.tables import RECIPE_MESSAGES, read_table
from mestolo.streaming import jobs as J
from mestolo.streaming.ingest import INGEST_KEY, RAW_TOPIC, file_stream, start_ingest
from mestolo.streaming.sinks import REJECTED, published


def _record() -> Column:
    """A recipe as the JSON text that a harvest writes."""
    ingredients = F.map_from_entries(F.transform("Ingredienti", lambda e: F.struct(e["name"], e["qty"])))
    return F.to_json(F.struct("Link", ingredients.alias("Ingredienti"), "Steps", "Nome"))


def known_recipes(raw_messages: DataFrame) -> DataFrame:
    """``Link, content``: the hash of the current version of each recipe in the raw topic, quantities as published."""
    versions = decode_raw(raw_messages).select(
        "Link", "Steps", last_wins(F.col("entries")).alias("Ingredienti"), "partition", "offset", "timestamp", "reason")
    versions = versions.select("Link", H.recipe_content().alias("content"), "partition", "offset", "timestamp", "reason")
    return current_versions(versions, F.col("reason").isNull()).select("Link", "content")


def publish_changes(harvested: DataFrame, raw_messages: DataFrame, topic_path: str) -> DataFrame:
    """Publish recipes that the raw topic doesn't have in this version, and return them.

    They are added to the topic kept under ``topic_path``, as its newest
    messages; harvested recipes that can't be published are kept there too,
    with a ``reason``. ``harvested`` is from :func:`mestolo.operators.harvest.publishable`.
    """
    harvested = harvested.persist(StorageLevel.DISK_ONLY)
    changes = H.changed_recipes(harvested.where(F.col("reason").isNull()), known_recipes(raw_messages)).persist(StorageLevel.DISK_ONLY)
    last = raw_messages.agg(F.max("offset"), F.max("timestamp")).first()
    order = harvested.groupBy("Link").agg(F.min("seq").alias("seq"))
    now = F.greatest(F.current_timestamp(), F.lit(last[1]).cast("timestamp"))

    def messages(rows: DataFrame, value: Column, reason: Column) -> DataFrame:
        return rows.select(F.lit(INGEST_KEY).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(RAW_TOPIC).alias("topic"),
                           F.lit(0).alias("partition"), (F.lit((-1 if last[0] is None else last[0]) + 1) + F.col("seq")).alias("offset"),
                           now.alias("timestamp"), reason.alias("reason"), reason.isNotNull().alias(REJECTED))

    accepted = messages(changes.join(order, "Link"), _record(), F.lit(None).cast("string"))
    turned_away = messages(harvested.where(F.col("reason").isNotNull()), F.to_json(F.struct("Link", "Nome")), F.col("reason"))
    accepted.unionByName(turned_away).write.mode("append").partitionBy(REJECTED).parquet(topic_path)
    return changes


def publish_changed_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and changed recipes of a harvest, published to the raw topic; the others would only be copies."""
    harvested = H.publishable(attach_details(spark, tables_dir))
    topic = f"{new_run_dir(spark, 'publish_changed_recipes')}/topic"
    return publish_changes(harvested, read_table(spark, tables_dir, RECIPE_MESSAGES), topic)


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether a batch write to ``path`` has finished."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_harvest(harvested: DataFrame, folder: str) -> None:
    """Write recipes as JSON lines and the others with their reason, unless ``folder`` has them from an earlier start."""
    spark = harvested.sparkSession
    if _is_written(spark, f"{folder}/rejects") and _is_written(spark, f"{folder}/recipes"):
        return
    harvested = harvested.persist(StorageLevel.DISK_ONLY)
    if not _is_written(spark, f"{folder}/rejects"):
        harvested.where(F.col("reason").isNotNull()).select("seq", "Link", "Nome", "reason").write.mode("append").json(f"{folder}/rejects")
    harvested.where(F.col("reason").isNull()).select(_record()).write.mode("append").text(f"{folder}/recipes")
    harvested.unpersist()


def run_project(harvested: DataFrame, root: str) -> DataFrame:
    """Harvest, publish, clean and index recipes under ``root``; returns the new index.

    Each stage reads only what the one before wrote. Running it again with the
    same ``root`` goes on where an earlier run ended.
    """
    spark = harvested.sparkSession
    write_harvest(harvested, f"{root}/harvest")
    start_ingest(file_stream(spark, f"{root}/harvest/recipes"), f"{root}/raw", f"{root}/progress/ingest", UNTIL_DONE).awaitTermination()
    raw = lambda: published(spark, f"{root}/raw", stream=True)
    J.start_new_ingredients(raw(), f"{root}/ingredients", f"{root}/progress/ingredients", UNTIL_DONE).awaitTermination()
    J.start_clean(raw(), f"{root}/cleaned", f"{root}/progress/clean", UNTIL_DONE).awaitTermination()
    J.start_index(published(spark, f"{root}/cleaned", stream=True), f"{root}/index", f"{root}/progress/index", UNTIL_DONE).awaitTermination()
    return spark.read.schema(RECIPE_INDEX).parquet(f"{root}/index")


def harvest_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboard panels over an index made from the crawled pages alone."""
    harvested = H.publishable(attach_details(spark, tables_dir))
    return dashboard(run_project(harvested, new_run_dir(spark, "harvest_to_dashboard")))
