"""Harvest outputs on files: name-keyed catalogue objects, JSON arrays and
JSON lines, and reading them back.

A single JSON document holding the whole catalogue would have to be built by
one task, so both document forms are sharded: recipes are hashed on their
name into shards of bounded size, each written as one file holding one JSON
document (one line).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mestolo.operators.messages import parse_object, parsed, value_of
from mestolo.schemas import RAW_RECIPE

RECIPES_PER_SHARD = 1000

_MEMBER = T.StructType([
    T.StructField("Link", T.StringType()),
    T.StructField("Ingredienti", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Steps", T.StringType()),
])


def _by_seq(a, b):
    return F.when(a["seq"] < b["seq"], -1).when(a["seq"] > b["seq"], 1).otherwise(0)


def shard_count(rows: int, per_shard: int = RECIPES_PER_SHARD) -> int:
    return max(1, math.ceil(rows / per_shard))


def _with_shard(recipes: DataFrame, per_shard: int) -> DataFrame:
    shards = shard_count(recipes.count(), per_shard)
    return recipes.withColumn("shard", F.pmod(F.xxhash64("Nome"), F.lit(shards)).cast("int"))


def write_keyed_catalogue(recipes: DataFrame, path: str, per_shard: int = RECIPES_PER_SHARD) -> None:
    """One JSON object per shard file: recipe name -> {Link, Ingredienti, Steps}.

    Names must be unique (they are after disambiguation); members follow
    ``seq`` order within a shard.
    """
    member = F.struct("Link", "Ingredienti", "Steps")
    entries = F.array_sort(F.collect_list(F.struct("seq", "Nome", member.alias("m"))), _by_seq)
    doc = F.to_json(F.map_from_entries(F.transform(entries, lambda e: F.struct(e["Nome"], e["m"]))))
    (_with_shard(recipes, per_shard).groupBy("shard").agg(doc.alias("value"))
     .write.partitionBy("shard").text(path))


def read_keyed_catalogue(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(recipes, corrupt_files)`` from name-keyed catalogue files.

    Each file is read whole; every member of its object becomes a row with its
    key as ``Nome``. A field that is missing or of another kind is null, and so
    are all fields of a member that is no object. A file that is not exactly one
    JSON object is reported in ``corrupt_files`` and gives no rows.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file"), "value"))
    # As the one field of an object, the catalogue's own parse must be whole for the file to count.
    whole = F.concat(F.lit('{"doc":'), F.col("value"), F.lit("}"))
    files = files.withColumn("p", parse_object(whole, "doc MAP<STRING, STRING>"))
    files = files.select("file", F.when(parsed(F.col("p"), whole) & parsed(parse_object(F.col("value"), "_none STRING"), F.col("value")),
                                        value_of(F.col("p"))["doc"]).alias("doc")).persist()
    members = files.where(F.col("doc").isNotNull()).select(F.explode("doc").alias("Nome", "member"))
    recipes = members.select("Nome", F.from_json("member", _MEMBER).alias("r")).select("Nome", "r.Link", "r.Ingredienti", "r.Steps")
    return recipes, files.where(F.col("doc").isNull()).select("file")


def write_recipe_arrays(recipes: DataFrame, path: str, per_shard: int = RECIPES_PER_SHARD) -> None:
    """One JSON array of ``{Link, Ingredienti, Steps, Nome}`` per shard file."""
    items = F.array_sort(F.collect_list(F.struct("seq", F.struct("Link", "Ingredienti", "Steps", "Nome").alias("r"))),
                         _by_seq)
    doc = F.to_json(F.transform(items, lambda e: e["r"]))
    (_with_shard(recipes, per_shard).groupBy("shard").agg(doc.alias("value"))
     .write.partitionBy("shard").text(path))


def read_recipe_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Rows of JSON array files, one per element."""
    return (spark.read.schema(RAW_RECIPE).option("multiLine", True).option("recursiveFileLookup", True)
            .json(path).select("Nome", "Link", "Ingredienti", "Steps"))


def write_jsonl(recipes: DataFrame, path: str) -> None:
    """One recipe per line, fields in the order Link, Ingredienti, Steps, Nome."""
    recipes.select("Link", "Ingredienti", "Steps", "Nome").write.json(path)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_RECIPE).json(path).select("Nome", "Link", "Ingredienti", "Steps")
