"""Jobs that maintain the recipe search index and report on it.

The index lives in a versioned table (immutable folders plus a commit log)
under a run folder of the shared work folder: resetting commits an empty
version and merging appends only the documents it does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mestolo.operators import index as X
from mestolo.schemas import RECIPE_INDEX
from mestolo.session import new_run_dir
from mestolo.sources.tables import CLEANED_MESSAGES, RECIPE_INDEX as RECIPE_INDEX_TABLE, read_table
from mestolo.sources.versioned import VersionedTable

INDEX_COLUMNS = ["doc_id", "Link", "Steps", "Nome", "Ingredienti"]


def open_index(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, RECIPE_INDEX)


def merge_into_index(index: VersionedTable, cleaned_messages: DataFrame, key: str | None = None) -> None:
    """Add the documents the index lacks; existing documents are never rewritten.

    Re-running with the same messages adds nothing, because every document
    id already present is skipped.
    """
    docs = X.documents(cleaned_messages)
    new = X.pending(docs, index.read())
    index.append(new.select(*INDEX_COLUMNS), key=key)


def rebuild_index(index: VersionedTable, cleaned_messages: DataFrame) -> None:
    """Reset the index and load one document per message still in the topic."""
    index.reset()
    index.append(X.documents(cleaned_messages).select(*INDEX_COLUMNS))


def _seeded_index(spark: SparkSession, tables_dir: str, job: str) -> VersionedTable:
    """A fresh index holding what the earlier sink run left."""
    idx = open_index(spark, f"{new_run_dir(spark, job)}/recipe_index")
    idx.replace(read_table(spark, tables_dir, RECIPE_INDEX_TABLE).select(*INDEX_COLUMNS))
    return idx


def index_cleaned_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after merging every cleaned message into it (idempotent)."""
    idx = _seeded_index(spark, tables_dir, "index_cleaned_recipes")
    merge_into_index(idx, read_table(spark, tables_dir, CLEANED_MESSAGES))
    return idx.read()


def pending_index_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned messages the index does not hold yet."""
    docs = X.documents(read_table(spark, tables_dir, CLEANED_MESSAGES))
    index = read_table(spark, tables_dir, RECIPE_INDEX_TABLE)
    return X.pending(docs, index).select("partition", "offset", "timestamp")


def reset_recipe_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the index's content and recreate it empty with the explicit schema."""
    idx = _seeded_index(spark, tables_dir, "reset_recipe_index")
    idx.reset()
    return idx.read()


def rebuild_recipe_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index rebuilt from scratch from what the cleaned topic still holds."""
    idx = _seeded_index(spark, tables_dir, "rebuild_recipe_index")
    rebuild_index(idx, read_table(spark, tables_dir, CLEANED_MESSAGES))
    return idx.read()


def recipe_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboard panels over the index once the sink has caught up."""
    return X.dashboard(index_cleaned_recipes(spark, tables_dir))
