"""The recipe search index: documents from cleaned messages, merging and
the dashboard panels over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mestolo.operators.cleaned import counted_names, decode_cleaned, keyword
from mestolo.operators.reports import top_names

ANCHOR = "Farina 00"


def doc_id(topic: str = "topic") -> F.Column:
    """Document identity: topic, partition and offset of the source message."""
    return F.concat_ws("+", F.col(topic), F.col("partition").cast("string"), F.col("offset").cast("string"))


def documents(cleaned_messages: DataFrame) -> DataFrame:
    """One document per distinct cleaned message whose value is a JSON object."""
    dec = decode_cleaned(cleaned_messages).where(F.col("is_object"))
    return dec.select(doc_id().alias("doc_id"), "Link", "Steps", "Nome", "Ingredienti",
                      "partition", "offset", "timestamp")


def pending(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Documents whose id the index does not hold yet (only ids are shuffled from the index)."""
    return docs.join(index.select("doc_id"), "doc_id", "left_anti")


_PANEL_SCHEMA = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("is_other", T.BooleanType()),
    T.StructField("value", T.LongType()),
])


def _top_panel(named: DataFrame, panel: str, k: int) -> DataFrame:
    from mestolo.operators.reports import ingredient_frequency
    spark = named.sparkSession
    top = top_names(ingredient_frequency(named), k)
    rows = [(panel, i + 1, r["ingredient"], False, int(r["recipes"])) for i, r in enumerate(top)]
    top_df = spark.createDataFrame(rows, _PANEL_SCHEMA)
    tops = F.array(*[F.lit(r["ingredient"]) for r in top]) if top else F.array().cast("array<string>")
    other = (named.where((F.size("names") > 0) & ~F.arrays_overlap("names", tops))
             .agg(F.count(F.lit(1)).alias("value")).where(F.col("value") > 0)
             .select(F.lit(panel).alias("panel"), F.lit(None).cast("int").alias("rank"),
                     F.lit(None).cast("string").alias("label"), F.lit(True).alias("is_other"),
                     F.col("value").cast("long")))
    return top_df.unionByName(other)


def dashboard(index_docs: DataFrame, k: int = 5, anchor: str = ANCHOR) -> DataFrame:
    """The four panels: record count, unique names, name gap, and the top
    ingredients overall and among documents with the anchor, each with Other."""
    docs = index_docs.select(keyword(F.col("Nome")).alias("nome_kw"),
                             F.coalesce(counted_names(F.col("Ingredienti")),
                                        F.array().cast("array<string>")).alias("names")).cache()
    counts = docs.agg(F.count(F.lit(1)).alias("records"),
                      F.count_distinct("nome_kw").alias("unique_names"))
    count_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("records").alias("panel"), F.col("records").alias("value")),
        F.struct(F.lit("unique_names").alias("panel"), F.col("unique_names").alias("value")),
        F.struct(F.lit("name_gap").alias("panel"),
                 (F.col("unique_names") - F.col("records")).alias("value")))).alias("c"))
    count_rows = count_rows.select(F.col("c.panel").alias("panel"), F.lit(None).cast("int").alias("rank"),
                                   F.lit(None).cast("string").alias("label"), F.lit(False).alias("is_other"),
                                   F.col("c.value").cast("long").alias("value"))
    top = _top_panel(docs, "top", k)
    anchored = _top_panel(docs.where(F.array_contains("names", F.lit(anchor))), "top_farina", k)
    return count_rows.unionByName(top).unionByName(anchored)
