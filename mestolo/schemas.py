"""Fixed schemas of the recipe records, messages and outputs.

Field names on the wire are Italian: ``Nome`` name, ``Ingredienti``
ingredients, ``Peso`` amount (text), ``Note`` remark, ``Steps`` preparation
text, ``Link`` recipe URL.
"""

from pyspark.sql import types as T

# A cleaned ingredient: name, amount and remark, all text.
CLEANED_INGREDIENT = T.StructType([
    T.StructField("Nome", T.StringType()),
    T.StructField("Peso", T.StringType()),
    T.StructField("Note", T.StringType()),
])

CLEANED_INGREDIENTS = T.ArrayType(CLEANED_INGREDIENT)

# A raw ingredient entry after reading the name -> quantity object in order.
RAW_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("qty", T.StringType()),
])

# The value of a cleaned topic message, fields in publishing order.
CLEANED_VALUE_DDL = ("Link STRING, Steps STRING, Nome STRING, "
                     "Ingredienti ARRAY<STRUCT<Nome: STRING, Peso: STRING, Note: STRING>>")

# Kafka-shaped message columns, shared by every topic.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The search index of cleaned recipes, with its explicit nested schema.
RECIPE_INDEX = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("Link", T.StringType()),
    T.StructField("Steps", T.StringType()),
    T.StructField("Nome", T.StringType()),
    T.StructField("Ingredienti", CLEANED_INGREDIENTS),
])

# A raw (harvested) recipe.
RAW_RECIPE = T.StructType([
    T.StructField("Link", T.StringType()),
    T.StructField("Ingredienti", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Steps", T.StringType()),
    T.StructField("Nome", T.StringType()),
])

# Embedding rows written to the vector table.
RECIPE_VECTORS = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("Nome", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("pca", T.ArrayType(T.FloatType())),
])
