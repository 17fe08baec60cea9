"""Amounts and units read from the cleaned ``Peso`` texts, and sums for each recipe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The first number (a fraction, a decimal, or digits with or without a vulgar fraction) and the letters after it.
AMOUNT = (r"(?s)^.*?(?:([0-9]+)/(0*[1-9][0-9]*)|([0-9]+[,.][0-9]+)|([0-9]*)([¼½¾])|([0-9]+))"
          r"(?U:\s*)(\p{L}*).*$")
#: The value of each vulgar fraction.
VULGAR = {"¼": 0.25, "½": 0.5, "¾": 0.75}
#: Units counted in another unit: name, the other unit, how many of it.
CONVERSIONS = {"kg": ("g", 1000.0), "l": ("ml", 1000.0), "cucchiaio": ("cucchiai", 1.0)}
TO_TASTE, UNKNOWN = "q.b.", "?"
_SEPARATOR = "\u0001"


def amount_and_unit(peso: Column) -> Column:
    """``struct(amount, unit)`` of an amount text such as ``fresco 150 g`` or ``½ bicchiere``.

    The amount is the first number, read as long as possible; the unit is the
    word after it, in lower case, and ``''`` without one. Text without a number
    has a null amount and the unit ``q.b.`` (to taste) if it says so, else
    ``?``, as a null has.
    """
    parts = F.split(F.regexp_replace(peso, AMOUNT, _SEPARATOR.join(["", *(f"${i}" for i in range(1, 8))])), _SEPARATOR)
    found = peso.rlike(r"[0-9¼½¾]")
    number = lambda i: F.try_element_at(parts, F.lit(i + 1)).try_cast("double")
    vulgar = F.coalesce(*[F.when(F.try_element_at(parts, F.lit(6)) == sign, F.lit(value)) for sign, value in VULGAR.items()])
    decimal = F.replace(F.try_element_at(parts, F.lit(4)), F.lit(","), F.lit(".")).try_cast("double")
    amount = F.coalesce(number(1) / number(2), decimal, vulgar + F.coalesce(number(4), F.lit(0.0)), number(6))
    unit = F.lower(F.try_element_at(parts, F.lit(8)))
    factor, name = F.lit(1.0), unit
    for short, (other, times) in CONVERSIONS.items():
        factor, name = F.when(unit == short, F.lit(times)).otherwise(factor), F.when(unit == short, F.lit(other)).otherwise(name)
    to_taste = F.coalesce(F.contains(F.lower(peso), F.lit(TO_TASTE)), F.lit(False))
    return F.when(F.coalesce(found, F.lit(False)), F.struct((amount * factor).alias("amount"), name.alias("unit"))).otherwise(
        F.struct(F.lit(None).cast("double").alias("amount"), F.when(to_taste, TO_TASTE).otherwise(UNKNOWN).alias("unit")))


def quantity_units(recipes: DataFrame) -> DataFrame:
    """``partition, offset, Nome, unit, ingredients, amount``: each recipe's amounts added up by unit."""
    read = recipes.select("partition", "offset", "Nome", F.explode("Ingredienti").alias("i")).select(
        "partition", "offset", "Nome", amount_and_unit(F.col("i.Peso")).alias("a"))
    return (read.groupBy("partition", "offset", "Nome", F.col("a.unit").alias("unit"))
            .agg(F.count(F.lit(1)).alias("ingredients"), F.sum("a.amount").alias("amount")))
