"""Fill-in-the-middle training texts: the middle of a text moves to its end.

A model that reads such a text learns to write what stands between a given
beginning and a given end. The cut lies between units (code points unless
told otherwise), at two places drawn from a hash of the document id, so a
run can be repeated.

Counting the units gives n; one regular expression for each row, with the
two numbers of units written into it, then captures prefix, middle and suffix
in a single match. Its quantifiers are possessive: they never give back what
they took, so a text of millions of units needs no backtracking and no stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stand before prefix, suffix and middle in a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Any one code point.
CODE_POINT = "(?s:.)"
#: Units counted at a time, which keeps the list of matches short.
BLOCK = 256


@dataclass(frozen=True)
class Mix:
    """How many in a hundred texts are rearranged, and how many of those have the suffix first."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """Number of units of ``text``, matched from left to right.

    One pattern takes a whole block where it can and a single unit elsewhere,
    the other takes blocks only; both find the same blocks.
    """
    block = f"(?:{unit}){{{BLOCK}}}+"
    return (F.regexp_count(text, F.lit(f"{block}|{unit}")) + (BLOCK - 1) * F.regexp_count(text, F.lit(block))).cast("long")


def drawn(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the SHA-256 of ``seed:doc_id``; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit: str = CODE_POINT, mix: Mix = Mix()) -> DataFrame:
    """(doc_id, n, form, prefix_units, middle_units, output) for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for a text left as it is: one that is empty, one that holds a
    marker itself, and the share that ``mix`` leaves alone. Null counts as an
    empty text. Rows with the same id are cut at the same draws. With another
    ``unit``, what follows the last unit belongs to the suffix.
    """
    at = drawn(F.col("doc_id"), mix.seed)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("n", count_units(F.col("text"), unit))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (at[2] % 100 >= mix.rearranged), "plain")
            .when(at[3] % 100 < mix.suffix_first, "spm").otherwise("psm"))
    first, second = at[0] % (F.col("n") + 1), at[1] % (F.col("n") + 1)
    rows = rows.select("*", form.alias("form"), F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    parts = F.format_string(rf"\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)((?s:.*+))", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    moved = F.col("form") != "plain"
    return rows.select("doc_id", "n", "form", F.when(moved, F.col("a")).alias("prefix_units"),
                       F.when(moved, F.col("b") - F.col("a")).alias("middle_units"),
                       F.when(moved, F.regexp_replace("text", parts, order)).otherwise(F.col("text")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` made ``output`` from."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
