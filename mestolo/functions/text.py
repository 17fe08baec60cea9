"""Text tidying: quantity layout, step joining, Unicode normalisation and
name normalisation.

Everything runs as built-in Spark expressions except NFKC normalisation,
which Spark lacks; it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mestolo.functions.columns import bind


def strip_layout(qty: Column) -> Column:
    """Delete every line feed and tab; all other characters stay, untrimmed."""
    return F.translate(qty, "\n\t", "")


def scrub_surrogates(s: str | None) -> str | None:
    """Drop what UTF-8 cannot encode (lone surrogates) from a Python string."""
    if s is None:
        return None
    return s.encode("utf-8", "ignore").decode("utf-8")


@F.pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (a no-break space becomes a space, '½' '1⁄2')."""
    return texts.str.normalize("NFKC")


def join_steps_raw(steps: Column) -> Column:
    """Fold the step strings into one text, tidying after each step.

    After appending each step, the whole accumulated text has every ``' .'``
    replaced by ``'.'``, then every ``' ,'`` by ``','``, then every two
    backslashes followed by an apostrophe by an apostrophe. Early steps thus
    get more passes than late ones. An empty array gives ``''``.

    The text is tidied as a whole, once. Only where that leaves something to
    tidy, such as two spaces before a full stop, does the number of passes count.
    """
    marks = ((" .", "."), (" ,", ","), ("\\\\'", "'"))

    def tidied(text: Column) -> Column:
        return reduce(lambda t, mark: F.replace(t, F.lit(mark[0]), F.lit(mark[1])), marks, text)

    step_by_step = F.aggregate(steps, F.lit(""), lambda acc, s: tidied(F.concat(acc, F.coalesce(s, F.lit("")))))
    return bind(tidied(F.array_join(steps, "")), lambda text: F.when(
        reduce(or_, [F.contains(text, F.lit(untidy)) for untidy, _ in marks]), step_by_step).otherwise(text))


def join_steps(steps: Column) -> Column:
    """:func:`join_steps_raw` followed by NFKC normalisation."""
    return F.when(steps.isNotNull(), nfkc(join_steps_raw(steps)))


def name_norm(name: Column) -> Column:
    """NFKC, lower-cased, white-space runs (no-break spaces too) collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.lower(nfkc(name)), r"(?U)\s+", " "))
