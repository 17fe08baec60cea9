"""Ingredients that the preparation steps mention, against the recipe's own list."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mestolo.functions.text import nfkc

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
_BETWEEN = "\u0001"
#: Names are looked up by so many of their first words.
KEY_WORDS = 3
#: Hashes of so many different first words and openings of names are sent to every task.
BROADCAST_OPENINGS = 5_000_000


def recipe_words(recipes: DataFrame) -> DataFrame:
    """``Link, words, names``: the words and full stops of ``Steps``, and the different ingredient names as words with single spaces."""
    listed = F.transform("Ingredienti", lambda i: F.translate(i["Nome"], _BETWEEN, " "))
    text = recipes.select("Link", F.lower(nfkc("Steps")).alias("steps"), F.lower(nfkc(F.array_join(listed, _BETWEEN))).alias("names"))
    spaced = F.transform(F.split("names", _BETWEEN), lambda n: F.array_join(F.regexp_extract_all(n, F.lit(_WORD), F.lit(0)), " "))
    return text.select("Link", F.coalesce(F.regexp_extract_all("steps", F.lit(rf"{_WORD}|\."), F.lit(0)), F.array().cast("array<string>")).alias("words"),
                       F.array_distinct(F.filter(spaced, lambda n: n != "")).alias("names"))


def _openings(words: Sequence[str]) -> Column:
    """The first of these columns, the first two and so on, as words with single spaces; null from a full stop on."""
    return F.array(*accumulate(map(F.col, words), lambda opening, word: F.concat(opening, F.lit(" "), F.nullif(word, F.lit(".")))))


def _known(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Rows whose text in ``column`` is in that column of ``names`` too, as far as its hash tells."""
    hashes = names.select(F.xxhash64(column).alias("_hash")).distinct()
    return rows.withColumn("_hash", F.xxhash64(column)).join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash")


def longest_mentions(words: Sequence[str], names: Iterable[str]) -> list[str]:
    """Names that the words mention, once each: from left to right, the longest at a word, without overlaps."""
    known, lengths = set(names), defaultdict(set)
    for name in known:
        parts = name.split(" ")
        lengths[parts[0]].add(len(parts))
    longest_first = {word: sorted(sizes, reverse=True) for word, sizes in lengths.items()}
    found, at = set(), 0
    while at < len(words):
        size = next((n for n in longest_first.get(words[at], ()) if " ".join(words[at:at + n]) in known), 0)
        if size:
            found.add(" ".join(words[at:at + size]))
        at += size or 1
    return sorted(found)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _mentions(words: pd.Series, names: pd.Series) -> pd.Series:
    return pd.Series([[] if n is None else longest_mentions(list(w), n) for w, n in zip(words, names)], dtype=object)


def ingredients_in_steps(worded: DataFrame, broadcast_openings: int = BROADCAST_OPENINGS) -> DataFrame:
    """``Link, mentioned, unlisted, unused`` of each recipe in the form of :func:`recipe_words`.

    ``mentioned`` are the ingredient names of any recipe that the steps
    mention, ``unlisted`` those that are part of none of the recipe's own
    names, and ``unused`` its own names that have no mention as a part.

    A recipe only meets the names that open with words of its steps: both are
    joined on up to three words, so neither all names nor all texts are sent
    anywhere, however long a name is. Up to ``broadcast_openings`` hashes of
    these words are, so that the many places in the steps where no name opens
    are dropped where they are read: most by their first word, before any
    stretch of words is put together.
    """
    names = worded.select(F.explode("names").alias("name")).distinct().select(
        "name", F.substring_index("name", " ", 1).alias("first"), F.substring_index("name", " ", KEY_WORDS).alias("opening"))
    next_words = ["first", *(f"word_{i}" for i in range(2, KEY_WORDS + 1))]
    from_each = F.arrays_zip(*[F.slice("words", i + 1, F.size("words")) for i in range(KEY_WORDS)])
    places = worded.select("Link", F.inline(from_each).alias(*next_words)).where(F.col("first") != ".")
    few = names.agg(F.count_distinct("first") + F.count_distinct("opening")).first()[0] <= broadcast_openings
    if few:
        places = _known(places, "first", names)
    openings = places.select("Link", F.explode(_openings(next_words)).alias("opening"))
    if few:
        openings = _known(openings, "opening", names)
    met = openings.join(names, "opening").groupBy("Link").agg(F.collect_set("name").alias("met"))
    found = worded.join(met, "Link", "left").select("Link", "names", _mentions("words", "met").alias("mentioned"))
    fits = lambda mention, name: F.contains(F.concat(F.lit(" "), name, F.lit(" ")), F.concat(F.lit(" "), mention, F.lit(" ")))
    return found.select("Link", F.array_sort("mentioned").alias("mentioned"),
                        F.array_sort(F.filter("mentioned", lambda m: ~F.exists("names", lambda n: fits(m, n)))).alias("unlisted"),
                        F.array_sort(F.filter("names", lambda n: ~F.exists("mentioned", lambda m: fits(m, n)))).alias("unused"))
