"""Times and temperatures read out of preparation steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mestolo.functions.text import nfkc

#: A half, also after whole ones (``1 1/2``, ``1½`` once normalised), a decimal, or digits.
_HALF = r"(?:([0-9]+)(?U:\s*))?1[/⁄]2(?![0-9])"
_NUMBER = rf"(?<![0-9])(?:{_HALF}|[0-9]+[.,][0-9]+|[0-9]+)(?U:\s*)"
_LETTER = r"[\p{L}\p{M}\p{N}_]"
_END = rf"(?!{_LETTER})"
_DURATION = (rf"(?:{_NUMBER}(?:minut[oi]|or[ae]|second[oi])|(?<!{_LETTER})(?:un|mezz)['’]ora){_END}"
             rf"(?:(?U:\s+)e(?U:\s+)mezz[ao]{_END})?")
_DEGREES = rf"{_NUMBER}(?:°|gradi{_END})"


def _number(found: Column) -> Column:
    """The number that a match starts with."""
    whole = F.regexp_extract(found, f"^{_HALF}", 1).try_cast("double")
    plain = F.replace(F.regexp_extract(found, r"^[0-9]+(?:[.,][0-9]+)?", 0), F.lit(","), F.lit(".")).try_cast("double")
    return F.when(found.rlike(f"^{_HALF}"), F.coalesce(whole, F.lit(0.0)) + 0.5).otherwise(plain)


def _minutes(found: Column) -> Column:
    """How long a match says, in minutes; a half after hours (``un'ora e mezza``) is half an hour."""
    half = F.when(found.rlike(r"(?<!mezz['’])or[ae](?U:\s+)e(?U:\s+)mezz[ao]$"), 30.0).otherwise(0.0)
    return half + (F.when(found.startswith("un"), 60.0).when(found.startswith("mezz"), 30.0)
                   .when(found.contains("minut"), _number(found)).when(found.contains("second"), _number(found) / 60)
                   .otherwise(_number(found) * 60))


def recipe_times(recipes: DataFrame) -> DataFrame:
    """``Link, Nome, minutes, longest, degrees`` of each recipe.

    ``minutes`` adds up all durations in ``Steps``, ``longest`` is the longest
    of them and ``degrees`` the highest temperature; each is null where the
    steps give none. Of a range such as ``10-15 minuti`` the last number counts.
    """
    text = recipes.select("Link", "Nome", F.lower(nfkc("Steps")).alias("text"))
    all_of = lambda pattern, read: F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), read)
    found = text.select("Link", "Nome", all_of(_DURATION, _minutes).alias("times"), all_of(_DEGREES, _number).alias("heats"))
    total = F.aggregate("times", F.lit(0.0), lambda a, b: a + b)
    return found.select("Link", "Nome", F.when(F.size("times") > 0, total).alias("minutes"),
                        F.array_max("times").alias("longest"), F.array_max("heats").alias("degrees"))
