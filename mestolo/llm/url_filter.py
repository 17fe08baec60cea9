"""URL filtering by a cascade of Bloom filters that is exact for the whole corpus.

The keys that the corpus can ask for are known: all host endings and path
beginnings of its URLs. The first filter holds the listed keys; the next one
holds the corpus's keys that the first wrongly accepts, the third the listed
keys that the second wrongly accepts, and so on until no error is left. A
lookup walks the levels, so it needs no join and is never wrong.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mestolo.llm.common import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The filters go to all tasks inside the plan, so longer lists of rules are joined instead.
MAX_LISTED = 100_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for texts without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def rule_keys(host: Column, path: Column, path_lengths: list[int], most_labels: int) -> Column:
    """Every rule that could fit a URL, the longest first.

    These are the host endings of at most ``most_labels`` labels, each with
    every path beginning of the given lengths.
    """
    endings = F.transform(F.sequence(F.lit(1), F.least(F.lit(most_labels), F.size(F.split(host, r"\.")))),
                          lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    beginnings = F.filter(F.lit(path_lengths), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(endings, lambda h: F.transform(
        beginnings, lambda n: F.struct((-F.length(h) - n).alias("order"), F.concat(h, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def _positions(level: int, bits: int, hashes: int, key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class BloomCascade:
    """Exact membership of the keys it was built for, as a column expression."""

    def __init__(self, keys: DataFrame):
        """``keys`` has each key of the corpus once, with the boolean ``listed``."""
        self.levels: list[tuple[int, int, list[int]]] = []
        held, asked = F.col("listed"), ~F.col("listed")
        while (counts := keys.agg(F.count_if(held), F.count_if(asked)).first())[0]:
            self._add_level(keys.where(held), *counts)
            held, asked = asked & self._accepts(len(self.levels) - 1, F.col("key")), held

    def _add_level(self, keys: DataFrame, n_held: int, n_asked: int) -> None:
        errors = min(0.5, max(n_held / max(n_asked, 1), 2.0**-30))
        hashes = max(1, math.ceil(-math.log2(errors)))
        bits = 64 * math.ceil(n_held * hashes / math.log(2) / 64)
        level = len(self.levels)
        set_bits = keys.select(F.explode(F.array(*_positions(level, bits, hashes, F.col("key")))).alias("at"))
        words = {r.word: r.bits for r in set_bits.groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).collect()}
        self.levels.append((bits, hashes, [words.get(i, 0) for i in range(bits // 64)]))

    def _accepts(self, level: int, key: Column) -> Column:
        bits, hashes, words = self.levels[level]
        found = F.lit(True)
        for at in _positions(level, bits, hashes, key):
            word = F.get(F.lit(words), F.shiftright(at, 6).cast("int"))
            found = found & (F.call_function("shiftright", word, at.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the number of levels in a row that accept it is then odd."""
        result = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            result = F.when(self._accepts(level, key), result).otherwise(F.lit(level % 2 == 1))
        return result


def joined_rules(parsed: DataFrame, rules: DataFrame, keys: Column) -> DataFrame:
    """``parsed`` with the longest fitting rule and its verdict, by a join of the different hosts and paths with the rules."""
    places = parsed.select("host", "path").distinct()
    fitting = (places.select("host", "path", F.posexplode(keys).alias("at", "key")).join(rules.select("key", "verdict"), "key")
               .groupBy("host", "path").agg(F.min_by(F.struct("key", "verdict"), "at").alias("found")))
    return parsed.join(fitting, ["host", "path"], "left").select(
        *parsed.columns, F.col("found.key").alias("rule"), F.col("found.verdict").alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow",
                max_listed: int = MAX_LISTED) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row.

    ``rules`` has host, path and verdict ("allow" or "block"), each host and
    path once. A rule fits its host and all subdomains where the path starts
    with the rule's; the longest wins. Without a rule, ``rule`` is null and
    the verdict is ``default``. Null and malformed URLs have an empty host and
    path. Repeated rows are all returned. More than ``max_listed`` rules are
    joined with the URLs, with the same result.
    """
    rules = rules.select(F.concat(F.translate("host", CAPITALS, SMALL), "path").alias("key"), F.length("path").alias("n"),
                         F.size(F.split("host", r"\.")).alias("labels"), "verdict").distinct()
    listed, most_labels, lengths = rules.agg(F.count("*"), F.max("labels"), F.sort_array(F.collect_set("n"))).first()
    host, path = url_parts(F.col(url))
    parsed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), lengths, most_labels or 1)
    if listed > max_listed:
        found = joined_rules(parsed, rules, keys)
        return found.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    asked = parsed.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    known = stored(asked.select("key", F.lit(None).cast("string").alias("verdict")).union(rules.select("key", "verdict"))
                   .groupBy("key").agg(F.max("verdict").alias("verdict")), "url-keys")
    allowed, blocked = (BloomCascade(known.select("key", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed"))) for v in ("allow", "block"))
    fitting = F.filter(keys, lambda key: allowed.contains(key) | blocked.contains(key))
    found = parsed.withColumn("rule", F.get(fitting, F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), default).when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
