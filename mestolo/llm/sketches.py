"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches
estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mestolo.functions.columns import bind

SHINGLE_WORDS = 5
SIZE = 128
MAX_BUCKETS = 16_384
HIGHEST = (1 << 63) - 1


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sorted array of the ``size`` smallest shingle hashes of a text.

    Words are lower-cased and end at ASCII white space. A text with fewer than
    ``shingle_words`` words is one shingle; null and blank texts have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    shingles = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle_words - 1), F.lit(1))),
                                     lambda i: F.xxhash64(F.slice(w, i, shingle_words)))
    return bind(words, lambda w: F.when(F.size(w) > 0, _smallest(shingles(w), size)).otherwise(F.array().cast("array<bigint>")))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 for two texts without any."""
    estimate = lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(
        bind(merge(a, b, size), estimate))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    last = F.element_at(a, -1).cast("double")
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / ((last + 2.0**63) / 2.0**64))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / distinct_shingles(a, size), F.lit(1.0)))


def merge_groups(sketches: DataFrame, by: str, column: str = "sketch", size: int = SIZE) -> DataFrame:
    """(by, sketch): one sketch for all rows of each group; each task passes on at most ``size`` hashes a group."""
    each = sketches.select(by, F.explode(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy("hash"))
    return (each.withColumn("rank", rank).where(F.col("rank") <= size).groupBy(by)
            .agg(F.sort_array(F.collect_list("hash")).alias(column)))


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def _bucket(key: Column, tops: list[int]) -> Column:
    """Number of the first of the sorted ``tops`` that is not below ``key``, by binary search; 0 for a null key."""
    steps = [1 << k for k in reversed(range(max(len(tops) - 1, 1).bit_length()))]
    padded = F.lit(tops[:-1] + [HIGHEST] * (2 * steps[0] - len(tops) + 1))
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.element_at(padded, at + step) < key, at + step).otherwise(at))


def with_next(docs: DataFrame, key: str, values: list[str], buckets: int | None = None) -> DataFrame:
    """Add struct ``next``: ``values`` of the row with the next smaller ``key``; the last row gets those of the first.

    Rows are dealt to key ranges of even size, and the first row of each range
    also to the range above, so that one shuffle by range serves all rows and
    no task orders the whole table. Equal keys follow each other in the order
    of ``values``; null keys come last.
    """
    count = buckets or min(MAX_BUCKETS, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.agg(F.percentile_approx(key, [i / count for i in range(1, count + 1)], 20 * count)).first()[0] or [0]
    tops = sorted(r.top for r in docs.groupBy(_bucket(F.col(key), sorted(set(cuts)))).agg(F.max(key).alias("top")).collect()
                  if r.top is not None) or [0]
    place = _bucket(F.col(key), tops)
    above = (place + 1) % len(tops)
    opens = F.col(key).eqNullSafe(F.element_at(F.lit(tops), place + 1))
    homes = F.when(opens, F.array(F.struct(place.alias("range"), F.lit(0).alias("guest")),
                                  F.struct(above.alias("range"), F.lit(1).alias("guest")))).otherwise(
        F.array(F.struct(place.alias("range"), F.lit(0).alias("guest"))))
    order = Window.partitionBy("home.range").orderBy("home.guest", F.col(key).desc_nulls_last(), *values)
    return (docs.withColumn("home", F.explode(homes)).withColumn("next", F.lead(F.struct(*values)).over(order))
            .where("home.guest = 0").drop("home"))


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """Compare every text with an edited version of itself and with its neighbour.

    In the edited version the last half of the characters is replaced by as
    many from the start of the next document, in descending order of id.
    Returns doc_id, n_chars, edited_sha256, both sketches as text, and the
    resemblance of the text to its edited version and to the next document.
    Null texts count as empty.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumn("sketch", sketch(F.col("text"), size))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    texts = with_next(own, "doc_id", ["text", "sketch"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"), edited.alias("edited"))
    both = texts.select("*", sketch(F.col("edited"), size).alias("edited_sketch"))
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
                       as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"))
