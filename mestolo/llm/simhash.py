"""Near-duplicates by SimHash fingerprints and anchor points.

Fingerprints of 64 bits that differ in few bits are found without comparing
all pairs. The code words of the Hamming code over the first 63 bits are the
anchors: they cover the space with radius 1, each fingerprint value lying
within one bit of exactly one. Two fingerprints at distance 2 have a midpoint
one bit from either, so both lie within 1 + 1 bits of the midpoint's anchor.
Each fingerprint is therefore sent to the anchors within the covering radius
plus half the distance (32 of them), and compared only with what meets it
there, at most a few thousand distinct values whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mestolo.llm.common import stored
from mestolo.llm.components import connected_components

SEED = 42
CODE_BITS = 63
#: The anchors serve links of up to so many bits.
MAX_DISTANCE = 2
#: Every eighth bit of a word, so that eight sums of up to 255 fit in it.
LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: a bit is set where over half of the shingle hashes have it.

    Letters A-Z are lower-cased and words end at ASCII white space. Repeated
    shingles count each time; a text with fewer words is one shingle and a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(starts, stops)), np.uint64, len(stops))
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & LANES
        for at in range(0, len(lanes), 255):
            counts[:, bit] += lanes[at:at + 255].sum(dtype=np.uint64).reshape(1).view(np.uint8)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """Add the SimHash of ``text`` as a bigint column ``out``; null counts as an empty text."""

    @arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [simhash(t.as_py() or b"", shingle_words) for t in batch.cast(pa.binary())]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(out, compute(F.col(text)))


def anchors(fingerprint: Column) -> Column:
    """Code words of the 63-bit Hamming code within two bits of a fingerprint.

    The syndrome is the exclusive or of the numbers of the set bits. Flipping
    bits i and (i xor syndrome) always leads to a code word.
    """
    low = fingerprint.bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    syndrome = F.lit(0)
    for k in range(6):
        mask = sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1)
        syndrome = syndrome + F.bit_count(low.bitwiseAND(F.lit(mask))) % 2 * (1 << k)

    def reached(code: Column) -> Column:
        flips = F.filter(F.sequence(F.lit(0), F.lit(CODE_BITS)), lambda i: i < i.bitwiseXOR(code))
        flip = lambda i: F.when(i == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), i - 1))
        return F.transform(flips, lambda i: low.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(code))))

    return F.when(syndrome == 0, F.array(low)).otherwise(reached(syndrome))


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join exactly the values which chains of at most ``distance`` bits join."""
    values = np.sort(values)
    root = np.arange(len(values))
    links = []
    for i in range(1, len(values)):
        near = np.flatnonzero(np.bitwise_count((values[:i] ^ values[i]).view(np.uint64)) <= distance)
        for old in np.unique(root[near]):
            links.append((int(values[old]), int(values[i])))
            root[root == old] = i
    return links


def fingerprint_links(values: DataFrame, fingerprint: str = "fingerprint", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to join all that chains of near ones join."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    @arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in _forest(g.values.to_numpy(), max_distance)] for g in groups], kind)

    # The values are few bytes but many anchors each: without a fixed number of partitions they would share a task.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (values.select(F.col(fingerprint).alias("value")).distinct().repartition(tasks)
           .select("value", F.explode(anchors(F.col("value"))).alias("anchor"))
           .groupBy("anchor").agg(F.collect_list("value").alias("values"))
           .where(F.size("values") > 1))
    return met.select(F.explode(compare("values")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included. Copies share a fingerprint, so they are joined
    through it and never paired. Null texts count as empty, and all texts
    without words share fingerprint 0. A repeated row is returned each time.
    """
    marked = stored(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                 shingle_words=shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(marked, max_distance=max_distance))
    grouped = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = stored(grouped.join(least, "component").select("fingerprint", "component_id"), "components")
    return marked.join(of_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
