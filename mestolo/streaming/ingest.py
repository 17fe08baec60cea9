"""Ingest: follow a folder of harvested JSON-lines files and publish every
record to the raw recipe topic, stamped with its event time.

Large files are read in blocks by many tasks, so no task holds a file. A line
is known by its block and its row there; :func:`ingested_lines` turns that into
its number in the file. Each line that is a JSON object becomes one message
with key ``recipe``. The event time is the record's own ISO-8601
``time`` when it parses, else the ingest time, which is then added to the
record. It is also the message's timestamp.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from mestolo.operators.event_time import record_time
from mestolo.operators.messages import parse_object, parsed, value_of
from mestolo.streaming.sinks import REJECTED, start_files

INGEST_KEY = "recipe"
RAW_TOPIC = "Recipes"
#: What is kept of each message beside the topic's columns, and of each line that is no record.
ORIGIN = "file string, block bigint, row bigint, has_event_time boolean"


def file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of new files of ``folder`` as ``file, block, text``; ``block`` is where the part of the file that holds the line begins."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                      F.col("value").alias("text"))


def lines(texts: DataFrame) -> DataFrame:
    """Each ``line`` of ``text`` with the other columns; a final line break does not start a line."""
    body = F.regexp_replace("text", r"\n\z", "")
    split = texts.select(*[c for c in texts.columns if c != "text"], F.explode(F.split(body, "\n")).alias("line"))
    return split.withColumn("line", F.regexp_replace("line", r"\r$", ""))


def _row_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Numbers from 0 for rows with the same key that follow each other, also across batches."""
    last, count = None, 0
    for batch in batches:
        if not len(batch):
            yield pd.Series([], dtype="int64")
            continue
        keys, at = batch.to_numpy(), np.arange(len(batch))
        starts = np.append(keys[0] != last, keys[1:] != keys[:-1])
        start = np.maximum.accumulate(np.where(starts, at, -count))
        rows = at - start
        last, count = keys[-1], int(rows[-1]) + 1
        yield pd.Series(rows)


def with_rows(blocks: DataFrame) -> DataFrame:
    """Add ``row``, the 0-based number of each line in its block, for lines in the order in which they are read."""
    number = F.pandas_udf(_row_numbers, "long").asNondeterministic()
    return blocks.withColumn("row", number(F.xxhash64("file", "block")))


def _with_time(line: Column, time: Column) -> Column:
    """The record with a last member ``time``, which readers take if there is an unreadable one before it."""
    member = F.concat(F.lit('"time":"'), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"), F.lit('"}'))
    return F.concat(F.regexp_replace(line, r"\}\s*\z", ""), F.when(line.rlike(r"\A\s*\{\s*\}\s*\z"), "").otherwise(","), member)


def stamp_lines(placed: DataFrame) -> DataFrame:
    """Lines as messages: ``value_text`` is the record with a readable time; ``rejected`` marks lines that are no JSON object."""
    d = placed.withColumn("_p", parse_object(F.col("line"), "time VARIANT"))
    d = d.withColumn("_own", record_time(value_of(F.col("_p"))["time"]))
    return d.select("file", "block", "row", "line", (~parsed(F.col("_p"), F.col("line"))).alias(REJECTED), F.col("_own").isNotNull().alias("has_event_time"),
                    F.coalesce("_own", F.current_timestamp()).alias("timestamp"),
                    F.when(F.col("_own").isNotNull(), F.col("line")).otherwise(_with_time(F.col("line"), F.current_timestamp())).alias("value_text"))


def as_messages(stamped: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Stamped lines with a topic's columns.

    A broker numbers messages itself. In files, the partition and the upper
    bits of the offset are hashes of the file's name. The lower 40 bits grow
    with the lines: a block has at least a byte for each of its lines, so those
    of the next block come after them.
    """
    place = F.col("block") + F.col("row") + F.when(F.col("block") > 0, 1).otherwise(0)
    offset = F.shiftleft(F.hash("file").bitwiseAND(0x7FFFFF).cast("long"), 40) + place
    return stamped.select(F.lit(INGEST_KEY).cast("binary").alias("key"), F.when(F.col(REJECTED), F.col("line")).otherwise(F.col("value_text")).cast("binary").alias("value"),
                          F.lit(topic).alias("topic"), F.crc32(F.col("file").cast("binary")).bitwiseAND(0x7FFFFFFF).cast("int").alias("partition"), offset.alias("offset"),
                          "timestamp", "file", "block", "row", "has_event_time", REJECTED)


def start_ingest(files: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the records of new files to the topic kept under ``topic_path``; other lines are kept there as rejected."""
    return start_files(as_messages(stamp_lines(with_rows(lines(files)))), topic_path, checkpoint, REJECTED, trigger)


def ingested_lines(spark: SparkSession, topic_path: str) -> DataFrame:
    """The published records under ``topic_path`` with their ``file`` and ``line_no``, the 0-based number of their line there.

    The lines of each block are counted first: Spark then knows how few blocks
    there are, and doesn't shuffle all records to join them.
    """
    topic = spark.read.schema(f"{ORIGIN}, key binary, value binary, {REJECTED} boolean").parquet(topic_path)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = topic.groupBy("file", "block").agg((F.max("row") + 1).alias("rows"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")).persist(StorageLevel.DISK_ONLY)
    blocks.count()
    return (topic.where(~F.col(REJECTED)).join(blocks, ["file", "block"])
            .select("file", (F.col("first") + F.col("row")).alias("line_no"), "key", "value", "has_event_time"))
