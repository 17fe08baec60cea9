"""Where streams write: topics and tables of files.

Spark's file sink notes which files belong to finished batches, so a stop or a
replay neither loses nor repeats rows, and readers of the folder see finished
batches only. A topic that lives in files has the columns of a broker's topic
and can be read as one, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mestolo.schemas import MESSAGE

DEFAULT_TRIGGER = {"processingTime": "3 seconds"}
#: What was published, and what was turned away with a reason, are kept in two parts of a topic's folder.
REJECTED = "rejected"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state in RocksDB, so that it may outgrow memory."""
    spark.conf.set(_STATE_STORE, _ROCKSDB)


def start_files(stream: DataFrame, path: str, checkpoint: str, partition_by: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a folder of Parquet files, each row exactly once."""
    keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start(path)


def published(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The messages of a topic kept under ``path``, as a table or as a stream from the earliest one."""
    reader = spark.readStream if stream else spark.read
    topic = reader.schema(MESSAGE.simpleString()[7:-1].replace(":", " ") + f", {REJECTED} boolean").parquet(path)
    return topic.where(~F.col(REJECTED)).select(*MESSAGE.fieldNames())


def rejected(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """What was turned away from the topic under ``path``: the given columns (DDL)."""
    rows = spark.read.schema(f"{columns}, {REJECTED} boolean").parquet(path)
    return rows.where(F.col(REJECTED)).drop(REJECTED)
