"""Event time of raw records: the record's own ISO-8601 ``time`` when it
parses, else the message (ingest) time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date 'T' time, optional fraction, then 'Z' or a numeric offset, or nothing
# (read as UTC).
ISO_8601 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def record_time(time_v: Column) -> Column:
    """The instant of a variant ``time`` field when it is an ISO-8601 string."""
    s = F.when(F.schema_of_variant(time_v) == F.lit("STRING"), time_v.cast("string"))
    # The cast reads a missing zone as the session's, so it is written out as
    # UTC; the pattern rejects other forms that the cast would also accept.
    zoned = F.when(s.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_8601), zoned.try_cast("timestamp"))


def stamp(time_v: Column, ingest_time: Column) -> Column:
    """``struct(event_time, source)``: the record's time when it parses, else the ingest time."""
    rt = record_time(time_v)
    return F.struct(F.coalesce(rt, ingest_time).alias("event_time"),
                    F.when(rt.isNotNull(), F.lit("record")).otherwise(F.lit("ingest")).alias("source"))
