"""Event-time stamping equals a Python reading of the record's time field."""

import datetime as dt
import json
import re

import pytest

from mestolo.plans import recipes
from mestolo.sources.tables import RECIPE_MESSAGES, read_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")


def _event(value: bytes, ingest: dt.datetime):
    doc = json.loads(bytes(value).decode("utf-8"))
    t = doc.get("time")
    if isinstance(t, str) and ISO.match(t):
        s = re.sub(r"(\.\d{6})\d+", r"\1", t)
        s = re.sub(r"([+-]\d{2})(\d{2})$", r"\1:\2", s)
        parsed = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None), "record"
    return ingest, "ingest"


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_stamp_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r["partition"], r["offset"]): (r["event_time"], r["source"])
           for r in recipes.stamp_event_time(spark, tables).collect()}
    raw = read_table(spark, tables, RECIPE_MESSAGES).select("partition", "offset", "value", "timestamp").collect()
    checked = set()
    for r in raw:
        key = (r["partition"], r["offset"])
        if key not in got:
            continue
        want = _event(r["value"], r["timestamp"])
        assert got[key] == want, (key, got[key], want)
        checked.add(key)
    assert len(checked) == len(got) > 0
