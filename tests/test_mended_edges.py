"""Edge cases of decoding, harvest and reports, with hand-written expected rows."""

import pandas as pd
from pyspark.sql import functions as F

from mestolo.functions.html import _step_text, parse
from mestolo.operators.event_time import record_time
from mestolo.operators.harvest import _resolve_collisions, crawl_cards
from mestolo.operators.reports import approx_top_ingredients
from mestolo.streaming.ingest import lines


def test_time_without_zone_is_utc_in_any_session(spark):
    times = spark.createDataFrame([('"2026-03-01T10:00:00"',), ('"2026-03-01T10:00:00+02:00"',), ('"10:00"',)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in times.select(F.unix_timestamp(record_time(F.parse_json("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1772359200, 1772352000, None]


def test_deeply_nested_steps():
    assert _step_text(parse("<div>" + "<p>a" * 3000 + "<span>1</span></div>")) == "a" * 3000


def test_many_copies_of_a_colliding_title():
    cards = pd.DataFrame({"seq": range(100_003), "title": ["Pane0", "Pane1", *["Pane"] * 100_001]})
    names = _resolve_collisions(cards)["Nome"]
    assert names.is_unique and list(names[:5]) == ["Pane0", "Pane1", "Pane", "Pane2", "Pane3"]


def test_cards_are_numbered_in_crawl_order(spark):
    pages = [("b", 1, 1), ("a", 2, 1), ("a", 1, 2), ("c", 1, 2)]
    extent = spark.createDataFrame(pages, "listing string, page_no int, n_cards int").select(
        "*", F.lit("kept").alias("state"), F.transform(F.sequence(F.lit(1), "n_cards"), lambda i: F.struct(
            F.concat_ws("-", "listing", "page_no", i).alias("title"), F.lit("x").alias("Link"))).alias("cards"))
    cards = crawl_cards(extent).orderBy("seq").collect()
    assert [(c.seq, c.title) for c in cards] == list(enumerate(["a-1-1", "a-1-2", "a-2-1", "b-1-1", "c-1-1", "c-1-2"]))


def test_estimated_top_ingredients(spark):
    named = spark.createDataFrame([(["Sale", "Olio"],), (["Sale"],), (["Uova", "Sale", "Olio"],), ([],)], "names array<string>")
    assert [tuple(r) for r in approx_top_ingredients(named, 2).collect()] == [(1, "Sale", 3.0), (2, "Olio", 2.0)]
    assert approx_top_ingredients(named.limit(0)).count() == 0


def test_blank_last_line_is_kept(spark):
    files = spark.createDataFrame([("f", "a\n\n"), ("g", "b"), ("h", "c\n")], "file string, text string")
    assert sorted((r.file, r.line) for r in lines(files).collect()) == [("f", ""), ("f", "a"), ("g", "b"), ("h", "c")]
