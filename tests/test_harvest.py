"""Unique names and crawl extent, against brute force on small made-up cards."""

import random

import pandas as pd
from pyspark.sql import functions as F

from mestolo.functions.html import _in_pieces, recipe_parts
from mestolo.operators.harvest import _Names, crawl_cards, disambiguate, latest_fetch


def _brute(titles):
    taken, out = set(), []
    for t in titles:
        if t is None:
            out.append(None)
            continue
        name = t
        if name in taken:
            i = 0
            while f"{t}{i}" in taken:
                i += 1
            name = f"{t}{i}"
        taken.add(name)
        out.append(name)
    return out


def _cards(spark, titles, per_page=3):
    rows = [(i, "cat", 1 + i // per_page, i % per_page, t, f"https://recipes.example/r/{i}")
            for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "seq long, listing string, page_no int, pos int, title string, Link string")


def _names(spark, titles):
    got = {r["seq"]: r["Nome"] for r in disambiguate(_cards(spark, titles)).collect()}
    return [got[i] for i in range(len(titles))]


def test_examples(spark):
    assert _names(spark, ["Pane", "Pane", "Pane"]) == ["Pane", "Pane0", "Pane1"]
    assert _names(spark, ["Pane", "Pane", "Pane0"]) == ["Pane", "Pane0", "Pane00"]
    assert _names(spark, ["Pane0", "Pane", "Pane"]) == ["Pane0", "Pane", "Pane1"]


def test_matches_brute_force_with_nulls(spark):
    rng = random.Random(3)
    pool = ["Pane", "Pane0", "Pane1", "Pane00", "Torta", "Torta2", "Zuppa", None]
    titles = [rng.choice(pool) for _ in range(120)]
    names = _names(spark, titles)
    assert names == _brute(titles)
    given = [n for n in names if n is not None]
    assert len(given) == len(set(given))


def test_real_crawl_matches_brute_force(spark, sf01):
    from mestolo.plans import harvest
    cards = sorted(harvest.crawl_cards(spark, sf01).select("seq", "title").collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in cards] == list(range(len(cards)))
    got = {r["seq"]: r["Nome"] for r in harvest.disambiguate_names(spark, sf01).collect()}
    assert [got[r["seq"]] for r in cards] == _brute([r["title"] for r in cards])


def test_names_within_a_stem_match_a_plain_list_of_all():
    rng = random.Random(7)
    for _ in range(200):
        titles = [rng.choice(["Pane", "Pane0", "Pane1", "Pane01", "Pane10", "Pane00", "7"]) for _ in range(60)]
        taken = []
        for title in titles:
            taken.append(next(name for name in [title, *(f"{title}{i}" for i in range(99))] if name not in taken))
        names = _Names()
        assert [names.give(title) for title in titles] == taken


def test_memory_of_names_depends_on_different_titles_only():
    names = _Names()
    for _ in range(5000):
        names.give("Pane0"), names.give("Pane")
    assert len(names.titles) + len(names.free) == 4


def test_parts_of_pages_come_in_small_pieces():
    pages = pd.Series(["<p>", None] * 1000)
    pieces = list(_in_pieces(iter([pages, pages[:0]]), recipe_parts, ["ingredients", "steps"]))
    assert max(map(len, pieces)) <= 200 and sum(map(len, pieces)) == 2000
    assert pieces[0]["steps"][0] == [] and pieces[0]["steps"][1] is None


def test_small_pages_are_parsed_on_all_cores(spark):
    pages = spark.range(200).selectExpr("string(id) url", "timestamp'2024-01-01' fetched_at", "'<p>' html")
    assert latest_fetch(pages, ["url"]).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_cards_are_taken_from_each_page_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    def cards(links):
        parsed.add(1)
        return [(link, link) for link in links.split()]

    pages = spark.createDataFrame([("b", 1, "x y"), ("a", 1, "p"), ("a", 2, "q r"), ("a", 3, "s"), (None, 1, "t")], "listing string, page_no int, links string")
    found = F.udf(cards, "array<struct<title string, Link string>>").asNondeterministic()
    extent = pages.withColumn("cards", found("links")).select(
        "listing", "page_no", F.size("cards").alias("n_cards"), "cards", F.when(F.col("page_no") == 3, "stale").otherwise("kept").alias("state"))
    got = crawl_cards(extent).select("seq", "listing", "page_no", "pos", "Link").collect()
    # The card of the nameless listing takes the first number, but isn't given.
    assert sorted(map(tuple, got)) == [(1, "a", 1, 0, "p"), (2, "a", 2, 0, "q"), (3, "a", 2, 1, "r"), (4, "b", 1, 0, "x"), (5, "b", 1, 1, "y")]
    assert parsed.value <= pages.count()
