"""Cooking times, mentioned ingredients and traced recipes against plain Python."""

import re
import unicodedata

import pytest

from mestolo.operators import durations, mentions
from mestolo.sources.tables import  read_table

#: Steps, then all minutes, the longest duration and the highest temperature.
TIMES = [
    ("Cuocere 10 minuti, poi 1 ora.", 70, 60, None), ("10-15 minuti o 10/15 minuti", 30, 15, None), ("un'ora e mezza a 180°", 90, 90, 180),
    ("Mezz’ora in forno a 200 gradi", 30, 30, 200), ("2 ore e mezzo", 150, 150, None), ("1½ ore", 90, 90, None), ("1/2 ora e 1 1/2 minuti", 31.5, 30, None),
    ("30 secondi", 0.5, 0.5, None), ("1,5 ORE e 1.5minuti", 91.5, 90, None), ("3 minutini, 5 orate, 2 graditi", None, None, None),
    ("160-180 ° poi 90°C", None, None, 180), ("", None, None, None), (None, None, None, None), ("qualcun'ora", None, None, None),
    ("1/20 minuti", 20, 20, None), ("5\u00a0minuti e mezzo", 5, 5, None), ("1" * 5000 + " " * 5000, None, None, None)]


def test_times_of_steps(spark):
    rows = [(str(i), "x", steps) for i, (steps, *_) in enumerate(TIMES)]
    found = {int(r.Link): (r.minutes, r.longest, r.degrees) for r in
             durations.recipe_times(spark.createDataFrame(rows, "Link string, Nome string, Steps string")).collect()}
    assert found == {i: tuple(want) for i, (_, *want) in enumerate(TIMES)}


def words(text, stops=False):
    text = unicodedata.normalize("NFKC", text or "").lower()
    spaced = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " . " if stops and c == "." else " " for c in text)
    return spaced.split()


def compare(recipes):
    """For each link: names mentioned, unlisted and unused, by trying every known name at every word."""
    own = {r.Link: {" ".join(words(i.Nome)) for i in r.Ingredienti} - {""} for r in recipes}
    known = {tuple(n.split()) for names in own.values() for n in names}
    sizes = sorted({len(k) for k in known}, reverse=True)
    result = {}
    for r in recipes:
        text, at, found = words(r.Steps, stops=True), 0, set()
        while at < len(text):
            size = next((n for n in sizes if tuple(text[at:at + n]) in known), 0)
            found |= {" ".join(text[at:at + size])} - {""}
            at += size or 1
        fits = lambda m, n: re.search(rf"(^| ){re.escape(m)}( |$)", n)
        result[r.Link] = (sorted(found), sorted(m for m in found if not any(fits(m, n) for n in own[r.Link])),
                          sorted(n for n in own[r.Link] if not any(fits(m, n) for m in found)))
    return result


def test_mentions_of_made_up_recipes(spark):
    rows = [("a", "Unire la farina 00 e il sale. Fino al sale", [("Farina 00",), ("Sale fino",), (None,), ("--",)]),
            ("b", "Olio extravergine di oliva buono, sale fino, farina", [("Olio extravergine di oliva",), ("olio",), ("Farina",)]),
            ("c", None, [("Acqua\u0001fredda",)]), ("d", "acqua fredda", [])]
    recipes = spark.createDataFrame(rows, "Link string, Steps string, Ingredienti array<struct<Nome:string>>")
    found = {r.Link: (r.mentioned, r.unlisted, r.unused) for r in mentions.ingredients_in_steps(mentions.recipe_words(recipes)).collect()}
    assert found == compare(recipes.collect())
    assert found["a"] == (["farina 00"], [], ["sale fino"]) and found["c"] == ([], [], ["acqua fredda"]) and found["d"][1] == ["acqua fredda"]


def test_words_that_open_no_name_are_dropped_before_the_shuffle(spark):
    recipes = spark.createDataFrame([("a", "Unire la farina e il sale", [("Farina",)])], "Link string, Steps string, Ingredienti array<struct<Nome:string>>")
    worded = mentions.recipe_words(recipes)
    few, many = mentions.ingredients_in_steps(worded), mentions.ingredients_in_steps(worded, broadcast_openings=0)
    assert few.collect() == many.collect() == [("a", ["farina"], [], [])]
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2 and "strategy=broadcast" in plan
    assert plan.index("Join LeftSemi") < plan.index("explode(") < plan.rindex("Join LeftSemi") < plan.index("inline(")  # first words before stretches


def test_repeated_words_full_stops_and_short_steps(spark):
    rows = [("a", "farina farina. 00 farina 00 farina . sale", [("Farina 00",), ("Farina",)]), ("b", "sale", [("Sale fino di mare grosso",)]),
            ("c", "sale fino di. mare grosso", [("sale",)]), ("d", "Sale fino di mare grosso", [("fino",)]), ("e", ".", [("mare",)]), ("f", "", [])]
    recipes = spark.createDataFrame(rows, "Link string, Steps string, Ingredienti array<struct<Nome:string>>")
    for openings in (mentions.BROADCAST_OPENINGS, 0):
        found = mentions.ingredients_in_steps(mentions.recipe_words(recipes), openings).collect()
        assert len(found) == len(rows) and {r.Link: (r.mentioned, r.unlisted, r.unused) for r in found} == compare(recipes.collect())
