"""Agreed names and amounts against plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mestolo.operators.amounts import amount_and_unit
from mestolo.operators.canonical import agreed_names, use_agreed_names
from mestolo.operators.cleaned import cleaned_recipes
from mestolo.plans import learning
from mestolo.sources.tables import CLEANED_MESSAGES, read_table


def norm(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower()).strip()


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_agreed_names(spark, request, folder):
    tables = request.getfixturevalue(folder)
    recipes = {(r.partition, r.offset): r for r in cleaned_recipes(read_table(spark, tables, CLEANED_MESSAGES)).collect()}
    uses = Counter(n for r in recipes.values() for n in {i.Nome for i in r.Ingredienti if i.Nome is not None})
    variants = defaultdict(list)
    for name, n in uses.items():
        variants[norm(name)].append((-n, name))
    found = learning.canonical_recipes(spark, tables)
    rows = found.collect()
    assert found.columns == ["partition", "offset", "Link", "Nome", "Ingredienti"] and len(rows) == len(recipes)
    for row in rows:
        before = recipes[row.partition, row.offset].Ingredienti
        assert [tuple(i) for i in row.Ingredienti] == [(i.Nome and min(variants[norm(i.Nome)])[1], i.Peso, i.Note) for i in before]
    assert any(len(v) > 1 for v in variants.values())
    again = use_agreed_names(found, agreed_names(found))
    assert sorted(map(str, again.select(*found.columns).collect())) == sorted(map(str, rows))


AMOUNTS = {
    "1,5kg": (1500, "g"), "fresco 150 g": (150, "g"), "½ bicchiere": (0.5, "bicchiere"), "3": (3, ""), "1½ l": (1500, "ml"), "1/2 Cucchiaio": (0.5, "cucchiai"),
    "2 cucchiai": (2, "cucchiai"), "q.b.": (None, "q.b."), "Q.B. di sale": (None, "q.b."), None: (None, "?"), "": (None, "?"), "un po'": (None, "?"),
    "3/0 g": (3, ""), "10.25\u00a0ml": (10.25, "ml"), "1,": (1, ""), "g 5-6 uova": (5, ""), "12/4x": (3, "x"), "¼¾": (0.25, ""), "1 ½": (1, ""), "100gr.": (100, "gr"),
    "a\n2\nÈtti": (2, "ètti"), "007 kg": (7000, "g"), "1/2/3": (0.5, ""), "1.5.2": (1.5, ""), "3/08 g": (0.375, "g")}


def test_amounts(spark):
    rows = spark.createDataFrame([(p,) for p in AMOUNTS], "peso string").select("peso", amount_and_unit(F.col("peso")).alias("a")).collect()
    assert {r.peso: tuple(r.a) for r in rows} == AMOUNTS


def test_units_add_up(spark, sf01):
    recipes = {(r.partition, r.offset): len(r.Ingredienti) for r in cleaned_recipes(read_table(spark, sf01, CLEANED_MESSAGES)).collect()}
    counted = Counter()
    for row in learning.recipe_quantity_units(spark, sf01).collect():
        counted[row.partition, row.offset] += row.ingredients
        assert (row.amount is None) == (row.unit in ("q.b.", "?"))
    assert counted == {k: n for k, n in recipes.items() if n}
