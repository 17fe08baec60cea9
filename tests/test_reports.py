"""Dashboard reports on a small made-up set of cleaned recipes."""

from pyspark.sql import functions as F

from mestolo.operators import reports as R
from mestolo.operators.cleaned import with_counted_names

# Five made-up recipes: Pane twice, Pasta, Sorbetto and an empty one.
RECIPES = [
    (0, 1, "Pane", "l1", ["Farina", "Sale"]),
    (0, 2, "Pane", "l2", ["Farina", "Uova"]),
    (0, 3, "Pasta", "l3", ["Farina", "Sale", "Uova", "Farina"]),
    (0, 4, "Sorbetto", "l4", ["Limone"]),
    (0, 5, "Vuota", "l5", []),
]


def _recipes(spark):
    rows = [(p, o, n, l, [{"Nome": x, "Peso": "1", "Note": ""} for x in ing]) for p, o, n, l, ing in RECIPES]
    return spark.createDataFrame(rows, "partition int, offset long, Nome string, Link string, "
                                       "Ingredienti array<struct<Nome:string,Peso:string,Note:string>>")


def test_top_with_other(spark):
    named = with_counted_names(_recipes(spark))
    got = [tuple(r) for r in R.top_with_other(named, 2).collect()]
    assert got == [(1, "Farina", False, 3), (2, "Sale", False, 2), (None, None, True, 1)]


def test_anchor_in_top_has_no_other(spark):
    named = with_counted_names(_recipes(spark))
    got = [tuple(r) for r in R.co_ingredients(named, "Uova", 2).collect()]
    assert got == [(1, "Farina", False, 2), (2, "Uova", False, 2)]


def test_frequency_law_and_pairs(spark):
    named = with_counted_names(_recipes(spark))
    freq = {r["ingredient"]: r["recipes"] for r in R.ingredient_frequency(named).collect()}
    assert sum(freq.values()) == sum(len(set(x[4])) for x in RECIPES)
    pairs = {(r["a"], r["b"]): r["recipes"] for r in R.ingredient_pairs(named).collect()}
    assert pairs[("Farina", "Sale")] == 2 and pairs[("Farina", "Uova")] == 2 and pairs[("Sale", "Uova")] == 1
    assert all(n <= min(freq[a], freq[b]) for (a, b), n in pairs.items())


def test_duplicate_names_and_gap(spark):
    recipes = _recipes(spark)
    dup = [tuple(r) for r in R.duplicate_names(recipes).collect()]
    assert dup == [("Pane", 2, 2)]
    distinct = recipes.select(F.count_distinct("Nome")).first()[0]
    assert distinct - recipes.count() == -1


def test_approximations_within_bounds(spark, sf01):
    from mestolo.plans import reports
    exact = {r["ingredient"]: r["recipes"] for r in reports.ingredient_frequency(spark, sf01).collect()}
    n = reports._recipes(spark, sf01).count()
    for r in reports.approx_top_ingredients(spark, sf01).collect():
        assert abs(r["recipes"] - exact[r["ingredient"]]) <= 0.005 * n
    est = reports.approx_unique_recipe_names(spark, sf01).first()["estimate"]
    true = reports._recipes(spark, sf01).where(F.length("Nome") <= 256).select("Nome").distinct().count()
    assert abs(est - true) <= 0.03 * true
