"""Last-wins collapsing, cleaning and first-seen names."""

import random

from pyspark.sql import functions as F

from mestolo.operators import ingredients as I
from mestolo.schemas import RAW_ENTRY
from pyspark.sql import types as T


def _brute_last_wins(entries):
    order, last = [], {}
    for name, qty in entries:
        if name not in last:
            order.append(name)
        last[name] = qty
    return [(n, last[n]) for n in order]


def test_last_wins_matches_brute_force(spark):
    rng = random.Random(7)
    names = ["Sale", "sale", "Sale ", "Uova", "Farina 00", ""]
    lists = [[(rng.choice(names), rng.choice(["1", "2g", None, "q.b."])) for _ in range(rng.randint(0, 8))]
             for _ in range(200)]
    schema = T.StructType([T.StructField("id", T.IntegerType()),
                           T.StructField("entries", T.ArrayType(RAW_ENTRY))])
    df = spark.createDataFrame([(i, [{"name": n, "qty": q} for n, q in l]) for i, l in enumerate(lists)], schema)
    got = {r["id"]: [(e["name"], e["qty"]) for e in r["c"]]
           for r in df.select("id", I.last_wins(F.col("entries")).alias("c")).collect()}
    for i, l in enumerate(lists):
        assert got[i] == _brute_last_wins(l)


def test_cleaned_keeps_count_and_order(spark):
    schema = T.StructType([T.StructField("entries", T.ArrayType(RAW_ENTRY))])
    df = spark.createDataFrame([([{"name": "Farina 00", "qty": "100g"}, {"name": "Uova", "qty": "(medie) 4"},
                                  {"name": "Farina 00", "qty": "300g"}],), ([],)], schema)
    rows = df.select(I.cleaned_ingredients(F.col("entries")).alias("c")).collect()
    assert [tuple(x) for x in rows[0]["c"]] == [("Farina 00", "300g", ""), ("Uova", "4", "(medie)")]
    assert rows[1]["c"] == []


def test_first_seen_is_smallest_offset(spark):
    df = spark.createDataFrame([(0, 10, 1, "Sale"), (0, 5, 2, "Sale"), (0, 5, 0, "Uova"), (0, 7, 0, "sale")],
                               "partition int, offset long, pos int, ingredient string")
    got = {r["ingredient"]: (r["first_offset"], r["first_pos"]) for r in I.first_seen_ingredients(df).collect()}
    assert got == {"Sale": (5, 2), "Uova": (5, 0), "sale": (7, 0)}
