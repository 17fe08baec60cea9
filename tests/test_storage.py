"""Laws of the index merge and the catalogue files."""

import tempfile

from mestolo.plans import harvest
from mestolo.plans.index import INDEX_COLUMNS, merge_into_index, open_index
from mestolo.sources import catalogue as C
from mestolo.sources.tables import CLEANED_MESSAGES, RECIPE_INDEX, read_table


def _rows(df, cols):
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_index_merge_is_idempotent(spark, odd):
    idx = open_index(spark, tempfile.mkdtemp(prefix="index-") + "/idx")
    existing = read_table(spark, odd, RECIPE_INDEX).select(*INDEX_COLUMNS)
    idx.replace(existing)
    msgs = read_table(spark, odd, CLEANED_MESSAGES)
    merge_into_index(idx, msgs)
    once = _rows(idx.read(), INDEX_COLUMNS)
    merge_into_index(idx, msgs)
    assert _rows(idx.read(), INDEX_COLUMNS) == once
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))
    assert set(_rows(existing, INDEX_COLUMNS)) <= set(once)


def test_catalogue_and_arrays_round_trip(spark, sf001):
    recipes, _ = harvest.harvest(spark, sf001)
    recipes = recipes.persist()
    cols = ["Nome", "Link", "Ingredienti", "Steps"]
    want = sorted((r["Nome"], r["Link"], tuple(r["Ingredienti"].items()), r["Steps"])
                  for r in recipes.select(*cols).collect())
    root = tempfile.mkdtemp(prefix="catalogue-")
    C.write_keyed_catalogue(recipes, f"{root}/keyed", per_shard=7)
    back, corrupt = C.read_keyed_catalogue(spark, f"{root}/keyed")
    got = sorted((r["Nome"], r["Link"], tuple(r["Ingredienti"].items()), r["Steps"]) for r in back.collect())
    assert got == want and corrupt.count() == 0
    C.write_recipe_arrays(recipes, f"{root}/arrays", per_shard=7)
    C.write_jsonl(recipes, f"{root}/lines")
    for df in (C.read_recipe_arrays(spark, f"{root}/arrays"), C.read_jsonl(spark, f"{root}/lines")):
        got = sorted((r["Nome"], r["Link"], tuple(r["Ingredienti"].items()), r["Steps"]) for r in df.collect())
        assert got == want


def test_catalogues_with_faults(spark, tmp_path):
    # Made-up files: odd members, text after the object, an array, a truncated object.
    good = '{"Pane":{"Link":"l","Steps":"s","Ingredienti":{"Sale":"1 g","Acqua":"2"}},"Odd":7,"Half":{"Link":"h","Steps":["x"]}}'
    for name, text in {"good": good, "junk": good + " junk", "more": good + ',"z":{}', "two": good + good, "array": "[1]", "cut": good[:40], "null": "null"}.items():
        (tmp_path / f"{name}.json").write_text(text)
    rows, corrupt = C.read_keyed_catalogue(spark, str(tmp_path))
    found = {r.Nome: (r.Link, r.Ingredienti and list(r.Ingredienti.items())) for r in rows.collect()}
    assert found == {"Pane": ("l", [("Sale", "1 g"), ("Acqua", "2")]), "Odd": (None, None), "Half": ("h", None)}
    assert {r.file.split("/")[-1] for r in corrupt.collect()} == {"junk.json", "more.json", "two.json", "array.json", "cut.json", "null.json"}
