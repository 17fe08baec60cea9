"""Full-text search equals a Python word split on every cleaned recipe."""

import regex

from mestolo.operators.cleaned import cleaned_recipes
from mestolo.plans import reports
from mestolo.sources.tables import CLEANED_MESSAGES, read_table

WORD = regex.compile(r"[\p{L}\p{N}]+(?:(?<=\p{L})'(?=\p{L})[\p{L}\p{N}]+)*")


def test_search_matches_python(spark, sf01):
    terms = {"forno", "padella"}
    got = {(r["partition"], r["offset"]): list(r["matched"])
           for r in reports.search_recipe_text(spark, sf01).collect()}
    want = {}
    for r in cleaned_recipes(read_table(spark, sf01, CLEANED_MESSAGES)).collect():
        words = set(WORD.findall(r["Steps"].lower())) if r["Steps"] is not None else set()
        hit = sorted(words & terms)
        if hit:
            want[(r["partition"], r["offset"])] = hit
    assert got == want and len(got) > 0
