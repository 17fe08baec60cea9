"""Ingredient name variants equal a Python normalisation of the raw names."""

import re
import unicodedata
from collections import defaultdict

from mestolo.plans import recipes


def _norm(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower()).strip()


def test_variants_match_python(spark, odd):
    names = recipes.ingredient_names(spark, odd).collect()
    per_variant = defaultdict(set)
    for r in names:
        per_variant[r["ingredient"]].add((r["partition"], r["offset"]))
    by_norm = defaultdict(set)
    for v in per_variant:
        by_norm[_norm(v)].add(v)
    want = {(n, v, len(per_variant[v])) for n, vs in by_norm.items() if len(vs) >= 2 for v in vs}
    got = {tuple(r) for r in recipes.ingredient_name_variants(spark, odd).collect()}
    assert got == want and len(got) > 0
