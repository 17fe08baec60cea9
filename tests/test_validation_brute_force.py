"""Validation reasons equal an independent Python check on every message."""

import json

import pytest

from mestolo.operators import messages as M
from mestolo.sources.tables import RECIPE_MESSAGES, read_table


def _reason(value: bytes | None) -> str | None:
    if value is None:
        return "null value"
    try:
        text = bytes(value).decode("utf-8")
        doc = json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs),
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not json"
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return "not an object"
    fields = dict(doc[1])
    for name in ("Link", "Steps", "Nome"):
        if not isinstance(fields.get(name), str):
            return f"missing {name}"
    ingr = fields.get("Ingredienti")
    if not (isinstance(ingr, tuple) and ingr[0] == "obj"):
        return "Ingredienti not an object"
    values = [v for _, v in ingr[1]]
    if any(v is None for v in values):
        return "null quantity"
    if any(isinstance(v, (bool, list, tuple)) for v in values):
        return "bad quantity"
    return None


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_reasons_match_python(spark, request, folder):
    raw = read_table(spark, request.getfixturevalue(folder), RECIPE_MESSAGES)
    want = {(r["partition"], r["offset"]): _reason(r["value"])
            for r in raw.select("partition", "offset", "value").collect()}
    got = {(r["partition"], r["offset"]): r["reason"] for r in M.validate_raw(raw).collect()}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:5]
