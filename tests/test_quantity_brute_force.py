"""The quantity split equals a Python evaluation of the same pattern on every entry."""

import re

import pytest

from mestolo.plans import recipes

PATTERN = re.compile(r' ?([A-zÀ-ú ,.]+|[(]?[A-zÀ-ú ,.0-9"]+[)]) ?([0-9]+)([a-zA-z]*)'
                     r'|( ?[(]?[A-zÀ-ú ,.0-9"]+[)])([a-zA-Z.]+)', re.IGNORECASE | re.ASCII)


def _split(qty: str) -> tuple[str, str]:
    m = PATTERN.search(qty)
    if m and m.group(2):
        return m.group(2) + (m.group(3) or ""), m.group(1) or ""
    if m and m.group(4) and m.group(5):
        return m.group(5), m.group(4)
    return qty, ""


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_split_matches_python(spark, request, folder):
    rows = recipes.parse_quantity(spark, request.getfixturevalue(folder)).collect()
    assert rows
    bad = [(r["qty"], (r["Peso"], r["Note"]), _split(r["qty"])) for r in rows
           if (r["Peso"], r["Note"]) != _split(r["qty"])]
    assert not bad, bad[:5]
