"""Rules against all subsets, neighbours against all pairs, groups against their own laws."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from mestolo.operators.associations import ingredient_rules


def rules_of(baskets, least, share, confidence):
    """Every rule by counting every subset of every basket."""
    counts = Counter(frozenset(c) for b in baskets for n in range(len(b) + 1) for c in combinations(sorted(b), n))
    rules = {}
    for items, n in counts.items():
        for b in items:
            a = items - {b}
            if a and n >= least and n >= share * len(baskets) and n >= confidence * counts[a]:
                rules[tuple(sorted(a)), b] = (n, pytest.approx(n / counts[a]), pytest.approx(n / counts[a] / (counts[frozenset([b])] / len(baskets))))
    return rules


@pytest.mark.parametrize("least,share,confidence", [(3, 0.01, 0.5), (1, 0.2, 0.9), (10, 0.0, 0.3), (500, 0.01, 0.5)])
def test_rules_equal_a_count_of_all_subsets(spark, least, share, confidence):
    rng = np.random.default_rng(least)
    baskets = [[n for n, p in zip("Sale,Uova,Farina 00,sale,Ècru,Latte,Zucchero".split(","), (.8, .6, .5, .1, .3, .2, .4)) if rng.random() < p] for _ in range(120)]
    baskets += [["Sale", "Uova", "Latte"]] * 20 + [[]] * 10
    found = ingredient_rules(spark.createDataFrame([(b,) for b in baskets], "names array<string>"), "names", least, share, confidence).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.recipes, r.confidence, r.lift) for r in found} == rules_of(baskets, least, share, confidence)


def vectors_frame(spark, vectors, keys=None):
    rows = [(f"l{i:05d}", str(keys[i] if keys else i), v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "Link string, steps_key string, vector array<float>").repartition(4)


def recall(rows, k=5):
    if not rows:
        return 1
    links = [r.Link for r in rows]
    units = np.array([r.vector for r in rows], np.float64)
    filled = np.linalg.norm(units, axis=1) > 0
    units[filled] /= np.linalg.norm(units[filled], axis=1, keepdims=True)
    alike = units @ units.T
    np.fill_diagonal(alike, -2)
    alike[:, ~filled] = -2
    at = {link: i for i, link in enumerate(links)}
    hits = wanted = 0
    for i, row in enumerate(rows):
        others = [n.Link for n in row.neighbours]
        assert len(set(others)) == len(others) <= k and row.Link not in others
        assert not others or filled[i]
        sims = [n.similarity for n in row.neighbours]
        assert sims == sorted(sims, reverse=True)
        assert np.allclose(sims, [alike[i, at[o]] for o in others], atol=1e-4)
        if filled[i]:
            n = min(k, int(filled.sum()) - 1)
            least = np.sort(alike[i])[-n] if n else 0
            hits += sum(s >= least - 1e-6 for s in sims[:n])
            wanted += n
    return hits / wanted if wanted else 1.0
