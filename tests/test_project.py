"""From pages to the dashboard, and publishing only what changed."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mestolo.operators import harvest as H
from mestolo.plans import harvest, project, recipes
from mestolo.schemas import MESSAGE
from mestolo.sources.tables import RECIPE_MESSAGES, read_table
from mestolo.streaming.sinks import published, rejected

PAGES = "seq long, Nome string, Link string, ingredients array<struct<name:string,qty:string>>, steps array<string>"


def test_reasons(spark):
    # Made-up cards, one for each fault.
    cards = [(0, "a", "l0", [("Sale", "\n1\tg"), ("Uova", "2"), ("Sale", "3 g")], ["Mescola .", "Servi"]), (1, None, "l1", [], []), (2, "c", "l2", None, None),
             (3, "d", "l3", [(None, "1")], []), (4, "e", "l4", [("Sale", None)], []), (5, "f", None, [("Sale", None), ("Sale", "1")], [])]
    rows = {r.seq: r for r in H.publishable(spark.createDataFrame(cards, PAGES)).collect()}
    assert [rows[i].reason for i in range(6)] == [None, "no title", "page not fetched", "ingredient without a name", "null quantity", None]
    assert rows[0].Steps == "Mescola.Servi" and [tuple(i) for i in rows[0].Ingredienti] == [("Sale", "3 g"), ("Uova", "2")]


def test_quantities_are_prepared_once_for_all_names(spark):
    plan = H.publishable(spark.createDataFrame([], PAGES)).select("Ingredienti")._jdf.queryExecution().analyzed().toString()
    assert plan.count("translate(") == 1


def known_versions(spark, tables):
    """Steps and quantities of each link's latest valid message, in plain Python."""
    times = {(r.partition, r.offset): r.timestamp for r in read_table(spark, tables, RECIPE_MESSAGES).collect()}
    lists = {(r.partition, r.offset): [tuple(i) for i in r.Ingredienti] for r in recipes.last_wins_ingredients(spark, tables).collect()}
    latest = {}
    for r in recipes.cleaned_rows(spark, tables).collect():
        at = (times[r.partition, r.offset], r.partition, r.offset)
        if r.Link not in latest or at > latest[r.Link][0]:
            latest[r.Link] = at, (r.Steps, lists[r.partition, r.offset])
    return {link: version for link, (_, version) in latest.items()}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_only_changes_are_published(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    known = known_versions(spark, tables)
    harvested = H.publishable(harvest.attach_details(spark, tables)).persist()
    want = {}
    for r in sorted((r for r in harvested.collect() if r.reason is None), key=lambda r: r.seq):
        if r.Link not in want:
            now = r.Steps, [tuple(i) for i in r.Ingredienti]
            want[r.Link] = ("new" if r.Link not in known else "changed" if known[r.Link] != now else None), *now
    raw = read_table(spark, tables, RECIPE_MESSAGES)
    found = project.publish_changes(harvested, raw, f"{tmp_path}/topic").collect()
    assert {r.Link: (r.status, r.Steps, [tuple(i) for i in r.Ingredienti]) for r in found} == {k: v for k, v in want.items() if v[0]}
    added = published(spark, f"{tmp_path}/topic")
    assert added.count() == len(found) > 0
    reasons = rejected(spark, f"{tmp_path}/topic", "reason string")
    assert reasons.count() == harvested.where("reason is not null").count()
    assert project.publish_changes(harvested, raw.select(*MESSAGE.fieldNames()).unionByName(added), f"{tmp_path}/again").count() == 0


def test_all_stages(spark, sf001, tmp_path):
    harvested = H.publishable(harvest.attach_details(spark, sf001)).persist()
    good = [r for r in harvested.collect() if r.reason is None]
    index = project.run_project(harvested, str(tmp_path))
    rows = sorted(index.collect(), key=lambda r: r.Nome)
    assert [(r.Nome, r.Link, r.Steps, [i.Nome for i in r.Ingredienti]) for r in rows] == [
        (r.Nome, r.Link, r.Steps, [i.name for i in r.Ingredienti]) for r in sorted(good, key=lambda r: r.Nome)]
    names = [bytes(r.value).decode() for r in published(spark, f"{tmp_path}/ingredients").collect()]
    assert Counter(names) == Counter({i.name for r in good for i in r.Ingredienti})
    for r in published(spark, f"{tmp_path}/cleaned").collect():
        assert list(json.loads(bytes(r.value))) == ["Link", "Steps", "Nome", "Ingredienti"]
    assert all("time" in json.loads(bytes(r.value)) for r in published(spark, f"{tmp_path}/raw").collect())
    assert sorted(project.run_project(harvested, str(tmp_path)).select(F.xxhash64("doc_id", "Nome")).collect()) == sorted(index.select(F.xxhash64("doc_id", "Nome")).collect())
    panels = {r.panel: r.value for r in project.harvest_to_dashboard(spark, sf001).where("rank is null and not is_other").collect()}
    assert panels == {"records": len(good), "unique_names": len(good), "name_gap": 0}
