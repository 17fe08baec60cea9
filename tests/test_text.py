"""Text tidying: layout stripping, step joining and NFKC."""

import random

from pyspark.sql import functions as F

from mestolo.functions.text import join_steps, join_steps_raw, name_norm, strip_layout


def test_join_steps_examples(spark):
    df = spark.createDataFrame([(["a  .", "b  ."],), (["a ."],), (["½"],), ([],), (["x\\\\'y ,z"],)],
                               "steps array<string>")
    got = [r[0] for r in df.select(join_steps(F.col("steps"))).collect()]
    assert got == ["a.b .", "a .", "1⁄2", "", "x'y,z"]


def test_join_steps_matches_tidying_after_each_step(spark):
    def tidied(steps):
        text = ""
        for step in steps or []:
            text = (text + (step or "")).replace(" .", ".").replace(" ,", ",").replace("\\\\'", "'")
        return None if steps is None else text

    rng = random.Random(5)
    # Made-up steps, mostly of what gets tidied.
    rows = [[None if rng.random() < 0.1 else "".join(rng.choices(" .,\\'a", k=rng.randrange(7))) for _ in range(rng.randrange(6))] for _ in range(2000)]
    rows.append(None)
    df = spark.createDataFrame(list(enumerate(rows)), "i int, steps array<string>").select("i", join_steps_raw(F.col("steps")).alias("text"))
    assert {r.i: r.text for r in df.collect()} == {i: tidied(steps) for i, steps in enumerate(rows)}


def test_strip_layout_is_idempotent(spark):
    df = spark.createDataFrame([("\n\t300\r\n g ",), (None,)], "q string")
    once = df.select(strip_layout(F.col("q")).alias("q"))
    twice = once.select(strip_layout(F.col("q")).alias("q"))
    assert [r[0] for r in once.collect()] == ["300\r g ", None]
    assert once.collect() == twice.collect()


def test_name_norm(spark):
    df = spark.createDataFrame([("  Sale  Fino ",), ("ＳＡＬＥ fino",)], "n string")
    assert [r[0] for r in df.select(name_norm(F.col("n"))).collect()] == ["sale fino", "sale fino"]
