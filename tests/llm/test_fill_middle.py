"""Rearranged texts against plain Python slices."""

import hashlib

import pytest
from pyspark.sql import functions as F

from mestolo.llm import fill_middle, queries

#: Made up for the tests: empty and missing texts, markers, ends of markers, regular expression signs, wide characters.
TEXTS = [None, "", "a", "ab", "a<P>b", "<S>", "x<M", "<P", "<<S", "$1\\E\\Q$3", "\U0001F600é\n\r " * 100, "line\n" * 300, "x" * 300_000]


def expected(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_and_restored(spark):
    docs = [(i, t, "kept out") for i, t in enumerate(TEXTS * 6)] + [(None, "no id", "x"), (3, "abc", "x"), (3, "abc", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n string")
    got = fill_middle.rearrange(frame).withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(repr((i, *expected(i, t), t or "")) for i, t, _ in docs)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("text,n", [("", 0), ("one two  three", 3), (" a b", 2), ("w " * 1000, 1000)])
def test_other_units(spark, text, n):
    words = r"(?:\s*\S+)"
    docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id long, text string")
    for row in fill_middle.rearrange(docs, unit=words).withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).collect():
        assert row.n == n and row.back == text


def test_no_documents(spark):
    assert fill_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_of_a_whole_table(spark, sf001):
    texts = {r.doc_id: r.text for r in queries.read_table(spark, sf001, "documents").collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    for row in queries.fill_in_middle(spark, sf001).collect():
        n, form, prefix, middle, output = expected(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:] == (n, form, prefix, middle, digest(output), digest(texts[row.doc_id]))
