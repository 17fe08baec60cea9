"""Operators made of DataFrame functions, and chat formatting, against plain Python."""

import hashlib
import os
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from mestolo.llm import chat, chat_reader, decontaminate, sketches, url_filter
from mestolo.llm.components import connected_components


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 3), (5, 4), (7, 7), (None, 1), (4, 5), *((i, i + 1) for i in range(20, 60))]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {2: 1, 3: 1, 9: 1, 5: 4} | {i: 20 for i in range(21, 61)}


@pytest.mark.parametrize("ids", [[], [4], [3, 1, 2], [10**15 * i for i in range(-40, 40)]])
def test_next_row(spark, ids):
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next.text for r in sketches.with_next(docs, "doc_id", ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert got == {i: f"text {down[(k + 1) % len(down)]}" for k, i in enumerate(down)}


def test_edited_texts_and_resemblance(spark):
    texts = {5: "a b c d e f g h i j", 4: None, 3: "ñ ß " * 60, 2: "", 1: "a b c d e f g h i j", 0: "one"}
    rows = {r.doc_id: r for r in sketches.fingerprint_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for k, i in enumerate(order):
        own, following = texts[i] or "", texts[order[(k + 1) % 6]] or ""
        half = len(own) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()
        assert rows[i].n_chars == len(own) and 0 <= rows[i].near_edited <= 1
    assert rows[5].fingerprint == rows[1].fingerprint != rows[0].fingerprint and rows[4].fingerprint == ""


def test_sketches_merge_and_estimate(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    got = row.select(sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")),
                     sketches.distinct_shingles(sketches.merge(F.col("a"), F.col("b")))).first()
    assert got[0] == pytest.approx(1 / 3, abs=0.15) and got[1] == pytest.approx(0.5, abs=0.2) and got[2] == pytest.approx(3000, rel=0.3)
    parts = row.select(F.explode(F.array("a", "b")).alias("sketch")).withColumn("by", F.lit(1))
    assert sketches.merge_groups(parts, "by").first().sketch == row.select(sketches.merge(F.col("a"), F.col("b"))).first()[0]


#: A made-up question.
ITEM = "A train leaves Rome at 9 and goes 120 km to reach the sea before the sun is high, said Marco to his friend."


@pytest.mark.parametrize("text,leaks", [
    (f"Some words first. {ITEM} And some after.", True), (ITEM.upper(), True), (ITEM.lower(), True), (ITEM.replace("120", "75.5").replace("Rome", "Paris"), True),
    (ITEM.replace("friend", "neighbour"), True), (ITEM[:50], False), ("", False), (None, False)])
def test_leaks(spark, text, leaks):
    docs = spark.createDataFrame([(1, text, "x"), (2, "Nothing of the kind is here at all.", "y")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(1, 7)] * leaks
    assert decontaminate.remove_leaks(docs, benchmark).count() == 2 - leaks


def test_large_benchmarks_join_by_hash_alone(spark):
    texts = [ITEM, f"Before. {ITEM} After.", ITEM.replace("120", "75.5"), ITEM[:50], None, "", ITEM]
    docs = spark.createDataFrame([(i if i != 6 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaking_id string")
    benchmark = spark.createDataFrame([(7, ITEM), (8, "Name three rivers.")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark, broadcast_windows=0)
    assert sorted(found.collect(), key=str) == sorted(decontaminate.find_leaks(docs, benchmark).collect(), key=str) and found.count() == 4
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = decontaminate.find_leaks(docs, benchmark, broadcast_windows=0)._jdf.queryExecution().explainString(formatted)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sent = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(hash#", plan)
    assert len(sent) == 2 and not any("words#" in columns for columns in sent)
    assert "LeftSemi" in plan, "windows found in no item are dropped before the shuffle"
    assert decontaminate.remove_leaks(docs, benchmark).columns == docs.columns


def test_many_matches_of_repeated_items_in_long_texts(spark):
    docs = spark.createDataFrame([(i, f"{ITEM} " * 500) for i in range(8)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, ITEM) for i in range(100)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark)
    assert found.where("coverage = 1").select("doc_id", "item_id").distinct().count() == found.count() == 800


def leaking(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    return sorted(r.doc_id for r in found.collect())


@pytest.mark.parametrize("item,leaks,clean", [
    ("What is 12 + 45 - 3 * 7?", ["So: what is 12 + 45 - 3 * 7? Tell me."], ["What is 1 + 2 - 4 * 9?", "What is 12?"]),
    ("What is the sum of 12, 45, 7 and 9?", ["What is the sum of 12, 45, 7 and 9?", "What is the sum of 13, 5, 8 and 2?"], ["What is the sum of 3, 4 or more?"]),
    ("Name three rivers.", ["First, name three rivers.", "name three rivers"], ["Name three", "Name two rivers.", ""])])
def test_items_with_few_ordinary_words(spark, item, leaks, clean):
    assert leaking(spark, item, leaks + clean) == list(range(len(leaks)))


def test_names_in_any_place(spark):
    # A made-up question.
    item = "Marco has 12 red apples in a basket. Marco gives 5 of them to Anna. Anna eats one and then gives Marco two pears. How many apples has Marco now?"
    renamed = item.replace("Marco", "Luca").replace("Anna", "Sofia")
    same = [item, item.lower(), item.replace(" ", "\n"), renamed, renamed.replace(" ", "  "), renamed.replace("12", "30")]
    assert leaking(spark, item, [*same, item.replace("Marco", "Luca", 2)]) == list(range(len(same)))


def test_slots_must_be_consistent(spark):
    item = "from 3 to 3 we go and then from 3 to 3 we return to the start of it"
    docs = spark.createDataFrame([(1, item.replace("3", "8")), (2, item.replace("3", "8", 2))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


@pytest.mark.parametrize("max_listed", [100, 0])
def test_url_verdicts(spark, max_listed):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = [None, "", "no url", "https://example.com", "http://A.Example.COM/en/x?q#f", "http://www.example.com/en/", "http://badexample.com/en/",
            "x://net/es/1", "x://a.net/ES/1", "http://example.com/e", "a://b://c.com/", *(f"http://h{i}.example.com/en/{i}" for i in range(300))]
    urls.append("http://" + "a." * 30_000 + "example.com/en/")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), max_listed=max_listed).collect()
    assert sorted(r.page_id for r in judged) == list(range(len(urls)))
    for row in judged:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_urls_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_filter.filter_urls(pages, none).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_filter.filter_urls(pages.limit(0), none).count() == 0


@given(st.lists(st.sampled_from([*chat.CONTROLS, chat.SHIELD, "<", "|", "s>", "[", "INST]", "a"])).map("".join))
def test_escaping_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text and not any(c in escaped for c in chat.CONTROLS)


def test_templates():
    render = chat.compile_template("{% if 1 == 2 %}no{% else %}yes{% endif %}{{ '!' }}{% for m in messages %}{% generation %}{{ m.text }}{% endgeneration %};{% endfor %}")
    assert list(render({"messages": [{"text": "a"}, {"text": "b"}]})) == [("yes!", False), ("a", True), (";", False), ("b", True), (";", False)]
    for wrong in ("{{ open('x') }}", "{{ a[0] }}", "{% for m in x %}", "{% endif %}"):
        with pytest.raises(ValueError):
            chat.compile_template(wrong)


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings.
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, None, None), (2, None, "assistant", ""), (2, 5, "assistant", "b"), (2, 5, "assistant", "b")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chat_reader.digest_conversations(formatted).collect()}
    said = {1: [("user", "hi <|end|>"), ("assistant", "</s>[INST] ok"), ("", "")], 2: [("assistant", ""), ("assistant", "b"), ("assistant", "b")]}
    for i, conversation in said.items():
        learned = "".join(t for r, t in conversation if r == "assistant")
        assert rows[i].n_turns == 3 and rows[i].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in conversation).encode()).hexdigest()
        assert (rows[i].loss_chars, rows[i].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_one_of_each_group_stays(spark, sf001):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(5, text, "a"), (5, text, "a"), (3, text, "b"), (9, "something else", "c"), (9, "something else", "c"), (None, text, "d"), (8, None, "e")],
                                 "doc_id long, text string, copy_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0, r.copy_id) for r in kept.collect()) == [(0, "d"), (3, "b"), (8, "e"), (9, "c")]


def test_pipeline_filters(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf001)
        assert after.columns == docs.columns and 0 < after.count() <= kept.count(), name
        kept = after.cache()
    assert corpus_pipeline.run(spark, sf001).count() == kept.count()
