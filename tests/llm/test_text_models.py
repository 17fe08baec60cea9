"""Models and codecs on small made-up texts, against plain Python."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from mestolo.llm import lattice_lm, pieces, quality, simhash, tokens, toxicity
from mestolo.llm.common import load_pieces

#: Made up for the tests: odd and ordinary texts.
TEXTS = [None, "", " ", "one", "The cat sat.\nThe cat sat.", "日本 ▁x \U0001F600\n\n a  b ", "x" * 5000, "Èé ñ\tß\r\n", "a b c d e f g"]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("kept name"))


def segmentations(word, pieces_of):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in pieces_of:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:], pieces_of))


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=4)), st.sets(st.text("abc", min_size=1, max_size=4)), st.lists(st.text("abc", min_size=1, max_size=9)))
def test_piece_counts_are_greedy(starts, more, words):
    vocab = {"[UNK]": 0} | {p: i + 1 for i, p in enumerate([*sorted(starts), *("##" + m for m in sorted(more))])}
    greedy = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=100))
    counter = tokens.PieceCounter(starts, more)
    assert [counter.count(w) for w in words] == [len(greedy.encode(w).ids) for w in words]


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("abñ語", min_size=1, max_size=4)), st.sets(st.text("abñ語", min_size=1, max_size=4)), st.text("abñ語é", min_size=1, max_size=9))
def test_every_word_is_spelled_in_full(starts, more, word):
    at = max((n for n in range(len(word) + 1) if word[:n] in starts), default=0)
    total = 1
    while at < len(word):
        n = max((n for n in range(1, len(word) - at + 1) if word[at:at + n] in more), default=0)
        total += 1 if n else len(word[at].encode())
        at += n or 1
    assert tokens.PieceCounter(starts, more, spell=True).count(word) == total


def test_words_without_an_opening_piece_count_in_full(spark):
    texts = ["ñandú", "日本語の文章は長い" * 30, "\U00013000" * 5]
    counts = [r.n_tokens for r in tokens.count_tokens(frame(spark, texts)).orderBy("doc_id").collect()]
    assert counts[0] >= 3 and counts[1] > 200 and counts[2] == 1 + 5 * 4


def test_marks_stay_with_their_letters():
    assert tokens.WORDS.findall("cafe\u0301s हिन्दी, a_1\u00a0☺\ufe0f") == ["cafe\u0301s", "हिन्दी", ",", "a_1", "☺", "\ufe0f"]


def test_token_counts_of_odd_rows(spark):
    counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(frame(spark)).collect()}
    assert len(counts) == len(TEXTS) and counts[0] == counts[1] == counts[2] == 0 and counts[3] == 1
    assert tokens.count_tokens(frame(spark, [])).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.text("ab c", min_size=1, max_size=3), st.integers(-9, -1), min_size=1), st.text("ab c", min_size=1, max_size=7))
def test_encoding_has_the_best_score(scores, text):
    listed = [(p, 300 + i, float(s)) for i, (p, s) in enumerate(scores.items())]
    codec = pieces.PieceCodec(listed, list(range(256)))
    ids = codec.encode(text).tolist()
    assert pieces.PieceDecoder(listed, list(range(256))).decode(ids) == text
    value = {i: s for _, i, s in listed}
    options = [sum(scores[p] for p in way) for way in segmentations(" " + text, scores)]
    if options and all(c in scores for c in " " + text):
        assert sum(value[i] for i in ids) == max(options)


def test_words_are_encoded_apart_from_punctuation_where_no_piece_joins_them():
    listed = [(p, 300 + i, -1.0) for i, p in enumerate([" ", "a", "b", " ab", ",", ",,"])]
    codec, joined = pieces.PieceCodec(listed, list(range(256))), pieces.PieceCodec([*listed, ("b,", 400, -1.0)], list(range(256)))
    assert codec.encode("ab,, ab").tolist() == [303, 305, 303] and set(codec.ids_of) == {" ab", ",,"}
    assert joined.encode("ab,").tolist() in ([303, 304], [300, 301, 400]) and set(joined.ids_of) == {" ab,"}


def test_lists_of_pieces_are_decoded_together():
    decoder = pieces.PieceDecoder([(" a", 300, -1.0), ("é", 301, -1.0)], list(range(256)))
    ids = pa.array([[300], None, [300, 301], [], [32, 0xE2, 0x82, 0xAC]], pa.list_(pa.int32()))
    assert decoder.decode_all(ids).to_pylist() == ["a", "", "aé", "", "€"]
    assert decoder.decode_all(ids[2:]).to_pylist() == ["aé", "", "€"]


def test_pieces_round_trip(spark):
    back = pieces.decode_pieces(pieces.encode_pieces(frame(spark)), out="back").select("text", "back").collect()
    assert all((r.text or "") == r.back for r in back) and len(back) == len(TEXTS)


def test_fingerprint_bits():
    for text in ("", "Ab", "a b c d a b c d a b c", "one two three four"):
        words = text.lower().encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode(), 3) == want


def test_near_fingerprints_are_joined(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.int64)
    values = {0, -1, *(int(c) for c in centres)}
    for centre in centres:
        for _ in range(15):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            values.add(int(np.int64(centre) ^ np.bitwise_xor.reduce(np.uint64(1) << flips.astype(np.uint64)).view(np.int64)))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()

    def classes(pairs):
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[root(a)] = root(b)
        return {frozenset(w for w in values if root(w) == root(v)) for v in values}

    near = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2]
    assert classes((r.a, r.b) for r in links) == classes(near)


def test_groups_of_odd_rows(spark):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(spark, [*TEXTS, "a b c d e f g", "A b c d e f g"])).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[8] == groups[9] == groups[10] == 8
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


GOOD = "The quick fox runs over the hill and rests by the water."
BAD = "buy$$$ buy$$$ now$$$ now$$$ ### win | win | win"


def test_quality_of_held_out_texts(spark):
    texts = [f"{GOOD}\n{GOOD} {i}" if i % 2 else f"{GOOD}\n{BAD} {i}\n{BAD}" for i in range(120)]
    docs = frame(spark, texts)
    labels = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).where("doc_id >= 80").collect()
    assert all((r.quality_score >= 0.5) == bool(r.doc_id % 2) for r in scored)
    odd = quality.score_quality(frame(spark), quality.learn_quality(docs, labels)).collect()
    assert all(0 <= r.quality_score <= 1 for r in odd)


def test_toxicity_of_disguised_words(spark):
    lexicon = toxicity.Lexicon({"idiot": 5.0, "trash": 5.0}, slope=5.0, offset=-5.0)
    rate = lexicon.rate
    assert rate("You 1d10t!") == rate("you іdiоt!") == rate("You idiots!") > 0 == rate("a fine day")
    assert rate("put it in the trash can") == 0 < rate("put it in the trash")
    assert rate("idiot") > rate("idiot " + "fine " * 500)
    assert rate("you idiot") == rate("you  idiot" + " ." * 3000)
    assert rate("two trash  cans") == rate("a trash can, a trash-can") == 0 < rate("that trash candidate")
    docs = frame(spark, [f"fine word{i} and more " + "snarg " * (i % 3 == 0) for i in range(150)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    learned = toxicity.learn_lexicon(docs, labels)
    assert list(learned.weights) == ["snarg"]
    assert all((r.toxicity_score >= 0.5) == (r.doc_id % 3 == 0) for r in toxicity.score_toxicity(docs, learned).collect())


def test_toxicity_agrees_with_a_plain_search():
    """Every hit is looked for word by word."""
    weights, rng = {"bad": 2.0, "badly": 3.0, "awf": 1.0}, random.Random(5)
    lexicon = toxicity.Lexicon(weights, ("not bad",))
    for _ in range(200):
        words = rng.choices(["bad", "badly", "awful", "not", "fine", "abad"], k=rng.randint(1, 12))
        total = 0.0
        for i, word in enumerate(words):
            if not (word == "bad" and i and words[i - 1] == "not"):
                total += max((w for term, w in weights.items() if word.startswith(term)), default=0.0)
        assert lexicon.rate(" ".join(words)) == pytest.approx(total / (len(words) + toxicity.EXTRA_WORDS))


def test_nothing_is_rejected_without_labels(spark):
    docs, empty = frame(spark), frame(spark, [])
    for labels in (docs.select("doc_id", F.lit(1).alias("toxic"), F.lit(0).alias("quality")), docs.select("doc_id", F.lit(None).alias("toxic"), F.lit(None).alias("quality"))):
        for source in (docs, empty):
            lexicon, model = toxicity.learn_lexicon(source, labels), quality.learn_quality(source, labels)
            assert all(r.toxicity_score < 0.5 for r in toxicity.score_toxicity(docs, lexicon).collect())
            assert all(r.quality_score > 0.7 for r in quality.score_quality(docs, model).collect())
            assert toxicity.score_toxicity(empty, lexicon).count() == quality.score_quality(empty, model).count() == 0


def test_line_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(2)
    x, per_text = rng.normal(size=(9, 3)), np.array([4, 1, 4])
    model = quality.LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    found, start = model.marginals(x, per_text)[0], 0
    for n in per_text:
        total, good = 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=int(n)):
            lines = x[start:start + n] @ model.good
            weight = math.exp(sum(lines[np.array(labels) == 1]) + sum(model.moves[a, b] for a, b in pairwise(labels)))
            total, good = total + weight, good + weight * np.array(labels)
        assert found[start:start + n] == pytest.approx(good / total)
        start += n


def test_long_unbroken_text_is_not_remembered():
    codec = pieces.PieceCodec(*load_pieces())
    assert len(codec.encode("x" * 100_000)) and not codec.ids_of


def test_lattice_sums_all_segmentations():
    probabilities = {" ": 0.1, " a": 0.2, "a": 0.2, "b": 0.1, "ab": 0.15, " ab": 0.05, "ba": 0.1}
    lattice = lattice_lm.WordLattice({p: math.log(v) for p, v in probabilities.items()}, np.full(256, math.log(1e-4)))
    for word in ("a", "ab", "abab", "bab"):
        want = sum(math.prod(probabilities[p] for p in way) for way in segmentations(" " + word, probabilities))
        assert lattice.log_probability(word) == pytest.approx(math.log(want))


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_text_probabilities(spark, common):
    texts = ["the cat", "The dog the cat", None, "", "a zebra\xa0x", "the the"]
    docs = frame(spark, texts).withColumn("trains", F.col("doc_id") % 2 == 0)
    rows = {r.doc_id: r for r in lattice_lm.score_documents(docs, "trains", common_words=common).collect()}
    words = [[*(t or "").lower().split(" "), "END"] if t else ["END"] for t in texts]
    seen = Counter(w for i, ws in enumerate(words) if i % 2 == 0 for w in ws)
    total, kinds = sum(seen.values()), len(seen)
    for i, ws in enumerate(words):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws))
        assert rows[i].score < 0


def test_texts_are_likelier_with_a_model_for_each_language(spark):
    """Two invented languages without common words; the odd languages are too rare for their own models."""
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(60)] for lang, letters in (("x", "abcde"), ("y", "uvwyz"))}
    rows = [(i, " ".join(rng.choices(words["xy"[i % 2]], k=30)), "xy"[i % 2], i >= 20) for i in range(100)]
    rows += [(100, "abcde", None, True), (101, None, "odd", True), (102, "", None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, trains boolean")
    apart, together = ({r.doc_id: r for r in lattice_lm.score_documents(docs, "trains", language=by).collect()} for by in ("lang", None))
    assert len(apart) == len(rows) and all(r.score < 0 for r in apart.values())
    for i in range(20):
        assert apart[i].base_score == together[i].base_score
        assert apart[i].score > together[i].score + 5


def test_vocabulary_has_all_bytes():
    texts, single = load_pieces()
    assert len(set(single)) == 256 and (" the", "the") <= tuple(sorted(t for t, _, _ in texts if t in (" the", "the")))
