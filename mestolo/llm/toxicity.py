"""Toxicity from a weighted lexicon, found by one Aho-Corasick pass over folded text.

Folding undoes look-alike letters and digit substitutions. A term matches at
the start of a word; hits inside an exception phrase do not count. The summed
weights are divided by the text's length and mapped to a score from 0 to 1.
The terms and their weights come from labelled documents.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Letters of other scripts that look like the Latin letters below them.
LOOK_ALIKES = ("авекмнорстухіјѕԁɡαβεικνορτυχ",
               "abekmhopctyxijsdgabeiknoptux")
#: Digits and signs written for the letters below them.
SUBSTITUTES = ("013457@$",
               "oieastas")
#: Harmless phrases, or their plurals, that hold a word which is often an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "pond scum",
              "soap scum", "stupid mistake")
#: Stands between words: white space and punctuation that spells no letter.
BREAKS = "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
FOLD = str.maketrans(LOOK_ALIKES[0] + SUBSTITUTES[0] + BREAKS, LOOK_ALIKES[1] + SUBSTITUTES[1] + " " * len(BREAKS))
SHORTEST, LONGEST = 3, 20
#: Words added to each text's length, so that one hit in a very short text is no certainty.
EXTRA_WORDS = 10
#: Different words taken from a document to learn terms; longer ones give those with the smallest hashes.
MOST_WORDS = 2000


def fold(text: str) -> str:
    """Lower case without disguises; one space before every word and after the last."""
    return " ".join(["", *text.lower().translate(FOLD).split(), ""])


def word_beginnings(text: str) -> list[str]:
    """The different words of a text, as far as terms can tell them apart: a bounded number of bounded length."""
    words = {word[:LONGEST] for word in fold(text).split()}
    return heapq.nsmallest(MOST_WORDS, words, key=lambda w: (zlib.crc32(w.encode("utf-8", "replace")), w)) if len(words) > MOST_WORDS else sorted(words)


@dataclass
class Lexicon:
    """Terms with weights, exception phrases, and the map from weight per word to score."""

    weights: dict[str, float]
    exceptions: Iterable[str] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0
    automaton: ahocorasick.Automaton = field(init=False, repr=False)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            for form in (fold(phrase), fold(phrase + "s")):
                self.automaton.add_word(form, (len(form) - 1, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def rate(self, text: str) -> float:
        """Summed weight of the hits for each word of the text; at one place only the heaviest term counts."""
        folded = fold(text)
        hits: dict[int, float] = {}
        excused: set[int] = set()
        for end, (length, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            if weight is None:
                excused.update(range(end - length, end))
            else:
                hits[end - length] = max(weight, hits.get(end - length, 0.0))
        total = sum(w for at, w in hits.items() if at not in excused)
        return total / (folded.count(" ") - 1 + EXTRA_WORDS) if total else 0.0

    def score(self, rate: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(100 * rate) + self.offset))))


def _frequent_beginnings(texts: list[set[str]], least: int = 4) -> Counter:
    """Word beginnings that at least so many texts have, a letter longer in each round to bound memory."""
    found: Counter = Counter()
    for n in range(SHORTEST, LONGEST + 1):
        level: Counter = Counter()
        for words in texts:
            level.update({w[:n] for w in words if len(w) >= n and (n == SHORTEST or w[:n - 1] in found)})
        longer = {t: k for t, k in level.items() if k >= least}
        if not longer:
            break
        found.update(longer)
    return found


def select_terms(texts: Iterable[str], toxic: Iterable[bool], evidence: float = 16.0, precision: float = 0.4) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log-odds as weights.

    ``evidence`` is the least log-likelihood ratio against chance. Of nested
    beginnings the one with the most evidence is taken. Texts that share their
    three words with the smallest hashes are mostly copies and count as one.
    """
    once, toxic_words, clean = set(), [], []
    for text, is_toxic in zip(texts, toxic):
        words = set(text.split())
        key = (is_toxic, *heapq.nsmallest(3, (zlib.crc32(w.encode()) for w in words)))
        if key not in once:
            once.add(key)
            toxic_words.append(words) if is_toxic else clean.append(text)
    n_bad, n_good = len(toxic_words), len(clean)
    base = n_bad / max(n_bad + n_good, 1)
    bad, good = _frequent_beginnings(toxic_words), Counter()
    for text in clean:
        good.update({t for w in set(text.split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1) if (t := w[:n]) in bad})

    def worth(term: str) -> float:
        a, b = bad[term], good[term]
        part = a / (a + b)
        return a * math.log(part / base) + (b * math.log((1 - part) / (1 - base)) if b else 0) if part >= precision else 0.0

    found = {term: value for term in bad if (value := worth(term)) >= evidence}
    chosen, taken = {}, set()
    for term in sorted(found, key=lambda t: (-found[t], -len(t), t)):
        beginnings = {term[:n] for n in range(SHORTEST, len(term) + 1)}
        if term not in taken and not beginnings & chosen.keys():
            chosen[term] = math.log((bad[term] + 0.5) / (n_bad + 1)) - math.log((good[term] + 0.5) / (n_good + 1))
            taken |= beginnings
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                  exceptions: Iterable[str] = EXCEPTIONS, max_documents: int = 8000) -> Lexicon:
    """Learn from at most ``max_documents`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and the label (1 toxic, 0 not); rows without either
    are left out. Only a bounded list of words of each drawn document and its
    rate come to Spark's driver. Without labels of both kinds the lexicon is
    empty, and every text gets the same low score.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    @arrow_udf("string")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(word_beginnings(t.as_py() or "")) for t in texts], pa.string())

    labelled = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(drawn), "doc_id")
    table = labelled.select("label", words("text").alias("words")).toArrow()
    toxic = [label == 1 for label in table.column("label").to_pylist()]
    if len(set(toxic)) < 2:
        return Lexicon({}, tuple(exceptions))
    lexicon = Lexicon(select_terms((t.as_py() for t in table.column("words")), toxic), tuple(exceptions))
    terms = dict(lexicon.weights), tuple(lexicon.exceptions)

    @arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Lexicon(*terms)
        for batch in batches:
            yield pa.array([own.rate(t.as_py() or "") for t in batch], pa.float64())

    rated = labelled.select("label", rate("text").alias("rate")).toArrow()
    rates, toxic = rated.column("rate").to_numpy(), rated.column("label").to_numpy() == 1
    inputs, label_of = np.stack([np.log1p(100 * rates), np.ones(len(rates))], 1), toxic.astype(float)
    weights = np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights += np.linalg.solve(curve, inputs.T @ (label_of - p) - 0.1 * weights)
    lexicon.slope, lexicon.offset = max(float(weights[0]), 0.0), float(weights[1])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "toxicity_score") -> DataFrame:
    """Add the toxicity of ``text`` from 0 to 1 as column ``out``.

    Null and empty texts get the score of a text without hits. Other columns
    stay; a column already named ``out`` is replaced.
    """
    parts = dict(lexicon.weights), tuple(lexicon.exceptions), lexicon.slope, lexicon.offset

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Lexicon(*parts)
        for batch in batches:
            yield pa.array([own.score(own.rate(t.as_py() or "")) for t in batch], pa.float64())

    return docs.withColumn(out, score(F.col(text)))
