"""Language-model scores from the lattice of all segmentations into pieces.

A word's probability is the sum over every way to build it from the pieces of
an existing vocabulary, found by a forward recursion in log space. Words seen
in training are one more arc of their lattice: absolute discounting gives them
their own frequency and leaves the rest to the pieces, so unseen words are
spelled rather than all equally unlikely. A text is its words and one end.

Every language of the training texts has such a model. A text's probability is
the average over the models, weighted by how common their languages are, so
the text's own language never has to be known.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mestolo.functions.columns import bind
from mestolo.llm.common import load_pieces, piece_model_path, stored

#: Added to the count of every piece, so that each has some probability.
PIECE_PRIOR = 0.1
#: Languages with a smaller share of the training texts have one model together, so there are at most 20 others.
LEAST_SHARE = 0.05
#: Words held before a task passes their counts on.
FLUSH_WORDS = 200_000


class WordLattice:
    """Log probability of words, summed over all segmentations into pieces."""

    def __init__(self, pieces: dict[str, float], single_bytes: np.ndarray):
        """``pieces`` and the 256 ``single_bytes`` have natural log probabilities."""
        self.automaton = ahocorasick.Automaton()
        for text, logp in pieces.items():
            self.automaton.add_word(text, (len(text), logp))
        self.automaton.make_automaton()
        self.single = {text for text in pieces if len(text) == 1}
        self.single_bytes = single_bytes

    def log_probability(self, word: str) -> float:
        text = " " + word
        arcs = self.automaton.iter(text)
        if not self.single.issuperset(text):
            spelled = [(i, (1, float(self.single_bytes[list(char.encode())].sum())))
                       for i, char in enumerate(text) if char not in self.single]
            arcs = sorted([*arcs, *spelled], key=lambda arc: arc[0])
        ahead = [0.0] + [-math.inf] * len(text)
        for end, (length, logp) in arcs:
            path, so_far = ahead[end + 1 - length] + logp, ahead[end + 1]
            if so_far == -math.inf:
                ahead[end + 1] = path
            elif path > so_far:
                ahead[end + 1] = path + math.log1p(math.exp(so_far - path))
            else:
                ahead[end + 1] = so_far + math.log1p(math.exp(path - so_far))
        return ahead[-1]


@dataclass
class WordScores:
    """What training left behind.

    ``words`` holds (word, seen, scores) with a score for each language;
    ``ends`` are the scores of the end of a text and ``shares`` the log10
    probabilities of the languages.
    """

    words: DataFrame
    train_tokens: int
    kinds: int
    end_seen: int
    ends: list[float]
    shares: list[float]

    def base(self, seen):
        """log10 of the smoothed share of a token seen so often in training."""
        return F.log10((seen + F.lit(0.5)) / F.lit(self.train_tokens + 0.5 * (self.kinds + 1)))


def number_languages(docs: DataFrame, trains: str, language: str | None) -> tuple[Column, list[float]]:
    """The number of each training text's model (null for other texts), and the log10 share of each model's texts."""
    value = F.col(language).cast("string") if language else F.lit(None).cast("string")
    counts = docs.where(F.col(trains)).groupBy(value.alias("language")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where((F.col("count") >= LEAST_SHARE * total) & F.col("language").isNotNull()).orderBy("language").collect()
    number = F.coalesce(*(F.when(value == row.language, F.lit(i)) for i, row in enumerate(common)), F.lit(len(common)))
    sizes = [row["count"] for row in common]
    if total > sum(sizes) or not sizes:
        sizes.append(total - sum(sizes))
    return F.when(F.col(trains), number), [math.log10(n / total) if total else 0.0 for n in sizes]


def count_words(docs: DataFrame, text: str, model: Column, models: int) -> DataFrame:
    """(word, seen): every word with its count in the training texts of each model; the null word stands for the ends of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = defaultdict(dict)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w for words in seen.values() for w in words], pa.string()),
                 pa.array([m for m, words in seen.items() for _ in words], pa.int32()),
                 pa.array([n for words in seen.values() for n in words.values()], pa.int64())], ["word", "model", "seen"])

        for batch in batches:
            for item, number in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                own = seen[number]
                for word in (item.as_py() or b"").lower().split():
                    own[word] = own.get(word, 0) + 1
                own[None] = own.get(None, 0) + 1
                if sum(map(len, seen.values())) >= FLUSH_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    def of(number: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("model") == number, F.col("seen"))), F.lit(0))

    return (docs.select(F.col(text).alias("text"), model.alias("model")).mapInArrow(count, "word string, model int, seen long")
            .groupBy("word").agg(F.array(*map(of, range(models))).alias("seen")))


def piece_log_probabilities(words: DataFrame, models: int, vocabulary: str | None = None) -> list[tuple[dict[str, float], np.ndarray, float]]:
    """Log probabilities of the pieces, the 256 bytes and the end in each model, by the vocabulary's own encoding of the training words.

    Each different word counts once, however frequent: pieces are there for
    words that training lacks, and those resemble the rare ones.
    """
    with open(piece_model_path(vocabulary), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros((models, processor.get_piece_size()), np.int64)
        for batch in batches:
            for ids, seen in zip(processor.encode(batch.column(0).to_pylist(), num_threads=1), batch.column(1).to_pylist()):
                for number, n in enumerate(seen):
                    if n:
                        np.add.at(total[number], ids, 1)
        number, piece = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(piece), pa.array(total[number, piece])], ["model", "piece", "seen"])

    counted = (words.where("word is not null").select("word", "seen").mapInArrow(encode, "model long, piece long, seen long")
               .groupBy("model", "piece").agg(F.sum("seen").alias("seen")).toArrow())
    pieces, single_bytes = load_pieces(vocabulary)
    counts = np.full((models, max([*(i for _, i, _ in pieces), *single_bytes]) + 1), PIECE_PRIOR)
    counts[counted.column("model").to_numpy(), counted.column("piece").to_numpy()] += counted.column("seen").to_numpy()
    learned = []
    for count in counts:
        texts = {text: count[i] for text, i, _ in pieces}
        total = sum(texts.values()) + count[single_bytes].sum() + 1
        learned.append(({text: math.log(n / total) for text, n in texts.items()}, np.log(count[single_bytes] / total), -math.log(total)))
    return learned


@dataclass
class Discount:
    """Absolute discounting: what seen words leave to the pieces."""

    tokens: int
    kinds: int
    once: int
    twice: int

    def log10(self, seen: int, logp: float) -> float:
        """log10 probability of a token seen so often, whose pieces have the natural log probability ``logp``."""
        off = self.once / (self.once + 2 * self.twice) if self.once else 0.5
        own, rest = (max(seen - off, 0) / self.tokens, off * self.kinds / self.tokens) if self.tokens else (0.0, 1.0)
        if own:
            return math.log10(own + rest * math.exp(max(logp, -700.0)))
        return math.log10(rest) + logp / math.log(10)


def learn_word_scores(docs: DataFrame, trains: str, text: str = "text", language: str | None = None,
                      vocabulary: str | None = None) -> WordScores:
    """Score all words of ``docs``, learning from the rows where the boolean column ``trains`` is true."""
    number, shares = number_languages(docs, trains, language)
    models = len(shares)
    words = stored(count_words(docs, text, number, models), "words")
    every = F.aggregate("seen", F.lit(0).cast("long"), lambda a, b: a + b)
    numbers = [value for n in (*(F.col("seen")[i] for i in range(models)), every)
               for value in (F.sum(n), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2), F.sum(F.when(F.col("word").isNull(), n)))]
    found = [int(n or 0) for n in words.agg(*numbers).first()]
    *own, (tokens, kinds, _, _, end_seen) = (found[i:i + 5] for i in range(0, len(found), 5))
    discounts = [Discount(*n[:4]) for n in own]
    pieces = piece_log_probabilities(words, models, vocabulary)

    @arrow_udf("array<double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattices = [WordLattice(texts, single_bytes) for texts, single_bytes, _ in pieces]
        for word, seen in batches:
            yield pa.array([[d.log10(n, lattice.log_probability(w)) for d, n, lattice in zip(discounts, ns, lattices)]
                            for w, ns in zip(word.to_pylist(), seen.to_pylist())], pa.list_(pa.float64()))

    def end(discount: Discount, seen: int, texts: dict[str, float], end_logp: float) -> float:
        # The chance that no piece goes on with a word is that of an opening piece or the end.
        opens = sum(math.exp(p) for piece, p in texts.items() if piece[0] == " ") + math.exp(end_logp)
        return discount.log10(seen, end_logp - math.log(opens))

    scored = stored(words.where("word is not null").select("word", every.alias("seen"), score("word", "seen").alias("scores")), "word-scores")
    ends = [end(d, n[4], texts, logp) for d, n, (texts, _, logp) in zip(discounts, own, pieces)]
    return WordScores(scored, tokens, kinds, end_seen, ends, shares)


def _common_words(words: DataFrame, most: int) -> Column:
    """Condition for the words seen most in training, at most ``most`` of them."""
    band = F.floor(F.log2("seen") * 8)
    sizes = words.where("seen > 0").groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect()
    held, least = 0, None
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row.band
    return (F.col("seen") > 0) & (band >= least) if least is not None else F.lit(False)


def score_documents(docs: DataFrame, trains: str, text: str = "text", language: str | None = None,
                    vocabulary: str | None = None, common_words: int = 200_000) -> DataFrame:
    """The columns of ``docs`` but the text, with token counts and log10 probabilities of each text.

    Adds n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (smoothed frequencies of whole words) and score
    (the lattice model). Learns from rows where ``trains`` is true, separately
    for each value of the column ``language`` if one is named; the language of
    a scored text is not looked at. Letters A-Z are lower-cased and words end at ASCII white space; a null text is
    empty. Columns of these names are replaced. At most ``common_words`` of
    the most frequent words are sent to every task; all others are joined.
    """
    model = learn_word_scores(docs, trains, text, language, vocabulary)
    models = len(model.shares)
    sent = model.words.where(_common_words(model.words, common_words)).select(
        F.col("word").cast("binary").alias("word"), model.base(F.col("seen")).alias("base"), "scores").toArrow()
    place = docs.sparkSession.sparkContext.broadcast(
        ({word: i for i, word in enumerate(sent.column("word").to_pylist())},
         sent.column("base").to_numpy(),
         sent.column("scores").combine_chunks().flatten().to_numpy().reshape(-1, models)))

    kind = "struct<words:int,known:int,base:double,scores:array<double>,rare:array<string>>"

    @arrow_udf(kind)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, base, score = place.value
        for batch in batches:
            words, known, bases, scores, rare, ends = [], [], [], [], [], [0]
            for item in batch.cast(pa.binary()):
                tokens = (item.as_py() or b"").lower().split()
                found = [index.get(w, -1) for w in tokens]
                at = np.array(found, np.int64)
                if -1 in found:
                    rare += [w for w, i in zip(tokens, found) if i < 0]
                    at = at[at >= 0]
                words.append(len(tokens))
                known.append(len(at))
                bases.append(float(base[at].sum()))
                scores.append(score[at].sum(axis=0))
                ends.append(len(rare))
            yield pa.StructArray.from_arrays(
                [pa.array(words, pa.int32()), pa.array(known, pa.int32()), pa.array(bases, pa.float64()), pa.array(scores, pa.list_(pa.float64())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.string()))],
                ["words", "known", "base", "scores", "rare"])

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (text, *added)]
    measured = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"),
                                  measure(F.col(text)).alias("m")), "measured-texts")
    rest = (measured.select("row", F.explode("m.rare").alias("word")).join(model.words, "word").groupBy("row")
            .agg(F.sum((F.col("seen") > 0).cast("long")).alias("known"), F.sum(model.base(F.col("seen"))).alias("base"),
                 F.array(*(F.sum(F.col("scores")[i]) for i in range(models))).alias("scores")))
    end_known, end_base = int(model.end_seen > 0), model.base(F.lit(model.end_seen))
    both = measured.select("row", "kept", "m.words", *(F.col(f"m.{c}").alias(f"m_{c}") for c in ("known", "base", "scores"))).join(rest, "row", "left")
    known, base = (F.col(f"m_{c}") + F.coalesce(c, F.lit(0)) for c in ("known", "base"))
    paths = F.array(*(F.col("m_scores")[i] + F.coalesce(F.col("scores")[i], F.lit(0.0)) + F.lit(model.shares[i] + model.ends[i])
                      for i in range(models)))
    score = bind(paths, lambda p: F.array_max(p) + F.log10(
        F.aggregate(p, F.lit(0.0), lambda total, path: total + F.pow(F.lit(10.0), path - F.array_max(p)))))
    return both.select("kept.*", (F.col("words") + 1).cast("long").alias("n_tokens"), (known + end_known).cast("long").alias("n_known"),
                       F.lit(model.train_tokens).cast("long").alias("train_tokens"), (base + end_base).alias("base_score"), score.alias("score"))
