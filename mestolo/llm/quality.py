"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's features, those of the lines around it and
the labels of its neighbours decide; forward-backward gives each line's
probability of being good, and the length-weighted mean of these is mapped to
the document's quality score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Measured on each line; the lines before and after add the same again.
LINE_FEATURES = ("log length", "letters", "capitals among letters", "digits", "symbols", "bars", "log word length",
                 "words that repeat the one before", "ends a sentence", "starts with a capital", "repeats the line before",
                 "empty")
CHUNK_BYTES = 1 << 20
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_SYMBOL = ~(_LETTER | _DIGIT | _SPACE) & ~np.isin(_BYTES, list(b".,;:'\"()-?"))
_MIX = np.random.default_rng(7).integers(1, 1 << 62, (64, 256), dtype=np.int64)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of the texts, each line's length in bytes, and the number of lines per text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = ends - starts
    per_text = np.array([t.count(b"\n") + 1 for t in texts])
    first = np.zeros(len(starts), bool)
    first[np.cumsum(per_text) - per_text] = True

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data].view(np.uint8), starts, dtype=np.int64) / np.maximum(of, 1)

    letters = share(_LETTER, np.ones_like(length))
    inside = ~_SPACE[data]
    opens = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
    line_of = np.cumsum(data == 10) - (data == 10)
    n_words = np.bincount(line_of[opens], minlength=len(starts))
    repeats = np.zeros(len(starts))
    line_hash = np.zeros(len(starts), np.int64)
    if len(opens):
        at = np.arange(len(data)) - opens[np.maximum(np.cumsum(np.bincount(opens, minlength=len(data))) - 1, 0)]
        mixed = np.where(inside, _MIX[np.clip(at, 0, 63), data], 0)
        word_hash = np.add.reduceat(mixed, opens)
        same = np.concatenate([[False], (word_hash[1:] == word_hash[:-1]) & (line_of[opens[1:]] == line_of[opens[:-1]])])
        repeats = np.bincount(line_of[opens], same, len(starts)) / np.maximum(n_words, 1)
        np.add.at(line_hash, line_of[opens], word_hash)
    last = data[np.maximum(ends - 1, starts)]
    repeated = np.concatenate([[False], line_hash[1:] == line_hash[:-1]]) & ~first & (length > 0)
    features = np.stack([
        np.log1p(length) / 4, letters / np.maximum(length, 1), share(_UPPER, letters), share(_DIGIT, length),
        share(_SYMBOL, length), share(_BYTES == ord("|"), n_words), np.log1p(length / np.maximum(n_words, 1)), repeats,
        np.isin(last, list(b".!?")), _UPPER[data[starts]], repeated, length == 0], 1)
    return features.astype(np.float32), length, per_text


def with_neighbours(features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text, and a constant."""
    ends = np.cumsum(per_text)
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[ends - per_text], after[ends - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), np.float32)], 1)


@dataclass
class LineModel:
    """Weights of a two-label chain: ``good`` per feature, ``moves`` for (label, next label), then the score map."""

    good: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, x: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected count of each pair of neighbouring labels."""
        order = np.argsort(-per_text, kind="stable")
        sizes, begin = per_text[order], (np.cumsum(per_text) - per_text)[order]
        emit = np.stack([np.zeros(len(x)), np.clip(x @ self.good, -30, 30)], 1)
        emit = np.exp(emit - emit.max(1, keepdims=True))
        step = np.exp(self.moves)
        alive = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes[0]) if len(sizes) else 0)]
        ahead, back = emit.copy(), np.ones_like(emit)
        for t, n in enumerate(alive):
            at = begin[:n] + t
            if t:
                ahead[at] = (ahead[at - 1] @ step) * emit[at]
            ahead[at] /= ahead[at].sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(alive) - 1, 0, -1):
            at = begin[:alive[t]] + t
            right = emit[at] * back[at]
            joint = ahead[at - 1][:, :, None] * step * right[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            back[at - 1] = right @ step.T
            back[at - 1] /= back[at - 1].sum(1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(1), pairs

    def scores(self, texts: list[bytes]) -> list[float]:
        """Quality of each text from 0 to 1: its lines' probabilities weighted by their lengths."""
        features, length, per_text = line_features(texts)
        good, _ = self.marginals(with_neighbours(features, per_text), per_text)
        return self.calibrated(document_share(good, length, per_text)).tolist()

    def calibrated(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.offset, -30, 30)))


def document_share(good: np.ndarray, length: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities; an empty line weighs as one byte."""
    starts, weight = np.cumsum(per_text) - per_text, length + 1
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def fit_line_model(features: np.ndarray, length: np.ndarray, per_text: np.ndarray, label: np.ndarray,
                   rounds: int = 3, steps: int = 60) -> LineModel:
    """Train on texts that only have a label as a whole.

    All lines of a good text are good. Lines of a bad text start as bad; after
    each round those that the model finds good are relabelled, except that the
    worst line of a bad text stays bad.
    """
    x = with_neighbours(features, per_text).astype(np.float64)
    starts = np.cumsum(per_text) - per_text
    doc = np.repeat(np.arange(len(per_text)), per_text)
    follows = np.ones(len(x), bool)
    follows[starts] = False
    line = label[doc].astype(np.float64)
    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-3), 0.5 / max(1 - label.mean(), 1e-3))
    model = LineModel(np.zeros(x.shape[1]), np.zeros((2, 2)))
    for turn in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (line[:-1][follows[1:]].astype(int), line[1:][follows[1:]].astype(int)), 1)
        mean, spread = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
        for step in range(1, steps + 1):
            good, pairs = model.marginals(x, per_text)
            slope = np.concatenate([x.T @ (line - good), (seen - pairs).ravel()]) / len(x)
            slope -= 1e-4 * np.concatenate([model.good, model.moves.ravel()])
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            model.good += move[:-4]
            model.moves += move[-4:].reshape(2, 2)
        good, _ = model.marginals(x, per_text)
        worst = good == np.minimum.reduceat(good, starts)[doc]
        line = np.where(label[doc] == 1, 1.0, (good > 0.5) & ~worst)
    share = document_share(good, length, per_text)
    inputs, weights = np.stack([share, np.ones_like(share)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (balance * p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        weights += np.linalg.solve(curve, inputs.T @ (balance * (label - p)) - 1e-2 * weights)
    model.slope, model.offset = float(max(weights[0], 0.0)), float(weights[1])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                  max_documents: int = 6000) -> LineModel:
    """Fit a model on at most ``max_documents`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and the label (1 good, 0 bad); rows without either
    are left out. Only features of the drawn texts come to Spark's driver.
    Without labels of both kinds every text gets the same high score.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    @arrow_udf("struct<features:binary,length:binary>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [line_features([t.as_py() or b""])[:2] for t in texts.cast(pa.binary())]
        return pa.StructArray.from_arrays([pa.array([f.tobytes() for f, _ in found], pa.binary()),
                                           pa.array([n.astype(np.int64).tobytes() for _, n in found], pa.binary())],
                                          ["features", "length"])

    rows = (docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "label", measure("text").alias("m")).select("doc_id", "label", "m.*").collect())
    if len({r.label for r in rows}) < 2:
        return LineModel(np.zeros(3 * len(LINE_FEATURES) + 1), np.zeros((2, 2)), slope=0.0, offset=2.0)
    rows.sort(key=lambda r: r.doc_id)
    length = [np.frombuffer(r.length, np.int64) for r in rows]
    features = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, len(LINE_FEATURES))
    return fit_line_model(features, np.concatenate(length), np.array([len(n) for n in length]), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add the quality of ``text`` from 0 (bad) to 1 (good) as column ``out``.

    Null texts count as empty, and an empty text is one empty line. Other
    columns stay; a column already named ``out`` is replaced.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores, chunk, size = [], [], 0
            for item in batch.cast(pa.binary()):
                chunk.append(item.as_py() or b"")
                size += len(chunk[-1])
                if size > CHUNK_BYTES:
                    scores += model.scores(chunk)
                    chunk, size = [], 0
            yield pa.array(scores + (model.scores(chunk) if chunk else []), pa.float64())

    return docs.withColumn(out, score(F.col(text)))
