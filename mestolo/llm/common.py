"""Helpers shared by the text operators."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from mestolo.session import new_run_dir

PIECE_MODEL = "piece_bpe_32k.model"


class BoundedCache(dict):
    """Remembers ``compute(key)`` of short keys; forgets everything once ``limit`` keys are held.

    Both limits bound a task's memory and never change a result.
    """

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(key) > self.LONGEST_KEY:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Whether Spark removes a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    ``free_shuffles`` gives back the disk that the shuffles took.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/data"
    before = spark.conf.get(FREE_SHUFFLES)
    try:
        spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def piece_model_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, else the default file in TOKENIZER_DIR."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the path of a SentencePiece model or set TOKENIZER_DIR")
    return os.path.join(folder, PIECE_MODEL)


def load_pieces(path: str | None = None) -> tuple[list[tuple[str, int, float]], list[int]]:
    """Text pieces ``(text, id, score)`` of a SentencePiece model, and the ids of its 256 byte pieces.

    The word mark of the file (U+2581) becomes the space that it stands for.
    Files of merge rules have no probabilities, only negative merge ranks as
    scores; -log(1 + rank) is then the score, as frequencies fall with the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model_path(path))
    texts, single_bytes = [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single_bytes[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts.append((piece.replace("▁", " "), i, model.get_score(i)))
    if all(score <= 0 and score.is_integer() for _, _, score in texts):
        texts = [(piece, i, -math.log1p(-score)) for piece, i, score in texts]
    return texts, single_bytes


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
