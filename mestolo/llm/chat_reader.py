"""Reads formatted conversations back into turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from mestolo.llm.chat import unescape

SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ConversationDigest:
    """Takes the parts of one formatted conversation in order and digests what they say."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.rest = ""

    def add(self, text: str, learned: bool) -> None:
        self.formatted_chars += len(text)
        if learned:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        *whole, self.rest = (self.rest + text).split("<|end|>")
        for turn in whole:
            role, said = turn.removeprefix("<|start|>").split("<|text|>")
            self.n_turns += 1
            self.turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """One row for each conversation formatted with the turn template: its turns and its learned text, read back and digested."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, digest = [], None, None
        for batch in batches:
            for conversation, text, learned in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, *digest.row()))
                    current, digest = conversation, ConversationDigest()
                digest.add(text, learned)
        if digest:
            done.append((current, *digest.row()))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [()] * 6, kinds)],
                                         [field.split()[0] for field in SCHEMA.split(", ")])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text", "learned").mapInArrow(read, SCHEMA)
