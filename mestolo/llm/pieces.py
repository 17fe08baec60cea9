"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton runs over a text once and reports every vocabulary piece that
ends at each position; a Viterbi recursion keeps the best score up to there.
Characters that are no piece are spelled with byte pieces, so decoding gives
back every text exactly.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mestolo.llm.common import BoundedCache, load_pieces

#: A byte piece scores this much below the worst text piece.
BYTE_PENALTY = 10.0
UNREACHED = float("-inf")

#: Ways to cut a text, the finest first: before spaces, around line ends and between words and
#: punctuation ("²" stands with either, so it counts as punctuation); before spaces and around line
#: ends; before spaces; not at all.
UNITS = [re.compile(p) for p in (r"\n| *[^\W_²]+| *(?:[_²]|[^\w \n])+| +", r"\n| *[^ \n]+| +", r" *[^ ]+| +", r"(?s).+")]
#: Texts that are decoded together.
DECODED_ROWS = 500


class PieceCodec:
    """Encodes text to the piece ids with the highest total score.

    Of equal scores the longest last piece wins. A space is put before the
    text, as the vocabulary marks word starts with it, and taken off again
    when decoding.
    """

    def __init__(self, pieces: Sequence[tuple[str, int, float]], single_bytes: Sequence[int]):
        self.automaton = ahocorasick.Automaton()
        for text, piece_id, score in pieces:
            # Rounded, so that sums are exact and a tie stays one wherever a text is cut.
            self.automaton.add_word(text, (len(text), piece_id, round(score * 65536) / 65536))
        self.automaton.make_automaton()
        self.single = {text for text, _, _ in pieces if len(text) == 1}
        self.single_bytes = single_bytes
        self.byte_score = round(min((s for _, _, s in pieces), default=0.0)) - BYTE_PENALTY
        # Where no piece reaches across, a text can be cut without changing its best encoding.
        self.units = next(u for u in UNITS if all(len(u.findall(text)) == 1 for text, _, _ in pieces))
        self.ids_of = BoundedCache(self._unit_bytes, 400_000)

    def best(self, text: str) -> list[int]:
        """Ids of the best segmentation of one stretch of text."""
        # Matches come in the order of their ends, the longest of each end first.
        matches = self.automaton.iter(text)
        if not self.single.issuperset(text):
            spelled = [(i, (1, None, self.byte_score * len(char.encode())))
                       for i, char in enumerate(text) if char not in self.single]
            matches = sorted([*matches, *spelled], key=lambda match: match[0])
        scores, back = [0.0] + [UNREACHED] * len(text), [(0, None)] * (len(text) + 1)
        for end, (length, piece_id, score) in matches:
            end += 1
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end] = total
                back[end] = length, piece_id
        ids, at = [], len(text)
        while at:
            length, piece_id = back[at]
            if piece_id is None:
                ids.extend(self.single_bytes[b] for b in reversed(text[at - 1].encode()))
            else:
                ids.append(piece_id)
            at -= length
        ids.reverse()
        return ids

    def _unit_bytes(self, unit: str) -> bytes:
        return array("i", self.best(unit)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join(map(self.ids_of.__getitem__, self.units.findall(" " + text))), np.int32)


class PieceDecoder:
    """Text from piece ids; needs the pieces' texts only, no automaton."""

    def __init__(self, pieces: Sequence[tuple[str, int, float]], single_bytes: Sequence[int]):
        text_of = {i: text.encode() for text, i, _ in pieces}
        text_of |= {i: bytes([b]) for b, i in enumerate(single_bytes)}
        self.known = np.zeros(max(text_of) + 1, bool)
        self.known[list(text_of)] = True
        self.texts = pa.array([text_of.get(i, b"") for i in range(len(self.known))], pa.large_binary())

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null and empty lists give an empty text."""
        starts = ids.offsets.to_numpy()
        flat = ids.values[starts[0]:starts[-1]]
        if not self.known[flat.to_numpy()].all():
            raise ValueError("there are ids that are no pieces of the vocabulary")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts - starts[0]), self.texts.take(flat)), pa.scalar(b"", pa.large_binary()))
        texts = pc.utf8_slice_codeunits(joined.cast(pa.large_string()), 1).cast(pa.string())
        return pc.if_else(ids.is_valid(), texts, "")

    def decode(self, ids: Iterable[int]) -> str:
        return self.decode_all(pa.array([list(ids)], pa.list_(pa.int32())))[0].as_py()


def encode_pieces(docs: DataFrame, text: str = "text", out: str = "piece_ids",
                  vocabulary: str | None = None) -> DataFrame:
    """Add the piece ids of ``text`` as an array column ``out``.

    Null and empty texts give an empty array. Rows and other columns stay; a
    column already named ``out`` is replaced.
    """
    vocab = load_pieces(vocabulary)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(*vocab)
        for batch in batches:
            parts = [codec.encode(t.as_py() or "") for t in batch]
            offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))

    return docs.withColumn(out, encode(F.col(text)))


def decode_pieces(encoded: DataFrame, ids: str = "piece_ids", out: str = "text",
                  vocabulary: str | None = None) -> DataFrame:
    """Add the text that the piece ids stand for as column ``out``; null and empty arrays give an empty text."""
    vocab = load_pieces(vocabulary)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceDecoder(*vocab)
        for batch in batches:
            parts = [codec.decode_all(batch[at:at + DECODED_ROWS]) for at in range(0, len(batch), DECODED_ROWS)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn(out, decode(F.col(ids)))
