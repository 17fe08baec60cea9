"""Word-piece token counts by greedy longest match, in one pass over each word.

A trie of the vocabulary gets failure links: where the next character does
not fit, a precomputed number of pieces is complete and matching goes on from
the node of what is left. So a word costs time linear in its length and no
piece is ever built.
"""

from __future__ import annotations

import re
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mestolo.llm.common import BoundedCache, load_pieces

#: Accents and vowel signs that are characters of their own and belong to the letter before them.
MARKS = "".join(c for c in map(chr, range(0x300, 0x1F000)) if unicodedata.category(c)[0] == "M")
#: A run of letters with their marks, digits and underscores, or one other visible character.
WORDS = re.compile(rf"\w[\w{MARKS}]*|[^\w\s]")

START, CONTINUE = 0, 1


class PieceCounter:
    """Counts the greedy longest-match pieces of words.

    ``starts`` are the pieces that may open a word, ``continuations`` those
    that may follow inside it. With ``spell``, the word mark can stand alone
    before continuations, and a character that is no piece counts as its UTF-8
    bytes, so every word is counted in full. Without, a word that the pieces
    cannot spell counts as one unknown token.
    """

    def __init__(self, starts: Iterable[str], continuations: Iterable[str], spell: bool = False):
        self.spell = spell
        self.edges: list[dict[str, int]] = [{}, {}]
        cost = [0, 0]
        for root, pieces in ((START, starts), (CONTINUE, continuations)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.edges[node]:
                        self.edges[node][char] = len(self.edges)
                        self.edges.append({})
                        cost.append(0)
                    node = self.edges[node][char]
                cost[node] = int(node != root)
        if spell:
            for char in {char for edges in self.edges for char in edges}:
                if char not in self.edges[CONTINUE]:
                    self.edges[CONTINUE][char] = len(self.edges)
                    self.edges.append({})
                    cost.append(0)
                node = self.edges[CONTINUE][char]
                cost[node] = cost[node] or len(char.encode())
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        if spell:
            self.fail[START], self.popped[START] = CONTINUE, 1
        queue = deque([START, CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                if cost[node]:
                    self.fail[node], self.popped[node] = CONTINUE, cost[node]
                    continue
                left, popped = self.fail[parent], self.popped[parent]
                while left >= 0 and char not in self.edges[left]:
                    popped += self.popped[left]
                    left = self.fail[left]
                if left >= 0:
                    self.fail[node], self.popped[node] = self.edges[left][char], popped

    def count(self, word: str) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        node, total = START, 0
        for char in word:
            while char not in edges[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    break
            if node >= 0:
                node = edges[node][char]
            elif self.spell:
                total += len(char.encode())
                node = CONTINUE
            else:
                return 1
        while node > CONTINUE:
            total += popped[node]
            node = fail[node]
        return total if node >= 0 else 1


def word_pieces(vocabulary: str | None = None) -> tuple[list[str], list[str]]:
    """Opening and continuing pieces of a vocabulary file whose opening pieces carry a word mark."""
    pieces = [text for text, _, _ in load_pieces(vocabulary)[0]]
    return ([p[1:] for p in pieces if p[0] == " " and p.strip()],
            [p for p in pieces if " " not in p])


def count_tokens(docs: DataFrame, text: str = "text", out: str = "n_tokens",
                 vocabulary: str | None = None) -> DataFrame:
    """Add the number of word pieces of ``text`` as column ``out``.

    Null and empty texts have zero tokens. Rows and other columns stay as
    they are; a column already named ``out`` is replaced.
    """
    pieces = word_pieces(vocabulary)

    @arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = BoundedCache(PieceCounter(*pieces, spell=True).count).__getitem__
        for batch in batches:
            yield pa.array([sum(map(count, WORDS.findall(t.as_py() or ""))) for t in batch], pa.int64())

    return docs.withColumn(out, lengths(F.col(text)))
