"""Counting greedy word pieces without building them.

Greedy word-piece tokenization takes the longest piece that starts a word, then
the longest continuation piece, and so on. The vocabulary is compiled into a
trie whose nodes carry a failure link and the number of pieces that are
complete when the link is taken. One pass over a word's characters then gives
its piece count in linear time, however long the word is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import Memory, text_slices

#: Words are runs of letters, digits and marks; every other visible character is a word of its own.
WORDS = re.compile(r"\w+|[^\w\s]")
#: Bytes of counted words that a task remembers, twice over.
REMEMBERED = 120_000_000


def pieces_of_model(model: bytes) -> tuple[list[str], list[str]]:
    """Word-starting and continuation pieces of a sentencepiece vocabulary (a leading space marks a word's start)."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())
              if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    return [p[1:] for p in pieces if len(p) > 1 and p[0] == "▁"], [p for p in pieces if p[0] != "▁"]


class PieceCounter:
    """Longest-match automaton over word-starting and continuation pieces."""

    def __init__(self, starting: Iterable[str], continuing: Iterable[str]):
        # Node 0 begins a word, node 1 begins a continuation.
        self.children: list[dict[str, int]] = [{}, {}]
        complete = [False, False]
        for root, pieces in ((0, starting), (1, continuing)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.children[node]:
                        self.children[node][char] = len(self.children)
                        self.children.append({})
                        complete.append(False)
                    node = self.children[node][char]
                complete[node] = complete[node] or node > 1
        self.link = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for char, node in self.children[parent].items():
                    below.append(node)
                    if complete[node]:
                        self.link[node], self.popped[node] = 1, 1
                        continue
                    # The pieces popped for the parent, then on along its links until one can read this character.
                    count, at = self.popped[parent], self.link[parent]
                    while at >= 0 and char not in self.children[at]:
                        count, at = count + self.popped[at], self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.children[at][char], count
            level = below

    def count(self, word: str) -> int:
        """Pieces of one word; 1 (the unknown piece) where the pieces can't cover it, 0 for an empty word."""
        if not word:
            return 0
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for char in word:
            while char not in children[node]:
                total, node = total + popped[node], link[node]
                if node < 0:
                    return 1
            node = children[node][char]
        while node != 1:
            total, node = total + popped[node], link[node]
            if node < 0:
                return 1
        return total


def count_pieces(docs: DataFrame, starting: list[str], continuing: list[str], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Word and piece counts of whole texts.

    Returns one row per input row: the id column, ``n_words`` and ``n_tokens``.
    NULL and empty texts have zero of both; other columns are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, memory = PieceCounter(starting, continuing), Memory(REMEMBERED)
        for part, texts in text_slices(batches):
            split = [WORDS.findall(text) for text in texts]
            new = memory.missing(set().union(*split))
            known = memory.recent
            known.update((word, counter.count(word)) for word in new)
            n_words, n_tokens = [len(words) for words in split], [sum([known[w] for w in words]) for words in split]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             names=[id_column, "n_words", "n_tokens"])

    rows = docs.select(F.col(id_column), F.col(text_column))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_words bigint, n_tokens bigint")
