"""Encoding text into pieces of a merge-type vocabulary, and decoding it.

The encoder starts from single characters and keeps an agenda of adjacent
symbol pairs that form a piece, best score first and leftmost among equals.
It takes the top pair, joins it, and adds the pairs that the new symbol forms
with its neighbours, until no pair is left. Characters without a piece become
byte pieces.

No piece of such a vocabulary holds a space after another character, or a line
break, so the stretches that begin at one are encoded on their own. Each distinct stretch
is encoded once per worker (the memory of them is bounded) and compared with the
sentencepiece library as it is first met. Decoding is the library's own.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import Memory, int_lists, text_slices

SPACE = "▁"
STRETCHES = re.compile(f"\n[^{SPACE}\n]*|{SPACE}+[^{SPACE}\n]*")
#: Bytes of encoded stretches that a worker remembers, twice over.
REMEMBERED = 80_000_000


class PieceEncoder:
    """Encodes texts with the pieces, scores and byte pieces of a sentencepiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        for i in range(self.library.get_piece_size()):
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)):
                piece = self.library.id_to_piece(i)
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} joins words; stretches can't be encoded apart")
                self.ids[piece], self.scores[piece] = i, self.library.get_score(i)
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.memory = Memory(REMEMBERED)

    def merge(self, text: str) -> list[str]:
        """Symbols left when the agenda of adjacent pairs is empty."""
        scores, symbols, n = self.scores, list(text), len(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(-scores[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in scores]
        heapify(agenda)
        while agenda:
            _, i, joined = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(joined):
                continue  # one side has been joined to another symbol since
            symbols[i], symbols[j], after[i] = joined, "", after[j]
            if after[j] < n:
                before[after[j]] = i
                if (pair := joined + symbols[after[j]]) in scores:
                    heappush(agenda, (-scores[pair], i, pair))
            if before[i] >= 0 and (pair := symbols[before[i]] + joined) in scores:
                heappush(agenda, (-scores[pair], before[i], pair))
        return [s for s in symbols if s]

    def encode_stretch(self, key: str) -> list[int]:
        out: list[int] = []
        for symbol in self.merge(key if key[:1] == "\n" else SPACE + key):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out.extend(self.bytes[b] for b in symbol.encode())
        return out

    def learn(self, keys: list[str]) -> None:
        """Encode new stretches and hold them against the library; a difference is an error.

        The library puts a space before every text but an empty one. That space is what a
        key leaves out; before a line break it is a piece too many.
        """
        checked = self.library.encode([k.replace(SPACE, " ") for k in keys], num_threads=1)
        for key, expected in zip(keys, checked):
            ids = self.encode_stretch(key)
            if key and ids != expected[key[0] == "\n":]:
                raise ValueError(f"the agenda and the sentencepiece library encode {key!r} differently")
            self.memory.recent[key] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """For each text its ids as packed 32-bit integers."""
        split = [keys_of(t) for t in texts]
        if new := self.memory.missing(set().union(*split)):
            self.learn(new)
        known = self.memory.recent
        for keys in split:
            yield b"".join(map(known.__getitem__, keys))


def keys_of(text: str) -> list[str]:
    """The stretches of a text, each without the one space that it begins with; those at a line break begin with the break."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text:
        return [s if s[0] == "\n" else s[1:] for s in STRETCHES.findall(SPACE + text.replace(" ", SPACE))]
    return text.replace("\n", " \n").split(" ")


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this worker process, which keeps what it has learned from one task to the next."""
    return PieceEncoder(model)


def encode_and_decode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, close each with the end id, and decode the ids again.

    Returns one row per input row: the id column, ``ids`` (array<int>) and
    ``decoded`` (string). A NULL or empty text has the end id alone and decodes
    to an empty text; other columns are left out, so their names can't clash.
    The job fails if the library encodes any stretch of text differently.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = array("i", [encoder.library.eos_id()]).tobytes()
        for part, texts in text_slices(batches):
            packed = [ids + end for ids in encoder.encode(texts)]
            decoded = [encoder.library.decode(array("i", ids).tolist()) for ids in packed]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), int_lists(packed), pa.array(decoded, pa.string())], names=[id_column, "ids", "decoded"])

    rows = docs.select(F.col(id_column), F.col(text_column))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_column}` {kind}, ids array<int>, decoded string")
