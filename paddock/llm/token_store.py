"""Token-id tables with direct access to every token.

Ids are kept as directly addressable codes. An id is cut into chunks of eight
bits. Level 0 holds the lowest chunk of every id and a bitmap that says which
ids go on; level 1 holds the next chunk of those ids only, and so on. A rank
directory counts the set bits before each 512-bit block, so the place of an
id's next chunk is one lookup and one short bit count away: any token is read
without decoding the ones before it, and common small ids stay short.

The table is Parquet. One row is a block of whole documents, in ascending id
order across blocks; ``start`` tells how many tokens of the table precede it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import Memory, text_slices

RANK_BITS = 512
#: Tokens after which a block is closed (a document is never split).
BLOCK_TOKENS = 1_000_000
#: Characters of text encoded together; the longer, the more often a word comes again.
SLICE_CHARS = 3_000_000
#: Bytes of encoded words that a worker remembers, twice over.
REMEMBERED = 150_000_000
#: Marks that never share a piece with the letters before them.
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
#: What the vocabulary writes at the end of a piece that closes a word, and words encoded in one line.
END_OF_WORD = "</w>"
LINE_WORDS = 200
#: A control character that no word holds, but for odd texts.
APART = "\0"
BLOCKS = ("part int, block int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
          "chunks array<binary>, more array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of one block, by level."""
    chunks, more, ranks, rest = [], [], [], ids.astype(np.uint32)
    while True:
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest >> 8
        going = rest != 0
        bits = np.packbits(np.pad(going, (0, -len(going) % RANK_BITS)), bitorder="little")
        counts = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint32)
        more.append(bits.tobytes())
        ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).tobytes())
        rest = rest[going]
        if not len(rest):
            return chunks, more, ranks


def unpack(positions: np.ndarray, chunks: list[bytes], more: list[bytes], ranks: list[bytes]) -> np.ndarray:
    """The ids at the given positions of a block, each found on its own through the rank directories."""
    out, live, at = np.zeros(len(positions), np.uint32), np.arange(len(positions)), np.asarray(positions, np.int64)
    for level, chunk in enumerate(chunks):
        out[live] |= np.frombuffer(chunk, np.uint8)[at].astype(np.uint32) << np.uint32(8 * level)
        bits = np.frombuffer(more[level], np.uint8)
        going = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        live, at = live[going], at[going]
        if not len(live):
            break
        words = bits.view("<u8")
        inside = np.bitwise_count(words.reshape(-1, RANK_BITS // 64)).astype(np.int64)
        inside = (np.cumsum(inside, axis=1) - inside).ravel()
        below = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        at = np.frombuffer(ranks[level], np.uint32)[at // RANK_BITS].astype(np.int64) + inside[at >> 6] + np.bitwise_count(below)
    return out


def unpack_all(n: int, chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a block; in order, the places of the next chunks follow from the bitmaps alone."""
    out, live = np.frombuffer(chunks[0], np.uint8).astype(np.uint32), np.arange(n)
    for level in range(1, len(chunks)):
        live = live[np.unpackbits(np.frombuffer(more[level - 1], np.uint8), count=len(live), bitorder="little").view(bool)]
        out[live] |= np.frombuffer(chunks[level], np.uint8).astype(np.uint32) << np.uint32(8 * level)
    return out


class WordEncoder:
    """Encodes texts with a lower-casing vocabulary whose pre-tokens never span white space, one distinct word at a time."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary.decode())
        self.memory = Memory(REMEMBERED)
        self.apart = int(np.frombuffer(self.pack(APART), np.uint32)[0])
        self.marks: dict[str, bytes] = {}
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith(END_OF_WORD)]] = True

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode words of letters only: each ends at the only piece of it that closes a word."""
        lines = [" ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        coded = self.library.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in coded for i in line.ids], np.uint32)
        cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(cuts) != len(words):  # a letter whose lower case is more than a letter
            return self.encode_words(words)
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in one call, set apart by a character that gives one token of its own."""
        text = f" {APART} ".join(["", *words, ""])
        if text.count(APART) != len(words) + 1:
            return [self.pack(w) for w in words]
        packed = self.pack(text)
        cuts = (4 * np.flatnonzero(np.frombuffer(packed, np.uint32) == self.apart)).tolist()
        return [packed[a + 4:b] for a, b in zip(cuts, cuts[1:])]

    def pack(self, text: str) -> bytes:
        """The ids of a text; the batch call doesn't track offsets, which nothing here reads."""
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words; forms that differ in ASCII case, or in a few marks after their letters, are encoded once."""
        known, marked, others = self.memory.recent, {}, set()
        cores = "\n".join(words).encode().lower().decode().split("\n")  # words hold no line ends
        for i, core in enumerate(cores):
            if core.isalpha():
                continue
            bare = core.rstrip(MARKS)
            # The lower case of a letter can end in an accent of its own, which shares a piece with marks.
            if bare.isalpha() and bare[-1].lower()[-1].isalpha() and len(core) - len(bare) <= 3:
                cores[i], marked[words[i]] = bare, core[len(bare):]
            else:
                if "<|" in core:  # special tokens are matched as they are written
                    cores[i] = words[i]
                others.add(cores[i])
        letters = list(set(cores).difference(known, others))
        others = list(others.difference(known))
        known.update(zip(letters, self.encode_letters(letters)))
        known.update(zip(others, self.encode_words(others)))
        known.update(zip(words, map(known.__getitem__, cores)))
        for mark in set(marked.values()).difference(self.marks):
            self.marks[mark] = self.pack(mark)
        for word, mark in marked.items():
            known[word] += self.marks[mark]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text. Arrow finds the distinct words; each is looked up once and its ids are copied wherever it stands."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if new := self.memory.missing(set(words)):
            self.learn(new)
        packed = list(map(self.memory.recent.__getitem__, words))
        sizes = np.array([len(p) // 4 for p in packed])
        starts, here = (np.cumsum(sizes) - sizes)[at], sizes[at]
        ends = np.append(0, np.cumsum(here))
        ids = np.frombuffer(b"".join(packed), np.uint32)[np.repeat(starts - ends[:-1], here) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy()].tolist()
        for low, high in zip(cuts, cuts[1:]):
            yield ids[low:high].tobytes()


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of this worker process, which keeps what it has learned from one task to the next."""
    return WordEncoder(vocabulary)


def write_tokens(docs: DataFrame, path: str, vocabulary: bytes, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Encode whole texts, close each with ``end_id`` and write the table in ascending id order.

    NULL and empty texts hold the end id alone. Rows that share an id lie
    next to each other, ordered by a hash of their text; a NULL id comes first.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, end = word_encoder(vocabulary), TaskContext.get().partitionId(), np.uint32(end_id).tobytes()
        block = before = 0
        ids: list[int | None] = []
        coded: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            sizes = [len(c) // 4 for c in coded]
            levels = pack(np.frombuffer(b"".join(coded), np.uint32))
            values = [part, block, before, sum(sizes), ids, sizes, *levels]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for slice_, texts in text_slices(batches, limit=SLICE_CHARS):
            for doc_id, packed in zip(slice_.column(0).to_pylist(), encoder.encode(texts)):
                ids.append(doc_id)
                coded.append(packed + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield close()
                    before, block, ids, coded, size = before + size, block + 1, [], [], 0
        if coded:
            yield close()

    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token table with ``start``, the number of tokens before each block.

    The starts come from one total per written partition, a table as long as
    the number of write tasks.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("part", before.alias("before"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table back: one row per document with ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the document's ids as little-endian
    unsigned 32-bit integers.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_all(row["n_tokens"], row["chunks"], row["more"]).tobytes()
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [crc32(ids[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_blocks(spark, path).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The ids at given ``position`` values of a token table; positions outside it have no row."""

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = np.array(row["asked"], np.int64)
                ids = unpack(asked - row["start"], row["chunks"], row["more"], row["ranks"])
                yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(ids, pa.int64())], names=["position", "token_id"])

    blocks = read_blocks(spark, path)
    ranges = blocks.select("part", "block", F.col("start").alias("first"), (F.col("start") + F.col("n_tokens")).alias("end"))
    within = (F.col("position") >= F.col("first")) & (F.col("position") < F.col("end"))
    asked = positions.join(ranges, within).groupBy("part", "block").agg(F.collect_set("position").alias("asked"))
    return blocks.join(asked, ["part", "block"]).mapInArrow(look_up, "position bigint, token_id bigint")
