"""Token ids of a corpus in compressed shard files that answer queries.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane per bit of an id, highest first, each plane in the order that the planes
above leave (zeros first, order kept). With a running count of ones per block,
the planes alone give any token, the count of an id in any range and the place
of its k-th occurrence; the ids themselves are not stored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import UnitCache, map_rows

CACHED_PARTS = 1_200_000
BLOCK_CHARS = 4_000_000  # text encoded at once
BLOCK = 512  # bits per running count
STRIDE = 1 << 16  # ids moved at once, so that they stay in the processor's cache
SHARD_TOKENS = 4_000_000
SHARD = {
    "part": "int",
    "start": "long",
    "n_tokens": "long",
    "doc_ids": "array<long>",
    "lengths": "array<long>",
    "width": "int",
    "planes": "binary",
    "ones": "binary",
}


class WaveletMatrix:
    """Rank and select over the ids of one shard."""

    def __init__(self, size: int, width: int, planes: bytes, ones: bytes):
        self.size, self.width = size, width
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
        self.ones = np.frombuffer(ones, np.int64).reshape(width, -1)
        self.zeros = size - self.ones[:, -1] if width else np.zeros(0, np.int64)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Planes of ``ids`` (unsigned integers)."""
        width = max(1, int(ids.max(initial=0)).bit_length())
        planes, ones = [], []
        for level in range(width):
            below, mask = np.empty_like(ids), ids.dtype.type(1 << (width - 1 - level))
            bits = (ids & mask) != 0
            z, o = 0, len(ids) - np.count_nonzero(bits)
            for i in range(0, len(ids), STRIDE):
                some, bit = ids[i : i + STRIDE], bits[i : i + STRIDE]
                zeros, ones_here = np.compress(~bit, some), np.compress(bit, some)
                below[z : z + len(zeros)], below[o : o + len(ones_here)] = zeros, ones_here
                z, o = z + len(zeros), o + len(ones_here)
            packed, ids = np.packbits(bits), below
            planes.append(packed)
            counts = np.zeros(-(-len(ids) // BLOCK) * BLOCK // 8, np.uint8)
            counts[: len(packed)] = np.bitwise_count(packed)
            ones.append(np.concatenate([[0], counts.reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64).cumsum()]))
        return cls(len(ids), width, b"".join(p.tobytes() for p in planes), b"".join(o.tobytes() for o in ones))

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK
        first = block * BLOCK // 8
        part = self.planes[level, first : i // 8]
        rest = int(self.planes[level, i // 8]) >> (8 - i % 8) if i % 8 else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level in range(self.width):
            before = self._rank(level, i)
            bit = self._rank(level, i + 1) - before
            value = value << 1 | bit
            i = int(self.zeros[level]) + before if bit else i - before
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(self.width):
            a, b = self._rank(level, start), self._rank(level, stop)
            if token >> (self.width - 1 - level) & 1:
                start, stop = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs in ``[start, stop)``."""
        if token >> self.width:
            return 0
        a, b = self._range(token, start, self.size if stop is None else stop)
        return b - a

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``; -1 if there are fewer."""
        if k >= self.count(token):
            return -1
        at = self._range(token, 0, self.size)[0] + k
        for level in reversed(range(self.width)):
            bit = token >> (self.width - 1 - level) & 1
            wanted = at - int(self.zeros[level]) + 1 if bit else at + 1
            low, high = 0, self.size
            while low < high:  # first prefix that holds so many such bits
                mid = (low + high) // 2
                ones = self._rank(level, mid + 1)
                if (ones if bit else mid + 1 - ones) < wanted:
                    low = mid + 1
                else:
                    high = mid
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order, undoing the planes from the last to the first."""
        out = np.zeros(self.size, np.uint16 if self.width <= 16 else np.uint32)
        for level in reversed(range(self.width)):
            bits = np.unpackbits(self.planes[level], count=self.size).view(bool)
            below, out = out, np.empty_like(out)
            z, o, mask = 0, int(self.zeros[level]), out.dtype.type(1 << (self.width - 1 - level))
            for i in range(0, self.size, STRIDE):
                bit, some = bits[i : i + STRIDE], out[i : i + STRIDE]
                zeros, ones = np.flatnonzero(~bit), np.flatnonzero(bit)
                some[zeros], some[ones] = below[z : z + len(zeros)], below[o : o + len(ones)] | mask
                z, o = z + len(zeros), o + len(ones)
        return out


_encoders: dict[int, UnitEncoder] = {}  # of this Python worker, kept from task to task


def part_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the parts start that a byte-level tokenizer encodes each on its own.

    ``data`` is the UTF-8 of several texts. Cuts are made before a space that starts a
    word, after letters (A to Z and Latin-1), and after a single line break.
    """
    text_starts = text_starts[text_starts < len(data)]  # empty texts may end the block
    letter = (data | 32) - np.uint8(97) < 26
    visible = data - np.uint8(33) < 94
    latin = np.zeros(len(data), bool)  # second byte of a Latin-1 letter; two signs lie among them
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    solid = visible | (data - np.uint8(0xC3) < 30)  # first byte of a character that is no white space
    solid[text_starts] = False  # a text's last space starts no word
    cut = (data < 128) & ~letter
    cut[1:] &= (letter | latin)[:-1]
    cut[:-1] |= (data[:-1] == 32) & solid[1:]
    cut[2:] |= (visible | latin)[:-2] & (data[1:-1] == 10) & solid[2:]
    cut[text_starts] = True
    return np.flatnonzero(cut)


class UnitEncoder:
    """Encodes texts by their distinct parts.

    A byte-level tokenizer never joins what lies before a space with the word after
    it, and letters always end a token. So texts can be cut there, each distinct part
    encoded once and the ids strung together. Texts that hold an added token's string,
    such as an end mark, are encoded whole, since that string is found before any cut.
    The result is the tokenizer's own.
    """

    LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        code = "H" if self.dtype.itemsize == 2 else "I"
        self.whole = lambda text: array(code, tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # Letters alone are not split further, so the tokenizer's model can take them as
        # they are, with their bytes spelt in the alphabet of byte-level vocabularies.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        signs = {byte: sign for char in map(chr, range(256)) for byte, sign in zip(char.encode(), spell(char)[0][0], strict=True)}
        alphabet = "".join(signs.get(byte, "\ufffe") for byte in range(256))
        tokenize = tokenizer.model.tokenize

        def letters(text: str) -> bytes:
            return array(code, [token.id for token in tokenize(charmap_decode(text.encode(), "strict", alphabet)[0])]).tobytes()

        self.known = UnitCache(lambda part: (letters if self.LETTERS.fullmatch(part) else self.whole)(part), CACHED_PARTS)

    @classmethod
    def of(cls, tokenizer_json: str) -> UnitEncoder:
        key = hash(tokenizer_json)
        if key not in _encoders:
            _encoders[key] = cls(tokenizer_json)
        return _encoders[key]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text in the encoder's dtype. Each distinct part is looked up once."""
        whole = {i: self.whole(text) for i, text in enumerate(texts) if self.added.search(text)}
        cuttable = [b"" if i in whole else text.encode() for i, text in enumerate(texts)]
        data = b"".join(cuttable)
        if not data:
            return [whole.get(i, b"") for i in range(len(texts))]
        text_starts = np.cumsum([0, *map(len, cuttable)])
        starts = part_starts(np.frombuffer(data, np.uint8), text_starts)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False)
        found = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(parts.indices)
        _, places, ids = found.buffers()
        at = np.frombuffer(places, np.int64)[np.searchsorted(starts, text_starts)].tolist()
        ids = memoryview(ids)
        return [whole.get(i) or bytes(ids[a:b]) for i, (a, b) in enumerate(pairwise(at))]


def encoded(encoder: UnitEncoder, rows: Iterator[tuple]) -> Iterator[tuple]:
    """(doc_id, ids) for each (doc_id, text), a block of texts at a time."""
    doc_ids, texts, size = [], [], 0
    for doc_id, text in rows:
        doc_ids.append(doc_id)
        texts.append(text or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS:
            yield from zip(doc_ids, encoder.encode(texts), strict=True)
            doc_ids, texts, size = [], [], 0
    yield from zip(doc_ids, encoder.encode(texts), strict=True)


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every row of ``docs`` (doc_id, text) and write the shards below ``path``.

    Documents lie in ascending doc_id order over the whole set, each followed by
    ``end_id``. A null text has no ids but the end. Repeated rows are all written; a
    null doc_id sorts first. Each file holds one shard: whole documents, closed at
    ``shard_tokens`` ids, so memory depends on that size and on the longest document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = UnitEncoder.of(shared.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, start, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> tuple:
            ids = np.frombuffer(b"".join(texts), encoder.dtype)
            matrix = WaveletMatrix.build(ids)
            lengths = [len(t) // encoder.dtype.itemsize for t in texts]
            planes, ones = matrix.planes.tobytes(), matrix.ones.tobytes()
            return part, start, len(ids), doc_ids, lengths, matrix.width, planes, ones

        for doc_id, ids in encoded(encoder, rows):
            texts.append(ids + end)
            doc_ids.append(doc_id)
            size += len(texts[-1]) // encoder.dtype.itemsize
            if size >= shard_tokens:
                yield close()
                start, doc_ids, texts, size = start + size, [], [], 0
        if texts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = map_rows(ordered, shards, SHARD)
    written.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the shard files: doc_id, start (ids of all documents
    before it), n_tokens, and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    schema = ", ".join(f"{name} {kind}" for name, kind in SHARD.items())
    files = spark.read.schema(schema).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row per writing task
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))

    def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, start, n_tokens, doc_ids, lengths, width, planes, ones in rows:
            ids = WaveletMatrix(n_tokens, width, planes, ones).ids()
            at = 0
            for doc_id, length in zip(doc_ids, lengths, strict=True):
                mine = ids[at : at + length].astype("<u4")
                yield part, doc_id, start + at, length, zlib.crc32(mine)
                at += length

    kinds = {"part": "int", "doc_id": "long", "at": "long", "n_tokens": "long", "ids_crc32": "long"}
    found = map_rows(files, documents, kinds)
    return found.join(F.broadcast(offsets), "part").select(  # bounded by the number of writing tasks
        "doc_id", (F.col("at") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
