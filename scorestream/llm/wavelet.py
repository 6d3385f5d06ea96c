"""Token ids in shard files that answer queries without being unpacked.

A shard file holds the ids of whole documents as a wavelet matrix: one bit-plane per
bit of an id, from the highest, where each plane orders the tokens by the bits before
it.  Planes are stored in blocks with their counts of ones, so a rank takes one block,
and the matrix gives the token at any place, how often a token occurs up to a place, and
where its n-th occurrence stands, from a few blocks of the file.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestream.llm.common import staged
from scorestream.llm.files import open_output, open_random
from scorestream.llm.tokens import slices, text_encoder
from scorestream.session import scratch_dir

MAGIC = b"WAVELET2"
_BYTES = 1 << 13  # of a plane in each block
_BITS = 8 * _BYTES


class WaveletMatrix:
    """Bit-planes over ``size`` tokens, in blocks that are fetched as they are needed.

    ``ones`` counts the ones of each plane's blocks; ``block(plane, n)`` gives the packed
    bits of one.
    """

    def __init__(self, size: int, ones: list[list[int]], block: Callable[[int, int], np.ndarray]):
        self.size, self.block = size, block
        self.before = [np.cumsum([0, *counts]) for counts in ones]
        self.zeros = [size - int(counts[-1]) for counts in self.before]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of ``ids``, in as many planes as the largest id needs."""
        planes, width = [], max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for bit in reversed(range(width)):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate((np.compress(~ones, ids), np.compress(ones, ids)))
        block = lambda plane, n: planes[plane][n * _BYTES : (n + 1) * _BYTES]
        blocks = range(-(-len(ids) // _BITS))
        return cls(len(ids), [[int(np.bitwise_count(block(p, n)).sum()) for n in blocks] for p in range(width)], block)

    def _ones(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, rest = divmod(place, _BITS)
        count = int(self.before[plane][block])
        if rest:
            bits = self.block(plane, block)
            count += int(np.bitwise_count(bits[: rest // 8]).sum())
            count += (int(bits[rest // 8]) >> (8 - rest % 8)).bit_count() if rest % 8 else 0
        return count

    def access(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(f"no token at {place}")
        token = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, place)
            one = self._ones(plane, place + 1) - ones
            place = zeros + ones if one else place - ones
            token = token << 1 | one
        return token

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        start = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            one = token >> (len(self.zeros) - 1 - plane) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end`` (in the whole shard by default)."""
        start, end = self._span(token, self.size if end is None else end)
        return end - start

    def select(self, token: int, n: int) -> int:
        """The place of occurrence ``n`` (from 0) of ``token``."""
        start, end = self._span(token, self.size)
        if not 0 <= n < end - start:
            raise IndexError(f"token {token} has no occurrence {n}")
        place = start + n
        for plane in reversed(range(len(self.zeros))):
            one = place >= self.zeros[plane]
            wanted, counts = place, self.before[plane]
            if one:
                wanted -= self.zeros[plane]
            else:
                counts = np.minimum(np.arange(len(counts)) * _BITS, self.size) - counts
            block = int(np.searchsorted(counts, wanted, side="right")) - 1
            bits = np.unpackbits(self.block(plane, block))
            place = block * _BITS + int(np.flatnonzero(bits == one)[wanted - counts[block]])
        return place

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt plane by plane from the last one."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(range(len(self.zeros)))):
            above, zeros, ones_before = np.empty_like(ids), self.zeros[plane], self.before[plane]
            top = ids[zeros:] | ids.dtype.type(1 << bit)
            for block in range(len(ones_before) - 1):
                part = above[block * _BITS : (block + 1) * _BITS]
                ones = np.unpackbits(self.block(plane, block), count=len(part)).view(bool)
                first, last = int(ones_before[block]), int(ones_before[block + 1])
                start = block * _BITS - first
                part[np.flatnonzero(ones)] = top[first:last]
                part[np.flatnonzero(~ones)] = ids[start : start + len(part) - (last - first)]
            ids = above
        return ids.astype("<u4")


def write_shard(path: str, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    """One file: a header, then each plane in blocks that are compressed apart.

    The header holds the documents and their lengths, and each block's ones and size.
    """
    matrix, packer = WaveletMatrix.of(ids), zstandard.ZstdCompressor(level=1)
    ones = [np.diff(before).tolist() for before in matrix.before]
    blocks = [[packer.compress(matrix.block(plane, n).tobytes()) for n in range(len(counts))] for plane, counts in enumerate(ones)]
    facts = {"tokens": matrix.size, "ones": ones, "sizes": [list(map(len, b)) for b in blocks], "doc_ids": doc_ids, "lengths": lengths}
    header = packer.compress(json.dumps(facts).encode())
    with open_output(path) as file:
        file.write(b"".join((MAGIC, len(header).to_bytes(8, "little"), header, *chain.from_iterable(blocks))))


def read_shard(path: str, whole: bool = False) -> tuple[list[int | None], list[int], WaveletMatrix]:
    """The document ids, their numbers of tokens, and the matrix of all their ids.

    Only the header is read at once; a lookup then reads the few blocks that it touches.
    With ``whole`` the file is read in one go, for those who want all tokens.
    """
    file = open_random(path)
    if whole:
        file = pa.BufferReader(file.read())
    start = len(MAGIC) + 8
    opening = file.read_at(start, 0)
    if opening[: len(MAGIC)] != MAGIC:
        raise ValueError(f"not a token shard: {path}")
    size, unpacker = int.from_bytes(opening[len(MAGIC) :], "little"), zstandard.ZstdDecompressor()
    header = json.loads(unpacker.decompress(file.read_at(size, start)))
    ends = start + size + np.cumsum(header["sizes"], dtype=np.int64).reshape(len(header["sizes"]), -1)

    @functools.lru_cache(maxsize=256)
    def block(plane: int, n: int) -> np.ndarray:
        length = header["sizes"][plane][n]
        return np.frombuffer(unpacker.decompress(file.read_at(length, int(ends[plane][n]) - length)), dtype=np.uint8)

    return header["doc_ids"], header["lengths"], WaveletMatrix(header["tokens"], header["ones"], block)


def write_token_shards(
    docs: DataFrame,
    vocabulary: str,
    folder: str | None = None,
    end_id: int = 2,
    shard_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Writes all documents in ascending order of id and returns the list of shard files.

    Each text's ids are followed by ``end_id``; a null text has only that.  A shard ends
    with the document that takes it to ``shard_tokens``.  Result: ``path, n_tokens, start``,
    where ``start`` counts the tokens of all shards before.  Files are named anew on every
    attempt of a task, and only those of completed tasks are listed.
    """
    folder = folder or scratch_dir(docs.sparkSession, "token-shards")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(vocabulary), TaskContext.get().partitionId()
        names, lengths, held, shards, total = [], [], [], 0, 0

        def closed() -> pa.RecordBatch:
            path = f"{folder}/{task:06d}-{shards:06d}-{uuid4().hex}.wavelet"
            write_shard(path, names, lengths, np.concatenate(held))
            columns = {"task": [task], "shard": [shards], "path": [path], "n_tokens": [sum(lengths)]}
            return pa.RecordBatch.from_pydict(columns, schema=pa.schema([("task", pa.int64()), ("shard", pa.int64()), ("path", pa.string()), ("n_tokens", pa.int64())]))

        for part in slices(batches):
            for doc_id, ids in zip(part["id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id))
                names.append(doc_id), lengths.append(len(ids)), held.append(ids)
                total += len(ids)
                if total >= shard_tokens:
                    yield closed()
                    names, lengths, held, shards, total = [], [], [], shards + 1, 0
        if names:
            yield closed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    shards = staged(ordered.mapInArrow(written, "task long, shard long, path string, n_tokens long"), "token-shard-list")
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return shards.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the listed shard files."""
    kinds = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, lengths, matrix = read_shard(row["path"], whole=True)
                ids, ends = matrix.tokens(), np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end].tobytes()) for n, end in zip(lengths, ends.tolist())]
                columns = (names, row["start"] + ends - lengths, lengths, sums)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.types)], schema=kinds)

    listed = staged(shards, "token-shard-starts")
    spread = listed.repartition(min(max(1, listed.count()), 10_000), "path")
    return spread.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
