"""Token ids of a corpus in wavelet matrices: compressed files that answer lookups without decoding.

The documents are sorted by id and cut into shards. A shard is one Parquet
file with one row: its documents' ids and lengths, the distinct token ids in
it, and one bit-plane per bit of a token's rank among those. In each plane
the tokens stand as the plane before left them, those with a 0 first. Counts
of ones at regular steps make rank, and by bisection select, quick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.llm.hashing import steps
from tidyflow.llm.tables import documents, narrow_lookup, save
from tidyflow.llm.tokens import IDS, encoder

SHARD_TOKENS = 1 << 22
#: Bytes of a bit-plane between two stored counts of ones.
COUNT_STEP = 512
SHARD_SCHEMA = (
    "part int, before long, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "alphabet binary, zeros array<long>, planes binary, ones binary"
)


class WaveletMatrix:
    """A sequence of token ids: access, count and find on bit-planes."""

    def __init__(self, length: int, alphabet: np.ndarray, zeros: list[int], planes: np.ndarray, ones: np.ndarray):
        self.length, self.alphabet, self.zeros, self.planes, self.ones = length, alphabet, zeros, planes, ones

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of a non-empty sequence."""
        alphabet = np.flatnonzero(np.bincount(ids)).astype(IDS)
        ranks = np.zeros(int(alphabet[-1]) + 1, np.uint32)
        ranks[alphabet] = np.arange(len(alphabet))
        codes = ranks[ids].astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for bit in reversed(range(int(len(alphabet) - 1).bit_length())):
            one = (codes >> bit) & 1 == 1
            planes.append(plane := np.packbits(one, bitorder="little"))
            edges = np.arange(0, len(plane), COUNT_STEP)
            ones.append(np.concatenate(([0], np.cumsum(np.add.reduceat(np.bitwise_count(plane), edges, dtype=np.uint32)))))
            values, mask = pa.array(codes), pa.array(one)
            low = pc.filter(values, pc.invert(mask)).to_numpy()
            zeros.append(len(low))
            codes = np.concatenate((low, pc.filter(values, mask).to_numpy()))
        shape = (len(zeros), -1)
        return cls(
            len(ids), alphabet, zeros,
            np.array(planes, np.uint8).reshape(shape) if zeros else np.zeros((0, 0), np.uint8),
            np.array(ones, np.uint32).reshape(shape) if zeros else np.zeros((0, 0), np.uint32),
        )

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        codes = np.zeros(self.length, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), self.planes[::-1], strict=True)):
            one = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            earlier = np.empty_like(codes)
            earlier[np.flatnonzero(~one)] = codes[:zeros]
            earlier[np.flatnonzero(one)] = codes[zeros:] | codes.dtype.type(1 << bit)
            codes = earlier
        return self.alphabet[codes]

    def _rank(self, plane: int, at: int) -> int:
        """Ones in the first ``at`` places of a plane."""
        block, byte = at // 8 // COUNT_STEP, at // 8
        full = int(self.ones[plane, block]) + int(np.bitwise_count(self.planes[plane, block * COUNT_STEP : byte]).sum())
        return full + (int(self.planes[plane, byte] & ((1 << at % 8) - 1)).bit_count() if at % 8 else 0)

    def __getitem__(self, at: int) -> int:
        """The token id at one place."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        code = 0
        for plane, zeros in enumerate(self.zeros):
            one = self.planes[plane, at // 8] >> (at % 8) & 1
            ones = self._rank(plane, at)
            at = zeros + ones if one else at - ones
            code = code * 2 + int(one)
        return int(self.alphabet[code])

    def _bits(self, token: int) -> list[int] | None:
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return None
        return [code >> b & 1 for b in reversed(range(len(self.zeros)))]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``stop``."""
        stop = self.length if stop is None else min(stop, self.length)
        if (bits := self._bits(token)) is None:
            return 0
        for plane, one in enumerate(bits):
            a, b = self._rank(plane, start), self._rank(plane, stop)
            start, stop = (self.zeros[plane] + a, self.zeros[plane] + b) if one else (start - a, stop - b)
        return max(0, stop - start)

    def find(self, token: int, k: int) -> int:
        """The place of occurrence number ``k`` of ``token``, from 0; -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        bits, start = self._bits(token), 0
        for plane, one in enumerate(bits):
            ones = self._rank(plane, start)
            start = self.zeros[plane] + ones if one else start - ones
        at = start + k
        for plane, one in reversed(list(enumerate(bits))):
            wanted = at - self.zeros[plane] if one else at
            low, high = 0, self.length
            while high - low > 1:
                middle = (low + high) // 2
                ones = self._rank(plane, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= wanted else (low, middle)
            at = low
        return at


def _shard(part: int, before: int, docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate([ids for _, ids in docs]))
    row = {
        "part": part, "before": before, "doc_ids": [d for d, _ in docs], "lengths": [len(ids) for _, ids in docs],
        "n_tokens": matrix.length, "alphabet": matrix.alphabet.tobytes(), "zeros": matrix.zeros,
        "planes": matrix.planes.tobytes(), "ones": matrix.ones.tobytes(),
    }
    longs = pa.list_(pa.int64())
    kinds = (pa.int32(), pa.int64(), longs, longs, pa.int64(), pa.binary(), longs, pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))


def write_token_shards(
    df: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path``, in the order of the ids.

    A shard ends with the document that brings it to ``shard_tokens``. Null
    text gives ``end_id`` alone; null ids come first; rows with one id stay
    together. An empty table writes no shard.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, docs = TaskContext.get().partitionId(), 0, 0, []
        end = np.array([end_id], IDS)
        for batch in batches:
            for step in steps(batch, most=8 << 20):
                ids, first = encoder(tokenizer_path).encode(step.column("text"))
                for doc, a, b in zip(step.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    docs.append((doc, np.append(ids[a:b], end)))
                    held += b - a + 1
                    if held >= shard_tokens:
                        yield _shard(part, before, docs)
                        before, held, docs = before + held, 0, []
        if docs:
            yield _shard(part, before, docs)

    texts = documents(df, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(encode, SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def matrix_of(row: dict) -> WaveletMatrix:
    """The matrix in one row of the shard files."""
    planes, ones = np.frombuffer(row["planes"], np.uint8), np.frombuffer(row["ones"], np.uint32)
    levels = len(row["zeros"])
    return WaveletMatrix(
        row["n_tokens"], np.frombuffer(row["alphabet"], IDS), row["zeros"],
        planes.reshape(levels, -1) if levels else planes.reshape(0, 0), ones.reshape(levels, -1) if levels else ones.reshape(0, 0),
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards under ``path``.

    Returns ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = save(parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset")), "token-offsets")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                places = np.append(0, ends * IDS.itemsize)
                ids = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(places), pa.py_buffer(matrix_of(row).ids())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["offset"] + row["before"] + ends - lengths),
                        pa.array(lengths),
                        ids.cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return shards.join(narrow_lookup(offsets), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
