"""Near copies among embeddings, found by binary codes of randomly rotated vectors.

The signs of a rotated vector are its code: a corner of the cube that lies
near it. How near, as the cosine between both, is stored as the code's
correction factor. The inner product of a code with another vector, divided
by that factor, estimates the inner product of both vectors without bias, and
the factor also bounds the error. So most pairs are ruled out by their codes;
the others are computed exactly in double precision.

Only vectors that share the signs of a few further random directions are
compared at all. The number of directions grows with the table, so that these
buckets stay small, and so does the number of times that this is repeated,
with other directions, so that few near pairs are never in one bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tidyflow.llm.components import connected_components
from tidyflow.llm.tables import narrow_lookup, save

COSINE = 0.95
#: The share of pairs just at the least cosine that meet in a bucket.
RECALL = 0.97
#: Vectors in a bucket on average, and in one part of a larger bucket.
BUCKET, PART = 512, 1024
#: Standard errors of an estimate that the true value may lie away from it.
CONFIDENCE = 4.0
ROWS_AT_ONCE = 256


@lru_cache(maxsize=64)
def directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """``count`` random directions as columns, at right angles to each other as far as the dimensions go."""
    chance = np.random.default_rng((seed, dimensions))
    turns = [np.linalg.qr(chance.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-count // dimensions))]
    return np.hstack(turns)[:, :count]


def coded(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each vector of length 1, as signs, and its correction factor."""
    turned = units @ directions(units.shape[1], units.shape[1], 1)
    return turned >= 0, np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of the coded vectors with ``units``, and the error to expect for each code."""
    n = units.shape[1]
    turned = units @ directions(n, n, 1)
    found = (2.0 * codes - 1) @ turned.T / (math.sqrt(n) * factors[:, None])
    return found, np.sqrt(np.maximum(0, 1 - factors**2) / max(1, n - 1)) / factors


@dataclass(frozen=True)
class Buckets:
    """How often vectors are dealt to buckets, and by how many directions."""

    repeats: int
    bits: int

    @classmethod
    def of(cls, vectors: int, cosine: float, size: int = BUCKET) -> Buckets:
        bits = max(0, math.ceil(math.log2(max(1, vectors) / size)))
        together = (1 - math.acos(cosine) / math.pi) ** bits
        return cls(1 if together == 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - together)), bits)

    def keys(self, units: np.ndarray) -> np.ndarray:
        """The bucket of each vector, for each repeat."""
        if not self.bits:
            return np.zeros((len(units), self.repeats), np.int64)
        signs = units @ directions(units.shape[1], self.repeats * self.bits, 2) >= 0
        return signs.reshape(len(units), self.repeats, self.bits) @ (1 << np.arange(self.bits))


def _units(column: pa.Array, kind: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(column.to_pylist()), kind).astype(float).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # else very long ones overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pairs(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) of all pairs i < j with at least that ``cosine``, some rows at a time."""
    for at in range(0, len(units), ROWS_AT_ONCE):
        own = slice(at, at + ROWS_AT_ONCE)
        estimate, error = estimates(codes[own], factors[own], units[at:])
        possible = estimate + CONFIDENCE * error[:, None] >= cosine - 1e-9
        possible &= np.arange(len(possible))[:, None] < np.arange(possible.shape[1])
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        exact = units[at + rows] @ units[at + columns].T
        i, j = np.nonzero((exact >= cosine) & possible[np.ix_(rows, columns)])
        yield at + rows[i], at + columns[j]


def _roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first one that the links reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _encoded(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, str]:
    """(vec_id, same, dimensions, vector, code, factor) of all rows, saved; vectors that can't link have nulls."""
    element = df.schema[vector_col].dataType
    single = isinstance(element, ArrayType) and isinstance(element.elementType, FloatType)
    kind, sql_kind = ("<f4", "float") if single else ("<f8", "double")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                values = vector.values.to_numpy(zero_copy_only=False).astype(kind) if vector.is_valid else np.zeros(0, kind)
                usable = len(values) and np.isfinite(values).all() and values.any()
                rows.append((vec_id, len(values), values.tobytes()) if usable else (vec_id, None, None))
            table = pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)], names=["vec_id", "dimensions", "vector"])
            for dimensions in set(table["dimensions"].to_pylist()):
                own = table.filter(pc.equal(table["dimensions"], dimensions) if dimensions else pc.is_null(table["dimensions"])).combine_chunks().to_batches()[0]
                same = code = factor = pa.nulls(len(own))
                if dimensions:
                    signs, factors = coded(_units(own.column("vector"), kind))
                    same = [hashlib.blake2b(v, digest_size=16).digest() for v in own.column("vector").to_pylist()]
                    code, factor = [np.packbits(s).tobytes() for s in signs], factors
                yield pa.RecordBatch.from_arrays(
                    [own.column("vec_id"), pa.array(same, pa.binary()), *own.columns[1:], pa.array(code, pa.binary()), pa.array(factor, pa.float64())],
                    names=["vec_id", "same", "dimensions", "vector", "code", "factor"],
                )

    vectors = df.select(df[id_col].cast("long").alias("vec_id"), df[vector_col].cast(f"array<{sql_kind}>").alias("vector"))
    schema = "vec_id long, same binary, dimensions int, vector binary, code binary, factor double"
    return save(vectors.mapInArrow(encode, schema), "vector-codes"), kind


def _dealt(distinct: DataFrame, buckets: Buckets, kind: str, part_size: int) -> DataFrame:
    """Every vector once for each of its buckets; the parts of a large bucket are paired, so it comes once for each other part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in set(batch.column("dimensions").to_pylist()):
                own = batch.filter(pc.equal(batch.column("dimensions"), dimensions))
                keys = pa.array(list(buckets.keys(_units(own.column("vector"), kind))), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([own.column("node"), keys], names=["node", "keys"])

    keys = save(distinct.select("node", "dimensions", "vector").mapInArrow(deal, "node long, keys array<bigint>"), "vector-buckets")
    placed = distinct.join(keys, "node").select("*", F.posexplode("keys").alias("repeat", "key"))
    bucket = ["dimensions", "repeat", "key"]
    sizes = distinct.select("node", "dimensions").join(keys, "node").select("dimensions", F.posexplode("keys").alias("repeat", "key")).groupBy(*bucket).count()
    large = save(sizes.where(F.col("count") > part_size).select(*bucket, F.ceil(F.col("count") / part_size).alias("parts")), "large-buckets")
    parted = placed.join(narrow_lookup(large), bucket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    paired = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return paired.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def link_near_vectors(
    df: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", bucket_size: int = BUCKET, part_size: int = PART
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and give each the smallest id that its links reach.

    Returns one row per vector: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` and ``kept`` (the two ids are equal). No pair
    below ``cosine`` is linked, and of those just at it some 3 % are missed,
    of closer ones fewer. Vectors that are null, empty or zero or hold a null
    or a value that isn't finite link with nothing, nor do vectors of
    different lengths. Equal vectors count as often as they occur but are
    compared once. Rows without an id can link others. An empty table gives
    an empty result.
    """
    encoded, kind = _encoded(df, id_col, vector_col)
    whole = ["dimensions", "vector", "code", "factor"]
    distinct = save(
        encoded.where("same is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in whole))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    buckets = Buckets.of(distinct.count(), cosine, bucket_size)

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        units = _units(cell["vector"], kind)
        codes = np.unpackbits(np.frombuffer(b"".join(cell["code"].to_pylist()), np.uint8).reshape(len(units), -1), axis=1)[:, : units.shape[1]]
        node, copies, part = (cell[c].to_numpy() for c in ("node", "copies", "part"))
        repeat, crossed = cell["repeat"][0].as_py(), cell["low"][0] != cell["high"][0]
        earlier = np.array(cell["keys"].to_pylist())[:, :repeat]
        n_links, links = np.zeros(len(units), np.int64), []
        for i, j in near_pairs(units, codes, cell["factor"].to_numpy(), cosine):
            new = ~(earlier[i] == earlier[j]).any(axis=1)  # else an earlier repeat has linked them
            if crossed:
                new &= part[i] != part[j]
            i, j = i[new], j[new]
            np.add.at(n_links, i, copies[j])
            np.add.at(n_links, j, copies[i])
            links.append((i, j))
        root = _roots(*(np.concatenate(x) for x in zip(*links, strict=True)), len(units))
        found = n_links > 0
        return pa.table({"node": node[found], "root": node[root[found]], "n_links": n_links[found]})

    cells = _dealt(distinct, buckets, kind, part_size).groupBy("dimensions", "repeat", "key", "low", "high")
    links = save(cells.applyInArrow(link, "node long, root long, n_links long"), "vector-links")
    reached = connected_components(links.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    direct = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct.select("node", "same", "first_id", "copies").join(direct, "node", "left").join(reached, "node", "left")
    nodes = save(nodes.withColumn("component", F.coalesce("component", "node")), "linked-vectors")
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = nodes.join(smallest, "component").select(
        "same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return encoded.select("vec_id", "same").join(answer, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
