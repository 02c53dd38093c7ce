"""Near-duplicate embeddings: rotated binary codes choose which pairs are computed exactly.

Unit vectors are turned by random rotations and reduced to the signs of their
components. With one stored correction factor per vector, the signs give an
unbiased estimate of its inner product with another vector and a confidence
bound; only pairs whose bound reaches the threshold are computed in double precision.

Which vectors are compared at all is decided by bands of the same sign bits: linked
vectors agree in at least one of the bands but for a chance of ``miss``
at the threshold itself, less above it. Longer codes on larger tables keep the groups
small. A large group is cut into tiles, and pairs of tiles are tasks of their
own; they return numbers of links and spanning links, never pairs. A pair that agrees
in several bands counts in the first only.

Vectors that are null, empty, zero, of another length than most, or that hold null or
non-finite components link with nothing. Equal vectors are compared once. Rows
with a null id are left out; repeated rows count once. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import prepare
from ledgerstar.operators.graph import edge_components

TILE = 1024
#: Standard errors of the estimate that a pair may be off before it is dropped unseen.
SURE = 6.0
BANDED = "band long, code long, first long, copies long, vector binary, codes binary, signs binary, factor double"


def rotation(dim: int, number: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    q, r = np.linalg.qr(np.random.default_rng([dim, number]).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def band_plan(rows: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits of a band, and bands, for a table of so many vectors."""
    bits = max(6, math.ceil(math.log2(max(rows, 1) / 128 + 1)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-agree))


def _encode(dim: int, bits: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = np.concatenate([rotation(dim, i) for i in range(-(-bits * bands // dim))], axis=1)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
                unit = x / np.abs(x).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                turned = unit @ turns
                signs = turned[:, :dim] > 0
                factor = np.abs(turned[:, :dim]).sum(axis=1) / math.sqrt(dim)
                codes = (turned[:, :bits * bands] > 0).reshape(-1, bands, bits) @ (1 << np.arange(bits, dtype=np.int64))
                rows = [pa.array([r.tobytes() for r in a], pa.binary()) for a in (x, codes.astype("<i8"), np.packbits(signs, axis=1))]
                every = pa.array(np.repeat(np.arange(len(x)), bands))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(bands), len(x))), pa.array(codes.ravel()),
                     *(c.take(every) for c in (part.column(0), part.column(1), *rows, pa.array(factor)))],
                    names=[c.split()[0] for c in BANDED.split(", ")])
    return run


def _spanning(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each member's group under the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(dim: int, threshold: float):
    def unpack(table: pa.Table) -> tuple:
        raw = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(table.num_rows, -1)
        x = raw("vector", np.float64)
        unit = x / np.abs(x).max(axis=1, keepdims=True)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        signs = np.unpackbits(raw("signs", np.uint8), axis=1)[:, :dim] * 2.0 - 1
        return unit, raw("codes", "<i8"), signs, table.column("factor").to_numpy(), table.column("copies").to_numpy()

    def run(table: pa.Table) -> pa.Table:
        band = table.column("band")[0].as_py()
        low, high = table.column("tile_a")[0].as_py(), table.column("tile_b")[0].as_py()
        own = table.column("tile").to_numpy()
        unit, codes, signs, factor, copies = unpack(table)
        first = table.column("first").to_numpy()
        turned = (unit @ rotation(dim, 0)).astype(np.float32)
        signs = (signs / math.sqrt(dim)).astype(np.float32)
        slack = SURE * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(max(1, dim - 1))
        left = np.flatnonzero(own == low)
        right = left if low == high else np.flatnonzero(own == high)
        links, found_a, found_b = np.zeros(len(first), np.int64), [], []
        for at in range(0, len(left), 512):
            rows = left[at:at + 512]
            estimate = turned[rows] @ signs[right].T / factor[right] + slack[right]
            i, j = np.nonzero(estimate >= threshold)
            a, b = rows[i], right[j]
            keep = (a < b) if low == high else np.ones(len(a), dtype=bool)
            a, b = a[keep], b[keep]
            for cut in range(0, len(a), 1 << 16):
                x, y = a[cut:cut + (1 << 16)], b[cut:cut + (1 << 16)]
                good = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                x, y = x[good], y[good]
                earlier = (codes[x, :band] == codes[y, :band]).any(axis=1)
                x, y = x[~earlier], y[~earlier]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                found_a.append(x)
                found_b.append(y)
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
        root = _spanning(len(first), a, b)
        hit = np.flatnonzero(links)
        return pa.table({"first": first[hit], "links": links[hit], "root": first[root[hit]]})
    return run


def vector_groups(vectors: DataFrame, threshold: float = 0.95, miss: float = 1e-5) -> DataFrame:
    """``vectors``: (vec_id, embedding). Returns per vector vec_id, n_links (other vectors with at least
    that cosine), component_id (smallest id reachable by links) and kept (whether it is that one)."""
    spark = vectors.sparkSession
    prepare(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter("vec_id is not null").distinct()
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    dim = usual["n"] if usual else 1
    sound = F.expr(f"size(embedding) = {dim} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
                   "and exists(embedding, x -> x <> 0)")
    # One row per distinct vector, known by its smallest id.
    valid = vectors.withColumn("embedding", F.when(sound, F.col("embedding")))
    classes = valid.filter("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    bits, bands = band_plan(classes.count(), threshold, miss)
    banded = (classes.select("first", "copies", "embedding").repartition(parts)
                     .mapInArrow(_encode(dim, bits, bands), BANDED).checkpoint())
    groups = banded.groupBy("band", "code").count().filter("count > 1").withColumn("tiles", F.ceil(F.col("count") / TILE))
    tiled = (banded.join(groups.drop("count"), ["band", "code"])
                   .withColumn("tile", F.pmod(F.xxhash64("first"), F.col("tiles")))
                   .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
                   .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other")))
    found = (tiled.groupBy("band", "code", "tile_a", "tile_b")
                  .applyInArrow(_compare(dim, threshold), "first long, links long, root long").checkpoint())
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    joined = edge_components(found, "first", "root").withColumnRenamed("node", "first")
    result = classes.join(links, "first", "left").join(joined, "first", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component"))
    return (valid.join(result, "embedding", "left")
                 .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id"))
                 .withColumn("kept", F.col("vec_id") == F.col("component_id")))
