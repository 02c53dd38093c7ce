"""Hard negatives: rows of another label that score a little below an anchor's best matches.

Anchors are a stated part of the rows and are held against all of them, block by block: a task keeps some
thousand rows and streams the anchors past them. It passes on only what can still be in the result, which
is each anchor's best rows of its own label and, in a second pass, the best other rows that fit below each of
those. These pairs are shuffled with a secondary sort: partitioned by anchor, and sorted within a partition by
anchor, descending score and id. One pass over the sorted rows then opens a window at each positive and gives
out negatives as they come, so no anchor's rows are ever held together.

A score is the inner product of vectors whose components were scaled and rounded down, hence exact. Rows with a
null id, label or vector, or with a null or non-finite component, take no part. Of rows with one id, the smallest by
label and vector does. Vectors are compared with those of their own length only. Ties go to the smaller id. Scaled
components end at +-2**62, and sums beyond 64 bits wrap around. Anchors without positives, and empty tables, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import prepare, stream_rows
from ledgerstar.session import run_folder

ROW_BLOCK = 4096
ANCHOR_BLOCK = 256
SCALE = 256
PAIR = "anchor_id long, negative boolean, other_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrices(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of each vector length in order of their ids, and their scaled vectors."""
    lengths = rows.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        some = rows.filter(pa.array(lengths == length)).sort_by("vec_id").combine_chunks()
        values = some.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield some, np.clip(np.floor(SCALE * values), -2.0**62, 2.0**62).reshape(len(some), length)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where no sum can leave its 53 bits."""
    if anchors.shape[1] * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) < 2**53:
        return anchors @ rows.T
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _leading(scores: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the first ``k`` valid scores of each line, greatest first, then by column."""
    if scores.shape[1] > k:
        least = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
        held = np.where(valid, scores, least)
        valid = valid & (held >= np.partition(held, -k, axis=1)[:, -k:][:, :1])
    line, column = np.nonzero(valid)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    kept = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[kept], column[kept]


def _bounds(score: int, low: int, high: int) -> tuple[int, int]:
    """Least and greatest score of a negative, from ``low`` to ``high`` per cent of the positive's."""
    return -(-low * score // 100), high * score // 100


def _block_pairs(rows: pa.Table, anchors: str, positives: int, negatives: int, shares: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    for some, matrix in _matrices(rows):
        ids, labels = some.column("vec_id").to_numpy(), some.column("label").to_numpy()
        for batch in stream_rows(anchors, ANCHOR_BLOCK):
            for group, vectors in _matrices(pa.Table.from_batches([batch])):
                if vectors.shape[1] != matrix.shape[1]:
                    continue
                own, scores = group.column("vec_id").to_numpy(), _scores(vectors, matrix)
                alike = group.column("label").to_numpy()[:, None] == labels
                if shares is None:
                    line, column = _leading(scores, alike & (own[:, None] != ids), positives)
                else:
                    limits = np.full((2, positives, len(own)), [[[1]], [[0]]], dtype=np.int64)
                    for i, found in enumerate(group.column("scores").to_pylist()):
                        for j, score in enumerate(found):
                            limits[:, j, i] = _bounds(score, *shares)
                    places = [np.ravel_multi_index(_leading(scores, ~alike & (scores >= low[:, None]) & (scores <= high[:, None]), negatives), scores.shape)
                              for low, high in zip(*limits)]
                    line, column = np.unravel_index(np.unique(np.concatenate(places)), scores.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[line]), pa.array(np.full(len(line), shares is not None)), pa.array(ids[column]),
                     pa.array(scores[line, column].astype(np.int64))], names=["anchor_id", "negative", "other_id", "score"])


def _pairs(*settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) >= ROW_BLOCK:
                yield from _block_pairs(pa.Table.from_batches(held), *settings)
                held = []
        if held:
            yield from _block_pairs(pa.Table.from_batches(held), *settings)
    return run


def _triples(negatives: int, shares: tuple[int, int]):
    """Over pairs in order: open a window at each positive, and give out the next negatives that fall in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, negative, other, score in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([other, score, *_bounds(score, *shares), 0])
                    continue
                for window in windows:
                    positive, its_score, low, high, given = window
                    if low <= score <= high and given < negatives:
                        window[4] += 1
                        found.append((anchor, positive, given + 1, other, its_score, score))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=[c.split()[0] for c in RESULT.split(", ")])
    return run


def hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3,
                   shares: tuple[int, int] = (50, 95)) -> DataFrame:
    """``vectors``: (vec_id, label, vector). Rows whose id is divisible by ``anchor_every`` are anchors. Returns per anchor
    and positive up to ``negatives`` rows: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score, the negative scoring ``shares[0]`` to ``shares[1]`` per cent of the positive."""
    spark = vectors.sparkSession
    prepare(spark)
    folder = run_folder(spark, "hard-negatives")
    sound = "vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    # As many files as partitions, so that many tasks can share the work on a small table.
    (vectors.selectExpr("cast(vec_id as long) vec_id", "cast(label as long) label", "cast(vector as array<double>) vector").filter(sound)
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "vec_id")
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").write.parquet(f"{folder}/rows"))
    rows = spark.read.schema("vec_id long, label long, vector array<double>").parquet(f"{folder}/rows")
    anchors = rows.filter(F.col("vec_id") % anchor_every == 0)
    anchors.write.parquet(f"{folder}/anchors")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    (rows.mapInArrow(_pairs(f"{folder}/anchors", positives, negatives, None), PAIR)
         .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).drop("place").write.parquet(f"{folder}/positives"))
    matches = spark.read.schema(PAIR).parquet(f"{folder}/positives")
    scores = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    anchors.join(scores, "vec_id").write.parquet(f"{folder}/matched")
    return (rows.mapInArrow(_pairs(f"{folder}/matched", positives, negatives, shares), PAIR).unionByName(matches)
                .withColumn("down", -F.col("score"))
                .repartition("anchor_id").sortWithinPartitions("anchor_id", "down", "negative", "other_id").drop("down")
                .mapInArrow(_triples(negatives, shares), RESULT))
