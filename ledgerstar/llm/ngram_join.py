"""Exact Jaccard join of documents on word n-grams, with token-combination prefixes.

Two documents link when their sets of word n-grams overlap by the threshold.
Sets are put in one order, rare n-grams first. Linked sets share at least one
n-gram among the first ``size - threshold * size + 1`` of each, so rare n-grams
in that prefix are indexed alone. A document whose prefix reaches into the
frequent n-grams (boilerplate seen in many documents) extends it, deals them
into small classes and indexes pairs from one class: the extension is longer than
the number of classes, so two linked documents must share a pair in one of them.

Candidates are checked exactly, in two rounds: first every document of a bucket
against the bucket's first, which joins large groups of near copies with few
checks, then the pairs of a bucket that are still in different groups. No pair
within a joined group is formed again, and no bucket is cut off.

Which n-grams count as frequent only orders the sets; any choice gives the same
result. Null or blank texts have no n-grams and link with nothing. Fewer words than
``n`` count as one n-gram. Rows with a repeated doc id count as one document with the
larger set. An empty table gives an empty result; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import prepare
from ledgerstar.llm.text_arrays import Texts, mix, ngrams, owners, span_hashes, text_slices
from ledgerstar.operators.graph import edge_components
from ledgerstar.session import run_folder

#: N-grams held as frequent at most (8 bytes each, sent to every task), and the count in one batch that puts one up for it.
FREQUENT, NOTABLE = 100_000, 4
INDEX = "token long, doc_id long, size long, after long"
#: Documents to fetch for checking whose ids may be sent to every task (16 bytes each); beyond that they are joined by a shuffle.
FETCHED = 1_000_000
#: Each set also has a bitmap of 64 bits times this, a bit telling whether an odd number of its n-grams fall on it.
MARKS = [f"mark_{i}" for i in range(8)]
SUMS = ", ".join(f"{c} long" for c in ("doc_id", "size", "sum_a", "sum_b", "token", "seen", *MARKS))


def _sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, sorted within the text, and where each text's begin."""
    words, firsts = texts.word_hashes(lower=True)
    starts, grams = ngrams(words, firsts, n)
    owner = owners(firsts)[starts]
    count = np.diff(firsts)
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        place = np.searchsorted(owner, short)
        grams = np.insert(grams, place, span_hashes(words, firsts[short], firsts[short + 1]))
        owner = np.insert(owner, place, short)
    at = np.searchsorted(owner, np.arange(len(count) + 1)).tolist()
    for a, b in zip(at, at[1:]):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(count) + 1))


def _doc_sums(n: int):
    """Per document the size of its set and two sums that equal sets share; and n-grams seen often in one batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for row, end, texts in text_slices(batch.column(1)):
                grams, at = _sets(texts, n)
                sums = [np.append(0, np.cumsum(x)).astype(np.uint64) for x in (grams, mix(grams))]
                rows = end - row
                yield _batch(batch.column(0).slice(row, rows), np.diff(at), *((s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums),
                             None, None, *_marks(grams, at))
                seen.append(grams)
            if seen:
                found, count = np.unique(np.concatenate(seen), return_counts=True)
                found, count = found[count >= NOTABLE], count[count >= NOTABLE]
                yield _batch(None, None, None, None, found.view(np.int64), count, *[None] * len(MARKS))
    return run


def _batch(*columns) -> pa.RecordBatch:
    rows = next(len(c) for c in columns if c is not None)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(rows, pa.int64()) if c is None else c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
        names=["doc_id", "size", "sum_a", "sum_b", "token", "seen", *MARKS])


def _marks(grams: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The bitmaps of all sets, 64 bits at a time."""
    place = mix(grams)
    bit, word = np.uint64(1) << (place & np.uint64(63)), (place >> np.uint64(6)) % np.uint64(len(MARKS))
    found = []
    for i in range(len(MARKS)):
        upto = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.where(word == i, bit, np.uint64(0))))
        found.append((upto[at[1:]] ^ upto[at[:-1]]).view(np.int64))
    return found


def _prefix_keys(grams: np.ndarray, is_frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one sorted set."""
    size = len(grams)
    spare = size - -(-percent * size // 100)
    order = np.argsort(is_frequent, kind="stable")
    first = order[:spare + 1]
    keys = grams[first[~is_frequent[first]]]
    if not is_frequent[first].any():
        return keys
    pairs = []
    # Size levels grow by the largest ratio of linked sets, so these are in the same or in neighbouring levels.
    growth = max(100 / percent, 1.01)
    level = int(np.log(size) / np.log(growth) + 1e-9)
    for at in (level, level + 1):
        classes = int((1 - 1 / growth) / 2 * growth ** (at + 1))
        if not classes:
            pairs.append(mix(grams[first[is_frequent[first]]] + np.uint64(at)))
            continue
        longer = order[:spare + 1 + classes]
        held = grams[longer[is_frequent[longer]]]
        kind = mix(held + np.uint64(77)) % np.uint64(classes)
        by = np.lexsort((held, kind))
        held, kind = held[by], kind[by]
        for gap in range(1, len(held)):
            same = kind[gap:] == kind[:-gap]
            if not same.any():
                break
            pairs.append(mix(held[:-gap][same] * np.uint64(3) + mix(held[gap:][same]) + np.uint64(at)))
    return np.unique(np.concatenate([keys, *pairs]))


def _index_rows(n: int, percent: int, frequent):
    """Index keys of every document, with how many n-grams it may share with another beyond the keys they share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.frombuffer(frequent.value, np.uint64)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, texts in text_slices(batch.column(1)):
                grams, at = _sets(texts, n)
                size = np.diff(at)
                if len(common):
                    place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                    known = common[place] == grams
                else:
                    known = np.zeros(len(grams), dtype=bool)
                spare = size - -(-percent * size // 100)
                rare = np.append(0, np.cumsum(~known))
                n_rare = rare[at[1:]] - rare[at[:-1]]
                # Prefixes within the rare n-grams are cut out for all texts at once, the others one by one.
                rank = rare[:-1] - np.repeat(rare[at[:-1]], size)
                plain = np.repeat(n_rare > spare, size) & ~known & (rank <= np.repeat(spare, size))
                tokens, owner = [grams[plain]], [np.repeat(np.arange(end - row), size)[plain]]
                after = np.where(n_rare > spare, size - spare - 1, size * 2)
                for i in np.flatnonzero((n_rare <= spare) & (size > 0)):
                    keys = _prefix_keys(grams[at[i]:at[i + 1]], known[at[i]:at[i + 1]], percent)
                    tokens.append(keys)
                    owner.append(np.full(len(keys), i))
                owner = np.concatenate(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(ids[row:end][owner]), pa.array(size[owner]),
                     pa.array(after[owner])], names=["token", "doc_id", "size", "after"])
    return run


def _set_rows(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                grams, at = _sets(texts, n)
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], names=["doc_id", "grams"])
    return run


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of documents that link."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    if wanted.count() <= FETCHED:
        wanted = F.broadcast(wanted)
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_set_rows(n), "doc_id long, grams array<long>")
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b")
                 .join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.filter(100 * shared >= percent * (F.size("grams_a") + F.size("grams_b") - shared)).select("a", "b")


def ngram_join(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs``: (doc_id, text). Returns per document doc_id, n_shingles (size of its set),
    component_id (smallest doc id reachable by links, itself included)."""
    spark = docs.sparkSession
    prepare(spark)
    folder = run_folder(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    docs.mapInArrow(_doc_sums(n), SUMS).write.parquet(f"{folder}/sums")
    sums = spark.read.schema(SUMS).parquet(f"{folder}/sums")
    frequent = (sums.filter("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
                    .orderBy(F.desc("seen"), "token").limit(FREQUENT).toPandas()["token"].to_numpy(np.int64))
    common = spark.sparkContext.broadcast(np.sort(frequent.view(np.uint64)).tobytes())

    # Equal sets are one class, known by its smallest document.
    sized = sums.filter("token is null").groupBy("doc_id").agg(F.max(F.struct("size", "sum_a", "sum_b", *MARKS)).alias("s"))
    first = sized.filter("s.size > 0").groupBy("s").agg(F.min("doc_id").alias("first"))
    classes = sized.join(first, "s", "left").select("doc_id", F.col("s.size").alias("size"), F.coalesce("first", "doc_id").alias("first"),
                                                    *[F.col(f"s.{m}").alias(m) for m in MARKS]).checkpoint()
    copies = classes.filter("doc_id <> first").select("doc_id", "first")

    bucket = Window.partitionBy("token")
    kept = "token long, doc_id long, size long, after long, head struct<doc_id: long, size: long, after: long>"
    me = F.struct("doc_id", "size", "after")
    index = (docs.mapInArrow(_index_rows(n, percent, common), INDEX)
                 .withColumn("head", F.min(me).over(bucket)).withColumn("tail", F.max("doc_id").over(bucket))
                 .filter("head.doc_id <> tail").drop("tail"))
    index.write.parquet(f"{folder}/index")
    index = spark.read.schema(kept).parquet(f"{folder}/index")

    def of_classes(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(copies.select(F.col("doc_id").alias(side), F.col("first").alias(f"first_{side}")), side, "left")
        a, b = F.coalesce("first_a", "a"), F.coalesce("first_b", "b")
        return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a <> b").distinct()

    # Linked sets share at least this many n-grams; those not among the shared keys come after one of the prefixes.
    least = F.ceil(F.lit(percent) * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    enough = F.col("shared") + F.greatest("after_a", "after_b") >= least
    # Every odd bit that only one of two sets has takes an n-gram that only one has.
    marks = {side: [F.col(m).alias(f"{m}_{side}") for m in MARKS] for side in "ab"}
    apart = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in MARKS), F.lit(0))
    close = (100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    fits = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")

    near = (index.filter("doc_id <> head.doc_id")
                 .select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("head.size").alias("size_a"),
                         F.col("size").alias("size_b"), F.col("head.after").alias("after_a"), F.col("after").alias("after_b"))
                 .filter(fits).groupBy("a", "b", "size_a", "size_b", "after_a", "after_b").agg(F.count("*").alias("shared"))
                 .filter(enough))
    near = of_classes(near)
    for side in "ab":
        near = near.join(classes.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"), *marks[side]), side)
    near = near.filter(close).select("a", "b").checkpoint()
    links = _verified(near, docs, n, percent).checkpoint()
    groups = edge_components(links)

    # What is left of each bucket: one row per class, with the group it is in by now.
    left = (index.join(copies, "doc_id", "left_anti").select("token", "doc_id", "size", "after")
                 .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .withColumn("component", F.coalesce("component", "doc_id"))
                 .withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket))
                 .filter("low <> high").join(classes.select("doc_id", *MARKS), "doc_id"))
    one, other = (left.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("size", "after", "component")],
                              F.col("doc_id").alias(side), *marks[side]) for side in "ab")
    rest = (one.join(other, (one.token == other.token) & F.expr("a < b and component_a <> component_b") & fits & close)
                .groupBy("a", "b", "size_a", "size_b", "after_a", "after_b").agg(F.count("*").alias("shared"))
                .filter(enough).select("a", "b").join(near, ["a", "b"], "left_anti"))
    more = _verified(rest.checkpoint(), docs, n, percent).checkpoint()
    groups = edge_components(links.unionByName(more)).withColumnRenamed("node", "first")
    return (classes.join(groups, "first", "left")
                   .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")))
