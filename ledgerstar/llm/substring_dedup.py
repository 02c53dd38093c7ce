"""Substring deduplication by recompression: later copies of long word sequences are removed.

A window is a run of consecutive words of one document. Every word covered by a
window that also starts in a document with a smaller id goes; windows are judged
on the input, so the first document that has a sequence keeps it.

Finding repeats without comparing every window: rounds of recompression name
runs of equal words, then neighbouring pairs of symbols (which symbols may pair
is decided by a bit of their name). A name depends on the content alone, so all
tasks name alike without an exchange, and equal sequences are parsed alike except
near their ends. A window's key is the least hash of the words around a symbol
boundary in its interior; equal windows have equal keys. Keys shared by several documents
reveal candidates, and only their windows are compared exactly, by a hash of the
whole window. A window inside one long run has no boundary and is its own key.

A passage that very many documents share gives keys with a large part of all rows. A
sketch over all keys finds these few; their rows are summed up before they are
exchanged, and their windows are compared in parts, then among the first of each part.

Null or blank texts have no words. Repeated rows of one document id are treated
as that document; where their texts differ, a word goes if its place is covered in either.
An empty table gives an empty result. Rows with a null doc id are kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import prepare
from ledgerstar.llm.text_arrays import Texts, mix, ngrams, owners, span_hashes, text_slices
from ledgerstar.session import run_folder

#: Longest symbols (in words) that a round still pairs. A boundary then depends on 8 words to either side at most.
ROUNDS = (1, 2, 4)
REACH = 1 + sum(ROUNDS)
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Keys with more than one row in so many are frequent, so there are fewer of them than this.
FREQUENT = 1000


def symbol_boundaries(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Index of the first word of every symbol after the rounds of recompression."""
    if not len(words):
        return np.zeros(0, np.int64)
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(words)))
    names = np.where(sizes > 1, mix(words[starts] + sizes.astype(np.uint64)), words[starts])
    for turn, longest in enumerate(ROUNDS):
        left = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        short = sizes <= longest
        joined = left[:-1] & ~left[1:] & short[:-1] & short[1:] & (owner[starts[1:]] == owner[starts[:-1]])
        first = np.flatnonzero(joined)
        names[first] = mix(names[first] * np.uint64(3) + names[first + 1])
        sizes[first] += sizes[first + 1]
        kept = np.ones(len(starts), dtype=bool)
        kept[first + 1] = False
        starts, sizes, names = starts[kept], sizes[kept], names[kept]
    return starts


def window_keys(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and key of every window."""
    at, hashes = ngrams(words, firsts, size)
    side = max(REACH, size // 4)
    if not len(at) or size < 2 * side + REACH:
        return at, hashes, hashes
    owner = owners(firsts)
    marks = symbol_boundaries(words, owner)
    marks = marks[(marks - side >= firsts[owner[marks]]) & (marks + side <= firsts[owner[marks] + 1])]
    low = np.full(len(words), LAST)
    low[marks] = span_hashes(words, marks - side, marks + side)
    # Least value over the next ``reach`` places, by doubling.
    reach, have = size - 2 * side + 1, 1
    while have < reach:
        step = min(have, reach - have)
        low[:-step] = np.minimum(low[:-step], low[step:])
        have += step
    keys = low[at + side]
    return at, hashes, np.where(keys == LAST, hashes, keys)


def _key_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, texts in text_slices(batch.column(1)):
                words, firsts = texts.word_hashes()
                at, _, keys = window_keys(words, firsts, size)
                owner = owners(firsts)[at]
                # Neighbouring windows mostly share their key.
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(ids[row:end][owner[new]])],
                                                 names=["key", "doc_id"])
    return run


def frequent_keys(rows: DataFrame) -> list[int]:
    """Keys with more than one in ``FREQUENT`` of all rows, by a sketch; a missed or added one changes no result."""
    top, total = rows.agg(F.expr(f"approx_top_k(key, {FREQUENT}, {50 * FREQUENT})"), F.count("*")).first()
    return [r["item"] for r in top or () if r["count"] * FREQUENT > total]


def _window_rows(size: int, frequent: list[int]):
    """One row for each different window of a document: where it starts first, as ``-1 - place`` if
    its key is frequent, and where it starts again."""
    frequent = np.array(frequent, np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for row, end, texts in text_slices(batch.column(1)):
                words, firsts = texts.word_hashes()
                at, hashes, keys = window_keys(words, firsts, size)
                owner = owners(firsts)[at]
                # Keys are looked up for all documents together, so tell documents apart by a salt.
                lists = wanted.slice(row, end - row)
                salt = mix(np.arange(1, end - row + 1, dtype=np.uint64))
                shared = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ np.repeat(
                    salt, lists.value_lengths().to_numpy(zero_copy_only=False))
                hit = np.isin(keys ^ salt[owner], shared)
                at, owner, hashes, keys = at[hit], owner[hit], hashes[hit], keys[hit]
                at = (at - firsts[owner]).astype(np.int32)
                own = hashes ^ salt[owner]
                order = np.argsort(own, kind="stable")
                new = np.ones(len(order), dtype=bool)
                new[1:] = own[order[1:]] != own[order[:-1]]
                one, times = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
                again = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(times - 1)), pa.int32()), pa.array(at[order[~new]]),
                                                 mask=pa.array(times == 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[one].view(np.int64)), pa.array(ids[row:end][owner[one]]),
                     pa.array(np.where(np.isin(keys[one], frequent), -1 - at[one], at[one])), again],
                    names=["hash", "doc_id", "at", "again"])
    return run


def _kept(text: bytes, starts: np.ndarray, size: int) -> tuple[int, int, bytes, bytes]:
    """Numbers of words and of removed words, the kept words joined by blanks, and the text without the others."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words), text
    edge = np.zeros(len(words) + size + 1, dtype=np.int64)
    starts = starts[starts < len(words)]
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    gone = np.cumsum(edge)[:len(words)] > 0
    begins, _, _ = Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])).word_spans()
    cuts = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    places = np.append(begins, len(text))
    # A kept stretch runs from its first word to the next removed one, white space included.
    pieces = [text[places[a] if a else 0:places[b]] for a, b in zip(cuts[::2], cuts[1::2])]
    return (len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g]), b"".join(pieces))


def _result_rows(size: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                raw, at = texts.data.tobytes(), texts.offsets
                lists = batch.column(2).slice(row, end - row)
                found = []
                for i in range(end - row):
                    starts = lists[i].values
                    starts = np.zeros(0, np.int64) if starts is None else starts.to_numpy(zero_copy_only=False).astype(np.int64)
                    n, gone, joined, text = _kept(raw[at[i]:at[i + 1]], starts, size)
                    found.append((n, gone, hashlib.sha256(joined).hexdigest(), text.decode() if with_text else None))
                columns = [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                carried = {batch.schema.names[i]: batch.column(i).slice(row, end - row) for i in range(3, batch.num_columns)}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *columns][:5 if with_text else 4] + list(carried.values()),
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"][:5 if with_text else 4] + list(carried))
    return run


def without_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs``, row by row and with the same columns, but without the repeats in their texts; null texts stay null."""
    # Numbered names can't clash with those of the result.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(F.col("text").isNull().alias("none"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
    found = remove_repeats(docs.select("doc_id", "text", rest.alias("rest")), size, with_text=True, carried=["rest"])
    back = {"doc_id": F.col("doc_id"), "text": F.when(~F.col("rest.none"), F.col("kept_text")),
            **{c: F.col(f"rest.c{i}") for i, c in enumerate(others)}}
    return found.select(*(back[c].alias(c) for c in docs.columns))


def remove_repeats(docs: DataFrame, size: int = 50, with_text: bool = False, carried: list[str] = ()) -> DataFrame:
    """``docs``: (doc_id, text). Returns per document doc_id, n_words, n_removed, kept_sha256 (of the
    kept words joined by blanks), if asked for, kept_text (null text: empty), and the ``carried`` columns."""
    spark = docs.sparkSession
    prepare(spark)
    folder = run_folder(spark, "substring-dedup")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *carried)
    known = docs.filter("doc_id is not null")
    known.select("doc_id", "text").mapInArrow(_key_rows(size), "key long, doc_id long").write.parquet(f"{folder}/keys")
    keys = spark.read.schema("key long, doc_id long").parquet(f"{folder}/keys")
    by_key = Window.partitionBy("key")
    low, high = F.min("doc_id"), F.max("doc_id")
    frequent = frequent_keys(keys)
    often = keys.filter(F.col("key").isin(frequent))
    often_shared = often.groupBy("key").agg(low.alias("low"), high.alias("high")).filter("low <> high").select("key")
    shared = (keys.filter(~F.col("key").isin(frequent)).withColumn("low", low.over(by_key)).withColumn("high", high.over(by_key))
                  .filter("low <> high").select("key", "doc_id")
                  # Fewer rows than FREQUENT.
                  .unionByName(often.join(F.broadcast(often_shared), "key")))
    shared.groupBy("doc_id").agg(F.collect_set("key").alias("keys")).write.parquet(f"{folder}/shared")
    shared = spark.read.schema("doc_id long, keys array<long>").parquet(f"{folder}/shared")
    # Both joins read one exchange of the texts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.when(F.col("at") < 0, F.pmod(F.xxhash64("doc_id"), F.lit(parts))).otherwise(0)
    windows = (docs.join(shared.hint("merge"), "doc_id").select("doc_id", "text", "keys", *carried)
                   .mapInArrow(_window_rows(size, frequent), "hash long, doc_id long, at int, again array<int>")
                   .withColumn("low", low.over(Window.partitionBy("hash", part))))
    # The first document of each part is left to compare with those of the other parts.
    firsts = windows.filter("at < 0 and low = doc_id").withColumn("low", low.over(Window.partitionBy("hash")))
    repeats = (windows.unionByName(firsts).filter("low < doc_id").groupBy("doc_id")
                      .agg(F.concat(F.collect_list(F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at"))),
                                    F.flatten(F.collect_list("again"))).alias("starts")))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if with_text else "")
    schema += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return (docs.join(repeats.hint("merge"), "doc_id", "left").select("doc_id", "text", "starts", *carried)
                .mapInArrow(_result_rows(size, with_text), schema))
