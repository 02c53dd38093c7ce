"""Suffix-array deduplication: bytes that a longer repeated string covers are removed from its later places.

Every ``size``-byte string of a text is a suffix cut to that length. A byte goes if a string
over it also starts earlier: in a document with a smaller id, or earlier in the same one. Strings are
judged on the input, may overlap, and never cross documents.

Sorting every suffix of a corpus would ship each text a hundred times over, so suffixes first meet in pieces.
A string's key is the least hash of the grams within it; neighbouring strings mostly share theirs and form a
piece. Equal strings have equal keys. Of equal pieces all but the first are covered as a whole. Only pieces that
differ but share a key, or that may repeat within themselves, are fetched as text, and their suffixes are put in order by deep-shallow sorting:
multikey quicksort for the first bytes, then blind tries for the groups that still agree.

A key with very many pieces is sorted in parts, and the first string of each part is compared by its hash.

Null or empty texts have no bytes. Repeated rows of one document id start at the same places, so they don't
remove each other's bytes; where their texts differ, a byte goes if its place is covered in either. Rows with a
null id are kept whole. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import prepare
from ledgerstar.llm.substring_dedup import frequent_keys
from ledgerstar.llm.text_arrays import BYTE_VALUES, Texts, mix, span_hashes, text_slices
from ledgerstar.session import run_folder

#: Bytes that multikey quicksort orders before blind tries take over.
SHALLOW = 32
#: Strings in a piece at most, so that long runs of one byte fall into equal pieces.
LONGEST = 1024
#: Bytes of pieces that are sorted together.
CHUNK = 4 << 20
SLICE = 1 << 18
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
PIECES = "key long, whole long, doc_id long, at int, n int, inner boolean, again boolean"


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row of every stretch of rows that are equal in all columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def sort_strings(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings ``data[start:start + size]``, equal ones as given, and per place of that
    order the place where its group of equal strings begins."""
    symbols = np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,))
    depths = [*range(0, size - 8, 8), size - 8]
    order, group, live = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.arange(len(starts))
    shallow, deep = depths[:SHALLOW // 8], depths[SHALLOW // 8:]
    for depth in shallow:
        symbol = symbols[starts[order[live]] + depth].astype(np.uint64)
        live = _regroup(order, group, live, [symbol])
    while deep and len(live):
        # The first string of a group is a leaf of its trie. The others branch off where they first
        # differ from it, and those that branch off alike form the groups of the next turn.
        own, leaf = starts[order[live]], starts[order[group[live]]]
        shared, same = np.zeros(len(live), np.int64), np.ones(len(live), dtype=bool)
        for depth in deep:
            same &= symbols[own + depth] == symbols[leaf + depth]
            shared += same
        branch = np.array([*deep, deep[-1]])[shared]
        mine, its = symbols[own + branch].astype(np.uint64), symbols[leaf + branch].astype(np.uint64)
        # Of the smaller strings those that branch off first come first, of the greater ones last.
        side = np.where(mine < its, shared, np.where(same, len(deep), 2 * len(deep) - shared))
        live = _regroup(order, group, live, [side, mine], same)
    return order, group


def _regroup(order: np.ndarray, group: np.ndarray, live: np.ndarray, keys: list[np.ndarray],
             done: np.ndarray | None = None) -> np.ndarray:
    """Sort the groups at the places ``live`` by the keys, first key first, and part them where keys
    differ. Returns the places of groups that still hold several strings and aren't done."""
    by = np.lexsort((*keys[::-1], group[live]))
    new = _runs(group[live], *(k[by] for k in keys))
    order[live] = order[live][by]
    group[live] = live[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    left = ~(new & np.append(new[1:], True))
    return live[left if done is None else left & ~done[by]]


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of ``data[i:i + gram]`` (a multiple of 8) for every i."""
    symbols, n = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)), max(0, len(data) - gram + 1)
    out = np.zeros(n, np.uint64)
    for i in range(0, gram, 8):
        out += symbols[i:i + n] * BYTE_VALUES[i]
    out ^= out >> np.uint64(32)
    out *= BYTE_VALUES[255] | np.uint64(1)
    return out


def pieces(texts: Texts, size: int) -> tuple[np.ndarray, ...]:
    """Of every piece its key, hash, text, first byte and number of strings, and whether its key's gram
    occurs in it more than once, without which no string can."""
    data, offsets = texts.data, texts.offsets
    gram = max(8, size // 24 * 8)
    low = grams = _gram_hashes(data, gram)
    # Least value over the grams of each string, by doubling.
    reach, have = size - gram + 1, 1
    while have < reach and len(low):
        step = min(have, reach - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    keys = low[at]
    new = _runs(keys, owner) if len(at) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % LONGEST == 0
    first = np.flatnonzero(new)
    number = np.diff(np.append(first, len(at)))
    begin = at[first]
    whole = span_hashes(BYTE_VALUES[data], begin, begin + number + size - 1)
    places = np.arange(size - gram + 1)
    head = begin + (grams[begin[:, None] + places] == keys[first, None]).argmax(axis=1)
    tail = begin + number - 1 + size - gram - (grams[(begin + number - 1)[:, None] + places[::-1]] == keys[first, None]).argmax(axis=1)
    return keys[first], whole, owner[first], begin, number, head != tail


def _piece_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, texts in text_slices(batch.column(1), SLICE):
                keys, whole, owner, begin, number, inner = pieces(texts, size)
                doc, at = ids[row:end][owner], begin - texts.offsets[owner]
                # Pieces that are equal to an earlier one of the same slice need no further comparison.
                order = np.lexsort((at, doc, whole))
                new = _runs(whole[order], keys[order]) if len(order) else np.zeros(0, dtype=bool)
                lead = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
                again = np.zeros(len(order), dtype=bool)
                again[order] = (doc[order] != doc[lead]) | (at[order] != at[lead])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc), pa.array(at.astype(np.int32)),
                     pa.array(number.astype(np.int32)), pa.array(inner), pa.array(again)],
                    names=["key", "whole", "doc_id", "at", "n", "inner", "again"])
    return run


def _piece_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1), SLICE):
                lists, raw = batch.column(2).slice(row, end - row), texts.data.tobytes()
                owner = np.repeat(np.arange(end - row), lists.value_lengths().to_numpy(zero_copy_only=False))
                key, at, n, part = lists.flatten().flatten()
                begin = texts.offsets[owner] + at.to_numpy()
                stop = np.minimum(begin + n.to_numpy() + size - 1, texts.offsets[owner + 1])
                yield pa.RecordBatch.from_arrays(
                    [key, part, batch.column(0).slice(row, end - row).take(pa.array(owner)), at,
                     pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist())], pa.binary())],
                    names=["key", "part", "doc_id", "at", "text"])
    return run


def _compared(rows: pa.Table, size: int) -> pa.RecordBatch:
    """Starts of strings that also start earlier in these pieces, without a hash. Of pieces whose key has
    more of them elsewhere (``parted``) also the first start of every different string, with its hash."""
    rows = rows.sort_by([("doc_id", "ascending"), ("at", "ascending")]).combine_chunks()
    texts = rows.column("text").chunk(0)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    doc, at = rows.column("doc_id").to_numpy()[owner], rows.column("at").to_numpy()[owner] + inner
    begin = offsets[owner] + inner
    order, group = sort_strings(data, begin, size)
    lead = order[group]
    again = np.zeros(len(order), dtype=bool)
    again[order] = (doc[order] != doc[lead]) | (at[order] != at[lead])
    new = np.ones(int(again.sum()), dtype=bool)
    new[1:] = (doc[again][1:] != doc[again][:-1]) | (at[again][1:] != at[again][:-1] + 1)
    first = np.flatnonzero(new)
    one = order[group == np.arange(len(group))]
    one = one[rows.column("parted").to_numpy()[owner[one]]]
    hashes = span_hashes(BYTE_VALUES[data], begin[one], begin[one] + size)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(doc[again][first], doc[one])), pa.array(np.append(at[again][first], at[one]).astype(np.int32)),
         pa.array(np.append(np.diff(np.append(first, len(new))), np.ones(len(one))).astype(np.int32)),
         pa.concat_arrays([pa.nulls(len(first), pa.int64()), pa.array(hashes.view(np.int64))])], names=["doc_id", "at", "n", "hash"])


def _compare(size: int, chunk: int):
    """Over pieces in order of their keys, some megabytes at a time. The first and the last key may go on in other ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            held += [batch] if batch else []
            if held and (batch is None or sum(b.nbytes for b in held) > chunk):
                rows, held = pa.Table.from_batches(held), []
                keys, parts = rows.column("key").to_numpy(), rows.column("part").to_numpy()
                yield _compared(rows.append_column("parted", pa.array((parts >= 0) | (keys == keys[0]) | (keys == keys[-1]))), size)
    return run


def _result_rows(size: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                lists = batch.column(2).slice(row, end - row)
                owner = np.repeat(np.arange(end - row), lists.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
                at, n = (c.to_numpy() for c in lists.flatten().flatten())
                edge = np.zeros(len(texts.data) + 1, np.int64)
                begin = np.minimum(texts.offsets[owner] + at, texts.offsets[owner + 1])
                np.add.at(edge, begin, 1)
                np.add.at(edge, np.minimum(begin + n + size - 1, texts.offsets[owner + 1]), -1)
                gone = np.cumsum(edge)[:-1] > 0
                found = []
                for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
                    cut = gone[a:b]
                    kept = texts.data[a:b][~cut].tobytes()
                    found.append((b - a, int(cut.sum()), int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns][:6 if with_text else 5],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"][:6 if with_text else 5])
    return run


def remove_repeated_bytes(docs: DataFrame, size: int = 100, with_text: bool = False, chunk: int = CHUNK) -> DataFrame:
    """``docs``: (doc_id, text). Returns per document doc_id, n_bytes, n_removed, n_spans (stretches removed),
    kept_sha256 (of the bytes left) and, if asked for, kept_bytes. A cut may part a character. ``size``: at least 8. ``chunk``: bytes sorted at a time."""
    if size < 8:
        raise ValueError("strings of fewer than 8 bytes are not compared")
    spark = docs.sparkSession
    prepare(spark)
    folder = run_folder(spark, "suffix-dedup")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs.filter("doc_id is not null").mapInArrow(_piece_rows(size), PIECES).write.parquet(f"{folder}/pieces")
    found = spark.read.schema(PIECES).parquet(f"{folder}/pieces")

    # One exchange: by key or, for frequent keys, by the piece's own hash.
    often = F.col("key").isin(frequent_keys(found))
    place, route = F.struct("doc_id", "at"), Window.partitionBy("route")
    judged = (found.filter("not again").withColumn("often", often).withColumn("route", F.when(F.col("often"), F.col("whole")).otherwise(F.col("key")))
                   .withColumn("varied", F.col("often") | F.col("inner") | (F.min("whole").over(route) != F.max("whole").over(route)))
                   .withColumn("again", place > F.min(place).over(Window.partitionBy("route", "whole")))
                   .filter("again or varied").select("key", "often", "doc_id", "at", "n", "again"))
    judged.write.parquet(f"{folder}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{folder}/judged")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.when(F.col("often"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).otherwise(-1).alias("part")
    wanted = judged.filter("not again").groupBy("doc_id").agg(F.collect_list(F.struct("key", "at", "n", part)).alias("pieces"))
    # Rows without a hash are spread by document.
    alike = Window.partitionBy("hash", F.when(F.col("hash").isNull(), F.col("doc_id")))
    compared = (docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "pieces")
                    .mapInArrow(_piece_texts(size), "key long, part int, doc_id long, at int, text binary")
                    .repartition("key", "part").sortWithinPartitions("key")
                    .mapInArrow(_compare(size, chunk), "doc_id long, at int, n int, hash long")
                    .withColumn("again", F.col("hash").isNull() | (place > F.min(place).over(alike))))
    covered = (found.filter("again").select("doc_id", "at", "n")
                    .unionByName(judged.filter("again").select("doc_id", "at", "n"))
                    .unionByName(compared.filter("again").select("doc_id", "at", "n"))
                    .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("covered")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept_bytes binary" if with_text else "")
    return (docs.join(covered.hint("merge"), "doc_id", "left").select("doc_id", "text", "covered")
                .mapInArrow(_result_rows(size, with_text), schema))
