"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut wherever no piece of the vocabulary spans the cut, which leaves
few distinct fragments. In Spark, every fragment's substrings up to the longest piece are
exploded and joined to the piece table; the edges found are grouped by
fragment and folded with ``aggregate``. The vocabulary at hand is a byte-pair one,
so the fold applies its merges in order of score, as the SentencePiece library does;
a Viterbi fold over the same edges gives the best sum of scores, but other ids.

Encoded fragments are written as sorted hash arrays, which tasks map into memory
to put the ids of whole texts together. Characters outside the vocabulary become
byte pieces. Decoding joins the pieces' bytes and drops the leading blank.

Null texts count as empty and have no ids. Repeated rows are encoded alike. An empty
table gives an empty result. A fragment of more than ``LONGEST`` bytes has no lattice, whose fold takes
time with the square of its length: the same merges are applied to it from a heap.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.ngram_model import shard_of
from ledgerstar.llm.shared_files import map_array, prepare, write_array
from ledgerstar.llm.text_arrays import BYTE_VALUES, Texts, span_hashes, text_slices
from ledgerstar.session import run_folder

LONGEST = 2000
SLICE = 1 << 18
FRAGMENT = np.dtype([("first", "<u4"), ("size", "<u4")])
FILES = "shard long, keys string, places string, ids string"


class Pieces:
    """The vocabulary: normal pieces with a blank for the mark of a word's beginning, and every id's bytes."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_path)
        every = range(model.vocab_size())
        self.plain = {model.id_to_piece(i).replace("▁", " "): i for i in every
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        costs = {piece: -model.get_score(i) for piece, i in self.plain.items()}
        # A byte-pair vocabulary scores its pieces by their rank, a unigram one by the logarithm of their chance.
        if any(cost % 1 for cost in costs.values()):
            raise ValueError("only byte-pair vocabularies can be merged; this file holds another kind")
        order = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
        self.ranks = {piece: order[cost] for piece, cost in costs.items()}
        self.bytes = [b""] * len(every)
        for piece, i in self.plain.items():
            self.bytes[i] = piece.encode()
        self.first_byte = next((i for i in every if model.is_byte(i)), None)
        for i in every:
            if model.is_byte(i):
                self.bytes[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
        self.unknown = model.unk_id()
        #: Whether a text may be cut between two bytes.
        self.cut = np.ones((256, 256), dtype=bool)
        self.cut[:, 0x80:0xC0] = False
        for piece in self.bytes:
            for a, b in zip(piece, piece[1:]):
                self.cut[a, b] = False


def _fragments(texts: Texts, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a blank before each, starts, ends and hashes of fragments, and where each text's begin."""
    full = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    data = np.insert(texts.data, full, 0x20)
    offsets = texts.offsets + np.searchsorted(full, texts.offsets, side="left")
    begin = np.ones(len(data), dtype=bool)
    begin[1:] = cut[data[:-1], data[1:]]
    begin[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begin)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return data, starts, ends, span_hashes(BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def _plain(column: pa.Array) -> pa.Array:
    return pc.replace_substring(column, "▁", " ")


def _distinct(cut: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            for _, _, texts in text_slices(_plain(batch.column(0)), SLICE):
                data, starts, ends, hashes, _ = _fragments(texts, cut)
                found, at = np.unique(hashes, return_index=True)
                new = ~np.isin(found, seen, assume_unique=True)
                found, at = found[new], at[new]
                seen = np.concatenate([seen, found])
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array([raw[a:b].decode() for a, b in zip(starts[at], ends[at])], pa.string())],
                    names=["hash", "fragment"])
    return run


def merge(text: str, pieces: Pieces) -> list[int]:
    """The ids of a text of any length: the best-scored piece that two neighbours make is joined first, the leftmost of equals."""
    n, ranks = len(text), pieces.ranks
    # Where the part that starts at a character ends, 0 if none does, and where the part before it starts.
    ends, previous = list(range(1, n + 1)), list(range(-1, n - 1))

    def joined(start: int) -> int | None:
        """Rank and place of the piece that the part at ``start`` makes with the next one, as one number."""
        middle = ends[start]
        rank = ranks.get(text[start:ends[middle]]) if middle < n else None
        return None if rank is None else rank * n + start

    heap = [x for x in map(joined, range(n)) if x is not None]
    heapify(heap)
    while heap:
        best = heappop(heap)
        start = best % n
        # Parts may have changed since the entry was made.
        if not ends[start] or joined(start) != best:
            continue
        middle = ends[start]
        ends[start], ends[middle] = ends[middle], 0
        if ends[start] < n:
            previous[ends[start]] = start
        for place in (previous[start], start):
            if place >= 0 and (x := joined(place)) is not None:
                heappush(heap, x)
    ids, start = [], 0
    while start < n:
        part = text[start:ends[start]]
        if part in pieces.plain:
            ids.append(pieces.plain[part])
        elif pieces.first_byte is None:
            ids.append(pieces.unknown)
        else:
            ids.extend(pieces.first_byte + b for b in part.encode())
        start = ends[start]
    return ids


def encode_fragments(fragments: DataFrame, pieces: Pieces) -> DataFrame:
    """``fragments``: (hash, fragment), distinct. Returns hash, ``ids``, found on each fragment's lattice, and ``long``,
    the fragments that are too long for one and have no ids yet.

    An edge is one number, so that edges sort by rank and start and texts stay out of the lattice: its rank (19 bits),
    start and length (11 each), and its id or, with one more bit before it, the code point of an unknown character (21).
    """
    spark = fragments.sparkSession
    table = spark.createDataFrame([(p, (pieces.ranks[p] << 44) + i) for p, i in pieces.plain.items()], "piece string, code long")
    longest = max(map(len, pieces.plain), default=1)
    long = f"octet_length(fragment) > {LONGEST}"
    edges = (fragments.filter(f"not ({long})").select("hash", "fragment", F.explode(F.expr("sequence(1, length(fragment))")).alias("start"))
                      .select("*", F.explode(F.expr(f"sequence(1, least(length(fragment) + 1 - start, {longest}))")).alias("size"))
                      .select("hash", "start", "size", F.expr("substring(fragment, start, size)").alias("piece"))
                      # The vocabulary is a file's content, some tens of thousands of short strings.
                      .join(F.broadcast(table), "piece", "left").filter("code is not null or size = 1")
                      .select("hash", F.expr(f"shiftleft(cast(start as long), 33) + shiftleft(cast(size as long), 22) + coalesce(code, {1 << 21} + ascii(piece))").alias("edge")))
    lattice = edges.groupBy("hash").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    # ``parts[i]``: end and id of the piece that starts at character i, 0 where none does. A merge joins two neighbours.
    start, size, code = "(shiftright(e, 33) & 2047)", "(shiftright(e, 22) & 2047)", f"(e & {(1 << 22) - 1})"
    folded = lattice.withColumn("parts", F.expr(f"""
        aggregate(
            transform(filter(edges, e -> {size} > 1), e -> named_struct('first', cast({start} - 1 as int), 'end', {start} + {size}, 'code', {code})),
            transform(sort_array(transform(filter(edges, e -> {size} = 1), e -> e & {(1 << 44) - 1})), e -> shiftleft({start} + 1, 22) + {code}),
            (parts, e) -> if(shiftright(parts[e.first], 22) > 0 and shiftright(parts[e.first], 22) < e.end
                             and shiftright(parts[cast(shiftright(parts[e.first], 22) - 1 as int)], 22) = e.end,
                transform(parts, (p, i) -> case when i = e.first then shiftleft(e.end, 22) + e.code
                                                when i = shiftright(parts[e.first], 22) - 1 then 0L else p end),
                parts))"""))
    if pieces.first_byte is None:
        spelled = f"array({pieces.unknown})"
    else:
        def low(shift: int) -> str:
            return f"128 + (shiftright(c, {shift}) & 63)"
        spelled = f"""transform(transform(array(cast(p & {(1 << 21) - 1} as int)), c -> case when c < 128 then array(c)
            when c < 2048 then array(192 + shiftright(c, 6), {low(0)})
            when c < 65536 then array(224 + shiftright(c, 12), {low(6)}, {low(0)})
            else array(240 + shiftright(c, 18), {low(12)}, {low(6)}, {low(0)}) end)[0], b -> {pieces.first_byte} + b)"""
    found = folded.select("hash", F.expr(f"""flatten(transform(parts, p -> case when p = 0 then cast(array() as array<int>)
        when p & {1 << 21} = 0 then array(cast(p & {(1 << 21) - 1} as int)) else {spelled} end))""").alias("ids"), F.lit(None).cast("string").alias("long"))
    return found.unionByName(fragments.filter(long).select("hash", F.lit(None).cast("array<int>").alias("ids"), F.col("fragment").alias("long")))


def _write_shard(folder: str, pieces):
    def run(table: pa.Table) -> pa.Table:
        if table.column("long").null_count < len(table):
            ids = [i if text is None else merge(text, pieces.value) for i, text in zip(table.column("ids").to_pylist(), table.column("long").to_pylist())]
            table = table.set_column(table.column_names.index("ids"), "ids", pa.array(ids, pa.list_(pa.int32())))
        keys = table.column("hash").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        lists = table.column("ids").combine_chunks().take(pa.array(order))
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        places = np.zeros(len(keys), FRAGMENT)
        places["size"], places["first"] = sizes, np.cumsum(sizes) - sizes
        files = [write_array(folder, x) for x in (keys[order], places, lists.flatten().to_numpy(zero_copy_only=False).astype("<i4"))]
        return pa.table({"shard": table.column("shard")[:1], **{n: [f] for n, f in zip(("keys", "places", "ids"), files)}})
    return run


def _apply(files: tuple, held, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, spelling = held.value
        length = np.array([len(b) for b in spelling])
        first = np.cumsum(length) - length
        letters = np.frombuffer(b"".join(spelling), np.uint8)
        maps = {}
        for batch in batches:
            for row, end, texts in text_slices(_plain(batch.column(batch.num_columns - 1)), SLICE):
                data, _, _, hashes, firsts = _fragments(texts, cut)
                distinct, which = np.unique(hashes, return_inverse=True)
                sizes, found = np.zeros(len(distinct), np.int64), []
                cuts = np.searchsorted(shard_of(distinct, len(files)), np.arange(len(files) + 1))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        if i not in maps:
                            maps[i] = [map_array(f, k) for f, k in zip(files[i], (np.uint64, FRAGMENT, "<i4"))]
                        keys, places, ids = maps[i]
                        place = places[np.searchsorted(keys, distinct[a:b])]
                        sizes[a:b] = place["size"]
                        found.append(ids[_ranges(place["first"].astype(np.int64), sizes[a:b])])
                ids = np.concatenate([np.zeros(0, "<i4"), *found])
                begins = np.cumsum(sizes) - sizes
                ids = ids[_ranges(begins[which], sizes[which])]
                bounds = np.append(0, np.cumsum(sizes[which]))[firsts]
                # Decoding the ids must give the texts back.
                spelled = letters[_ranges(first[ids], length[ids])]
                at = np.append(0, np.cumsum(length[ids]))[bounds]
                offsets = texts.offsets + np.cumsum(np.append(0, np.diff(texts.offsets) > 0))
                if np.array_equal(spelled, data):
                    good = np.ones(end - row, dtype=bool)
                else:
                    good = np.array([np.array_equal(spelled[a:b], data[c:d]) for a, b, c, d in zip(at, at[1:], offsets, offsets[1:])])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, end - row) for i in range(len(kept))),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())), pa.array(good)],
                    names=[*kept, "ids", "decodes"])
    return run


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every range, one range after the other."""
    upto = np.cumsum(size)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(first - (upto - size), size)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs``: any columns and, last, ``text``. Returns the others, ``ids``, and ``decodes``: whether
    decoding the ids gives the text back. Columns of ``docs`` with these two names are replaced."""
    spark, docs = docs.sparkSession, docs.drop("ids", "decodes")
    prepare(spark)
    folder, pieces = run_folder(spark, "sentencepiece"), Pieces(model_path)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard = F.shiftrightunsigned(F.shiftrightunsigned("hash", 40) * shards, 24)
    fragments = docs.select("text").mapInArrow(_distinct(pieces.cut), "hash long, fragment string").groupBy("hash").agg(
        F.first("fragment").alias("fragment"))
    encoded = encode_fragments(fragments, pieces).withColumn("shard", shard)
    encoded.groupBy("shard").applyInArrow(_write_shard(folder, spark.sparkContext.broadcast(pieces)), FILES).write.parquet(f"{folder}/files")
    by_shard = {r["shard"]: (r["keys"], r["places"], r["ids"]) for r in spark.read.schema(FILES).parquet(f"{folder}/files").collect()}
    files = tuple(by_shard.get(i) for i in range(shards))
    held, kept = spark.sparkContext.broadcast((pieces.cut, pieces.bytes)), docs.columns[:-1]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]), "ids array<int>, decodes boolean"])
    return docs.mapInArrow(_apply(files, held, kept), schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text``, the text that ``ids`` stand for."""
    spelling = encoded.sparkSession.sparkContext.broadcast(Pieces(model_path).bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(spelling.value[i] for i in ids or ()).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.removeprefix(" ") for t in texts], pa.string())],
                                             names=[*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{schema}, text string")
