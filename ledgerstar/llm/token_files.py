"""Token ids in compressed binary files: byte-plane shuffled, zstandard-compressed, indexed by block.

Texts are encoded with a tokenizer file. A text is first cut where the
tokenizer's own splitting always cuts (before the last blank ahead of a word, and
between an ASCII letter and the digit or sign after it), equal pieces are found by hash, each distinct piece is encoded once by the
tokenizers library, and the ids are put together again with numpy.

A file holds the documents of one range of ids in ascending order. Ids are
unsigned 32-bit; each block of ids is transposed into four byte planes (the
high planes are nearly constant), every plane is compressed on its own, and an
index at the end gives each block's place, so a reader can fetch any document.

Layout: blocks of planes; then JSON (blocks: place of each plane; docs: ids and
lengths, themselves compressed int64 arrays); then the JSON's length as 8 bytes;
then ``IDPLANE1``.

A null text counts as empty and gives just the end id. Repeated doc ids are kept
as separate documents; a null doc id comes first. An empty table gives no file.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import new_file, open_input, open_output, prepare
from ledgerstar.llm.text_arrays import BYTE_VALUES, SPACE, Texts, span_hashes, text_slices
from ledgerstar.session import run_folder

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18
KEPT_PIECES = 1_000_000
#: White space beyond ASCII, and separators that some engines count as white space: such texts are encoded whole.
RARE_SPACE = re.compile(b"\x1c|\x1d|\x1e|\x1f|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
LETTER = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])
SIGN = np.array([0x20 < i < 0x7F and not chr(i).isalpha() for i in range(256)])


class PieceEncoder:
    """Ids of many texts at once; distinct pieces are encoded once and kept, up to a bound."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.keys, self.first, self.size = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
        place = np.searchsorted(self.keys, hashes)
        self.keys, self.first, self.size = (np.insert(a, place, b) for a, b in (
            (self.keys, hashes), (self.first, first), (self.size, size)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text."""
        data, offsets = texts.data, texts.offsets
        blank = SPACE[data]
        ahead = np.zeros(len(data), dtype=bool)
        ahead[:-1] = blank[:-1] & ~blank[1:]
        cut = ahead.copy()
        cut[1:] |= (ahead[:-1] & (data[:-1] != 0x20)) | (LETTER[data[:-1]] & SIGN[data[1:]])
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(BYTE_VALUES[data], starts, ends)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_PIECES:
            self.clear()
        place = np.searchsorted(self.keys, distinct)
        new = place == len(self.keys)
        new[~new] = self.keys[place[~new]] != distinct[~new]
        if new.any():
            raw = data.tobytes()
            at = sample[new]
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at], ends[at])])
        place = np.searchsorted(self.keys, distinct)[which]
        size, first = self.size[place], self.first[place]
        upto = np.cumsum(size)
        total = int(upto[-1]) if len(upto) else 0
        ids = self.ids[np.arange(total) + np.repeat(first - (upto - size), size)]
        bounds = np.append(0, upto)[np.searchsorted(starts, offsets)]
        return ids, np.diff(bounds)

    def encode_rows(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and id counts of the column's texts, some rows at a time."""
        for row, end, texts in text_slices(column):
            raw = texts.data.tobytes()
            if not RARE_SPACE.search(raw) and not any(x in raw for x in self.special):
                yield self.encode(texts)
                continue
            for i in range(end - row):
                one = Texts(texts.data[texts.offsets[i]:texts.offsets[i + 1]], np.array([0, texts.offsets[i + 1] - texts.offsets[i]]))
                raw = one.data.tobytes()
                if RARE_SPACE.search(raw) or any(x in raw for x in self.special):
                    ids = self.tokenizer.encode(raw.decode("utf-8", "replace"), add_special_tokens=False).ids
                    yield np.array(ids, np.uint32), np.array([len(ids)])
                else:
                    yield self.encode(one)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for a worker's tasks, so that pieces learned in one serve the next."""
    return PieceEncoder(tokenizer_json)


class PlaneWriter:
    """Writes one file of ids block by block."""

    def __init__(self, uri: str, level: int):
        self.out, self.packer = open_output(uri), zstandard.ZstdCompressor(level=level)
        self.held, self.count, self.at, self.blocks = [], 0, 0, []

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.count += len(ids)
        if self.count >= BLOCK_IDS:
            self.flush(BLOCK_IDS)

    def flush(self, block: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        whole = len(ids) - len(ids) % block if block > 1 else len(ids)
        for i in range(0, whole, BLOCK_IDS):
            part = ids[i:min(i + BLOCK_IDS, whole)].astype("<u4")
            places = [len(part)]
            for plane in np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T):
                packed = self.packer.compress(plane.tobytes())
                self.out.write(packed)
                places.append(self.at)
                self.at += len(packed)
            self.blocks.append([*places, self.at])
        self.held = [ids[whole:]]
        self.count = len(ids) - whole

    def close(self, doc_ids: np.ndarray, sizes: np.ndarray) -> None:
        self.flush(1)
        docs = []
        for array in (doc_ids, sizes):
            packed = self.packer.compress(array.astype("<i8").tobytes())
            docs.append([self.at, len(packed)])
            self.out.write(packed)
            self.at += len(packed)
        index = json.dumps({"blocks": self.blocks, "docs": docs}).encode()
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()


def read_planes(uri: str) -> Iterator[tuple[int, np.ndarray]]:
    """Each document of a file: doc id and ids, a block in memory at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    with open_input(uri) as f:
        f.seek(f.size() - 16)
        tail = f.read(16)
        if tail[8:] != MAGIC:
            raise ValueError(f"not a token id file: {uri}")
        length = int.from_bytes(tail[:8], "little")
        f.seek(f.size() - 16 - length)
        index = json.loads(f.read(length))
        doc_ids, sizes = (np.frombuffer(unpack(_at(f, *x)), "<i8") for x in index["docs"])
        blocks, held = iter(index["blocks"]), np.zeros(0, "<u4")
        for doc_id, size in zip(doc_ids.tolist(), sizes.tolist()):
            parts, have = [held], len(held)
            while have < size:
                n, *places = next(blocks)
                planes = [np.frombuffer(unpack(_at(f, a, b - a)), np.uint8) for a, b in zip(places, places[1:])]
                parts.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
                have += n
            ids = np.concatenate(parts) if len(parts) > 1 else held
            yield doc_id, ids[:size]
            held = ids[size:]


def _at(f, place: int, length: int) -> bytes:
    f.seek(place)
    return f.read(length)


FILES = "path string, first_doc long, n_docs long, n_tokens long"


def _write_part(folder: str, tokenizer_json: str, end_id: int, level: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, docs, sizes, uri = None, None, [], [], ""
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder, uri = _encoder(tokenizer_json), new_file(folder, ".ids")
                writer = PlaneWriter(uri, level)
            docs.append(batch.column(0).fill_null(-1 << 63).to_numpy(zero_copy_only=False))
            for ids, counts in encoder.encode_rows(batch.column(1)):
                writer.add(np.insert(ids, np.cumsum(counts), np.uint32(end_id)))
                sizes.append(counts + 1)
        if writer is not None:
            doc_ids, counts = np.concatenate(docs), np.concatenate(sizes)
            writer.close(doc_ids, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (uri, int(doc_ids[0]), len(doc_ids), int(counts.sum()))],
                names=[x.split()[0] for x in FILES.split(", ")])
    return write


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0, level: int = 3) -> DataFrame:
    """``docs``: (doc_id, text). Writes id files below the shared folder, ascending by doc id over
    all files, and returns one row per file with ``start``, the number of ids in the files before it."""
    spark = docs.sparkSession
    prepare(spark)
    folder = run_folder(spark, "token-ids")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(_write_part(folder, tokenizer_json, end_id, level), FILES).write.parquet(f"{folder}/files")
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    # One row per file: a window over all of them is small.
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = []
            for doc_id, ids in read_planes(path):
                rows.append((None if doc_id == -1 << 63 else doc_id, start, len(ids), zlib.crc32(ids)))
                start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(files: DataFrame) -> DataFrame:
    """Read id files back: per document the ids before it, its number of ids and their checksum."""
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(parts, "path").mapInArrow(
        _read_part, "doc_id long, start long, n_tokens long, ids_crc32 long")
