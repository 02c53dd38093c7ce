"""Benchmark decontamination: find benchmark items inside documents, small edits included.

If a stretch of text equals an item of m bytes but for k edits, it shares at
least ``m + 1 - q * (k + 1)`` of the item's q-grams with it, and these lie on
at most k + 1 neighbouring diagonals (place in the document minus place in the
item). Shared q-grams are counted in overlapping bands of diagonals, bands that
reach that number are kept, and each is verified by a banded alignment.

ASCII letters are compared in lower case, white space as blanks, other
characters by their UTF-8 bytes. Items go to the tasks in blocks of bounded size,
one pass over the documents for each block. Null and blank items, and items
shorter than q bytes, match nothing; equal items are all reported; null
texts match nothing. Repeated documents are reported as often as they appear, an
empty table gives an empty result, and other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import prepare
from ledgerstar.llm.text_arrays import LOWER, SPACE, mix, text_slices

BLOCK_BYTES = 8 << 20
FOUND = "doc_id long, item_id long, start long, end long, edits long"
PLAIN = np.where(SPACE, np.uint8(0x20), LOWER)


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """Hash of the q bytes (8 to 16) at every place."""
    n = len(data) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    low = np.ascontiguousarray(words[:n]).view(np.uint64).ravel()
    high = np.ascontiguousarray(words[q - 8:q - 8 + n]).view(np.uint64).ravel()
    return mix(low * np.uint64(0x9E3779B97F4A7C15) + high)


class Items:
    """The q-grams of a block of benchmark items, ready for lookup."""

    def __init__(self, ids: list[int], texts: list[str], q: int, rate: float):
        self.q = q
        data = [PLAIN[np.frombuffer(t.strip().encode(), np.uint8)] for t in texts]
        held = [(i, d) for i, d in zip(ids, data) if len(d) >= q]
        self.ids = np.array([i for i, _ in held], np.int64)
        self.data = [d for _, d in held]
        self.size = np.array([len(d) for d in self.data], np.int64)
        # No more edits than leave one q-gram to be shared.
        self.edits = np.minimum((self.size * rate).astype(np.int64), self.size // q - 1).clip(0)
        self.least = self.size + 1 - q * (self.edits + 1)
        grams = [_grams(d, q) for d in self.data]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.bits = np.zeros(1 << 22, dtype=bool)
        self.bits[self.keys >> np.uint64(42)] = True

    def bands(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(document, item, lowest diagonal) of each band with enough shared q-grams."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.bits[grams >> np.uint64(42)])
        which = np.searchsorted(self.keys, grams[at])
        which[which == len(self.keys)] = 0
        doc = np.searchsorted(offsets, at, side="right") - 1
        good = (self.keys[which] == grams[at]) & (at + self.q <= offsets[doc + 1])
        at, which, doc = at[good], which[good], doc[good]
        count = self.count[which]
        entry = np.arange(count.sum()) + np.repeat(self.first[which] - (np.cumsum(count) - count), count)
        item = self.item[entry]
        diagonal = np.repeat(at - offsets[doc], count) - self.place[entry] + self.size[item]
        step = self.edits[item] + 1
        band = diagonal // step
        key = (np.repeat(doc, count) * len(self.ids) + item) << 32
        key = np.concatenate([key + band + 1, key + band])
        found, hits = np.unique(key, return_counts=True)
        pair, band = found >> 32, (found & 0xFFFFFFFF) - 1
        doc, item = pair // len(self.ids), pair % len(self.ids)
        good = hits >= self.least[item]
        return list(zip(doc[good].tolist(), item[good].tolist(),
                        (band * (self.edits[item] + 1) - self.size[item])[good].tolist()))

    def align(self, text: np.ndarray, item: int, low: int) -> tuple[int, int, int] | None:
        """Least edits between the item and a stretch of the text on the band's diagonals: (edits, start, end)."""
        want, limit = self.data[item], int(self.edits[item])
        begin, end = max(0, low - limit), min(len(text), low + len(want) + 3 * limit + 3)
        part = text[begin:end]
        exact = part.tobytes().find(want.tobytes())
        if exact >= 0:
            return 0, begin + exact, begin + exact + len(want)
        width = 4 * limit + 4
        shift = low - limit - begin  # negative where the band starts before the text
        padded = np.concatenate([np.zeros(max(0, -shift), np.uint8), part, np.zeros(width + len(want), np.uint8)])
        places = np.arange(width)
        # Cell j of row i is place i + j of the padded text; costs also carry where the stretch began.
        cost = places * 0
        start = places.copy()
        for i, byte in enumerate(want):
            across = cost + (padded[i:i + width] != byte)
            skip = np.append(cost[1:], limit + 1) + 1
            took = skip < across
            cost = np.where(took, skip, across)
            start = np.where(took, np.append(start[1:], 0), start)
            best = np.minimum.accumulate((cost - places) * width + places)
            source = best % width
            start, cost = start[source], best // width + places
        j = int(np.argmin(cost))
        if cost[j] > limit:
            return None
        pad = max(0, -shift)
        return int(cost[j]), max(0, begin + int(start[j]) - pad), min(len(text), begin + len(want) + j - pad)


def _search(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*block.value)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, _, texts in text_slices(batch.column(1), 1 << 20):
                data, found = PLAIN[texts.data], {}
                if not len(items.ids):
                    continue
                for doc, item, low in items.bands(data, texts.offsets):
                    hit = items.align(data[texts.offsets[doc]:texts.offsets[doc + 1]], item, low)
                    if hit:
                        # Overlapping bands find a stretch twice.
                        key = doc, item, hit[2] // max(1, int(items.size[item]))
                        found[key] = min(hit, found.get(key, hit))
                if found:
                    rows = [(ids[row + d], int(items.ids[i]), start, end, edits) for (d, i, _), (edits, start, end) in found.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "item_id", "start", "end", "edits"])
    return run


def find_items(docs: DataFrame, items: DataFrame, q: int = 9, rate: float = 0.08) -> DataFrame:
    """``docs``: (doc_id, text); ``items``: (item_id, text). Returns doc_id, item_id, start and end
    (bytes) of each stretch that equals an item but for ``rate`` times its length in edits."""
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = total // BLOCK_BYTES + 1, None
    for number in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = spark.sparkContext.broadcast(([r["item_id"] for r in part], [r["text"] for r in part], q, rate))
        rows = docs.mapInArrow(_search(block), FOUND)
        found = rows if found is None else found.unionByName(rows)
    return found


def without_items(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    return docs.join(find_items(docs, items, **settings).select("doc_id").distinct(), "doc_id", "left_anti")
