"""Periodic runs: stretches of words that repeat with a fixed period, found in nearly linear time.

A run is a maximal stretch of consecutive words whose smallest period ``q`` fits ``repeats`` times or more.
Short periods are found directly, by comparing each word with the one ``q`` places before. For longer ones,
string synchronising sets mark a few places of a text: a place is chosen by the hashes of the words after it
alone, so equal contexts are marked alike. At the scale ``s``, a run with a period from ``s`` to ``2s - 1`` holds
marked places one period apart, and the next place with an equal context proposes the period. Regions
that repeat with a much smaller period would be marked everywhere; smaller scales have
found them already, and they are left out of the set.

Null or blank texts have no words and no runs. Repeated rows are judged each for itself, rows with a null id
too. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerstar.llm.shared_files import prepare
from ledgerstar.llm.text_arrays import mix, prefix_sums, spans_of, text_slices

#: Periods below this are found by direct comparison.
DIRECT = 8
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
SCHEMA = ("doc_id long, n_words long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string")


def _direct(words: np.ndarray, period: int, repeats: int) -> np.ndarray:
    """Start, end and period of every stretch that keeps the period, as rows."""
    edge = np.diff(np.concatenate([[0], (words[period:] == words[:-period]).astype(np.int8), [0]]))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
    long = end - start >= repeats * period
    return np.stack([start[long], end[long], np.full(int(long.sum()), period)], axis=1)


def _shared(sums: np.ndarray, a: np.ndarray, b: np.ndarray, n: int, forward: bool) -> np.ndarray:
    """How many words agree from places ``a`` < ``b`` on (or before them), by binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), (n - b if forward else a).copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (spans_of(sums, a, a + middle) == spans_of(sums, b, b + middle) if forward
                else spans_of(sums, a - middle, a) == spans_of(sums, b - middle, b))
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _by_contexts(words: np.ndarray, sums: np.ndarray, size: int, known: np.ndarray, repeats: int) -> np.ndarray:
    """Runs with periods from ``size`` to ``2 * size - 1``."""
    n = len(words) - size + 1
    names = spans_of(sums, np.arange(n), np.arange(n) + size)
    inner = known[(known[:, 2] <= size // 4) & (known[:, 1] - known[:, 0] >= size)]
    quiet = np.zeros(n + 1, np.int64)
    np.add.at(quiet, inner[:, 0], 1)
    np.add.at(quiet, inner[:, 1] - size + 1, -1)
    names[np.cumsum(quiet)[:-1] > 0] = LAST
    low, have = names, 1
    while have < size + 1:
        step = min(have, size + 1 - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    at = np.flatnonzero((low != LAST) & ((low == names[:len(low)]) | (low == names[size:])))
    context = spans_of(sums, at, at + 2 * size)
    order = np.argsort(context, kind="stable")
    here, after = at[order[:-1]], at[order[1:]]
    near = (context[order[1:]] == context[order[:-1]]) & (after - here >= size) & (after - here < 2 * size)
    here, after = here[near], after[near]
    start = here - _shared(sums, here, after, len(words), False)
    end = after + _shared(sums, here, after, len(words), True)
    found = np.stack([start, end, after - here], axis=1)
    return np.unique(found[end - start >= repeats * (after - here)], axis=0)


def find_runs(words: np.ndarray, longest: int, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows (start, end, period), by start and period, of all runs of ``shortest`` words or more.

    ``words``: hashes, in which a value that occurs once parts one text from the next; ``longest``: words of
    the longest text. ``repeats``: 4 or more, on which the proof that no run is missed rests.
    """
    found = np.concatenate([np.zeros((0, 3), np.int64), *(_direct(words, p, repeats) for p in range(1, DIRECT) if p < len(words))])
    sums, size = prefix_sums(words), DIRECT
    while repeats * size <= longest:
        found = np.concatenate([found, _by_contexts(words, sums, size, found, repeats)])
        size *= 2
    # A stretch found with several periods has the smallest of them.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new & (found[:, 1] - found[:, 0] >= shortest)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _described(words: list[bytes], runs: np.ndarray) -> tuple:
    """What a result row says about one text and its runs, whose places count from its first word."""
    if not len(runs):
        return len(words), 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()
    start, end, period = runs.T
    length = end - start
    # Different quotients of numbers below 2**26 stay different as doubles.
    best = np.lexsort((period, start, -(length / period)))[0]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, end, -1)
    kept = [w for w, gone in zip(words, np.cumsum(edge).tolist()) if not gone]
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in zip(start.tolist(), length.tolist(), period.tolist()))
    return (len(words), len(runs), int(start[best]), int(length[best]), int(period[best]), int(1000 * length[best] // period[best]),
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest())


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    for batch in batches:
        for row, end, texts in text_slices(batch.column(1)):
            hashes, firsts = texts.word_hashes()
            counts = np.diff(firsts)
            # One more value after each text, which occurs nowhere else.
            words = mix(np.arange(len(hashes) + len(counts), dtype=np.uint64))
            words[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)] = hashes
            begins = firsts + np.arange(len(firsts))
            runs = find_runs(words, int(counts.max()))
            cuts = np.searchsorted(runs[:, 0], begins)
            raw, at, found = texts.data.tobytes(), texts.offsets, []
            for i in range(end - row):
                own = runs[cuts[i]:cuts[i + 1]] - [begins[i], begins[i], 0]
                found.append(_described(raw[at[i]:at[i + 1]].split(), own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), *(pa.array(c, t) for c, t in zip(zip(*found), types[1:]))], names=names)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs``: (doc_id, text). Returns per row doc_id, n_words, n_runs; start, length, period and
    exponent_milli (1000 * length / period) of the run that repeats most often (ties: the first, then the smallest
    period; null without runs); runs_sha256 of all runs as lines ``start,length,period``; and collapsed_sha256 of the
    words left, joined by blanks, when each run is cut to its first period."""
    prepare(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").mapInArrow(_run_rows, SCHEMA)
