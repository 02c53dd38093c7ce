"""Suffix deduplication, periodic runs and hard negatives against plain Python versions. All rows are made up for the tests."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgerstar.llm.hard_negatives import hard_negatives
from ledgerstar.llm.suffix_dedup import remove_repeated_bytes, sort_strings
from ledgerstar.llm.word_runs import periodic_runs


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("size", [8, 16, 40, 100])
def test_strings_are_sorted_and_grouped(size):
    pick = random.Random(size)
    half = bytes(pick.choice(b"ab") if pick.random() < 0.1 else 97 for _ in range(1500))
    data = half + half
    order, group = sort_strings(np.frombuffer(data, np.uint8), np.arange(len(data) - size + 1), size)
    assert order.tolist() == sorted(range(len(data) - size + 1), key=lambda i: (data[i:i + size], i))
    for one, two, a, b in zip(order, order[1:], group, group[1:]):
        assert (data[one:one + size] == data[two:two + size]) == (a == b)


def _kept_bytes(docs, size):
    first = {}
    for doc, text in sorted(docs, key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            first.setdefault(data[i:i + size], (doc, i))
    found = set()
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first[data[i:i + size]] < (doc, i):
                gone[i:i + size] = b"\1" * size
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        found.add((doc, len(data), sum(gone), spans, _sha(bytes(b for b, g in zip(data, gone) if not g))))
    return found


@pytest.mark.parametrize("size,chunk", [(100, 4 << 20), (16, 4 << 20), (16, 3000)])
def test_repeated_bytes_equal_a_plain_search(spark, size, chunk):
    pick = random.Random(1)
    words = ["lorem", "ipsum", "é", "dolor ", "sit", "amet", "x"]
    shared = [" ".join(pick.choice(words) for _ in range(80)) for _ in range(4)]
    docs = [(1000, None), (1001, ""), (1002, "short"), (1003, "long" * 9000)]
    for doc in range(150):
        kind = pick.random()
        own = " ".join(pick.choice(words) + str(pick.randint(0, 99)) for _ in range(pick.randint(0, 60)))
        docs.append((doc, pick.choice(shared) if kind < 0.3 else "a" * pick.randint(0, 3000) if kind < 0.4
                     else own + pick.choice(shared)[pick.randint(0, 50):pick.randint(100, 400)] + own[:20]))
    rows = spark.createDataFrame([(d, t, "other column") for d, t in docs], "doc_id long, text string, covered string")
    found = remove_repeated_bytes(rows.unionByName(rows.filter("doc_id < 9")), size, chunk=chunk).collect()
    assert len(found) == len(docs) + 9
    assert {tuple(r) for r in found} == _kept_bytes(docs, size)


def test_rare_keys_and_repeats_within_a_text(spark):
    """Enough different text that no key is frequent, beside texts that only repeat themselves."""
    pick = random.Random(2)
    own = [" ".join(str(pick.random()) for _ in range(300)) for _ in range(40)]
    docs = list(enumerate([*own, own[3][:900] + own[5][700:2000], own[8][500:640], *((own[i][:40 + i] * 8) for i in range(20))]))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in remove_repeated_bytes(rows).collect()} == _kept_bytes(docs, 100)


def test_a_row_without_id_keeps_its_bytes(spark):
    rows = spark.createDataFrame([(1, "b" * 150), (None, "b" * 150), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(rows).collect()} == {(1, 150, 149), (None, 150, 0), (None, 0, 0)}
    assert remove_repeated_bytes(rows.limit(0)).collect() == []


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, p, e) for (s, e), p in found.items())


def _run_row(doc, text):
    words = (text or "").split()
    runs = _runs(words)
    gone = {i for s, p, e in runs for i in range(s + p, e)}
    best = min(runs, key=lambda r: (-Fraction(r[2] - r[0], r[1]), r[0], r[1])) if runs else None
    shown = (best[0], best[2] - best[0], best[1], 1000 * (best[2] - best[0]) // best[1]) if runs else (None,) * 4
    return (doc, len(words), len(runs), *shown, _sha("".join(f"{s},{e - s},{p}\n" for s, p, e in runs).encode()),
            _sha(" ".join(w for i, w in enumerate(words) if i not in gone).encode()))


def test_periodic_runs_equal_a_plain_search(spark):
    pick = random.Random(5)
    docs = [(None, "a a a a a a"), (-1, None), (-2, ""), (-3, " \n "), (-4, "a b " * 4000), (-5, "a b " * 4 + "c " * 5)]
    for doc in range(400):
        words = [str(pick.randrange(pick.choice([1, 2, 3, 50]))) for _ in range(pick.randint(0, 500))]
        for _ in range(pick.randint(0, 3)):
            if len(words) > 8:
                start, period = pick.randrange(len(words)), pick.randint(1, len(words) // 4)
                for i in range(start, pick.randint(start, len(words))):
                    words[i] = words[start + (i - start) % period]
                words[pick.randrange(len(words))] = "break"
        docs.append((doc, " ".join(words)))
    rows = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, start int")
    found = sorted((tuple(r) for r in periodic_runs(rows).collect()), key=str)
    slow = -4
    assert [r for r in found if r[0] != slow] == sorted((_run_row(*d) for d in docs if d[0] != slow), key=str)
    assert [r[1:7] for r in found if r[0] == slow] == [(8000, 1, 0, 8000, 2, 4000000)]
    assert periodic_runs(rows.limit(0)).collect() == []


def _negatives(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in rows:
        if anchor % 50:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows if i != anchor and len(v) == len(vector))
        for down, positive, _ in [o for o in others if o[2] == label][:5]:
            fit = [o for o in others if o[2] != label and 50 * -down <= 100 * -o[0] <= 95 * -down][:3]
            found += [(anchor, positive, k, i, -down, -d) for k, (d, i, _) in enumerate(fit, 1)]
    return sorted(found)


def test_hard_negatives_equal_a_plain_search(spark):
    pick = random.Random(3)
    rows = []
    for i in range(1500):
        vector = [pick.choice([0.0, 0.25, 0.5, -0.5, 1.0]) if i % 2 else pick.gauss(0, 1) for _ in range(4 if i % 11 else 3)]
        if i % 37 == 0:
            vector = pick.choice([None, [], [None] * 4, [float("nan")] * 4, [float("inf")] * 4])
        rows.append((i, None if i % 41 == 0 else pick.randint(0, 3), vector))
    rows += [(None, 1, [1.0] * 4)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, vector array<double>, score int")
    expected = _negatives(rows)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in hard_negatives(table.unionByName(table.limit(100))).collect()) == expected
    assert hard_negatives(table.limit(0)).collect() == []
