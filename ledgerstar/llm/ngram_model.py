"""Word n-gram language model: interpolated modified Kneser-Ney, counted in Spark, read through memory maps.

Tokens are words (ASCII letters in lower case) and one end per text, each known
by a 64-bit hash. The model has two levels: the chance of a word after the word
before it, and, for what that leaves over, the number of different words it follows.

Training counts tokens, then pairs of tokens. Pairs are summed up in every task
and dealt by their first word into shards; a shard's task merges them into sorted
hash arrays in files below the shared folder. Scoring maps these files into memory
and looks up each batch's sorted pairs, so a worker holds little however large the model is.

Pairs are stored under 24 bits of the first word's hash and 40 bits of the pair's;
a false match within a shard is possible but rare, and shifts one token's score.

Null texts count as empty: one end token. Repeated rows count as often as they
appear. Without training rows every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import map_array, prepare, write_array
from ledgerstar.llm.text_arrays import Texts, mix, text_slices
from ledgerstar.session import run_folder

BEGIN, END = np.uint64(0x1B873593CC9E2D51), np.uint64(0x2545F4914F6CDD1D)
HIGH = np.uint64(0xFFFFFF0000000000)
SHIFT = np.uint64(24)
#: Tokens counted together; more of them find more repeated pairs before these are shuffled.
COUNTED = 1_500_000
WORD = np.dtype([("count", "<u4"), ("follows", "<f4"), ("total", "<f4"), ("spare", "<f4")])
FILES = "shard long, keys string, values string"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes with an end after each text, and where each text's tokens begin."""
    words, firsts = texts.word_hashes(lower=True)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def token_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of many texts at a time."""
    held, count = [], 0
    for _, end, texts in text_slices(column):
        words, firsts = tokens(texts)
        held.append((words, firsts[:-1] + count))
        count += len(words)
        if count >= COUNTED or end == len(column):
            words, firsts = (np.concatenate(x) for x in zip(*held))
            yield words, np.append(firsts, count)
            held, count = [], 0


def before(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The token before each token, or a mark at the beginning of a text."""
    out = np.empty_like(words)
    out[1:] = words[:-1]
    out[firsts[:-1]] = BEGIN
    return out


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first & HIGH) | (mix((first >> SHIFT) * np.uint64(3) + (second >> SHIFT)) >> SHIFT)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of the keys' 24 high bits."""
    return ((keys >> np.uint64(40)) * np.uint64(shards)) >> np.uint64(24)


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    new = np.ones(len(sorted_values) + 1, dtype=bool)
    new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(new)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _ in token_blocks(batch.column(0)):
            found, count = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], names=["word", "count"])


def _count_pairs(shards: int):
    """Pairs of each slice by shard: first words with their numbers of pairs, then second words and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, firsts in token_blocks(batch.column(0)):
                first = before(words, firsts)
                keys = pair_keys(first, words)
                order = np.argsort(keys)
                at = _runs(keys[order])
                one = order[at[:-1]]
                first, second, count = first[one] >> SHIFT, words[one] >> SHIFT, np.diff(at).astype(np.uint32)
                cuts = np.searchsorted(shard_of(keys[one], shards), np.arange(shards + 1))
                rows = [(s, _pack(first[a:b], second[a:b], count[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["shard", "pairs"])
    return run


def _pack(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> bytes:
    """Forty-bit words as five byte planes; counts above 254 follow in full."""
    import zstandard
    planes = [x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes() for x in (first, second)]
    small = np.minimum(count, 255).astype(np.uint8).tobytes()
    body = planes[0] + small + count[count > 254].astype("<u4").tobytes()
    return len(count).to_bytes(8, "little") + planes[1] + zstandard.ZstdCompressor(level=1).compress(body)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    import zstandard
    n = int.from_bytes(packed[:8], "little")
    body = zstandard.ZstdDecompressor().decompress(packed[8 + 5 * n:])

    def wide(raw: bytes) -> np.ndarray:
        out = np.zeros((n, 8), np.uint8)
        out[:, :5] = np.frombuffer(raw, np.uint8).reshape(5, n).T
        return out.view("<u8").ravel()

    count = np.frombuffer(body[5 * n:6 * n], np.uint8).astype(np.uint32)
    count[count == 255] = np.frombuffer(body[6 * n:], "<u4")
    return wide(body[:5 * n]), wide(packed[8:8 + 5 * n]), count


STATS = "shard long, keys string, values string, word long, follows long, total long, ones long, twos long, more long, sizes array<long>"


def _merge_pairs(folder: str):
    """Write a shard's pair counts as sorted arrays; return them and what each word adds to the statistics."""
    names = [c.split()[0] for c in STATS.split(", ")]

    def rows(n: int, **columns) -> pa.Table:
        kinds = {"keys": pa.string(), "values": pa.string(), "sizes": pa.list_(pa.int64())}
        return pa.table([pa.array(columns[c], kinds.get(c, pa.int64())) if c in columns else pa.nulls(n, kinds.get(c, pa.int64())) for c in names],
                        names=names)

    def run(table: pa.Table) -> pa.Table:
        first, second, count = (np.concatenate(x) for x in zip(*(_unpack(x.as_py()) for x in table.column("pairs"))))
        keys = pair_keys(first << SHIFT, second << SHIFT)
        order = np.argsort(keys)
        at = _runs(keys[order])
        one, count = order[at[:-1]], np.add.reduceat(count[order].astype(np.int64), at[:-1])
        keys, first, second = keys[one], first[one], second[one]
        files = [write_array(folder, keys), write_array(folder, np.minimum(count, 0xFFFFFFFF).astype("<u4"))]
        sizes = [int((count == i).sum()) for i in (1, 2, 3, 4)]
        order = np.argsort(first, kind="stable")
        at = _runs(first[order])
        sums = [np.add.reduceat(x[order].astype(np.int64), at[:-1]) for x in (count, count == 1, count == 2, count > 2)]
        after, follows = np.unique(second, return_counts=True)
        return pa.concat_tables([
            rows(1, shard=[table.column("shard")[0].as_py()], keys=files[:1], values=files[1:], sizes=[sizes]),
            rows(len(at) - 1, word=first[order[at[:-1]]].astype(np.int64), **dict(zip(("total", "ones", "twos", "more"), sums))),
            rows(len(after), word=after.astype(np.int64), follows=follows)])
    return run


def discounts(sizes: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, n) for n in sizes)
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.95, 1.9, 2.85])


@dataclass(frozen=True)
class Model:
    """Files of the word and pair arrays by shard, and the figures that all tokens share."""
    words: tuple[tuple[str, str], ...]
    pairs: tuple[tuple[str, str], ...]
    shards: int
    tokens: int
    distinct: int
    taken: tuple[float, float, float]
    unseen: float
    begin: tuple[float, float]


def _write_words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        keys = table.column("word").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        values = np.zeros(len(keys), WORD)
        for name in WORD.names:
            values[name] = table.column(name).to_numpy()[order]
        return pa.table({"shard": table.column("shard")[:1], "keys": [write_array(folder, keys[order])], "values": [write_array(folder, values)]})
    return run


def train(texts: DataFrame, shards: int | None = None) -> Model:
    """Fit a model to all rows of ``texts`` (text)."""
    spark = texts.sparkSession
    prepare(spark)
    folder = run_folder(spark, "ngram-model")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select("text")
    counts = texts.mapInArrow(_count_tokens, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).checkpoint()
    texts.mapInArrow(_count_pairs(shards), "shard long, pairs binary").groupBy("shard").applyInArrow(
        _merge_pairs(f"{folder}/pairs"), STATS).write.parquet(f"{folder}/stats")
    stats = spark.read.schema(STATS).parquet(f"{folder}/stats")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    files = stats.filter("keys is not null").select("shard", "keys", "values", "sizes").collect()
    taken = discounts([sum(r["sizes"][i] for r in files) for i in range(4)])

    by_word = stats.filter("word is not null").groupBy("word").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("follows", "total", "ones", "twos", "more")]).checkpoint()
    f = by_word.agg(F.sum("follows"), *[F.count(F.when(F.col("follows") == i, 1)) for i in (1, 2, 3, 4)],
                    F.count(F.when(F.col("follows") > 2, 1))).first()
    kinds = f[0] or 1
    low = discounts(list(f[1:5]))
    over = float(low[0] * f[1] + low[1] * f[2] + low[2] * f[5]) / kinds if f[0] else 1.0
    unseen = over / (distinct + 1)
    less = lambda c, d: F.when(F.col(c) == 0, 0.0).when(F.col(c) == 1, float(d[0])).when(F.col(c) == 2, float(d[1])).otherwise(float(d[2]))
    spare = (taken[0] * F.col("ones") + taken[1] * F.col("twos") + taken[2] * F.col("more")) / F.col("total")
    levels = by_word.select(F.col("word").alias("short"), ((F.col("follows") - less("follows", low)) / kinds + unseen).alias("follows"),
                            "total", F.when(F.col("total") > 0, spare).otherwise(1.0).alias("spare"))
    begin = levels.filter(F.col("short") == int(BEGIN >> SHIFT)).select("total", "spare").first() or (0.0, 1.0)
    high = F.shiftrightunsigned("word", 40)
    words = (counts.withColumn("short", F.shiftrightunsigned("word", 24)).join(levels, "short")
                   .select("word", F.least("count", F.lit(0xFFFFFFFF)).alias("count"), "follows", F.col("total").cast("double"), "spare",
                           F.shiftrightunsigned(high * shards, 24).alias("shard")))
    words.groupBy("shard").applyInArrow(_write_words(f"{folder}/words"), FILES).write.parquet(f"{folder}/word-files")
    named = lambda rows: tuple((by.get(i, ("", ""))) for by in [{r["shard"]: (r["keys"], r["values"]) for r in rows}] for i in range(shards))
    return Model(named(spark.read.schema(FILES).parquet(f"{folder}/word-files").collect()), named(files), shards, total, distinct,
                 tuple(taken.tolist()), unseen, (float(begin[0]), float(begin[1])))


class Arrays:
    """Sorted hash arrays in shards, mapped into memory when first read."""

    def __init__(self, files: tuple[tuple[str, str], ...], kind):
        self.files, self.kind, self.held = files, np.dtype(kind), {}

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each of the sorted ``keys``, zero where there is none."""
        out = np.zeros(len(keys), self.kind)
        cuts = np.searchsorted(shard_of(keys, len(self.files)), np.arange(len(self.files) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b or not self.files[i][0]:
                continue
            if i not in self.held:
                self.held[i] = map_array(self.files[i][0], np.uint64), map_array(self.files[i][1], self.kind)
            stored, values = self.held[i]
            place = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = np.flatnonzero(stored[place] == keys[a:b])
            out[a + hit] = values[place[hit]]
        return out


class TokenPairs:
    """Tokens of some texts with their pairs' keys, sorted once for all models that are asked."""

    def __init__(self, words: np.ndarray, firsts: np.ndarray):
        self.heads = firsts[:-1]
        self.distinct, self.which = np.unique(words, return_inverse=True)
        self.first = before(words, firsts)
        self.keys = pair_keys(self.first, words)
        self.order = np.argsort(self.keys)


class Chances:
    """Looks up how likely a model takes tokens to be."""

    def __init__(self, model: Model):
        self.model, self.words, self.pairs = model, Arrays(model.words, WORD), Arrays(model.pairs, "<u4")
        self.taken = np.array([0.0, *model.taken])

    def get(self, tokens: TokenPairs) -> tuple[np.ndarray, np.ndarray]:
        """How often training saw each token, and the log10 chance of each after the one before it."""
        known = self.words.get(tokens.distinct)
        count = np.empty(len(tokens.keys))
        count[tokens.order] = self.pairs.get(tokens.keys[tokens.order])
        total, spare = known["total"][tokens.which], known["spare"][tokens.which]
        total, spare = np.append(0, total[:-1]).astype(float), np.append(0, spare[:-1]).astype(float)
        total[tokens.heads], spare[tokens.heads] = self.model.begin
        spare[total == 0] = 1.0
        seen = count - self.taken[np.minimum(count, 3).astype(np.int64)]
        lower = np.where(known["count"] > 0, known["follows"], self.model.unseen).astype(float)
        chance = np.log10(np.where(total > 0, seen / np.maximum(total, 1), 0) + spare * lower[tokens.which])
        return known["count"][tokens.which], chance

    def alone(self, distinct: np.ndarray, unseen: float) -> np.ndarray:
        """The chance of sorted tokens after any other, by how many different ones they follow; ``unseen`` is what a new token gets."""
        known = self.words.get(distinct)
        return np.where(known["count"] > 0, known["follows"] - self.model.unseen + unseen, unseen).astype(float)


SCORES = "n_tokens long, n_known long, n_repeats long, base_score double, score double"


def _score(model: Model, kept: list[str], other: Model | None, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, others = Chances(model), other and Chances(other)
        floor = model.tokens + 0.1 * (model.distinct + 1)
        for batch in batches:
            for row, end, texts in text_slices(batch.column(batch.num_columns - 1)):
                words, firsts = tokens(texts)
                pairs = TokenPairs(words, firsts)
                count, chance = chances.get(pairs)
                columns = [(count > 0).astype(np.int64), (words == pairs.first).astype(np.int64), np.log10((count + 0.1) / floor), chance]
                if others:
                    gain = others.alone(pairs.distinct, 0.0) / chances.alone(pairs.distinct, model.unseen)
                    columns.append(np.log10(1 - share + share * gain)[pairs.which])
                sums = [np.add.reduceat(x, firsts[:-1]) for x in columns]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, end - row) for i in range(len(kept))), pa.array(np.diff(firsts)), *map(pa.array, sums)],
                    names=[*kept, "n_tokens", "n_known", "n_repeats", "base_score", "score", *["leaning"] * bool(others)])
    return run


def score(docs: DataFrame, model: Model, other: Model | None = None, share: float = 0.005) -> DataFrame:
    """``docs``: any columns and, last, ``text``. Returns the others and n_tokens, n_known (seen in training), n_repeats (same as the one before),
    base_score (log10 chance by smoothed token counts alone) and score (log10 chance by the model). With ``other``, also leaning:
    how much likelier (log10) the text is if ``share`` of its tokens come from the other model. It compares words alone, by how many
    different ones they follow, so a copy of one training text doesn't count as alike; tokens new to the other model speak against it."""
    prepare(docs.sparkSession)
    kept = docs.columns[:-1]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]), SCORES, *["leaning double"] * bool(other)])
    return docs.mapInArrow(_score(model, kept, other, share), schema)


def held_out_scores(docs: DataFrame) -> DataFrame:
    """``docs``: (doc_id, text). Trains on nine tenths of the documents, by a checksum of their id, and
    scores all of them: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    model = train(docs.filter("not held_out").select("text"))
    return score(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                     "base_score", "score")
