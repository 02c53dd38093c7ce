"""Quality classifier: perplexity under a language model of trusted text, with limits for each language.

Trusted documents are those labelled good and not toxic. At most half of each
language's, and a bounded number, train an interpolated modified Kneser-Ney model, whose
sorted count shards are joined with every document's n-grams; all the others
show how far clean texts stray from their language's middle. A document
beyond its language's outer quantiles on either side is rejected: junk and
foreign matter are too surprising, copied text is too predictable. Words said over and
over are odd to the model only once, so their share has a limit of the same kind.

Toxic documents are mostly ordinary prose, which perplexity doesn't tell apart. A second
model is trained on documents labelled toxic, and a document is rejected if a few
of its words coming from there explain it better than they do nearly all clean texts.

Outer quantiles can't be read from few texts, so a language with few keeps its own middle,
but takes all languages' range around their middles where that is wider. Null and
blank texts have one token, the end, and are judged like others. Documents without a language
are held against the trusted documents of all. Repeated rows are judged alike. Where
no trusted text of a language is left to compare with, its documents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.ngram_model import score, train
from ledgerstar.session import run_folder

#: Documents of each language that either model is trained on at most, more or less.
SAMPLE = 10_000
#: Tokens beyond which a longer text does not stray less.
SETTLED = 150
#: Quantiles are found to one in so many rows.
FINE = 100_000


def judge(docs: DataFrame, labels: DataFrame, outside: float = 0.001, sample: int = SAMPLE) -> DataFrame:
    """``docs``: (doc_id, text, lang); ``labels``: (doc_id, quality, toxic). Returns per document doc_id, lang,
    n_tokens, perplexity and keep; ``outside`` is the share of clean texts beyond each limit."""
    spark = docs.sparkSession
    marked = labels.groupBy("doc_id").agg(F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"), F.max(F.col("quality") == 1).alias("good"))
    marked = docs.select("doc_id", "lang").join(marked.filter("good or toxic"), "doc_id").groupBy("doc_id", "toxic").agg(F.min("lang").alias("lang")).checkpoint()
    # One row per language and label.
    sizes = marked.groupBy(F.col("lang").alias("of"), F.col("toxic").alias("foul")).count()
    share = F.least(F.when(F.col("toxic"), 1.0).otherwise(0.5), sample / F.col("count"))
    marked = marked.join(F.broadcast(sizes), F.col("lang").eqNullSafe(F.col("of")) & (F.col("toxic") == F.col("foul"))).select(
        "doc_id", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).alias("fit"))
    # Some ``sample`` ids of each language and label, so they can go to every task.
    docs = docs.select("doc_id", "lang", "text").join(F.broadcast(marked.filter("fit").select("doc_id", "toxic")), "doc_id", "left")
    model, foul = train(docs.filter("not toxic").select("text")), train(docs.filter("toxic").select("text"))

    scored = score(docs.select("doc_id", "lang", F.coalesce(~F.col("toxic"), F.lit(False)).alias("learned"), "text"), model, foul).select(
        "doc_id", "lang", "learned", "n_tokens", (-F.col("score") / F.col("n_tokens")).alias("surprise"),
        (F.col("n_repeats") / F.col("n_tokens")).alias("again"), "leaning")
    scored.write.parquet(folder := run_folder(spark, "quality-scores"))
    scored = spark.read.schema(scored.schema).parquet(folder)

    weight = F.sqrt(F.least("n_tokens", F.lit(SETTLED)))
    strays, repeats = (F.col("surprise") - F.col("middle")) * weight, F.col("again") * weight
    clean = scored.join(marked.filter("not toxic and not fit").select("doc_id"), "doc_id", "left_semi").drop("doc_id")
    everyone = clean.withColumn("lang", F.lit(None).cast("string")).unionByName(clean.filter("lang is not null"))
    middles = everyone.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("surprise", 0.5, FINE).alias("middle"))
    around = everyone.join(F.broadcast(middles), F.col("lang").eqNullSafe(F.col("of")))
    ends = [F.percentile_approx(strays, outside, FINE), *(F.percentile_approx(c, 1 - outside, FINE) for c in (strays, repeats, F.col("leaning")))]
    # One row per language that has trusted documents.
    own = around.groupBy("of", "middle").agg(F.count("*"), *ends).collect()
    common = around.filter("of is not null").agg(*ends).first()
    rows = []
    for language, middle, n, low, *high in own:
        if n * outside < 1 and common[0] is not None:
            # The middle of few texts is itself uncertain.
            doubt = (1 + 2 / n) ** 0.5
            low, high = min(low, common[0] * doubt), [max(high[0], common[1] * doubt), *map(max, high[1:], common[2:])]
        # A text that is no likelier with words of toxic ones is never taken for toxic.
        rows.append((language, middle, low, *high[:2], max(0.0, high[2])))
    limits = spark.createDataFrame(rows, "of string, middle double, low double, high double, most double, foulest double")
    # The model's own training texts are predictable for that reason alone.
    within = (F.col("learned") | (strays >= F.col("low"))) & (strays <= F.col("high")) & (repeats <= F.col("most")) & (F.col("leaning") <= F.col("foulest"))
    return scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "n_tokens", F.pow(F.lit(10.0), "surprise").alias("perplexity"), F.coalesce(within, F.lit(True)).alias("keep"))
