"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it.

A stage takes ``(spark, docs, source_dir)``; ``docs`` has the columns of the
``documents`` table, and so has what each stage but the last returns. Rows keep their
other columns whatever these are called. Null and empty texts pass all stages and have no
ids in the end; repeated rows are judged alike and stay as many; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.decontaminate import without_items
from ledgerstar.llm.jobs import table, tokenizer_file
from ledgerstar.llm.ngram_join import ngram_join
from ledgerstar.llm.quality import judge
from ledgerstar.llm.sentencepiece_lattice import encode
from ledgerstar.llm.substring_dedup import without_repeats
from ledgerstar.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    rejected = judge(docs, table(spark, source_dir, "labels")).filter("not keep").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; texts without words stay."""
    others = ngram_join(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the long passages that a document with a smaller id has too; ``n_chars`` follows."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, table(spark, source_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece ids of each document, beside its other columns."""
    return encode(docs.select(*[c for c in docs.columns if c != "text"], "text"), tokenizer_file("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs, folder = table(spark, source_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, source_dir)
        made.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{number}")
    return docs
