"""Each operator applied, with production settings, to a folder of tables.

Every job takes ``(spark, source_dir)``. Tokenizer files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.decontaminate import find_items
from ledgerstar.llm.ngram_join import ngram_join
from ledgerstar.llm.ngram_model import held_out_scores
from ledgerstar.llm.quality import judge
from ledgerstar.llm.sentencepiece_lattice import encode
from ledgerstar.llm.substring_dedup import remove_repeats
from ledgerstar.llm.suffix_dedup import remove_repeated_bytes
from ledgerstar.llm.token_files import token_file_digest, write_token_files
from ledgerstar.llm.vector_dedup import vector_groups
from ledgerstar.llm.warc import read_archives, write_archives


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of documents that repeat a benchmark item, small edits included."""
    return find_items(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps when later copies of 50-word sequences are removed."""
    return remove_repeats(table(spark, source_dir, "documents"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps when 100-byte strings that also start earlier are removed."""
    return remove_repeated_bytes(table(spark, source_dir, "documents"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings by cosine."""
    return vector_groups(table(spark, source_dir, "embeddings"))


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token id files and return what reading them back gives."""
    files = write_token_files(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_file_digest(files)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives and return the records read back."""
    return read_archives(write_archives(table(spark, source_dir, "pages")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_join(table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether to keep it."""
    return judge(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode(table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log chance of every document under a model trained on nine tenths of them."""
    return held_out_scores(table(spark, source_dir, "documents"))
