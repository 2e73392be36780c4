"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jobmart.sizing import spread
from jobmart.sources.tables import table_path

# Source weights start equal and diverge, averaging 5, 2 and 1 over the training run.
CURRICULUM = ((1, 9), (1, 3), (1, 1))
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores otherwise."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return whether a document's label is held out from training to evaluate accuracy."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document that has a positive quality label and is not held out."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def get_word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
