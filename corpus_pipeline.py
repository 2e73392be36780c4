"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with ``documents`` and ``labels``.
All stages except the last preserve their input columns, including any extra ones. Every stage handles empty input and
nulls in any column, and processes texts of any length without truncation.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from jobmart.llm import bpe, exact_dedup, mixing, near_dedup, quality
from jobmart.llm.tables import (
    CURRICULUM,
    read_documents,
    read_trusted_doc_ids,
    get_word_tokenizer_path,
)
from jobmart.llm.words import word_count
from jobmart.session import create_session
from jobmart.sources.ledger import CommitLog
from jobmart.sources.scratch import scratch_scope, new_scratch_path
from jobmart.sources.tables import save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the quality classifier, which passes all if none are trusted."""
    return quality.drop_low_quality(docs, read_trusted_doc_ids(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null is treated as empty, and identical rows collapse to one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% overlap of five-word shingles), keeping the smallest id in each cluster.

    Rows with no words or no id are retained.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in curriculum order.

    Documents with no words are dropped, and a null source is treated as its own source.
    """
    plan = mixing.plan_curriculum(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM), word_count("text")
    )
    return mixing.expand_to_training_order(plan)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, decoded text and ``sequence_no`` in the mix. Null text yields no tokens."""
    keep_cols = ("sequence_no", "doc_id", "source")
    encoded = bpe.encode_texts(
        mixing.with_sequence_no(docs),
        get_word_tokenizer_path(),
        keep=keep_cols,
        decode=True,
    )
    return encoded.select(
        *keep_cols,
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising each stage's output as Parquet in the shared folder."""
    return run_resumable(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_resumable(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint to ``folder`` and skip the stages already completed there.

    Each stage attempt writes a separate table, which is committed once it is recorded in the folder's commit log. A
    folder is tied to one corpus, so use a new one when the documents or the stages change.
    """
    commit_log = CommitLog(spark, f"{folder}/ledger")
    progress = {"corpus": sf_dir, "tables": {}} | commit_log.latest()
    if progress["corpus"] != sf_dir:
        raise ValueError(
            f"{folder} holds the results for {progress['corpus']}, not for {sf_dir}."
        )

    docs = read_documents(spark, sf_dir)
    stage_tables = progress["tables"]
    for name, stage in STAGES:
        if name in stage_tables:
            docs = spark.read.parquet(f"{folder}/{stage_tables[name]}")
            continue
        stage_tables[name] = f"{name}-{uuid.uuid4().hex}"
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), f"{folder}/{stage_tables[name]}")
        commit_log.update(corpus=sf_dir, tables=stage_tables)
    return docs


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training tokens. Run it again after a crash."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--folder", required=True, help="a shared folder for the results of the stages"
    )
    args = parser.parse_args()
    spark = create_session()
    run_resumable(spark, args.corpus, args.folder)
    for name, table in (
        CommitLog(spark, f"{args.folder}/ledger").latest()["tables"].items()
    ):
        path = f"{args.folder}/{table}"
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
