"""Predefined queries that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from jobmart.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
)
from jobmart.llm.main_text import extract_main_text
from jobmart.llm.tables import (
    CURRICULUM,
    read_corpus_table,
    read_documents,
    is_held_out,
    read_trusted_doc_ids,
    get_word_tokenizer_path,
)
from jobmart.llm.words import word_count
from jobmart.sizing import spread
from jobmart.sources.scratch import materialize

_COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(
        spread(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of email, IP, card and phone spans, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*_COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, with a text digest for auditing."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", exact_dedup.text_digest("text")
    )
    return exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = quality.compute_quality_scores(
        read_documents(spark, data_dir), read_trusted_doc_ids(spark, data_dir)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), near_dedup.NearDedupConfig(words=3, percent=85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_texts(
        read_documents(spark, data_dir), get_word_tokenizer_path(), decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines that appear in five or more sources."""
    cleaned = line_dedup.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and first position in the training mix, ordered by that position."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sizes = materialize(docs)
    plan = mixing.plan_curriculum(
        sizes, mixing.assign_schedules_round_robin(sizes, CURRICULUM), col("size")
    )
    first_position = array_min("positions").alias("first_position")
    mix = plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "row.source",
        first_position,
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return embedding_dedup.find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )
