"""Find exact duplicates in stages: by length, then by prefix hash, then by full-text hash.

Texts are compared after ASCII lowercasing, with null treated as an empty string. Each stage passes its candidate groups
to the next as a fixed-size Bloom filter, so no text is shuffled for comparison, and only candidate duplicates are
normalised and hashed in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from jobmart.llm.row_keys import build_duplicate_key_filter
from jobmart.llm.words import ascii_lower, null_to_empty
from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.operators.ordering import top_per_group
from jobmart.sources.scratch import materialize

PREFIX_CHARS = 64


def text_digest(text_col: Column | str) -> Column:
    """Return the hex SHA-256 digest of the normalised text, which is the same for all duplicates."""
    return sha2(ascii_lower(null_to_empty(text_col)), 256)


def find_exact_duplicates(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's key, ``keep_id`` (its group's largest key), ``group_size``, ``kept`` and ``carry`` columns.

    Each input row produces one output row and counts towards its duplicate group. Identical rows get the same result,
    and rows that share only a key are each grouped by their own text. Null keys rank lowest. Other columns are
    ignored, as are ``carry`` columns whose names collide with an output column. Empty input produces empty output.
    """
    passthrough_cols = [
        name for name in carry if name not in (key_col, "keep_id", "group_size", "kept")
    ]
    texts_df = docs_df.select(
        struct(key_col, *passthrough_cols).alias("row"), col(text_col).alias("text")
    )
    row = col("row")
    flagged_df = _build_candidate_filter(texts_df, "text").mark(
        texts_df, "survives", *_blocking_keys("text")
    )
    hashed_df = materialize(
        flagged_df.select(
            "row", when(col("survives"), unhex(text_digest("text"))).alias("digest")
        )
    )

    candidates_df = hashed_df.filter(col("digest").isNotNull()).withColumn(
        "id", row[key_col]
    )
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    joined_df = join_lookup(
        candidates_df, groups_df, ["digest"], spread_by="id"
    ).select("row", "keep_id", "group_size")
    unique_df = hashed_df.filter(col("digest").isNull()).select(
        "row", row[key_col], lit(1)
    )
    result_cols = [
        row[key_col].alias(key_col),
        "keep_id",
        "group_size",
        row[key_col].eqNullSafe(col("keep_id")).alias("kept"),
    ]
    return joined_df.union(unique_df).select(
        *result_cols, *[row[name].alias(name) for name in passthrough_cols]
    )


def drop_exact_duplicates(
    docs_df: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping a single copy of the row with the largest key, with all its columns.

    Each task deduplicates locally first, so a very frequent text does not cause skew.
    """
    packed_df = docs_df.select(struct("*").alias("row"))
    content = col("row")[text_col]
    candidate_filter = _build_candidate_filter(docs_df, text_col)
    candidates_df = candidate_filter.hits(
        packed_df, *_blocking_keys(content)
    ).withColumn("digest", text_digest(content))
    deduplicated_df = top_per_group(
        candidates_df, ["digest"], [col("row")[key_col].desc()], 1
    )
    return (
        candidate_filter.misses(packed_df, *_blocking_keys(content))
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )


def _blocking_keys(text_col: Column | str) -> tuple[Column, Column]:
    content = null_to_empty(text_col)
    return octet_length(content), xxhash64(
        ascii_lower(substring(content, 1, PREFIX_CHARS))
    )


def _build_candidate_filter(docs_df: DataFrame, text_col: str) -> KeyBloomFilter:
    """Build a Bloom filter of the (length, prefix hash) pairs that occur in more than one row."""
    keys_df = materialize(
        docs_df.select(*_blocking_keys(text_col)).toDF("length", "prefix")
    )
    same_length_df = build_duplicate_key_filter(keys_df, "length").hits(
        keys_df, "length"
    )
    return build_duplicate_key_filter(same_length_df, "length", "prefix")
