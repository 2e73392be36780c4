"""Hash keys and Bloom filters for identifying rows and duplicate candidates without shuffling row content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from jobmart.operators.key_filter import KeyBloomFilter

DOCUMENT_KEY_COLUMNS = ("key_hash", "text_hash")


def document_hashes(key: str, text: str) -> list[Column]:
    """Return the ``DOCUMENT_KEY_COLUMNS`` hashes, which distinguish documents even with null or duplicate keys."""
    return [
        xxhash64(column).alias(name)
        for column, name in zip((key, text), DOCUMENT_KEY_COLUMNS)
    ]


def build_duplicate_key_filter(df: DataFrame, *key_columns: str) -> KeyBloomFilter:
    """Build a Bloom filter of the keys that occur in more than one row."""
    return KeyBloomFilter(
        df.groupBy(*key_columns).count().filter(col("count") > 1).select(*key_columns)
    )
