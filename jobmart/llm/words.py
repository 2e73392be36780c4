"""Word and shingle utilities. Words are split on ASCII whitespace, and lowercasing applies only to A-Z."""

import string

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, translate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_distinct_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return sorted, distinct n-gram hashes. Fewer than ``n`` words yield one n-gram, and empty input yields none."""
    n = max(min(n, len(word_hashes)), 1)
    num_ngrams = len(word_hashes) - n + 1
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = mix64(ngram_hashes) + word_hashes[offset : offset + num_ngrams]
    ngram_hashes = np.sort(ngram_hashes)
    return np.concatenate(
        [ngram_hashes[:1], ngram_hashes[1:][ngram_hashes[1:] != ngram_hashes[:-1]]]
    )


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct lowercased word shingles of UTF-8 text as sorted 64-bit hashes."""
    return hash_distinct_ngrams(hash_words(text.lower().split()), shingle_size)
