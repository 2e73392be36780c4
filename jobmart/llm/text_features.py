"""Document-level surface features that separate prose from low-quality text in any space-delimited language."""

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.tasks import to_list_array, map_texts
from jobmart.llm.words import hash_distinct_ngrams, hash_words

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_WORD_FEATURES = (
    "word_length",
    "short_words",
    "one_letter_words",
    "stutter",
    "repeated_phrases",
    "commonest_word",
    "vocabulary",
    "no_words",
)
FEATURE_NAMES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
# Smoothing terms added to the denominators, so that short texts (e.g. one comma in three words) are not outliers.
_EXTRA_BYTES, _EXTRA_WORDS = 60, 10


def extract_text_features(
    docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``features`` array in ``FEATURE_NAMES`` order, treating null text as empty."""

    def extract_batch(texts: list[bytes]) -> list[pa.Array]:
        return [
            to_list_array([_compute_feature_vector(text_bytes) for text_bytes in texts])
        ]

    return map_texts(
        docs, text, keep, {"features": pa.list_(pa.float32())}, lambda: extract_batch
    )


def _compute_feature_vector(text: bytes) -> np.ndarray:
    char_ratios = (
        _CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / (len(text) + _EXTRA_BYTES)
    )
    words = text.lower().split()
    hashes = hash_words(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_frequencies = np.unique(hashes, return_counts=True)[1]
    counts = [
        np.count_nonzero((lengths == 2) | (lengths == 3)),
        np.count_nonzero(lengths == 1),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        max(len(words) - 2 - len(hash_distinct_ngrams(hashes, 3)), 0),
        word_frequencies.max(initial=0),
    ]
    log_word_length = math.log((len(text) + _EXTRA_BYTES) / (len(words) + _EXTRA_WORDS))
    lexical_diversity = math.log(
        len(word_frequencies) + _EXTRA_WORDS, len(words) + _EXTRA_WORDS
    )
    word_ratios = [count / (len(words) + _EXTRA_WORDS) for count in counts]
    return np.array(
        [
            *char_ratios.tolist(),
            log_word_length,
            *word_ratios,
            lexical_diversity,
            not words,
        ],
        np.float32,
    )
