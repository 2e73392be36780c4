"""Distributed BPE encoding by tree concatenation, and decoding.

Long texts are split at arbitrary character offsets into chunks (leaves), which are encoded in parallel. The encodings
are then merged recursively in pairs: a window around each boundary is re-encoded and expanded until its tokens match
both sides. The result is identical to encoding the whole text at once.
"""

from array import array
from collections.abc import Callable, Sequence
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
)
from tokenizers import Tokenizer

from jobmart.llm.tasks import Worker, to_list_array, map_column, map_texts
from jobmart.llm.words import null_to_empty

LEAF_CHARS = 1 << 15
_INITIAL_WINDOW_CHARS = 128
_MIN_MATCHING_TOKENS = 16
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

Encoder = Callable[[str], np.ndarray]


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenise each row, returning the ``keep`` columns, ``token_ids`` and, if ``decode`` is set, the ``decoded`` text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only the driver needs to read. No special tokens, truncation
    or padding are applied. Null and empty texts yield no tokens, duplicate rows are preserved, other columns are
    ignored, and empty input yields empty output. Only texts that span multiple leaves are shuffled.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_file)
    output_fields = {"token_ids": _TOKEN_IDS_TYPE} | (
        {"decoded": pa.string()} if decode else {}
    )

    def build_output(tokenizer: _CachingTokenizer, ids: list[np.ndarray]) -> list:
        return (
            [to_list_array(ids), list(map(tokenizer.decode, ids))]
            if decode
            else [to_list_array(ids)]
        )

    def make_short_text_worker() -> Worker:
        tokenizer = _CachingTokenizer(tokenizer_bc.value)
        return lambda texts: build_output(
            tokenizer, list(map(tokenizer.encode_utf8, texts))
        )

    def make_leaf_worker() -> Worker:
        tokenizer = _CachingTokenizer(tokenizer_bc.value)
        return lambda texts: [to_list_array(list(map(tokenizer.encode_utf8, texts)))]

    def make_merge_worker() -> Worker:
        tokenizer = _CachingTokenizer(tokenizer_bc.value)
        return lambda trees: build_output(
            tokenizer,
            [
                merge_encodings(tokenizer.encode, _extract_leaves(tree)).ids
                for tree in trees
            ],
        )

    keep_cols = docs.select(*keep).drop(*output_fields).columns
    packed_df = docs.select(
        struct(*keep_cols, lit(0).alias("_none")).alias("row"),
        null_to_empty(text_col).alias("text"),
    )
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_encoded_df = map_texts(
        packed_df.filter(~is_long),
        "text",
        ["row"],
        output_fields,
        make_short_text_worker,
    )

    exploded_leaves = posexplode(
        regexp_extract_all("text", lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    ).alias("no", "leaf")
    leaves_df = (
        packed_df.filter(is_long)
        .select("row", md5("text").alias("digest"), "text")
        .select("row", "digest", exploded_leaves)
    )
    distinct_leaves_df = leaves_df.groupBy(*leaves_df.columns).agg(
        count("*").cast("int").alias("copies")
    )
    encoded_leaves_df = map_texts(
        distinct_leaves_df,
        "leaf",
        distinct_leaves_df.columns,
        {"ids": _TOKEN_IDS_TYPE},
        make_leaf_worker,
    )
    trees_df = encoded_leaves_df.groupBy("row", "digest", "copies").agg(
        collect_list(struct("no", "leaf", "ids")).alias("tree")
    )
    merged_df = map_column(
        trees_df, "tree", output_fields, make_merge_worker, rows_at_once=8
    )
    long_encoded_df = merged_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select(*short_encoded_df.columns)
    return short_encoded_df.union(long_encoded_df).select(
        *[col("row")[name].alias(name) for name in keep_cols], *output_fields
    )


def decode_ids(
    encoded_df: DataFrame,
    tokenizer_file: str,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids, returning the ``keep`` columns and the ``decoded`` text, including special tokens.

    A null array decodes to an empty string, and null or out-of-vocabulary ids are skipped.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, tokenizer_file)

    def make_decode_worker() -> Worker:
        tokenizer = _CachingTokenizer(tokenizer_bc.value)
        return lambda id_lists: [
            [tokenizer.decode(ids.values.drop_null().to_numpy()) for ids in id_lists]
        ]

    ids_df = encoded_df.select(
        *keep, coalesce(col(ids_col), F.array()).cast("array<int>").alias("_ids")
    )
    return map_column(
        ids_df, "_ids", {"decoded": pa.string()}, make_decode_worker, rows_at_once=64
    )


def merge_encodings(encode: Encoder, leaves: Sequence[EncodedText]) -> EncodedText:
    """Recursively merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(encode, leaves[:middle])
    right = merge_encodings(encode, leaves[middle:])
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _try_merge_at_boundary(encode, left, right, window_chars)) is None:
        window_chars *= 2
    return EncodedText(left.text + right.text, ids)


def _try_merge_at_boundary(
    encode: Encoder, left: EncodedText, right: EncodedText, window_chars: int
) -> np.ndarray | None:
    """Return the ids of the concatenated texts, or None if ``window_chars`` on each side of the boundary is too few.

    A side is stable if the window covers all of it, or if a run of tokens is identical in the encodings of the full
    side, its part of the window and the full window. Neither the boundary nor the window edge has an effect across
    that run.
    """
    start = max(len(left.text) - window_chars, 0)
    end = min(window_chars, len(right.text))
    # Unicode normalisation can compose a letter with a combining mark at any distance, so never split a run of marks.
    while start > 0 and category(left.text[start])[0] == "M":
        start -= 1
    while end < len(right.text) and category(right.text[end])[0] == "M":
        end += 1
    tail_text = left.text[start:]
    head_text = right.text[:end]
    tail_ids = encode(tail_text)
    head_ids = encode(head_text)
    window_ids = encode(tail_text + head_text)

    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    n_changed_left = len(tail_ids) - prefix_len
    n_changed_right = len(head_ids) - suffix_len
    if (
        start > 0
        and _common_prefix_length(tail_ids[::-1], left.ids[::-1])
        < n_changed_left + _MIN_MATCHING_TOKENS
    ):
        return None
    if (
        end < len(right.text)
        and _common_prefix_length(head_ids, right.ids)
        < n_changed_right + _MIN_MATCHING_TOKENS
    ):
        return None
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate(
        [
            left.ids[: len(left.ids) - n_changed_left],
            boundary_ids,
            right.ids[n_changed_right:],
        ]
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _extract_leaves(tree: pa.ListScalar) -> list[EncodedText]:
    return [
        EncodedText(leaf["leaf"].as_py(), leaf["ids"].values.to_numpy())
        for leaf in tree.values.sort(by="no")
    ]


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str):
    """Broadcast the tokenizer to the executors. The broadcast size depends only on the file, not on the corpus."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return df.sparkSession.sparkContext.broadcast(tokenizer)


class _CachingTokenizer(dict):
    """A wrapper that caches token ids per word if the tokenizer uses an end-of-word suffix and discards whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.by_words = bool(
            getattr(tokenizer.model, "end_of_word_suffix", None)
        ) and not self._ids(b" \t\n\v\f\r")
        self.tokens = np.array(
            [
                tokenizer.id_to_token(token_id)
                for token_id in range(tokenizer.get_vocab_size())
            ],
            object,
        )

    def __missing__(self, word: bytes) -> bytes:
        ids = self._ids(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return self.encode_utf8(text.encode())

    def encode_utf8(self, text: bytes) -> np.ndarray:
        packed_ids = (
            b"".join(map(self.__getitem__, text.split()))
            if self.by_words
            else self._ids(text)
        )
        return np.frombuffer(packed_ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[valid_ids].tolist())
        return self.tokenizer.decode(valid_ids.tolist(), skip_special_tokens=False)

    def _ids(self, text: bytes) -> bytes:
        return array(
            "i",
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()
