import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from jobmart.llm import queries
from jobmart.llm.bpe import decode_ids, encode_texts
from jobmart.llm.tables import get_word_tokenizer_path
from tests.llm.corpus import make_documents_df, generate_prose, read_table_rows, words
from tests.support import collect_tuples


def reference_tokenize(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    return [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_reference_tokenizer(spark, data_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )
    encoded = reference_tokenize(get_word_tokenizer_path(), rows)
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_tuples(queries.token_digests(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("name", "leaf_chars"),
    [("word_bpe_49k", 7), ("word_bpe_49k", 301), ("byte_bpe_50k", 301)],
)
def test_chunked_encoding_matches_whole_text_encoding(spark, name, leaf_chars):
    fragments = [*"'s1! \n \x1c😀İΣ中", "ll", "the", "<|endoftext|>"]
    fragments += ["é", "̣", "각", " " * 40]
    rng = random.Random(1)
    texts = [
        *["".join(rng.choices(fragments, k=600)) for _ in range(20)],
        *[
            "x" * shift + unit * 1500
            for shift in range(2)
            for unit in ("a", "ab", "!", "'s", " ", "7")
        ],
        "a" + "\u0316" * 2000 + "\u0301",
        "".join(words(500, 1)),
        generate_prose(1, 40),
    ]
    rows = list(enumerate(texts))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    encoded = encode_texts(
        make_documents_df(spark, rows),
        tokenizer_file,
        decode=True,
        leaf_chars=leaf_chars,
    )
    assert collect_tuples(encoded) == reference_tokenize(tokenizer_file, rows)


def test_handles_edge_case_rows(spark):
    long_text = "".join(words(30_000, 2))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (4, long_text),
        (None, long_text[::-1]),
    ]
    encoded = encode_texts(
        make_documents_df(spark, rows),
        get_word_tokenizer_path(),
        keep=("doc_id", "token_ids"),
        decode=True,
    )
    assert collect_tuples(encoded) == reference_tokenize(
        get_word_tokenizer_path(), rows
    )


def test_byte_level_tokenizer_round_trips(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, ""), (2, "  Ünï\tcode 😀\n" * 50), (3, generate_prose(3))]
    assert (
        collect_tuples(
            decode_ids(
                encode_texts(
                    make_documents_df(spark, rows), tokenizer_file, leaf_chars=100
                ),
                tokenizer_file,
            )
        )
        == rows
    )


def test_decoding_skips_invalid_token_ids(spark):
    encoded = spark.sql(
        "FROM VALUES (1, NULL), (2, array(-1, 0, NULL, 99999, 1)) AS t(doc_id, token_ids) SELECT *"
    )
    assert collect_tuples(decode_ids(encoded, get_word_tokenizer_path())) == [
        (1, ""),
        (2, '! "'),
    ]


def test_empty_input(spark):
    assert (
        collect_tuples(
            encode_texts(make_documents_df(spark, []), get_word_tokenizer_path())
        )
        == []
    )
