"""Tests for PII detection and redaction. All addresses, numbers and secrets here are synthetic."""

import hashlib
import random
import re

from jobmart.llm import queries
from jobmart.llm.personal_data import find_personal_data
from tests.llm.corpus import make_documents_df, read_table_rows
from tests.support import collect_dicts, collect_tuples


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def scanned(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if PATTERNS[kind][1](match[0])
    ]


def detect_spans(spark, texts):
    spans_by_doc = {
        row["doc_id"]: row["spans"]
        for row in collect_dicts(
            find_personal_data(make_documents_df(spark, enumerate(texts)))
        )
    }
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_query_matches_regex_scan(spark, data_dir):
    expected = {
        row["doc_id"]: scanned(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    result = collect_dicts(queries.personal_data_spans(spark, data_dir))
    assert len(result) == len(expected)
    for row in result:
        spans = expected[row["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row["spans"].startswith(serialized)
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PATTERNS
        )


def test_span_expansion_matches_regex_scan_on_fuzzed_text(spark):
    fragments = [*"@.+- ()aZ7é😀İ٣", "@b.c", "1.2", ".255", ".256", ".007"]
    fragments += ["+1", "4111", " 1111", "4111111111111111", "5550100"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(20_000)
    ]
    expected = list(map(scanned, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert [
        [span for span in spans if span[0] in PATTERNS]
        for spans in detect_spans(spark, texts)
    ] == expected


def test_detects_pii_by_format_and_context(spark):
    cases = {
        "See https://example.org/users/ada?tab=1.": [
            ("url", "https://example.org/users/ada?tab=1")
        ],
        "ftp://bob:pw@host/x": [("url", "ftp://bob:pw@host/x")],
        "ask @ada_l today": [("handle", "@ada_l")],
        "host 2001:db8::8a2e:370:7334 is down": [("ipv6", "2001:db8::8a2e:370:7334")],
        "IBAN: GB82 WEST 1234 5698 7654 32 please": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Account No. 12-345678, thanks": [("account", "12-345678")],
        'API_KEY = "k3y-made-up-0001"': [("secret", "k3y-made-up-0001")],
        "Write to 12B Old Mill Road, Flat 3, soon": [
            ("street", "12B Old Mill Road, Flat 3")
        ],
        "from 7 Elm Lane to 900 W. 5th Avenue.": [
            ("street", "7 Elm Lane"),
            ("street", "900 W. 5th Avenue"),
        ],
        "In 1990 Main street had 3 Blue Roadsters, and Elm Road had 2.5 Inch Drive bays.": [],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "At 12:30:45 see https://example.org/news, std::vector, my account 12 and the secret: patience.": [],
    }
    actual = detect_spans(spark, list(cases))
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_handles_null_empty_and_very_long_texts(spark):
    long_text = (
        "9" * 100_000 + ".1.1.1 " + "a@" * 50_000 + " +1" + "(" * 100_000 + " x@y.z"
    )
    assert detect_spans(spark, [None, "", long_text]) == [
        [],
        [],
        [("email", len(long_text) - 5, len(long_text))],
    ]


def test_redacts_duplicate_rows_with_null_ids(spark):
    docs = make_documents_df(
        spark, [(None, "😀 root@10.0.0.1 or +1 (555) 010-0199!")] * 2
    )
    result = find_personal_data(docs, keep=("doc_id", "spans"), redact=True)
    assert result.columns == ["doc_id", "spans", "redacted"]
    assert (
        collect_tuples(result, "doc_id", "redacted")
        == [(None, "😀 <email> or <phone>!")] * 2
    )


def test_empty_input(spark):
    assert detect_spans(spark, []) == []
